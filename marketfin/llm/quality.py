"""Document quality by Bradley-Terry pairwise ranking.

A document's strength is a weighted sum of features of its text.  The weights
come from preference pairs (a document labelled good over one labelled bad):
logistic loss on the difference of their features.  The cut between accepted
and rejected documents is a quantile of the strengths of the labelled ones.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfin.llm.logistic import sigmoid
from marketfin.llm.shared import stored
from marketfin.operators.ranking import lower_quantile

#: Class of each byte: 0 other, 1 lower-case letter or non-ASCII, 2 upper-case letter, 3 digit, 4 white space,
#: 5 sentence punctuation, 6 symbol.
BYTES = np.array([1 if c >= 128 or 97 <= c <= 122 else 2 if 65 <= c <= 90 else 3 if 48 <= c <= 57 else 4 if c in b" \t\r\n\v\f"
                  else 5 if c in b".,;:?'\"()-" else 6 if 32 < c < 127 else 0 for c in range(256)], np.uint8)


def text_features(text: str | None) -> list[float]:
    """Shares of character classes, repetition, variety, compressibility and length."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * 10
    size, count = len(raw), len(words)
    kinds = np.bincount(BYTES[np.frombuffer(raw, np.uint8)], minlength=7) / size
    repeats = sum(a == b for a, b in zip(words, words[1:])) / count
    variety = math.log(len(set(words)) / count ** 0.8)
    packed = min(1.0, len(zlib.compress(raw, 1)) / (size + 12))
    return [1.0, math.sqrt(kinds[6]), kinds[2], kinds[3], kinds[5], math.sqrt(repeats), variety, packed,
            max(0.0, 0.35 - packed), min(size / count, 40.0) / 10]


@dataclass
class Ranking:
    """Feature scaling, Bradley-Terry weights, and the strength at which acceptance starts."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 at the cut."""
        return sigmoid(((features - self.mean) / self.scale) @ self.weights - self.cut)


def fit_weights(blocks: DataFrame, size: int, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Bradley-Terry weights of ``size`` scaled features, by Newton steps over all pairs.

    In each row of ``blocks``, every document of ``up`` is preferred to every one of ``down``
    (their features, one document after the other).  A step sums over the rows where they are."""
    w = np.zeros(size)

    def slopes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(1 + size + size * size)
        for batch in batches:
            for up, down in zip(batch["up"], batch["down"]):
                down = down.reshape(-1, size)
                for start in range(0, len(up), 1000 * size):
                    part = up[start:start + 1000 * size].reshape(-1, size)
                    lost = sigmoid(np.subtract.outer(-(part @ w), -(down @ w)))
                    curve = lost * (1 - lost)
                    cross = part.T @ curve @ down
                    sums[0] += lost.size
                    sums[1:size + 1] += down.T @ lost.sum(axis=0) - part.T @ lost.sum(axis=1)
                    sums[size + 1:] += ((part.T * curve.sum(axis=1)) @ part + (down.T * curve.sum(axis=0)) @ down - cross - cross.T).ravel()
        yield pd.DataFrame({"sums": [sums]})

    for _ in range(steps):
        sums = np.sum([r["sums"] for r in blocks.mapInPandas(slopes, "sums array<double>").collect()], axis=0)
        pairs = max(sums[0], 1)
        curve = sums[size + 1:].reshape(size, size) / pairs + ridge * np.eye(size)
        step = np.linalg.solve(curve, sums[1:size + 1] / pairs + ridge * w)
        w = w - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_ranking(measured: DataFrame, block: int = 50, partners: int = 20) -> Ranking:
    """Rank all rows of ``measured`` (``id``, ``good``, ``features``) by preference pairs.

    Documents are dealt into blocks of about ``block`` of the commoner label and at
    least ``partners`` of the rarer one, which are in several blocks if they are few.
    In a block, each meets all of the other label.

    The cut is the quantile of all strengths that equals the share of bad
    documents.  With one label only there is nothing to rank: every document
    then scores as that label."""
    size = len(text_features(None))
    features = [F.col("features")[i] for i in range(size)]
    row = measured.agg(F.count_if("good").alias("up"), F.count_if(~F.col("good")).alias("down"),
                       F.array(*[F.avg(f) for f in features]).alias("mean"), F.array(*[F.stddev_pop(f) for f in features]).alias("scale")).first()
    up, down = row["up"], row["down"]
    if not up + down:
        return Ranking(np.zeros(size), np.ones(size), np.zeros(size), 0.0)
    mean, scale = np.array(row["mean"]), np.array(row["scale"]) + 1e-6
    if not up or not down:
        return Ranking(mean, scale, np.zeros(size), -2.0 if up else 2.0)
    blocks = math.ceil(max(up, down) / block)
    copies = F.when(F.col("good") == (up <= down), math.ceil(partners * blocks / min(up, down))).otherwise(1)
    scaled = F.array(*[(f - float(m)) / float(s) for f, m, s in zip(features, mean, scale)])
    dealt = (measured.select("id", "good", scaled.alias("x"), F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
             .groupBy(F.pmod(F.xxhash64("id", "copy"), F.lit(blocks)).alias("block"))
             .agg(*[F.flatten(F.array_sort(F.collect_list(F.when(side, F.col("x"))))).alias(name)
                    for name, side in (("up", F.col("good")), ("down", ~F.col("good")))]))
    weights = fit_weights(stored(dealt.select("up", "down"), "quality-pairs"), size)
    strengths = measured.select(sum((f - float(m)) / float(s) * float(w) for f, m, s, w in zip(features, mean, scale, weights)).alias("strength"))
    # Halves keep the ranks clear of rounding: the last bad document's, were all ranked rightly, and the next.
    around = [lower_quantile(strengths, "strength", (down + half) / (up + down)).first()[0] for half in (-0.5, 0.5)]
    return Ranking(mean, scale, weights, sum(around) / 2)


def learn_quality(docs: DataFrame, labels: DataFrame, training: Column | bool = True, doc_id: str = "doc_id",
                  text: str = "text", label: str = "quality") -> Ranking:
    """The ranking that the labelled documents teach.

    Uses all labelled documents for which ``training`` (a condition on the id)
    holds, and only their text.  Rows with a NULL label or id are left out;
    without any, every text scores 0.5."""
    chosen = F.lit(training) if isinstance(training, bool) else training
    known = labels.where(chosen).where(F.col(label).isNotNull()).select(F.col(doc_id).alias("id"), (F.col(label) > 0).alias("good"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["id"]].assign(features=[text_features(t) for t in batch["text"]])

    kind = docs.schema[doc_id].dataType.simpleString()
    # Texts are measured where they are; only their features travel to the labels.
    features = (docs.where(chosen).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
                .mapInPandas(measure, f"id {kind}, features array<double>"))
    return fit_ranking(stored(features.join(known, "id"), "quality-features"))


def quality_score(model: Ranking, text: Column) -> Column:
    """The quality of a text, 0 to 1; the model accepts it at 0.5 and more.

    NULL, empty and blank texts have the features of an empty one."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_features(t) for t in texts]).reshape(len(texts), -1)) if len(texts) else [], dtype=float)

    return score(text)
