"""Language identification by known words first, letter groups second.

For every language the model holds the log frequency of known words.  A word
that it does not know is judged by its letter groups: the longest that occur
in the model, falling back from ``LONGEST`` letters (with marks for the
word's ends) to single ones.  A text gets the language with the highest mean
over its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfin.llm.shared import BUCKETS

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5
UNKNOWN = "und"


def count_words(texts: Iterable[str | None]) -> Counter:
    """How often each run of letters occurs; number signs such as ² and ½ are no letters."""
    found = Counter(w for text in texts for w in WORD.findall((text or "").lower()))
    for word in [w for w in found if not w.isalpha()]:
        count = found.pop(word)
        for part in "".join(c if c.isalpha() else " " for c in word).split():
            found[part] += count
    return found


def letter_groups(word: str, size: int) -> list[str]:
    """The runs of ``size`` letters in a word, its two ends marked by a space."""
    marked = f" {word} "
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


class WordModel:
    """Log frequencies per language; ``counts`` has ``term``, ``size`` (0 for words), ``lang`` and ``n``.

    A term that a language lacks has the same frequency in all of them, however
    little text they were learned from: ``smoothing`` occurrences in the largest."""

    def __init__(self, counts: pd.DataFrame, totals: pd.DataFrame, smoothing: float = 0.5):
        self.languages = sorted(totals["lang"].unique())
        column = {name: i for i, name in enumerate(self.languages)}
        self.rows: dict[tuple[int, str], int] = {}
        for key in zip(counts["size"].tolist(), counts["term"].tolist()):
            self.rows.setdefault(key, len(self.rows))
        seen = np.zeros((len(self.rows), len(column)))
        rows = [self.rows[k] for k in zip(counts["size"].tolist(), counts["term"].tolist())]
        np.add.at(seen, (rows, counts["lang"].map(column).to_numpy(int)), counts["n"].to_numpy(float))
        all_ = np.ones((LONGEST + 1, len(column)))
        all_[totals["size"].to_numpy(int), totals["lang"].map(column).to_numpy(int)] = totals["n"].to_numpy(float)
        sizes = np.array([size for size, _ in self.rows], int)
        self.logs = np.log(seen / all_[sizes] + smoothing / all_[sizes].max(axis=1, keepdims=True)) if len(self.rows) else np.zeros((0, len(column)))
        self.logs -= self.logs.max(axis=1, keepdims=True) if len(self.logs) else 0

    def guesser(self):
        """A function from a text to its language and the share of belief in it."""
        logs, known = self.logs, [{} for _ in range(LONGEST + 1)]
        for (size, term), row in self.rows.items():
            known[size][term] = row

        @lru_cache(maxsize=200_000)
        def rows_of(word: str) -> list[int]:
            """The model's row for a known word, else those of its longest known letter groups."""
            if (row := known[0].get(word)) is not None:
                return [row]
            for size in range(min(LONGEST, len(word) + 2), 0, -1):
                groups = known[size]
                if found := [groups[g] for g in letter_groups(word, size) if g in groups]:
                    return found
            return []

        def guess(text: str | None) -> tuple[str, float]:
            words = count_words([text])
            if not words or not self.languages:
                return UNKNOWN, 0.0
            rows: list[int] = []
            shares: list[float] = []
            for word, n in words.items():
                found = rows_of(word)
                rows += found
                shares += [n / len(found)] * len(found) if len(found) > 1 else [n] * len(found)
            total = np.array(shares) @ logs[rows] / words.total() if rows else np.zeros(len(self.languages))
            belief = np.exp((total - total.max()) * min(words.total(), 20))
            return self.languages[int(total.argmax())], float(belief.max() / belief.sum())

        return guess


def learn_languages(training: DataFrame, words: int = 50_000, groups: int = 50_000) -> WordModel:
    """Count the words and letter groups of ``text`` by ``lang``.

    For each language the model has room for ``words`` words that it has at least three
    times, and for ``groups`` letter groups; kept are those with the largest share of
    any language's text.  Its size grows with the languages, not with the data."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = count_words(texts)
                yield pd.DataFrame({"lang": lang, "term": list(found), "n": list(found.values())})

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                found: Counter = Counter()
                for word, n in zip(part["term"], part["n"]):
                    for size in range(1, LONGEST + 1):
                        for group in letter_groups(word, size):
                            found[size, group] += n
                yield pd.DataFrame({"lang": lang, "size": [s for s, _ in found], "term": [g for _, g in found], "n": list(found.values())})

    seen = training.where("text is not null and lang is not null").select("text", "lang").mapInPandas(count, "lang string, term string, n long")
    seen = seen.groupBy("lang", "term").agg(F.sum("n").alias("n")).persist()
    spelt = seen.mapInPandas(spell, "lang string, size int, term string, n long").groupBy("lang", "size", "term").agg(F.sum("n").alias("n")).persist()
    entries = seen.select("lang", F.lit(0).alias("size"), "term", "n")
    totals = entries.union(spelt.select("lang", "size", "term", "n")).groupBy("lang", "size").agg(F.sum("n").alias("n")).toPandas()
    total = _lookup({f"{size} {lang}": n for lang, size, n in totals.itertuples(index=False)}, F.concat_ws(" ", "size", "lang"))

    def commonest(terms: DataFrame, most: int, least: int) -> pd.DataFrame:
        return (terms.groupBy("size", "term").agg(F.max(F.col("n") / total).alias("share"), F.max("n").alias("most"),
                                                  F.collect_list(F.struct("lang", "n")).alias("counts"))
                .where(F.col("most") >= least).orderBy(F.desc("share"), "size", "term").limit(most)
                .select("size", "term", F.inline("counts")).toPandas())

    languages = totals["lang"].nunique()
    best = [commonest(entries, words * languages, 3), commonest(spelt, groups * languages, 1)]
    seen.unpersist(), spelt.unpersist()
    return WordModel(pd.concat(best, ignore_index=True), totals)


def _lookup(values: dict[str, float], key: Column) -> Column:
    """The value of ``key`` in a small table."""
    return F.create_map(*[F.lit(x) for k, v in values.items() for x in (k, float(v))])[key] if values else F.lit(None).cast("double")


def even_shares(counts: dict[str, int], rows: int, least: int) -> dict[str, float]:
    """The share of each language's documents to take for about ``rows`` in total.

    All languages get the same number, those with fewer documents all of them
    and the others what these leave; never under ``least``."""
    left, each = rows, rows
    for i, n in enumerate(sorted(counts.values())):
        each = left / (len(counts) - i)
        if n > each:
            break
        left, each = left - n, n
    return {name: min(1.0, max(each, least) / n) for name, n in counts.items()}


def identify_language(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                      sample_rows: int = 8_000, least_rows: int = 200) -> DataFrame:
    """One row per row of ``docs``: its id, ``lang_pred`` and ``score`` (0 to 1).

    Learns from about ``sample_rows`` documents, of those with a language for
    which ``training`` (a condition on the id) holds.  They are shared out evenly
    between the languages, and each gets ``least_rows`` if it has them.  A text that
    is NULL or has no letter is ``und`` with score 0, as is every text if there
    was nothing to learn from.
    """
    known = docs.where(training & F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy(F.col(lang).alias("lang")).count().collect()}
    share = _lookup(even_shares(counts, sample_rows, least_rows), F.col(lang))
    sample = known.where(F.pmod(F.xxhash64(F.col(doc_id), F.lit("sample")), F.lit(BUCKETS)) < share * BUCKETS)
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(sample.select(F.col(text).alias("text"), F.col(lang).alias("lang"))))
    kind = docs.schema[doc_id].dataType.simpleString()

    def guess_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        guess = model.value.guesser()
        for batch in batches:
            found = [guess(t) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    return (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .mapInPandas(guess_all, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", doc_id))
