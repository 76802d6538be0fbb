"""Near-duplicate embeddings by spherical-cap filters.

A filter is a random direction; a vector belongs to it if it lies in the cap
around it.  Directions come from random product codes.  Each code rotates
the space at random and has codewords for both halves of it; any two make a
filter, and the filters that a vector exceeds are listed from the two halves'
sorted scores without trying all.  Vectors that share a filter are compared
exactly; a pair that shares several counts in the first only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfin.llm.groups import connected_components, local_roots, whole_units, work_units
from marketfin.llm.shared import stored


#: Independent product codes.  Filters of one code share codewords, so one code alone would miss pairs.
CODES = 32


def _tail(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rising cosines, and the share of random directions in ``size`` dimensions that exceed each."""
    angle = np.linspace(0, math.pi, 20_001)
    weight = np.sin((angle[1:] + angle[:-1]) / 2) ** (size - 2)
    share = np.append(0, np.cumsum(weight)) / weight.sum()
    return np.cos(angle)[::-1], share[::-1]


def cap_code(vectors: int, cosine: float, size: int, bucket: int = 128, shared: float = 28.0) -> tuple[int, float]:
    """Codewords for each half in every code, and the cosine at the caps' edge.

    The cap is so narrow that a filter holds about ``bucket`` unrelated vectors
    of ``vectors``, and there are so many filters that two vectors of length
    ``size`` at exactly the threshold share ``shared`` of them on average.  Both
    follow from the exact distribution of a random direction's cosine.  In few
    dimensions the cap stays wide enough to hold both vectors of such a pair."""
    at, share = _tail(size)
    edge = float(np.interp(-min(0.25, bucket / max(vectors, 1)), -share, at))
    edge = min(edge, math.cos(0.625 * math.acos(cosine)))
    # Given its cosine x with one vector, a direction's rest is random in one dimension less.
    x = (at[1:] + at[:-1]) / 2
    rest = (edge - cosine * x) / np.sqrt((1 - cosine ** 2) * (1 - x ** 2))
    other = np.interp(rest, *_tail(size - 1), left=1, right=0) if size > 2 else ((rest < 1) + (rest < -1.0)) / 2
    both = float((-np.diff(share) * other)[x > edge].sum())
    return math.ceil(math.sqrt(shared / CODES / both)), edge


def cap_filters(vector: np.ndarray, codes: list[tuple[np.ndarray, np.ndarray]], edge: float) -> np.ndarray:
    """Sorted numbers of the filters of all codes that the unit ``vector`` exceeds."""
    return np.concatenate([_exceeded(turn @ vector, words, edge) + i * words.shape[1] ** 2
                           for i, (turn, words) in enumerate(codes)])


def _exceeded(vector: np.ndarray, codes: np.ndarray, edge: float) -> np.ndarray:
    half = codes.shape[2]
    first, second = codes[0, :, :len(vector) - half] @ vector[:len(vector) - half], codes[1] @ vector[-half:]
    order = np.argsort(-second)
    reach = np.searchsorted(-second[order], first - edge, side="right")
    rows = np.flatnonzero(reach)
    count = reach[rows]
    columns = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.sort(np.repeat(rows, count) * codes.shape[1] + order[columns]).astype(np.int32)


def product_codes(size: int, codewords: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each code, a random rotation and the codewords of both halves, their length 1 / sqrt(2)."""
    random, codes = np.random.default_rng([size, codewords]), []
    for _ in range(CODES):
        turn = np.linalg.qr(random.standard_normal((size, size)))[0]
        words = random.standard_normal((2, codewords, size - size // 2))
        words[0, :, size // 2:] = 0
        codes.append((turn, words / np.linalg.norm(words, axis=2, keepdims=True) / math.sqrt(2)))
    return codes


def linked_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                   cosine: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: its id, ``n_links`` (other vectors within the
    cosine), ``component_id`` (smallest id that links reach, itself included)
    and ``kept`` (it is that smallest one).

    Cosines are computed in double precision.  NULL or zero vectors and those
    with a NULL or non-finite component link with nothing, nor do vectors of
    different lengths.  Exact copies are compared once and counted in full.
    Rows that repeat an id and its vector count as copies of each other.
    """
    whole = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).alias("v"))
    number = np.float32 if whole.schema["v"].dataType.elementType.typeName() == "float" else np.float64
    usable = (F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("v", lambda x: x != 0))
    copies = stored(whole.where(usable).groupBy("v").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    total = copies.count()

    def list_filters(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes: dict[int, tuple[list, float]] = {}
        for batch in batches:
            found = []
            for vector in batch["v"]:
                size = len(vector)
                if size not in codes:
                    codewords, edge = cap_code(total, cosine, size) if size > 1 else (0, 0.0)
                    codes[size] = product_codes(size, codewords) if size > 1 else [], edge
                unit = vector.astype(np.float64) / np.abs(vector).max()
                unit /= np.linalg.norm(unit)
                found.append(cap_filters(unit, *codes[size]) if size > 1 else np.zeros(1, np.int32))
            yield pd.DataFrame({"node": batch["node"], "copies": batch["copies"], "filters": found,
                                "v": [v.astype(number).tobytes() for v in batch["v"]]})

    kind = copies.schema["node"].dataType.simpleString()
    listed = stored(copies.mapInPandas(list_filters, f"node {kind}, copies long, filters array<int>, v binary"), "filters")
    units = work_units(listed.select("*", F.explode("filters").alias("filter")), "filter", F.col("node"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, stop in whole_units(batches):
            for start, end in zip(np.unique(np.append(0, stop[:-1])), np.unique(stop)):
                unit = frame.iloc[start:end]
                sizes = unit["v"].map(len).to_numpy()
                for size in np.unique(sizes):
                    part = unit[sizes == size]
                    if len(part) > 1 and (links := _links(part, cosine, number)) is not None:
                        yield links

    found = stored(units.select("unit_key", "unit_left", "unit_right", "block", "node", "copies", "filters", "v")
                   .mapInPandas(compare, f"node {kind}, links long, root {kind}"), "vector-links")
    roots = connected_components(found.select(F.col("root").alias("a"), F.col("node").alias("b")))
    lowest = roots.groupBy("root").agg(F.min("node").alias("component_id"))
    component = roots.join(lowest, "root").select(F.col("node").alias("member"), "component_id")
    links = found.groupBy(F.col("node").alias("linked")).agg(F.sum("links").alias("links"))
    classes = (copies.join(links, F.col("node") == F.col("linked"), "left")
               .join(component, F.col("node") == F.col("member"), "left")
               .select(F.col("v").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "node").alias("component_id")))
    return (whole.join(classes, F.col("v") == F.col("same"), "left")
            .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(vec_id).eqNullSafe(F.col("component_id"))))


def _links(part: pd.DataFrame, cosine: float, number: type) -> pd.DataFrame | None:
    """Links of each vector that this unit is the first to see, and its local root."""
    v = np.frombuffer(b"".join(part["v"]), number).reshape(len(part), -1).astype(np.float64)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    v = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = np.triu(v @ v.T >= cosine, 1)
    if part["unit_left"].iat[0] != part["unit_right"].iat[0]:
        block = part["block"].to_numpy()
        near &= block[:, None] != block
    left, right = np.nonzero(near)
    if not len(left):
        return None
    this, rows = part["unit_key"].iat[0], np.unique(np.append(left, right))
    earlier = [f[f < this] for f in part["filters"].iloc[rows]]
    names, column = np.unique(np.concatenate(earlier), return_inverse=True)
    holds = np.zeros((len(rows), len(names)), np.float32)
    holds[np.repeat(np.arange(len(rows)), [len(f) for f in earlier]), column] = 1
    seen = (holds @ holds.T > 0)[np.searchsorted(rows, left), np.searchsorted(rows, right)]
    left, right = left[~seen], right[~seen]
    if not len(left):
        return None
    copies, node = part["copies"].to_numpy(), part["node"].to_numpy()
    links = np.bincount(left, copies[right], len(part)) + np.bincount(right, copies[left], len(part))
    root = local_roots(len(part), left, right)
    linked = links > 0
    return pd.DataFrame({"node": node[linked], "links": links[linked].astype(np.int64), "root": node[root[linked]]})
