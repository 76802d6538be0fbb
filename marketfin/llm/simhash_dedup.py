"""Near-duplicate texts by SimHash fingerprints.

Fingerprints that differ in at most ``distance`` bits agree on all but
``distance`` of m bit blocks.  Every choice of the blocks that agree is one
key, so each linked pair meets in some group.  A group compares its members
through a pivot table: the Hamming distances of each fingerprint to fixed
reference fingerprints.  By the triangle inequality, a pair whose table rows
differ anywhere by more than ``distance`` is no match; the rest are verified
bit by bit.  Equal fingerprints are compared once, as a class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketfin.llm.groups import connected_components, local_roots, pairs, whole_units, work_units
from marketfin.llm.shared import stored

SEED = 42
PIVOTS = np.random.default_rng(7).integers(0, 2 ** 63, 24, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash of a text's word shingles (XXH64, repeats counted).

    A-Z are lower-cased; words end at ASCII white space.  A text of fewer than
    ``shingle`` words is one shingle, one without words gives 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """The id of every row (``doc``), its text's XXH64 (``version``) and its ``print``, a long with the fingerprint's bits."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"]], np.uint64)
            yield batch[["doc", "version"]].assign(print=found.view(np.int64))

    chosen = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    return chosen.mapInPandas(run, f"doc {chosen.schema['doc'].dataType.simpleString()}, version long, print long")


def block_masks(prints: int, distance: int) -> list[int]:
    """Bit masks of which every pair within ``distance`` bits agrees on one.

    The more prints, the finer the blocks, so that unrelated ones seldom share
    a key: a mask keeps at least log2(prints) + 2 bits where 64 bits allow it."""
    need = math.log2(max(prints, 2)) + 2
    blocks = next((m for m in range(distance + 1, distance + 9) if 64 * (m - distance) // m >= need), distance + 8)
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - distance)]


def linked_prints(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct values of ``print`` as all
    pairs within ``distance`` bits would."""
    masks = block_masks(prints.count(), distance)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    units = work_units(prints.select("print", F.explode(keys).alias("key")), "key", F.col("print"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, stop in whole_units(batches):
            bits = frame["print"].to_numpy().view(np.uint64)
            table = np.bitwise_count(bits[:, None] ^ PIVOTS).astype(np.int8)
            found = []
            for left, right in pairs(frame, stop):
                for column in table.T:
                    near = np.abs(column[left] - column[right]) <= distance
                    left, right = left[near], right[near]
                same = np.bitwise_count(bits[left] ^ bits[right]) <= distance
                found.append((left[same], right[same]))
            if found:
                root = local_roots(len(frame), *map(np.concatenate, zip(*found)))
                moved = root != np.arange(len(root))
                own = frame["print"].to_numpy()
                yield pd.DataFrame({"a": own[root[moved]], "b": own[moved]})

    return units.select("unit_key", "unit_left", "unit_right", "block", "print").mapInPandas(run, "a long, b long")


def grouped_prints(docs: DataFrame, doc_id: str, text: str, shingle: int, distance: int) -> DataFrame:
    """The fingerprints with two columns of their group: ``component_id``, its smallest
    id, and ``first``, the row that stands for it (known by id and text)."""
    prints = stored(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    # A NULL id comes last, so it stands for a group only where no row has an id.
    row = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "version")
    classes = stored(prints.groupBy("print").agg(F.min(row).alias("first")), "fingerprint-classes")
    roots = connected_components(linked_prints(classes.select("print"), distance))
    placed = (classes.join(roots, F.col("print") == F.col("node"), "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    lowest = placed.groupBy("root").agg(F.min("first").alias("first"))
    groups = placed.select("print", "root").join(lowest, "root").select("print", "first", F.col("first.doc").alias("component_id"))
    return prints.join(groups, "print")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id that links reach from it.

    Texts link if their fingerprints differ in at most ``distance`` bits.  NULL,
    empty and blank texts all have fingerprint 0.  Rows with the same id are
    separate rows with separate fingerprints.  Other columns are not read.
    """
    return grouped_prints(docs, doc_id, text, shingle, distance).select(
        F.col("doc").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def remove_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4,
                           distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest id.

    Rows that share that id are told apart by their text, and of rows that
    repeat both, one stays.  A row with a NULL id stays only if its whole group
    has none."""
    groups = grouped_prints(docs, doc_id, text, shingle, distance)
    kept = groups.select(F.col("first.doc").alias("doc"), F.col("first.version").alias("version")).distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[doc_id].alias("own"), F.xxhash64(docs[text]).alias("hash"))
    same = rows["own"].eqNullSafe(kept["doc"]) & (rows["hash"] == kept["version"])
    return rows.join(kept, same).dropDuplicates(["doc", "version"]).select("row.*")
