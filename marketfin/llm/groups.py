"""Comparing the rows of a group with each other, whatever its size.

``work_units`` drops groups of one and cuts large groups into blocks; every
pair of blocks is a unit of bounded size that any task can take.  Inside a
task, ``whole_units`` hands out complete units and ``pairs`` their index
pairs, a bounded number at a time.  ``local_roots`` reduces the links found
to one per row, so that output grows with the rows and not with the pairs.

``connected_components`` then joins what the tasks found.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfin.llm.shared import stored

UNIT = ["unit_key", "unit_left", "unit_right"]


def work_units(df: DataFrame, key: str, member: Column, rows: int = 1000) -> DataFrame:
    """Rows of ``df`` whose ``key`` others share, dealt into units and sorted by them.

    A group of more than ``rows`` rows is cut into blocks by the hash of
    ``member``.  The unit (i, j) holds blocks i and j, and ``block`` tells them
    apart; rows of the same block meet in (i, i)."""
    sizes = df.groupBy(F.col(key).alias("unit_key")).agg(F.count("*").alias("unit_rows")).where("unit_rows > 1")
    blocks = F.ceil(F.col("unit_rows") / rows).cast("int")
    met = (df.join(sizes, F.col(key) == F.col("unit_key"))
           .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .withColumn("unit_left", F.least("block", "other"))
           .withColumn("unit_right", F.greatest("block", "other"))
           .drop("other", "unit_rows", *({key} - {"unit_key"})))
    return met.repartition(*UNIT).sortWithinPartitions(*UNIT)


def whole_units(batches: Iterable[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames made of complete units, each with the index of the unit's end for every row."""
    held: pd.DataFrame | None = None

    def ends(frame: pd.DataFrame) -> np.ndarray:
        keys = [frame[c].to_numpy() for c in UNIT]
        new = np.logical_or.reduce([k[1:] != k[:-1] for k in keys]) if len(frame) > 1 else np.zeros(0, bool)
        stops = np.append(np.flatnonzero(new) + 1, len(frame))
        return np.repeat(stops, np.diff(stops, prepend=0))

    for batch in batches:
        frame = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if not len(frame):
            continue
        stop = ends(frame)
        last = int(np.searchsorted(stop, len(frame)))
        held = frame.iloc[last:].reset_index(drop=True)
        if last:
            yield frame.iloc[:last], stop[:last]
    if held is not None and len(held):
        yield held, ends(held)


def pairs(frame: pd.DataFrame, stop: np.ndarray, most: int = 1_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows that their unit has to compare, about ``most`` at a time."""
    at = np.arange(len(stop))
    follow = stop - at - 1
    block, own = frame["block"].to_numpy(), (frame["unit_left"] == frame["unit_right"]).to_numpy()
    for part in np.split(at, np.flatnonzero(np.diff(np.cumsum(follow) // most)) + 1):
        left = np.repeat(part, follow[part])
        if len(left):
            first = np.repeat(np.cumsum(follow[part]) - follow[part], follow[part])
            right = left + 1 + np.arange(len(left)) - first
            keep = own[left] | (block[left] != block[right])
            yield left[keep], right[keep]


def local_roots(rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``rows`` rows, the smallest row index that the given links reach."""
    root = np.arange(rows)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of the links (columns ``a`` and ``b``).

    Nodes with the same root are connected; the root is one of them.  In every
    round each node moves to its first neighbour in an order that changes by
    round, and links between the remaining nodes go on: their number falls by
    a constant factor on any graph, long chains included.  Rounds are written
    to the shared folder, so a lost executor never repeats more than one."""
    links = stored(links.where("a != b").distinct(), "links")
    roots = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node"))
    turn = 0
    while not links.isEmpty():
        rank = (lambda c: F.struct(F.lit(0).alias("o"), F.col(c).alias("n"))) if turn == 0 else (
            lambda c, t=turn: F.struct(F.xxhash64(F.col(c), F.lit(t)).alias("o"), F.col(c).alias("n")))
        ways = links.select("a", "b").union(links.select("b", "a"))
        moves = (ways.groupBy("a").agg(F.min(rank("b")).alias("best"))
                 .select(F.col("a").alias("old"), F.least("best", rank("a"))["n"].alias("new")))
        moves = stored(moves, "moves")
        roots = stored(roots.join(moves, F.col("root") == F.col("old"), "left")
                       .select("node", F.coalesce("new", "root").alias("root")), "roots")
        links = stored(links.join(moves, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
                       .join(moves.select(F.col("old").alias("o"), F.col("new").alias("n")), F.col("b") == F.col("o"))
                       .select("a", F.col("n").alias("b")).where("a != b").distinct(), "links")
        turn += 1
    return roots
