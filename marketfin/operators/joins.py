"""Joins that stay balanced when the join key is often NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD = 1024


def left_join_spread_nulls(left: DataFrame, right: DataFrame, key: str,
                           right_columns: Sequence[str],
                           spread_by: Sequence[str] | None = None) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``, adding ``right_columns``.

    A NULL key never matches, but a hash join still sends every NULL-key row
    to the same reducer.  Rows with a NULL key are given a join value that no
    right row can carry (a flag the right side never has, plus a spread
    derived from the row), so they are distributed evenly and come back with
    NULL right columns.  ``right`` must be unique on ``key``.

    ``spread_by`` names the left columns hashed for the spread (by default
    all); naming only a row key keeps other columns prunable.
    """
    spread_cols = list(spread_by) if spread_by else left.columns
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in spread_cols]), F.lit(_SPREAD))
    keyed_left = (left
                  .withColumn("_jk_null", F.col(key).isNull())
                  .withColumn("_jk", F.coalesce(F.col(key), spread.cast("string"))))
    keyed_right = right.select(
        F.lit(False).alias("_jr_null"), F.col(key).alias("_jr"),
        *[F.col(c) for c in right_columns]).where(F.col("_jr").isNotNull())
    joined = keyed_left.join(
        keyed_right,
        (keyed_left["_jk_null"] == keyed_right["_jr_null"]) & (keyed_left["_jk"] == keyed_right["_jr"]),
        "left")
    return joined.drop("_jk_null", "_jk", "_jr_null", "_jr")
