"""Keep one row per key, chosen deterministically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_row_per_key(df: DataFrame, keys: Sequence[str],
                      order: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` value (NULL is a key value of its own).

    The surviving row is the one whose ``order`` columns (by default every
    other column, in table order) are smallest, compared ascending with NULL
    last.  Rows equal on every column are interchangeable, so the result is
    the same however the input is partitioned.

    Spark plans ``row_number() == 1`` with a partial ``WindowGroupLimit``
    before the shuffle, so each map task forwards at most one row per key and
    a key repeated millions of times does not overload one reducer.
    """
    keys = list(keys)
    order = list(order) if order is not None else [c for c in df.columns if c not in keys]
    ordering = [F.col(c).asc_nulls_last() for c in order] or [F.lit(1)]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return (df.withColumn("_row", F.row_number().over(window))
              .where(F.col("_row") == 1)
              .drop("_row"))
