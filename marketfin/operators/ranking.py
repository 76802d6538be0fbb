"""Global ranks, running totals and exact order statistics without a
single-partition sort.

A window with an ORDER BY and no PARTITION BY makes Spark move every row to
one task.  Here the rows are range-partitioned on the full sort order
instead: each range partition is a contiguous slice of the global order, so
ranks and running sums are computed inside each slice and then shifted by the
row count and total of all earlier slices.  The sliced rows are checkpointed
(to the folder named by ``spark.checkpoint.dir``) so that every use sees the
same slices; this also cuts the lineage there.  Those per-slice figures form a
table with one row per slice, which is small by construction and is broadcast
back.  Because the sort order includes tie-breakers, one value shared by a
third of all rows is still cut across many slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _slices(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(1, int(conf))


def ranked_running_total(df: DataFrame, order: Sequence[Column], value: str,
                         partitions: int | None = None,
                         rank_col: str = "rank", running_col: str = "running",
                         count_col: str = "row_count", total_col: str = "grand_total",
                         more: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add a global 1-based rank, a running sum of ``value`` in rank order,
    the total row count and the grand total of ``value`` to every row.

    ``more`` names further columns to sum, each with the names of its running
    sum and its grand total.

    ``order`` must be a total order (ties broken down to a unique key) for the
    ranks to be deterministic.  NULL values add nothing to the sums.
    """
    order = list(order)
    sums = {value: (running_col, total_col), **(more or {})}
    n = _slices(df, partitions)
    # Range bounds come from sampling the input, and the order in which
    # shuffled rows arrive is not fixed, so two evaluations of the same range
    # repartition may cut different slices.  The slice ranks and the slice
    # totals below must see the same slices, so the sliced rows are written
    # once to the session's checkpoint folder and both read that copy.  (A
    # repartition with an explicit count is never coalesced by adaptive
    # execution, so the partition id is the slice index.)
    sliced = (df.repartitionByRange(n, *order)
                .withColumn("_slice", F.spark_partition_id())
                .checkpoint(eager=True))
    in_slice = Window.partitionBy("_slice").orderBy(*order)
    so_far = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = sliced.withColumns({
        "_rank_in_slice": F.row_number().over(in_slice),
        **{f"_in_slice_{c}": F.sum(c).over(so_far) for c in sums}})
    # One row per slice: bounded by the slice count, never by the data.
    per_slice = sliced.groupBy("_slice").agg(
        F.count(F.lit(1)).alias("_slice_rows"), *[F.sum(c).alias(f"_slice_{c}") for c in sums])
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = per_slice.select(
        "_slice",
        F.coalesce(F.sum("_slice_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_slice_rows").over(everything).cast("long").alias(count_col),
        *[F.sum(f"_slice_{c}").over(earlier).alias(f"_before_{c}") for c in sums],
        *[F.sum(f"_slice_{c}").over(everything).alias(whole) for c, (_, whole) in sums.items()])
    joined = local.join(F.broadcast(offsets), "_slice")
    # NULL until the first value.
    running = {name: F.coalesce(F.col(f"_before_{c}") + F.col(f"_in_slice_{c}"), f"_before_{c}", f"_in_slice_{c}")
               for c, (name, _) in sums.items()}
    return (joined.withColumns({rank_col: (F.col("_rows_before") + F.col("_rank_in_slice")).cast("long"), **running})
            .drop("_slice", "_rank_in_slice", "_rows_before", *[f"_{part}_{c}" for c in sums for part in ("in_slice", "before")]))


def lower_quantile(df: DataFrame, column: str, q: float,
                   alias: str = "threshold", exact: bool = True,
                   accuracy: int = 10000, partitions: int | None = None) -> DataFrame:
    """A one-row DataFrame holding the lower ``q``-quantile of ``column``.

    The lower quantile is the smallest value with at least ``q`` of the
    non-NULL values at or below it, i.e. the value of ascending rank
    max(⌈q·n⌉, 1); it is always an observed value and never interpolated.
    The result is NULL when there is no non-NULL value.

    ``exact=True`` counts each distinct value once (a partial aggregation,
    so repeated values cost nothing) and range-partitions the distinct
    values into slices.  The count, minimum and maximum of every slice (one
    row per slice) locate the slice holding rank ⌈q·n⌉; that slice's bounds
    and the rank inside it form a one-row bracket, which is broadcast, and
    only the distinct values inside the bracket are ranked.  The range
    partition is evaluated once, so nothing depends on how it was sampled.
    ``exact=False`` uses Spark's mergeable quantile sketch, whose rank error
    is at most n / ``accuracy``.
    """
    values = df.where(F.col(column).isNotNull())
    if not exact:
        return values.agg(F.percentile_approx(column, q, accuracy).alias(alias))
    counts = values.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    slices = (counts.repartitionByRange(_slices(df, partitions), F.col("_v").asc())
              .withColumn("_slice", F.spark_partition_id())
              .groupBy("_slice")
              .agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.sum("_c").alias("_in_slice")))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = slices.select(
        "_lo", "_hi", "_in_slice",
        F.coalesce(F.sum("_in_slice").over(before), F.lit(0)).alias("_before"),
        F.sum("_in_slice").over(Window.partitionBy()).alias("_n"))
    target = F.greatest(F.ceil(F.col("_n").cast("decimal(20,0)") * F.lit(repr(float(q))).cast("decimal(20,18)")),
                        F.lit(1))
    # At most one row: the slice whose cumulative count first reaches the target.
    bracket = placed.where((F.col("_before") < target) & (target <= F.col("_before") + F.col("_in_slice"))) \
                    .select("_lo", "_hi", (target - F.col("_before")).alias("_k"))
    inside = counts.join(F.broadcast(bracket), (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    # One slice's distinct values: bounded by the slice size, not the data.
    running = Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_cum", F.sum("_c").over(running))
    hit = ranked.where((F.col("_cum") - F.col("_c") < F.col("_k")) & (F.col("_k") <= F.col("_cum")))
    # A global aggregate always yields exactly one row, NULL when empty.
    return hit.agg(F.max("_v").alias(alias))


def lower_quantile_value(df: DataFrame, column: str, q: float, exact: bool = True,
                         accuracy: int = 10000) -> Column:
    """``lower_quantile`` as a scalar subquery column.

    Spark computes the subquery once, before the query that uses it, and
    drops it altogether when no output column depends on it.
    """
    return lower_quantile(df, column, q, exact=exact, accuracy=accuracy).scalar()
