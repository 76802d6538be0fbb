"""Raw rows that cleaning leaves out, each with its reason.

Every raw row gets the first outcome that fits: ``missing_id``, ``duplicate``
(another row of its key was kept), ``invalid_value``, or ``kept``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfin.functions.parse import is_blank_id, parse_number
from marketfin.plans.clean import ORDER_STATUSES, PAYMENT_TYPES, REVIEW_SCORES
from marketfin.sources.raw import RawTables
from marketfin.sources.warehouse import Warehouse


#: Copies of one row that a task writes at a time.
LOT = 100_000


def row_outcomes(raw: DataFrame, keys: list[str], id_column: str, valid: Column) -> DataFrame:
    """``raw`` with ``outcome``, one row per raw row.

    Identical rows are counted before rows of a key are compared, so a row
    repeated many times is one row in the comparison."""
    columns = raw.columns
    distinct = raw.groupBy(*columns).agg(F.count("*").alias("_copies"))
    others = [F.col(c).asc_nulls_last() for c in columns if c not in keys]
    # Rows without an id are no candidates; their own columns spread them over the tasks.
    blank = is_blank_id(id_column)
    spread = F.when(blank, F.xxhash64(*columns)).otherwise(0)
    place = F.row_number().over(Window.partitionBy(*keys, spread).orderBy(*others))
    judged = distinct.withColumn("_place", place).withColumn(
        "_best", F.when(blank, "missing_id").when(F.col("_place") > 1, "duplicate")
        .when(~F.coalesce(valid, F.lit(False)), "invalid_value").otherwise("kept"))
    # Copies are dealt out in bounded lots, so a row that is repeated very often is written by many tasks.
    # The lots are small before they are unpacked; with a stated number of tasks Spark does not merge them again.
    tasks = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lots = (judged.withColumn("_lot", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / LOT))))
            .repartition(tasks, "_lot", *columns))
    first = F.col("_lot") * LOT + 1
    copies = F.transform(F.sequence(first, F.least("_copies", first + LOT - 1)), lambda i: F.when(
        (i > 1) & (F.col("_best") != "missing_id"), "duplicate").otherwise(F.col("_best")))
    return lots.select(*columns, F.explode(copies).alias("outcome"))


def quarantine_rejected_rows(raw: RawTables, warehouse: Warehouse) -> DataFrame:
    """Write every row that cleaning leaves out to ``warehouse`` (layer
    ``quarantine``, one table per export) and count rows by table and outcome.

    The new quarantine replaces the published one when it is complete."""
    known = [
        ("raw_orders", raw.orders, ["order_id"], "order_id", F.col("order_status").isin(*ORDER_STATUSES)),
        ("raw_order_payments", raw.order_payments, ["order_id", "payment_sequential"], "order_id",
         F.col("payment_type").isin(*PAYMENT_TYPES)),
        ("raw_order_items", raw.order_items, ["order_id", "order_item_id"], "order_id", parse_number("price") > 0),
        ("raw_customers", raw.customers, ["customer_id"], "customer_id", F.lit(True)),
        ("raw_order_reviews", raw.order_reviews, ["review_id", "order_id"], "order_id",
         F.col("review_score").isin(*REVIEW_SCORES)),
    ]
    counts = []
    for name, table, keys, id_column, valid in known:
        judged = row_outcomes(table, keys, id_column, valid).withColumn("table_name", F.lit(name))
        warehouse.write(judged.where("outcome != 'kept'"), "quarantine", name)
        rejected = warehouse.read("quarantine", name, judged.schema).groupBy("table_name", "outcome").agg(
            F.count("*").alias("row_count"))
        total = table.agg(F.count("*").alias("n"))
        kept = total.select(F.lit(name).alias("table_name"), F.lit("kept").alias("outcome"), (F.col("n") - F.coalesce(
            rejected.agg(F.sum("row_count")).scalar(), F.lit(0))).alias("row_count")).where("row_count > 0")
        counts.append(rejected.union(kept))
    warehouse.publish()
    return reduce(DataFrame.union, counts)
