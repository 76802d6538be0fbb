"""Exploration of the raw exports: counts, schemas, NULLs, duplicates,
value distributions and broken rows.  Everything reads the raw text as is,
without trimming or case folding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfin.sources.raw import RawTables
from marketfin.sources.schemas import conform_columns

SCHEMA_PROFILE_TABLES = ("raw_orders", "raw_order_payments", "raw_order_items", "raw_customers",
                         "raw_order_reviews", "raw_products", "raw_sellers")
NULL_PROFILE_COLUMNS = {
    "raw_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                   "order_delivered_customer_date", "order_estimated_delivery_date"),
    "raw_order_payments": ("order_id", "payment_type", "payment_value", "payment_installments"),
    "raw_order_reviews": ("order_id", "review_score", "review_comment_message"),
    "raw_order_items": ("order_id", "product_id", "seller_id", "price", "freight_value"),
}
REVIEW_SCORES = ("1", "2", "3", "4", "5")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(raw: RawTables) -> DataFrame:
    """Rows of each raw table, repeated and dirty rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("tbl"), "row_count")
             for name, df in raw.by_export_name().items()]
    return conform_columns(_union(parts), "tbl string, row_count bigint")


def schema_profile(raw: RawTables, tables=SCHEMA_PROFILE_TABLES) -> DataFrame:
    """Column name, 1-based position, type and non-NULL count of each
    column, one aggregation per table."""
    frames = raw.by_export_name()
    parts = []
    for name in tables:
        df = frames[name]
        entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                            F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.count(F.col(f.name)).alias("non_null_count"))
                   for i, f in enumerate(df.schema.fields, 1)]
        parts.append(df.agg(F.array(*entries).alias("c")).select(F.explode("c").alias("c"))
                     .select(F.lit(name).alias("table_name"), "c.*"))
    return conform_columns(_union(parts), "table_name string, column_name string, position int, "
                                          "data_type string, non_null_count bigint")


def null_profile(raw: RawTables, columns=None) -> DataFrame:
    """NULL count of selected columns with the table's row count (empty or
    blank text is not NULL)."""
    columns = columns or NULL_PROFILE_COLUMNS
    frames = raw.by_export_name()
    parts = []
    for name, cols in columns.items():
        df = frames[name]
        entries = [F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count"))
                   for c in cols]
        parts.append(df.agg(F.array(*entries).alias("c"), F.count(F.lit(1)).alias("total"))
                     .select(F.lit(name).alias("table_name"), F.explode("c").alias("c"), "total")
                     .select("table_name", "c.*", "total"))
    return conform_columns(_union(parts), "table_name string, column_name string, null_count bigint, total bigint")


def duplicate_profile(raw: RawTables) -> DataFrame:
    """Surplus rows per order id in orders and reviews; NULL ids count as
    surplus."""
    parts = [df.agg(F.count(F.lit(1)).alias("total"), F.count_distinct("order_id").alias("distinct_order_ids"))
             .select(F.lit(label).alias("tbl"), "total", "distinct_order_ids",
                     (F.col("total") - F.col("distinct_order_ids")).alias("duplicates"))
             for label, df in (("orders", raw.orders), ("reviews", raw.order_reviews))]
    return conform_columns(_union(parts), "tbl string, total bigint, distinct_order_ids bigint, duplicates bigint")


def review_score_distribution(raw: RawTables) -> DataFrame:
    out = raw.order_reviews.groupBy("review_score").agg(F.count(F.lit(1)).alias("cnt")).orderBy(
        F.asc_nulls_first("review_score"))
    return conform_columns(out, "review_score string, cnt bigint")


def order_status_distribution(raw: RawTables) -> DataFrame:
    out = raw.orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("cnt")).orderBy(
        F.desc("cnt"), F.asc_nulls_first("order_status"))
    return conform_columns(out, "order_status string, cnt bigint")


def payment_type_distribution(raw: RawTables) -> DataFrame:
    out = raw.order_payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("cnt")).orderBy(
        F.desc("cnt"), F.asc_nulls_first("payment_type"))
    return conform_columns(out, "payment_type string, cnt bigint")


def purchase_date_range(raw: RawTables) -> DataFrame:
    """Earliest and latest purchase text, compared as text, so malformed
    values take part."""
    out = raw.orders.agg(F.min("order_purchase_timestamp").alias("earliest"),
                         F.max("order_purchase_timestamp").alias("latest"))
    return conform_columns(out, "earliest string, latest string")


def orders_without_payments(raw: RawTables) -> DataFrame:
    """Raw order rows (repeats counted) whose id has no raw payment."""
    missing = raw.orders.join(raw.order_payments.select("order_id").distinct(), "order_id", "left_anti")
    return conform_columns(missing.agg(F.count(F.lit(1)).alias("orders_without_payments")),
                           "orders_without_payments bigint")


def orders_without_items(raw: RawTables) -> DataFrame:
    """Raw order rows (repeats counted) whose id has no raw order line."""
    missing = raw.orders.join(raw.order_items.select("order_id").distinct(), "order_id", "left_anti")
    return conform_columns(missing.agg(F.count(F.lit(1)).alias("orders_without_items")),
                           "orders_without_items bigint")


def unexpected_review_scores(raw: RawTables, k: int = 20) -> DataFrame:
    """The ``k`` most frequent score texts outside '1'..'5' (such as text
    shifted into the score by an unquoted line break), ties by text."""
    odd = raw.order_reviews.where(F.col("review_score").isNotNull() & ~F.col("review_score").isin(*REVIEW_SCORES))
    out = odd.groupBy("review_score").agg(F.count(F.lit(1)).alias("cnt")).orderBy(
        F.desc("cnt"), "review_score").limit(k)
    return conform_columns(out, "review_score string, cnt bigint")
