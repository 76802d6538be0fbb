"""Running totals maintained from raw exports read as streams.

Each micro-batch's changes (see ``keyed``) are cleaned with the same column
expressions as the batch jobs, aggregated, and added to the previous version
of a small totals table; the sum is written as a new version named after the
batch id.  A replayed batch starts again from the version before it and
overwrites its own version, so restarts never count a change twice.  The
totals table has one row per group (payment type, or day and status), so
each batch's work is proportional to the batch, not to the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketfin.functions.calendar import utc_date
from marketfin.functions.numeric import money
from marketfin.functions.parse import is_blank_id, parse_number, parse_timestamp
from marketfin.plans.clean import ORDER_STATUSES, PAYMENT_TYPES
from marketfin.sources.files import if_exists
from marketfin.sources.raw import RAW_TABLES, bind_by_name
from marketfin.sources.schemas import TABLES, conform_columns
from marketfin.streaming.keyed import best_row_changes

PAYMENT_TOTALS = "payment_type string, total_transactions bigint, total_payment_value double"
DAILY_STATUS = "purchase_date date, order_status string, orders bigint"

# Key state grows with the number of keys ever seen, so it is kept on disk.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class VersionedTotals:
    """Small totals table stored as one Parquet version per batch id."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str], measures: list[str]):
        self.spark, self.root, self.keys, self.measures = spark, root.rstrip("/"), keys, measures

    def _versions(self) -> DataFrame | None:
        return if_exists(lambda: self.spark.read.parquet(self.root))

    def latest(self, before: int | None = None) -> DataFrame | None:
        versions = self._versions()
        if versions is None:
            return None
        if before is not None:
            versions = versions.where(F.col("v") < before)
        newest = versions.agg(F.max("v").alias("v")).first()["v"]
        if newest is None:
            return None
        return versions.where(F.col("v") == newest).drop("v")

    def _version(self, batch_id: int) -> DataFrame | None:
        return if_exists(lambda: self.spark.read.parquet(f"{self.root}/v={batch_id}"))

    def add(self, delta: DataFrame, batch_id: int) -> None:
        # Every batch writes a version, so the previous one is normally
        # batch_id − 1; reading it directly keeps each batch's cost
        # independent of how many batches came before.  Only the first batch
        # (or one after a gap) scans for the newest older version.
        previous = self._version(batch_id - 1) if batch_id > 0 else None
        if previous is None:
            previous = self.latest(before=batch_id)
        combined = delta if previous is None else previous.unionByName(delta)
        summed = combined.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])
        summed.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")


def _read_stream(spark: SparkSession, source_dir: str, export: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(TABLES[RAW_TABLES[export]])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return bind_by_name(reader.parquet(source_dir), RAW_TABLES[export])


def _start(changes: DataFrame, fold: Callable[[DataFrame, int], None], checkpoint_dir: str,
           name: str, available_now: bool) -> StreamingQuery:
    """Start the stream; its state lies on disk unless the session names another store."""
    conf = changes.sparkSession.conf
    if conf.get(STATE_STORE, None) is None:
        conf.set(STATE_STORE, ON_DISK)
    writer = (changes.writeStream.queryName(name)
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(fold))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="1 minute")).start()


def payment_type_totals_store(spark: SparkSession, state_root: str) -> VersionedTotals:
    return VersionedTotals(spark, f"{state_root.rstrip('/')}/totals", ["payment_type"],
                           ["total_transactions", "_value_sum", "_values"])


def start_payment_type_totals(spark: SparkSession, source_dir: str, state_root: str,
                              available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Maintain transactions and revenue per payment type over the cleaned
    payments of raw payment files (Parquet, all text) landing in
    ``source_dir``.  A later, smaller duplicate of a key replaces the
    earlier row's contribution."""
    store = payment_type_totals_store(spark, state_root)
    changes = best_row_changes(_read_stream(spark, source_dir, "raw_order_payments", max_files),
                               ["order_id", "payment_sequential"])

    def fold(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(~is_blank_id("order_id") & F.col("payment_type").isin(*PAYMENT_TYPES))
        value = parse_number("payment_value")
        delta = valid.groupBy("payment_type").agg(
            F.sum("_sign").cast("long").alias("total_transactions"),
            F.coalesce(F.sum(F.col("_sign") * money(value)), F.lit(0).cast("decimal(38,10)")).alias("_value_sum"),
            F.sum(F.when(value.isNotNull(), F.col("_sign")).otherwise(0)).cast("long").alias("_values"))
        store.add(delta, batch_id)

    return _start(changes, fold, f"{state_root.rstrip('/')}/checkpoint", "payment_type_totals", available_now)


def payment_type_totals(spark: SparkSession, state_root: str) -> DataFrame:
    """The current totals: one row per type with at least one payment."""
    latest = payment_type_totals_store(spark, state_root).latest()
    if latest is None:
        return spark.createDataFrame([], PAYMENT_TOTALS)
    out = latest.where(F.col("total_transactions") > 0).select(
        "payment_type", "total_transactions",
        F.when(F.col("_values") > 0, F.col("_value_sum")).cast("double").alias("total_payment_value"))
    return conform_columns(out, PAYMENT_TOTALS)


def daily_status_store(spark: SparkSession, state_root: str) -> VersionedTotals:
    return VersionedTotals(spark, f"{state_root.rstrip('/')}/totals", ["purchase_date", "order_status"],
                           ["orders"])


def start_daily_order_status_counts(spark: SparkSession, source_dir: str, state_root: str,
                                    available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Maintain cleaned orders per UTC purchase day and status over raw
    order files landing in ``source_dir``.  No watermark drops late rows:
    a late order updates its own day whenever it arrives, and the key state
    is kept for exact deduplication."""
    store = daily_status_store(spark, state_root)
    changes = best_row_changes(_read_stream(spark, source_dir, "raw_orders", max_files), ["order_id"])

    def fold(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(~is_blank_id("order_id") & F.col("order_status").isin(*ORDER_STATUSES))
        delta = (valid.withColumn("purchase_date", utc_date(parse_timestamp("order_purchase_timestamp")))
                 .groupBy("purchase_date", "order_status")
                 .agg(F.sum("_sign").cast("long").alias("orders")))
        store.add(delta, batch_id)

    return _start(changes, fold, f"{state_root.rstrip('/')}/checkpoint", "daily_order_status_counts",
                  available_now)


def daily_order_status_counts(spark: SparkSession, state_root: str) -> DataFrame:
    latest = daily_status_store(spark, state_root).latest()
    if latest is None:
        return spark.createDataFrame([], DAILY_STATUS)
    return conform_columns(latest.where(F.col("orders") > 0), DAILY_STATUS)
