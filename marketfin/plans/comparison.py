"""What changed in the marts from one refresh to another.

Both versions of a mart are joined once by their key.  Counts per column say how
much a refresh restated, and a table of differences explains every figure that
came, went or changed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketfin.sources.schemas import TABLES
from marketfin.sources.warehouse import Warehouse

#: The key of each mart.  NULL is a key value like any other.
KEYS = {
    "mart.payment_summary": ["payment_type", "installment_bucket", "year", "month"],
    "mart.high_value_customers": ["customer_unique_id", "customer_state"],
    "mart.geo_payment": ["customer_state", "payment_type"],
    "mart.installment_impact": ["installment_bucket"],
    "mart.revenue_concentration": ["customer_unique_id", "customer_state"],
    "mart.payment_distribution": ["payment_type"],
    "mart.revenue_leakage": ["order_status", "payment_type"],
}
#: Columns from quantile sketches, which may differ between equal inputs.
APPROXIMATE = {"avg_lat", "avg_lng", "p10", "p25", "p50_median", "p75", "p90"}

OUTCOMES = ("added", "dropped", "changed")


def _equal(old: Column, new: Column, text: bool) -> Column:
    """Whether two values agree; numbers may differ by 1e-12 of the larger."""
    if text:
        return old.eqNullSafe(new)
    return F.coalesce(F.abs(old - new) <= F.greatest(F.abs(old), F.abs(new)) * 1e-12, old.isNull() & new.isNull())


def compare_tables(old: DataFrame, new: DataFrame, keys: list[str], skip: set[str] = frozenset()) -> DataFrame:
    """One row per key of either table: ``key`` (a map to text) and ``values``, an array with
    ``column``, ``old``, ``new`` (as text) and ``outcome`` for every other column."""
    a = old.select(F.lit(True).alias("_in_old"), *[F.col(c).alias(f"_old_{c}") for c in old.columns])
    b = new.select(F.lit(True).alias("_in_new"), *[F.col(c).alias(f"_new_{c}") for c in new.columns])
    same_key = reduce(lambda x, y: x & y, [a[f"_old_{k}"].eqNullSafe(b[f"_new_{k}"]) for k in keys])
    values = []
    for c in [c for c in new.columns if c not in keys and c not in skip]:
        before, after = F.col(f"_old_{c}"), F.col(f"_new_{c}")
        outcome = (F.when(F.col("_in_old").isNull(), "added").when(F.col("_in_new").isNull(), "dropped")
                   .when(_equal(before, after, isinstance(new.schema[c].dataType, StringType)), "unchanged").otherwise("changed"))
        values.append(F.struct(F.lit(c).alias("column"), before.cast("string").alias("old"), after.cast("string").alias("new"),
                               outcome.alias("outcome")))
    key = F.create_map(*[x for k in keys for x in (F.lit(k), F.when(
        F.col("_in_new"), F.col(f"_new_{k}")).otherwise(F.col(f"_old_{k}")).cast("string"))])
    return a.join(b, same_key, "full").select(key.alias("key"), F.array(*values).alias("values"))


def compare_refreshes(spark: SparkSession, warehouse_root: str, old: str, new: str, differences: str) -> DataFrame:
    """Compare the marts of two refreshes, named by their ids.

    Returns one row per mart and column outside its key: in how many keys its value
    was ``added``, ``dropped``, ``changed`` or left ``unchanged``.  Columns that
    may be approximate are left out.  Every value that did not stay is written to
    the new folder ``differences``: ``table_name``, ``key``, ``column``, ``outcome``,
    ``old`` and ``new``.
    """
    versions = Warehouse(spark, warehouse_root, old), Warehouse(spark, warehouse_root, new)

    def compare(table: str) -> DataFrame:
        layer, name = table.split(".")
        before, after = (wh.read(layer, name, TABLES[table]) for wh in versions)
        folder = f"{differences.rstrip('/')}/{name}"
        moved = (compare_tables(before, after, KEYS[table], APPROXIMATE)
                 .select("key", F.explode(F.filter("values", lambda v: v["outcome"] != "unchanged")).alias("v"))
                 .select(F.lit(table).alias("table_name"), "key", "v.*"))
        moved.write.parquet(folder)
        # Counted from what was written, so that the two versions are joined only once.
        columns = [c for c in TABLES[table].names if c not in KEYS[table] and c not in APPROXIMATE]
        counts = spark.read.schema(moved.schema).parquet(folder).agg(*[F.struct(F.lit(c).alias("column_name"), *[
            F.count_if((F.col("column") == c) & (F.col("outcome") == o)).alias(o) for o in OUTCOMES]).alias(c) for c in columns])
        rows = after.agg(F.count(F.lit(1))).scalar()
        return counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*columns))).withColumn(
            "unchanged", rows - F.col("added") - F.col("changed"))

    with ThreadPoolExecutor(max_workers=len(KEYS)) as pool:
        return reduce(DataFrame.unionByName, pool.map(compare, KEYS))
