"""The nine raw exports.

Exports arrive either as CSV files (the marketplace's own dump format) or as
Parquet files with the same all-text columns.  Both are bound to the declared
raw columns by name, never by position.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfin.sources.csv_blocks import csv_headers, csv_lines, csv_records
from marketfin.sources.files import if_exists
from marketfin.sources.schemas import TABLES

# Export name of each raw table, and the raw-layer table it loads into.
RAW_TABLES: dict[str, str] = {
    "raw_orders": "raw.orders",
    "raw_order_payments": "raw.order_payments",
    "raw_order_items": "raw.order_items",
    "raw_customers": "raw.customers",
    "raw_geolocation": "raw.geolocation",
    "raw_order_reviews": "raw.order_reviews",
    "raw_products": "raw.products",
    "raw_sellers": "raw.sellers",
    "raw_category_translation": "raw.product_category_translation",
}

# The marketplace's own names for exports whose file is not called like the table.
FILE_NAMES = {export: export.removeprefix("raw_") for export in RAW_TABLES}

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def bind_by_name(df: DataFrame, table: str) -> DataFrame:
    """Select the declared raw columns of ``table`` by name, as text.

    Header order does not matter; a declared column missing from the input
    is an error.
    """
    declared = [f.name for f in TABLES[table].fields]
    missing = [c for c in declared if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: columns {missing} missing from the export header")
    return df.select(*[F.col(c).cast("string").alias(c) for c in declared])


def _positions(header: str, table: str) -> list[int] | None:
    """Where a header line has the declared columns of ``table``; None if one is missing."""
    names = [name.strip() for name in next(csv.reader([header.lstrip("\ufeff").rstrip("\r")]), [])]
    declared = [f.name for f in TABLES[table].fields]
    return [names.index(c) for c in declared] if set(declared) <= set(names) else None


def _bound(records: DataFrame, headers: list[str], table: str, multi_line: bool) -> DataFrame:
    """Parse ``record`` and select the declared columns by the row's own ``header``."""
    known = {h: _positions(h, table) for h in headers}
    if bare := [h for h, places in known.items() if places is None]:
        raise ValueError(f"{table}: columns are missing from the export header {bare[0][:200]!r}")
    width = max([max(places) + 1 for places in known.values()], default=1)
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "encoding", "inferSchema")}
    fields = F.from_csv("record", ", ".join(f"c{i} string" for i in range(width)), dict(options, multiLine=str(multi_line).lower()))
    parsed = records.select("header", fields.alias("f"))

    def pick(column: int) -> Column:
        found = F.lit(None).cast("string")
        for header, places in known.items():
            found = F.when(F.col("header") == header, F.col(f"f.c{places[column]}")).otherwise(found)
        return found

    return parsed.select(*[pick(i).alias(f.name) for i, f in enumerate(TABLES[table].fields)])


def read_raw_csv(spark: SparkSession, path: str | list[str], table: str, multi_line: bool = True) -> DataFrame:
    """Read one CSV export: a file, a folder or a list of files.

    Every file is bound by its own header, its first line, in which names may be
    quoted.  A file without the declared columns is an error.

    Quoted fields may hold commas, doubled quotes and line breaks; an empty
    field, quoted or not, becomes NULL; nothing is trimmed.  In files whose lines
    end in CR LF, line breaks inside fields become LF.  Large files are
    split across tasks (see ``csv_records``); their lines are shuffled for it only
    if a field holds a line break.  With ``multi_line=False`` a quote that is left
    open ends with its line.
    """
    lines = csv_lines(spark, path)
    by_file = csv_headers(lines)
    found = by_file.groupBy("header").agg(F.count("file").alias("files"), F.max("broken").alias("broken")).collect()
    headers = [r["header"] for r in found]
    if empty := len(lines.inputFiles()) - sum(r["files"] for r in found):
        raise ValueError(f"{table}: {empty} export files have no header; all columns are missing")
    # One row for each file: no more than the list of files that Spark's driver holds anyway.
    records = csv_records(lines, multi_line and any(r["broken"] for r in found)).join(F.broadcast(by_file), "file")
    records = records.where(~F.col("line").eqNullSafe(F.col("header_line")))
    breaks = F.when(F.col("header").endswith("\r"), F.replace("record", F.lit("\r\n"), F.lit("\n"))).otherwise(F.col("record"))
    return _bound(records.withColumn("record", breaks), headers, table, multi_line)


@dataclass(frozen=True)
class RawTables:
    """The nine raw tables as DataFrames, by raw-layer name."""

    orders: DataFrame
    order_payments: DataFrame
    order_items: DataFrame
    customers: DataFrame
    geolocation: DataFrame
    order_reviews: DataFrame
    products: DataFrame
    sellers: DataFrame
    product_category_translation: DataFrame

    def by_export_name(self) -> dict[str, DataFrame]:
        return {export: getattr(self, table.split(".", 1)[1]) for export, table in RAW_TABLES.items()}

    @staticmethod
    def from_export_names(frames: dict[str, DataFrame]) -> "RawTables":
        return RawTables(**{table.split(".", 1)[1]: frames[export] for export, table in RAW_TABLES.items()})


def load_raw_tables(spark: SparkSession, folder: str, fmt: str = "parquet",
                    single_line: frozenset[str] | set[str] = frozenset()) -> RawTables:
    """Load the nine exports from ``folder``.

    Each export is ``<export name>.parquet`` or ``<export name>.csv`` (a file
    or a folder of part files).  CSV exports may also carry the marketplace's
    own names, without ``raw_``.  ``single_line`` names the exports whose
    fields hold no line breaks: Spark can split their CSV files across tasks.
    """
    def load(export: str) -> DataFrame:
        table, path = RAW_TABLES[export], f"{folder.rstrip('/')}/{export}.{fmt}"
        if fmt != "csv":
            # Parquet resolves columns by name, so declaring the all-text
            # schema binds by name and spares a footer-reading job per table.
            return spark.read.schema(TABLES[table]).parquet(path)
        if if_exists(lambda: spark.read.text(path)) is None:
            path = f"{folder.rstrip('/')}/{FILE_NAMES[export]}.csv"
        return read_raw_csv(spark, path, table, multi_line=export not in single_line)

    # Each CSV export first looks for its headers, all of them at once.
    with ThreadPoolExecutor(max_workers=len(RAW_TABLES)) as pool:
        frames = dict(zip(RAW_TABLES, pool.map(load, RAW_TABLES)))
    return RawTables.from_export_names(frames)


def ingest_raw(spark: SparkSession, source_dir: str, warehouse, fmt: str = "csv",
               single_line: frozenset[str] | set[str] = frozenset()) -> DataFrame:
    """Load the nine exports into the raw layer of ``warehouse``.

    Each table is written whole, replacing what an earlier run wrote, so a
    rerun never accumulates rows.  Returns one row per export:
    ``table_name`` (the export name) and ``row_count`` as loaded.
    """
    raw = load_raw_tables(spark, source_dir, fmt, single_line)
    counts = []
    for export, table in RAW_TABLES.items():
        layer, name = table.split(".", 1)
        warehouse.write(raw.by_export_name()[export], layer, name)
        counts.append(warehouse.read(layer, name, TABLES[table])
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(export).alias("table_name"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
