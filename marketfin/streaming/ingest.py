"""Load raw CSV exports into the raw tables as files arrive.

The stream tracks file *paths* only (the ``binaryFile`` source, whose file
contents are never read because only the path is selected).  Each
micro-batch groups its new files by header, so that each file's own header
binds its columns, reads each group once, and writes them into a folder
named after the batch id.  A batch replayed after a failure rewrites the
same folder, and the stream's checkpoint records which files each batch
took, so every file is loaded exactly once however often the stream stops.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketfin.sources.files import if_exists
from marketfin.sources.raw import RAW_TABLES, read_raw_csv
from marketfin.sources.schemas import TABLES


# The fixed schema of Spark's binaryFile source; only ``path`` is read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _load_batch(export: str, table_root: str):
    table = RAW_TABLES[export]

    def load(batch: DataFrame, batch_id: int) -> None:
        # File paths of this batch only: bounded by maxFilesPerTrigger.
        paths = sorted(r["path"] for r in batch.select("path").collect())
        if not paths:
            return
        read_raw_csv(batch.sparkSession, [unquote(p) for p in paths], table).write.mode("overwrite").parquet(f"{table_root}/batch={batch_id}")

    return load


def start_raw_ingest(spark: SparkSession, landing_dir: str, export: str, raw_root: str,
                     checkpoint_dir: str, available_now: bool = True,
                     max_files_per_trigger: int | None = 1000,
                     processing_time: str = "1 minute") -> StreamingQuery:
    """Start loading the CSV files of ``<landing_dir>/<export>/*/`` (one
    folder per delivery) into ``<raw_root>/<export>``.

    With ``available_now`` the query processes the files present and stops;
    otherwise it polls every ``processing_time``.  ``max_files_per_trigger``
    bounds the files (and so the path list) one micro-batch handles.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(f"{landing_dir.rstrip('/')}/{export}/*").select("path")
    writer = (files.writeStream
              .queryName(f"ingest_{export}")
              .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{export}")
              .foreachBatch(_load_batch(export, f"{raw_root.rstrip('/')}/{export}")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingest_available(spark: SparkSession, landing_dir: str, raw_root: str, checkpoint_dir: str,
                     exports=tuple(RAW_TABLES)) -> None:
    """Load every file that has landed so far, for each export, and wait.

    The exports' streams run concurrently, sharing the cluster."""
    running = [start_raw_ingest(spark, landing_dir, e, raw_root, checkpoint_dir) for e in exports]
    for query in running:
        query.awaitTermination()


def read_ingested(spark: SparkSession, raw_root: str, export: str) -> DataFrame:
    """The raw table loaded so far: declared columns only, all text."""
    columns = [f.name for f in TABLES[RAW_TABLES[export]].fields]
    path = f"{raw_root.rstrip('/')}/{export}"
    loaded = if_exists(lambda: spark.read.parquet(path))
    return spark.createDataFrame([], TABLES[RAW_TABLES[export]]) if loaded is None else loaded.select(*columns)


def ingested_row_counts(spark: SparkSession, raw_root: str, exports=tuple(RAW_TABLES)) -> DataFrame:
    """One row per raw table: ``table_name`` and ``row_count`` loaded so far."""
    parts = [read_ingested(spark, raw_root, e).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(e).alias("table_name"), "row_count") for e in exports]
    return reduce(DataFrame.unionByName, parts)
