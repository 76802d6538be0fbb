"""Reading what may not be there yet."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A path without files: missing, or a Parquet folder in which nothing is written yet.
ABSENT = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def if_exists(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The result of ``read``, or None if its path does not exist.  Every other failure goes on."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in ABSENT:
            raise
        return None


def files_version(spark: SparkSession, paths: list[str]) -> int:
    """A number that changes when a file under ``paths`` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return hash(tuple(row))
