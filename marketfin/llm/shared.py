"""What the operators share: stored intermediate tables and bounded samples."""

from __future__ import annotations

import tempfile
import uuid
from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfin.session import checkpoint_root

#: Hashed keys are compared with a share of this many values, so a share may be tiny: the table may have any size.
BUCKETS = 1 << 53


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every machine must reach.

    A session on a local master without that setting gets a temporary folder."""
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        root = tempfile.mkdtemp(prefix="marketfin-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then neither repeat the work nor depend on the executors that
    did it."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(df: DataFrame, key: Column, rows: int, total: int) -> DataFrame:
    """About ``rows`` of the ``total`` rows of ``df``, always the same ones: those
    whose hashed ``key`` falls below a share."""
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(BUCKETS)) < BUCKETS * rows // total)


def split_by_crc(key: str, parts: int) -> Column:
    """Remainder of the CRC-32 of ``key``'s text: fixed folds for held-out tests."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def ordered_parts(df: DataFrame, key: str, parts_per_task: int = 4):
    """Cut the value range of the string column ``key`` into parts of like size.

    Returns a function from a string column to the number of its part, which
    rises with the string, and the cut points.  They come from a bounded
    sample (about 10 keys for each part, always the same ones); they decide how
    work is spread and never which rows it covers."""
    parts = parts_per_task * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = sampled(df.select(key), F.col(key), 10 * parts, df.count()).collect()
    keys = sorted(row[0] for row in keys if row[0] is not None)
    cuts = sorted({keys[i] for i in range(0, len(keys), 10)})[1:]

    @F.pandas_udf("int")
    def part(values: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, v) for v in values], dtype="int32")

    return part, cuts
