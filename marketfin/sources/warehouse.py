"""A Parquet warehouse that publishes whole refreshes.

Each refresh writes its tables under its own folder, ``<root>/refresh=<id>``, so
a running refresh never touches the tables that readers are using.  Every
finished table gets an entry in the refresh's log, and only tables with an entry
exist: what a stopped run left half written is never read, and the run can be
taken up again.  An entry either names the table's files, or says how the table
differs from that of an earlier refresh: which keys went and which rows came.
Such a table is written in proportion to its changes.

``publish`` adds a numbered commit marker, ``<root>/_commits/<id>``; readers open
the refresh that was published last.  Writing each table and reading it back
also cuts the lineage between layers.
"""

from __future__ import annotations

import threading
import time
import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from marketfin.sources.files import if_exists
from marketfin.sources.schemas import TABLES

LOG = (StructType().add("layer", "string").add("name", "string").add("folder", "string").add("base", "string")
       .add("keys", ArrayType(StringType())).add("depth", "integer"))


def new_refresh_id() -> str:
    """Sortable by start time, unique across concurrent starts."""
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


class Entry(NamedTuple):
    """Where a table is: its rows in ``folder`` and, with a ``base``, those of that earlier refresh but
    for the ``keys`` listed beside the folder.  ``depth`` counts the refreshes that have to be read."""

    layer: str
    name: str
    folder: str | None
    base: str | None
    keys: list[str] | None
    depth: int


class Warehouse:
    """One refresh under ``root``: a new one, or an existing one by its id.

    A table that differs from ``most_parts`` earlier refreshes is written whole
    again, so that reading it stays cheap."""

    def __init__(self, spark: SparkSession, root: str, refresh_id: str | None = None, most_parts: int = 10):
        self.spark = spark
        self.root = root.rstrip("/")
        self.refresh_id = refresh_id or new_refresh_id()
        self.most_parts = most_parts
        self._new = refresh_id is None
        self._entries: dict[tuple[str, str], Entry] | None = None
        self._lock = threading.Lock()

    @property
    def _folder(self) -> str:
        return f"{self.root}/refresh={self.refresh_id}"

    @property
    def written(self) -> dict[tuple[str, str], Entry]:
        """The finished tables, by layer and name."""
        with self._lock:
            if self._entries is None:
                log = None if self._new else if_exists(lambda: self.spark.read.schema(LOG).option(
                    "recursiveFileLookup", "true").parquet(f"{self._folder}/_log"))
                self._entries = {} if log is None else {(r["layer"], r["name"]): Entry(*r) for r in log.collect()}
            return self._entries

    def _finish(self, entry: Entry) -> None:
        held = self.written
        row = self.spark.range(1, numPartitions=1).select(*[
            F.lit(value).cast(field.dataType).alias(field.name) for field, value in zip(LOG.fields, entry)])
        row.write.parquet(f"{self._folder}/_log/{entry.layer}.{entry.name}-{uuid.uuid4().hex[:8]}")
        with self._lock:
            held[entry.layer, entry.name] = entry

    def _place(self, layer: str, name: str) -> str:
        """A new folder for a table's files; one that an earlier attempt began is left alone."""
        return f"{self._folder}/{layer}/{name}/{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, layer: str, name: str, sort_keys: list[str] | None = None) -> None:
        """Write a table of this refresh, replacing an earlier attempt at it.

        ``sort_keys`` orders rows within each file (no shuffle), which keeps
        Parquet min/max statistics tight for later filtered reads.
        """
        if sort_keys:
            df = df.sortWithinPartitions(*sort_keys)
        folder = self._place(layer, name)
        df.write.parquet(folder)
        self._finish(Entry(layer, name, folder, None, None, 0))

    def reuse(self, base: "Warehouse", layer: str, name: str) -> None:
        """Take over a table of the refresh ``base`` as it is."""
        self._finish(base.written[layer, name])

    def write_changes(self, base: "Warehouse", rows: DataFrame, layer: str, name: str, gone: DataFrame | None = None,
                      sort_keys: list[str] | None = None) -> DataFrame:
        """Write a table as that of the refresh ``base`` without the keys in ``gone`` and with ``rows``.

        Returns the written ``rows``.  ``gone`` has some of the table's columns (NULL is a key value like any
        other); without it, rows are only added."""
        depth = base.written[layer, name].depth + 1
        if depth > self.most_parts:
            older = base.read(layer, name, rows.schema)
            older = older if gone is None else without(older, gone)
            self.write(older.unionByName(rows), layer, name, sort_keys)
            return rows
        folder = self._place(layer, name)
        (rows.sortWithinPartitions(*sort_keys) if sort_keys else rows).write.parquet(f"{folder}/rows")
        if gone is not None:
            gone.distinct().write.parquet(f"{folder}/gone")
        self._finish(Entry(layer, name, folder, base.refresh_id, gone and gone.columns, depth))
        return self.spark.read.schema(rows.schema).parquet(f"{folder}/rows")

    def read(self, layer: str, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a finished table; a known ``schema`` spares the footer-reading
        job that schema inference would run."""
        if (layer, name) not in self.written:
            raise ValueError(f"refresh {self.refresh_id} has no finished table {layer}.{name}")
        entry = self.written[layer, name]
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        if entry.base is None:
            return reader.parquet(entry.folder)
        older = Warehouse(self.spark, self.root, entry.base).read(layer, name, schema)
        if entry.keys:
            keys = StructType([older.schema[k] for k in entry.keys])
            older = without(older, self.spark.read.schema(keys).parquet(f"{entry.folder}/gone"))
        return older.unionByName(self.spark.read.schema(older.schema).parquet(f"{entry.folder}/rows"))

    def report_path(self, name: str) -> str:
        return self.written["report", name].folder

    def write_report(self, df: DataFrame, name: str) -> DataFrame:
        """Keep a report (such as the quality gate's) with this refresh and return the written copy."""
        self.write(df, "report", name)
        return self.read("report", name, df.schema)

    def write_work(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table several jobs of this refresh share
        (not one of the published tables) and return the written copy."""
        path = self._place("_work", name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self) -> None:
        """Make this refresh the current one: its marker gets the next number."""
        markers = self._markers(self.spark, self.root)
        last = markers.agg(F.max("number")).first()[0] if markers is not None else None
        marker = self.spark.createDataFrame([(f"{(last or 0) + 1} {self.refresh_id}",)], "value string")
        marker.coalesce(1).write.mode("overwrite").text(f"{self.root}/_commits/{self.refresh_id}")

    @staticmethod
    def _markers(spark: SparkSession, root: str) -> DataFrame | None:
        found = if_exists(lambda: spark.read.option("recursiveFileLookup", "true").text(f"{root.rstrip('/')}/_commits"))
        return found and found.select(F.substring_index("value", " ", 1).cast("long").alias("number"),
                                      F.expr("substring(value, locate(' ', value) + 1)").alias("refresh_id"))

    @classmethod
    def published_id(cls, spark: SparkSession, root: str) -> str | None:
        """The refresh under ``root`` that was published last, or None."""
        markers = cls._markers(spark, root)
        return markers and markers.agg(F.max_by("refresh_id", F.struct("number", "refresh_id"))).first()[0]

    @classmethod
    def published(cls, spark: SparkSession, root: str) -> "Warehouse | None":
        refresh_id = cls.published_id(spark, root)
        return cls(spark, root, refresh_id) if refresh_id else None

    @classmethod
    def unfinished(cls, spark: SparkSession, root: str) -> "Warehouse | None":
        """The refresh under ``root`` that was started last, if it is not published."""
        logs = if_exists(lambda: spark.read.schema(LOG).option("recursiveFileLookup", "true").parquet(f"{root.rstrip('/')}/refresh=*/_log"))
        if logs is None:
            return None
        newest = logs.select(F.max(F.regexp_extract("_metadata.file_path", "/refresh=([^/]+)/_log/", 1))).first()[0]
        markers = cls._markers(spark, root)
        if newest is None or markers is not None and not markers.where(F.col("refresh_id") == newest).isEmpty():
            return None
        return cls(spark, root, newest)


def within(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``df`` whose values in the columns of ``keys`` are among ``keys``; NULL equals NULL."""
    listed = keys.select(*[F.col(c).alias(f"_key_{c}") for c in keys.columns])
    return df.join(listed, reduce(lambda a, b: a & b, [df[c].eqNullSafe(listed[f"_key_{c}"]) for c in keys.columns]), how)


def without(df: DataFrame, keys: DataFrame) -> DataFrame:
    """The other rows of ``df`` (see ``within``)."""
    return within(df, keys, "left_anti")


def read_table(spark: SparkSession, root: str, table: str, columns: list[str] | None = None,
               not_null: list[str] | None = None, distinct: bool = False) -> DataFrame:
    """Read ``layer.name`` from the newest published refresh under ``root``.

    Optionally project ``columns``, keep rows where the ``not_null`` columns
    are set, and drop repeated rows; the projection and the filter reach the
    Parquet scan.
    """
    published = Warehouse.published(spark, root)
    if published is None:
        raise ValueError(f"no published refresh under {root}")
    layer, name = table.split(".", 1)
    df = published.read(layer, name)
    if columns:
        df = df.select(*columns)
    for c in not_null or []:
        df = df.where(F.col(c).isNotNull())
    return df.distinct() if distinct else df


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register every table of the newest published refresh as a temporary
    view named ``<layer>_<name>`` (for example ``mart_payment_summary``), for
    ad hoc ``spark.sql``.  Returns the view names."""
    published = Warehouse.published(spark, root)
    if published is None:
        raise ValueError(f"no published refresh under {root}")
    views = []
    for table in TABLES:
        layer, name = table.split(".", 1)
        if layer == "ods" and name == "zip_centroids":
            continue  # kept inside the customer cleaning, not written
        published.read(layer, name, TABLES[table]).createOrReplaceTempView(f"{layer}_{name}")
        views.append(f"{layer}_{name}")
    return views
