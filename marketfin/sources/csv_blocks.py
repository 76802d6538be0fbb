"""CSV records from files that many tasks read.

A quoted field may hold line breaks, so a line alone does not tell whether it
begins a record; that depends on all lines before it.  But a line has just two
possible beginnings, outside or inside a quoted field, and what it does to each
can be told from the line alone: it may leave things as they are, swap them (a
single opening or closing quote), or end in the same state either way.  The
effects of a file block's lines combine to one small row.  Those rows, in file
order, give the state in which each block begins, and so every block's records.
Only records of several lines are put together again.  Where no line opens a
quoted field and leaves it open, every line is a record and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A quoted field up to its closing quote or the line's end, and any field that ends in its line.
QUOTED = r'[^"]*+(?:""[^"]*+)*+'
FIELD = rf'(?:"{QUOTED}"[^,]*+|[^",][^,]*+|)'
#: Lines that end inside a quoted field if they begin outside of one, and if they begin inside.
OPENS = rf'^(?:{FIELD},)*+"{QUOTED}\z'
STAYS = rf'^{QUOTED}(?:"[^,]*+,(?:{FIELD},)*+"{QUOTED})?\z'

BLOCK = ["file", "block"]


def csv_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line (``record``) with its ``file``, its ``block`` (the block's first byte) and ``line``, which rises in a block."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("line"), F.col("value").alias("record"))


def _with_effects(lines: DataFrame) -> DataFrame:
    """Lines with their state at the end (1: inside a quoted field), for both beginnings (``from_0``, ``from_1``)."""
    quotes = F.col("record").contains('"')
    return lines.withColumns({
        "from_0": F.when(quotes, F.col("record").rlike(OPENS).cast("int")).otherwise(0),
        "from_1": F.when(quotes, F.col("record").rlike(STAYS).cast("int")).otherwise(1)})


def _combined(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``rows`` with the joint effect of each and all before it in place of their own."""
    so_far = Window.partitionBy(*keys).orderBy(order)
    settles = F.col("from_0") == F.col("from_1")
    swaps = F.sum(F.when(F.col("from_0") > F.col("from_1"), 1).otherwise(0)).over(so_far)
    # Only swaps after the last row that settles the state matter.
    base = F.last(F.when(settles, (F.col("from_0") + F.col("swaps")) % 2), ignorenulls=True).over(so_far)
    return rows.withColumn("swaps", swaps).withColumn("base", base).withColumns({
        f"from_{begin}": (F.coalesce("base", F.lit(begin)) + F.col("swaps")) % 2 for begin in (0, 1)}).drop("swaps", "base")


def csv_headers(lines: DataFrame) -> DataFrame:
    """The first line of every file: ``file``, ``header`` and its ``header_line``; and ``broken``: whether
    a record may go on in the next line, which none does if no line begins a record and leaves a quote open."""
    place = F.struct("block", "line")
    return _with_effects(lines).groupBy("file").agg(
        F.min_by("record", place).alias("header"), F.min(place)["line"].alias("header_line"), (F.max("from_0") == 1).alias("broken"))


def _block_starts(lines: DataFrame) -> DataFrame:
    """For every block the state in which it begins (``begin``) and ends (``end``), and where a record
    begins that its first line continues (``owner``)."""
    effects = _combined(_with_effects(lines).drop("record"), BLOCK, "line")
    before = Window.partitionBy(*BLOCK).orderBy("line")
    effects = effects.withColumn("begins", F.lag("from_1", 1, 1).over(before) == 0)
    blocks = effects.groupBy(*BLOCK).agg(
        F.max_by("from_0", "line").alias("from_0"), F.max_by("from_1", "line").alias("from_1"), F.max("begins").alias("begins"))
    in_file = Window.partitionBy("file").orderBy("block")
    ends = _combined(blocks, ["file"], "block").withColumn("begin", F.lag("from_0", 1, 0).over(in_file))
    has_start = F.col("begins") | (F.col("begin") == 0)
    owner = F.last(F.when(has_start, F.col("block")), ignorenulls=True).over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    return ends.select(*BLOCK, "begin", F.col("from_0").alias("end"), owner.alias("owner"))


def _text(record: Column) -> Column:
    """A record without the carriage return of its line end."""
    return F.when(record.endswith("\r"), F.expr("left(record, length(record) - 1)")).otherwise(record)


def csv_records(lines: DataFrame, multi_line: bool = True) -> DataFrame:
    """The records in ``lines``, header lines included, without empty ones: ``file``, ``record`` and,
    for records of one line, ``line``.

    Without ``multi_line`` every line is a record, and nothing is shuffled."""
    if not multi_line:
        return lines.select("file", "line", _text(F.col("record")).alias("record")).where("record != ''")
    in_block = Window.partitionBy(*BLOCK).orderBy("line")
    rows = _combined(_with_effects(lines), BLOCK, "line").join(_block_starts(lines), BLOCK)
    rows = rows.withColumn("after", F.when(F.col("begin") == 0, F.col("from_0")).otherwise(F.col("from_1")))
    rows = rows.withColumn("before", F.coalesce(F.lag("after").over(in_block), "begin"))
    rows = rows.withColumn("number", F.sum(1 - F.col("before")).over(in_block))
    last = (F.col("number") == F.max("number").over(Window.partitionBy(*BLOCK))) & (F.col("end") == 1)
    rows = rows.withColumn("open", last | (F.col("number") == 0))
    single = (F.col("before") == 0) & (F.col("after") == 0)
    # A record that goes on in later blocks is known by the block where it begins.
    parts = rows.where(~single).groupBy(
        "file", F.when(F.col("number") == 0, F.col("owner")).otherwise(F.col("block")).alias("first"),
        F.when(F.col("open"), -1).otherwise(F.col("number")).alias("number"))
    joined = parts.agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "line", "record"))),
                                                lambda part: part["record"]), "\n").alias("record"))
    records = rows.where(single).select("file", "line", "record").union(joined.select("file", F.lit(None), "record"))
    return records.select("file", "line", _text(F.col("record")).alias("record")).where("record != ''")
