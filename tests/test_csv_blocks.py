"""CSV files read in small pieces give the same rows as when they are read whole."""

import random

import pytest

from marketfin.sources.raw import CSV_OPTIONS, read_raw_csv
from marketfin.sources.schemas import TABLES

COLUMNS = [f.name for f in TABLES["raw.sellers"].fields]
BLOCK = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def small_blocks(spark):
    """Files are cut every 300 bytes."""
    before = spark.conf.get(BLOCK), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set(BLOCK, "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.set(BLOCK, before[0])
    spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def read_whole(spark, path):
    """Spark's own reader, one task for each file."""
    return spark.read.schema(TABLES["raw.sellers"]).options(**CSV_OPTIONS).csv(path)


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_quoted_line_breaks_survive_any_cut(spark, small_blocks, tmp_path):
    pick = random.Random(8)
    pieces = ["a", "é ", ",", '""', "\n", "\r\n", "\n\n", " ", '"",""', ",\n", "x" * 40]
    for name, end in (("a", "\n"), ("b", "\r\n")):
        lines = [",".join(COLUMNS)]
        for i in range(400):
            fields = [f"s{i}"] + ["" if pick.random() < 0.2 else pick.choice(["plain", " spaced ", '5" pipe', 'tall 6"'])
                                  if pick.random() < 0.6 else '"' + "".join(pick.choices(pieces, k=pick.randint(0, 9))) + '"'
                                  for _ in range(3)]
            lines.append(",".join(fields))
        lines.insert(200, 's,"' + "long\n" * 300 + '",x,y')
        (tmp_path / f"{name}.csv").write_bytes((end.join(lines) + end).encode())
    found = read_raw_csv(spark, str(tmp_path), "raw.sellers")
    assert rows(found) == rows(read_whole(spark, str(tmp_path)))
    assert len({r[0] for r in rows(found)}) == 401


def test_large_files_are_split(spark, small_blocks, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(COLUMNS) + "\n" + '1,"x\ny",z,\n' * 500)
    from marketfin.sources.csv_blocks import csv_lines
    assert csv_lines(spark, str(tmp_path)).select("block").distinct().count() > 10
    assert read_raw_csv(spark, str(tmp_path), "raw.sellers").groupBy(*COLUMNS).count().collect() == [("1", "x\ny", "z", None, 500)]


def test_headers_may_be_quoted_and_differ(spark, tmp_path):
    (tmp_path / "a.csv").write_text('﻿seller_id,"note, free",seller_zip_code_prefix,seller_city,seller_state\ns1,n,01000,"x, y",SP\n')
    (tmp_path / "b.csv").write_text("seller_state,seller_city,seller_zip_code_prefix,seller_id\nRJ,rio,02000,s2\n"
                                    "seller_state,seller_city,seller_zip_code_prefix,seller_id\n")
    expected = [("s1", "01000", "x, y", "SP"), ("s2", "02000", "rio", "RJ"), tuple(COLUMNS)]
    for multi_line in (True, False):
        assert rows(read_raw_csv(spark, str(tmp_path), "raw.sellers", multi_line)) == sorted(expected, key=str)
    (tmp_path / "c.csv").write_text("")
    with pytest.raises(ValueError, match="missing"):
        read_raw_csv(spark, str(tmp_path), "raw.sellers")


def test_lines_are_shuffled_only_for_fields_with_line_breaks(spark, small_blocks, tmp_path):
    lines = [",".join(COLUMNS)] + [f'{i},"x, ""y""",z,' for i in range(100)]
    for name, broken in (("plain", ""), ("broken", '\n100,"x\ny",z,')):
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + broken)
        found = read_raw_csv(spark, str(tmp_path / f"{name}.csv"), "raw.sellers")
        assert rows(found) == rows(read_whole(spark, str(tmp_path / f"{name}.csv")))
        assert ("Window" in found._jdf.queryExecution().toString()) == bool(broken)
