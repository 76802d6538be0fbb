"""Exact rounding, odd numbers and text, and CSV files with different headers."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketfin import jobs
from marketfin.functions.numeric import pct, rounded_quotient
from marketfin.functions.parse import parse_int, parse_number
from marketfin.plans.clean import clean_items, clean_payments
from marketfin.plans.reports import gini_coefficient
from marketfin.sources.files import if_exists
from marketfin.sources.raw import RAW_TABLES, read_raw_csv


def half_up(value: Fraction, places: int) -> float:
    steps = (abs(value) * 10 ** places * 2 + 1) // 2
    return float(Fraction(-steps if value < 0 else steps, 10 ** places))


def test_ratios_round_like_fractions(spark):
    dice = random.Random(1)
    rows = [(Decimal("68.24"), Decimal("320.00")), (Decimal("-0.005"), Decimal("1.00")), (Decimal("1.00"), Decimal("0.00"))]
    # Ties on purpose: sums that are an odd multiple of half a step of the divisor.
    rows += [(Decimal(dice.randrange(1, 10 ** 6)) / 100, Decimal(dice.choice([8, 16, 40, 80, 125, 320, dice.randrange(1, 10 ** 5)])))
             for _ in range(3000)]
    found = (spark.createDataFrame(rows, "a decimal(20,4), b decimal(20,4)")
             .select("a", "b", pct("a", "b", 2).alias("pct"), rounded_quotient("a", "b", 4).alias("quotient")).collect())
    for a, b, percent, quotient in found:
        if not b:
            assert percent is None and quotient is None
        else:
            assert percent == half_up(Fraction(a) * 100 / Fraction(b), 2), (a, b)
            assert quotient == half_up(Fraction(a) / Fraction(b), 4), (a, b)


def test_gini_tie_rounds_up(spark):
    mart = spark.createDataFrame([(50.5, 1, 2), (49.5, 2, 2)], "total_payment_value double, revenue_rank bigint, total_customers bigint")
    assert gini_coefficient(mart).first()[0] == 0.01


def test_line_break_at_the_end_does_not_parse(spark):
    row = spark.createDataFrame([("5.00\n", "5\n", " 5.00 ")], "a string, b string, c string")
    assert tuple(row.select(parse_number("a"), parse_int("b"), parse_number("c")).first()) == (None, None, 5.0)


def test_oversized_money_keeps_the_row(spark):
    huge = "9" * 30
    items = spark.createDataFrame([("o1", "1", "p", "s", "2022-01-01 00:00:00", huge, "1.00")],
                                  "order_id string, order_item_id string, product_id string, seller_id string, "
                                  "shipping_limit_date string, price string, freight_value string")
    assert clean_items(items).select("price", "line_total").first() == (1e30, 1e30)
    payments = spark.createDataFrame([("o1", "1", "voucher", "1", huge)],
                                     "order_id string, payment_sequential string, payment_type string, "
                                     "payment_installments string, payment_value string")
    assert clean_payments(payments).select("payment_value").first()[0] == 1e30


def test_each_csv_file_is_bound_by_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01000,\"x, y\",SP\n")
    (tmp_path / "b 2.csv").write_text("seller_state,\"seller_city\",extra,seller_id,seller_zip_code_prefix\r\nRJ,rio,?,s2,02000\r\n")
    rows = {tuple(r) for r in read_raw_csv(spark, str(tmp_path), "raw.sellers").collect()}
    assert rows == {("s1", "01000", "x, y", "SP"), ("s2", "02000", "rio", "RJ")}
    (tmp_path / "c.csv").write_text("seller_id,seller_city,seller_state\ns3,x,SP\n")
    with pytest.raises(ValueError, match="missing"):
        read_raw_csv(spark, str(tmp_path), "raw.sellers")


def test_only_a_missing_path_counts_as_nothing_there(spark, tmp_path):
    assert if_exists(lambda: spark.read.parquet(str(tmp_path / "none"))) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("made up for the test: not a Parquet file")
    with pytest.raises(Exception):
        if_exists(lambda: spark.read.parquet(str(tmp_path / "broken")))


def test_jobs_see_changed_exports(spark, small_dir, tmp_path):
    for export in RAW_TABLES:
        spark.read.parquet(f"{small_dir}/{export}.parquet").limit(50).write.parquet(f"{tmp_path}/{export}.parquet")
    before = jobs.clean_orders(spark, str(tmp_path)).count()
    more = spark.read.parquet(f"{small_dir}/raw_orders.parquet").withColumn("order_id", F.concat(F.lit("n"), "order_id"))
    more.write.mode("append").parquet(f"{tmp_path}/raw_orders.parquet")
    assert jobs.clean_orders(spark, str(tmp_path)).count() > before
