"""Edge cases of parsing, cleaning, customer measures and reports, on small
rows made up for each test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketfin.functions.parse import parse_int, parse_number, parse_timestamp
from marketfin.plans import clean, reports
from marketfin.plans.customers import clv_estimate, preferred_payment_type
from marketfin.plans.marts import mart_payment_distribution
from marketfin.sources.raw import read_raw_csv

RAW_ORDER_COLS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                  "order_delivered_carrier_date", "order_delivered_customer_date",
                  "order_estimated_delivery_date"]


def text_frame(spark, columns, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))


def test_csv_quotes_newlines_empty_and_header_order(spark, tmp_path):
    path = tmp_path / "sellers.csv"
    path.write_text('seller_state,seller_id,seller_city,seller_zip_code_prefix\n'
                    '"SP","s1","São Paulo, ""centro""\nsecond line",""\n'
                    'RJ,s2,,01001\n')
    rows = {r["seller_id"]: r for r in read_raw_csv(spark, str(path), "raw.sellers").collect()}
    assert len(rows) == 2
    assert rows["s1"]["seller_city"] == 'São Paulo, "centro"\nsecond line'
    assert rows["s1"]["seller_zip_code_prefix"] is None
    assert rows["s2"]["seller_city"] is None
    assert rows["s2"]["seller_zip_code_prefix"] == "01001"
    assert rows["s1"]["seller_state"] == "SP"


def test_csv_missing_declared_column_is_an_error(spark, tmp_path):
    path = tmp_path / "sellers.csv"
    path.write_text("seller_id,seller_city\ns1,x\n")
    with pytest.raises(ValueError):
        read_raw_csv(spark, str(path), "raw.sellers")


def test_text_parsing(spark):
    values = ["1", " 2", "1.5", "-2.7", "3.0", "two", "", None, "1,234.50", "NaN", "12.345", "-15.00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r["i"], r["n"]) for r in df.select(parse_int("v").alias("i"), parse_number("v").alias("n")).collect()]
    assert got == [(1, 1.0), (2, 2.0), (1, 1.5), (-2, -2.7), (3, 3.0), (None, None), (None, None),
                   (None, None), (None, None), (None, None), (12, 12.345), (-15, -15.0)]


def test_timestamp_parsing_is_utc_and_strict(spark):
    values = ["2021-02-06 13:28:36", "2021-02-06T13:28:36Z", "2021-02-06T16:28:36+03:00", "2021-02-06",
              "2022-02-30 10:00:00", "not a date", "31/12/2022 08:00", "", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    micros = [r[0] for r in df.select(F.unix_micros(parse_timestamp("v"))).collect()]
    base = int(dt.datetime(2021, 2, 6, 13, 28, 36, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    midnight = int(dt.datetime(2021, 2, 6, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert micros == [base, base, base, midnight, None, None, None, None, None]


def test_dedup_runs_before_validation(spark):
    raw = text_frame(spark, RAW_ORDER_COLS, [
        ("o1", "c1", "delivered", "2021-01-01 00:00:00", None, None, None, None),
        ("o1", "c1", "bogus", "2021-01-01 00:00:00", None, None, None, None),
        ("o2", "c2", "delivered", "2021-01-01 00:00:00", None, None, None, None),
        (None, "c3", "delivered", None, None, None, None, None),
        ("", "c4", "delivered", None, None, None, None, None),
        (" ", "c5", "delivered", None, None, None, None, None),
        ("o6", "c6", "Delivered", None, None, None, None, None),
    ])
    kept = sorted(r["order_id"] for r in clean.clean_orders(raw).collect())
    assert kept == [" ", "o2"]  # 'bogus' < 'delivered' wins for o1, then fails validation


def test_item_price_casts(spark):
    cols = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]
    raw = text_frame(spark, cols, [
        ("o1", "1", None, None, None, "abc", "1.00"), ("o1", "2", None, None, None, "10.00", None),
        ("o1", "3", None, None, None, "1.234,50", "1.00"), ("o1", "4", None, None, None, "-1.00", "1.00"),
        ("o1", "5", None, None, None, "0", "1.00"), ("o1", "6", None, None, None, "20.00", "5.00")])
    rows = {r["order_item_id"]: r for r in clean.clean_items(raw).collect()}
    assert sorted(rows) == [2, 6]
    assert rows[2]["line_total"] is None and rows[2]["freight_ratio"] is None
    assert rows[6]["line_total"] == 25.0 and rows[6]["freight_ratio"] == 0.25


def test_installment_buckets(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0, 1, 3, 4, 6, 7, 12, 13]], "payment_installments int")
    got = [r["installment_bucket"] for r in clean.installment_features(df).collect()]
    assert got == ["12+", "2-3", "1", "2-3", "4-6", "4-6", "7-12", "7-12", "12+"]


def test_payment_cleaning_keeps_installment_fraction_and_drops_unknown_types(spark):
    cols = ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]
    raw = text_frame(spark, cols, [
        ("o1", "1", "credit_card", "1.5", "10.00"), ("o1", "2", "crypto", "1", "10.00"),
        ("o1", "3", "credit card", "1", "10.00"), ("o2", "1", "boleto", "two", "abc")])
    rows = {(r["order_id"], r["payment_sequential"]): r for r in clean.clean_payments(raw).collect()}
    assert set(rows) == {("o1", 1), ("o2", 1)}
    assert rows[("o1", 1)]["payment_installments"] == 1
    assert rows[("o2", 1)]["payment_installments"] is None
    assert rows[("o2", 1)]["installment_bucket"] == "12+"
    assert rows[("o2", 1)]["payment_value"] is None and rows[("o2", 1)]["is_high_value_payment"] == 0


def test_bounding_box_is_inclusive(spark):
    cols = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
            "geolocation_state"]
    raw = text_frame(spark, cols, [("a", "-35", "-50", None, None), ("b", "5.5", "-50", None, None),
                                   ("c", "5.51", "-50", None, None), ("d", "-10", "-74", None, None),
                                   ("e", "-10", "-33.9", None, None)])
    zips = sorted(r["zip_code_prefix"] for r in clean.zip_centroids(raw).collect())
    assert zips == ["a", "b", "d"]


def test_lower_median(spark):
    cols = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city",
            "geolocation_state"]
    raw = text_frame(spark, cols, [("z", str(-v), str(-40 - v), None, None) for v in (1, 2, 3, 4)])
    row = clean.zip_centroids(raw).first()
    assert (row["lat"], row["lng"]) == (-3.0, -43.0)  # lower median of the ascending values


def test_preferred_type_ties_to_first_name(spark):
    df = spark.createDataFrame([("u1", "voucher"), ("u1", "boleto"), ("u2", "voucher"), ("u2", "voucher"),
                                ("u2", "boleto")], "customer_unique_id string, payment_type string")
    got = {r[0]: r[1] for r in preferred_payment_type(df).collect()}
    assert got == {"u1": "boleto", "u2": "voucher"}


def test_clv_floor_and_single_order(spark):
    df = spark.createDataFrame([
        (60.0, 2, 2, "2021-01-01", "2021-01-01"),   # two orders one day, mean 30: 30-day floor
        (100.0, 1, 1, "2021-01-01", "2021-01-01"),  # one order: 180-day gap
        (300.0, 3, 3, "2021-01-01", "2021-05-01"),  # 120 days over 2 gaps: 60
        (60.0, 2, 2, None, None),                   # unknown dates: 30-day floor
    ], "_total double, _values long, total_orders long, first_order_date string, last_order_date string")
    got = [float(r[0]) for r in df.select(clv_estimate()).collect()]
    assert got == [365.0, 202.78, 608.33, 365.0]


def test_recency_segments(spark):
    m = spark.createDataFrame([(d, 10.0, 1.0, 1) for d in (30, 31, 90, 91, 180, 181, None)],
                              "recency_days int, total_payment_value double, clv_estimate double, total_orders long")
    got = {r["recency_segment"]: r["customer_count"] for r in reports.hvc_recency_segments(m).collect()}
    assert got == {"Active (≤30d)": 1, "Recent (31-90d)": 2, "Lapsing (91-180d)": 2, "Churned (180d+)": 2}


def test_single_value_deviation_is_null(spark):
    fp = spark.createDataFrame([("voucher", 10.0), ("boleto", 1.0), ("boleto", 2.0), ("boleto", 3.0),
                                ("boleto", 4.0)], "payment_type string, payment_value double")
    rows = {r["payment_type"]: r for r in mart_payment_distribution(fp).collect()}
    assert rows["voucher"]["stddev_payment_value"] is None
    assert rows["boleto"]["p50_median"] == 2.0 and rows["boleto"]["p25"] == 1.0


def concentration(spark, spends):
    n = len(spends)
    rows = [(f"u{i}", "SP", float(x), i + 1, n, round((i + 1) * 100 / n, 4), 0.0) for i, x in enumerate(spends)]
    return spark.createDataFrame(rows, "customer_unique_id string, customer_state string, "
                                       "total_payment_value double, revenue_rank long, total_customers long, "
                                       "rank_pct double, cumulative_revenue_pct double")


@pytest.mark.parametrize("spends,expected", [([5, 5, 5, 5], 0.0), ([40, 30, 20, 10], 0.25),
                                             ([100, 0, 0, 0], 0.75), ([0, 0], None)])
def test_gini(spark, spends, expected):
    assert reports.gini_coefficient(concentration(spark, spends)).first()[0] == expected


def test_lorenz_rounds_half_to_even(spark):
    m = spark.createDataFrame([(0.5, 1.0), (1.5, 2.0), (2.5, 3.0)], "rank_pct double, cumulative_revenue_pct double")
    got = [(r["rank_pct"], r["cumulative_revenue_pct"]) for r in reports.lorenz_curve(m).collect()]
    assert got == [(0.0, 1.0), (2.0, 3.0)]


def test_top_method_keeps_ties_and_drops_null_state(spark):
    m = spark.createDataFrame([("SP", "boleto", 5, 10.0, 2.0), ("SP", "voucher", 5, 20.0, 4.0),
                               ("SP", "debit_card", 1, 1.0, 1.0), (None, "boleto", 9, 9.0, 1.0)],
                              "customer_state string, payment_type string, total_transactions long, "
                              "total_payment_value double, avg_payment_value double")
    got = sorted(r["payment_type"] for r in reports.top_payment_method_by_state(m).collect())
    assert got == ["boleto", "voucher"]


def test_missing_single_payment_bucket(spark):
    m = spark.createDataFrame([("4-6", 2, 100.0), ("2-3", 3, 50.0)],
                              "installment_bucket string, total_transactions long, avg_payment_value double")
    lifts = reports.installment_aov_lift(m).collect()
    assert all(r["lift_vs_single_payment"] is None and r["lift_pct"] is None for r in lifts)
    assert reports.installment_uplift(m).count() == 0


def test_report_orders(spark):
    m = spark.createDataFrame([("credit_card", "12+", 1, 10.0), ("credit_card", "1", 1, 30.0),
                               ("credit_card", "odd", 1, 5.0), ("credit_card", "4-6", 2, 40.0)],
                              "payment_type string, installment_bucket string, total_transactions long, "
                              "total_payment_value double")
    got = [r["installment_bucket"] for r in reports.card_avg_value_by_bucket(m).collect()]
    assert got == ["1", "4-6", "12+", "odd"]
    window_free = reports.card_revenue_by_bucket(m)
    assert [r[0] for r in window_free.collect()] == ["1", "4-6", "12+", "odd"]
