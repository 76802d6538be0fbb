"""City names, and where every raw row ends.  Rows are made up for the tests."""

from pyspark.sql import functions as F

from marketfin import jobs
from marketfin.plans.marketplace import city_revenue, uniform_city
from marketfin.plans.quarantine import quarantine_rejected_rows, row_outcomes
from marketfin.sources.raw import load_raw_tables
from marketfin.sources.warehouse import Warehouse


def test_spellings_of_a_city_unite():
    spellings = ["São Paulo", " SAO  PAULO", "sÃ£o paulo", "são paulo"]
    assert {uniform_city(s) for s in spellings} == {"sao paulo"}
    assert uniform_city(None) is None and uniform_city(" ") == ""


def test_city_revenue_counts_persons_once(spark):
    payments = spark.createDataFrame(
        [("c1", "SP", 1.5), ("c1", "SP", None), ("c2", "SP", 2.0), ("c3", "SP", None), (None, None, 4.0)],
        "customer_id string, customer_state string, payment_value double")
    customers = spark.createDataFrame(
        [("c1", "p1", "São Paulo"), ("c2", "p1", "sao paulo "), ("c3", None, None)],
        "customer_id string, customer_unique_id string, customer_city string")
    rows = {tuple(r) for r in city_revenue(payments, customers).collect()}
    assert rows == {("SP", "sao paulo", 3, 3.5, 1), ("SP", None, 1, None, 0), (None, None, 1, 4.0, 0)}


def test_every_row_has_one_outcome(spark):
    rows = [("o1", "b"), ("o1", "a"), ("o1", "a"), ("o2", "bad"), ("o2", "bad"), ("", "a"), ("", "a"), (None, "bad"), ("o3", None)]
    raw = spark.createDataFrame(rows, "id string, v string")
    found = sorted((r["id"] or "", r["v"] or "", r["outcome"]) for r in row_outcomes(raw, ["id"], "id", F.col("v") != "bad").collect())
    assert found == [("", "a", "missing_id"), ("", "a", "missing_id"), ("", "bad", "missing_id"), ("o1", "a", "duplicate"),
                     ("o1", "a", "kept"), ("o1", "b", "duplicate"), ("o2", "bad", "duplicate"), ("o2", "bad", "invalid_value"),
                     ("o3", "", "invalid_value")]


def test_quarantine_and_cleaned_tables_hold_all_rows(spark, odd_dir, tmp_path):
    raw = load_raw_tables(spark, odd_dir)
    for _ in range(2):  # a rerun replaces the quarantine
        counts = {(r["table_name"], r["outcome"]): r["row_count"]
                  for r in quarantine_rejected_rows(raw, Warehouse(spark, str(tmp_path))).collect()}
    cleaned = {"raw_orders": jobs.clean_orders, "raw_order_payments": jobs.clean_payments, "raw_order_items": jobs.clean_items,
               "raw_customers": jobs.clean_customers, "raw_order_reviews": jobs.clean_reviews}
    for name, table in raw.by_export_name().items():
        if name in cleaned:
            rejected = Warehouse.published(spark, str(tmp_path)).read("quarantine", name).count()
            assert counts[name, "kept"] == cleaned[name](spark, odd_dir).count()
            assert rejected + counts[name, "kept"] == table.count() == sum(n for (t, _), n in counts.items() if t == name)


def test_a_row_repeated_very_often_is_spread(spark):
    """Made-up row: 3 million copies, dealt to tasks in lots."""
    rows = spark.range(3_000_000).select(F.lit("o1").alias("order_id"), F.lit("x").alias("order_status"))
    judged = row_outcomes(rows, ["order_id"], "order_id", F.lit(True))
    assert {tuple(r) for r in judged.groupBy("outcome").count().collect()} == {("kept", 1), ("duplicate", 2_999_999)}
    assert judged.select(F.spark_partition_id()).distinct().count() > 1
