"""A tiny marketplace export with hand-derived answers, run through the full
refresh from CSV files.  The rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from marketfin.plans import reports
from marketfin.plans.comparison import APPROXIMATE, KEYS, compare_refreshes, compare_tables
from marketfin.plans.delivery import add_delivery
from marketfin.plans.quality import Rules
from marketfin.plans.refresh import full_refresh, resume_refresh
from marketfin.sources.schemas import TABLES
from marketfin.sources.warehouse import Warehouse

FILES = {
    "raw_orders": """order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2018-01-01 00:00:00,,,2018-01-05 12:00:00,2018-01-10 00:00:00
o1,c1,delivered,2018-01-01 00:00:00,,,2018-01-05 12:00:00,2018-01-10 00:00:00
o2,c2,delivered,2018-03-02 00:00:00,,,2018-03-10 06:00:00,2018-03-10 00:00:00
o3,c3,canceled,2018-03-15 00:00:00,,,,2018-03-25 00:00:00
o4,c4,unavailable,2018-04-01 00:00:00,,,,2018-04-11 00:00:00
o5,c5,shipped,2018-05-01 00:00:00,,,not a date,2018-05-11 00:00:00
o6,c6,created,2018-06-30 00:00:00,,,,2018-07-10 00:00:00
o7,c6,bogus,2018-12-31 00:00:00,,,,
""",
    "raw_order_payments": """order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,credit_card,1,80.00
o1,2,voucher,1,30.00
o2,1,credit_card,6,220.00
o3,1,boleto,1,70.00
o4,1,credit_card,0,25.00
o5,1,credit_card,13,75.00
o5,2,crypto,1,999.00
""",
    "raw_order_items": """order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value
o1,1,,,,60.00,6.00
o1,2,,,,40.00,4.00
o2,1,,,,200.00,20.00
o3,1,,,,65.00,5.00
o5,1,,,,70.00,5.00
o5,2,,,,0,9.00
o6,1,,,,10.00,1.00
o9,1,,,,5.00,1.00
""",
    # Header order differs from the declared one on purpose.
    "raw_customers": """customer_state,customer_id,customer_unique_id,customer_zip_code_prefix,customer_city
SP,c1,u1,01001,
SP,c2,u1,01001,
RJ,c3,u2,20001,
MG,c4,u3,99999,
RJ,c5,u1,20001,
SP,c6,u4,01001,
""",
    "raw_geolocation": """geolocation_zip_code_prefix,geolocation_lat,geolocation_lng,geolocation_city,geolocation_state
01001,-23.5,-46.6,,
01001,-23.6,-46.5,,
01001,40.0,-3.0,,
20001,-22.9,-43.2,,
20001,abc,-43.0,,
""",
    "raw_order_reviews": "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp\n",
    "raw_products": "product_id,product_category_name,product_name_lenght,product_description_lenght,product_photos_qty,product_weight_g,product_height_cm,product_length_cm,product_width_cm\n",
    "raw_sellers": "seller_id,seller_zip_code_prefix,seller_city,seller_state\n",
    "raw_category_translation": "product_category_name,product_category_name_english\n",
}

NO_MINIMUMS = Rules(min_rows={name: 0 for name in FILES})


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    exports = tmp_path_factory.mktemp("exports")
    for name, text in FILES.items():
        (exports / f"{name}.csv").write_text(text)
    root = str(tmp_path_factory.mktemp("warehouse"))
    counts = {r["table_name"]: r["row_count"]
              for r in full_refresh(spark, str(exports), root, fmt="csv", rules=NO_MINIMUMS).collect()}
    return exports, root, counts, Warehouse.published(spark, root)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_all_tables_written(refreshed):
    _, _, counts, _ = refreshed
    assert len(counts) == 25
    assert counts["ods.orders"] == 6
    assert counts["ods.order_payments"] == 6
    assert counts["ods.order_items"] == 7
    assert counts["mart.revenue_concentration"] == 4


def test_cleaned_values(refreshed):
    _, _, _, wh = refreshed
    orders = {r["order_id"]: r for r in wh.read("ods", "orders").collect()}
    assert orders["o1"]["days_to_deliver_actual"] == pytest.approx(4.5)
    assert orders["o1"]["delivery_delay_days"] == pytest.approx(-4.5)
    assert orders["o2"]["days_to_deliver_actual"] == pytest.approx(8.25)
    assert orders["o2"]["delivery_delay_days"] == pytest.approx(0.25)
    assert [k for k, r in orders.items() if r["is_late"] == 1] == ["o2"]
    payments = wh.read("ods", "order_payments")
    assert payments.agg(F.sum("payment_value")).first()[0] == pytest.approx(500.0)
    flagged = sorted(r["payment_value"] for r in payments.where("is_high_value_payment = 1").collect())
    assert flagged == [80.0, 220.0]
    customers = {r["customer_id"]: (r["lat"], r["lng"]) for r in wh.read("ods", "customers").collect()}
    assert customers["c1"] == (-23.6, -46.6)
    assert customers["c3"] == (-22.9, -43.2)
    assert customers["c4"] == (None, None)


def test_fact_order_values(refreshed):
    _, _, _, wh = refreshed
    fo = {r["order_id"]: r["total_order_value"] for r in wh.read("dwh", "fact_orders").collect()}
    fp = {r["order_id"]: r["total_order_value"] for r in wh.read("dwh", "fact_payments").collect()}
    assert fo["o1"] == pytest.approx(100.0) and fp["o1"] == pytest.approx(110.0)
    assert fo["o4"] is None


def test_high_value_customers(refreshed):
    _, _, _, wh = refreshed
    hvc = {(r["customer_unique_id"], r["customer_state"]): r
           for r in wh.read("mart", "high_value_customers").collect()}
    assert set(hvc) == {("u1", "SP"), ("u1", "RJ")}
    assert hvc[("u1", "SP")]["total_payment_value"] == 330.0
    assert hvc[("u1", "SP")]["clv_estimate"] == 334.58
    assert hvc[("u1", "RJ")]["total_payment_value"] == 75.0
    assert hvc[("u1", "RJ")]["clv_estimate"] == 152.08
    assert {r["recency_days"] for r in hvc.values()} == {60}
    assert {r["preferred_payment_type"] for r in hvc.values()} == {"credit_card"}


def test_geo_high_value_persons(refreshed):
    _, _, _, wh = refreshed
    geo = wh.read("mart", "geo_payment")
    assert geo.agg(F.sum("high_value_customer_count")).first()[0] >= 1
    hv_states = {r["customer_state"] for r in geo.where("high_value_customer_count > 0").collect()}
    assert hv_states == {"SP", "RJ"}  # only u1, who paid in both states


def test_installment_impact(refreshed):
    _, _, _, wh = refreshed
    m = {r["installment_bucket"]: r for r in wh.read("mart", "installment_impact").collect()}
    assert {b: r["pct_of_total_revenue"] for b, r in m.items()} == {"1": 36.0, "2-3": 5.0, "4-6": 44.0, "12+": 15.0}
    assert m["1"]["avg_payment_value"] == 60.0
    assert m["1"]["avg_order_value"] == 88.33
    uplift = reports.installment_uplift(wh.read("mart", "installment_impact")).first()
    assert (uplift["aov_lift_per_customer"], uplift["uplift_10pct_conversion"],
            uplift["uplift_25pct_conversion"]) == (160.0, 48.0, 120.0)


def test_concentration_and_gini(refreshed):
    _, _, _, wh = refreshed
    m = wh.read("mart", "revenue_concentration")
    assert rows(m.orderBy("revenue_rank"), "total_payment_value", "cumulative_revenue_pct") == [
        (330.0, 66.0), (75.0, 81.0), (70.0, 95.0), (25.0, 100.0)]
    assert reports.gini_coefficient(m).first()[0] == 0.46


def test_leakage_kpi(refreshed):
    _, _, _, wh = refreshed
    kpi = reports.revenue_leakage_kpi(wh.read("mart", "revenue_leakage")).first()
    assert (kpi["total_lost_revenue"], kpi["cancelled_transactions"],
            kpi["avg_cancelled_order_value"], kpi["pct_of_all_revenue"]) == (95.0, 2, 47.5, 19.0)


def test_rerun_gives_identical_tables(spark, refreshed, tmp_path):
    exports, root, counts, first = refreshed
    again = {r["table_name"]: r["row_count"]
             for r in full_refresh(spark, str(exports), root, fmt="csv", rules=NO_MINIMUMS).collect()}
    assert again == counts
    second = Warehouse.published(spark, root)
    assert second.refresh_id != first.refresh_id
    for table in ("mart.high_value_customers", "mart.revenue_concentration", "dwh.fact_payments"):
        layer, name = table.split(".")
        a, b = first.read(layer, name), second.read(layer, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_failed_gate_keeps_published_refresh(spark, refreshed):
    exports, root, _, _ = refreshed
    before = Warehouse.published_id(spark, root)
    strict = Rules(min_rows={**NO_MINIMUMS.min_rows, "raw_orders": 1000})
    counts = full_refresh(spark, str(exports), root, fmt="csv", rules=strict).collect()
    assert {r["table_name"].split(".")[0] for r in counts} == {"raw"}
    assert len(counts) == 9
    assert Warehouse.published_id(spark, root) == before


def test_published_tables_read_and_query_as_views(spark, refreshed):
    from marketfin.sources.warehouse import read_table, register_views
    _, root, _, _ = refreshed
    states = read_table(spark, root, "dwh.fact_payments", ["customer_state"], not_null=["customer_state"],
                        distinct=True)
    assert sorted(r[0] for r in states.collect()) == ["MG", "RJ", "SP"]
    assert "mart_revenue_leakage" in register_views(spark, root)
    total = spark.sql("SELECT sum(total_payment_value) FROM mart_revenue_leakage").first()[0]
    assert total == pytest.approx(500.0)


def test_rule_families_run_alone(spark, refreshed):
    from marketfin.plans.quality import dq_duplicates, dq_orphans
    from marketfin.sources.raw import load_raw_tables
    exports, _, _, _ = refreshed
    raw = load_raw_tables(spark, str(exports), "csv")
    dups = {r["table_name"]: r["observed"] for r in dq_duplicates(raw).collect()}
    assert dups == {"raw_orders": 1.0, "raw_order_payments": 2.0, "raw_order_items": 2.0, "raw_customers": 0.0}
    orphans = {r["table_name"]: r["observed"] for r in dq_orphans(raw).collect()}
    assert orphans == {"raw_order_items": 1.0, "raw_order_payments": 0.0}


def test_gate_report_is_kept_with_the_refresh(spark, refreshed):
    _, _, _, wh = refreshed
    report = spark.read.parquet(wh.report_path("quality_gate"))
    assert report.count() == 27
    warnings = {(r["check_name"], r["table_name"]) for r in report.where("NOT passed").collect()}
    assert ("orphans", "raw_order_items") in warnings and ("duplicates", "raw_orders") in warnings


def test_a_delivery_is_added_once(spark, refreshed, tmp_path):
    exports, _, _, _ = refreshed
    # The last orders, payments and lines arrive later; other exports bring only their header.
    late = {"raw_orders": 3, "raw_order_payments": 3, "raw_order_items": 4}
    for name, text in FILES.items():
        head, *lines = text.splitlines(keepends=True)
        cut = len(lines) - late.get(name, 0)
        for folder, part in (("first", lines[:cut]), ("second", lines[cut:])):
            (tmp_path / folder).mkdir(exist_ok=True)
            (tmp_path / folder / f"{name.removeprefix('raw_')}.csv").write_text(head + "".join(part))
    root, whole = str(tmp_path / "warehouse"), str(tmp_path / "whole")
    full_refresh(spark, str(tmp_path / "first"), root, rules=NO_MINIMUMS)
    strict = Rules(min_rows={**NO_MINIMUMS.min_rows, "raw_orders": 1000})
    with pytest.raises(ValueError, match="row-count rule"):
        add_delivery(spark, str(tmp_path / "second"), root, "late", rules=strict)
    counts = {r["table_name"]: (r["rows_before"], r["row_count"])
              for r in add_delivery(spark, str(tmp_path / "second"), root, "late", rules=NO_MINIMUMS).collect()}
    assert len(counts) == 25 and counts["raw.orders"] == (5, 8)
    again = add_delivery(spark, str(tmp_path / "second"), root, "late", rules=NO_MINIMUMS).collect()
    assert all(r["rows_before"] == r["row_count"] == counts[r["table_name"]][1] for r in again)
    full_refresh(spark, str(exports), whole, rules=NO_MINIMUMS)
    for table in counts:
        a, b = (Warehouse.published(spark, r).read(*table.split(".")) for r in (root, whole))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_broken_off_refresh_goes_on(spark, refreshed, tmp_path):
    exports, _, counts, whole = refreshed
    root = str(tmp_path)
    with pytest.raises(ValueError, match="broken off"):
        resume_refresh(spark, root)
    full_refresh(spark, str(exports), root, rules=NO_MINIMUMS, until="clean")
    half = Warehouse.unfinished(spark, root)
    spark.range(3).write.parquet(f"{root}/refresh={half.refresh_id}/dwh/dim_date/half")
    assert Warehouse.published(spark, root) is None
    done = {r["table_name"]: r for r in resume_refresh(spark, root, rules=NO_MINIMUMS).collect()}
    assert {t: r["row_count"] for t, r in done.items()} == counts
    assert {t for t, r in done.items() if r["reused"]} == {t for t in counts if t[:3] in ("raw", "ods")}
    assert all(same_rows(Warehouse.published(spark, root).read(*t.split(".")), whole.read(*t.split(".")))
               for t in ("dwh.dim_date", "dwh.fact_payments", "mart.payment_summary"))
    old = Warehouse.published_id(spark, root)
    again = resume_refresh(spark, root, step="marts", rules=NO_MINIMUMS).collect()
    assert {r["table_name"]: r["row_count"] for r in again} == counts and sum(not r["reused"] for r in again) == 7
    new = Warehouse.published_id(spark, root)
    compared = compare_refreshes(spark, root, old, new, str(tmp_path / "differences")).collect()
    assert new != old and all((r["added"], r["dropped"], r["changed"]) == (0, 0, 0) and r["unchanged"] for r in compared)


def test_compared_marts_are_joined_once(spark, tmp_path):
    """The counts come from the written differences, so they need no join of their own."""
    root, versions = str(tmp_path / "warehouse"), []
    for change in (0, 1):
        wh = Warehouse(spark, root)
        for table in KEYS:
            df = spark.createDataFrame([tuple(f.name if f.dataType.typeName() == "string" else None for f in TABLES[table])], TABLES[table])
            if change:  # the same row with another figure, and one with a new key
                figure = next(f.name for f in TABLES[table] if f.dataType.typeName() == "double" and f.name not in APPROXIMATE)
                df = df.union(df.withColumn(KEYS[table][0], F.lit("new"))).withColumn(figure, F.lit(1.0))
            wh.write(df, *table.split("."))
        versions.append(wh.refresh_id)
    compared = compare_refreshes(spark, root, *versions, str(tmp_path / "differences"))
    assert "Join" not in compared._jdf.queryExecution().optimizedPlan().toString()
    found = compared.collect()
    assert {r["table_name"] for r in found} == set(KEYS) and all((r["added"], r["dropped"]) == (1, 0) for r in found)
    assert all(r["changed"] + r["unchanged"] == 1 for r in found) and sum(r["changed"] for r in found) == len(KEYS)


def test_compared_values_have_their_outcome(spark):
    old = spark.createDataFrame([("a", 1.0, "x"), (None, 2.0, None), ("gone", None, "y")], "k string, n double, t string")
    new = spark.createDataFrame([("a", 1.0 + 1e-14, "z"), (None, 2.5, None), ("came", 3.0, None)], "k string, n double, t string")
    found = {r["key"]["k"]: {v["column"]: v["outcome"] for v in r["values"]} for r in compare_tables(old, new, ["k"]).collect()}
    assert found == {"a": {"n": "unchanged", "t": "changed"}, None: {"n": "changed", "t": "unchanged"},
                     "gone": {"n": "dropped", "t": "dropped"}, "came": {"n": "added", "t": "added"}}
