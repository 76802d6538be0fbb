"""One mistyped payment of any size leaves the other figures and the sums right.

The payments are made up: three persons, one of them with a huge amount."""

import pytest
from pyspark.sql import functions as F

from marketfin import jobs
from marketfin.plans.refresh import full_refresh
from marketfin.sources.raw import RAW_TABLES, load_raw_tables
from marketfin.sources.schemas import TABLES

ZEROS = [18, 22, 30]


@pytest.fixture(scope="module", params=ZEROS)
def huge(request, spark, tmp_path_factory):
    """A folder of exports in which person c pays 10^n and the others 5.00 and 15.00."""
    folder, value = str(tmp_path_factory.mktemp(f"huge{request.param}")), "1" + "0" * request.param
    people = [("a", "5.00", "SP", "1"), ("b", "15.00", "SP", "5"), ("c", value, "RJ", "1")]
    date = "2022-01-0{} 10:00:00"
    rows = {
        "raw_orders": [(f"o{p}", f"k{p}", "canceled" if p == "b" else "delivered", *[date.format(i + 1)] * 5) for i, (p, *_) in enumerate(people)],
        "raw_order_payments": [(f"o{p}", "1", "credit_card", n, v) for p, v, _, n in people],
        "raw_order_items": [(f"o{p}", "1", "p", "s", date.format(1), v, "1.00") for p, v, *_ in people],
        "raw_customers": [(f"k{p}", p, "01000", "x", state) for p, _, state, _ in people],
        "raw_geolocation": [("01000", "-23.5", "-46.6", "x", "SP")], "raw_order_reviews": [("r", "oa", "5", None, None, date.format(2), date.format(3))],
        "raw_products": [("p", "toys", *["1"] * 7)], "raw_sellers": [("s", "01000", "x", "SP")], "raw_category_translation": [("toys", "toys")],
    }
    for export, table in RAW_TABLES.items():
        spark.createDataFrame(rows[export], TABLES[table]).write.parquet(f"{folder}/{export}.parquet")
    return folder, float(value)


def close(a, b):
    return a == pytest.approx(b, rel=1e-12)


def test_marts_hold_the_right_sums(spark, huge):
    folder, value = huge
    everything = value + 20
    assert close(jobs.mart_payment_summary(spark, folder).agg(F.sum("total_payment_value")).first()[0], everything)
    geo = {r["customer_state"]: r for r in jobs.mart_geo_payment(spark, folder).collect()}
    assert close(geo["RJ"]["total_payment_value"], value) and (geo["SP"]["total_payment_value"], geo["SP"]["avg_payment_value"]) == (20, 10)
    buckets = {r["installment_bucket"]: r for r in jobs.mart_installment_impact(spark, folder).collect()}
    assert close(buckets["1"]["total_revenue"], value + 5) and buckets["1"]["pct_of_total_revenue"] == 100
    assert buckets["4-6"]["total_revenue"] == 15 and close(buckets["1"]["avg_order_value"], (value + 5) / 2)
    ranked = [tuple(r) for r in jobs.mart_revenue_concentration(spark, folder).orderBy("revenue_rank").select(
        "customer_unique_id", "total_payment_value", "cumulative_revenue", "total_revenue", "cumulative_revenue_pct").collect()]
    assert [r[0] for r in ranked] == ["c", "b", "a"] and [r[4] for r in ranked] == [100.0] * 3
    assert all(close(r[3], everything) for r in ranked) and close(ranked[0][1], value) and ranked[1][1] == 15
    spread = jobs.mart_payment_distribution(spark, folder).first()
    assert close(spread["mean_payment_value"], everything / 3) and close(spread["max_payment_value"], value) and spread["min_payment_value"] == 5
    leaks = {r["order_status"]: r["total_payment_value"] for r in jobs.mart_revenue_leakage(spark, folder).collect()}
    assert leaks["canceled"] == 15 and close(leaks["delivered"], value + 5)
    best = jobs.mart_high_value_customers(spark, folder).first()
    assert best["customer_unique_id"] == "c" and close(best["total_payment_value"], value)
    assert close(best["clv_estimate"], value * 365 / 180) and close(best["avg_payment_value"], value)


def test_reports_read_them(spark, huge):
    folder, value = huge
    assert jobs.gini_coefficient(spark, folder).first()[0] == pytest.approx(0.67)
    kpi = jobs.revenue_leakage_kpi(spark, folder).first()
    assert (kpi["total_lost_revenue"], kpi["avg_cancelled_order_value"], kpi["pct_of_all_revenue"]) == (15, 15, 0)
    assert close(jobs.pareto_summary(spark, folder).orderBy(F.desc("cumulative_customers")).first()["cumulative_revenue"], value + 20)
    uplift = jobs.installment_uplift(spark, folder).first()
    assert close(uplift["uplift_10pct_conversion"], 2 * 0.1 * (15 - (value + 5) / 2))
    assert all(r["agrees"] for r in jobs.revenue_reconciliation(spark, folder).collect())
    money_reports = [
        jobs.card_avg_value_by_bucket, jobs.card_revenue_by_bucket, jobs.state_revenue_overview, jobs.top_payment_method_by_state,
        jobs.state_payment_matrix, jobs.low_aov_states, jobs.card_penetration_by_state, jobs.hvc_overview, jobs.hvc_by_state,
        jobs.hvc_payment_preference, jobs.hvc_buyer_segments, jobs.hvc_recency_segments, jobs.top_hvc_by_clv, jobs.installment_overview,
        jobs.installment_aov_lift, jobs.payment_value_spread, jobs.lorenz_curve, jobs.top_customers_by_revenue, jobs.top_quintile_by_state,
        jobs.top_quintile_payment_preference, jobs.revenue_leakage_detail, jobs.revenue_by_payment_type]
    for report in money_reports:
        rows = report(spark, folder).collect()
        # Every report but those on quintiles of three persons has the huge amount in some figure.
        largest = max((v for r in rows for v in r if isinstance(v, float)), default=0)
        assert rows and largest >= value / 3 or report in (jobs.top_quintile_by_state, jobs.top_quintile_payment_preference, jobs.lorenz_curve, jobs.low_aov_states)


def test_the_refresh_completes(spark, huge, tmp_path):
    folder, _ = huge
    assert full_refresh(spark, folder, str(tmp_path), fmt="parquet").count() == 25
    assert load_raw_tables(spark, folder).orders.count() == 3
