"""Forecasts of revenue and of late deliveries.  Orders and amounts are made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest

from marketfin import jobs
from marketfin.plans.forecast import monthly_state_revenue, revenue_forecast
from marketfin.plans.lateness import late_delivery_risk

PAYMENTS = "customer_state string, date_id string, payment_value double"
BOUGHT = "order_id string, order_purchase_timestamp timestamp"
ORDERS = ("order_id string, customer_id string, order_purchase_timestamp timestamp, order_delivered_customer_date timestamp, "
          "days_to_deliver_actual double, days_to_deliver_estimated double, delivery_delay_days double, is_delivered int, is_late int")


def forecasts(spark, payments, last="2023-11-20", **options):
    orders = spark.createDataFrame([("o", datetime.fromisoformat(last + "T12:00:00")), ("p", None)], BOUGHT)
    revenue = monthly_state_revenue(spark.createDataFrame(payments, PAYMENTS))
    return {(r["customer_state"], r["month"]): (r["forecast_value"], r["actual_value"])
            for r in revenue_forecast(revenue, orders, **options).collect()}


def test_steady_growth_goes_on(spark):
    months = [f"{y}-{m:02d}" for y in (2021, 2022, 2023) for m in range(1, 13)][:33]
    payments = [(s, f"{m}-05", size * (100.0 + 10 * i)) for i, m in enumerate(months) for s, size in (("SP", 3), ("RJ", 1))]
    got = forecasts(spark, payments)
    assert len(got) == 6
    for ahead, month in enumerate(("2023-10", "2023-11", "2023-12")):
        for state, size in (("SP", 3), ("RJ", 1)):
            assert got[state, month][0] == pytest.approx(size * (100 + 10 * (33 + ahead)), rel=1e-6)


def test_forecast_months_never_change_forecasts(spark):
    past = [("SP", f"2023-{m:02d}-01", 50.0 + m % 3) for m in range(1, 10)] + [("XX", "2022-03-01", 7.0)]
    later = [("SP", "2023-10-02", 1e9), ("SP", "2023-12-02", 5.0), ("new", "2023-10-02", 4.0)]
    unknown = [(None, "2023-05-01", 9e9), ("SP", None, 9e9), ("SP", "2023-05-01", None)]
    plain, full = forecasts(spark, past), forecasts(spark, past + later + unknown)
    assert {k: v[0] for k, v in plain.items()} == {k: v[0] for k, v in full.items()}
    assert {k: v[1] for k, v in full.items()} == {
        ("SP", "2023-10"): 1e9, ("SP", "2023-11"): 0.0, ("SP", "2023-12"): None,
        ("XX", "2023-10"): 0.0, ("XX", "2023-11"): 0.0, ("XX", "2023-12"): None}


def test_short_and_empty_histories(spark):
    assert forecasts(spark, []) == {}
    got = forecasts(spark, [("SP", "2023-09-30", 12.0)], first_month="2023-10", months=1)
    assert got == {("SP", "2023-10"): (12.0, 0.0)}


def order(name, bought, took, promised, customer="c"):
    at = datetime.fromisoformat(bought)
    late = None if took is None else took - promised
    return (name, customer, at, None if took is None else at + timedelta(days=took), took, promised, late,
            int(took is not None), int(late is not None and late > 0))


def risks(spark, orders, states=None, sellers=None):
    states, sellers = states or {"c": "SP"}, sellers or {}
    frames = (spark.createDataFrame(orders, ORDERS),
              spark.createDataFrame([(o, s) for o, all_ in sellers.items() for s in all_], "order_id string, seller_id string"),
              spark.createDataFrame(list(states.items()), "customer_id string, customer_state string"),
              spark.createDataFrame([("near", " sp"), ("far", "AM"), ("far", "AM")], "seller_id string, seller_state string"))
    return {r["order_id"]: (r["late_probability"], r["is_late"]) for r in late_delivery_risk(*frames).collect()}


def test_risk_is_the_share_of_longer_deliveries(spark):
    random.seed(3)
    times = {"near": [random.uniform(1, 20) for _ in range(60)], "far": [random.uniform(10, 150) for _ in range(40)]}
    past = [order(f"{place}{n}", "2023-01-05", took, 15.0) for place in times for n, took in enumerate(times[place])]
    new = [order(f"{place}-{days}", "2023-07-01", None, days) for place in times for days in (-3.0, 8.0, 14.0, 130.0)]
    new += [order("both", "2023-08-01", 20.0, 14.0), order("none", "2023-08-01", 3.0, 14.0), order("undated", "2023-08-01", None, None)]
    sellers = {o[0]: [o[0][:4].rstrip("-0123456789")] for o in past + new} | {"both": ["near", "far", "far"], "none": [], "undated": []}
    got = risks(spark, past + new, sellers=sellers)

    def longer(took, promised):
        whole = int(min(promised, 120))
        same = sum(min(int(t), 120) == whole for t in took)
        return sum(min(int(t), 120) > whole for t in took) + same * (1 - promised % 1)

    def expected(place, promised):
        own, every = times.get(place, []), times["near"] + times["far"]
        promised = max(promised, 0.0)
        return (longer(own, promised) + 200 * longer(every, promised) / len(every)) / (len(own) + 200)

    assert len(got) == 10
    for place in times:
        for days in (-3.0, 8.0, 14.0, 130.0):
            assert got[f"{place}-{days}"] == (pytest.approx(expected(place, days)), None)
    assert got["both"] == (pytest.approx(expected("far", 14.0)), 1)
    assert got["none"] == (pytest.approx(expected("", 14.0)), 0)


def test_risks_do_not_look_ahead(spark):
    past = [order(f"p{n}", "2023-02-01", 5.0 + n, 10.0) for n in range(10)]
    unknown_then = [order("slow", "2023-02-01", 300.0, 10.0), order("recent", "2023-06-20", 2.0, 10.0)]
    new, done = order("n", "2023-09-01", None, 9.5), order("n", "2023-09-01", 30.0, 9.5)
    assert risks(spark, past + [new])["n"][0] == risks(spark, past + unknown_then + [done])["n"][0]
    assert risks(spark, [new]) == {"n": (0.5, None)}


def test_late_orders_rank_first(spark, medium_dir):
    rows = jobs.late_delivery_risk(spark, medium_dir).where("is_late is not null").collect()
    late, on_time = ([r["late_probability"] for r in rows if r["is_late"] == k] for k in (1, 0))
    right = sum((a > b) + (a == b) / 2 for a in late for b in on_time)
    assert right / (len(late) * len(on_time)) > 0.8
    assert 0.5 < sum(late + on_time) / len(rows) / (len(late) / len(rows)) < 2
