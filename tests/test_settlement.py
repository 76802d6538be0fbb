"""Payments split over order lines and over months.  Amounts are made up for the tests."""

from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from marketfin import jobs
from marketfin.plans.settlement import installment_receivables, payment_shares, seller_settlement

PAYMENTS = "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double, date_id string"
ITEMS = "order_id string, order_item_id int, seller_id string, price double, freight_value double"


def test_shares_add_up_to_every_payment(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        payments, items = jobs.clean_payments(spark, folder), jobs.clean_items(spark, folder)
        paid = payments.where("payment_value is not null").groupBy("order_id", "payment_type").agg(
            F.sum(F.col("payment_value").cast("decimal(38,10)")).alias("paid"))
        split = payment_shares(payments, items).groupBy("order_id", "payment_type").agg(F.sum("share").alias("split"))
        assert paid.join(split, ["order_id", "payment_type"], "full").where("paid is distinct from split").count() == 0


def test_each_share_is_near_its_proportion(spark):
    items = [("o", 1, "s", 10.0, 0.0), ("o", 2, "s", 10.0, None), ("o", 3, "t", 9.0, 1.0), ("o", 3, None, 0.05, -4.0)]
    payments = [("o", 1, "card", 1, 100.0, None), ("o", 2, "card", 1, 0.01, None), ("o", 3, "voucher", 1, 7.125, None),
                ("o", 4, "voucher", 1, None, None), ("alone", 1, "card", 1, 3.5, None)]
    frames = spark.createDataFrame(payments, PAYMENTS), spark.createDataFrame(items, ITEMS)
    weights = {1: 10, 2: 10, 3: None}
    for r in payment_shares(*frames).where("order_id = 'o'").collect():
        weight = weights[r["order_item_id"]] or (10 if r["seller_id"] else 0.05)
        value = {1: 100, 2: 0.01, 3: 7.125}[r["payment_sequential"]]
        assert abs(float(r["share"]) - value * weight / 30.05) < 0.01
    found = {(r["seller_id"], r["payment_type"]): tuple(r)[2:] for r in seller_settlement(payment_shares(*frames)).collect()}
    assert {k: v[:2] for k, v in found.items()} == {
        ("s", "card"): (2, 1), ("t", "card"): (2, 1), (None, "card"): (3, 2), ("s", "voucher"): (1, 1), ("t", "voucher"): (1, 1),
        (None, "voucher"): (1, 1)}
    sums = defaultdict(Decimal)
    for (_, kind), (_, _, value) in found.items():
        sums[kind] += Decimal(str(value))
    assert sums == {"card": Decimal("103.51"), "voucher": Decimal("7.125")}


def test_parts_fall_due_month_by_month(spark):
    rows = [("a", 1, "card", 3, 100.0, "2022-11-30"), ("b", 1, "card", 0, 5.0, "2023-01-01"), ("c", 1, "card", None, 2.5, None),
            ("d", 1, "card", 2_000_000_000, 1.0, "2022-11-01"), ("e", 1, "card", 2, None, "2030-01-01"), ("f", 1, "card", 2, -0.03, "2023-01-09")]
    got = {r["month"]: tuple(r)[1:] for r in installment_receivables(spark.createDataFrame(rows, PAYMENTS), months_ahead=2).collect()}
    # Payment a: 33.34, then twice 33.33.  Payment d is wholly due at first, with parts of 0.00 in every later month.
    assert got == {
        "2022-11": (101.0, 2, 34.34, 66.66), "2022-12": (0.0, 2, 33.33, 33.33), "2023-01": (4.97, 4, 38.31, -0.01),
        "2023-02": (0.0, 2, -0.01, 0.0), "2023-03": (0.0, 1, 0.0, 0.0), None: (2.5, 1, 2.5, 0.0)}
