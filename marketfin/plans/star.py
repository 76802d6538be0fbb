"""Star schema: three dimensions and two facts built from the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfin.functions.calendar import calendar_columns, date_key
from marketfin.functions.numeric import amount, plus, total
from marketfin.operators.joins import left_join_spread_nulls
from marketfin.sources.schemas import conform


def dim_customer(customers: DataFrame) -> DataFrame:
    """Every cleaned customer with both ids, place and zip coordinates."""
    return conform(customers, "dwh.dim_customer")


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per distinct UTC purchase date; dates without orders are absent."""
    dates = (orders.where(F.col("order_purchase_timestamp").isNotNull())
             .select(date_key("order_purchase_timestamp").alias("date_id"))
             .distinct())
    return conform(dates.withColumns(calendar_columns("date_id")), "dwh.dim_date")


def dim_payment_method(payments: DataFrame) -> DataFrame:
    """The distinct payment types, numbered from 0 in text order.

    Cleaning admits at most five types, so numbering them with one ordered
    window touches at most five rows.
    """
    types = payments.select("payment_type").where(F.col("payment_type").isNotNull()).distinct()
    numbered = types.select(
        (F.row_number().over(Window.orderBy("payment_type")) - 1).alias("payment_method_id"),
        "payment_type",
        F.when(F.col("payment_type") == "credit_card", 1).otherwise(0).alias("is_installment_type"))
    return conform(numbered, "dwh.dim_payment_method")


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: Σ price, Σ freight, their sum and the number of lines.

    Aggregating lines before joining them to orders keeps the join one to
    one; both facts share this aggregate.
    """
    totals = items.groupBy("order_id").agg(
        total("price").alias("_value"),
        total("freight_value").alias("_freight"),
        F.count(F.lit(1)).alias("item_count"))
    return totals.select(
        "order_id",
        amount("_value").alias("total_order_value"),
        amount("_freight").alias("total_freight"),
        amount(plus("_value", "_freight")).alias("total_order_revenue"),
        F.col("item_count").cast("int").alias("item_count"))


def fact_orders(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Every cleaned order with its line totals, purchase date key and
    delivery metrics; an order without lines has NULL totals and count.
    Lines of unknown orders are ignored."""
    joined = orders.join(totals, "order_id", "left").withColumn(
        "date_id", date_key("order_purchase_timestamp"))
    return conform(joined, "dwh.fact_orders")


def payments_with_orders(payments: DataFrame, orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Every cleaned payment with its order's customer id, purchase date key
    and order total *with* freight; the order-level part of the payment fact.

    Marts that read no customer attribute use this directly: it has the same
    rows as the payment fact and spares the customer and geolocation scans.
    Both joins are on ``order_id`` and share one partitioning.
    """
    order_side = orders.select(
        "order_id", "customer_id", date_key("order_purchase_timestamp").alias("date_id"))
    order_totals = totals.select("order_id", F.col("total_order_revenue").alias("total_order_value"))
    return (payments.join(order_side, "order_id", "left")
            .join(order_totals, "order_id", "left"))


def fact_payments(payments: DataFrame, orders: DataFrame, customers: DataFrame,
                  totals: DataFrame) -> DataFrame:
    """Every cleaned payment, payments of unknown orders included, with its
    order's customer and purchase date, the order total *with* freight, and
    the customer's state and coordinates.

    Payments of unknown orders carry a NULL customer id, which the customer
    join spreads over many tasks instead of piling onto one.
    """
    with_orders = payments_with_orders(payments, orders, totals)
    with_customers = left_join_spread_nulls(
        with_orders, customers, "customer_id", ["customer_state", "lat", "lng"],
        spread_by=["order_id", "payment_sequential"])
    return conform(with_customers, "dwh.fact_payments")
