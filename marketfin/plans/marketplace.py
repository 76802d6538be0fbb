"""Sellers, categories, routes, cities, cohorts and reviews.

These reports read the cleaned tables and facts.  Each first reduces its rows
to the finest group that it needs (say, seller and order), so that distinct
orders or persons become plain counts and a key with many rows is combined
before it is shuffled.  Money is summed as exact decimals.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfin.functions.calendar import utc_date
from marketfin.functions.numeric import money, ratio
from marketfin.operators.dedup import first_row_per_key
from marketfin.operators.ranking import ranked_running_total
from marketfin.sources.schemas import conform_columns


def _share(part: Column | str, whole: Column | str) -> Column:
    """part / whole × 100, exactly 100 when both are equal."""
    return ratio(part, whole) * F.lit(100.0)


def _freight() -> Column:
    return F.coalesce(money("freight_value"), F.lit(0))


def review_score_by_delivery(fact_orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivered orders and their mean review score by whole days late.

    A delay is rounded up, so an order that is late at all is at least one day
    late.  Orders without a delay form a row of their own.
    """
    scores = reviews.groupBy("order_id").agg(F.count("*").alias("n"), F.sum("review_score").alias("score"))
    delivered = fact_orders.where("is_delivered = 1").select(
        "order_id", F.ceil("delivery_delay_days").cast("int").alias("days_late"))
    out = delivered.join(scores, "order_id", "left").groupBy("days_late").agg(
        F.count("*").alias("delivered_orders"), F.count("n").alias("reviewed_orders"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"), ratio(F.sum("score"), F.sum("n")).alias("avg_review_score"))
    out = out.withColumn("is_late", F.when(F.col("days_late") >= 1, 1).otherwise(0))
    return conform_columns(out, "days_late int, is_late int, delivered_orders bigint, reviewed_orders bigint, "
                                "reviews bigint, avg_review_score double")


def seller_revenue_concentration(items: DataFrame) -> DataFrame:
    """Every seller ranked by revenue (price and freight), with its share of
    revenue and orders and the share that it and all larger sellers hold."""
    lines = items.where(F.col("seller_id").isNotNull()).groupBy("seller_id", "order_id").agg(
        F.count("*").alias("lines"), F.sum(money("price") + _freight()).alias("revenue"))
    orders = lines.select("order_id").distinct().agg(F.count("*")).scalar()
    sellers = lines.groupBy("seller_id").agg(
        F.sum("revenue").cast("decimal(38,10)").alias("total_revenue"), F.count("*").alias("total_orders"),
        F.sum("lines").alias("line_count"))
    ranked = ranked_running_total(sellers, [F.desc("total_revenue"), F.asc("seller_id")], "total_revenue",
                                  rank_col="revenue_rank")
    out = ranked.withColumns({
        "revenue_pct": _share("total_revenue", "grand_total"),
        "order_pct": _share("total_orders", orders),
        "cumulative_revenue_pct": _share("running", "grand_total")})
    return conform_columns(out, "seller_id string, revenue_rank bigint, total_revenue double, total_orders bigint, "
                                "line_count bigint, revenue_pct double, order_pct double, cumulative_revenue_pct double")


def freight_by_route(items: DataFrame, orders: DataFrame, customers: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """Freight, goods value and mean delivery days from seller state to customer
    state.  Unknown sellers, orders and customers have a NULL state; an order
    with several lines on a route counts once in its delivery days."""
    sellers = first_row_per_key(raw_sellers, ["seller_id"]).select("seller_id", "seller_state")
    buyers = orders.join(customers.select("customer_id", "customer_state"), "customer_id", "left").select(
        "order_id", "customer_state", "days_to_deliver_actual")
    lines = items.join(sellers, "seller_id", "left").groupBy("order_id", "seller_state").agg(
        F.count("*").alias("lines"), F.sum(money("price")).alias("value"), F.sum(_freight()).alias("freight"))
    out = lines.join(buyers, "order_id", "left").groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("line_count"), F.count("*").alias("total_orders"), F.sum("value").alias("total_value"),
        F.sum("freight").alias("total_freight"), F.avg("days_to_deliver_actual").alias("avg_delivery_days"))
    out = out.withColumn("freight_pct", _share("total_freight", "total_value"))
    return conform_columns(out, "seller_state string, customer_state string, line_count bigint, total_orders bigint, "
                                "total_value double, total_freight double, freight_pct double, avg_delivery_days double")


def mart_category_revenue(items: DataFrame, orders: DataFrame, raw_products: DataFrame,
                          raw_translation: DataFrame) -> DataFrame:
    """Orders, lines, goods value and freight by product category and purchase
    month.  Lines of unknown products or orders count under NULL."""
    products = first_row_per_key(raw_products, ["product_id"]).select("product_id", "product_category_name")
    english = first_row_per_key(raw_translation, ["product_category_name"]).select(
        "product_category_name", F.col("product_category_name_english").alias("category_english"))
    months = orders.select("order_id", F.date_format(utc_date("order_purchase_timestamp"), "yyyy-MM").alias("purchase_month"))
    lines = items.join(products, "product_id", "left").groupBy("order_id", "product_category_name").agg(
        F.count("*").alias("lines"), F.sum(money("price")).alias("value"), F.sum(_freight()).alias("freight"))
    out = lines.join(months, "order_id", "left").groupBy("product_category_name", "purchase_month").agg(
        F.count("*").alias("total_orders"), F.sum("lines").alias("line_count"),
        F.sum("value").alias("total_value"), F.sum("freight").alias("total_freight"))
    out = (out.join(english, "product_category_name", "left")
           .withColumn("total_revenue", F.col("total_value") + F.col("total_freight")))
    return conform_columns(out, "product_category_name string, purchase_month string, category_english string, "
                                "total_orders bigint, line_count bigint, total_value double, total_freight double, "
                                "total_revenue double")


def order_payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """What each order was billed and what was paid for it.

    The three tables are stacked and grouped once by order, so an order that
    only one of them knows has its row too.
    """
    none = F.lit(None).cast("decimal(38,10)")
    stacked = (orders.select("order_id", "order_status", none.alias("billed"), none.alias("paid"))
               .union(items.select("order_id", F.lit(None), (money("price") + _freight()).cast("decimal(38,10)"), none))
               .union(payments.select("order_id", F.lit(None), none, money("payment_value"))))
    sums = stacked.groupBy("order_id").agg(F.max("order_status").alias("order_status"), F.sum("billed").alias("billed"),
                                           F.sum("paid").alias("paid"))
    difference = F.coalesce("paid", F.lit(0)) - F.coalesce("billed", F.lit(0))
    out = sums.withColumn("difference", difference).withColumn(
        "outcome", F.when(F.col("order_status").isNull(), "unknown order").when(F.col("billed").isNull(), "not billed")
        .when(F.col("paid").isNull(), "not paid").when(F.col("difference") == 0, "balanced")
        .when(F.col("difference") > 0, "overpaid").otherwise("underpaid"))
    return conform_columns(out, "order_id string, order_status string, billed double, paid double, difference double, "
                                "outcome string")


def customer_cohort_retention(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Persons by the month of their first order, and how many order again in
    each later month, with what they pay."""
    day = utc_date("order_purchase_timestamp")
    persons = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    paid = payments.groupBy("order_id").agg(F.sum(money("payment_value")).alias("paid"))
    months = (orders.where(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "customer_id", (F.year(day) * 12 + F.month(day) - 1).alias("month"))
              .join(persons, "customer_id").join(paid, "order_id", "left")
              .groupBy("customer_unique_id", "month").agg(F.count("*").alias("orders"), F.sum("paid").alias("paid")))
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    cohorts = (months.withColumn("first", first)
               .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
               .agg(F.count("*").alias("active_customers"), F.sum("orders").alias("total_orders"),
                    F.coalesce(F.sum("paid"), F.lit(0)).alias("total_payment_value")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    out = cohorts.withColumn("cohort_size", size).withColumns({
        "cohort_month": F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1),
        "retention_pct": _share("active_customers", "cohort_size")})
    return conform_columns(out, "cohort_month string, months_since int, cohort_size bigint, active_customers bigint, "
                                "total_orders bigint, total_payment_value double, retention_pct double")


def uniform_city(name: str | None) -> str | None:
    """A city name in lower case, without accents and extra white space.

    UTF-8 text that was once read as Latin-1 ('sÃ£o') is restored first."""
    if name is None:
        return None
    try:
        name = name.encode("latin-1").decode("utf-8")
    except UnicodeError:
        pass  # it was not misread
    letters = unicodedata.normalize("NFD", name.lower())
    return " ".join("".join(c for c in letters if not unicodedata.category(c).startswith("M")).split())


def city_revenue(fact_payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments and persons by state and city, all spellings of a city united.

    Python sees each distinct spelling once, not each row."""
    @F.pandas_udf("string")
    def unite(names: pd.Series) -> pd.Series:
        return names.map(uniform_city)

    spellings = customers.select(F.col("customer_city").alias("spelling")).distinct().withColumn("city", unite("spelling"))
    people = (customers.join(spellings, F.col("customer_city") == F.col("spelling"), "left")
              .select("customer_id", "customer_unique_id", "city"))
    paid = fact_payments.groupBy("customer_id", "customer_state").agg(
        F.count("*").alias("payments"), F.sum(money("payment_value")).alias("paid"))
    persons = paid.join(people, "customer_id", "left").groupBy("customer_state", "city", "customer_unique_id").agg(
        F.sum("payments").alias("payments"), F.sum("paid").alias("paid"))
    out = persons.groupBy("customer_state", "city").agg(
        F.sum("payments").alias("total_transactions"), F.sum("paid").alias("total_payment_value"),
        F.count("customer_unique_id").alias("customer_count"))
    return conform_columns(out, "customer_state string, city string, total_transactions bigint, "
                                "total_payment_value double, customer_count bigint")
