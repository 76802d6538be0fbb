"""How likely an order is to arrive late, as known when it is placed.

An order is late if its delivery takes longer than was promised.  So earlier
deliveries are counted by route and by the days they took, and the risk of a
new order is the share of them that took longer than its promise.  A route
with few deliveries leans on those of all routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketfin.functions.calendar import utc_date
from marketfin.operators.dedup import first_row_per_key
from marketfin.operators.joins import left_join_spread_nulls
from marketfin.sources.schemas import conform_columns

# Deliveries of this many days and more are counted together.
LONGEST = 120
# Deliveries of all routes that each route's own are mixed with.
PRIOR = 200.0
ROUTE = ["seller_place", "customer_place"]


def _place(state: str) -> Column:
    return F.coalesce(F.upper(F.trim(F.col(state))), F.lit(""))


def _routes(orders: DataFrame, items: DataFrame, customers: DataFrame, raw_sellers: DataFrame) -> DataFrame:
    """One row per order and state that it is sent from (an empty one if no seller is known)."""
    sellers = first_row_per_key(raw_sellers, ["seller_id"]).select("seller_id", _place("seller_state").alias("seller_place"))
    sent_from = items.join(sellers, "seller_id").select("order_id", "seller_place").distinct()
    placed = left_join_spread_nulls(orders, customers, "customer_id", ["customer_state"], spread_by=["order_id"])
    return (placed.withColumn("customer_place", _place("customer_state"))
            .join(sent_from, "order_id", "left").fillna("", ["seller_place"]))


def _longer(days: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per group and number of days from 0 to ``LONGEST``: deliveries that took
    so many days, more days, and all of the group."""
    every = days.select(*keys).distinct() if keys else days.sparkSession.range(1).select()
    every = every.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(LONGEST))))
    counts = days.groupBy(*keys, "day").agg(F.sum("deliveries").alias("n"))
    n = F.coalesce("n", F.lit(0))
    group = Window.partitionBy(*keys)
    after = group.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return every.join(counts, [*keys, "day"], "left").select(
        *keys, "day", n.alias(f"{name}_same"), F.coalesce(F.sum(n).over(after), F.lit(0)).alias(f"{name}_more"),
        F.sum(n).over(group).alias(f"{name}_all"))


def late_delivery_risk(orders: DataFrame, items: DataFrame, customers: DataFrame, raw_sellers: DataFrame,
                       since: str = "2023-07-01", settled_days: int = 60) -> DataFrame:
    """The probability of late arrival of every order placed from ``since`` (UTC) on
    that has an estimated delivery date.

    Learned from orders placed at least ``settled_days`` before and delivered before
    ``since``: of more recent ones, only the quick deliveries would be known.  An order
    sent from several states has the risk of its slowest route.  Without any earlier
    delivery every risk is one half.  ``is_late`` is NULL until the order is delivered.
    """
    start = F.lit(since).cast("date")
    bought = utc_date("order_purchase_timestamp")
    took, promised = F.col("days_to_deliver_actual"), F.col("days_to_deliver_estimated")
    learned = orders.where((bought < F.date_sub(start, settled_days)) & (took >= 0)
                           & (utc_date("order_delivered_customer_date") < start))
    days = (_routes(learned.select("order_id", "customer_id", "days_to_deliver_actual"), items, customers, raw_sellers)
            .groupBy(*ROUTE, F.least(F.floor(took), F.lit(LONGEST)).cast("int").alias("day"))
            .agg(F.count("*").alias("deliveries")))
    scored = orders.where((bought >= start) & promised.isNotNull()).select(
        "order_id", "customer_id", "days_to_deliver_estimated", "is_delivered", "delivery_delay_days", "is_late")
    promise = F.greatest(promised, F.lit(0.0))
    # Within one day, deliveries count as evenly spread.
    asked = _routes(scored, items, customers, raw_sellers).withColumns({
        "day": F.least(F.floor(promise), F.lit(LONGEST)).cast("int"), "rest": 1 - (promise - F.floor(promise))})
    # At most LONGEST + 1 rows for all routes together.
    overall = F.broadcast(_longer(days, [], "any"))
    risks = asked.join(_longer(days, ROUTE, "own"), [*ROUTE, "day"], "left").join(overall, "day", "left")

    def longer(name: str) -> Column:
        return F.coalesce(F.col(f"{name}_more") + F.col("rest") * F.col(f"{name}_same"), F.lit(0.0))

    usual = F.coalesce(F.try_divide(longer("any"), F.col("any_all")), F.lit(0.5))
    risk = (longer("own") + PRIOR * usual) / (F.coalesce("own_all", F.lit(0)) + PRIOR)
    outcome = F.when((F.col("is_delivered") == 1) & F.col("delivery_delay_days").isNotNull(), F.col("is_late"))
    out = risks.groupBy("order_id").agg(F.max(risk).alias("late_probability"), F.first(outcome).alias("is_late"))
    return conform_columns(out, "order_id string, late_probability double, is_late int")
