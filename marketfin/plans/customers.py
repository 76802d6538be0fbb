"""Customer measures shared by the customer marts.

A *person* is ``customer_unique_id``: the marketplace issues a new
``customer_id`` per order, and the dimension maps it to the person.  Payments
without a person (unknown order or customer) are left out of every
person-level measure, otherwise they would merge into one false customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfin.functions.numeric import COUNT, OPERAND, amount, mean_of, pct, ratio, rounded_quotient, total
from marketfin.operators.joins import left_join_spread_nulls
from marketfin.operators.ranking import lower_quantile_value

PERSON = "customer_unique_id"


def payments_with_person(fact_payments: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Payment fact rows with the paying person (NULL when unknown)."""
    return left_join_spread_nulls(fact_payments, dim_customer, "customer_id", [PERSON],
                                  spread_by=["order_id", "payment_sequential"])


def customer_spend(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per ``keys``: distinct orders, Σ of payments (a total, and ``_spend`` as a double),
    share of payments in installments (× 100) and mean installment count.

    NULL persons are excluded.  Means are per payment row, skipping NULLs.
    """
    paid = payments.where(F.col(PERSON).isNotNull())
    agg = paid.groupBy(*keys).agg(
        F.count_distinct("order_id").alias("total_orders"),
        total("payment_value").alias("_total"),
        F.count("payment_value").alias("_values"),
        F.sum("is_installment").alias("_inst_payments"),
        F.count("is_installment").alias("_inst_rows"),
        F.sum("payment_installments").alias("_inst_sum"),
        F.count("payment_installments").alias("_inst_count"))
    return agg.select(
        *keys, "total_orders", "_total", amount("_total").alias("_spend"), "_values",
        pct("_inst_payments", "_inst_rows").alias("_pct_inst"),
        mean_of("_inst_sum", "_inst_count").alias("_avg_inst"))


def top_quartile(spend: DataFrame, value: str = "_spend", q: float = 0.75,
                 exact: bool = True) -> DataFrame:
    """Rows whose ``value`` is at least the lower ``q``-quantile of all
    rows' values, ties included."""
    return spend.where(F.col(value) >= lower_quantile_value(spend, value, q, exact=exact))


def preferred_payment_type(payments: DataFrame) -> DataFrame:
    """Each person's most frequent payment type by payment count over all
    states; ties go to the alphabetically first type.

    Both steps are partial aggregations, so a person with a huge number of
    payments is combined on the map side like everyone else.
    """
    counts = (payments.where(F.col(PERSON).isNotNull())
              .groupBy(PERSON, "payment_type").agg(F.count(F.lit(1)).alias("_n")))
    best = counts.groupBy(PERSON).agg(
        F.min(F.struct((-F.col("_n")).alias("neg_count"), F.col("payment_type").alias("type"))).alias("_best"))
    return best.select(PERSON, F.col("_best.type").alias("preferred_payment_type"))


def customer_recency(fact_orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per person: first and last purchase date of orders that have a
    payment, and days from the last one to the newest purchase date in the
    whole order fact (not to today).

    Every payment carries the purchase date of its order, so the orders
    themselves are read for the newest date only."""
    per_person = payments.where(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(
        F.min("date_id").alias("first_order_date"),
        F.max("date_id").alias("last_order_date"))
    newest = fact_orders.agg(F.max("date_id")).scalar()
    return per_person.withColumn("recency_days", F.datediff(F.to_date(newest), F.to_date("last_order_date")))


def clv_estimate(total: str = "_total", values: str = "_values", orders: str = "total_orders",
                 first: str = "first_order_date", last: str = "last_order_date", rough: str | None = None) -> F.Column:
    """Annualised lifetime value, rounded half away from zero:
    mean payment × 365 / max(gap, 30), where gap is the days from the first
    to the last order divided by (orders − 1), or 180 for a single order; a
    NULL gap falls back to the 30-day floor.

    With mean = total / values, each case is one exactly rounded division:
    total·365·(orders−1) / (span·values) when gap ≥ 30, total·365 / (30·values)
    for a shorter or unknown gap, and total·365 / (180·values) for one order.
    ``rough`` names the total as a double, for where no exact one exists.
    """
    n = F.col(orders).cast(COUNT)
    span = F.datediff(F.to_date(last), F.to_date(first)).cast(COUNT)
    total_n = F.col(total).try_cast(OPERAND)
    values_n = F.col(values).cast(COUNT)
    long_gap = (n > 1) & (span >= (n - 1) * 30)
    gaps = F.when(long_gap, n - 1).otherwise(1)
    days = F.when(long_gap, span).when(n > 1, 30).otherwise(180)
    exact = rounded_quotient(total_n * gaps.cast("decimal(7,0)"), values_n * days, 2, scale=365)
    return F.when(total_n.isNotNull(), exact).otherwise(ratio(F.col(rough or total).cast("double") * gaps * 365, values_n * days))
