"""Dashboard reports, each over one mart.

Reports read the marts' stored values, so their rounding follows the
stored (possibly already rounded) numbers.  Rounding is half away from zero
unless a report says otherwise.  Some reports average per-row averages or
add per-type distinct counts across types; they say so, because a person can
then count more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfin.functions.calendar import calendar_columns
from marketfin.functions.numeric import (EXACT, PART, amount, mean, pct, pct_of_total, ratio, rounded,
                                         rounded_quotient, total, total_over)
from marketfin.plans.clean import INSTALLMENT_BUCKETS
from marketfin.sources.schemas import conform_columns


def _everything() -> Window:
    """A frame over the whole (small) result."""
    return Window.partitionBy()


def _average(c: str, places: int | None = None) -> F.Column:
    """Aggregate: the mean of a money column, NULLs skipped."""
    return mean(total(c), F.count(c), places)


def _difference(a: str, b: str) -> F.Column:
    """Two stored amounts subtracted without the error of their double form."""
    return F.coalesce((F.col(a).try_cast(PART) - F.col(b).try_cast(PART)).cast("double"), F.col(a) - F.col(b))


def _bucket_order(c: str = "installment_bucket") -> F.Column:
    order = F.lit(len(INSTALLMENT_BUCKETS))
    for i, bucket in reversed(list(enumerate(INSTALLMENT_BUCKETS))):
        order = F.when(F.col(c) == bucket, F.lit(i)).otherwise(order)
    return order


# Payment mix, over mart_payment_summary.

def transactions_by_payment_type(m: DataFrame) -> DataFrame:
    """Payment rows per type, largest first."""
    out = m.groupBy("payment_type").agg(F.sum("total_transactions").alias("total_transactions"))
    out = out.orderBy(F.desc("total_transactions"), "payment_type")
    return conform_columns(out, "payment_type string, total_transactions bigint")


def revenue_by_payment_type(m: DataFrame) -> DataFrame:
    """Σ payment value per type, unrounded, largest first."""
    out = m.groupBy("payment_type").agg(
        amount(total("total_payment_value")).alias("total_revenue"))
    out = out.orderBy(F.desc_nulls_last("total_revenue"), "payment_type")
    return conform_columns(out, "payment_type string, total_revenue double")


def payment_method_trend(m: DataFrame) -> DataFrame:
    """Monthly transactions per type; ``period`` is 'yyyy-MM', NULL for
    payments without a purchase date."""
    agg = m.groupBy("year", "month", "payment_type").agg(
        F.sum("total_transactions").alias("total_transactions"))
    out = agg.withColumn("period", F.concat(
        F.col("year").cast("string"), F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0")))
    out = out.orderBy("year", "month", "payment_type")
    return conform_columns(out, "period string, payment_type string, total_transactions bigint")


def card_avg_value_by_bucket(m: DataFrame) -> DataFrame:
    """Mean credit-card payment per bucket, in bucket display order."""
    cards = m.where(F.col("payment_type") == "credit_card")
    agg = cards.groupBy("installment_bucket").agg(
        total("total_payment_value").alias("_sum"),
        F.sum("total_transactions").alias("_n"))
    out = agg.withColumn("avg_payment_value", mean("_sum", "_n", 2))
    out = out.orderBy(_bucket_order(), "installment_bucket")
    return conform_columns(out, "installment_bucket string, avg_payment_value double")


def card_revenue_by_bucket(m: DataFrame) -> DataFrame:
    """Credit-card revenue per bucket, unrounded, in bucket display order."""
    cards = m.where(F.col("payment_type") == "credit_card")
    out = cards.groupBy("installment_bucket").agg(
        amount(total("total_payment_value")).alias("total_revenue"))
    out = out.orderBy(_bucket_order(), "installment_bucket")
    return conform_columns(out, "installment_bucket string, total_revenue double")


# Geography, over mart_geo_payment.

def _state_rollup(m: DataFrame) -> DataFrame:
    return m.groupBy("customer_state").agg(
        F.sum("total_transactions").alias("total_transactions"),
        total("total_payment_value").alias("_sum"),
        F.sum("high_value_customer_count").alias("_hvc"),
        F.avg(F.col("pct_high_value").cast(EXACT)).alias("_pct_hv"),
        F.avg(F.col("avg_lat").cast(EXACT)).alias("_lat"),
        F.avg(F.col("avg_lng").cast(EXACT)).alias("_lng"))


def state_revenue_overview(m: DataFrame) -> DataFrame:
    """Per state: transactions, revenue, mean payment, high-value counts
    (a person counts once per payment type) and unweighted mean share and
    coordinates over the state's type rows."""
    agg = _state_rollup(m)
    out = agg.select(
        "customer_state", "total_transactions",
        amount("_sum", 2).alias("total_revenue"),
        mean("_sum", "total_transactions", 2).alias("avg_payment_value"),
        F.col("_hvc").alias("total_hvc_count"),
        rounded("_pct_hv", 2).alias("avg_pct_high_value"),
        rounded("_lat", 4).alias("avg_lat"), rounded("_lng", 4).alias("avg_lng"))
    out = out.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_state"))
    return conform_columns(out, "customer_state string, total_transactions bigint, total_revenue double, "
                                "avg_payment_value double, total_hvc_count bigint, avg_pct_high_value double, "
                                "avg_lat double, avg_lng double")


def top_payment_method_by_state(m: DataFrame) -> DataFrame:
    """Each state's payment type(s) with the most transactions, ties kept;
    rows without a state are dropped."""
    states = m.where(F.col("customer_state").isNotNull())
    top = states.withColumn("_max", F.max("total_transactions").over(Window.partitionBy("customer_state")))
    out = top.where(F.col("total_transactions") == F.col("_max")).select(
        "customer_state", "payment_type", "total_transactions",
        rounded("total_payment_value", 2).alias("total_revenue"),
        rounded("avg_payment_value", 2).alias("avg_payment_value"))
    out = out.orderBy(F.desc_nulls_last("total_revenue"), "customer_state", "payment_type")
    return conform_columns(out, "customer_state string, payment_type string, total_transactions bigint, "
                                "total_revenue double, avg_payment_value double")


def state_payment_matrix(m: DataFrame) -> DataFrame:
    """Every (state, type) row with rounded money and shares."""
    out = m.select(
        "customer_state", "payment_type", "total_transactions",
        rounded("total_payment_value", 2).alias("total_revenue"),
        rounded("avg_payment_value", 2).alias("avg_payment_value"),
        "high_value_customer_count",
        rounded("pct_high_value", 2).alias("pct_high_value"))
    out = out.orderBy(F.asc_nulls_last("customer_state"), F.desc("total_transactions"), "payment_type")
    return conform_columns(out, "customer_state string, payment_type string, total_transactions bigint, "
                                "total_revenue double, avg_payment_value double, "
                                "high_value_customer_count bigint, pct_high_value double")


def low_aov_states(m: DataFrame) -> DataFrame:
    """States whose rounded mean payment is below the unweighted mean of the
    mart rows' mean payments, by transaction volume (volume does not filter)."""
    agg = _state_rollup(m)
    benchmark = m.agg(_average("avg_payment_value")).scalar()
    rows = agg.select(
        "customer_state", "total_transactions",
        amount("_sum", 2).alias("total_revenue"),
        mean("_sum", "total_transactions", 2).alias("avg_payment_value"),
        F.col("_hvc").alias("hvc_count"),
        rounded("_lat", 4).alias("lat"), rounded("_lng", 4).alias("lng"))
    out = rows.where(F.col("avg_payment_value") < benchmark)
    out = out.orderBy(F.desc("total_transactions"), F.asc_nulls_last("customer_state"))
    return conform_columns(out, "customer_state string, total_transactions bigint, total_revenue double, "
                                "avg_payment_value double, hvc_count bigint, lat double, lng double")


def card_penetration_by_state(m: DataFrame) -> DataFrame:
    """Credit-card share of transactions and card revenue per state."""
    card = F.col("payment_type") == "credit_card"
    agg = m.groupBy("customer_state").agg(
        F.sum(F.when(card, F.col("total_transactions")).otherwise(0)).alias("cc_transactions"),
        F.sum("total_transactions").alias("all_transactions"),
        total(F.when(card, F.col("total_payment_value"))).alias("_cc_sum"))
    out = agg.select(
        "customer_state", "cc_transactions", "all_transactions",
        pct("cc_transactions", "all_transactions", 2).alias("cc_penetration_pct"),
        F.coalesce(amount("_cc_sum", 2), F.lit(0.0)).alias("cc_revenue"))
    out = out.orderBy(F.desc_nulls_last("cc_penetration_pct"), F.asc_nulls_last("customer_state"))
    return conform_columns(out, "customer_state string, cc_transactions bigint, all_transactions bigint, "
                                "cc_penetration_pct double, cc_revenue double")


# High-value customers, over mart_high_value_customers.

def hvc_overview(m: DataFrame) -> DataFrame:
    """One row summarising all high-value (person, state) rows."""
    out = m.agg(
        F.count(F.lit(1)).alias("total_hvc_count"),
        amount(total("total_payment_value"), 2).alias("total_hvc_revenue"),
        _average("total_payment_value", 2).alias("avg_hvc_spend"),
        rounded(F.avg(F.col("total_orders").cast(EXACT)), 2).alias("avg_orders_per_hvc"),
        _average("clv_estimate", 2).alias("avg_clv"),
        rounded(F.avg(F.col("recency_days").cast(EXACT)), 0).alias("avg_recency_days"))
    return conform_columns(out, "total_hvc_count bigint, total_hvc_revenue double, avg_hvc_spend double, "
                                "avg_orders_per_hvc double, avg_clv double, avg_recency_days double")


def hvc_by_state(m: DataFrame) -> DataFrame:
    out = m.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("hvc_count"),
        amount(total("total_payment_value"), 2).alias("total_revenue"),
        _average("total_payment_value", 2).alias("avg_spend"),
        _average("clv_estimate", 2).alias("avg_clv"))
    out = out.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_state"))
    return conform_columns(out, "customer_state string, hvc_count bigint, total_revenue double, "
                                "avg_spend double, avg_clv double")


def hvc_payment_preference(m: DataFrame) -> DataFrame:
    """High-value rows per preferred type, with their share of all rows."""
    agg = m.groupBy("preferred_payment_type").agg(
        F.count(F.lit(1)).alias("hvc_count"),
        _average("total_payment_value", 2).alias("avg_spend"),
        rounded(F.avg(F.col("avg_installments").cast(EXACT)), 2).alias("avg_installments"))
    out = agg.withColumn("pct_of_hvcs", pct(F.col("hvc_count"), F.sum("hvc_count").over(_everything()), 2))
    out = out.orderBy(F.desc("hvc_count"), F.asc_nulls_last("preferred_payment_type"))
    return conform_columns(out, "preferred_payment_type string, hvc_count bigint, pct_of_hvcs double, "
                                "avg_spend double, avg_installments double")


def hvc_buyer_segments(m: DataFrame) -> DataFrame:
    """Label each high-value row by frequency (≥ 2 orders) and basket
    (mean payment ≥ the mart-wide mean of mean payments)."""
    mean_basket = m.agg(_average("avg_payment_value")).scalar()
    high_freq = F.col("total_orders") >= 2
    high_basket = F.col("avg_payment_value") >= mean_basket
    label = (F.when(high_freq & high_basket, "High Frequency + High Basket")
             .when(high_freq & ~high_basket, "High Frequency + Low Basket")
             .when(~high_freq & high_basket, "Low Frequency + High Basket")
             .otherwise("Low Frequency + Low Basket"))
    out = m.withColumn("buyer_type", label)
    out = out.orderBy(F.desc_nulls_last("total_payment_value"), "customer_unique_id",
                      F.asc_nulls_last("customer_state"))
    return conform_columns(out, "customer_unique_id string, customer_state string, total_orders bigint, "
                                "total_payment_value double, avg_payment_value double, clv_estimate double, "
                                "buyer_type string")


def hvc_recency_segments(m: DataFrame) -> DataFrame:
    """High-value rows by days since their last order; NULL recency counts
    as churned."""
    r = F.col("recency_days")
    segment = (F.when(r <= 30, "Active (≤30d)").when(r <= 90, "Recent (31-90d)")
               .when(r <= 180, "Lapsing (91-180d)").otherwise("Churned (180d+)"))
    agg = m.withColumn("recency_segment", segment).groupBy("recency_segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        _average("total_payment_value", 2).alias("avg_spend"),
        _average("clv_estimate", 2).alias("avg_clv"),
        rounded(F.avg(F.col("total_orders").cast(EXACT)), 1).alias("avg_orders"),
        F.min("recency_days").alias("_min_recency"))
    out = agg.orderBy(F.asc_nulls_last("_min_recency"), "recency_segment")
    return conform_columns(out, "recency_segment string, customer_count bigint, avg_spend double, "
                                "avg_clv double, avg_orders double")


def top_hvc_by_clv(m: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` high-value rows with the highest lifetime value."""
    out = m.orderBy(F.desc_nulls_last("clv_estimate"), "customer_unique_id",
                    F.asc_nulls_first("customer_state")).limit(k)
    out = out.select(
        "customer_unique_id", "customer_state", "total_orders",
        rounded("total_payment_value", 2).alias("total_spend"),
        rounded("avg_payment_value", 2).alias("avg_order_value"),
        "preferred_payment_type", "recency_days",
        rounded("clv_estimate", 2).alias("clv_estimate"))
    return conform_columns(out, "customer_unique_id string, customer_state string, total_orders bigint, "
                                "total_spend double, avg_order_value double, preferred_payment_type string, "
                                "recency_days int, clv_estimate double")


# Installments, over mart_installment_impact and mart_payment_distribution.

def installment_overview(m: DataFrame) -> DataFrame:
    out = m.select(
        "installment_bucket", "total_transactions",
        *[rounded(c, 2).alias(c) for c in ("avg_payment_value", "avg_order_value", "avg_installments",
                                      "total_revenue", "pct_of_total_revenue")])
    out = out.orderBy(F.desc_nulls_last("avg_payment_value"), "installment_bucket")
    return conform_columns(out, "installment_bucket string, total_transactions bigint, "
                                "avg_payment_value double, avg_order_value double, avg_installments double, "
                                "total_revenue double, pct_of_total_revenue double")


def installment_aov_lift(m: DataFrame) -> DataFrame:
    """Mean payment per bucket and its lift over bucket '1' (NULL without
    bucket '1' or when its mean is 0).  The mart has at most five rows."""
    base = F.max(F.when(F.col("installment_bucket") == "1", F.col("avg_payment_value"))).over(_everything())
    lift = _difference("avg_payment_value", "_b")
    out = m.withColumn("_b", base).select(
        "installment_bucket",
        rounded("avg_payment_value", 2).alias("avg_payment_value"),
        rounded(lift, 2).alias("lift_vs_single_payment"),
        pct(lift, "_b", 2).alias("lift_pct"))
    out = out.orderBy(F.desc_nulls_last("avg_payment_value"), "installment_bucket")
    return conform_columns(out, "installment_bucket string, avg_payment_value double, "
                                "lift_vs_single_payment double, lift_pct double")


def payment_value_spread(m: DataFrame) -> DataFrame:
    out = m.select(
        "payment_type", "transaction_count",
        rounded("mean_payment_value", 2).alias("mean_aov"),
        rounded("stddev_payment_value", 2).alias("stddev"),
        rounded("p25", 2).alias("p25"),
        rounded("p50_median", 2).alias("median"),
        rounded("p75", 2).alias("p75"),
        rounded(_difference("p75", "p25"), 2).alias("iqr"),
        rounded("p90", 2).alias("p90"))
    out = out.orderBy(F.desc_nulls_last("mean_aov"), "payment_type")
    return conform_columns(out, "payment_type string, transaction_count bigint, mean_aov double, "
                                "stddev double, p25 double, median double, p75 double, iqr double, p90 double")


def installment_uplift(m: DataFrame, rates: tuple[float, float] = (0.10, 0.25)) -> DataFrame:
    """What-if revenue if a share of single-payment purchases moved to 4-6
    installments; empty when either bucket is missing.  All payment types
    count."""
    single = m.where(F.col("installment_bucket") == "1").select(
        F.col("avg_payment_value").alias("_s"), F.col("total_transactions").alias("_c"))
    target = m.where(F.col("installment_bucket") == "4-6").select(
        F.col("avg_payment_value").alias("_t"))
    lift = _difference("_t", "_s")

    def uplift(rate: float) -> F.Column:
        """Whole-number arithmetic in percent, so that no digit is lost before rounding."""
        exact = rounded_quotient(F.col("_c") * round(rate * 100) * lift.try_cast("decimal(18,4)"), F.lit(100), 2)
        return F.coalesce(exact, F.col("_c") * rate * lift)

    low, high = rates
    out = single.crossJoin(target).select(
        rounded("_s", 2).alias("current_single_aov"),
        rounded("_t", 2).alias("target_installment_aov"),
        rounded(lift, 2).alias("aov_lift_per_customer"),
        uplift(low).alias("uplift_10pct_conversion"), uplift(high).alias("uplift_25pct_conversion"))
    return conform_columns(out, "current_single_aov double, target_installment_aov double, "
                                "aov_lift_per_customer double, uplift_10pct_conversion double, "
                                "uplift_25pct_conversion double")


# Concentration, over mart_revenue_concentration.

def pareto_summary(m: DataFrame) -> DataFrame:
    """Cumulative customers, revenue and revenue share by percentile band.

    Bands are aggregated first (at most five rows), so the running sums over
    bands never touch customer-sized data.
    """
    rp = F.col("rank_pct")
    band = (F.when(rp <= 10, "Top 10%").when(rp <= 20, "Top 20%").when(rp <= 30, "Top 30%")
            .when(rp <= 50, "Top 50%").otherwise("Bottom 50%"))
    bands = m.withColumn("customer_segment", band).groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("_n"),
        total("total_payment_value").alias("_rev"),
        F.min("rank_pct").alias("_min_rank"),
        F.max("cumulative_revenue_pct").alias("_max_cum"))
    bands = bands.withColumn("_rev", F.struct(F.round("_rev.exact", 2).alias("exact"), "_rev.rough"))
    running = Window.orderBy("_min_rank")  # RANGE frame: bands with equal minimum count together
    out = bands.select(
        "customer_segment",
        F.sum("_n").over(running).alias("cumulative_customers"),
        amount(total_over("_rev", running)).alias("cumulative_revenue"),
        rounded("_max_cum", 2).alias("cumulative_revenue_pct"),
        "_min_rank")
    out = out.orderBy("_min_rank", "customer_segment")
    return conform_columns(out, "customer_segment string, cumulative_customers bigint, "
                                "cumulative_revenue double, cumulative_revenue_pct double")


def lorenz_curve(m: DataFrame) -> DataFrame:
    """Cumulative revenue share per whole-percent rank (rounded half to
    even), with the equality line.  Biggest spenders rank first, so the
    curve lies on or above the line."""
    out = (m.groupBy(F.bround(F.col("rank_pct").cast(EXACT), 0).cast("double").alias("rank_pct"))
           .agg(F.max("cumulative_revenue_pct").alias("cumulative_revenue_pct"))
           .withColumn("equality_line", F.col("rank_pct"))
           .orderBy("rank_pct"))
    return conform_columns(out, "rank_pct double, cumulative_revenue_pct double, equality_line double")


def top_customers_by_revenue(m: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best-ranked spenders; ranks are unique, so a filter on the
    rank selects exactly min(k, N) rows without a sort of the whole mart."""
    out = m.where(F.col("revenue_rank") <= k).select(
        "revenue_rank", "customer_unique_id", "customer_state",
        rounded("total_payment_value", 2).alias("total_spend"),
        "total_orders", "preferred_payment_type",
        rounded("rank_pct", 2).alias("rank_pct"),
        rounded("cumulative_revenue_pct", 2).alias("cumulative_revenue_pct")).orderBy("revenue_rank")
    return conform_columns(out, "revenue_rank bigint, customer_unique_id string, customer_state string, "
                                "total_spend double, total_orders bigint, preferred_payment_type string, "
                                "rank_pct double, cumulative_revenue_pct double")


def top_quintile_by_state(m: DataFrame) -> DataFrame:
    top = m.where(F.col("rank_pct") <= 20)
    out = top.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("customer_count"),
        amount(total("total_payment_value"), 2).alias("total_revenue"),
        rounded(F.avg(F.col("rank_pct").cast(EXACT)), 2).alias("avg_rank_pct"),
        rounded(F.min("rank_pct"), 2).alias("best_rank_pct"))
    out = out.orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_state"))
    return conform_columns(out, "customer_state string, customer_count bigint, total_revenue double, "
                                "avg_rank_pct double, best_rank_pct double")


def top_quintile_payment_preference(m: DataFrame) -> DataFrame:
    top = m.where(F.col("rank_pct") <= 20)
    agg = top.groupBy("preferred_payment_type").agg(
        F.count(F.lit(1)).alias("customer_count"),
        amount(total("total_payment_value"), 2).alias("total_revenue"))
    out = agg.withColumn("pct", pct(F.col("customer_count"), F.sum("customer_count").over(_everything()), 2))
    out = out.orderBy(F.desc("customer_count"), F.asc_nulls_last("preferred_payment_type"))
    return conform_columns(out, "preferred_payment_type string, customer_count bigint, pct double, "
                                "total_revenue double")


def gini_coefficient(m: DataFrame) -> DataFrame:
    """Gini index of spend: 2·Σ((N − rank + 0.5)·x) / (N·Σx) − 1, with rank 1
    the biggest spender; NULL when Σx is 0 or the mart is empty.  One
    partially aggregated pass."""
    rough = F.col("total_payment_value")
    x = rough.try_cast("decimal(22,4)")
    weight = (F.col("total_customers") - F.col("revenue_rank")) * 2 + 1
    agg = m.agg(F.sum(weight.cast("decimal(13,0)") * x).alias("_weighted"), F.sum(x).alias("_sum"),
                F.sum(weight * rough).alias("_rough_weighted"), F.sum(rough).alias("_rough"),
                (F.count(x) == F.count(rough)).alias("_exact"), F.max("total_customers").cast("decimal(13,0)").alias("_n"))
    even = (F.col("_n") * F.col("_sum").cast("decimal(24,4)")).cast("decimal(38,4)")
    exact = rounded_quotient(F.col("_weighted") - even, even, 2)
    plain = F.round(ratio("_rough_weighted", F.col("_n") * F.col("_rough")) - 1, 2)
    out = agg.select(F.when(F.col("_exact"), exact).otherwise(plain).alias("gini_coefficient"))
    return conform_columns(out, "gini_coefficient double")


# Leakage, over mart_revenue_leakage.

def revenue_leakage_detail(m: DataFrame) -> DataFrame:
    out = m.select(
        "order_status", "payment_type", "transaction_count",
        rounded("total_payment_value", 2).alias("lost_or_at_risk_revenue"),
        rounded("avg_payment_value", 2).alias("avg_order_value"),
        "installment_count",
        rounded("pct_installment", 2).alias("pct_installment"))
    out = out.orderBy(F.asc_nulls_last("order_status"), F.desc_nulls_last("lost_or_at_risk_revenue"),
                      "payment_type")
    return conform_columns(out, "order_status string, payment_type string, transaction_count bigint, "
                                "lost_or_at_risk_revenue double, avg_order_value double, "
                                "installment_count bigint, pct_installment double")


def revenue_leakage_kpi(m: DataFrame, statuses: tuple[str, ...] = ("canceled", "unavailable")) -> DataFrame:
    """Revenue tied to cancelled and unavailable orders; the mean is the
    unweighted mean of the matching rows' mean payments."""
    lost = F.col("order_status").isin(*statuses)
    agg = m.agg(
        total(F.when(lost, F.col("total_payment_value"))).alias("_lost"),
        F.sum(F.when(lost, F.col("transaction_count"))).alias("cancelled_transactions"),
        total(F.when(lost, F.col("avg_payment_value"))).alias("_means"), F.count(F.when(lost, F.col("avg_payment_value"))).alias("_rows"),
        total("total_payment_value").alias("_all"))
    out = agg.select(
        amount("_lost").alias("total_lost_revenue"),
        "cancelled_transactions",
        mean("_means", "_rows", 2).alias("avg_cancelled_order_value"),
        pct_of_total("_lost", "_all", 2).alias("pct_of_all_revenue"))
    return conform_columns(out, "total_lost_revenue double, cancelled_transactions bigint, "
                                "avg_cancelled_order_value double, pct_of_all_revenue double")


# Delivery, over the order fact and the customer dimension.

def delivery_performance(fact_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Delivered orders per customer state and purchase month: how many,
    how many arrived after the estimate (``late_pct``), mean days from
    purchase to delivery and mean days past the estimate (negative when
    early).  Means skip orders without a delivery date; a NULL state or
    month forms its own group."""
    cal = calendar_columns("date_id")
    delivered = (fact_orders.where(F.col("is_delivered") == 1)
                 .join(dim_customer.select("customer_id", "customer_state"), "customer_id", "left")
                 .withColumns({"year": cal["year"], "month": cal["month"]}))
    agg = delivered.groupBy("customer_state", "year", "month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("is_late").alias("late_orders"),
        F.avg(F.col("days_to_deliver_actual").cast(EXACT)).alias("_days"),
        F.avg(F.col("delivery_delay_days").cast(EXACT)).alias("_delay"))
    out = agg.select(
        "customer_state", "year", "month", "delivered_orders", "late_orders",
        pct("late_orders", "delivered_orders", 2).alias("late_pct"),
        rounded("_days", 2).alias("avg_days_to_deliver"),
        rounded("_delay", 2).alias("avg_delay_days"))
    out = out.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"), F.asc_nulls_last("customer_state"))
    return conform_columns(out, "customer_state string, year int, month int, delivered_orders bigint, "
                                "late_orders bigint, late_pct double, avg_days_to_deliver double, "
                                "avg_delay_days double")
