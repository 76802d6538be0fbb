"""The seven finance marts, aggregated from the star schema.

Money is summed and averaged as exact decimals and returned as doubles;
rounded columns round half away from zero.  Revenue means Σ payment_value
over all order statuses, cancelled included; a transaction is a payment row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfin.functions.calendar import calendar_columns
from marketfin.functions.numeric import (EXACT, SKETCH_ACCURACY, amount, as_double, mean, pct,
                                         pct_of_total, rounded, total, total_again, total_over)
from marketfin.operators.ranking import ranked_running_total
from marketfin.plans.customers import (PERSON, clv_estimate, customer_recency,
                                       customer_spend, payments_with_person,
                                       preferred_payment_type, top_quartile)
from marketfin.sources.schemas import conform


def _person_payments(fact_payments: DataFrame, dim_customer: DataFrame,
                     person_payments: DataFrame | None) -> DataFrame:
    return person_payments if person_payments is not None else payments_with_person(fact_payments, dim_customer)


def mart_payment_summary(fact_payments: DataFrame) -> DataFrame:
    """Payment mix by type, installment bucket and purchase month.

    Reads payment_type, installment_bucket, date_id, payment_value and
    is_installment of the payment fact's rows.

    Year, month and month name are the date dimension's attributes of each
    payment's ``date_id``; they are derived from the key with the same
    calendar function that builds the dimension, which gives the same values
    as a lookup without a join.  NULL keys form their own groups.
    """
    cal = calendar_columns("date_id")
    dated = fact_payments.withColumns({k: cal[k] for k in ("year", "month", "month_name")})
    agg = dated.groupBy("payment_type", "installment_bucket", "year", "month", "month_name").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        total("payment_value").alias("_sum"),
        F.count("payment_value").alias("_values"),
        F.max("payment_value").alias("max_payment_value"),
        F.sum("is_installment").alias("total_installment_users"))
    out = agg.withColumns({
        "total_payment_value": amount("_sum"),
        "avg_payment_value": mean("_sum", "_values"),
        "pct_installment": pct("total_installment_users", "total_transactions", 2),
    })
    return conform(out, "mart.payment_summary")


def mart_high_value_customers(fact_payments: DataFrame, dim_customer: DataFrame,
                              fact_orders: DataFrame, q: float = 0.75, exact: bool = True,
                              person_payments: DataFrame | None = None) -> DataFrame:
    """Top-quartile spenders per person and state, with preferred type,
    order dates, recency and an annualised lifetime value.

    The spend threshold is over (person, state) groups, while the preferred
    type and the order dates are per person across states.
    ``person_payments`` (the payment fact joined to persons, already
    materialized) spares repeating that join for each measure.
    """
    payments = _person_payments(fact_payments, dim_customer, person_payments)
    spend = customer_spend(payments, [PERSON, "customer_state"])
    top = top_quartile(spend, "_spend", q, exact)
    joined = (top.join(preferred_payment_type(payments), PERSON, "left")
              .join(customer_recency(fact_orders, payments), PERSON, "left"))
    out = joined.select(
        PERSON, "customer_state", "total_orders",
        amount("_total", 2).alias("total_payment_value"),
        mean("_total", "_values", 2).alias("avg_payment_value"),
        "preferred_payment_type",
        rounded("_pct_inst", 2).alias("pct_installment_usage"),
        rounded("_avg_inst", 2).alias("avg_installments"),
        "last_order_date", "first_order_date", "recency_days",
        clv_estimate("_total.exact", rough="_total.rough").cast("double").alias("clv_estimate"))
    return conform(out, "mart.high_value_customers")


def mart_geo_payment(fact_payments: DataFrame, dim_customer: DataFrame,
                     q: float = 0.75, exact: bool = True,
                     person_payments: DataFrame | None = None) -> DataFrame:
    """Payments by customer state and type, with mean coordinates and the
    count and share of high-value persons.

    A person is high value when their spend over all states reaches the
    lower ``q``-quantile of person spend.  Rows are first reduced to one per
    (state, type, person), which makes both distinct-person counts plain
    counts and shrinks the data before the high-value lookup.  A person
    counts once in each (state, type) group they paid in.
    """
    payments = _person_payments(fact_payments, dim_customer, person_payments)
    person_spend = (payments.where(F.col(PERSON).isNotNull())
                    .groupBy(PERSON).agg(amount(total("payment_value")).alias("_spend")))
    high_value = top_quartile(person_spend, "_spend", q, exact).select(PERSON, F.lit(1).alias("_hv"))
    lat = F.col("lat").cast(EXACT)
    lng = F.col("lng").cast(EXACT)
    per_person = payments.groupBy("customer_state", "payment_type", PERSON).agg(
        F.count(F.lit(1)).alias("_rows"),
        total("payment_value").alias("_sum"),
        F.count("payment_value").alias("_values"),
        F.sum(lat).alias("_lat_sum"), F.count(lat).alias("_lat_n"),
        F.sum(lng).alias("_lng_sum"), F.count(lng).alias("_lng_n"))
    flagged = per_person.join(high_value, PERSON, "left")
    agg = flagged.groupBy("customer_state", "payment_type").agg(
        F.sum("_rows").alias("total_transactions"),
        total_again("_sum").alias("_sum"), F.sum("_values").alias("_values"),
        F.sum("_lat_sum").alias("_lat_sum"), F.sum("_lat_n").alias("_lat_n"),
        F.sum("_lng_sum").alias("_lng_sum"), F.sum("_lng_n").alias("_lng_n"),
        F.count(PERSON).alias("_persons"),
        F.coalesce(F.sum("_hv"), F.lit(0)).alias("high_value_customer_count"))
    out = agg.withColumns({
        "total_payment_value": amount("_sum"),
        "avg_payment_value": mean("_sum", "_values"),
        "pct_high_value": pct("high_value_customer_count", "_persons", 2),
        "avg_lat": as_double(F.try_divide(F.col("_lat_sum"), F.col("_lat_n").cast("decimal(20,0)"))),
        "avg_lng": as_double(F.try_divide(F.col("_lng_sum"), F.col("_lng_n").cast("decimal(20,0)"))),
    })
    return conform(out, "mart.geo_payment")


def mart_installment_impact(fact_payments: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Payment size, order value (items without freight) and revenue share
    by installment bucket, over the payment fact's rows (or the cleaned
    payments, which are the same rows).

    The grand total for the revenue share is taken over the bucket rows,
    of which there are at most five.
    """
    orders = fact_orders.select("order_id", F.col("total_order_value").alias("_order_value"))
    joined = fact_payments.select("order_id", "installment_bucket", "payment_value",
                                  "payment_installments").join(orders, "order_id", "left")
    agg = joined.groupBy("installment_bucket").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        total("payment_value").alias("_sum"), F.count("payment_value").alias("_values"),
        total("_order_value").alias("_orders"), F.count("_order_value").alias("_order_values"),
        F.avg(F.col("payment_installments").cast(EXACT)).alias("_avg_inst"))
    everything = Window.partitionBy()
    out = agg.select(
        "installment_bucket", "total_transactions",
        mean("_sum", "_values", 2).alias("avg_payment_value"),
        mean("_orders", "_order_values", 2).alias("avg_order_value"),
        rounded("_avg_inst", 2).alias("avg_installments"),
        amount("_sum", 2).alias("total_revenue"),
        pct_of_total(F.struct(F.round("_sum.exact", 2).alias("exact"), "_sum.rough"), total_over("_sum", everything), 2)
        .alias("pct_of_total_revenue"))
    return conform(out, "mart.installment_impact")


def mart_revenue_concentration(fact_payments: DataFrame, dim_customer: DataFrame,
                               partitions: int | None = None,
                               person_payments: DataFrame | None = None) -> DataFrame:
    """Every (person, state) spender ranked by spend, with running totals.

    Ranks run 1..N by spend descending (NULL spend last), ties broken by
    person then state.  The global rank and running sum are computed over
    range-partitioned slices with broadcast offsets, never in one task.
    """
    payments = _person_payments(fact_payments, dim_customer, person_payments).where(F.col(PERSON).isNotNull())
    spend = payments.groupBy(PERSON, "customer_state").agg(
        total("payment_value").alias("_spend"), F.count_distinct("order_id").alias("total_orders"))
    # Spends that no exact total can hold rank first and turn the running totals after them into rough ones.
    huge = F.col("_spend.exact").isNull() & F.col("_spend.rough").isNotNull()
    spend = spend.select(PERSON, "customer_state", "total_orders", "_spend.exact", "_spend.rough", huge.cast("long").alias("huge"))
    order = [F.desc("huge"), F.when(F.col("huge") == 1, F.col("rough")).desc_nulls_last(), F.col("exact").desc_nulls_last(), F.col(PERSON).asc(), F.col("customer_state").asc_nulls_first()]
    ranked = ranked_running_total(spend, order, "exact", partitions,
                                  rank_col="revenue_rank", running_col="_cum",
                                  count_col="total_customers", total_col="_total",
                                  more={"rough": ("_rough_cum", "_rough_total"), "huge": ("_huge_cum", "_huge")})
    exact = F.col("_huge") == 0
    joined = ranked.join(preferred_payment_type(payments), PERSON, "left")
    out = joined.select(
        PERSON, "customer_state",
        F.coalesce(as_double("exact"), "rough").alias("total_payment_value"),
        "revenue_rank", "total_customers",
        pct("revenue_rank", "total_customers", 4).alias("rank_pct"),
        F.when(exact, as_double("_cum")).otherwise(F.col("_rough_cum")).alias("cumulative_revenue"),
        F.when(exact, as_double("_total")).otherwise(F.col("_rough_total")).alias("total_revenue"),
        F.when(exact, pct("_cum", "_total", 4)).otherwise(pct("_rough_cum", "_rough_total", 4)).alias("cumulative_revenue_pct"),
        "preferred_payment_type", "total_orders")
    return conform(out, "mart.revenue_concentration")


def mart_payment_distribution(fact_payments: DataFrame, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Payment value distribution per type, over the payment fact's rows
    (the cleaned payments hold the same rows and values).

    The five percentiles come from one mergeable quantile sketch per type
    (rank error at most n / ``accuracy``), never interpolated.
    """
    agg = fact_payments.groupBy("payment_type").agg(
        F.count("payment_value").alias("transaction_count"),
        total("payment_value").alias("_sum"),
        F.stddev_samp("payment_value").alias("_std"),
        F.percentile_approx("payment_value", [0.10, 0.25, 0.50, 0.75, 0.90], accuracy).alias("_p"),
        F.max("payment_value").alias("_max"),
        F.min("payment_value").alias("_min"))
    out = agg.select(
        "payment_type", "transaction_count",
        mean("_sum", "transaction_count", 2).alias("mean_payment_value"),
        rounded("_std", 2).alias("stddev_payment_value"),
        *[rounded(F.col("_p")[i], 2).alias(name)
          for i, name in enumerate(["p10", "p25", "p50_median", "p75", "p90"])],
        rounded("_max", 2).alias("max_payment_value"),
        rounded("_min", 2).alias("min_payment_value"))
    return conform(out, "mart.payment_distribution")


def mart_revenue_leakage(fact_payments: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Payments by order status and type, every status included; payments
    of unknown orders form the NULL status group.  Reads the payment fact's
    rows (or the cleaned payments, which are the same rows)."""
    statuses = fact_orders.select("order_id", "order_status")
    joined = fact_payments.join(statuses, "order_id", "left")
    agg = joined.groupBy("order_status", "payment_type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        total("payment_value").alias("_sum"),
        F.count("payment_value").alias("_values"),
        F.sum("is_installment").alias("installment_count"))
    out = agg.select(
        "order_status", "payment_type", "transaction_count",
        amount("_sum", 2).alias("total_payment_value"),
        mean("_sum", "_values", 2).alias("avg_payment_value"),
        "installment_count",
        pct("installment_count", "transaction_count", 2).alias("pct_installment"))
    return conform(out, "mart.revenue_leakage")


