"""Revenue of the months ahead, per customer state.

A state's level is the weighted mean of its past months, recent months
weighing more.  Single states are too noisy for a trend of their own, so all
follow the trend of the whole marketplace, a line fitted with the same
weights.  How fast weights fade and how much of the trend to believe is
chosen by trial: each choice forecasts months that are already known, from
the months before them, and the one with the smallest total error is taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfin.functions.calendar import utc_date
from marketfin.functions.numeric import amount, total
from marketfin.sources.schemas import conform_columns

# Months after which a month's weight has halved.
HALF_LIVES = (1.0, 3.0, 6.0, 12.0)
# Shares of the marketplace's trend that a forecast may follow.
TRENDS = (0.0, 0.5, 1.0)


def _number(date: Column) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def monthly_state_revenue(payments: DataFrame) -> DataFrame:
    """Revenue per customer state and purchase month (months since year 0);
    payments without a state, a purchase date or a value are left out."""
    known = payments.where("customer_state is not null and date_id is not null and payment_value is not null")
    return (known.groupBy("customer_state", _number(F.to_date("date_id", "yyyy-MM-dd")).alias("month"))
            .agg(total("payment_value").alias("revenue")).withColumn("revenue", amount("revenue")))


def _forecasts(revenue: DataFrame, starts: Sequence[int], months: int) -> DataFrame:
    """Forecasts per state for the ``months`` from each of ``starts`` on, made
    with every choice of weights and trend from the months before that start."""
    choices = revenue.sparkSession.createDataFrame(
        [(start, life) for start in starts for life in HALF_LIVES], "start int, half_life double")
    choice = ["start", "half_life"]
    age = F.col("start") - 1 - F.col("month")
    weight = F.pow(F.lit(0.5), age / F.col("half_life"))
    past = (revenue.join(F.broadcast(choices), F.col("month") < F.col("start"))
            .withColumns({"age": age, "weight": weight}))
    levels = past.groupBy("customer_state", *choice).agg(
        F.sum(F.col("weight") * F.col("revenue")).alias("sum"),
        F.sum(F.col("weight") * F.col("revenue") * F.col("age")).alias("aged_sum"))
    # Months without payments count too, so weights are summed over the calendar.
    calendar = (revenue.agg(F.min("month").alias("oldest")).join(F.broadcast(choices), F.col("oldest") < F.col("start"))
                .withColumn("month", F.explode(F.sequence("oldest", F.col("start") - 1)))
                .withColumns({"age": age, "weight": weight})
                .groupBy(*choice).agg(F.sum("weight").alias("w"), F.sum(F.col("weight") * F.col("age")).alias("wa"),
                                      F.sum(F.col("weight") * F.col("age") * F.col("age")).alias("waa")))
    whole = levels.groupBy(*choice).agg(F.sum("sum").alias("y"), F.sum("aged_sum").alias("ya"))
    # Growth a month, as a share of the marketplace's level, and the age at which the line crosses that level.
    mean_age, mean = F.col("wa") / F.col("w"), F.col("y") / F.col("w")
    slope = F.try_divide(F.col("ya") - mean_age * F.col("y"), F.col("waa") - mean_age * F.col("wa"))
    growth = F.coalesce(F.try_divide(-slope, mean), F.lit(0.0))
    trend = calendar.join(whole, choice).select(*choice, "w", mean_age.alias("mean_age"), growth.alias("growth"))
    level = F.col("sum") / F.col("w")
    factor = F.greatest(1 + F.col("trend") * F.col("growth") * (F.col("mean_age") + 1 + F.col("ahead")), F.lit(0.0))
    return (levels.join(F.broadcast(trend), choice)
            .withColumn("trend", F.explode(F.array(*map(F.lit, TRENDS))))
            .withColumn("ahead", F.explode(F.array(*map(F.lit, range(months)))))
            .select("customer_state", *choice, "trend", (F.col("start") + F.col("ahead")).alias("month"),
                    F.coalesce(F.nanvl(level * factor, level), F.lit(0.0)).alias("forecast_value")))


def revenue_forecast(revenue: DataFrame, orders: DataFrame, first_month: str = "2023-10",
                     months: int = 3, trials: int = 6) -> DataFrame:
    """Forecast and actual revenue of ``months`` months from ``first_month`` on, for
    every state with payments before it.

    ``revenue`` comes from ``monthly_state_revenue``.  Forecasts rest on earlier
    months only.  ``actual_value`` is NULL after the last purchase in ``orders``.
    """
    year, month = map(int, first_month.split("-"))
    start = year * 12 + month - 1
    past = revenue.where(F.col("month") < start)
    known = past.select("customer_state", "month", F.col("revenue").alias("actual"))
    # Trials end before the first forecast month, so their outcome is known.
    tried = _forecasts(past, [start - months - n for n in range(trials)], months)
    errors = (tried.join(known, ["customer_state", "month"], "left")
              .groupBy("half_life", "trend")
              .agg(F.sum(F.abs(F.col("forecast_value") - F.coalesce("actual", F.lit(0.0)))).alias("error")))
    best = errors.agg(F.min_by(F.struct("half_life", "trend"), F.struct("error", "half_life", "trend")).alias("best"))
    # Too short a history for trials: a middling choice.
    middling = F.struct(F.lit(HALF_LIVES[1]).alias("half_life"), F.lit(TRENDS[0]).alias("trend"))
    best = best.select(F.coalesce("best", middling).alias("best")).select("best.*")
    chosen = _forecasts(past, [start], months).join(F.broadcast(best), ["half_life", "trend"])
    last = orders.agg(F.max(_number(utc_date("order_purchase_timestamp"))).alias("last")).scalar()
    later = revenue.where(F.col("month") >= start)
    actual = F.when(F.col("month") <= last, F.coalesce("revenue", F.lit(0.0)))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    out = chosen.join(later, ["customer_state", "month"], "left").select(
        "customer_state", name.alias("month"), "forecast_value", actual.alias("actual_value"))
    return conform_columns(out, "customer_state string, month string, forecast_value double, actual_value double")
