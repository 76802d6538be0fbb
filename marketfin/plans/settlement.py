"""Who a payment is for, and when it is due.

``payment_shares`` splits every payment over the lines of its order, to the
cent.  ``installment_receivables`` spreads payments in installments over the
months in which their parts fall due.  Sums are exact decimals; amounts of 10^28
and more have no cents to split and are left out of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfin.functions.numeric import MONEY, money
from marketfin.sources.schemas import conform_columns

def payment_shares(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Every payment with a value, split over its order's lines in proportion to
    price and freight (none if NULL or negative).

    Each running share of a payment is rounded to cents, and a line gets the
    difference to the one before it; the last line completes the payment.  So
    shares are less than a cent off and add up exactly.  A payment of an order
    without lines is one share without a line.  ``seller_lines`` counts the order's
    lines of that seller.
    """
    weight = F.col("price") + F.greatest(F.coalesce("freight_value", F.lit(0.0)), F.lit(0.0))
    lines = items.select("order_id", "order_item_id", "seller_id", weight.alias("weight"))
    in_order = Window.partitionBy("order_id").orderBy("order_item_id", "seller_id", "weight")
    whole = Window.partitionBy("order_id")
    # The same order for both: lines with equal columns are interchangeable.
    placed = lines.withColumns({"place": F.row_number().over(in_order), "lines": F.count("*").over(whole)})
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumns({
        "upto": F.sum("weight").over(running) / F.sum("weight").over(whole),
        "seller_lines": F.count("*").over(Window.partitionBy("order_id", "seller_id"))})
    placed = placed.withColumn("before", F.lag("upto", 1, 0.0).over(in_order))
    paid = payments.where(F.col("payment_value").isNotNull()).select("order_id", "payment_sequential", "payment_type", "payment_value")
    value = money("payment_value")

    def rounded_part(share: str) -> F.Column:
        return F.round(F.col("payment_value") * F.col(share), 2).try_cast(MONEY)

    upto = F.when(F.col("place") == F.col("lines"), value).otherwise(rounded_part("upto"))
    share = F.when(F.col("place").isNull(), value).otherwise(F.when(F.col("place") == 1, upto).otherwise(upto - rounded_part("before")))
    return paid.join(placed, "order_id", "left").select(
        "order_id", "payment_sequential", "payment_type", "order_item_id", "seller_id", share.cast(MONEY).alias("share"),
        F.coalesce("seller_lines", F.lit(1)).alias("seller_lines"))


def seller_settlement(shares: DataFrame) -> DataFrame:
    """Payment shares per seller and payment type: payments, orders and value.

    Payments of orders without lines count under a NULL seller.  A payment has a
    share in each of its order's lines, so a seller's shares in an order are its
    payments times the seller's lines."""
    orders = shares.groupBy("order_id", "seller_id", "payment_type").agg(
        F.count("*").alias("shares"), F.max("seller_lines").alias("seller_lines"), F.sum("share").alias("paid"))
    out = orders.groupBy("seller_id", "payment_type").agg(
        F.sum(F.call_function("div", "shares", "seller_lines")).alias("payment_count"), F.count("*").alias("order_count"),
        F.sum("paid").alias("paid_value"))
    return conform_columns(out, "seller_id string, payment_type string, payment_count bigint, order_count bigint, paid_value double")


def installment_receivables(payments: DataFrame, months_ahead: int = 24) -> DataFrame:
    """Per calendar month: what was sold, what falls due and what is still open.

    ``payments`` has the payment fact's rows with ``date_id``.  A payment in n
    installments (one, if their number is NULL or below 1) falls due in n monthly
    parts from its purchase month on.  A part is cut to whole cents; the first one
    also takes the rest.  Months run without gaps to ``months_ahead`` after the last
    sale; later parts stay open.  Payments without a purchase date are due at once,
    in a row without a month.
    """
    value = money("payment_value")
    n = F.greatest(F.coalesce("payment_installments", F.lit(1)), F.lit(1)).cast("decimal(10,0)")
    cents = (value - value % F.lit("0.01").cast("decimal(3,2)")) * 100
    part = ((cents - cents % n) / n / 100).cast(MONEY)
    month = F.substring("date_id", 1, 4).cast("int") * 12 + F.substring("date_id", 6, 2).cast("int") - 1
    # Payments with the same month and number of parts fall due alike, so they are combined first.
    sold = payments.where(value.isNotNull()).groupBy(month.alias("month"), n.alias("parts")).agg(
        F.count("*").alias("payments"), F.sum(value).alias("sold"), F.sum(part).alias("part"))
    dated = sold.where("month is not null")
    ends = dated.agg(F.min("month").alias("first"), (F.max("month") + months_ahead).alias("last"))
    months = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("month"))
    last = ends.select("last").scalar()
    # No more parts than there are months, however many installments a payment claims.
    parts = dated.withColumn("later", F.explode(F.sequence(F.lit(0), F.least(F.col("parts").cast("int") - 1, last - F.col("month")))))
    due = parts.groupBy((F.col("month") + F.col("later")).alias("month")).agg(
        F.sum("payments").alias("due_count"),
        F.sum(F.when(F.col("later") == 0, F.col("sold") - (F.col("parts") - 1) * F.col("part")).otherwise(F.col("part"))).alias("due_value"))
    zero = F.lit(0).cast(MONEY)
    by_month = (months.join(dated.groupBy("month").agg(F.sum("sold").alias("sold_value")), "month", "left").join(due, "month", "left")
                .select("month", F.coalesce("sold_value", zero).alias("sold_value"), F.coalesce("due_count", F.lit(0)).alias("due_count"),
                        F.coalesce("due_value", zero).alias("due_value")))
    # One row per calendar month, so a single ordered window is small.
    still_open = F.sum(F.col("sold_value") - F.col("due_value")).over(Window.orderBy("month"))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    undated = sold.where("month is null").agg(F.sum("sold").alias("sold_value"), F.sum("payments").alias("due_count")).where("due_count > 0")
    out = by_month.select(name.alias("month"), "sold_value", "due_count", "due_value", still_open.alias("open_value")).union(
        undated.select(F.lit(None), "sold_value", "due_count", "sold_value", zero))
    return conform_columns(out, "month string, sold_value double, due_count bigint, due_value double, open_value double")
