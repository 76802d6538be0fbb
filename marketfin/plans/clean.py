"""Cleaning: raw text tables to deduplicated, validated, typed tables.

Every cleaning job first keeps one row per key, choosing the row whose other
columns are smallest as text (NULL last), and only then validates, so the
choice does not depend on which copy happens to be valid.  Bad text becomes
NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfin.functions.calendar import days_between
from marketfin.functions.numeric import SKETCH_ACCURACY, as_double, money, ratio
from marketfin.functions.parse import (is_blank_id, parse_int, parse_number,
                                       parse_timestamp)
from marketfin.operators.dedup import first_row_per_key
from marketfin.operators.ranking import lower_quantile_value
from marketfin.sources.schemas import conform, conform_columns

# The order statuses the marketplace uses, compared exactly.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable",
                  "invoiced", "processing", "created", "approved")
# The payment types the marketplace uses, compared exactly.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
# The scores a review can give, compared exactly.
REVIEW_SCORES = ("1", "2", "3", "4", "5")
# Installment buckets in display order.
INSTALLMENT_BUCKETS = ("1", "2-3", "4-6", "7-12", "12+")
# The country's bounding box: latitude and longitude ranges, bounds included.
LAT_RANGE = (-35.0, 5.5)
LNG_RANGE = (-74.0, -34.0)

# Payments count as high value from this quantile of all values on.
HIGH_VALUE_QUANTILE = 0.75

_ORDER_TIMESTAMPS = ("order_purchase_timestamp", "order_approved_at",
                     "order_delivered_carrier_date", "order_delivered_customer_date",
                     "order_estimated_delivery_date")


def delivery_metrics(orders: DataFrame) -> DataFrame:
    """Delivery durations in days (fractional) and delivery flags."""
    delay = days_between("order_delivered_customer_date", "order_estimated_delivery_date")
    return orders.withColumns({
        "days_to_deliver_actual": days_between("order_delivered_customer_date", "order_purchase_timestamp"),
        "days_to_deliver_estimated": days_between("order_estimated_delivery_date", "order_purchase_timestamp"),
        "delivery_delay_days": delay,
        "is_delivered": F.when(F.col("order_status") == "delivered", 1).otherwise(0),
        "is_late": F.when(delay > 0, 1).otherwise(0),
    })


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """One typed row per valid order, with delivery metrics.

    Drops NULL or empty ids (white space alone is kept) and statuses other
    than the eight known ones, compared exactly.  Timestamps are ISO-8601
    text read as UTC; anything else is NULL.
    """
    orders = first_row_per_key(raw_orders, ["order_id"])
    orders = orders.where(~is_blank_id("order_id") & F.col("order_status").isin(*ORDER_STATUSES))
    orders = orders.withColumns({c: parse_timestamp(c) for c in _ORDER_TIMESTAMPS})
    return conform(delivery_metrics(orders), "ods.orders")


def installment_bucket(n) -> F.Column:
    """'1', '2-3', '4-6', '7-12' or '12+' by first match; 0, negative
    counts fall in '2-3' and a NULL count in '12+'."""
    return (F.when(n == 1, "1").when(n <= 3, "2-3").when(n <= 6, "4-6")
            .when(n <= 12, "7-12").otherwise("12+"))


def installment_features(payments: DataFrame) -> DataFrame:
    n = F.col("payment_installments")
    return payments.withColumns({
        "is_installment": F.when(n > 1, 1).otherwise(0),
        "installment_bucket": installment_bucket(n),
    })


def flag_high_value_payments(payments: DataFrame, threshold: Column) -> DataFrame:
    """``is_high_value_payment`` = 1 when the value is at least ``threshold``, else 0."""
    return payments.withColumn(
        "is_high_value_payment", F.when(F.col("payment_value") >= threshold, 1).otherwise(0))


def type_payments(raw_payments: DataFrame) -> DataFrame:
    """One typed row per (order, payment sequence) with a known type, not yet flagged.

    Whole numbers keep their integer part ('1.5' is 1); values must be plain
    decimals.  Zero, negative and NULL values stay.
    """
    payments = first_row_per_key(raw_payments, ["order_id", "payment_sequential"])
    payments = payments.where(~is_blank_id("order_id") & F.col("payment_type").isin(*PAYMENT_TYPES))
    return installment_features(payments.withColumns({
        "payment_sequential": parse_int("payment_sequential"),
        "payment_installments": parse_int("payment_installments"),
        "payment_value": parse_number("payment_value"),
    }))


def clean_payments(raw_payments: DataFrame, high_value_quantile: float = HIGH_VALUE_QUANTILE,
                   exact: bool = True) -> DataFrame:
    """The typed payments, with a flag on those at or above the lower
    ``high_value_quantile`` of all non-NULL payment values."""
    payments = type_payments(raw_payments)
    threshold = lower_quantile_value(payments, "payment_value", high_value_quantile, exact=exact)
    return conform(flag_high_value_payments(payments, threshold), "ods.order_payments")


def clean_items(raw_items: DataFrame) -> DataFrame:
    """One typed row per (order, line) with a positive price.

    ``line_total`` = price + freight and ``freight_ratio`` = freight / price,
    both NULL when freight is NULL.
    """
    items = first_row_per_key(raw_items, ["order_id", "order_item_id"])
    items = items.withColumns({
        "order_item_id": parse_int("order_item_id"),
        "price": parse_number("price"),
        "freight_value": parse_number("freight_value"),
        "shipping_limit_date": parse_timestamp("shipping_limit_date"),
    })
    items = items.where(~is_blank_id("order_id") & (F.col("price") > 0))
    items = items.withColumns({
        "line_total": F.coalesce(as_double(money("price") + money("freight_value")),
                                 F.col("price") + F.col("freight_value")),
        "freight_ratio": ratio("freight_value", "price"),
    })
    return conform(items, "ods.order_items")


def zip_centroids(raw_geolocation: DataFrame, lat_range=LAT_RANGE, lng_range=LNG_RANGE,
                  accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Per zip prefix text, independent lower medians of latitude and
    longitude over the samples inside the bounding box.

    Repeated samples all count.  The medians use Spark's mergeable quantile
    sketch, partially aggregated on each task, so a zip holding a tenth of
    all samples costs no more than any other; the rank error is at most
    n / ``accuracy``.
    """
    points = raw_geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        parse_number("geolocation_lat").alias("lat"),
        parse_number("geolocation_lng").alias("lng"))
    inside = points.where(F.col("lat").between(*lat_range) & F.col("lng").between(*lng_range))
    centroids = inside.groupBy("zip_code_prefix").agg(
        F.percentile_approx("lat", 0.5, accuracy).alias("lat"),
        F.percentile_approx("lng", 0.5, accuracy).alias("lng"))
    return conform(centroids, "ods.zip_centroids")


def clean_customers(raw_customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per customer id, with the coordinates of its zip prefix text.

    Zip prefixes match exactly, so one that lost its leading zero, a NULL
    zip or a zip without samples gets NULL coordinates.
    """
    customers = first_row_per_key(raw_customers, ["customer_id"])
    customers = customers.where(~is_blank_id("customer_id"))
    located = customers.join(
        centroids.withColumnRenamed("zip_code_prefix", "customer_zip_code_prefix"),
        "customer_zip_code_prefix", "left")
    return conform(located, "ods.customers")


def clean_reviews(raw_reviews: DataFrame) -> DataFrame:
    """One typed row per (review, order) with a score from 1 to 5.

    An order may keep several reviews, and a review filed against two orders
    stays with both.  Titles and messages are unchanged.
    """
    reviews = first_row_per_key(raw_reviews, ["review_id", "order_id"])
    reviews = reviews.where(~is_blank_id("order_id") & F.col("review_score").isin(*REVIEW_SCORES))
    reviews = reviews.withColumns({c: parse_timestamp(c) for c in ("review_creation_date", "review_answer_timestamp")})
    return conform_columns(reviews, "review_id string, order_id string, review_score int, review_comment_title string, "
                                    "review_comment_message string, review_creation_date timestamp, "
                                    "review_answer_timestamp timestamp")
