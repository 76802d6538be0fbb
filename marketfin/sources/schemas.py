"""Declared columns and types of every table the jobs write.

Jobs end with ``conform``, which selects the declared columns in declared
order and casts them, so a job that forgets or misnames a column fails at
plan time instead of writing a table of the wrong shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(),
    "double": DoubleType(), "timestamp": TimestampType(), "date": DateType(),
    "boolean": BooleanType(),
}


def _struct(ddl: str) -> StructType:
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


def _text(columns: str) -> StructType:
    return _struct(", ".join(f"{c.strip()} string" for c in columns.split(",")))


TABLES: dict[str, StructType] = {
    # Raw layer: every column is text, exactly as exported.
    "raw.orders": _text(
        "order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
        "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date"),
    "raw.order_payments": _text(
        "order_id, payment_sequential, payment_type, payment_installments, payment_value"),
    "raw.order_items": _text(
        "order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value"),
    "raw.customers": _text(
        "customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state"),
    "raw.geolocation": _text(
        "geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state"),
    "raw.order_reviews": _text(
        "review_id, order_id, review_score, review_comment_title, review_comment_message, "
        "review_creation_date, review_answer_timestamp"),
    "raw.products": _text(
        "product_id, product_category_name, product_name_lenght, product_description_lenght, "
        "product_photos_qty, product_weight_g, product_height_cm, product_length_cm, product_width_cm"),
    "raw.sellers": _text("seller_id, seller_zip_code_prefix, seller_city, seller_state"),
    "raw.product_category_translation": _text("product_category_name, product_category_name_english"),
    # Cleaned layer.
    "ods.orders": _struct(
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
        "order_approved_at timestamp, order_delivered_carrier_date timestamp, "
        "order_delivered_customer_date timestamp, order_estimated_delivery_date timestamp, "
        "days_to_deliver_actual double, days_to_deliver_estimated double, delivery_delay_days double, "
        "is_delivered int, is_late int"),
    "ods.order_payments": _struct(
        "order_id string, payment_sequential int, payment_type string, payment_installments int, "
        "payment_value double, is_installment int, installment_bucket string, is_high_value_payment int"),
    "ods.order_items": _struct(
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp, price double, freight_value double, line_total double, "
        "freight_ratio double"),
    "ods.customers": _struct(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string, lat double, lng double"),
    "ods.zip_centroids": _struct("zip_code_prefix string, lat double, lng double"),
    # Star schema.
    "dwh.dim_customer": _struct(
        "customer_id string, customer_unique_id string, customer_city string, customer_state string, "
        "customer_zip_code_prefix string, lat double, lng double"),
    "dwh.dim_date": _struct(
        "date_id string, full_date date, year int, quarter int, month int, month_name string, "
        "day int, day_of_week int, day_name string"),
    "dwh.dim_payment_method": _struct("payment_method_id int, payment_type string, is_installment_type int"),
    "dwh.fact_orders": _struct(
        "order_id string, customer_id string, date_id string, order_status string, "
        "total_order_value double, total_freight double, total_order_revenue double, item_count int, "
        "days_to_deliver_actual double, days_to_deliver_estimated double, delivery_delay_days double, "
        "is_delivered int, is_late int"),
    "dwh.fact_payments": _struct(
        "order_id string, customer_id string, date_id string, payment_type string, "
        "payment_sequential int, payment_installments int, payment_value double, is_installment int, "
        "installment_bucket string, is_high_value_payment int, total_order_value double, "
        "customer_state string, lat double, lng double"),
    # Marts.
    "mart.payment_summary": _struct(
        "payment_type string, installment_bucket string, year int, month int, month_name string, "
        "total_transactions bigint, total_payment_value double, avg_payment_value double, "
        "max_payment_value double, total_installment_users bigint, pct_installment double"),
    "mart.high_value_customers": _struct(
        "customer_unique_id string, customer_state string, total_orders bigint, "
        "total_payment_value double, avg_payment_value double, preferred_payment_type string, "
        "pct_installment_usage double, avg_installments double, last_order_date string, "
        "first_order_date string, recency_days int, clv_estimate double"),
    "mart.geo_payment": _struct(
        "customer_state string, payment_type string, total_transactions bigint, "
        "total_payment_value double, avg_payment_value double, high_value_customer_count bigint, "
        "pct_high_value double, avg_lat double, avg_lng double"),
    "mart.installment_impact": _struct(
        "installment_bucket string, total_transactions bigint, avg_payment_value double, "
        "avg_order_value double, avg_installments double, total_revenue double, "
        "pct_of_total_revenue double"),
    "mart.revenue_concentration": _struct(
        "customer_unique_id string, customer_state string, total_payment_value double, "
        "revenue_rank bigint, total_customers bigint, rank_pct double, cumulative_revenue double, "
        "total_revenue double, cumulative_revenue_pct double, preferred_payment_type string, "
        "total_orders bigint"),
    "mart.payment_distribution": _struct(
        "payment_type string, transaction_count bigint, mean_payment_value double, "
        "stddev_payment_value double, p10 double, p25 double, p50_median double, p75 double, "
        "p90 double, max_payment_value double, min_payment_value double"),
    "mart.revenue_leakage": _struct(
        "order_status string, payment_type string, transaction_count bigint, "
        "total_payment_value double, avg_payment_value double, installment_count bigint, "
        "pct_installment double"),
}


def schema_of(table: str) -> StructType:
    return TABLES[table]


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select ``table``'s declared columns in order, cast to declared types.

    A declared column that ``df`` lacks raises an error; extra columns are
    dropped.
    """
    schema = TABLES[table]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_columns(df: DataFrame, ddl: str) -> DataFrame:
    """Like ``conform`` for a result declared inline as 'name type, ...'."""
    schema = _struct(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
