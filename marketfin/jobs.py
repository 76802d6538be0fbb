"""Ready-to-run jobs over a folder of raw exports.

Each function takes a session and the folder holding the nine exports as
Parquet (``raw_orders.parquet`` and so on) and returns the job's result as a
DataFrame: the cleaned tables, the star schema, the marts, the dashboard
reports, the profiling queries, the quality gate and the full refresh.  They
are thin: each wires ``Layers`` to one function of ``plans``.

Within one Spark application, jobs over the same folder share their layers:
each cleaned table, dimension, fact and mart is written once as Parquet
under the session's shared work folder when a job first needs it, and later
jobs read that copy, as dashboards read marts.  When an export's files change,
the layers are built anew; ``forget`` drops them earlier.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from marketfin.plans import marketplace, profiling, reports, settlement
from marketfin.plans.forecast import revenue_forecast as _forecast
from marketfin.plans.lateness import late_delivery_risk as _late_risk
from marketfin.plans.layers import Layers, parquet_keeper
from marketfin.plans.quality import quality_gate as _quality_gate
from marketfin.plans.quarantine import quarantine_rejected_rows as _quarantine
from marketfin.plans.refresh import full_refresh as _full_refresh
from marketfin.plans.refresh import revenue_reconciliation as _reconciliation
from marketfin.session import checkpoint_root
from marketfin.sources.files import files_version
from marketfin.sources.raw import RAW_TABLES, load_raw_tables
from marketfin.sources.warehouse import Warehouse


_SHARED: dict[tuple[str, str], tuple[int, Layers]] = {}


def _layers(spark: SparkSession, folder: str) -> Layers:
    key = (spark.sparkContext.applicationId, folder)
    version = files_version(spark, [f"{folder.rstrip('/')}/{export}.parquet" for export in RAW_TABLES])
    if key not in _SHARED or _SHARED[key][0] != version:
        root = f"{work_root(spark)}/layers-{uuid.uuid4().hex[:12]}"
        _SHARED[key] = version, Layers.from_folder(spark, folder, keep=parquet_keeper(spark, root))
    return _SHARED[key][1]


def forget(spark: SparkSession, folder: str) -> None:
    """Stop reusing the layers built from ``folder`` in this application."""
    _SHARED.pop((spark.sparkContext.applicationId, folder), None)


def work_root(spark: SparkSession) -> str:
    """Where jobs keep the tables they write: under the cluster's shared
    checkpoint folder.  Only a local-mode session, which has no cluster,
    may get a fresh local folder, set as its checkpoint folder."""
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)  # the session names it; apply it
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="marketfin-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


# Cleaning and star schema.
def clean_orders(spark, folder): return _layers(spark, folder).clean_orders
def clean_payments(spark, folder): return _layers(spark, folder).clean_payments
def clean_items(spark, folder): return _layers(spark, folder).clean_items
def clean_reviews(spark, folder): return _layers(spark, folder).clean_reviews
def zip_centroids(spark, folder): return _layers(spark, folder).zip_centroids
def clean_customers(spark, folder): return _layers(spark, folder).clean_customers
def dim_customer(spark, folder): return _layers(spark, folder).dim_customer
def dim_date(spark, folder): return _layers(spark, folder).dim_date
def dim_payment_method(spark, folder): return _layers(spark, folder).dim_payment_method
def fact_orders(spark, folder): return _layers(spark, folder).fact_orders
def fact_payments(spark, folder): return _layers(spark, folder).fact_payments


# Marts.
def mart_payment_summary(spark, folder): return _layers(spark, folder).mart_payment_summary
def mart_high_value_customers(spark, folder): return _layers(spark, folder).mart_high_value_customers
def mart_geo_payment(spark, folder): return _layers(spark, folder).mart_geo_payment
def mart_installment_impact(spark, folder): return _layers(spark, folder).mart_installment_impact
def mart_revenue_concentration(spark, folder): return _layers(spark, folder).mart_revenue_concentration
def mart_payment_distribution(spark, folder): return _layers(spark, folder).mart_payment_distribution
def mart_revenue_leakage(spark, folder): return _layers(spark, folder).mart_revenue_leakage
def mart_category_revenue(spark, folder): return _layers(spark, folder).mart_category_revenue
def installment_receivables(spark, folder): return _layers(spark, folder).installment_receivables
def order_payment_reconciliation(spark, folder): return _layers(spark, folder).order_payment_reconciliation


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    layers = _layers(spark, folder)
    return _reconciliation(layers.fact_payments, layers.dim_customer, {
        "payment_summary": layers.mart_payment_summary,
        "geo_payment": layers.mart_geo_payment,
        "installment_impact": layers.mart_installment_impact,
        "revenue_leakage": layers.mart_revenue_leakage,
        "revenue_concentration": layers.mart_revenue_concentration,
    }, person_payments=layers.person_payments)


# Reports over the payment summary.
def transactions_by_payment_type(spark, folder):
    return reports.transactions_by_payment_type(_layers(spark, folder).mart_payment_summary)
def revenue_by_payment_type(spark, folder):
    return reports.revenue_by_payment_type(_layers(spark, folder).mart_payment_summary)
def payment_method_trend(spark, folder):
    return reports.payment_method_trend(_layers(spark, folder).mart_payment_summary)
def card_avg_value_by_bucket(spark, folder):
    return reports.card_avg_value_by_bucket(_layers(spark, folder).mart_payment_summary)
def card_revenue_by_bucket(spark, folder):
    return reports.card_revenue_by_bucket(_layers(spark, folder).mart_payment_summary)


# Reports over the geographic mart.
def state_revenue_overview(spark, folder):
    return reports.state_revenue_overview(_layers(spark, folder).mart_geo_payment)
def top_payment_method_by_state(spark, folder):
    return reports.top_payment_method_by_state(_layers(spark, folder).mart_geo_payment)
def state_payment_matrix(spark, folder):
    return reports.state_payment_matrix(_layers(spark, folder).mart_geo_payment)
def low_aov_states(spark, folder):
    return reports.low_aov_states(_layers(spark, folder).mart_geo_payment)
def card_penetration_by_state(spark, folder):
    return reports.card_penetration_by_state(_layers(spark, folder).mart_geo_payment)


# Reports over the high-value customer mart.
def hvc_overview(spark, folder):
    return reports.hvc_overview(_layers(spark, folder).mart_high_value_customers)
def hvc_by_state(spark, folder):
    return reports.hvc_by_state(_layers(spark, folder).mart_high_value_customers)
def hvc_payment_preference(spark, folder):
    return reports.hvc_payment_preference(_layers(spark, folder).mart_high_value_customers)
def hvc_buyer_segments(spark, folder):
    return reports.hvc_buyer_segments(_layers(spark, folder).mart_high_value_customers)
def hvc_recency_segments(spark, folder):
    return reports.hvc_recency_segments(_layers(spark, folder).mart_high_value_customers)
def top_hvc_by_clv(spark, folder):
    return reports.top_hvc_by_clv(_layers(spark, folder).mart_high_value_customers)


# Reports over the installment and distribution marts.
def installment_overview(spark, folder):
    return reports.installment_overview(_layers(spark, folder).mart_installment_impact)
def installment_aov_lift(spark, folder):
    return reports.installment_aov_lift(_layers(spark, folder).mart_installment_impact)
def payment_value_spread(spark, folder):
    return reports.payment_value_spread(_layers(spark, folder).mart_payment_distribution)
def installment_uplift(spark, folder):
    return reports.installment_uplift(_layers(spark, folder).mart_installment_impact)


# Reports over the concentration and leakage marts.
def pareto_summary(spark, folder):
    return reports.pareto_summary(_layers(spark, folder).mart_revenue_concentration)
def lorenz_curve(spark, folder):
    return reports.lorenz_curve(_layers(spark, folder).mart_revenue_concentration)
def top_customers_by_revenue(spark, folder):
    return reports.top_customers_by_revenue(_layers(spark, folder).mart_revenue_concentration)
def top_quintile_by_state(spark, folder):
    return reports.top_quintile_by_state(_layers(spark, folder).mart_revenue_concentration)
def top_quintile_payment_preference(spark, folder):
    return reports.top_quintile_payment_preference(_layers(spark, folder).mart_revenue_concentration)
def gini_coefficient(spark, folder):
    return reports.gini_coefficient(_layers(spark, folder).mart_revenue_concentration)
def revenue_leakage_detail(spark, folder):
    return reports.revenue_leakage_detail(_layers(spark, folder).mart_revenue_leakage)
def revenue_leakage_kpi(spark, folder):
    return reports.revenue_leakage_kpi(_layers(spark, folder).mart_revenue_leakage)


def delivery_performance(spark, folder):
    layers = _layers(spark, folder)
    return reports.delivery_performance(layers.fact_orders, layers.dim_customer)


# Reports over sellers, routes, cities, cohorts and reviews.
def review_score_by_delivery(spark, folder):
    layers = _layers(spark, folder)
    return marketplace.review_score_by_delivery(layers.fact_orders, layers.clean_reviews)
def seller_revenue_concentration(spark, folder):
    return marketplace.seller_revenue_concentration(_layers(spark, folder).clean_items)
def seller_settlement(spark, folder):
    return settlement.seller_settlement(_layers(spark, folder).payment_shares)
def freight_by_route(spark, folder):
    layers = _layers(spark, folder)
    return marketplace.freight_by_route(layers.clean_items, layers.clean_orders, layers.clean_customers, layers.raw.sellers)
def customer_cohort_retention(spark, folder):
    layers = _layers(spark, folder)
    return marketplace.customer_cohort_retention(layers.clean_orders, layers.clean_customers, layers.clean_payments)
def city_revenue(spark, folder):
    layers = _layers(spark, folder)
    return marketplace.city_revenue(layers.fact_payments, layers.dim_customer)


# Looking ahead.
def revenue_forecast(spark, folder):
    layers = _layers(spark, folder)
    return _forecast(layers.monthly_state_revenue, layers.clean_orders)
def late_delivery_risk(spark, folder):
    layers = _layers(spark, folder)
    return _late_risk(layers.clean_orders, layers.clean_items, layers.clean_customers, layers.raw.sellers)


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per export and outcome; the rejected ones are kept in a
    quarantine under the session's shared work folder."""
    return _quarantine(_raw(spark, folder), Warehouse(spark, f"{work_root(spark)}/quarantine"))


# Profiling and the quality gate over the raw exports.
def _raw(spark, folder):
    return load_raw_tables(spark, folder)


def raw_table_row_counts(spark, folder): return profiling.table_row_counts(_raw(spark, folder))
def raw_schema_profile(spark, folder): return profiling.schema_profile(_raw(spark, folder))
def raw_null_profile(spark, folder): return profiling.null_profile(_raw(spark, folder))
def raw_duplicate_profile(spark, folder): return profiling.duplicate_profile(_raw(spark, folder))
def review_score_distribution(spark, folder): return profiling.review_score_distribution(_raw(spark, folder))
def order_status_distribution(spark, folder): return profiling.order_status_distribution(_raw(spark, folder))
def payment_type_distribution(spark, folder): return profiling.payment_type_distribution(_raw(spark, folder))
def purchase_date_range(spark, folder): return profiling.purchase_date_range(_raw(spark, folder))
def orders_without_payments(spark, folder): return profiling.orders_without_payments(_raw(spark, folder))
def orders_without_items(spark, folder): return profiling.orders_without_items(_raw(spark, folder))
def unexpected_review_scores(spark, folder): return profiling.unexpected_review_scores(_raw(spark, folder))
def quality_gate(spark, folder): return _quality_gate(_raw(spark, folder))


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The whole refresh from the Parquet exports in ``folder`` into a new
    warehouse refresh under the session's shared work folder."""
    return _full_refresh(spark, folder, f"{work_root(spark)}/warehouse", fmt="parquet")
