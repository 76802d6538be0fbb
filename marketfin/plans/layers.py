"""The refresh's layers wired together.

``Layers`` builds every table of the refresh from the nine raw tables.
Without a ``keep`` function nothing runs: each table is a DataFrame whose
plan reaches back to the raw scans, and Spark reuses shuffles that several
branches share.  With one (for example ``parquet_keeper``), each table is
written once when first needed and later tables build on the stored copy;
the independent inputs of a table are then built as concurrent Spark jobs.

Marts that read no customer attribute are given the cleaned payments (with
the purchase date key where needed) instead of the payment fact: the rows
are the same, and their plans never scan customers or geolocation.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from marketfin.operators.joins import left_join_spread_nulls
from marketfin.plans import clean, marketplace, marts, settlement, star
from marketfin.plans.customers import PERSON, payments_with_person
from marketfin.plans.forecast import monthly_state_revenue
from marketfin.sources.raw import RawTables, load_raw_tables

Keeper = Callable[[DataFrame, str], DataFrame]


def parquet_keeper(spark: SparkSession, root: str) -> Keeper:
    """Write each layer once as Parquet under ``root`` and read it back.

    Later jobs then scan the written table (with column pruning) instead of
    recomputing its lineage, and the lineage of every job stays short.
    ``root`` should be a folder shared by the cluster.
    """
    def keep(df: DataFrame, name: str) -> DataFrame:
        path = f"{root.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return keep


def layer(*inputs: str, kept: bool = True):
    """Declare a table of the refresh built from the tables named in
    ``inputs``.  The table is built once (per ``Layers``, thread-safely);
    ``kept=False`` marks a thin helper that is never materialized."""
    def wrap(build: Callable[["Layers"], DataFrame]):
        name = build.__name__

        def get(self: "Layers") -> DataFrame:
            with self._locks[name]:
                if name not in self._built:
                    self._prepare(inputs)
                    df = build(self)
                    self._built[name] = self._keep(df, name) if kept else df
                return self._built[name]

        get.__doc__ = build.__doc__
        return property(get)

    return wrap


class Layers:
    """Every table of the refresh, built on first use."""

    def __init__(self, raw: RawTables, exact_thresholds: bool = True, keep: Keeper | None = None,
                 parallel_jobs: int = 4):
        self.raw = raw
        self.exact = exact_thresholds
        self._materialize = keep is not None
        self._keep = keep or (lambda df, name: df)
        self._parallel = parallel_jobs
        self._built: dict[str, DataFrame] = {}
        self._locks: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet", **kwargs) -> "Layers":
        return cls(load_raw_tables(spark, folder, fmt), **kwargs)

    def _prepare(self, inputs: tuple[str, ...]) -> None:
        """Build missing inputs; concurrently when they are materialized."""
        missing = [n for n in inputs if n not in self._built]
        if self._materialize and len(missing) > 1:
            with ThreadPoolExecutor(max_workers=min(self._parallel, len(missing))) as pool:
                list(pool.map(lambda n: getattr(self, n), missing))

    # Cleaned layer.
    @layer()
    def clean_orders(self) -> DataFrame:
        return clean.clean_orders(self.raw.orders)

    @layer()
    def clean_payments(self) -> DataFrame:
        return clean.clean_payments(self.raw.order_payments, exact=self.exact)

    @layer()
    def clean_items(self) -> DataFrame:
        return clean.clean_items(self.raw.order_items)

    @layer()
    def zip_centroids(self) -> DataFrame:
        return clean.zip_centroids(self.raw.geolocation)

    @layer("zip_centroids")
    def clean_customers(self) -> DataFrame:
        return clean.clean_customers(self.raw.customers, self.zip_centroids)

    @layer()
    def clean_reviews(self) -> DataFrame:
        return clean.clean_reviews(self.raw.order_reviews)

    # Star schema.
    @layer("clean_customers")
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.clean_customers)

    @layer("clean_orders")
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.clean_orders)

    @layer("clean_payments")
    def dim_payment_method(self) -> DataFrame:
        return star.dim_payment_method(self.clean_payments)

    @layer("clean_items")
    def order_item_totals(self) -> DataFrame:
        return star.order_item_totals(self.clean_items)

    @layer("clean_orders", "order_item_totals")
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.clean_orders, self.order_item_totals)

    @layer("clean_payments", "fact_orders", kept=False)
    def payments_dated(self) -> DataFrame:
        """Cleaned payments with their order's purchase date key: the rows
        of the payment fact with the columns the payment summary reads."""
        return self.clean_payments.join(self.fact_orders.select("order_id", "date_id"), "order_id", "left")

    @layer("clean_payments", "clean_orders", "clean_customers", "order_item_totals")
    def fact_payments(self) -> DataFrame:
        return star.fact_payments(self.clean_payments, self.clean_orders,
                                  self.clean_customers, self.order_item_totals)

    @layer("fact_payments", "dim_customer")
    def person_payments(self) -> DataFrame:
        """The payment fact with the paying person, shared by the customer marts."""
        return payments_with_person(self.fact_payments, self.dim_customer)

    # Marts.
    @layer("payments_dated")
    def mart_payment_summary(self) -> DataFrame:
        return marts.mart_payment_summary(self.payments_dated)

    @layer("person_payments", "fact_orders")
    def mart_high_value_customers(self) -> DataFrame:
        return marts.mart_high_value_customers(self.fact_payments, self.dim_customer, self.fact_orders,
                                               exact=self.exact, person_payments=self.person_payments)

    @layer("clean_payments", "clean_orders", "clean_customers")
    def placed_payments(self) -> DataFrame:
        """What the geographic mart reads of a payment: type, value, person, state and coordinates.
        One join finds them all, without order lines, and only they are written."""
        paid = (self.clean_payments.select("order_id", "payment_sequential", "payment_type", "payment_value")
                .join(self.clean_orders.select("order_id", "customer_id"), "order_id", "left"))
        columns = [PERSON, "customer_state", "lat", "lng"]
        placed = left_join_spread_nulls(paid, self.clean_customers, "customer_id", columns, spread_by=["order_id", "payment_sequential"])
        return placed.select("payment_type", "payment_value", *columns)

    @layer("placed_payments")
    def mart_geo_payment(self) -> DataFrame:
        return marts.mart_geo_payment(self.placed_payments, self.clean_customers, exact=self.exact,
                                      person_payments=self.placed_payments)

    @layer("clean_payments", "fact_orders")
    def mart_installment_impact(self) -> DataFrame:
        return marts.mart_installment_impact(self.clean_payments, self.fact_orders)

    @layer("person_payments")
    def mart_revenue_concentration(self) -> DataFrame:
        return marts.mart_revenue_concentration(self.fact_payments, self.dim_customer,
                                                person_payments=self.person_payments)

    @layer("clean_payments")
    def mart_payment_distribution(self) -> DataFrame:
        return marts.mart_payment_distribution(self.clean_payments)

    @layer("clean_payments", "fact_orders")
    def mart_revenue_leakage(self) -> DataFrame:
        return marts.mart_revenue_leakage(self.clean_payments, self.fact_orders)

    @layer("clean_items", "clean_orders")
    def mart_category_revenue(self) -> DataFrame:
        return marketplace.mart_category_revenue(self.clean_items, self.clean_orders, self.raw.products,
                                                 self.raw.product_category_translation)

    @layer("clean_orders", "clean_items", "clean_payments")
    def order_payment_reconciliation(self) -> DataFrame:
        return marketplace.order_payment_reconciliation(self.clean_orders, self.clean_items, self.clean_payments)

    @layer("clean_payments", "clean_items")
    def payment_shares(self) -> DataFrame:
        return settlement.payment_shares(self.clean_payments, self.clean_items)

    @layer("payments_dated")
    def installment_receivables(self) -> DataFrame:
        return settlement.installment_receivables(self.payments_dated)

    @layer("fact_payments")
    def monthly_state_revenue(self) -> DataFrame:
        return monthly_state_revenue(self.fact_payments)
