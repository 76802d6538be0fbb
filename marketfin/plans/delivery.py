"""Bringing a published refresh up to date with one more delivery of exports.

Only what the delivery can change is built anew.  Each layer passes on the keys
that it changed: orders with new rows, customers with new rows or a moved zip
prefix, payments whose high-value flag turned with the threshold, and months
with changed payments.  Their rows are computed by the same jobs as in a full
refresh, from all raw rows of those keys, and written as changes to the earlier
tables.  Ranks, shares and recency are relative to everything, so the other
marts are aggregated again from the facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfin.operators.ranking import lower_quantile
from marketfin.plans import clean, marts, star
from marketfin.plans.customers import payments_with_person
from marketfin.plans.quality import Rules, gate_passed, quality_gate
from marketfin.plans.refresh import (SORT_KEYS, complete_refresh, key_of, raw_tables, row_counts,
                                     run_together, table_of)
from marketfin.sources.raw import RAW_TABLES, load_raw_tables
from marketfin.sources.schemas import conform
from marketfin.sources.warehouse import Warehouse, within, without


def add_delivery(spark: SparkSession, source_dir: str, warehouse_root: str, delivery: str, fmt: str = "csv",
                 rules: Rules | None = None, parallel_jobs: int = 8,
                 single_line: frozenset[str] | set[str] = frozenset()) -> DataFrame:
    """Bring the published refresh up to date with the exports in ``source_dir``.

    Every table ends as a full refresh over all deliveries would write it.
    ``delivery`` names the delivery.  One that a published refresh already
    holds is not added again, so a repeated run changes nothing; one that
    failed left nothing behind and can be run again.  Returns one row per
    table: ``table_name``, ``rows_before`` and ``row_count``.  Raises an error,
    and leaves the published tables as they are, if a row-count rule fails.
    """
    before = Warehouse.published(spark, warehouse_root)
    if before is None:
        raise ValueError(f"no published refresh under {warehouse_root}")
    added = spark.createDataFrame([(delivery,)], "delivery string")
    held = before.read("report", "deliveries") if ("report", "deliveries") in before.written else added.limit(0)
    after = before
    if held.where(F.col("delivery") == delivery).isEmpty():
        after = Warehouse(spark, warehouse_root)
        after.write_report(held.union(added), "deliveries")
        exports = load_raw_tables(spark, source_dir, fmt, single_line).by_export_name()
        new: dict[str, DataFrame] = {}

        def load(export: str, table: str) -> None:
            new[table] = after.write_changes(before, exports[export], *key_of(table))

        run_together([lambda e=export, t=table: load(e, t) for export, table in RAW_TABLES.items()], parallel_jobs)
        if not gate_passed(after.write_report(quality_gate(raw_tables(after), rules), "quality_gate")):
            raise ValueError(f"delivery {delivery} fails a row-count rule; see {after.report_path('quality_gate')}")
        _Update(before, after, new, parallel_jobs).run()
        complete_refresh(after, rules, parallel_jobs)
    return row_counts(before).withColumnRenamed("row_count", "rows_before").join(row_counts(after), "table_name")


def _keys(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, parts).distinct()


class _Update:
    """The changed rows of the cleaned tables, dimensions, facts and monthly payments."""

    def __init__(self, before: Warehouse, after: Warehouse, new: dict[str, DataFrame], parallel_jobs: int):
        self.before, self.after, self.new, self.parallel = before, after, new, parallel_jobs

    def run(self) -> None:
        self.orders = self._keep(_keys(self.new["raw.orders"].select("order_id")), "changed_orders")
        self.items = self._keep(_keys(self.new["raw.order_items"].select("order_id")), "changed_items")
        run_together([self._clean_orders, self._clean_items, self._clean_payments, self._clean_customers], self.parallel)
        billed = self._keep(_keys(self.orders, self.items), "changed_bills")
        moved = within(table_of(self.after, "ods.orders"), self.customers).select("order_id")
        paid = self._keep(_keys(billed, self.payments, moved), "changed_payments")
        run_together([lambda: self._fact_orders(billed), lambda: self._fact_payments(paid)], self.parallel)
        run_together([lambda: self._person_payments(paid), lambda: self._payment_summary(paid)], self.parallel)

    def _keep(self, keys: DataFrame, name: str) -> DataFrame:
        return self.after.write_work(keys, name)

    def _write(self, table: str, rows: DataFrame, gone: DataFrame) -> DataFrame:
        return self.after.write_changes(self.before, rows, *key_of(table), gone, SORT_KEYS.get(key_of(table)))

    def _clean_orders(self) -> None:
        self._write("ods.orders", clean.clean_orders(within(table_of(self.after, "raw.orders"), self.orders)), self.orders)

    def _clean_items(self) -> None:
        self._write("ods.order_items", clean.clean_items(within(table_of(self.after, "raw.order_items"), self.items)), self.items)

    def _clean_payments(self) -> None:
        """New payments move the threshold, and that can turn the flag of others."""
        own = _keys(self.new["raw.order_payments"].select("order_id"))
        typed = clean.type_payments(within(table_of(self.after, "raw.order_payments"), own))
        typed = self._keep(conform(typed.withColumn("is_high_value_payment", F.lit(0)), "ods.order_payments"), "new_payments")
        others = without(table_of(self.before, "ods.order_payments"), own)
        values = others.select("payment_value").union(typed.select("payment_value"))
        threshold = self._keep(lower_quantile(values, "payment_value", clean.HIGH_VALUE_QUANTILE), "threshold").scalar()
        flagged = clean.flag_high_value_payments(others.withColumnRenamed("is_high_value_payment", "was"), threshold)
        turned = flagged.where("was != is_high_value_payment").select("order_id")
        self.payments = self._keep(_keys(own, turned), "changed_payment_orders")
        rows = clean.flag_high_value_payments(typed.union(within(others, self.payments)), threshold)
        self._write("ods.order_payments", conform(rows, "ods.order_payments"), self.payments)

    def _clean_customers(self) -> None:
        """New coordinates of a zip prefix move all its customers."""
        zips = _keys(self.new["raw.geolocation"].select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix")))
        raw, old = table_of(self.after, "raw.customers"), table_of(self.before, "ods.customers")
        self.customers = self._keep(_keys(self.new["raw.customers"].select("customer_id"), within(old, zips).select("customer_id")),
                                    "changed_customers")
        chosen = within(raw, self.customers)
        homes = self._keep(_keys(chosen.select(F.col("customer_zip_code_prefix").alias("geolocation_zip_code_prefix"))), "changed_zips")
        centroids = clean.zip_centroids(within(table_of(self.after, "raw.geolocation"), homes))
        rows = self._write("ods.customers", clean.clean_customers(chosen, centroids), self.customers)
        self._write("dwh.dim_customer", star.dim_customer(rows), self.customers)

    def _bill_totals(self, orders: DataFrame) -> DataFrame:
        return star.order_item_totals(within(table_of(self.after, "ods.order_items"), orders))

    def _fact_orders(self, billed: DataFrame) -> None:
        orders = within(table_of(self.after, "ods.orders"), billed)
        self._write("dwh.fact_orders", star.fact_orders(orders, self._bill_totals(billed)), billed)

    def _fact_payments(self, paid: DataFrame) -> None:
        orders = within(table_of(self.after, "ods.orders"), paid)
        customers = within(table_of(self.after, "ods.customers"), orders.select("customer_id").distinct())
        rows = star.fact_payments(within(table_of(self.after, "ods.order_payments"), paid), orders, customers, self._bill_totals(paid))
        self._write("dwh.fact_payments", rows, paid)

    def _person_payments(self, paid: DataFrame) -> None:
        rows = within(table_of(self.after, "dwh.fact_payments"), paid)
        people = within(table_of(self.after, "dwh.dim_customer"), rows.select("customer_id").distinct())
        rows = payments_with_person(rows, people)
        # Written whole: the marts read it many times, and each time would look for the changed keys again.
        self.after.write(without(table_of(self.before, "work.person_payments"), paid).unionByName(rows), *key_of("work.person_payments"))

    def _payment_summary(self, paid: DataFrame) -> None:
        """Months in which a payment came, went or changed."""
        def dated(wh: Warehouse) -> DataFrame:
            return table_of(wh, "dwh.fact_payments").withColumn("_month", F.substring("date_id", 1, 7))

        months = self._keep(_keys(*[within(dated(wh), paid).select("_month") for wh in (self.before, self.after)]), "changed_months")
        rows = marts.mart_payment_summary(within(dated(self.after), months).drop("_month"))
        gone = months.select(*[F.substring("_month", a, n).cast("int").alias(c) for c, a, n in (("year", 1, 4), ("month", 6, 2))])
        self._write("mart.payment_summary", rows, gone)
