"""The full refresh, taking one up again, and the revenue reconciliation.

A refresh runs in steps: raw loads, quality gate, cleaning, dimensions, facts
and marts.  Each step writes its tables into a new refresh of the warehouse and
the next one reads them back.  That keeps every job's plan short (the lineage
ends at the written table) and lets a refresh that broke off go on after its
last finished table.  It is published only when all 25 tables are written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketfin.functions.numeric import amount, total
from marketfin.plans import clean, marts, star
from marketfin.plans.customers import PERSON, payments_with_person
from marketfin.plans.quality import Rules, gate_passed, quality_gate
from marketfin.sources.raw import RAW_TABLES, RawTables, load_raw_tables
from marketfin.sources.schemas import TABLES
from marketfin.sources.warehouse import Warehouse

Key = tuple[str, str]

#: The steps of a refresh, and the tables that each writes.
STEPS: dict[str, list[str]] = {
    "raw": list(RAW_TABLES.values()),
    "gate": ["report.quality_gate"],
    "clean": ["ods.orders", "ods.order_payments", "ods.order_items", "ods.customers"],
    "dimensions": ["dwh.dim_customer", "dwh.dim_date", "dwh.dim_payment_method"],
    "facts": ["dwh.fact_orders", "dwh.fact_payments"],
    "marts": ["work.person_payments", "mart.payment_summary", "mart.high_value_customers", "mart.geo_payment",
              "mart.installment_impact", "mart.revenue_concentration", "mart.payment_distribution", "mart.revenue_leakage"],
}

#: Rows are sorted by these columns within files.
SORT_KEYS = {
    ("ods", "orders"): ["order_id"], ("ods", "order_payments"): ["order_id", "payment_sequential"],
    ("ods", "order_items"): ["order_id", "order_item_id"], ("ods", "customers"): ["customer_id"],
    ("dwh", "dim_customer"): ["customer_id"], ("dwh", "dim_date"): ["date_id"],
    ("dwh", "fact_orders"): ["order_id"], ("dwh", "fact_payments"): ["order_id", "payment_sequential"],
}
PERSON_PAYMENTS = StructType([*TABLES["dwh.fact_payments"].fields, TABLES["dwh.dim_customer"][PERSON]])


def key_of(table: str) -> Key:
    layer, name = table.split(".", 1)
    return layer, name


def table_of(wh: Warehouse, table: str) -> DataFrame:
    """A finished table of a refresh with its declared columns."""
    return wh.read(*key_of(table), PERSON_PAYMENTS if table == "work.person_payments" else TABLES[table])


def raw_tables(wh: Warehouse) -> RawTables:
    return RawTables(**{key_of(table)[1]: table_of(wh, table) for table in RAW_TABLES.values()})


def run_together(tasks: list[Callable[[], object]], parallel_jobs: int) -> None:
    """Run independent writes as concurrent Spark jobs, which share the cluster instead of queueing."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_jobs, len(tasks) or 1))) as pool:
        list(pool.map(lambda task: task(), tasks))


def _builders(wh: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """How each table after the raw layer is built from the finished ones of the refresh."""
    def t(table: str) -> DataFrame:
        return table_of(wh, table)

    def totals() -> DataFrame:
        return star.order_item_totals(t("ods.order_items"))

    fp, fo, dc, pp = (lambda name=name: t(name) for name in (
        "dwh.fact_payments", "dwh.fact_orders", "dwh.dim_customer", "work.person_payments"))
    return {
        "ods.orders": lambda: clean.clean_orders(t("raw.orders")),
        "ods.order_payments": lambda: clean.clean_payments(t("raw.order_payments")),
        "ods.order_items": lambda: clean.clean_items(t("raw.order_items")),
        # Once written, the few zip prefixes are known to be few, and customers need no shuffle to meet them.
        "ods.customers": lambda: clean.clean_customers(
            t("raw.customers"), wh.write_work(clean.zip_centroids(t("raw.geolocation")), "zip_centroids")),
        "dwh.dim_customer": lambda: star.dim_customer(t("ods.customers")),
        "dwh.dim_date": lambda: star.dim_date(t("ods.orders")),
        "dwh.dim_payment_method": lambda: star.dim_payment_method(t("ods.order_payments")),
        "dwh.fact_orders": lambda: star.fact_orders(t("ods.orders"), totals()),
        "dwh.fact_payments": lambda: star.fact_payments(t("ods.order_payments"), t("ods.orders"), t("ods.customers"), totals()),
        # The person-level marts share one join of payments to persons.
        "work.person_payments": lambda: payments_with_person(fp(), dc()),
        "mart.payment_summary": lambda: marts.mart_payment_summary(fp()),
        "mart.high_value_customers": lambda: marts.mart_high_value_customers(fp(), dc(), fo(), person_payments=pp()),
        "mart.geo_payment": lambda: marts.mart_geo_payment(fp(), dc(), person_payments=pp()),
        "mart.installment_impact": lambda: marts.mart_installment_impact(fp(), fo()),
        "mart.revenue_concentration": lambda: marts.mart_revenue_concentration(fp(), dc(), person_payments=pp()),
        "mart.payment_distribution": lambda: marts.mart_payment_distribution(fp()),
        "mart.revenue_leakage": lambda: marts.mart_revenue_leakage(fp(), fo()),
    }


def complete_refresh(wh: Warehouse, rules: Rules | None = None, parallel_jobs: int = 8, until: str = "marts") -> bool:
    """Write every table after the raw layer that the refresh lacks, up to the step ``until``.

    Publishes the refresh after the last step.  False if the quality gate stops it;
    its report, warnings included, stays with the refresh."""
    steps = list(STEPS)
    last = steps.index(until)
    if last == 0:
        return True
    report = (wh.read("report", "quality_gate") if ("report", "quality_gate") in wh.written
              else wh.write_report(quality_gate(raw_tables(wh), rules), "quality_gate"))
    if not gate_passed(report):
        return False
    build = _builders(wh)

    def write(table: str) -> Callable[[], None]:
        return lambda: wh.write(build[table](), *key_of(table), SORT_KEYS.get(key_of(table)))

    for step in steps[2:last + 1]:
        missing = [t for t in STEPS[step] if key_of(t) not in wh.written]
        if "work.person_payments" in missing:
            missing.remove("work.person_payments")
            write("work.person_payments")()
        run_together([write(t) for t in missing], parallel_jobs)
    if until == steps[-1]:
        wh.publish()
    return True


def row_counts(wh: Warehouse) -> DataFrame:
    """``table_name`` and ``row_count`` of the refresh's finished tables, in the order of the steps."""
    tables = [t for names in STEPS.values() for t in names if t in TABLES and key_of(t) in wh.written]
    return reduce(DataFrame.unionByName, [
        table_of(wh, t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in tables])


def full_refresh(spark: SparkSession, source_dir: str, warehouse_root: str,
                 fmt: str = "csv", rules: Rules | None = None,
                 refresh_id: str | None = None, parallel_jobs: int = 8,
                 single_line: frozenset[str] | set[str] = frozenset(), until: str = "marts") -> DataFrame:
    """Ingest, gate, clean, model and aggregate; publish when complete.

    Returns one row per written table (``layer.name``, ``row_count``).  When
    a row-count rule fails, only the raw layer is written, the refresh is not
    published and only the raw tables are listed.  The quality gate's full
    report is kept with the refresh (``Warehouse.report_path``).

    ``until`` ends the run after an earlier step of ``STEPS``, unpublished;
    ``resume_refresh`` goes on from there.  Up to ``parallel_jobs`` tables of a
    step are written at once.
    """
    wh = Warehouse(spark, warehouse_root, refresh_id)
    if wh.written:
        raise ValueError(f"refresh {refresh_id} exists; resume_refresh can complete it")
    exports = load_raw_tables(spark, source_dir, fmt, single_line).by_export_name()
    run_together([lambda e=export, t=table: wh.write(exports[e], *key_of(t)) for export, table in RAW_TABLES.items()], parallel_jobs)
    complete_refresh(wh, rules, parallel_jobs, until)
    return row_counts(wh)


def resume_refresh(spark: SparkSession, warehouse_root: str, step: str | None = None, rules: Rules | None = None,
                   parallel_jobs: int = 8) -> DataFrame:
    """Complete the refresh that was started last and broke off, without the export files.

    Its finished tables stay as they are; a half-written one is written anew.
    With ``step``, that step of ``STEPS`` (after the raw loads) and all later ones
    run again on the published tables, as a new refresh.  Either is published only
    when complete, and can itself be resumed.  Returns ``table_name``,
    ``row_count`` and ``reused``: whether the table was already there.
    """
    if step is None:
        wh = Warehouse.unfinished(spark, warehouse_root)
        if wh is None:
            raise ValueError(f"no refresh under {warehouse_root} has broken off")
        if lacking := [t for t in STEPS["raw"] if key_of(t) not in wh.written]:
            raise ValueError(f"refresh {wh.refresh_id} lacks {lacking}; only a new refresh can load them")
    else:
        steps = list(STEPS)
        if step not in steps[1:]:
            raise ValueError(f"step {step} is none of {steps[1:]}")
        base = Warehouse.published(spark, warehouse_root)
        if base is None:
            raise ValueError(f"no published refresh under {warehouse_root}")
        wh = Warehouse(spark, warehouse_root)
        again = {key_of(t) for later in steps[steps.index(step):] for t in STEPS[later]}
        run_together([lambda key=key: wh.reuse(base, *key) for key in base.written if key not in again], parallel_jobs)
    held = [f"{layer}.{name}" for layer, name in wh.written]
    if not complete_refresh(wh, rules, parallel_jobs):
        raise ValueError(f"a row-count rule fails; see {wh.report_path('quality_gate')}")
    return row_counts(wh).withColumn("reused", F.col("table_name").isin(*held))


def revenue_reconciliation(fact_payments: DataFrame, dim_customer: DataFrame,
                           mart_frames: dict[str, DataFrame],
                           person_payments: DataFrame | None = None) -> DataFrame:
    """Σ stored revenue of each restating mart against Σ payment_value of
    the payment fact (only payments with a known person for the
    concentration mart), within a per-row rounding allowance."""
    expected = fact_payments.agg(amount(total("payment_value"))).scalar()
    with_person = (person_payments if person_payments is not None
                   else payments_with_person(fact_payments, dim_customer))
    expected_person = (with_person.where(F.col(PERSON).isNotNull())
                       .agg(amount(total("payment_value"))).scalar())
    column = {"installment_impact": "total_revenue"}
    parts = [df.agg(amount(total(column.get(source, "total_payment_value"))).alias("mart_revenue"),
                    F.count(F.lit(1)).alias("rows"))
             .select(F.lit(source).alias("source"), "mart_revenue", "rows")
             for source, df in mart_frames.items()]
    sums = parts[0]
    for p in parts[1:]:
        sums = sums.unionByName(p)
    exp = F.when(F.col("source") == "revenue_concentration", expected_person).otherwise(expected)
    return sums.select(
        "source", "mart_revenue", exp.alias("expected_revenue"), "rows",
        (F.abs(F.col("mart_revenue") - exp) <= F.col("rows") * 0.005 + F.abs(exp) * 1e-6).alias("agrees"))
