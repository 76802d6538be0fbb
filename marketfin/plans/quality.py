"""Raw-layer data-quality gate.

Rules are data: each rule names a table, a column and a threshold.  All
rules on one table are evaluated in one fused aggregation, so the gate scans
each table once (plus anti joins for orphan checks) whatever the number of
rules.  The report has one row per rule; only failed row-count rules, of
severity 'error', stop a refresh.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfin.plans.clean import ORDER_STATUSES, PAYMENT_TYPES
from marketfin.sources.raw import RawTables

REPORT_COLUMNS = ("check_name string, table_name string, column_name string, observed double, "
                  "threshold double, severity string, passed boolean")

# Minimum rows per export that the gate requires by default: present and
# non-empty.  A deployment sets its own minimums for its export sizes.
DEFAULT_MIN_ROWS = {
    "raw_orders": 1, "raw_order_payments": 1, "raw_order_items": 1, "raw_customers": 1,
    "raw_geolocation": 1, "raw_order_reviews": 1, "raw_products": 1, "raw_sellers": 1,
    "raw_category_translation": 1,
}

# The minimums of the marketplace's full public export (row counts of its
# nine files), for gating a refresh of that export.
FULL_EXPORT_MIN_ROWS = {
    "raw_orders": 99441, "raw_order_payments": 103886, "raw_order_items": 112650,
    "raw_customers": 99441, "raw_geolocation": 1000163, "raw_order_reviews": 99224,
    "raw_products": 32951, "raw_sellers": 3095, "raw_category_translation": 71,
}


@dataclass(frozen=True)
class Rules:
    """The rule set; every list holds (export name, column[, extra])."""

    min_rows: dict[str, int] = field(default_factory=lambda: dict(DEFAULT_MIN_ROWS))
    null_rate: tuple = (("raw_orders", "order_id"), ("raw_order_payments", "order_id"),
                        ("raw_order_items", "order_id"), ("raw_orders", "customer_id"),
                        ("raw_customers", "customer_id"), ("raw_order_payments", "payment_value"),
                        ("raw_order_items", "price"), ("raw_sellers", "seller_id"),
                        ("raw_products", "product_id"))
    duplicates: tuple = (("raw_orders", "order_id"), ("raw_order_payments", "order_id"),
                         ("raw_order_items", "order_id"), ("raw_customers", "customer_id"))
    valid_values: tuple = (("raw_order_reviews", "review_score", ("1", "2", "3", "4", "5")),
                           ("raw_order_payments", "payment_type", PAYMENT_TYPES),
                           ("raw_orders", "order_status", ORDER_STATUSES))
    orphans: tuple = (("raw_order_items", "order_id", "raw_orders"),
                      ("raw_order_payments", "order_id", "raw_orders"))


def _rule_row(check: str, table: str, column: str | None, observed: F.Column,
              threshold: float, severity: str) -> F.Column:
    passed = (observed >= F.lit(float(threshold))) if check == "row_count" else \
        (observed.isNull() | (observed <= F.lit(float(threshold))))
    return F.struct(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"),
        F.lit(column).cast("string").alias("column_name"), observed.cast("double").alias("observed"),
        F.lit(float(threshold)).alias("threshold"), F.lit(severity).alias("severity"),
        passed.alias("passed"))


def quality_gate(raw: RawTables, rules: Rules | None = None) -> DataFrame:
    """Evaluate every rule; one report row per rule.

    row_count: rows ≥ minimum ('error').  null_rate: NULL rows / rows ≤ 0
    (an empty table gives NULL and passes).  duplicates: rows − distinct
    non-NULL values ≤ 0.  valid_values: non-NULL values outside the list
    ≤ 0, compared exactly.  orphans: child rows whose key matches no parent
    ≤ 0.  All but row_count are warnings.
    """
    rules = rules or Rules()
    tables = raw.by_export_name()
    parts: list[DataFrame] = []
    for export, df in tables.items():
        rows = F.count(F.lit(1))
        checks = []
        if export in rules.min_rows:
            checks.append(_rule_row("row_count", export, None, rows, rules.min_rows[export], "error"))
        for t, c in rules.null_rate:
            if t == export:
                checks.append(_rule_row("null_rate", t, c,
                                        F.try_divide(F.count_if(F.col(c).isNull()).cast("double"),
                                                     rows.cast("double")), 0, "warning"))
        for t, c in rules.duplicates:
            if t == export:
                checks.append(_rule_row("duplicates", t, c, rows - F.count_distinct(c), 0, "warning"))
        for t, c, allowed in rules.valid_values:
            if t == export:
                checks.append(_rule_row("valid_values", t, c,
                                        F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*allowed)),
                                        0, "warning"))
        if checks:
            parts.append(df.agg(F.array(*checks).alias("r")).select(F.explode("r").alias("r")).select("r.*"))
    for child, column, parent in rules.orphans:
        orphans = tables[child].join(tables[parent].select(column).distinct(), column, "left_anti")
        parts.append(orphans.agg(F.array(
            _rule_row("orphans", child, column, F.count(F.lit(1)), 0, "warning")).alias("r"))
            .select(F.explode("r").alias("r")).select("r.*"))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def _only(kind: str, rules: Rules) -> Rules:
    """``rules`` restricted to one rule family."""
    return Rules(min_rows=rules.min_rows if kind == "row_count" else {},
                 null_rate=rules.null_rate if kind == "null_rate" else (),
                 duplicates=rules.duplicates if kind == "duplicates" else (),
                 valid_values=rules.valid_values if kind == "valid_values" else (),
                 orphans=rules.orphans if kind == "orphans" else ())


def dq_row_counts(raw: RawTables, rules: Rules | None = None) -> DataFrame:
    """Row-count rules only (severity 'error')."""
    return quality_gate(raw, _only("row_count", rules or Rules()))


def dq_null_rates(raw: RawTables, rules: Rules | None = None) -> DataFrame:
    """NULL-rate rules only."""
    return quality_gate(raw, _only("null_rate", rules or Rules()))


def dq_duplicates(raw: RawTables, rules: Rules | None = None) -> DataFrame:
    """Duplicate-key rules only."""
    return quality_gate(raw, _only("duplicates", rules or Rules()))


def dq_valid_values(raw: RawTables, rules: Rules | None = None) -> DataFrame:
    """Allowed-value rules only."""
    return quality_gate(raw, _only("valid_values", rules or Rules()))


def dq_orphans(raw: RawTables, rules: Rules | None = None) -> DataFrame:
    """Orphan-row rules only."""
    return quality_gate(raw, _only("orphans", rules or Rules()))


def gate_passed(report: DataFrame) -> bool:
    """True when no 'error' rule failed.  Reads only the error rows."""
    failed = report.where((F.col("severity") == "error") & ~F.col("passed")).limit(1).count()
    return failed == 0
