"""Physical plans have the shape the jobs rely on at scale."""

import re

from marketfin.plans.layers import Layers
from marketfin.plans.quality import quality_gate
from marketfin.sources.raw import load_raw_tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def lazy(spark, folder):
    """Unmaterialized layers: every plan reaches back to the raw scans."""
    return Layers.from_folder(spark, folder)


def test_jobs_run_without_python_evaluation(spark, small_dir):
    layers = lazy(spark, small_dir)
    frames = {"fact_payments": layers.fact_payments, "concentration": layers.mart_revenue_concentration,
              "hvc": layers.mart_high_value_customers, "gate": quality_gate(load_raw_tables(spark, small_dir))}
    for name, df in frames.items():
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_concentration_ranks_in_slices_not_one_partition(spark, small_dir):
    df = lazy(spark, small_dir).mart_revenue_concentration
    df.write.format("noop").mode("overwrite").save()
    plan = re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())
    # Ranks are numbered inside range slices; the only unpartitioned
    # windows run over the per-slice table.
    assert "windowspecdefinition(_slice, huge DESC NULLS LAST" in plan
    assert "windowspecdefinition(huge" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = lazy(spark, small_dir).mart_payment_distribution
    plan = plan_text(df)
    scans = [line for line in plan.splitlines() if "raw_customers" in line and "ReadSchema" in line]
    assert not scans  # the distribution mart never needs customers


def test_unused_high_value_flag_is_pruned(spark, small_dir):
    # The payment summary never reads is_high_value_payment, so the exact
    # quantile behind it must not be planned at all.
    logical = lazy(spark, small_dir).mart_payment_summary._jdf.queryExecution().optimizedPlan().toString()
    assert "scalar-subquery" not in logical.lower()


def test_geographic_mart_reads_no_order_lines(spark, small_dir):
    read = " ".join(lazy(spark, small_dir).mart_geo_payment.inputFiles())
    assert "raw_order_payments" in read and "raw_order_items" not in read
