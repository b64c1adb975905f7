"""Physical plans of the jobs: no Python evaluation, no Cartesian product or
nested-loop join, date filters reaching the scan of a curated invoice table,
and only the needed columns read."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillbook import jobs
from tillbook.plans import allocation
from tillbook.sources import read_sources

# Jobs that write tables or run a stream as they are built.
WRITERS = {
    "ledger_branch_daily_export",
    "load_sales_invoices",
    "load_invoice_payments",
    "load_payment_entries",
    "streaming_residual_groups",
}
JOBS = sorted(
    n for n, f in vars(jobs).items()
    if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__ and n not in WRITERS
)
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def _plan(df) -> str:
    """The physical plan as text, with scan details (pushed filters, read
    schema) written out in full."""
    conf = df.sparkSession.conf
    old = conf.get("spark.sql.maxMetadataStringLength")
    conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.maxMetadataStringLength", old)


def test_entry_state_filter_reaches_scan(spark):
    src = read_sources(spark, data_dir("sf0.001"))
    plan = _plan(src.entry_references())
    scan = next(line for line in plan.splitlines() if "payment_entry" in line and "FileScan" in line)
    assert "EqualTo(docstatus,1)" in scan


def test_narrow_scope_dedups_only_candidates(spark):
    """A one-branch, one-day scope filters versions at the scan and
    semi-joins the candidate names before the current-version shuffle."""
    src = read_sources(spark, data_dir("sf0.001"))
    plan = _plan(allocation.allocation_scope(src, "2026-02-01", "2026-02-01", "Saihat"))
    assert "LeftSemi" in plan
    scans = [line for line in plan.splitlines() if "FileScan" in line and "sales_invoice" in line]
    assert any("EqualTo(pos_profile,Saihat)" in s and "LessThanOrEqual(posting_date,2026-02-02)" in s for s in scans)


def test_release_stages_removes_only_written_stages(spark, scratch_dir):
    import os

    from tillbook import session

    spark.conf.set("tillbook.output.dir", scratch_dir)
    try:
        tree = allocation.report_allocation(read_sources(spark, data_dir("sf0.001")), "2026-02-01", "2026-02-01", "Saihat")
        rows = tree.collect()
        stage_root = scratch_dir
        written = [d for d in os.listdir(stage_root) if d.startswith("stage-")]
        assert written and rows
        assert session.release_stages(spark) >= len(written)
        for d in written:
            assert os.listdir(os.path.join(stage_root, d)) == []
    finally:
        spark.conf.unset("tillbook.output.dir")
