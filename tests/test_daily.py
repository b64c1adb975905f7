"""Every-branch-every-day plans equal the one-branch, one-day reports they
replace, checked pair by pair on real tables, including days that share an
invoice posted exactly on the 04:00 cutoff."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.golden import DAY, INVOICES, golden_sources
from tillbook.plans import daily
from tillbook.plans.allocation import report_allocation
from tillbook.session import report_stages
from tillbook.sources import read_sources

FROM, TO = "2026-01-01", "2026-03-31"
SUMMARY = {
    "Total Cash (Counter + Home)": "total_cash",
    "Total Card (Counter + Home)": "total_card",
    "Total W/O VAT": "total_wo_vat",
    "Total VAT (15%)": "total_vat",
    "TOTAL": "total",
}


def _pairs(src):
    """(branch, day) pairs to check: both days around invoices posted
    exactly at 04:00, the busiest branch-day, and the first day of the
    range for every branch (disabled and warehouse-less ones included)."""
    inv = src.invoices().where((F.col("docstatus") == 1) & F.col("pos_profile").isNotNull())
    edge = (
        inv.where(F.col("posting_ts") == F.to_timestamp_ntz(F.concat(F.col("posting_date").cast("string"), F.lit(" 04:00:00"))))
        .select("pos_profile", "posting_date").distinct().orderBy("pos_profile", "posting_date").limit(2).collect()
    )
    pairs = set()
    for r in edge:
        pairs.add((r.pos_profile, r.posting_date))
        pairs.add((r.pos_profile, r.posting_date - dt.timedelta(days=1)))
    busiest = inv.groupBy("pos_profile", "posting_date").count().orderBy(F.desc("count"), "pos_profile").first()
    pairs.add((busiest.pos_profile, busiest.posting_date))
    for r in src.pos_profile.select("name").collect():
        pairs.add((r.name, dt.date(2026, 1, 1)))
    first, last = dt.date.fromisoformat(FROM), dt.date.fromisoformat(TO)
    return sorted(p for p in pairs if first <= p[1] <= last)


def test_branch_day_plans_match_single_reports(spark):
    src = read_sources(spark, data_dir("sf0.01"))
    groups = daily.allocation_by_branch_day(src, FROM, TO)
    closing = daily.daily_closing_summary(src, FROM, TO, groups=groups)
    groups_rows = groups.collect()
    closing_rows = {(r.pos_profile, r.business_date): r for r in closing.collect()}
    enabled = {r.name for r in src.pos_profile.where("disabled = 0").select("name").collect()}

    pairs = _pairs(src)
    assert len(pairs) >= 5
    for branch, day in pairs:
        tree = report_allocation(src, day, day, branch).collect()
        expected = sorted((r.name, r.amount) for r in tree if r.section == 0 and r.indent == 0)
        got = sorted((r.group_label, r.amount) for r in groups_rows if r.pos_profile == branch and r.business_date == day)
        assert got == expected, (branch, day)
        if branch in enabled:
            row = closing_rows[(branch, day)]
            for r in tree:
                if r.section > 0:
                    assert row[SUMMARY[r.name]] == r.amount, (branch, day, r.name)
        else:
            assert (branch, day) not in closing_rows


def test_closing_summary_laws(spark):
    src = read_sources(spark, data_dir("sf0.01"))
    groups = daily.allocation_by_branch_day(src, FROM, TO)
    closing = daily.daily_closing_summary(src, FROM, TO, groups=groups)
    n_enabled = src.pos_profile.where("disabled = 0").count()
    assert closing.count() == n_enabled * 90
    assert closing.where(F.col("total_wo_vat") + F.col("total_vat") != F.col("total")).count() == 0
    sums = groups.groupBy("pos_profile", "business_date").agg(F.sum("amount").alias("lines"))
    joined = closing.join(sums, ["pos_profile", "business_date"], "left")
    assert joined.where(F.coalesce(F.col("lines"), F.lit(0)) != F.col("total")).count() == 0


def test_a_day_that_becomes_empty_leaves_the_export(spark, scratch_dir):
    # All invoices of the day are cancelled between two runs; made up for the test.
    path = os.path.join(scratch_dir, "ledger")
    next_day = DAY + dt.timedelta(days=1)
    other = (*INVOICES[0][:3], next_day + dt.timedelta(days=3), *INVOICES[0][4:])
    src = golden_sources(spark, invoices=[*INVOICES, ("I99", *other[1:])])
    daily.write_ledger_branch_days(src, path, DAY, next_day + dt.timedelta(days=3))
    cancelled = golden_sources(spark, invoices=[(*i[:5], 2, *i[6:]) for i in INVOICES])
    out = daily.write_ledger_branch_days(cancelled, path, DAY, next_day)
    assert [r.invoice for r in out.collect()] == ["I99"]
    empty = daily.write_ledger_branch_days(cancelled, os.path.join(scratch_dir, "none"), DAY, DAY)
    assert empty.count() == 0 and empty.columns == out.columns


def test_stages_belong_to_one_report(spark):
    src = golden_sources(spark)
    kept = report_allocation(src, DAY, DAY, "Saihat")
    with report_stages(spark):
        gone = report_allocation(src, DAY, DAY, "Saihat")
        rows = gone.count()
    assert kept.count() == rows
    with pytest.raises(Exception):
        gone.count()
