"""Figures of many branches and days at once, against single reports run on the
rows that had arrived at the time."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.golden import DAY, ENTRIES, INVOICES, golden_sources
from tillbook.config import Settings
from tillbook.plans import allocation, closing_table, daily, ledgers, precedence, receipts, residual, revisions
from tillbook.sources import read_sources

FROM, TO = "2026-01-01", "2026-03-31"
PAIRS = [("Saihat", dt.date(2026, 1, 15)), ("Doha", dt.date(2026, 2, 3)), ("Airport Kiosk", dt.date(2026, 3, 30))]
SUMMARY = ["total_cash", "total_card", "total_wo_vat", "total_vat", "total"]


@pytest.fixture(scope="module")
def src(spark):
    return read_sources(spark, data_dir("sf0.001"))


def _summary(tree):
    return {r.section: r.amount for r in tree.where("section > 0").collect()}


def _by_key(df, *keys):
    rows = df.collect()
    found = {tuple(r[k] for k in keys): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_revisions_equal_reports_on_what_had_arrived(src):
    found = _by_key(revisions.closing_revisions(src, FROM, TO), "pos_profile", "business_date")
    closing = _by_key(daily.daily_closing_summary(src, FROM, TO), "pos_profile", "business_date")
    assert found.keys() == closing.keys()
    changed = [k for k, r in found.items() if r.total_change]
    assert changed and all(r.wo_vat_change + r.vat_change == r.total_change for r in found.values())
    for branch, day in PAIRS[:1] + sorted(changed)[:2]:
        end = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(4))).cast("timestamp_ntz")
        then = replace(
            src, _cache={}, sales_invoice=src.sales_invoice.where(F.col("modified") <= end),
            payment_entry=src.payment_entry.where(F.col("modified") <= end),
        )
        reported = _summary(allocation.report_allocation(then, day, day, branch, ordered=False))
        row, now = found[branch, day], closing[branch, day]
        changes = [row.cash_change, row.card_change, row.wo_vat_change, row.vat_change, row.total_change]
        assert [reported[i + 1] + c for i, c in enumerate(changes)] == [now[c] for c in SUMMARY]


def test_a_late_cancellation_and_a_late_entry(spark):
    # Versions made up for the test: I02 (total 100, 40 in cash net of change) is
    # cancelled two days on, and the entry that pays 150 of I03 arrives late.
    late = dt.datetime(2026, 1, 12, 9)
    cancelled = tuple(2 if i == 5 else late if i == 12 else x for i, x in enumerate(INVOICES[1]))
    entries = [(*ENTRIES[0][:9], late), *ENTRIES[1:]]
    src = golden_sources(spark, invoices=[*INVOICES, INVOICES[1], cancelled, cancelled], entries=entries)
    row = _by_key(revisions.closing_revisions(src, DAY, DAY), "pos_profile", "business_date")["Saihat", DAY]
    # The card change: 60 of I02 gone, 150 of I03 now paid through Mada, which was credit before.
    assert (row.cash_change, row.card_change, row.total_change) == (D("-40"), D("90"), D("-100"))


def test_receipts_of_all_days_equal_single_receipts(src):
    days = receipts.branch_day_receipts(src, FROM, TO).collect()
    found = {}
    for r in days:
        found.setdefault((r.report, r.pos_profile, r.business_date), []).append(tuple(r[c] for c in receipts.LINE_COLUMNS))
    enabled = src.pos_profile.where("disabled = 0").count()
    assert len(found) == 2 * 90 * enabled
    assert min(map(len, found.values())) == 8  # headlines and summary of a day without sales
    for report in ("allocation", "precedence"):
        longest = max((k for k in found if k[0] == report), key=lambda k: len(found[k]))
        for branch, day in (longest[1:], PAIRS[0]):
            one = [tuple(r) for r in receipts.receipt(src, report, branch, day, day).collect()]
            assert sorted(found[report, branch, day]) == sorted(one)


def test_a_receipt_is_of_today_by_default(spark):
    today = dt.date.today()
    src = golden_sources(spark, invoices=[(*INVOICES[0][:3], today, *INVOICES[0][4:])])
    lines = [tuple(r) for r in receipts.receipt(src, "allocation", "Saihat").orderBy("line_no").collect()]
    assert lines == [
        (1, "Total Sales (With VAT)", "115.00", "top-summary"), (2, "Total Cash", "115.00", "top-summary"), (3, "Total Card", "0.00", "top-summary"),
        (4, "Counter Sales - Cash", "115.00", "parent"), (5, "I01", "115.00", "child"),
        (6, "Total Cash (Counter + Home)", "115.00", ""), (7, "Total Card (Counter + Home)", "0.00", ""),
        (8, "Total W/O VAT", "100.00", "summary"), (9, "Total VAT (15%)", "15.00", "summary"), (10, "TOTAL", "115.00", ""),
    ]


def test_another_walk_in_customer_moves_the_invoices_too(spark):
    tree = allocation.report_allocation(golden_sources(spark), DAY, DAY, "Saihat", Settings(walkin_customer="Acme"))
    groups = {r.name: r.amount for r in tree.where("section = 0 and indent = 0").collect()}
    # Acme's I06 has 120 in cash; I01, I02 and I08 of the former walk-in customer are home sales.
    assert groups["Counter Sales - Cash"] == D("120") and groups["Home Sales - Cash"] == D("165")


def test_the_closing_table_follows_each_load(spark, scratch_dir, monkeypatch):
    src = read_sources(spark, data_dir("odd"))
    loads = (F.col("modified") < F.lit("2026-03-01").cast("timestamp_ntz"), F.col("modified") >= F.lit("2026-03-01").cast("timestamp_ntz"))

    def load(number, which):
        closing_table.refresh_closing(src, src.sales_invoice.where(which), src.payment_entry.where(which), scratch_dir, number, FROM, TO)
        return _by_key(closing_table.closing_table(spark, scratch_dir), "pos_profile", "business_date")

    def figures(rows):
        return {k: [r[c] for c in SUMMARY] for k, r in rows.items()}

    first = load(1, loads[0])
    early = replace(src, _cache={}, sales_invoice=src.sales_invoice.where(loads[0]), payment_entry=src.payment_entry.where(loads[0]))
    assert figures(first) == figures(_by_key(daily.daily_closing_summary(early, FROM, TO), "pos_profile", "business_date"))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(closing_table, "closing_figures", stop)
        load(2, loads[1])
    assert _by_key(closing_table.closing_table(spark, scratch_dir), "pos_profile", "business_date") == first
    second = load(2, loads[1])
    assert figures(second) == figures(_by_key(daily.daily_closing_summary(src, FROM, TO), "pos_profile", "business_date"))
    was, now = figures(first), figures(second)
    assert {k: r.last_load for k, r in second.items()} == {k: 1 + (was[k] != now[k]) for k in now}
    assert {r.last_load for r in second.values()} == {1, 2}
    assert load(2, loads[1]) == load(1, loads[0]) == load(3, loads[0]) == second

    loaded = closing_table.loaded_sources(src, scratch_dir)
    for build in (residual.report_residual, ledgers.report_ledger_branch):
        assert sorted(map(str, build(loaded, FROM, TO).collect())) == sorted(map(str, build(src, FROM, TO).collect()))
