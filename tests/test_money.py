"""What was paid is read once and kept with its invoice, however many rules use it."""

import pytest
from pyspark.sql import functions as F

from tests.golden import golden_sources
from tests.test_plans import _plan
from tillbook import jobs, session
from tillbook.operators import advances
from tillbook.operators.tenders import INVOICE_COLUMNS, by_mode, invoices_with_money, total, with_money
from tillbook.plans import allocation, ledgers, precedence, receivables, residual
from tillbook.session import TASK_ROWS, spread

RANGE = ("2026-01-01", "2026-03-31")


def _saved(spark, src, folder):
    """``src`` with its payments read from a file, so that plans show each scan."""
    src.invoice_payment.write.parquet(folder + "/invoice_payment")
    src.invoice_payment = spark.read.parquet(folder + "/invoice_payment")
    return src


def test_pooled_invoices_of_all_branches_hold_their_money(spark):
    scope = receivables.pooled_scope(golden_sources(spark), *RANGE)
    assert {"payments", "allocations"} <= set(scope.columns)


def test_branch_ledger_meets_its_invoices_once_per_payment_table(spark, scratch_dir):
    src = _saved(spark, golden_sources(spark), scratch_dir)
    scope = ledgers.branch_scope(src, *RANGE)
    scope.write.parquet(scratch_dir + "/scope")
    plan = _plan(ledgers.branch_payment_facts(src, spark.read.parquet(scratch_dir + "/scope")))
    assert sum("FileScan" in line and "/scope" in line for line in plan.splitlines()) == 1


def test_spread_keeps_small_partitions_apart(spark):
    assert spread(spark.range(100), "id").rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_spread_takes_more_partitions_for_more_rows(spark):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert spread(spark.range(100), "id", rows=(least + 1) * TASK_ROWS + 1).rdd.getNumPartitions() == least + 2


def _ordered(df):
    kept = [F.sort_array(c).alias(c) if c in ("payments", "allocations") else F.col(c) for c in df.columns]
    return sorted(df.select(kept).collect(), key=lambda r: r["name"])


def test_invoices_gathered_with_their_money_equal_joined_ones(spark):
    src = golden_sources(spark)
    # Copies of rows, as some deliveries have them.
    src.invoice_payment = src.invoice_payment.union(src.invoice_payment)
    src.sales_invoice = src.sales_invoice.union(src.sales_invoice)
    joined = with_money(src, src.invoices().select(*INVOICE_COLUMNS), whole=True)
    joined = joined.withColumns({c: F.coalesce(c, F.array()) for c in ("payments", "allocations")})
    found = _ordered(invoices_with_money(src).select(joined.columns))
    assert found and any(r.payments for r in found) and any(r.allocations for r in found)
    assert found == _ordered(joined)


def test_groups_of_the_tree_reports_scan_invoices_once(spark, monkeypatch, scratch_dir):
    src, scans = golden_sources(spark), []
    src.sales_invoice.write.parquet(scratch_dir + "/sales_invoice")
    src.sales_invoice = spark.read.parquet(scratch_dir + "/sales_invoice")

    def stored(df, label):
        scans.extend(x for x in _plan(df).splitlines() if "FileScan" in x and "/sales_invoice" in x)
        return session.materialize(df, label)

    for module in (allocation, precedence, residual, jobs):
        monkeypatch.setattr(module, "materialize", stored)
    assert set(jobs._group_tables(src)) == {"allocation", "precedence", "residual"}
    assert len(scans) == 1


def test_sums_by_mode_keep_missing_modes_apart(spark):
    rows = "array<struct<mode string, amount decimal(18,2)>>"
    df = spark.sql(f"SELECT from_json('[{{\"mode\":\"A\",\"amount\":1}},{{\"amount\":2}},{{\"mode\":\"A\",\"amount\":3}}]', '{rows}') AS r")
    found = df.select(by_mode(F.col("r")).alias("m"), total(F.col("r")).alias("t")).first()
    assert {(m.mode, int(m.amount)) for m in found.m} == {("A", 4), (None, 2)} and found.t == 6
    assert df.select(total(F.lit(None).cast(rows))).first()[0] == 0


def test_entries_and_advances_stay_spread_over_tasks(spark):
    """Merged partitions would have one task sort all allocations, entries and orders."""
    src = golden_sources(spark)
    least, limit = int(spark.conf.get("spark.sql.shuffle.partitions")), "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(limit, "-1")
    try:
        assert src.entry_references().rdd.getNumPartitions() == least
        src.pos_profile = F.broadcast(src.pos_profile)
        assert advances.order_advances(src, *RANGE, all_branches=True).rdd.getNumPartitions() == least
    finally:
        spark.conf.unset(limit)


def test_groups_of_the_tree_reports_store_what_they_need(spark, monkeypatch):
    stored = {}
    monkeypatch.setattr(jobs, "materialize", lambda df, label: stored.setdefault(label, session.materialize(df, label)))
    jobs._group_tables(golden_sources(spark))
    rows = stored["invoices-with-money"].collect()
    assert {r.pos_profile for r in rows if r.allocations} == {jobs.BRANCH}
    assert {p.row for r in rows for p in r.payments} == {None}


def test_older_versions_stay_hidden_where_the_newest_is_not_wanted(spark):
    src = golden_sources(spark)
    newer = src.sales_invoice.withColumns({"modified": F.col("modified") + F.expr("INTERVAL 1 DAY"), "docstatus": F.lit(2)})
    src.sales_invoice = src.sales_invoice.union(newer.where("is_return = 0"))
    wanted = F.col("docstatus") == 1
    found = _ordered(invoices_with_money(src, where=wanted))
    assert found and found == _ordered(invoices_with_money(src).where(wanted))
