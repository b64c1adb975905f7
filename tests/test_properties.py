"""Laws the reports obey on real tables, whatever the data: groups add up
to the total, the VAT split adds up, allocation details add up to their
groups, ledgers hold one row per scoped invoice, and shuffling or
re-partitioning the inputs changes nothing."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillbook.plans import allocation, ledgers, precedence, residual
from tillbook.sources import read_sources
from tillbook.sources.tables import Sources

FROM, TO = "2026-01-01", "2026-03-31"
TREES = {
    "allocation": lambda src: allocation.report_allocation(src, FROM, TO, "Saihat"),
    "precedence": lambda src: precedence.report_precedence(src, FROM, TO, "Saihat"),
    "residual": lambda src: residual.report_residual(src, FROM, TO, None),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("report", sorted(TREES))
def test_tree_totals(spark, sf, report):
    rows = TREES[report](read_sources(spark, data_dir(sf))).collect()
    groups = [r for r in rows if r.section == 0 and r.indent == 0]
    summary = {r.section: r.amount for r in rows if r.section > 0}
    assert sorted(summary) == [1, 2, 3, 4, 5]
    total = summary[5]
    assert total == sum((g.amount for g in groups), Decimal("0.00"))
    assert summary[3] + summary[4] == total
    assert summary[4] == (total * Decimal("0.15") / Decimal("1.15")).quantize(Decimal("0.01"))
    # Every detail sits under a group that exists.
    labels = {g.name for g in groups}
    assert {r.parent for r in rows if r.indent == 1} <= labels


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_allocation_details_add_up(spark, sf):
    rows = TREES["allocation"](read_sources(spark, data_dir(sf))).collect()
    sums = Counter()
    for r in rows:
        if r.indent == 1:
            sums[r.parent] += r.amount
    for g in (r for r in rows if r.section == 0 and r.indent == 0):
        assert sums[g.name] == g.amount, g.name


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ledgers_one_row_per_scoped_invoice(spark, sf):
    src = read_sources(spark, data_dir(sf))
    basic = ledgers.report_ledger_basic(src, FROM, TO, None, ordered=False)
    assert basic.count() == basic.select("invoice").distinct().count() == ledgers.basic_scope(src, FROM, TO, None).count()
    branch = ledgers.report_ledger_branch(src, FROM, TO, None, ordered=False)
    assert branch.count() == branch.select("invoice").distinct().count() == ledgers.branch_scope(src, FROM, TO, None).count()


def _shuffled(src: Sources, seed: int) -> Sources:
    """The same tables in a random row order over a different number of
    partitions."""
    def mix(df, n):
        return df.orderBy(F.rand(seed)).repartition(n)

    return Sources(
        sales_invoice=mix(src.sales_invoice, 5),
        invoice_payment=mix(src.invoice_payment, 3),
        payment_entry=mix(src.payment_entry, 4),
        payment_reference=mix(src.payment_reference, 6),
        sales_order=mix(src.sales_order, 2),
        mode_of_payment=src.mode_of_payment,
        pos_profile=src.pos_profile,
        pos_profile_user=src.pos_profile_user,
    )
