"""Open credit, open deposits and pooled branches, on a few documents worked
out by hand.  All documents are made up for the tests."""

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.golden import DAY, golden_sources, tree_dict
from tillbook.plans import receivables as RV
from tillbook.plans.allocation import report_allocation
from tillbook.sources.tables import read_sources


def _rows(tree):
    return Counter(tuple(r) for r in tree.collect())


def test_one_branch_equals_its_own_report(spark):
    src = golden_sources(spark)
    own = report_allocation(src, DAY, DAY, "Saihat")
    assert _rows(RV.report_allocation_many_branches(src, DAY, DAY, ["Saihat"])) == _rows(own)


def test_pooled_groups_are_the_sums_of_the_branches(spark):
    src = read_sources(spark, data_dir("sf0.001"))
    day = dt.date(2026, 2, 3)
    names = [r.branch for r in src.profiles().select("branch").distinct().collect() if r.branch == r.branch.strip()][:3]
    expected = Counter()
    for name in names:
        for label, (amount, _) in tree_dict(report_allocation(src, day, day, name))[0].items():
            expected[label] += amount
    groups, _ = tree_dict(RV.report_allocation_many_branches(src, day, day, names))
    assert names and {label: amount for label, (amount, _) in groups.items()} == dict(expected)


def test_invoices_without_branch_are_owed_too(spark):
    src = golden_sources(spark, payments=[], entries=[], references=[])
    src.sales_invoice = src.sales_invoice.withColumn("pos_profile", F.lit(None).cast("string"))
    found = RV.unpaid_by_customer_month(src, DAY, DAY).collect()
    scope = RV.pooled_scope(src, DAY, DAY).where("grand_total > 0").collect()
    assert scope and sum(r.invoices for r in found) == len(scope)
    assert {r.month for r in found} == {DAY.replace(day=1)}


@pytest.mark.parametrize("days", [0, 30])
def test_deposits_age_until_an_invoice_uses_them(spark, days):
    found = RV.open_advances_aging(golden_sources(spark), DAY + dt.timedelta(days=days)).collect()
    # SO1's deposit is used by an invoice of the same entry; SO2's is not.
    assert [tuple(r) for r in found] == [("Saihat", "SO2", "Acme", D("70.00"), DAY, days)]


def test_no_deposits_before_they_are_received(spark):
    assert RV.open_advances_aging(golden_sources(spark), DAY - dt.timedelta(days=1)).count() == 0
