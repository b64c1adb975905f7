"""Free money matched to unpaid sales: against a plain loop over both lists, and
as a bound over the test tables.  All documents here are made up for the tests."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.golden import DAY, golden_sources
from tillbook.plans import accounts as AC
from tillbook.sources.tables import read_sources

OPEN = "customer string, date date, document string, amount decimal(18,2)"


def _in_order(credits, debts):
    found = Counter()
    for customer in {c for c, *_ in credits}:
        owed = [[d, x] for c, _, d, x in sorted(debts) if c == customer]
        for _, _, entry, left in sorted(r for r in credits if r[0] == customer):
            while left and owed:
                part = min(left, owed[0][1])
                found[customer, entry, owed[0][0]] += part
                left, owed[0][1] = left - part, owed[0][1] - part
                if not owed[0][1]:
                    owed.pop(0)
    return found


@pytest.mark.parametrize("stretch", [3, 10_000])
def test_money_is_used_up_in_order(spark, monkeypatch, stretch):
    monkeypatch.setattr(AC, "STRETCH_ROWS", stretch)
    rng = random.Random(stretch)

    def rows(kind, n):
        days = [dt.date(2026, 1, rng.randint(1, 9)) for _ in range(n)]
        return [(rng.choice("AAAB"), day, f"{kind}{i:03d}", D(rng.choice([1, 50, 5000, 12345])) / 100) for i, day in enumerate(days)]

    credits, debts = rows("E", 60) + [("C", DAY, "E999", D(1))], rows("I", 50) + [("D", DAY, "I999", D(1))]
    found = AC.used_up_in_order(spark.createDataFrame(credits, OPEN), spark.createDataFrame(debts, OPEN)).collect()
    assert {(r.customer, r.entry, r.invoice): r.amount for r in found} == dict(_in_order(credits, debts))


def test_money_of_a_cancelled_invoice_pays_the_next_one(spark):
    src = golden_sources(spark)
    assert AC.match_payments_to_invoices(src, DAY, DAY).count() == 0
    src = golden_sources(spark)
    cancelled = F.when(F.col("name") == "I03", 2).otherwise(F.col("docstatus")).cast("int")
    src.sales_invoice = src.sales_invoice.withColumn("docstatus", cancelled)
    found = [tuple(r) for r in AC.match_payments_to_invoices(src, DAY, DAY).collect()]
    assert found == [("Acme", "PE1", "I11", D("55.00"))]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_no_more_is_matched_than_is_free(spark, sf):
    src = read_sources(spark, data_dir(sf))
    found = AC.match_payments_to_invoices(src).groupBy("customer").agg(F.sum("amount").alias("matched")).collect()
    free = dict(AC.free_money(src).where("amount > 0").groupBy("customer").agg(F.sum("amount")).collect())
    assert found and all(0 < r.matched <= free[r.customer] for r in found)
