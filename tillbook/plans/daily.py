"""Every branch and business day in one job.

The one-branch, one-day reports become a single plan by carrying
``(pos_profile, business_date)`` as scope keys through every join and
grouping.  An invoice posted exactly on the cutoff belongs to the day it
closes and the day it opens, so it is expanded to both, just as two
separate daily runs would each include it.  Open advances follow their
entry's calendar day and the branch owning the order's warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.functions.rules import money, zero
from tillbook.operators import advances as A
from tillbook.operators.scope import candidate_versions, date_grid, explode_business_days, submitted_only
from tillbook.operators.tenders import INVOICE_COLUMNS, invoices_with_money
from tillbook.plans import allocation as AL
from tillbook.plans import ledgers as L
from tillbook.plans import residual as RS
from tillbook.plans import tree as T
from tillbook.session import materialize
from tillbook.sources.batches import BATCH, finished, read_batches, write_batch
from tillbook.sources.tables import Sources

DEFAULT_FROM = "2026-01-01"
DEFAULT_TO = "2026-03-31"
KEYS = ("pos_profile", "business_date")
GROUP_COLUMNS = ["pos_profile", "business_date", "group_label", "amount"]


def residual_by_branch_day(src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Residual group totals per branch value found on invoices (exactly as
    stored, NULL excluded) and 03:00 business day."""
    wanted = candidate_versions(None, from_date, to_date, extra_days=1)
    inv = submitted_only(invoices_with_money(src, allocations=False, where=wanted)).where(F.col("pos_profile").isNotNull())
    scope = explode_business_days(inv, from_date, to_date, cfg.residual_cutoff)
    rows = RS.residual_rows(src, scope, KEYS, cfg)
    return RS.residual_groups(rows, KEYS).select(*GROUP_COLUMNS)


def of_branches(src: Sources, invoices: DataFrame) -> DataFrame:
    """Submitted ones among ``invoices`` of the branches in the profile table."""
    branches = src.profiles().select(F.col("branch").alias("pos_profile"))
    return submitted_only(invoices).join(branches, "pos_profile", "left_semi")


def branch_invoices(src: Sources, from_date, to_date) -> DataFrame:
    """Submitted current invoices of the branches in the profile table."""
    inv = src.invoices(candidate_versions(None, from_date, to_date, extra_days=1))
    return of_branches(src, inv).select(*INVOICE_COLUMNS)


def stored_money(src: Sources, from_date, to_date) -> DataFrame:
    """The branches' invoices with the money paid on each, stored for several reports."""
    wanted = candidate_versions(None, from_date, to_date, extra_days=1)
    return materialize(of_branches(src, invoices_with_money(src, where=wanted)), "branch-invoices")


def allocation_lines_by_day(
    src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, cfg: Settings = DEFAULT_SETTINGS, invoices: DataFrame | None = None
) -> DataFrame:
    """Allocation lines of every branch and day.  ``invoices`` are
    those of ``stored_money``, if the caller has them."""
    if invoices is None:
        wanted = candidate_versions(None, from_date, to_date, extra_days=1)
        invoices = of_branches(src, invoices_with_money(src, where=wanted))
    scope = explode_business_days(invoices, from_date, to_date, cfg.allocation_cutoff)
    advances = A.order_advances(src, from_date, to_date, all_branches=True)
    return AL.collection_lines(src, scope, advances, KEYS, cfg)


def allocation_by_branch_day(src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Allocation group totals for every profile and 04:00 business day."""
    lines = allocation_lines_by_day(src, from_date, to_date, cfg)
    return AL.allocation_groups(lines, KEYS).select(*GROUP_COLUMNS)


def daily_closing_summary(src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, cfg: Settings = DEFAULT_SETTINGS, groups: DataFrame | None = None) -> DataFrame:
    """The five closing figures per enabled profile and business day; a day
    without lines is present with zeros."""
    if groups is None:
        groups = allocation_by_branch_day(src, from_date, to_date, cfg)
    figures = T.summary_figures(groups, "allocation", KEYS, cfg)
    enabled = src.profiles().where(F.col("disabled") == 0).select(F.col("branch").alias("pos_profile"))
    grid = date_grid(enabled, from_date, to_date)
    out = grid.join(figures, list(KEYS), "left")
    cols = ["total_cash", "total_card", "total_wo_vat", "total_vat", "total"]
    return out.select(*KEYS, *[F.coalesce(F.col(c), F.lit(0).cast("decimal(18,2)")).alias(c) for c in cols])


def ledger_branch_by_day(src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Branch-ledger rows of every branch per 03:00 business day."""
    inv = submitted_only(src.invoices(candidate_versions(None, from_date, to_date, extra_days=1)))
    scope = explode_business_days(inv, from_date, to_date, cfg.ledger_cutoff)
    led = L.ledger_branch_rows(src, scope, ("business_date",), cfg)
    return led.select("business_date", *L.BRANCH_COLUMNS)


def ledger_branch_totals_by_day(src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Totals of the branch ledger per branch, as stored on invoices, and 03:00
    business day."""
    sums = [money(F.coalesce(F.sum(c), zero())).alias(c) for c in L.MONEY_COLUMNS]
    return ledger_branch_by_day(src, from_date, to_date, cfg).groupBy(*KEYS).agg(*sums)


def write_ledger_branch_days(src: Sources, path: str, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Write the branch ledger as a table with one slice per business day and
    return the whole table.

    Every day from ``from_date`` to ``to_date`` is replaced, also one that has
    no invoice left; other days stay.  A run names each day it covers in a row
    without an invoice, and the latest run that covers a day supplies it."""
    led = ledger_branch_by_day(src, from_date, to_date, cfg)
    spark = led.sparkSession
    covered = date_grid(spark.range(1).select(), from_date, to_date)
    run = f"{len(finished(spark, path)):09d}"
    write_batch(led.unionByName(covered, allowMissingColumns=True).hint("rebalance", "business_date"), path, run, "business_date")
    rows = read_batches(spark, path, led.schema)
    latest = rows.where(F.col("invoice").isNull()).groupBy("business_date").agg(F.max(BATCH).alias(BATCH))
    return rows.where(F.col("invoice").isNotNull()).join(latest, ["business_date", BATCH], "left_semi").select(led.columns)
