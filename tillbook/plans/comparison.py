"""All six reports side by side, per branch and day, to see where they disagree.

The invoices in question, their till payments and their allocations are selected and
saved once.  Each rule set then reads these tables and applies its own day: 04:00,
03:00 or the calendar's.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.functions.rules import money
from tillbook.operators.scope import candidate_versions, date_grid, explode_business_days, pos_invoices_only, submitted_only
from tillbook.operators.tenders import with_money
from tillbook.plans import allocation as AL
from tillbook.plans import daily as D
from tillbook.plans import ledgers as L
from tillbook.plans import pos_only as PO
from tillbook.plans import precedence as PR
from tillbook.plans import residual as RS
from tillbook.plans import tree as T
from tillbook.session import materialize
from tillbook.sources.tables import Sources, current_versions

REPORTS = ("allocation", "precedence", "residual", "pos_only", "ledger_basic", "ledger_branch")
FIGURES = ["total", "total_cash", "total_card"]


def selected(src: Sources, branches: DataFrame, from_date, to_date) -> Sources:
    """``src`` with only the submitted invoices of ``branches`` that any day of the
    range may hold, and what was paid on them; saved, so that it is read once."""
    wanted = candidate_versions(None, from_date, to_date, extra_days=1)
    invoices = src.sales_invoice
    if not src.curated:
        names = invoices.where(wanted).select("name").distinct()
        invoices = current_versions(invoices.join(names, "name", "left_semi"))
    invoices = invoices.where(wanted).join(branches, "pos_profile", "left_semi")
    invoices = materialize(invoices, "compared-invoices")
    names = invoices.select(F.col("name").alias("_name"))
    payments = src.invoice_payment.join(names, F.col("parent") == F.col("_name"), "left_semi")
    of_invoice = F.col("reference_doctype") == "Sales Invoice"
    refs = src.payment_reference
    refs = refs.where(of_invoice).join(names, F.col("reference_name") == F.col("_name"), "left_semi").unionByName(refs.where(~of_invoice))
    return replace(
        src, sales_invoice=invoices, curated=True, _cache={},
        invoice_payment=materialize(payments, "compared-payments"), payment_reference=materialize(refs, "compared-references"),
    )


def _ledger(rows: DataFrame) -> DataFrame:
    cash, card = (F.sum(F.col(f"walkin_{x}") + F.col(f"home_{x}")) for x in ("cash", "card"))
    sums = (F.sum("grand_total"), cash, card)
    return rows.groupBy(*D.KEYS).agg(*[money(x).alias(c) for x, c in zip(sums, FIGURES)])


def reports_side_by_side(src: Sources, from_date=D.DEFAULT_FROM, to_date=D.DEFAULT_TO, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """``total``, ``total_cash`` and ``total_card`` of each report for each enabled
    branch and day alone.  The till-only report has no cash and card figures."""
    branches = src.profiles().where(F.col("disabled") == 0).select(F.col("branch").alias("pos_profile"))
    src = selected(src, branches, from_date, to_date)
    invoices = submitted_only(src.invoices())

    paid = materialize(with_money(src, invoices.select(*D.INVOICE_COLUMNS), whole=True), "compared-money")

    def days(cutoff: str, rows: DataFrame = paid) -> DataFrame:
        return explode_business_days(rows, from_date, to_date, cutoff)

    calendar = invoices.withColumn("business_date", F.col("posting_date"))
    groups = {
        "allocation": AL.allocation_groups(D.allocation_lines_by_day(src, from_date, to_date, cfg, paid), D.KEYS),
        "precedence": PR.precedence_groups(PR.precedence_rows(src, days(cfg.precedence_cutoff), D.KEYS, cfg), D.KEYS),
        "residual": RS.residual_groups(RS.residual_rows(src, days(cfg.residual_cutoff), D.KEYS, cfg), D.KEYS),
    }
    figures = {rule: T.summary_figures(g, rule, D.KEYS, cfg) for rule, g in groups.items()}
    till = PO.pos_only_rows(src, pos_invoices_only(calendar), cfg, D.KEYS)
    figures["pos_only"] = till.groupBy(*D.KEYS).agg(money(F.sum("amount")).alias("total")).select(
        "*", *[F.lit(None).cast("decimal(18,2)").alias(c) for c in FIGURES[1:]]
    )
    figures["ledger_basic"] = _ledger(L.ledger_cash_card(src, calendar, cfg))
    figures["ledger_branch"] = _ledger(L.ledger_branch_rows(src, days(cfg.ledger_cutoff, invoices), ("business_date",), cfg))

    found = None
    for report in REPORTS:
        part = figures[report].select(*D.KEYS, F.lit(report).alias("report"), *FIGURES)
        found = part if found is None else found.unionByName(part)
    grid = date_grid(branches, from_date, to_date).withColumn("report", F.explode(F.array(*map(F.lit, REPORTS))))
    none = F.when(F.col("report") != "pos_only", F.lit(0).cast("decimal(18,2)"))
    return grid.join(found, [*D.KEYS, "report"], "left").select(
        *D.KEYS, "report", money(F.coalesce("total", F.lit(0))).alias("total"), *[F.coalesce(c, none).alias(c) for c in FIGURES[1:]]
    )
