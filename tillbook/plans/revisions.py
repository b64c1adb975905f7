"""What changed in the closing figures after a business day was reported.

A day is reported when it ends.  Sales typed in late, cancellations and payment
entries that arrive after that moment change its figures.  Each invoice version is
current from its own arrival until the next one's, so a window over the versions of
an invoice tells which one a day's report saw, for all days in one job.  The figures
as reported and as of now are worked out together, as two ``edition`` keys of the
same plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.functions.rules import money
from tillbook.operators import advances as A
from tillbook.operators.scope import candidate_versions, date_grid, explode_business_days
from tillbook.operators.tenders import with_money
from tillbook.plans import allocation as AL
from tillbook.plans import daily as D
from tillbook.plans import tree as T
from tillbook.sources.tables import Sources, with_posting

KEYS = (*D.KEYS, "edition")
NOW, REPORTED = "now", "reported"
FIGURES = {"total_cash": "cash", "total_card": "card", "total_wo_vat": "wo_vat", "total_vat": "vat", "total": "total"}


def reported_at(cutoff: str) -> Column:
    """The moment at which ``business_date`` ends."""
    return F.date_add("business_date", 1).cast("timestamp_ntz") + F.expr(f"INTERVAL '{cutoff}' HOUR TO SECOND")


def both_editions(src: Sources, from_date, to_date, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Submitted invoices per branch and business day, in the version that is
    current now and in the one that was when the day was reported.

    Needs all versions of the invoices.  Of copies of a version, the last one
    alone is current for any time."""
    if src.curated:
        raise ValueError("revisions need every version of the invoices, not only the current ones")
    wanted = candidate_versions(None, from_date, to_date, extra_days=1)
    names = src.sales_invoice.where(wanted).select("name").distinct()
    following = F.lead("modified").over(Window.partitionBy("name").orderBy("modified"))
    versions = src.sales_invoice.join(names, "name", "left_semi").withColumn("replaced", following).where(wanted)
    branches = src.profiles().select(F.col("branch").alias("pos_profile"))
    versions = with_posting(versions.join(branches, "pos_profile", "left_semi"), "modified", "replaced")
    versions = with_money(src, versions.select(*D.INVOICE_COLUMNS, "modified", "replaced"), whole=True)
    days = explode_business_days(versions, from_date, to_date, cfg.allocation_cutoff)
    end = reported_at(cfg.allocation_cutoff)
    seen = (F.col("modified") <= end) & (F.col("replaced").isNull() | (F.col("replaced") > end))
    editions = F.array_compact(F.array(F.when(F.col("replaced").isNull(), F.lit(NOW)), F.when(seen, F.lit(REPORTED))))
    return days.withColumn("edition", F.explode(editions)).drop("modified", "replaced")


def closing_revisions(src: Sources, from_date=D.DEFAULT_FROM, to_date=D.DEFAULT_TO, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Each closing figure as of now minus the figure as reported, per enabled
    branch and business day."""
    scope = both_editions(src, from_date, to_date, cfg)
    arrived = F.col("entry_modified") <= reported_at(cfg.allocation_cutoff)
    advances = A.order_advances(src, from_date, to_date, all_branches=True)
    editions = F.array_compact(F.array(F.lit(NOW), F.when(arrived, F.lit(REPORTED))))
    advances = advances.withColumn("edition", F.explode(editions))
    counted = lambda r: (F.col("edition") == NOW) | (r["entry_modified"] <= reported_at(cfg.allocation_cutoff))
    lines = AL.collection_lines(src, scope, advances, KEYS, cfg, entries=counted)
    figures = T.summary_figures(AL.allocation_groups(lines, KEYS), "allocation", KEYS, cfg)
    sign = F.when(F.col("edition") == NOW, 1).otherwise(-1)
    changes = figures.groupBy(*D.KEYS).agg(*[F.sum(F.col(c) * sign).alias(c) for c in FIGURES])
    enabled = src.profiles().where(F.col("disabled") == 0).select(F.col("branch").alias("pos_profile"))
    grid = date_grid(enabled, from_date, to_date).join(changes, list(D.KEYS), "left")
    return grid.select(*D.KEYS, *[money(F.coalesce(c, F.lit(0))).alias(f"{name}_change") for c, name in FIGURES.items()])
