"""A stored table of closing figures, kept up to date as documents arrive.

Each load brings new invoice versions and payment entries.  They are stored as they
came; of an invoice or entry, the version with the greatest ``modified`` counts, so
reports read the stored tables through :func:`loaded_sources` like any other.  A load
can only change the branch days of its own invoices, of invoices its entries pay, and
of deposits it brings.  These days alone are worked out again, and only figures that
differ are written.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook import schemas
from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.operators import advances as A
from tillbook.operators.scope import as_date, date_grid, explode_business_days
from tillbook.operators.tenders import with_money
from tillbook.plans import allocation as AL
from tillbook.plans import daily as D
from tillbook.plans import tree as TR
from tillbook.session import materialize
from tillbook.sources.batches import BATCH, finished, read_batches, write_batch
from tillbook.sources.tables import Sources, current_versions, with_posting

FIGURES = ["total_cash", "total_card", "total_wo_vat", "total_vat", "total"]
CLOSING = T.StructType([
    T.StructField("pos_profile", T.StringType()), T.StructField("business_date", T.DateType()),
    *[T.StructField(c, schemas.MONEY) for c in FIGURES], T.StructField("last_load", T.IntegerType()),
])


def _batch(load: int) -> str:
    return f"{load:09d}"


def loaded_sources(src: Sources, root: str, load: int | None = None) -> Sources:
    """``src`` with the invoices and entries loaded under ``root``, all or those up
    to ``load``."""
    spark, last = src.pos_profile.sparkSession, None if load is None else _batch(load)
    stored = {n: read_batches(spark, os.path.join(root, n), schemas.TABLES[n], last).drop(BATCH) for n in ("sales_invoice", "payment_entry")}
    return replace(
        src, curated=False, _cache={}, sales_invoice=stored["sales_invoice"], payment_entry=current_versions(stored["payment_entry"])
    )


def touched_days(src: Sources, invoices: DataFrame, entries: DataFrame, from_date, to_date, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Branch days whose figures may change when ``invoices`` and ``entries`` have
    been added to ``src``.  ``entries`` holds all versions of those that arrived.
    Days of earlier versions count, and so do those of cancelled entries."""
    refs = src.references().join(entries.select(F.col("name").alias("entry")).distinct(), "entry", "left_semi")
    paid = refs.where(F.col("reference_doctype") == "Sales Invoice").select(F.col("reference_name").alias("name"))
    names = invoices.select("name").union(paid).distinct()
    sold = explode_business_days(
        with_posting(src.sales_invoice.join(names, "name", "left_semi").where(F.col("docstatus") == 1)), from_date, to_date, cfg.allocation_cutoff
    )
    any_state = replace(src, payment_entry=entries.withColumn("docstatus", F.lit(1)), _cache={})
    deposits = A.order_advances(any_state, from_date, to_date, all_branches=True)
    return sold.select(*D.KEYS).union(deposits.select(*D.KEYS)).distinct()


def closing_figures(src: Sources, days: DataFrame, from_date, to_date, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The closing figures of ``days`` alone, which lie in the range given."""
    keys = list(D.KEYS)
    invoices = with_money(src, D.branch_invoices(src, from_date, to_date), whole=True)
    scope = explode_business_days(invoices, from_date, to_date, cfg.allocation_cutoff).join(days, keys, "left_semi")
    advances = A.order_advances(src, from_date, to_date, all_branches=True).join(days, keys, "left_semi")
    groups = AL.allocation_groups(AL.collection_lines(src, scope, advances, D.KEYS, cfg), D.KEYS)
    return days.join(TR.summary_figures(groups, "allocation", D.KEYS, cfg), keys, "left").fillna(0).select(*keys, *FIGURES)


def closing_table(spark: SparkSession, root: str, load: int | None = None) -> DataFrame:
    """The stored figures per enabled branch and business day, as of the last load
    or of ``load``, with the number of the load that last changed them."""
    rows = read_batches(spark, os.path.join(root, "closing"), CLOSING, None if load is None else _batch(load))
    newest = Window.partitionBy(*D.KEYS).orderBy(F.desc(BATCH))
    return rows.withColumn("_age", F.row_number().over(newest)).where("_age = 1").select(CLOSING.names)


def refresh_closing(
    src: Sources, invoices: DataFrame, entries: DataFrame, root: str, load: int, from_date, to_date, cfg: Settings = DEFAULT_SETTINGS
) -> None:
    """Add load number ``load`` (from 1, in order) and bring the closing table up to
    date.  A load that stopped part-way is taken up by calling this again; one that
    is complete is left alone.  ``src`` supplies all other tables."""
    spark, closing = invoices.sparkSession, os.path.join(root, "closing")
    if _batch(load) in finished(spark, closing):
        return
    write_batch(invoices.select(schemas.SALES_INVOICE.names), os.path.join(root, "sales_invoice"), _batch(load))
    write_batch(entries.select(schemas.PAYMENT_ENTRY.names), os.path.join(root, "payment_entry"), _batch(load))
    src = loaded_sources(src, root, load)
    enabled = src.profiles().where(F.col("disabled") == 0).select(F.col("branch").alias("pos_profile"))
    days = date_grid(enabled, from_date, to_date)
    if load > 1:
        stored = read_batches(spark, os.path.join(root, "payment_entry"), schemas.PAYMENT_ENTRY, _batch(load))
        versions = stored.join(entries.select("name").distinct(), "name", "left_semi")
        days = days.join(touched_days(src, invoices, versions, from_date, to_date, cfg), list(D.KEYS), "left_semi")
    days = materialize(days, "touched-days")
    first, last = days.agg(F.min("business_date"), F.max("business_date")).first()
    figures = closing_figures(src, days, first or as_date(from_date), last or as_date(from_date), cfg)
    before = closing_table(spark, root, load - 1)
    changed = figures.join(before, [*D.KEYS, *FIGURES], "left_anti")
    write_batch(changed.withColumn("last_load", F.lit(load)), closing, _batch(load))
