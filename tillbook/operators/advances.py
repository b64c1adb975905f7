"""Advances: payments received against sales orders before the sale.

An advance belongs to a branch through the order's warehouse.  It is
*applied* when an entry's allocation to an invoice names the order as its
advance voucher; otherwise it stays *open* and is listed under the order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.scope import as_date
from tillbook.session import spread
from tillbook.sources.tables import Sources


def branch_warehouse(src: Sources) -> DataFrame:
    """Each branch's warehouse as stored (NULL: the branch owns no orders)."""
    return src.profiles().select("branch", "warehouse")


def valid_advances(src: Sources, refs: DataFrame) -> DataFrame:
    """Flag invoice allocations (with the invoice's ``pos_profile``) as
    applied advances: voucher type 'Sales Order' naming an order of the
    invoice branch's warehouse."""
    orders = src.sales_order.select(F.col("name").alias("_order"), F.col("set_warehouse").alias("_order_wh"))
    wh = branch_warehouse(src).select(F.col("branch").alias("_branch"), F.col("warehouse").alias("_branch_wh"))
    # Most allocations are ordinary payments without a voucher.  They join on
    # their own row id, which matches no order, so they spread over all tasks
    # instead of meeting in the one for NULL.
    named = (F.col("advance_voucher_type") == "Sales Order") & F.col("advance_voucher_no").isNotNull()
    key = F.when(named, F.col("advance_voucher_no")).otherwise(F.concat(F.lit("\n"), F.col("reference")))
    r = refs.withColumn("_voucher", key)
    r = r.join(orders, F.col("_voucher") == F.col("_order"), "left")
    r = r.join(wh, r["pos_profile"] == wh["_branch"], "left")
    flag = F.coalesce(
        (F.col("advance_voucher_type") == "Sales Order") & F.col("_order").isNotNull() & (F.col("_order_wh") == F.col("_branch_wh")),
        F.lit(False),
    )
    return r.withColumn("is_advance", flag).drop("_voucher", "_order", "_order_wh", "_branch", "_branch_wh")


def order_advances(src: Sources, from_date, to_date, branch: str | None = None, all_branches: bool = False) -> DataFrame:
    """Receive entries (submitted) dated in the calendar range that pay
    sales orders of a branch's warehouse.  One row per allocation and
    branch owning that warehouse, with ``pos_profile`` (the branch) and
    ``business_date`` (the entry's date).  With no branch and not
    ``all_branches``, nothing."""
    f, t = as_date(from_date), as_date(to_date)
    refs = src.entry_references().where(
        (F.col("reference_doctype") == "Sales Order")
        & (F.col("entry_type") == "Receive")
        & F.col("entry_date").between(F.lit(f), F.lit(t))
    )
    orders = src.sales_order.select(F.col("name").alias("order"), F.col("customer"), F.col("set_warehouse"))
    refs = spread(refs, "reference_name")
    adv = refs.join(orders, refs["reference_name"] == orders["order"], "inner")
    wh = branch_warehouse(src)
    if not all_branches:
        if branch is None or branch == "":
            wh = wh.where(F.lit(False))
        else:
            wh = wh.where(F.col("branch") == F.lit(branch))
    adv = adv.join(wh, adv["set_warehouse"] == wh["warehouse"], "inner")
    return adv.select(
        F.col("branch").alias("pos_profile"),
        F.col("entry_date").alias("business_date"),
        "entry_modified",
        "reference",
        "entry",
        "order",
        F.col("allocated_amount").alias("amount"),
        F.col("entry_mode").alias("mode"),
        "customer",
    )


def distinct_advances(adv: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Repeated (entry, order, amount, mode, customer) rows once each."""
    return adv.select(*keys, "entry", "order", "amount", "mode", "customer").distinct()


def one_advance_per_entry(adv: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One advance per entry: the greatest order name, then amount."""
    top = F.max(F.struct("order", "amount", "mode", "customer")).alias("_top")
    return adv.groupBy(*keys, "entry").agg(top).select(*keys, "entry", "_top.*")


def open_advances(one_per_entry: DataFrame, applied_refs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Entries with no applied-advance allocation on a scoped invoice.  One
    applied allocation hides the whole entry."""
    applied = applied_refs.where(F.col("is_advance")).select(*keys, "entry").distinct()
    return one_per_entry.join(applied, [*keys, "entry"], "left_anti")
