"""What customers still owe, and what branches still hold of their deposits.

Credit sales come from the allocation lines of many branches, pooled; each
branch's advances are found through its own warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.functions.rules import money
from tillbook.operators import advances as A
from tillbook.operators.scope import as_date, business_day_range, candidate_versions, many_branches, parse_branches, submitted_only
from tillbook.operators.tenders import invoices_with_money
from tillbook.plans import allocation as AL
from tillbook.session import materialize
from tillbook.sources.tables import Sources, current_versions

# Stands for the missing branch of an invoice, so that joins on the branch keep it.
NO_BRANCH = "\n"


def pooled_scope(src: Sources, from_date, to_date, branches=None, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Submitted invoices of the listed branches (none listed: all) over 04:00
    business days.  Invoices without a branch count as one more branch.  Those of all
    branches come with the money paid on them and are read once; others are stored."""
    listed = parse_branches(branches)
    wanted = candidate_versions(listed or None, from_date, to_date, extra_days=1)
    inv = src.invoices(wanted) if listed else invoices_with_money(src, where=wanted)
    inv = many_branches(submitted_only(inv), branches)
    inv = inv.withColumn("pos_profile", F.coalesce("pos_profile", F.lit(NO_BRANCH)))
    inv = business_day_range(inv, from_date, to_date, cfg.allocation_cutoff)
    paid = [] if listed else ["payments", "allocations"]
    inv = inv.select("name", "customer", "pos_profile", "posting_date", "is_return", "grand_total", "change_amount", *paid)
    return materialize(inv, "pooled-scope") if listed else inv


def pooled_lines(src: Sources, from_date, to_date, branches=None, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Allocation lines as each branch's own report has them, with the branch
    in ``pos_profile`` and the invoice's ``customer`` and ``posting_date``."""
    scope = pooled_scope(src, from_date, to_date, branches, cfg)
    advances = many_branches(A.order_advances(src, from_date, to_date, all_branches=True), branches)
    return AL.collection_lines(src, scope, advances, ("pos_profile",), cfg, sale=("customer", "posting_date"))


def report_allocation_many_branches(
    src: Sources, from_date, to_date, branches=None, cfg: Settings = DEFAULT_SETTINGS, ordered: bool = True
) -> DataFrame:
    """One collections tree over the lines of many branches."""
    lines = pooled_lines(src, from_date, to_date, branches, cfg)
    return AL.allocation_tree(lines, cfg, ordered)


def unpaid_by_customer_month(src: Sources, from_date, to_date, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Open credit per customer and calendar month of sale, over all branches.

    Customers are compared as stored; invoices without one form their own rows."""
    credit = pooled_lines(src, from_date, to_date, None, cfg).where(F.col("kind") == "credit")
    return credit.groupBy("customer", F.trunc("posting_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), money(F.sum("amount")).alias("unpaid")
    )


def open_advances_aging(src: Sources, as_of) -> DataFrame:
    """Deposits on sales orders that no invoice has used by ``as_of``, per
    branch and order, with the days since the oldest was received.

    An order belongs to every branch that sells from its warehouse."""
    day = F.lit(as_date(as_of))
    refs = src.entry_references()
    deposits = refs.where(
        (F.col("reference_doctype") == "Sales Order") & (F.col("entry_type") == "Receive")
        & (F.col("entry_date") <= day) & (F.col("allocated_amount") > 0)
    ).select("entry", "entry_date", F.col("reference_name").alias("order"), "allocated_amount").distinct()

    uses = refs.where((F.col("reference_doctype") == "Sales Invoice") & (F.col("advance_voucher_type") == "Sales Order")).select(
        "entry", F.col("advance_voucher_no").alias("order"), F.col("reference_name").alias("name")
    )
    # Only invoices that name an advance are looked up, in all their versions.
    invoices = src.sales_invoice.join(uses.select("name").distinct(), "name", "left_semi")
    invoices = submitted_only(invoices if src.curated else current_versions(invoices)).where(F.col("posting_date") <= day)
    used = uses.join(invoices.select("name"), "name", "left_semi").select("entry", "order")

    orders = src.sales_order.select(F.col("name").alias("order"), "customer", F.col("set_warehouse").alias("warehouse")).distinct()
    branches = A.branch_warehouse(src).distinct()
    return (
        deposits.join(used, ["entry", "order"], "left_anti")
        .join(orders, "order").join(branches, "warehouse")
        .groupBy(F.col("branch").alias("pos_profile"), "order", "customer")
        .agg(money(F.sum("allocated_amount")).alias("open_amount"), F.min("entry_date").alias("oldest_date"))
        .withColumn("days_outstanding", F.datediff(day, "oldest_date"))
    )
