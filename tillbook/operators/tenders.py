"""Per-invoice tender aggregates shared by several reports.

All of them aggregate rows that are already clustered by invoice (till rows
by ``parent``), so the partial aggregate runs before any shuffle and the
result joins back to invoices on the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.rules import money, nz
from tillbook.session import spread
from tillbook.sources.tables import Sources, with_posting

# What the rules that go by tender need to know of an invoice.
INVOICE_COLUMNS = [
    "name", "customer", "pos_profile", "posting_date", "posting_ts", "is_return", "grand_total", "paid", "change", "change_amount",
]


def scoped_payments(src: Sources, scope: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Payment rows (any parent type, each once) of scoped invoices.

    The scope is joined before copies are dropped: a narrow scope is small
    enough to broadcast, and then only its own payment rows are shuffled."""
    s = scope.select(*keys, F.col("name").alias("invoice"))
    p = src.payment_rows()
    rows = s.join(p, s["invoice"] == p["parent"], "inner").distinct()
    return rows.select(*keys, "invoice", F.col("name").alias("row_name"), "mode_of_payment", "amount")


def pos_by_mode(src: Sources, scope: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Till amount per scoped invoice and mode (NULL mode its own row)."""
    return (
        scoped_payments(src, scope, keys)
        .groupBy(*keys, "invoice", F.col("mode_of_payment").alias("mode"))
        .agg(money(F.sum("amount")).alias("amount"))
    )


def scoped_invoice_references(src: Sources, scope: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Submitted-entry allocations to scoped invoices, whenever the entry
    was paid and whatever its type.

    Allocations meet the scope first and their entries after it, so those of
    other invoices are dropped at the first join."""
    r = src.references().where(F.col("reference_doctype") == "Sales Invoice")
    s = scope.select(*keys, F.col("name").alias("invoice"))
    return src.with_entries(s.join(r, s["invoice"] == r["reference_name"], "inner").drop("reference_name"))


def entries_by_mode(src: Sources, scope: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Allocated entry amount per scoped invoice and entry mode."""
    return (
        scoped_invoice_references(src, scope, keys)
        .groupBy(*keys, "invoice", F.col("entry_mode").alias("mode"))
        .agg(money(F.sum("allocated_amount")).alias("amount"))
    )


# -- what was paid, kept with the invoice -------------------------------------
# An invoice has a handful of payment rows and allocations.  Held in arrays beside
# it, they are shuffled once, and the rules that read them need no further join.

def _of(rows: DataFrame, key: str, invoices: DataFrame, whole: bool) -> DataFrame:
    if whole:
        return rows
    names = spread(invoices.select(F.col("name").alias("_scoped")), "_scoped")
    return rows.join(names, rows[key] == names["_scoped"], "left_semi")


def _payments(src: Sources, rows: DataFrame) -> DataFrame:
    """Payment rows as ``parent`` and a struct ``payment``."""
    modes = src.modes()
    till = (F.col("parenttype") == "Sales Invoice") & (F.col("parentfield") == "payments")
    row = F.struct(
        F.col("name").alias("row"), F.coalesce(till, F.lit(False)).alias("till"), F.col("mode_of_payment").alias("mode"),
        F.coalesce(F.col("type") == "Cash", F.lit(False)).alias("cash"), "amount",
    )
    return rows.join(modes, rows["mode_of_payment"] == modes["mode"], "left").select("parent", row.alias("payment"))


def with_payments(src: Sources, invoices: DataFrame, whole: bool = False) -> DataFrame:
    """``invoices`` with ``payments``: their payment rows of any parent type, each once.

    ``whole`` says that most invoices are among them; else only their own
    payment rows are shuffled, which reads ``invoices`` twice."""
    p = _payments(src, spread(_of(src.payment_rows(), "parent", invoices, whole), "parent").distinct())
    p = p.groupBy(F.col("parent").alias("_paid_on")).agg(F.collect_list("payment").alias("payments"))
    return invoices.join(p, invoices["name"] == p["_paid_on"], "left").drop("_paid_on")


def _invoice_references(src: Sources) -> DataFrame:
    return src.references().where(F.col("reference_doctype") == "Sales Invoice")


def _allocations(src: Sources, r: DataFrame) -> DataFrame:
    """Allocations of submitted entries as ``reference_name`` and a struct ``allocation``."""
    orders = src.sales_order.select(F.col("name").alias("advance_voucher_no"), F.col("set_warehouse").alias("warehouse"))
    # Few allocations name an order; the others need not be shuffled to meet it.
    named = F.coalesce((F.col("advance_voucher_type") == "Sales Order") & F.col("advance_voucher_no").isNotNull(), F.lit(False))
    kept = ["entry", "reference_name", "allocated_amount", "advance_voucher_no"]
    advances = spread(r.where(named), "advance_voucher_no").join(orders, "advance_voucher_no", "left").select(*kept, "warehouse")
    r = r.where(~named).select(*kept, F.lit(None).cast("string").alias("warehouse")).unionByName(advances)
    modes = src.modes()
    r = src.with_entries(r)
    r = r.join(modes, r["entry_mode"] == modes["mode"], "left")
    row = F.struct(
        "entry", "entry_modified", F.col("entry_mode").alias("mode"),
        F.coalesce(F.col("type") == "Cash", F.lit(False)).alias("cash"), F.col("allocated_amount").alias("amount"),
        F.col("advance_voucher_no").alias("order"), "warehouse",
    )
    return r.select("reference_name", row.alias("allocation"))


def with_allocations(src: Sources, invoices: DataFrame, whole: bool = False) -> DataFrame:
    """``invoices`` with ``allocations``: the allocations of submitted entries to them,
    whenever paid.  ``warehouse`` is that of the sales order named as the
    advance's voucher.  For ``whole``, see :func:`with_payments`."""
    r = _allocations(src, _of(_invoice_references(src), "reference_name", invoices, whole))
    r = spread(r, "reference_name").groupBy(F.col("reference_name").alias("_allocated_to")).agg(F.collect_list("allocation").alias("allocations"))
    return invoices.join(r, invoices["name"] == r["_allocated_to"], "left").drop("_allocated_to")


def with_money(src: Sources, invoices: DataFrame, whole: bool = False) -> DataFrame:
    """``invoices`` with ``payments`` and ``allocations``, unless they have them already."""
    if "payments" not in invoices.columns:
        invoices = with_payments(src, invoices, whole)
    return invoices if "allocations" in invoices.columns else with_allocations(src, invoices, whole)


def invoices_with_money(src: Sources, allocations: bool = True, where: Column | None = None) -> DataFrame:
    """All current invoices, in any state, with ``payments`` and, if wanted, ``allocations``.

    ``where`` is a condition on the current version, such as ``candidate_versions``;
    of a version that fails it, only the name and ``modified`` are shuffled.

    Invoice versions, payment rows and allocations are stacked and sorted by invoice
    together.  So each table is shuffled once, and a task holds one sorted table
    instead of one for every join and grouping.  For reports over most invoices; a few
    are cheaper to select first (:func:`with_money`)."""
    tables = [src.sales_invoice, src.invoice_payment]
    versions = with_posting(src.sales_invoice, "modified")
    kept = [c for c in INVOICE_COLUMNS[1:] if c != "change"]  # worked out again below, to shuffle less
    rows = versions.select("name", "modified", F.when(F.lit(True) if where is None else where, F.struct("docstatus", *kept)).alias("invoice"))
    paid = _payments(src, src.payment_rows()).withColumnRenamed("parent", "name")
    rows = rows.unionByName(paid, allowMissingColumns=True)
    if allocations:
        tables.append(src.payment_reference)
        given = _allocations(src, _invoice_references(src)).withColumnRenamed("reference_name", "name")
        rows = rows.unionByName(given, allowMissingColumns=True)
    rows = spread(rows, "name", rows=sum(t.count() for t in tables))
    newest = Window.partitionBy("name").orderBy(F.col("modified").desc_nulls_last(), F.col("invoice").isNull())
    every = newest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Copies of a payment row are equal, so the set holds each once.
    money_ = {"payments": F.collect_set("payment").over(every)}
    if allocations:
        money_["allocations"] = F.collect_list("allocation").over(every)
    rows = rows.withColumns({"_version_rank": F.row_number().over(newest), **money_})
    rows = rows.where((F.col("_version_rank") == 1) & F.col("invoice").isNotNull())
    return rows.select("name", "invoice.*", nz("invoice.change_amount").alias("change"), *money_)


def total(rows: Column) -> Column:
    """The sum of ``amount`` over an array; 0 when it is empty or NULL."""
    start = F.lit(0).cast("decimal(28,2)")
    add = lambda sum_, row: (sum_ + F.coalesce(row["amount"], F.lit(0))).cast("decimal(28,2)")
    return money(F.coalesce(F.aggregate(rows, start, add), start))


def by_mode(rows: Column) -> Column:
    """``mode`` and ``amount`` for each mode in an array, NULL being one more."""
    modes = F.array_distinct(F.transform(rows, lambda r: r["mode"]))
    return F.transform(modes, lambda m: F.struct(
        m.alias("mode"), total(F.filter(rows, lambda r: r["mode"].eqNullSafe(m))).alias("amount")
    ))
