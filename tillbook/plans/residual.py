"""Residual rules: collections per channel and mode over 03:00 business days.

Each scoped invoice is paired with each of its till payment rows (an unpaid
invoice once).  A row is valued at the invoice total when the invoice is a
return or the row has no mode; a cash-named row gets what remains of the
paid amount after change and every non-cash row; any other row keeps its own
amount.  So a return's total counts once per payment row and the cash
residual once per cash row, as the chain's collection sheet shows them.

All functions accept ``keys``: extra scope columns (for example branch and
business day) carried through every join and grouping, so the same plan
yields one report or a report per key in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.functions.rules import (
    cash_by_name,
    group_label,
    label_channel,
    label_is_return_suffix,
    label_mode_only,
    money,
    nz,
    sales_channel,
    zero,
)
from tillbook.operators.scope import business_day_range, candidate_versions, many_branches, parse_branches, submitted_only
from tillbook.plans import tree as T
from tillbook.session import materialize
from tillbook.operators.tenders import invoices_with_money, scoped_payments, total, with_payments
from tillbook.sources.tables import Sources

DEFAULT_FROM = "2026-01-01"
DEFAULT_TO = "2026-03-31"


def residual_scope(
    src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, branches=None, cfg: Settings = DEFAULT_SETTINGS, invoices: DataFrame | None = None
) -> DataFrame:
    """Submitted invoices of the branches over 03:00 business days, from the current
    ``invoices`` if the caller has them."""
    if invoices is None:
        invoices = src.invoices(candidate_versions(parse_branches(branches) or None, from_date, to_date, extra_days=1))
    inv = many_branches(submitted_only(invoices), branches)
    return business_day_range(inv, from_date, to_date, cfg.residual_cutoff)


def non_cash_by_invoice(src: Sources, scope: DataFrame) -> DataFrame:
    """Per scoped invoice with payment rows (any parent type): the sum of rows
    whose mode is known and not cash-named (NULL when there are none)."""
    paid = scoped_payments(src, scope.select("name").distinct())
    return paid.groupBy(F.col("invoice").alias("parent")).agg(
        F.sum(F.when(F.col("mode_of_payment").isNotNull() & ~cash_by_name("mode_of_payment"), F.col("amount"))).alias("non_cash")
    )


def non_cash_paid(src: Sources, scope: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per scoped invoice: sum of its payment rows (any parent type) whose
    mode is known and not cash-named; 0 when there are none."""
    per_invoice = non_cash_by_invoice(src, scope)
    s = scope.select(*keys, "name")
    return s.join(per_invoice, s["name"] == per_invoice["parent"], "left").select(
        *keys, F.col("name").alias("invoice"), money(nz("non_cash")).alias("non_cash")
    )


def invoice_payments_left(src: Sources, scope: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each scoped invoice with each of its till payment rows; an invoice
    with none appears once with NULL row, mode and amount.  Copies of a row
    are dropped after the join, so only scoped rows are compared."""
    till = src.payment_rows().where((F.col("parenttype") == "Sales Invoice") & (F.col("parentfield") == "payments"))
    till = till.select("parent", F.col("name").alias("payment_row"), "mode_of_payment", "amount")
    return scope.join(till, scope["name"] == till["parent"], "left").drop("parent").distinct()


def residual_rows(src: Sources, scope: DataFrame, keys: Sequence[str] = (), cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Joined invoice-payment rows with channel, label and residual amount."""
    if "payments" not in scope.columns:
        scope = with_payments(src, scope)
    other = F.filter("payments", lambda p: p["mode"].isNotNull() & ~cash_by_name(p["mode"]))
    rows = scope.withColumn("non_cash", total(other)).withColumn("_till", F.explode_outer(F.filter("payments", lambda p: p["till"])))
    rows = rows.withColumns({"payment_row": F.col("_till.row"), "mode_of_payment": F.col("_till.mode"), "amount": F.col("_till.amount")})
    mode = F.col("mode_of_payment")
    residual = F.col("paid") - F.col("change") - F.col("non_cash")
    amount = (
        F.when(F.col("is_return") == 1, F.col("grand_total"))
        .when(mode.isNull(), F.col("grand_total"))
        .when(cash_by_name(mode), residual)
        .otherwise(F.col("amount"))
    )
    channel = sales_channel("customer", cfg)
    return rows.select(
        *keys,
        F.col("name").alias("invoice"),
        "payment_row",
        "mode_of_payment",
        "customer",
        "is_return",
        "grand_total",
        channel.alias("channel"),
        group_label(channel, mode, F.col("is_return"), cfg).alias("label"),
        money(amount).alias("amount"),
    )


def report_rows(src: Sources, from_date, to_date, branches, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The residual rows of a report over some branches, or all."""
    if parse_branches(branches):
        scope = materialize(residual_scope(src, from_date, to_date, branches, cfg), "residual-scope")
    else:
        scope = residual_scope(src, from_date, to_date, branches, cfg, invoices_with_money(src, allocations=False))
    return residual_rows(src, scope, (), cfg)


def residual_groups(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Amount per group label (the sum may be 0); return flag from the
    label's ' (Return)' suffix."""
    g = rows.groupBy(*keys, F.col("label").alias("group_label")).agg(money(F.sum("amount")).alias("amount"))
    return g.withColumn("is_return", label_is_return_suffix(F.col("group_label")))


def _group_keys(groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    g = F.col("group_label")
    return groups.select(
        *keys,
        "group_label",
        F.col("is_return").alias("g_is_return"),
        label_channel(g).alias("g_channel"),
        label_mode_only(g).alias("mode_only"),
    )


def residual_details(rows: DataFrame, groups: DataFrame, keys: Sequence[str] = (), cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Detail rows under each residual group, from the saved ``residual_rows``.

    * Sales groups of a mode list that channel's till rows in exactly the
      group's mode (the label's last segment), at the value they add to their
      own group.
    * 'Credit Sale' groups list every invoice of the channel at its total,
      unless it has till rows in a mode of that name.
    * Return groups list every return of the channel at its total, once per
      till row in the group's mode (once when it has none).
    Rows of amount 0 or NULL are dropped; NULL customers match no channel.
    ``groups`` is small (channels x modes).  Save it first: Spark then knows its
    size and joins it without shuffling the rows."""
    gk = _group_keys(groups, keys)
    known = rows.where(F.col("customer").isNotNull())
    same = lambda left, right, *pairs: [left[k] == right[k] for k in keys] + [left[a] == right[b] for a, b in pairs]

    sales = known.where((F.col("is_return") == 0) & F.col("mode_of_payment").isNotNull())
    of_mode = gk.where((F.col("g_is_return") == 0) & (F.col("mode_only") != cfg.credit_label))
    sale = sales.join(of_mode, same(sales, of_mode, ("channel", "g_channel"), ("mode_of_payment", "mode_only")), "inner").select(
        *[sales[k] for k in keys], "group_label", "invoice", F.col("g_is_return").alias("is_return"), "amount"
    )

    invoices = known.groupBy(*keys, "invoice", "channel", "is_return", "grand_total").agg(F.collect_list("mode_of_payment").alias("modes"))
    of_all = gk.where((F.col("g_is_return") == 1) | (F.col("mode_only") == cfg.credit_label))
    n = F.size(F.filter("modes", lambda m: m == F.col("mode_only")))
    copies = F.when(F.col("g_is_return") == 1, F.greatest(n, F.lit(1))).otherwise(F.when(n == 0, 1).otherwise(0))
    whole = invoices.join(of_all, same(invoices, of_all, ("channel", "g_channel"), ("is_return", "g_is_return")), "inner").select(
        *[invoices[k] for k in keys], "group_label", "invoice", F.col("g_is_return").alias("is_return"), F.col("grand_total").alias("amount"),
        F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy"),
    ).drop("_copy")

    details = sale.unionByName(whole).where(F.col("amount").isNotNull() & (F.col("amount") != 0))
    return details.select(*keys, "group_label", "invoice", F.col("invoice").alias("name"), money(F.col("amount")).alias("amount"), "is_return")


def report_residual(src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, branches=None, cfg: Settings = DEFAULT_SETTINGS, ordered: bool = True) -> DataFrame:
    """Collections tree for many branches (pooled) over 03:00 business days."""
    rows = materialize(report_rows(src, from_date, to_date, branches, cfg), "residual-rows")
    groups = materialize(residual_groups(rows), "residual-groups")
    details = residual_details(rows, groups, (), cfg)
    summary = T.summary_rows(T.summary_figures(groups, "residual", (), cfg), (), cfg)
    return T.assemble_tree(groups, details, summary, "residual", ordered)
