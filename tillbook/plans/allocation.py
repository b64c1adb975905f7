"""Allocation rules: split each invoice into applied advances, net cash,
other tenders and unpaid credit, then add advances not yet invoiced.

Per invoice, till payments and ordinary entry allocations are pooled into
tender buckets (every cash-type mode in one 'cash' bucket, other modes
apart) and applied advances are summed apart.  Cash is reduced by change
once per invoice, never below zero and never on returns.  The credit line is
what remains of the total after advances, net cash and every other bucket,
counting buckets that are not printed.  Cash, tender and credit lines print
only when above zero before the return sign is applied.

Every function takes ``keys``: scope columns (such as branch and business
day) that ride along with each invoice and advance, so a single job can
produce the report for every branch and day at once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.functions.rules import (
    allocation_is_return,
    allocation_label,
    money,
    nz,
    return_sign,
    sales_channel,
    zero,
)
from tillbook.operators import advances as A
from tillbook.operators.scope import business_day_range, candidate_versions, one_branch, submitted_only
from tillbook.operators.tenders import by_mode, pos_by_mode, scoped_invoice_references, total, with_money
from tillbook.plans import tree as T
from tillbook.session import materialize, spread
from tillbook.sources.tables import Sources

DEFAULT_FROM = "2026-01-01"
DEFAULT_TO = "2026-03-31"
DEFAULT_BRANCH = "Saihat"

LINE_COLUMNS = ["kind", "label", "name", "invoice", "amount"]


def allocation_scope(
    src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, branch=DEFAULT_BRANCH, cfg: Settings = DEFAULT_SETTINGS, invoices: DataFrame | None = None
) -> DataFrame:
    """Submitted invoices of the branch over 04:00 business days, from the current
    ``invoices`` if the caller has them."""
    if invoices is None:
        invoices = src.invoices(candidate_versions([branch] if branch else [], from_date, to_date, extra_days=1))
    inv = one_branch(submitted_only(invoices), branch)
    return business_day_range(inv, from_date, to_date, cfg.allocation_cutoff)


def applied_references(src: Sources, scope: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Allocations of submitted entries to scoped invoices, flagged as
    applied advances or ordinary payments."""
    refs = scoped_invoice_references(src, scope, keys)
    inv = scope.select(*keys, F.col("name").alias("invoice"), "pos_profile")
    refs = refs.join(inv, [*keys, "invoice"], "inner")
    return A.valid_advances(src, refs)


def invoice_tenders(src: Sources, scope: DataFrame, refs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(invoice, kind, mode, amount): kind 'cash' pools cash-type modes
    (mode NULL), 'tender' is per other mode (NULL its own bucket),
    'advance' sums applied advances (mode NULL).  Unsigned."""
    pos = pos_by_mode(src, scope, keys).select(*keys, "invoice", "mode", "amount")
    ordinary = refs.where(~F.col("is_advance")).select(*keys, "invoice", F.col("entry_mode").alias("mode"), F.col("allocated_amount").alias("amount"))
    tenders = pos.unionByName(ordinary)
    cash_modes = src.modes().where(F.col("type") == "Cash").select(F.col("mode").alias("_cash_mode"))
    tenders = tenders.join(cash_modes, tenders["mode"] == cash_modes["_cash_mode"], "left")
    is_cash = F.col("_cash_mode").isNotNull()
    tenders = tenders.select(
        *keys,
        "invoice",
        F.when(is_cash, F.lit("cash")).otherwise(F.lit("tender")).alias("kind"),
        F.when(is_cash, F.lit(None).cast("string")).otherwise(F.col("mode")).alias("mode"),
        "amount",
    )
    adv = refs.where(F.col("is_advance")).select(
        *keys, "invoice", F.lit("advance").alias("kind"), F.lit(None).cast("string").alias("mode"), F.col("allocated_amount").alias("amount")
    )
    return tenders.unionByName(adv).groupBy(*keys, "invoice", "kind", "mode").agg(money(F.sum("amount")).alias("amount"))


def invoice_balances(scope: DataFrame, tenders: DataFrame, keys: Sequence[str] = (), cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per scoped invoice: cash, net cash, other-tender sum, advance sum and
    the credit balance, all unsigned, plus the return sign."""
    sums = tenders.groupBy(*keys, "invoice").agg(
        F.sum(F.when(F.col("kind") == "cash", F.col("amount"))).alias("cash"),
        F.sum(F.when(F.col("kind") == "tender", F.col("amount"))).alias("tender_sum"),
        F.sum(F.when(F.col("kind") == "advance", F.col("amount"))).alias("advance_sum"),
    )
    inv = scope.select(*keys, F.col("name").alias("invoice"), "customer", "is_return", "grand_total", "change_amount")
    return with_balance(inv.join(sums, [*keys, "invoice"], "left"), cfg)


def with_balance(invoices: DataFrame, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Net cash, credit balance, return sign and channel of invoices from their
    ``cash``, ``tender_sum`` and ``advance_sum``."""
    cash = nz("cash")
    net = F.when(
        (F.col("is_return") == 0) & (cash > 0) & F.col("change_amount").isNotNull() & (F.col("change_amount") != 0),
        F.greatest(cash - F.col("change_amount"), zero()),
    ).otherwise(cash)
    b = invoices.select(
        "*",
        money(cash).alias("cash_amount"),
        money(net).alias("net_cash"),
        return_sign("is_return", "grand_total").alias("sign"),
        sales_channel("customer", cfg).alias("channel"),
    )
    return b.withColumn(
        "balance", money(F.col("grand_total") - nz("advance_sum") - F.col("net_cash") - nz("tender_sum"))
    )


def applied_advance_lines(refs: DataFrame, balances: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One line per applied advance, named after the order, signed like the
    invoice; no positivity test."""
    b = balances.select(*keys, "invoice", "channel", "is_return", "sign")
    a = refs.where(F.col("is_advance")).join(b, [*keys, "invoice"], "inner")
    tail = F.concat(F.lit("Sales Advance - "), F.coalesce(F.col("entry_mode"), F.lit("None")))
    return a.select(
        *keys,
        "reference",
        F.col("advance_voucher_no").alias("order"),
        "invoice",
        allocation_label(F.col("channel"), F.col("is_return"), tail).alias("label"),
        money(F.col("allocated_amount") * F.col("sign")).alias("amount"),
        "is_return",
    )


def candidate_lines(tenders: DataFrame, balances: DataFrame, keys: Sequence[str] = (), cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cash, other-tender and credit candidates per invoice, unsigned, with
    ``kept`` = above zero.  Cash is a candidate for every invoice."""
    b = balances
    cash = b.select(*keys, "invoice", F.lit("cash").alias("kind"), F.lit("Cash").alias("tail"), F.col("net_cash").alias("amount"))
    credit = b.select(*keys, "invoice", F.lit("credit").alias("kind"), F.lit(cfg.credit_label).alias("tail"), F.col("balance").alias("amount"))
    other = tenders.where(F.col("kind") == "tender").select(
        *keys, "invoice", F.lit("tender").alias("kind"), F.coalesce(F.col("mode"), F.lit("None")).alias("tail"), "amount"
    )
    c = cash.unionByName(other).unionByName(credit)
    return c.withColumn("kept", F.coalesce(F.col("amount") > 0, F.lit(False)))


def invoice_lines(
    src: Sources, scope: DataFrame, keys: Sequence[str] = (), cfg: Settings = DEFAULT_SETTINGS,
    entries: Callable[[Column], Column] | None = None, sale: Sequence[str] = (),
) -> DataFrame:
    """The lines of scoped invoices: applied advances (with their ``entry``), net
    cash, other tenders and credit, worked out invoice by invoice from the money
    kept with each (see :func:`tillbook.operators.tenders.with_money`)."""
    wh = A.branch_warehouse(src).select(F.col("branch").alias("_branch"), F.col("warehouse").alias("_branch_wh"))
    inv = with_money(src, scope)
    inv = inv.join(wh, inv["pos_profile"] == wh["_branch"], "left")
    refs = F.coalesce("allocations", F.array())
    if entries is not None:
        refs = F.filter(refs, entries)
    applied = lambda r: F.coalesce(r["warehouse"] == F.col("_branch_wh"), F.lit(False))
    tender = lambda r: F.struct(r["mode"].alias("mode"), r["cash"].alias("cash"), r["amount"].alias("amount"))
    inv = inv.withColumn("_refs", refs).select(
        *keys, F.col("name").alias("invoice"), "customer", "is_return", "grand_total", "change_amount",
        *[F.col(c).alias(f"_sale_{c}") for c in sale],
        F.filter("_refs", applied).alias("advances"),
        F.concat(
            F.transform(F.coalesce("payments", F.array()), tender),
            F.transform(F.filter("_refs", lambda r: ~applied(r)), tender),
        ).alias("tenders"),
    )
    others = F.filter("tenders", lambda t: ~t["cash"])
    b = with_balance(inv.withColumns({
        "cash": total(F.filter("tenders", lambda t: t["cash"])), "tender_sum": total(others), "advance_sum": total(F.col("advances")),
    }), cfg)

    def line(kind, tail, amount, name=F.col("invoice"), invoice=F.col("invoice"), entry=F.lit(None).cast("string")):
        return F.struct(
            F.lit(kind).alias("kind"), allocation_label(F.col("channel"), F.col("is_return"), tail).alias("label"),
            name.alias("name"), invoice.alias("invoice"), money(amount * F.col("sign")).alias("amount"), entry.alias("entry"),
        )

    advance = lambda r: line(
        "advance", F.concat(F.lit("Sales Advance - "), F.coalesce(r["mode"], F.lit("None"))), r["amount"], r["order"],
        F.lit(None).cast("string"), r["entry"],
    )
    kept = F.filter(by_mode(others), lambda t: t["amount"] > 0)
    lines = F.concat(
        F.transform("advances", advance),
        F.transform(kept, lambda t: line("tender", F.coalesce(t["mode"], F.lit("None")), t["amount"])),
        F.array_compact(F.array(
            F.when(F.col("net_cash") > 0, line("cash", F.lit("Cash"), F.col("net_cash"))),
            F.when(F.col("balance") > 0, line("credit", F.lit(cfg.credit_label), F.col("balance"))),
        )),
    )
    return b.select(*keys, *[F.col(f"_sale_{c}").alias(c) for c in sale], F.col("is_return").alias("of_return"), F.inline(lines))


def collection_lines(
    src: Sources, scope: DataFrame, advances: DataFrame, keys: Sequence[str] = (), cfg: Settings = DEFAULT_SETTINGS,
    entries: Callable[[Column], Column] | None = None, sale: Sequence[str] = (),
) -> DataFrame:
    """All lines of the allocation report: applied advances, net cash, other
    tenders, credit and open advances, repeats kept.

    ``advances`` are order advances (``order_advances``) carrying ``keys``.
    ``entries``, if given, tells which of an invoice's ``allocations`` count.
    ``of_return`` tells the lines of returns; it is NULL for open advances.  So are the
    invoice columns named in ``sale``, which lines keep to spare a join to invoices.
    All lines are stored (see :func:`tillbook.session.materialize`): the advances
    among the invoices' lines decide which others are open."""
    stored = materialize(invoice_lines(src, scope, keys, cfg, entries, sale), "invoice-lines")
    inv_lines = stored.select(*keys, *LINE_COLUMNS, "of_return", *sale)
    refs = stored.select(*keys, "entry", (F.col("kind") == "advance").alias("is_advance"))
    # One layout serves the two groupings of advances and the join to those applied.
    one = A.one_advance_per_entry(A.distinct_advances(spread(advances, *keys, "entry"), keys), keys)
    open_ = A.open_advances(one, refs, keys)
    open_lines = open_.select(
        *keys,
        F.lit("open_advance").alias("kind"),
        F.concat(sales_channel("customer", cfg), F.lit(" - Sales Advance - "), F.coalesce(F.col("mode"), F.lit("None"))).alias("label"),
        F.col("order").alias("name"),
        F.lit(None).cast("string").alias("invoice"),
        money(F.col("amount")).alias("amount"),
        F.lit(None).cast("int").alias("of_return"),
    )
    return inv_lines.unionByName(materialize(open_lines, "open-advance-lines"), allowMissingColumns=True)


def allocation_groups(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    g = lines.groupBy(*keys, F.col("label").alias("group_label")).agg(money(F.sum("amount")).alias("amount"))
    return g.withColumn("is_return", allocation_is_return(F.col("group_label")))


def allocation_tree(lines: DataFrame, cfg: Settings = DEFAULT_SETTINGS, ordered: bool = True) -> DataFrame:
    """Groups, lines and the five summary rows of stored ``lines``."""
    groups = allocation_groups(lines)
    details = lines.select(
        F.col("label").alias("group_label"), "name", "invoice", "amount", allocation_is_return(F.col("label")).alias("is_return")
    )
    summary = T.summary_rows(T.summary_figures(groups, "allocation", (), cfg), (), cfg)
    return T.assemble_tree(groups, details, summary, "allocation", ordered)


def single_branch_advances(src: Sources, from_date, to_date, branch) -> DataFrame:
    return A.order_advances(src, from_date, to_date, branch=branch).drop("pos_profile", "business_date", "entry_modified")


def report_allocation(src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, branch=DEFAULT_BRANCH, cfg: Settings = DEFAULT_SETTINGS, ordered: bool = True) -> DataFrame:
    """One-branch collections tree over 04:00 business days."""
    scope = materialize(allocation_scope(src, from_date, to_date, branch, cfg), "allocation-scope")
    lines = collection_lines(src, scope, single_branch_advances(src, from_date, to_date, branch), (), cfg)
    return allocation_tree(lines, cfg, ordered)
