"""Where the money went: customers' accounts, drawers and bank, and closings.

The reports show what was collected on a branch's invoices.  The jobs here
answer the questions that follow: why a closing differs from the invoices,
what came in on a day, what each customer's account looks like, which invoices
were paid too much, and which open sales the money not yet used could pay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.functions.rules import money, nz, return_sign, zero
from tillbook.operators import advances as A
from tillbook.operators.scope import as_date, candidate_versions, date_grid, explode_business_days, submitted_only
from tillbook.operators.tenders import INVOICE_COLUMNS, invoices_with_money
from tillbook.plans import allocation as AL
from tillbook.plans import daily as D
from tillbook.plans import receivables as RV
from tillbook.session import materialize
from tillbook.sources.tables import Sources, current_versions

CASH = "Cash"
# About how many documents of one customer are matched in one task.
STRETCH_ROWS = 10_000


def with_tender(src: Sources, df: DataFrame) -> DataFrame:
    """``tender``: 'Cash' for modes of that type, else the mode as stored."""
    cash = src.modes().where(F.col("type") == "Cash").select(F.col("mode").alias("_cash_mode"))
    tender = F.when(F.col("_cash_mode").isNotNull(), F.lit(CASH)).otherwise(F.col("mode_of_payment"))
    return df.join(cash, df["mode_of_payment"] == cash["_cash_mode"], "left").withColumn("tender", tender).drop("_cash_mode")


def till_money(src: Sources, invoices: DataFrame) -> DataFrame:
    """``till`` per invoice and tender: what the till took, less the change given
    on a sale's cash, and negative for money handed back on returns."""
    names = invoices.select(F.col("name").alias("invoice"))
    p = src.payment_rows().where((F.col("parenttype") == "Sales Invoice") & (F.col("parentfield") == "payments"))
    rows = names.join(p, names["invoice"] == p["parent"]).distinct()
    sums = with_tender(src, rows).groupBy("invoice", "tender").agg(F.sum("amount").alias("paid_in"))
    kept = F.greatest(F.col("paid_in") - F.col("change"), zero())
    taken = F.when((F.col("is_return") == 0) & (F.col("tender") == CASH) & (F.col("paid_in") > 0), kept).otherwise(F.col("paid_in"))
    terms = invoices.select(F.col("name").alias("invoice"), "is_return", "grand_total", "change")
    return sums.join(terms, "invoice").select("invoice", "tender", money(taken * return_sign()).alias("till"))


def invoices_with_till(src: Sources) -> DataFrame:
    """All submitted invoices with their signed ``total`` and ``till`` money."""
    kept = ("name", "customer", "pos_profile", "posting_date", "is_return", "grand_total", "change")
    invoices = materialize(submitted_only(src.invoices()).select(*kept), "submitted-invoices")
    till = till_money(src, invoices).groupBy(F.col("invoice").alias("name")).agg(F.sum("till").alias("till"))
    return invoices.join(till, "name", "left").withColumn("till", money(nz("till"))).withColumn(
        "total", money(F.col("grand_total") * return_sign())
    )


def named_invoices(src: Sources, names: DataFrame) -> DataFrame:
    """Current versions, in any state, of the invoices in ``names``."""
    found = src.sales_invoice.join(names.select("name").distinct(), "name", "left_semi")
    return found if src.curated else current_versions(found)


def entry_branches(src: Sources, entries: DataFrame) -> DataFrame:
    """The branch that all references of an entry lead to: that of the invoice,
    or those that sell from the order's warehouse.  Entries that lead to none
    or to several are absent."""
    refs = materialize(src.references().join(entries.select("entry"), "entry", "left_semi"), "entry-references")
    paid = refs.where(F.col("reference_doctype") == "Sales Invoice").select("entry", F.col("reference_name").alias("name"))
    ordered = refs.where(F.col("reference_doctype") == "Sales Order").select("entry", F.col("reference_name").alias("name"))
    by_invoice = paid.join(named_invoices(src, paid), "name").select("entry", "pos_profile")
    orders = src.sales_order.select("name", F.col("set_warehouse").alias("warehouse"))
    by_order = ordered.join(orders, "name").join(A.branch_warehouse(src), "warehouse").select("entry", F.col("branch").alias("pos_profile"))
    ends = by_invoice.unionByName(by_order).groupBy("entry").agg(F.min("pos_profile").alias("pos_profile"), F.max("pos_profile").alias("last"))
    return ends.where(F.col("pos_profile") == F.col("last")).drop("last")


def money_received_by_day(src: Sources, from_date=D.DEFAULT_FROM, to_date=D.DEFAULT_TO, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Money received less money paid out per branch, day and tender.

    Till money counts on the invoice's business day, which ends just before the
    next begins.  Payment entries count on the day they were paid, once,
    whatever they pay for."""
    f, t = F.lit(as_date(from_date)), F.lit(as_date(to_date))
    day = (F.col("posting_ts") - F.expr(f"INTERVAL '{cfg.allocation_cutoff}' HOUR TO SECOND")).cast("date")
    invoices = submitted_only(src.invoices(candidate_versions(None, from_date, to_date, extra_days=1))).withColumn("day", day)
    kept = ("name", "pos_profile", "day", "is_return", "grand_total", "change")
    invoices = materialize(invoices.where(F.col("day").between(f, t)).select(*kept), "invoices-by-day")
    till = till_money(src, invoices).join(invoices.select(F.col("name").alias("invoice"), "pos_profile", "day"), "invoice")

    paid = F.when(F.col("payment_type") == "Pay", -F.col("paid_amount")).otherwise(F.col("paid_amount"))
    entries = src.payment_entry.where(
        (F.col("docstatus") == 1) & F.col("payment_type").isin("Receive", "Pay") & F.col("posting_date").between(f, t)
    ).select(F.col("name").alias("entry"), F.col("posting_date").alias("day"), "mode_of_payment", paid.alias("entries"))
    entries = with_tender(src, entries).join(entry_branches(src, entries), "entry", "left")

    keys = ("pos_profile", "day", "tender")
    both = till.select(*keys, "till", zero().alias("entries")).unionByName(entries.select(*keys, zero().alias("till"), "entries"))
    sums = both.groupBy(*keys).agg(money(F.sum("till")).alias("till"), money(F.sum("entries")).alias("entries"))
    return sums.withColumn("received", money(F.col("till") + F.col("entries")))


def running_total(df: DataFrame, owner: str, day: str, order: Sequence[Column], amount: Column) -> DataFrame:
    """``df`` with ``running``: the sum of ``amount`` over the owner's rows up to
    and including this one, by ``day`` and then ``order``.

    Whole days are summed first and give each day its opening balance, so the
    rows of an owner with a large share of the table are spread over its days."""
    before = Window.partitionBy(owner).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = df.groupBy(owner, day).agg(F.sum(amount).alias("_sum")).withColumn("_opening", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
    days = days.select(F.col(owner).alias("_owner"), F.col(day).alias("_day"), "_opening")
    within = Window.partitionBy(owner, day).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = df.join(days, df[owner].eqNullSafe(days["_owner"]) & (df[day] == days["_day"]))
    return rows.withColumn("running", F.col("_opening") + F.sum(amount).over(within)).drop("_owner", "_day", "_opening")


def customer_statement(src: Sources) -> DataFrame:
    """Every customer's sales, returns, payments and refunds with the balance
    after each.  Documents without a customer form one account."""
    sales = invoices_with_till(src).select(
        "customer", F.col("posting_date").alias("date"), F.lit("Sales Invoice").alias("doctype"), F.col("name").alias("document"),
        F.col("total").alias("charged"), F.col("till").alias("paid"),
    )
    paid = F.when(F.col("payment_type") == "Pay", -F.col("paid_amount")).otherwise(F.col("paid_amount"))
    entries = src.payment_entry.where(
        (F.col("docstatus") == 1) & (F.col("party_type") == "Customer") & F.col("payment_type").isin("Receive", "Pay")
    ).select(
        F.col("party").alias("customer"), F.col("posting_date").alias("date"), F.lit("Payment Entry").alias("doctype"),
        F.col("name").alias("document"), zero().alias("charged"), money(paid).alias("paid"),
    )
    rows = materialize(sales.unionByName(entries), "statement-rows")
    # On one day, invoices come before entries.
    order = [F.col("doctype").desc(), F.col("document")]
    rows = running_total(rows, "customer", "date", order, F.col("charged") - F.col("paid"))
    return rows.select("customer", "date", "doctype", "document", "charged", "paid", money(F.col("running")).alias("balance"))


def overpaid_invoices(src: Sources) -> DataFrame:
    """Sales paid and returns refunded beyond their total, at the till and by
    payment entries together."""
    allocated = src.invoice_entry_references().groupBy(F.col("reference_name").alias("name")).agg(F.sum("allocated_amount").alias("entries"))
    rows = invoices_with_till(src).join(allocated, "name", "left").withColumn("entries", money(nz("entries")))
    rows = rows.withColumn("excess", money(F.col("till") + F.col("entries") - F.col("total")))
    beyond = ((F.col("is_return") == 0) & (F.col("excess") > 0)) | ((F.col("is_return") == 1) & (F.col("excess") < 0))
    return rows.where(beyond).select(
        F.col("name").alias("invoice"), "pos_profile", "customer", "posting_date", "total", "till", "entries", "excess"
    )


def free_money(src: Sources) -> DataFrame:
    """What is left of each payment received from a customer.  Money allocated
    to an invoice that is missing or not submitted any more is free again."""
    entries = src.payment_entry.where(
        (F.col("docstatus") == 1) & (F.col("party_type") == "Customer") & (F.col("payment_type") == "Receive")
    ).select(F.col("name").alias("document"), F.col("party").alias("customer"), F.col("posting_date").alias("date"), "paid_amount")
    refs = src.references().select(F.col("entry").alias("document"), "reference_doctype", F.col("reference_name").alias("name"), "allocated_amount")
    on_invoice = F.col("reference_doctype") == "Sales Invoice"
    standing = submitted_only(named_invoices(src, refs.where(on_invoice))).select("name")
    used = refs.where(on_invoice).join(standing, "name", "left_semi").unionByName(refs.where(~on_invoice))
    used = used.groupBy("document").agg(F.sum("allocated_amount").alias("used"))
    free = money(F.col("paid_amount") - nz("used"))
    return entries.join(used, "document", "left").select("customer", "date", "document", free.alias("amount"))


def used_up_in_order(credits: DataFrame, debts: DataFrame) -> DataFrame:
    """How much of each credit pays each debt when both are used up oldest first.

    Both have ``customer``, ``date``, ``document`` and ``amount`` (above 0).  Laid
    end to end, a customer's credits and debts cut the same line of money; each
    piece between two cuts belongs to one credit and one debt.  Long lines are
    worked through in stretches, so no task holds all of a customer's documents."""
    sides = []
    for rows, side in ((credits, "entry"), (debts, "invoice")):
        rows = materialize(rows.withColumn("cents", (F.col("amount") * 100).cast("long")), f"open-{side}")
        ends = running_total(rows, "customer", "date", [F.col("document")], F.col("cents"))
        other = "invoice" if side == "entry" else "entry"
        sides.append(ends.select(
            "customer", (F.col("running") - F.col("cents")).alias("start"), F.col("running").alias("end"),
            F.col("document").alias(side), F.lit(None).cast("string").alias(other),
        ))
    line = materialize(sides[0].unionByName(sides[1]), "open-money")
    span = F.ceil(F.max("end") / F.ceil(F.count(F.lit(1)) / F.lit(STRETCH_ROWS)))
    line = line.join(line.groupBy("customer").agg(span.alias("span")), "customer")
    stretches = F.expr("sequence(start div span, (end - 1) div span)")
    cuts = (
        line.withColumn("stretch", F.explode(stretches))
        .withColumn("cut", F.least("end", (F.col("stretch") + 1) * F.col("span")))
        .groupBy("customer", "stretch", "span", "cut").agg(F.max("entry").alias("entry"), F.max("invoice").alias("invoice"))
    )
    # From the last cut down, the latest document seen is the one that ends next.
    down = Window.partitionBy("customer", "stretch").orderBy(F.col("cut").desc())
    pieces = cuts.select(
        "customer",
        F.last("entry", ignorenulls=True).over(down).alias("entry"),
        F.last("invoice", ignorenulls=True).over(down).alias("invoice"),
        (F.col("cut") - F.coalesce(F.lead("cut").over(down), F.col("stretch") * F.col("span"))).alias("cents"),
    )
    pieces = pieces.where(F.col("entry").isNotNull() & F.col("invoice").isNotNull())
    return pieces.groupBy("customer", "entry", "invoice").agg(money(F.sum("cents").cast("decimal(20,0)") / 100).alias("amount"))


def match_payments_to_invoices(src: Sources, from_date=D.DEFAULT_FROM, to_date=D.DEFAULT_TO, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Proposals which unpaid sales each customer's free money should pay, oldest
    first.  Names that stand for many people are left out."""
    unpaid = RV.pooled_lines(src, from_date, to_date, None, cfg).where("kind = 'credit' and of_return = 0")
    debts = unpaid.select("customer", F.col("posting_date").alias("date"), F.col("invoice").alias("document"), "amount")
    known = F.col("customer").isNotNull() & ~F.col("customer").isin(cfg.walkin_customer, cfg.home_customer) & (F.col("amount") > 0)
    return used_up_in_order(free_money(src).where(known), debts.where(known))


def closing_reconciliation(src: Sources, from_date=D.DEFAULT_FROM, to_date=D.DEFAULT_TO, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Why each closing total differs from the totals of the day's invoices.

    ``invoiced`` plus the gaps, open advances and ``no_closing`` is the closing
    total.  A gap is what the report shows for invoices beyond their totals;
    ``no_closing`` takes out sales under branches that are disabled, unknown or
    missing, which no closing shows."""
    enabled = src.profiles().where(F.col("disabled") == 0).select(F.col("branch").alias("pos_profile"))
    invoices = submitted_only(invoices_with_money(src))
    closed = enabled.select(F.col("pos_profile").alias("_enabled"))
    invoices = invoices.join(closed, invoices["pos_profile"] == closed["_enabled"], "left").withColumn("closed", F.col("_enabled").isNotNull())
    invoices = invoices.select(*INVOICE_COLUMNS, "closed", "payments", "allocations")
    scope = materialize(explode_business_days(invoices, from_date, to_date, cfg.allocation_cutoff), "all-invoices-by-day")
    advances = A.order_advances(src, from_date, to_date, all_branches=True).join(enabled, "pos_profile", "left_semi")
    lines = AL.collection_lines(src, scope.where("closed"), advances, D.KEYS, cfg)

    value = money(F.col("grand_total") * return_sign())
    parts = [
        date_grid(enabled, from_date, to_date).select(*D.KEYS, F.lit("invoiced").alias("part"), zero().alias("amount")),
        scope.select(*D.KEYS, F.lit("invoiced").alias("part"), value.alias("amount")),
        scope.select(
            *D.KEYS, F.when(~F.col("closed"), "no_closing").when(F.col("is_return") == 1, "returns_gap").otherwise("sales_gap").alias("part"),
            (-value).alias("amount"),
        ),
        lines.select(
            *D.KEYS, F.when(F.col("of_return").isNull(), "open_advances").when(F.col("of_return") == 1, "returns_gap").otherwise("sales_gap").alias("part"),
            "amount",
        ),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    names = ("invoiced", "sales_gap", "returns_gap", "open_advances", "no_closing")
    sums = [money(nz(F.sum(F.when(F.col("part") == n, F.col("amount"))))).alias(n) for n in names]
    return rows.groupBy(*D.KEYS).agg(*sums, money(F.sum("amount")).alias("closing_total"))
