"""Jobs over a folder of extracts: one function per report or report step.

Each job takes a Spark session and the folder holding the eight Parquet
extracts, runs one report (or one named step of a report) at its default
parameters and returns a lazy DataFrame.  Steps are exposed so every rule
can be inspected and tested on real data on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_SETTINGS as CFG
from tillbook.functions import rules as R
from tillbook.operators import advances as A
from tillbook.operators import scope as S
from tillbook.operators.ordering import positions
from tillbook.operators.tenders import entries_by_mode as _entries_by_mode
from tillbook.operators.tenders import pos_by_mode as _pos_by_mode
from tillbook.operators.tenders import invoices_with_money, scoped_invoice_references, scoped_payments
from tillbook.plans import accounts as AC
from tillbook.plans import allocation as AL
from tillbook.plans import ledgers as L
from tillbook.plans import pos_only as PO
from tillbook.plans import precedence as PR
from tillbook.plans import receipts as RC
from tillbook.plans import receivables as RV
from tillbook.plans import residual as RS
from tillbook.plans import tree as T
from tillbook.session import materialize
from tillbook.sources.tables import Sources, read_sources

RANGE_FROM, RANGE_TO = "2026-01-01", "2026-03-31"
WINDOW_FROM, WINDOW_TO = "2026-02-01", "2026-02-14"
BRANCH = "Saihat"
BRANCH_LIST = " Saihat, Doha ,,"


def _src(spark: SparkSession, sf_dir: str) -> Sources:
    return read_sources(spark, sf_dir)


# -- shared intermediate results at default parameters ------------------------
# Results a step reuses are computed once and read back (``materialize``),
# so a step never re-reads and re-shuffles the invoice table per use.

def _allocation_parts(src: Sources):
    scope = materialize(AL.allocation_scope(src, RANGE_FROM, RANGE_TO, BRANCH), "allocation-scope")
    refs = materialize(AL.applied_references(src, scope), "allocation-references")
    tenders = materialize(AL.invoice_tenders(src, scope, refs), "allocation-tenders")
    balances = AL.invoice_balances(scope, tenders)
    return scope, refs, tenders, balances


def _allocation_lines(src: Sources) -> DataFrame:
    scope = materialize(AL.allocation_scope(src, RANGE_FROM, RANGE_TO, BRANCH), "allocation-scope")
    return AL.collection_lines(src, scope, AL.single_branch_advances(src, RANGE_FROM, RANGE_TO, BRANCH))


def _precedence_parts(src: Sources):
    scope = materialize(PR.precedence_scope(src, RANGE_FROM, RANGE_TO, BRANCH), "precedence-scope")
    rows = materialize(PR.precedence_rows(src, scope), "precedence-rows")
    return scope, rows, PR.precedence_groups(rows)


def _residual_parts(src: Sources):
    rows = materialize(RS.report_rows(src, RANGE_FROM, RANGE_TO, None), "residual-rows")
    return rows, materialize(RS.residual_groups(rows), "residual-groups")


def _pos_only_parts(src: Sources):
    scope = PO.pos_only_scope(src, RANGE_FROM, RANGE_TO, BRANCH)
    rows = materialize(PO.pos_only_rows(src, scope), "pos-only-rows")
    return scope, rows, materialize(PO.pos_only_groups(rows), "pos-only-groups")


def _allocation_groups(src: Sources) -> DataFrame:
    return AL.allocation_groups(_allocation_lines(src))


def _group_tables(src: Sources) -> dict[str, DataFrame]:
    """The groups of each tree report.  All three read the same stored invoices.

    Only the two reports of one branch go by allocations, and groups go by amounts and
    modes, so other branches' allocations and the names of payment rows are not stored."""
    wanted = S.candidate_versions(None, RANGE_FROM, RANGE_TO, extra_days=1)
    invoices = invoices_with_money(src, where=wanted).withColumns({
        "payments": F.transform("payments", lambda p: p.withField("row", F.lit(None).cast("string"))),
        "allocations": F.when(F.col("pos_profile") == BRANCH, F.col("allocations")),
    })
    invoices = materialize(invoices, "invoices-with-money")
    advances = AL.single_branch_advances(src, RANGE_FROM, RANGE_TO, BRANCH)
    lines = AL.collection_lines(src, AL.allocation_scope(src, RANGE_FROM, RANGE_TO, BRANCH, CFG, invoices), advances)
    dual = PR.precedence_rows(src, PR.precedence_scope(src, RANGE_FROM, RANGE_TO, BRANCH, CFG, invoices))
    rows = RS.residual_rows(src, RS.residual_scope(src, RANGE_FROM, RANGE_TO, None, CFG, invoices))
    groups = {"allocation": AL.allocation_groups(lines), "precedence": PR.precedence_groups(dual), "residual": RS.residual_groups(rows)}
    return {name: materialize(g, f"{name}-groups") for name, g in groups.items()}


# -- reports -------------------------------------------------------------------

def report_allocation(spark, sf_dir):
    """One-branch collections tree over 04:00 business days (allocation rules)."""
    return AL.report_allocation(_src(spark, sf_dir), RANGE_FROM, RANGE_TO, BRANCH)


def report_precedence(spark, sf_dir):
    """One-branch collections tree, entries before till payments before credit."""
    return PR.report_precedence(_src(spark, sf_dir), RANGE_FROM, RANGE_TO, BRANCH)


def report_residual(spark, sf_dir):
    """All-branch collections tree over 03:00 business days (residual cash)."""
    return RS.report_residual(_src(spark, sf_dir), RANGE_FROM, RANGE_TO, None)


def report_pos_only(spark, sf_dir):
    """One-branch tree of till invoices by the older channel rule, calendar days."""
    return PO.report_pos_only(_src(spark, sf_dir), RANGE_FROM, RANGE_TO, BRANCH)


def report_ledger_basic(spark, sf_dir):
    """Per-invoice ledger over calendar days for all branches."""
    return L.report_ledger_basic(_src(spark, sf_dir), RANGE_FROM, RANGE_TO, None)


def report_ledger_branch(spark, sf_dir):
    """Per-invoice ledger with branch modes, entries and credit, 03:00 days."""
    return L.report_ledger_branch(_src(spark, sf_dir), RANGE_FROM, RANGE_TO, None)


def report_tree(spark, sf_dir):
    """The residual report with each row's 1-based position in tree order."""
    tree = RS.report_residual(_src(spark, sf_dir), RANGE_FROM, RANGE_TO, None, ordered=False)
    out = positions(tree, T.tree_order("residual"), (), "line_no")
    return out.select("line_no", *T.TREE_COLUMNS)


def report_grand_total(spark, sf_dir):
    """Grand total of each tree report: the sum of its group rows."""
    parts = []
    for name, g in _group_tables(_src(spark, sf_dir)).items():
        parts.append(g.agg(R.money(F.coalesce(F.sum("amount"), R.zero())).alias("total")).select(F.lit(name).alias("report"), "total"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# -- scans and sources ---------------------------------------------------------

def scan_invoices(spark, sf_dir):
    """Current invoice rows, typed, with the combined posting timestamp."""
    inv = _src(spark, sf_dir).invoices()
    return inv.select("name", "customer", "pos_profile", "posting_date", "posting_ts", "docstatus", "is_pos",
                      "is_return", "grand_total", "paid", "change")


def branch_warehouse(spark, sf_dir):
    """Each branch and the warehouse whose orders it owns."""
    return A.branch_warehouse(_src(spark, sf_dir))


def cash_modes(spark, sf_dir):
    """Modes whose type is exactly Cash."""
    m = _src(spark, sf_dir).mode_of_payment
    return m.where(F.col("type") == "Cash").select(F.col("name").alias("mode"))


def user_default_branch(spark, sf_dir):
    """Each till user's default branch: the least linked branch name."""
    u = _src(spark, sf_dir).pos_profile_user
    return u.groupBy("user").agg(F.min("parent").alias("branch"))


# -- filters -------------------------------------------------------------------

def submitted_only(spark, sf_dir):
    """Submitted current invoices and submitted payment entries."""
    src = _src(spark, sf_dir)
    inv = S.submitted_only(src.invoices()).select(F.lit("Sales Invoice").alias("doc_type"), "name")
    pe = S.submitted_only(src.payment_entry).select(F.lit("Payment Entry").alias("doc_type"), "name")
    return inv.unionByName(pe)


def pos_invoices_only(spark, sf_dir):
    """Current invoices raised at the till, any state."""
    return S.pos_invoices_only(_src(spark, sf_dir).invoices()).select("name", "docstatus")


def one_branch(spark, sf_dir):
    """Current invoices of branch Saihat, any state."""
    wanted = S.candidate_versions([BRANCH], None, None, any_state=True)
    return S.one_branch(_src(spark, sf_dir).invoices(wanted), BRANCH).select("name")


def many_branches(spark, sf_dir):
    """Current invoices of a comma-separated branch list, any state."""
    wanted = S.candidate_versions(S.parse_branches(BRANCH_LIST), None, None, any_state=True)
    return S.many_branches(_src(spark, sf_dir).invoices(wanted), BRANCH_LIST).select("name", "pos_profile")


def calendar_range(spark, sf_dir):
    """Current invoices posted in an inclusive calendar range, any state."""
    wanted = S.candidate_versions(None, WINDOW_FROM, WINDOW_TO, any_state=True)
    return S.calendar_range(_src(spark, sf_dir).invoices(wanted), WINDOW_FROM, WINDOW_TO).select("name", "posting_date")


def business_day_range(spark, sf_dir):
    """Current invoices posted within 04:00 business days, both ends kept."""
    wanted = S.candidate_versions(None, WINDOW_FROM, WINDOW_TO, extra_days=1, any_state=True)
    inv = _src(spark, sf_dir).invoices(wanted)
    return S.business_day_range(inv, WINDOW_FROM, WINDOW_TO, "04:00:00").select("name", "posting_ts")


def invoice_payment_rows(spark, sf_dir):
    """Till payment rows of sales invoices, each row once."""
    return _src(spark, sf_dir).till_rows().select("name", "parent", "mode_of_payment", "amount")


def invoice_references(spark, sf_dir):
    """Entry allocation rows pointing at sales invoices."""
    r = _src(spark, sf_dir).payment_reference
    return r.where(F.col("reference_doctype") == "Sales Invoice").select("name", "parent", "reference_name", "allocated_amount")


def positive_lines(spark, sf_dir):
    """Allocation candidates per invoice and whether each is printed."""
    src = _src(spark, sf_dir)
    _, _, tenders, balances = _allocation_parts(src)
    return AL.candidate_lines(tenders, balances).select("invoice", "tail", "amount", "kept")


def nonzero_details(spark, sf_dir):
    """Detail rows of the residual report (zero and NULL amounts dropped)."""
    src = _src(spark, sf_dir)
    rows, groups = _residual_parts(src)
    return RS.residual_details(rows, groups).select("group_label", "invoice", "amount")


# -- rules -----------------------------------------------------------------------

def sales_channel(spark, sf_dir):
    """Channel of each current invoice: Online, Counter or Home."""
    inv = _src(spark, sf_dir).invoices()
    return inv.select("name", "customer", R.sales_channel("customer").alias("channel"))


def sales_channel_legacy(spark, sf_dir):
    """Channel of each current invoice by the older rule."""
    inv = _src(spark, sf_dir).invoices()
    return inv.select("name", "customer", R.sales_channel_legacy("customer").alias("channel"))


def cash_by_name(spark, sf_dir):
    """Till payment rows flagged cash when the mode name starts with Cash."""
    t = _src(spark, sf_dir).till_rows()
    return t.select("name", "mode_of_payment", R.cash_by_name("mode_of_payment").alias("is_cash"))


def entry_tender_class(spark, sf_dir):
    """Cash or Card class of each distinct entry mode by name prefix."""
    pe = _src(spark, sf_dir).payment_entry
    modes = pe.select(F.col("mode_of_payment").alias("mode")).distinct()
    return modes.select("mode", R.entry_tender_class("mode").alias("class"))


def group_label(spark, sf_dir):
    """Residual group label of each invoice-payment pair."""
    src = _src(spark, sf_dir)
    scope = RS.residual_scope(src, RANGE_FROM, RANGE_TO, None)
    rows = RS.invoice_payments_left(src, scope)
    label = R.group_label(R.sales_channel("customer"), F.col("mode_of_payment"), F.col("is_return"))
    return rows.select(F.col("name").alias("invoice"), "payment_row", label.alias("label"))


def allocation_label(spark, sf_dir):
    """Label of every allocation line."""
    lines = _allocation_lines(_src(spark, sf_dir))
    return lines.select("kind", F.col("name").alias("doc"), "label")


def return_sign(spark, sf_dir):
    """Sign applied to allocation lines of each current invoice."""
    inv = _src(spark, sf_dir).invoices()
    return inv.select("name", R.return_sign().alias("sign"))


def applied_advances(spark, sf_dir):
    """Lines for order advances applied to scoped invoices."""
    src = _src(spark, sf_dir)
    _, refs, _, balances = _allocation_parts(src)
    return AL.applied_advance_lines(refs, balances).select("reference", "order", "invoice", "label", "amount")


def cash_net_of_change(spark, sf_dir):
    """Cash bucket and cash net of change per allocation-scoped invoice."""
    _, _, _, b = _allocation_parts(_src(spark, sf_dir))
    return b.select("invoice", F.col("cash_amount").alias("cash"), "net_cash")


def credit_balance(spark, sf_dir):
    """Unpaid remainder of each allocation-scoped invoice."""
    _, _, _, b = _allocation_parts(_src(spark, sf_dir))
    return b.select("invoice", "balance")


def precedence_amount(spark, sf_dir):
    """Label mode and value of each invoice's till/entry mode pair."""
    _, rows, _ = _precedence_parts(_src(spark, sf_dir))
    return rows.select("invoice", "pos_mode", "entry_mode", "label_mode", "amount")


def residual_amount(spark, sf_dir):
    """Residual value and label of each invoice-payment pair."""
    rows, _ = _residual_parts(_src(spark, sf_dir))
    return rows.select("invoice", "payment_row", "label", "amount")


def pos_only_amount(spark, sf_dir):
    """Till-only value of each invoice-payment pair."""
    _, rows, _ = _pos_only_parts(_src(spark, sf_dir))
    return rows.select("invoice", "payment_row", "amount")


def ledger_cash_card(spark, sf_dir):
    """Walk-in and home cash and card of the basic ledger."""
    src = _src(spark, sf_dir)
    led = L.ledger_cash_card(src, L.basic_scope(src, RANGE_FROM, RANGE_TO, None))
    return led.select(F.col("name").alias("invoice"), "walkin_cash", "walkin_card", "home_cash", "home_card")


def _branch_ledger(src: Sources) -> DataFrame:
    scope = L.branch_scope(src, RANGE_FROM, RANGE_TO, None)
    return L.branch_splits(L.invoice_totals_left(src, scope))


def branch_walkin_split(spark, sf_dir):
    """Walk-in cash and card of the branch ledger."""
    return _branch_ledger(_src(spark, sf_dir)).select("invoice", "walkin_cash", "walkin_card")


def branch_home_cash(spark, sf_dir):
    """Home cash of the branch ledger."""
    return _branch_ledger(_src(spark, sf_dir)).select("invoice", "home_cash")


def branch_home_card(spark, sf_dir):
    """Home card of the branch ledger."""
    return _branch_ledger(_src(spark, sf_dir)).select("invoice", "home_card")


def branch_home_credit(spark, sf_dir):
    """Home credit of the branch ledger."""
    return _branch_ledger(_src(spark, sf_dir)).select("invoice", "home_credit")


def aggregator_columns(spark, sf_dir):
    """Per-aggregator total columns of the basic ledger."""
    src = _src(spark, sf_dir)
    scope = L.basic_scope(src, RANGE_FROM, RANGE_TO, None)
    return scope.select(F.col("name").alias("invoice"), *L.aggregator_columns())


# -- joins -----------------------------------------------------------------------

def invoice_payments_left(spark, sf_dir):
    """Residual-scope invoices with each till payment row (unpaid once)."""
    src = _src(spark, sf_dir)
    rows = RS.invoice_payments_left(src, RS.residual_scope(src, RANGE_FROM, RANGE_TO, None))
    return rows.select(F.col("name").alias("invoice"), "payment_row", "mode_of_payment", "amount")


def entry_references(spark, sf_dir):
    """Allocation rows of submitted entries with the entry's mode."""
    r = _src(spark, sf_dir).entry_references()
    return r.select("reference", "entry", "reference_doctype", "reference_name", "allocated_amount",
                    "advance_voucher_type", "advance_voucher_no", "entry_mode")


def payments_in_scope(spark, sf_dir):
    """Till rows and entry allocations of allocation-scoped invoices."""
    src = _src(spark, sf_dir)
    scope = AL.allocation_scope(src, RANGE_FROM, RANGE_TO, BRANCH)
    till = scoped_payments(src, scope).select(F.lit("till").alias("source"), "row_name", "invoice", "amount")
    ent = scoped_invoice_references(src, scope).select(
        F.lit("entry").alias("source"), F.col("reference").alias("row_name"), "invoice", F.col("allocated_amount").alias("amount")
    )
    return till.unionByName(ent)


def order_advances(spark, sf_dir):
    """Receive entries on orders of the branch's warehouse in the range."""
    adv = AL.single_branch_advances(_src(spark, sf_dir), RANGE_FROM, RANGE_TO, BRANCH)
    return adv.select("reference", "entry", "order", "amount", "mode", "customer")


def valid_advances(spark, sf_dir):
    """Allocation-scope invoice allocations flagged as applied advances."""
    _, refs, _, _ = _allocation_parts(_src(spark, sf_dir))
    return refs.select("reference", "invoice", "is_advance")


def open_advances(spark, sf_dir):
    """Advances on the branch's orders that no scoped invoice applied."""
    src = _src(spark, sf_dir)
    _, refs, _, _ = _allocation_parts(src)
    adv = AL.single_branch_advances(src, RANGE_FROM, RANGE_TO, BRANCH)
    open_ = A.open_advances(A.one_advance_per_entry(A.distinct_advances(adv)), refs)
    label = F.concat(R.sales_channel("customer"), F.lit(" - Sales Advance - "), F.coalesce(F.col("mode"), F.lit("None")))
    return open_.select("entry", "order", label.alias("label"), "amount")


def mode_types(spark, sf_dir):
    """Each payment row's mode type; unknown modes kept with NULL type."""
    src = _src(spark, sf_dir)
    p = src.payments()
    m = src.modes()
    return p.join(m, p["mode_of_payment"] == m["mode"], "left").select(p["name"], "mode_of_payment", "type")


def invoice_dual_tenders(spark, sf_dir):
    """Every till mode paired with every entry mode of each invoice."""
    src = _src(spark, sf_dir)
    d = PR.invoice_dual_tenders(src, PR.precedence_scope(src, RANGE_FROM, RANGE_TO, BRANCH))
    return d.select("invoice", "pos_mode", "pos_amount", "entry_mode", "entry_amount")


def invoice_totals_left(spark, sf_dir):
    """Branch-ledger invoices with card sums and entry rollups attached."""
    src = _src(spark, sf_dir)
    j = L.invoice_totals_left(src, L.branch_scope(src, RANGE_FROM, RANGE_TO, None))
    return j.select("invoice", R.money(R.nz("card")).alias("card"), "entry_class", "entry_amount")


def branch_card_amount(spark, sf_dir):
    """Per invoice, its till rows in a card mode of its own branch."""
    src = _src(spark, sf_dir)
    f = L.branch_payment_facts(src, src.invoices())
    return f.where(F.col("card").isNotNull()).select("invoice", R.money(F.col("card")).alias("card"))


def has_cash_payment(spark, sf_dir):
    """Cash flags of branch-ledger invoices, by prefix and by branch mode."""
    j = _branch_ledger(_src(spark, sf_dir))
    return j.select(
        "invoice",
        F.coalesce(F.col("cash_by_prefix"), F.lit(False)).alias("cash_by_prefix"),
        F.coalesce(F.col("cash_by_branch"), F.lit(False)).alias("cash_by_branch"),
    )


def no_known_payment(spark, sf_dir):
    """Branch-ledger invoices with no known-mode till row and no entry."""
    j = _branch_ledger(_src(spark, sf_dir))
    return j.select("invoice", (~F.coalesce(F.col("known"), F.lit(False)) & F.col("has_entry").isNull()).alias("no_known"))


def non_cash_paid(spark, sf_dir):
    """Per residual-scope invoice, its non-cash payment rows' sum."""
    src = _src(spark, sf_dir)
    return RS.non_cash_paid(src, RS.residual_scope(src, RANGE_FROM, RANGE_TO, None))


def drilldown_precedence(spark, sf_dir):
    """Detail rows under each precedence group."""
    _, rows, groups = _precedence_parts(_src(spark, sf_dir))
    return PR.precedence_details(rows, groups).select("group_label", "invoice", "amount")


def drilldown_residual(spark, sf_dir):
    """Detail rows under each residual group."""
    return nonzero_details(spark, sf_dir)


def drilldown_pos_only(spark, sf_dir):
    """Detail rows under each till-only group."""
    _, rows, groups = _pos_only_parts(_src(spark, sf_dir))
    return PO.pos_only_details(rows, groups).select("group_label", "invoice", "amount")


# -- aggregates ------------------------------------------------------------------

def pos_by_mode(spark, sf_dir):
    """Till amount per precedence-scope invoice and mode."""
    src = _src(spark, sf_dir)
    return _pos_by_mode(src, PR.precedence_scope(src, RANGE_FROM, RANGE_TO, BRANCH))


def entries_by_mode(spark, sf_dir):
    """Allocated entry amount per precedence-scope invoice and entry mode."""
    src = _src(spark, sf_dir)
    return _entries_by_mode(src, PR.precedence_scope(src, RANGE_FROM, RANGE_TO, BRANCH))


def card_amount(spark, sf_dir):
    """Per invoice, the sum of payment rows in mode exactly Card."""
    p = _src(spark, sf_dir).payments()
    return p.where(F.col("mode_of_payment") == "Card").groupBy(F.col("parent").alias("invoice")).agg(
        R.money(F.sum("amount")).alias("card")
    )


def entry_rollup(spark, sf_dir):
    """Per invoice: submitted entries' total and their tender class."""
    refs = _src(spark, sf_dir).invoice_entry_references()
    return L.entry_rollup(refs.withColumnRenamed("reference_name", "invoice"))


def distinct_advances(spark, sf_dir):
    """Order advances with repeated rows removed."""
    adv = AL.single_branch_advances(_src(spark, sf_dir), RANGE_FROM, RANGE_TO, BRANCH)
    return A.distinct_advances(adv)


def one_advance_per_entry(spark, sf_dir):
    """One order advance per entry: greatest order name, then amount."""
    adv = AL.single_branch_advances(_src(spark, sf_dir), RANGE_FROM, RANGE_TO, BRANCH)
    return A.one_advance_per_entry(A.distinct_advances(adv))


def invoice_tenders(spark, sf_dir):
    """Tender buckets of each allocation-scoped invoice."""
    _, _, tenders, _ = _allocation_parts(_src(spark, sf_dir))
    return tenders.select("invoice", "kind", "mode", "amount")


def group_subtotals(spark, sf_dir):
    """Amount per residual group label."""
    _, groups = _residual_parts(_src(spark, sf_dir))
    return groups.select("group_label", "is_return", "amount")


def _cash_card(groups: DataFrame, rule: str) -> DataFrame:
    return T.summary_figures(groups, rule).select("total_cash", "total_card")


def cash_card_allocation(spark, sf_dir):
    """Counter and home cash and card of the allocation tree."""
    return _cash_card(_allocation_groups(_src(spark, sf_dir)), "allocation")


def cash_card_precedence(spark, sf_dir):
    """Counter and home cash and card of the precedence tree."""
    return _cash_card(_precedence_parts(_src(spark, sf_dir))[2], "precedence")


def cash_card_residual(spark, sf_dir):
    """Counter and home cash and card of the residual tree."""
    return _cash_card(_residual_parts(_src(spark, sf_dir))[1], "residual")


def vat_summary(spark, sf_dir):
    """The five summary rows of each tree report."""
    parts = []
    for name, g in _group_tables(_src(spark, sf_dir)).items():
        rows = T.summary_rows(T.summary_figures(g, name))
        parts.append(rows.select(F.lit(name).alias("report"), "section", "name", "amount"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ledger_totals(spark, sf_dir):
    """Totals row of each ledger."""
    src = _src(spark, sf_dir)
    basic = L.report_ledger_basic(src, RANGE_FROM, RANGE_TO, None, ordered=False)
    branch = L.report_ledger_branch(src, RANGE_FROM, RANGE_TO, None, ordered=False)
    return L.ledger_totals(basic, "basic").unionByName(L.ledger_totals(branch, "branch"))


def receipt_lines(spark, sf_dir):
    """The allocation tree as printable receipt lines."""
    tree = AL.report_allocation(_src(spark, sf_dir), RANGE_FROM, RANGE_TO, BRANCH, ordered=False)
    lines = positions(tree, T.tree_order("allocation"), (), "line_no")
    return lines.select("line_no", "name", RC.amount_text().alias("amount_text"), RC.row_class("allocation").alias("row_class"))


def receipt_headline(spark, sf_dir):
    """Total sales, cash and card read from the allocation tree: of the rows
    whose name holds each text, the last one in tree order."""
    tree = AL.report_allocation(_src(spark, sf_dir), RANGE_FROM, RANGE_TO, BRANCH, ordered=False)
    place = F.struct(*T.tree_order("allocation"))

    def last(cond):
        return R.money(F.coalesce(F.max_by(F.when(cond, R.nz("amount")), F.when(cond, place)), R.zero()))

    return tree.agg(
        last(F.upper("name").contains("TOTAL")).alias("total_sales"),
        last(F.col("name").contains("Total Cash")).alias("total_cash"),
        last(F.col("name").contains("Total Card")).alias("total_card"),
    )


def branch_day_receipts(spark, sf_dir):
    """Receipts of two reports for every branch and business day."""
    return RC.branch_day_receipts(_src(spark, sf_dir), RANGE_FROM, RANGE_TO)


# -- ordering ------------------------------------------------------------------------

def sort_groups(spark, sf_dir):
    """Position of each group within its tree report.  Group tables hold one
    row per label (channels x modes), so a window per report is small."""
    parts = []
    for name, g in _group_tables(_src(spark, sf_dir)).items():
        w = Window.partitionBy("report").orderBy(*T.group_order(name))
        parts.append(g.select(F.lit(name).alias("report"), "group_label", "is_return").withColumn("rank", F.row_number().over(w)))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("report", "group_label", "rank")


def sort_returns_last(spark, sf_dir):
    """Position of each till-only group: sales first, then by label.  One
    row per label (channels x modes x return flag), so a single window task
    ranks them."""
    _, _, groups = _pos_only_parts(_src(spark, sf_dir))
    w = Window.orderBy(*T.group_order("pos_only"))
    return groups.select("group_label", "is_return", F.row_number().over(w).alias("rank"))


def sort_details(spark, sf_dir):
    """Position of each precedence detail within its group by invoice name."""
    d = drilldown_precedence(spark, sf_dir)
    return positions(d, [F.col("invoice")], ["group_label"], "rank").select("group_label", "invoice", "rank")


def sort_ledger_by_date(spark, sf_dir):
    """Position of each basic-ledger invoice: newest date first."""
    led = L.report_ledger_basic(_src(spark, sf_dir), RANGE_FROM, RANGE_TO, None, ordered=False)
    return positions(led, [F.col("posting_date").desc(), F.col("invoice").desc()], (), "rank").select("invoice", "rank")


def sort_ledger_by_time(spark, sf_dir):
    """Position of each branch-ledger invoice: newest posting time first."""
    src = _src(spark, sf_dir)
    led = L.ledger_branch_rows(src, L.branch_scope(src, RANGE_FROM, RANGE_TO, None))
    return positions(led, [F.col("posting_ts").desc(), F.col("invoice").desc()], (), "rank").select("invoice", "rank")


# -- set operations --------------------------------------------------------------------

def collection_lines(spark, sf_dir):
    """Every line of the allocation report, repeats kept."""
    return _allocation_lines(_src(spark, sf_dir)).select("kind", "label", "name", "invoice", "amount")


# -- per branch and business day ------------------------------------------------------

def allocation_by_branch_day(spark, sf_dir):
    """Allocation group totals for every profile and 04:00 business day."""
    from tillbook.plans import daily

    return daily.allocation_by_branch_day(_src(spark, sf_dir), RANGE_FROM, RANGE_TO)


def residual_by_branch_day(spark, sf_dir):
    """Residual group totals per branch value and 03:00 business day."""
    from tillbook.plans import daily

    return daily.residual_by_branch_day(_src(spark, sf_dir), RANGE_FROM, RANGE_TO)


def daily_closing_summary(spark, sf_dir):
    """Closing figures per enabled profile and 04:00 business day."""
    from tillbook.plans import daily

    return daily.daily_closing_summary(_src(spark, sf_dir), RANGE_FROM, RANGE_TO)


def ledger_branch_daily_export(spark, sf_dir):
    """Write the branch ledger per business day and read the table back."""
    from tillbook.plans import daily
    from tillbook.session import output_dir

    path = output_dir(spark, "ledger_branch_daily")
    return daily.write_ledger_branch_days(_src(spark, sf_dir), path, RANGE_FROM, RANGE_TO)


def ledger_branch_totals_by_day(spark, sf_dir):
    """Branch-ledger totals per branch and day, to reconcile with the closing summary."""
    from tillbook.plans import daily

    return daily.ledger_branch_totals_by_day(_src(spark, sf_dir), RANGE_FROM, RANGE_TO)


def closing_revisions(spark, sf_dir):
    """Changes of each closing figure since its day was reported."""
    from tillbook.plans import revisions

    return revisions.closing_revisions(_src(spark, sf_dir), RANGE_FROM, RANGE_TO)


def reports_side_by_side(spark, sf_dir):
    """Total, cash and card of all six reports per branch and day."""
    from tillbook.plans import comparison

    return comparison.reports_side_by_side(_src(spark, sf_dir), RANGE_FROM, RANGE_TO)


# -- receivables ------------------------------------------------------------------------

def report_allocation_many_branches(spark, sf_dir):
    """Allocation tree pooled over all branches."""
    return RV.report_allocation_many_branches(_src(spark, sf_dir), RANGE_FROM, RANGE_TO)


def unpaid_by_customer_month(spark, sf_dir):
    """Open credit sales per customer and month, so they can be collected."""
    return RV.unpaid_by_customer_month(_src(spark, sf_dir), RANGE_FROM, RANGE_TO)


def open_advances_aging(spark, sf_dir):
    """Unused deposits per branch and order with days outstanding."""
    return RV.open_advances_aging(_src(spark, sf_dir), RANGE_TO)


# -- accounts ---------------------------------------------------------------------------

def closing_reconciliation(spark, sf_dir):
    """Why each closing total differs from the day's invoices."""
    return AC.closing_reconciliation(_src(spark, sf_dir), RANGE_FROM, RANGE_TO)


def money_received_by_day(spark, sf_dir):
    """Money received per branch, day and tender, to match drawers and bank."""
    return AC.money_received_by_day(_src(spark, sf_dir), RANGE_FROM, RANGE_TO)


def customer_statement(spark, sf_dir):
    """Every customer's account with a running balance."""
    return AC.customer_statement(_src(spark, sf_dir))


def overpaid_invoices(spark, sf_dir):
    """Sales paid and returns refunded beyond their total."""
    return AC.overpaid_invoices(_src(spark, sf_dir))


def match_payments_to_invoices(spark, sf_dir):
    """Which unpaid sales each customer's free money should pay."""
    return AC.match_payments_to_invoices(_src(spark, sf_dir), RANGE_FROM, RANGE_TO)


# -- curation ---------------------------------------------------------------------------

def load_sales_invoices(spark, sf_dir):
    """Validate raw invoices, keep current versions, write curated table."""
    from tillbook.sources import curate
    from tillbook.session import output_dir

    return curate.load_sales_invoices(_src(spark, sf_dir).sales_invoice, output_dir(spark, "load_sales_invoices"))


def load_invoice_payments(spark, sf_dir):
    """De-duplicate till payment rows, flag orphans, write curated table."""
    from tillbook.sources import curate
    from tillbook.session import output_dir

    src = _src(spark, sf_dir)
    return curate.load_invoice_payments(src.invoice_payment, src.sales_invoice, output_dir(spark, "load_invoice_payments"))


def load_payment_entries(spark, sf_dir):
    """Attach entry attributes to allocation rows, write curated tables."""
    from tillbook.sources import curate
    from tillbook.session import output_dir

    src = _src(spark, sf_dir)
    return curate.load_payment_entries(src.payment_entry, src.payment_reference, output_dir(spark, "load_payment_entries"))


def streaming_residual_groups(spark, sf_dir):
    """Residual branch/day group totals maintained by a stream of invoice
    versions; runs the stream over the invoice extract to completion and
    returns the totals table."""
    import os

    from tillbook.session import output_dir
    from tillbook.streaming.residual_groups import read_totals, start_residual_groups_stream

    out = output_dir(spark, "streaming_residual_groups")
    # A stream reads folders only: a folder of part files is read whole, a
    # single file is picked from the folder of extracts.
    folder, files = os.path.join(sf_dir, "sales_invoice.parquet"), "*"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        folder, files = sf_dir, "sales_invoice.parquet"
    q = start_residual_groups_stream(
        spark, folder, _src(spark, sf_dir),
        os.path.join(out, "totals"), os.path.join(out, "checkpoint"), RANGE_FROM, RANGE_TO,
        file_glob=files,
    )
    q.awaitTermination()
    return read_totals(spark, os.path.join(out, "totals"))
