"""Report behaviours worth pinning, each on a few invoices worked out by
hand: returns and their sign, negative returns vanishing, advances, change,
entries beating till payments, repeated payment rows, NULL customers, modes
with ' - ' in their name, cash by type versus by name, the branch ledger's
home columns, NULL entry modes, exact cents and blank branch lists.

All documents below are made up for the tests."""

from decimal import Decimal as D

from tests.golden import DAY, MODES, MOD, WALK, _inv, golden_sources
from tillbook.plans.allocation import report_allocation
from tillbook.plans.ledgers import report_ledger_basic, report_ledger_branch
from tillbook.plans.precedence import report_precedence
from tillbook.plans.residual import report_residual

CASH = "Cash-Saihat"


def _pays(*rows):
    return [(f"P{i:02d}", parent, "Sales Invoice", "payments", i, mode, D(amount)) for i, (parent, mode, amount) in enumerate(rows, 1)]


def _entry(name, mode, payment_type="Receive"):
    return (name, 1, payment_type, mode, DAY, "Customer", "Acme", D("0"), None, MOD)


def _ref(name, entry, doctype, target, amount, advance_order=None):
    return (name, entry, 1, doctype, target, D(amount), "Sales Order" if advance_order else None, advance_order)


def _order(name, warehouse="WH-S", customer="Acme"):
    return (name, customer, warehouse, DAY, 1, D("0"))


def _src(spark, invoices, payments=(), entries=(), references=(), orders=(), modes=None):
    return golden_sources(spark, invoices=list(invoices), payments=list(payments), entries=list(entries),
                          references=list(references), orders=list(orders), modes=modes)


def _groups(tree):
    return {r.name: r.amount for r in tree.collect() if r.section == 0 and r.indent == 0}


def _details(tree):
    out = {}
    for r in tree.collect():
        if r.indent == 1:
            out.setdefault(r.parent, []).append((r.name, r.amount))
    return {k: sorted(v) for k, v in out.items()}


def _summary(tree):
    return {r.name: r.amount for r in tree.collect() if r.section > 0}


def _one_day(fn, src, branch="Saihat"):
    return fn(src, DAY, DAY, branch)


def test_positive_return_takes_minus_sign(spark):
    src = _src(spark, [_inv("X1", WALK, "12:00:00", "50", "50", "0", is_return=1)], _pays(("X1", CASH, "50")))
    assert _groups(_one_day(report_allocation, src)) == {"Counter Sales - Return - Cash": D("-50")}


def test_negative_return_leaves_only_over_refund(spark):
    src = _src(spark, [_inv("X1", WALK, "12:00:00", "-23", "-25", "0", is_return=1)], _pays(("X1", CASH, "-25")))
    assert _groups(_one_day(report_allocation, src)) == {"Counter Sales - Return - Credit Sale": D("2")}


def test_applied_advance_on_return_is_signed(spark):
    src = _src(
        spark, [_inv("X1", "Acme", "12:00:00", "50", "0", "0", is_return=1)],
        entries=[_entry("PE1", CASH)], references=[_ref("R1", "PE1", "Sales Invoice", "X1", "50", "SO1")],
        orders=[_order("SO1")],
    )
    assert _groups(_one_day(report_allocation, src)) == {"Home Sales - Return - Sales Advance - Cash-Saihat": D("-50")}


def test_advance_on_other_warehouse_is_ordinary_payment(spark):
    src = _src(
        spark, [_inv("X1", "Acme", "12:00:00", "50", "0", "0")],
        entries=[_entry("PE1", "Mada")], references=[_ref("R1", "PE1", "Sales Invoice", "X1", "50", "SO9")],
        orders=[_order("SO9", warehouse="WH-X")],
    )
    assert _groups(_one_day(report_allocation, src)) == {"Home Sales - Mada": D("50")}


def test_entry_paying_two_orders_shows_one(spark):
    src = _src(
        spark, [], entries=[_entry("PE1", CASH)],
        references=[_ref("R1", "PE1", "Sales Order", "SO1", "10"), _ref("R2", "PE1", "Sales Order", "SO2", "20")],
        orders=[_order("SO1"), _order("SO2")],
    )
    tree = _one_day(report_allocation, src)
    assert _groups(tree) == {"Home Sales - Sales Advance - Cash-Saihat": D("20")}
    assert _details(tree) == {"Home Sales - Sales Advance - Cash-Saihat": [("SO2", D("20"))]}


def test_change_larger_than_cash(spark):
    src = _src(spark, [_inv("X1", WALK, "12:00:00", "50", "60", "10")], _pays(("X1", CASH, "5"), ("X1", "Card-SA", "55")))
    assert _groups(_one_day(report_allocation, src)) == {"Counter Sales - Card-SA": D("55")}
    assert _groups(_one_day(report_precedence, src)) == {"Counter Sales - Cash-Saihat": D("-5"), "Counter Sales - Card-SA": D("55")}


def test_entry_paid_invoice_also_under_till_mode_group(spark):
    src = _src(
        spark,
        [_inv("A", "Acme", "12:00:00", "40", "40", "0"), _inv("B", "Acme", "13:00:00", "50", "20", "0")],
        _pays(("A", "Card-SA", "40"), ("B", "Card-SA", "20")),
        entries=[_entry("PE1", "Mada")], references=[_ref("R1", "PE1", "Sales Invoice", "B", "30")],
    )
    tree = _one_day(report_precedence, src)
    assert _groups(tree) == {"Home Sales - Card-SA": D("40"), "Home Sales - Mada": D("30")}
    assert _details(tree) == {
        "Home Sales - Card-SA": [("A", D("40")), ("B", D("30"))],
        "Home Sales - Mada": [("B", D("30"))],
    }


def test_residual_counts_cash_once_per_cash_row(spark):
    src = _src(spark, [_inv("X1", WALK, "12:00:00", "50", "50", "0")], _pays(("X1", CASH, "20"), ("X1", CASH, "30")))
    tree = _one_day(report_residual, src, None)
    assert _groups(tree) == {"Counter Sales - Cash-Saihat": D("100")}
    assert _details(tree) == {"Counter Sales - Cash-Saihat": [("X1", D("50")), ("X1", D("50"))]}


def test_residual_counts_return_total_per_row(spark):
    src = _src(
        spark, [_inv("X1", WALK, "12:00:00", "-50", "-50", "0", is_return=1)],
        _pays(("X1", CASH, "-20"), ("X1", "Card-SA", "-30")),
    )
    tree = _one_day(report_residual, src, None)
    assert _groups(tree) == {"Counter Sales - Cash-Saihat (Return)": D("-50"), "Counter Sales - Card-SA (Return)": D("-50")}
    assert _summary(tree)["TOTAL"] == D("-100")


def test_null_customer(spark):
    src = _src(spark, [_inv("X1", None, "12:00:00", "50", "50", "0")], _pays(("X1", CASH, "50")))
    for report in (report_precedence, report_residual):
        tree = _one_day(report, src, "Saihat" if report is report_precedence else None)
        assert _groups(tree) == {"Home Sales - Cash-Saihat": D("50")}
        assert _details(tree) == {}
    basic = report_ledger_basic(src, DAY, DAY, None).collect()[0]
    branch = report_ledger_branch(src, DAY, DAY, None).collect()[0]
    assert (basic.walkin_cash, basic.walkin_card, basic.home_cash, basic.home_card) == (0, 0, 0, 0)
    assert (branch.walkin_cash, branch.walkin_card, branch.home_cash, branch.home_card, branch.home_credit) == (0, 0, 0, 0, 0)


def test_cash_by_type_versus_by_name(spark):
    modes = MODES + [("Petty Cash", "Cash", 1)]
    src = _src(spark, [_inv("X1", WALK, "12:00:00", "50", "50", "0")], _pays(("X1", "Petty Cash", "50")), modes=modes)
    cash, card = "Total Cash (Counter + Home)", "Total Card (Counter + Home)"
    for report in (report_allocation, report_precedence):
        assert _summary(_one_day(report, src))[cash] == D("50")
    residual = _summary(_one_day(report_residual, src, None))
    assert (residual[cash], residual[card]) == (D("0"), D("50"))


def test_branch_ledger_home_columns(spark):
    src = _src(
        spark,
        [
            _inv("H1", "Acme", "12:00:00", "100", "40", "0"),
            _inv("H2", "Acme", "13:00:00", "100", "40", "0"),
            _inv("H3", "Acme", "14:00:00", "-50", "-50", "0", is_return=1),
        ],
        _pays(("H1", CASH, "40"), ("H2", CASH, "40"), ("H3", "Card-SA", "-50")),
        entries=[_entry("PE1", "Mada")], references=[_ref("R1", "PE1", "Sales Invoice", "H1", "60")],
    )
    rows = {r.invoice: r for r in report_ledger_branch(src, DAY, DAY, None).collect()}
    assert (rows["H1"].home_cash, rows["H1"].home_card) == (D("60"), D("60"))
    assert (rows["H2"].home_cash, rows["H2"].home_card) == (D("100"), D("0"))
    h3 = rows["H3"]
    assert (h3.walkin_cash, h3.walkin_card, h3.home_cash, h3.home_card, h3.home_credit) == (0, 0, 0, 0, 0)


def test_entry_with_null_mode(spark):
    src = _src(
        spark, [_inv("X1", "Acme", "12:00:00", "50", "0", "0")],
        entries=[_entry("PE1", None)], references=[_ref("R1", "PE1", "Sales Invoice", "X1", "50")],
    )
    assert _groups(_one_day(report_allocation, src)) == {"Home Sales - None": D("50")}
    assert _groups(_one_day(report_precedence, src)) == {"Home Sales - Credit Sale": D("50")}


def test_exact_cents_leave_no_credit(spark):
    src = _src(spark, [_inv("X1", WALK, "12:00:00", "0.40", "0.40", "0")], _pays(("X1", CASH, "0.10"), ("X1", "Card-SA", "0.30")))
    assert _groups(_one_day(report_allocation, src)) == {"Counter Sales - Cash": D("0.10"), "Counter Sales - Card-SA": D("0.30")}


def test_blank_branch_list_means_all(spark):
    src = _src(
        spark,
        [_inv("S1", WALK, "12:00:00", "10", "10", "0"), _inv("D1", WALK, "12:00:00", "20", "20", "0", branch="Doha")],
        _pays(("S1", CASH, "10"), ("D1", "Cash-Doha", "20")),
    )
    blank = " , "
    assert _summary(report_residual(src, DAY, DAY, blank))["TOTAL"] == D("30")
    assert {r.invoice for r in report_ledger_basic(src, DAY, DAY, blank).collect()} == {"S1", "D1"}
    assert {r.invoice for r in report_ledger_branch(src, DAY, DAY, blank).collect()} == {"S1", "D1"}
