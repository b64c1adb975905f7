from decimal import Decimal as D

from tests.golden import golden_sources, tree_dict
from tillbook.plans.allocation import report_allocation
from tillbook.plans.ledgers import ledger_totals, report_ledger_basic, report_ledger_branch
from tillbook.plans.precedence import report_precedence
from tillbook.plans.residual import report_residual

DAY = "2026-01-10"


def _exp(spec):
    return {g: (D(a), sorted((n, D(x)) for n, x in det)) for g, (a, det) in spec.items()}


def _summary(cash, card, wo, vat, total):
    return {
        "Total Cash (Counter + Home)": D(cash),
        "Total Card (Counter + Home)": D(card),
        "Total W/O VAT": D(wo),
        "Total VAT (15%)": D(vat),
        "TOTAL": D(total),
    }


def test_allocation_golden(spark):
    tree, summary = tree_dict(report_allocation(golden_sources(spark), DAY, DAY, "Saihat"))
    assert tree == _exp({
        "Counter Sales - Card-SA": ("60", [("I02", "60")]),
        "Counter Sales - Cash": ("165", [("I01", "115"), ("I02", "40"), ("I08", "10")]),
        "Counter Sales - Credit Sale": ("30", [("I10", "30")]),
        "Home Sales - Card-SA": ("80", [("I06", "80")]),
        "Home Sales - Cash": ("120", [("I06", "120")]),
        "Home Sales - Credit Sale": ("105", [("I03", "50"), ("I11", "55")]),
        "Home Sales - Mada": ("150", [("I03", "150")]),
        "Home Sales - Sales Advance - Card-SA": ("70", [("SO2", "70")]),
        "Home Sales - Sales Advance - Cash-Saihat": ("100", [("SO1", "100")]),
        "Online Sales - Credit Sale": ("80", [("I04", "80")]),
    })
    assert summary == _summary("385", "290", "834.78", "125.22", "960")


def test_precedence_golden(spark):
    tree, summary = tree_dict(report_precedence(golden_sources(spark), DAY, DAY, "Saihat"))
    assert tree == _exp({
        "Counter Sales - Card-SA": ("60", [("I02", "60")]),
        "Counter Sales - Cash-Saihat": ("165", [("I01", "115"), ("I02", "40"), ("I08", "10")]),
        "Counter Sales - Cash-Saihat (Return)": ("-23", [("I05", "-23")]),
        "Counter Sales - Credit Sale": ("30", [("I10", "30")]),
        "Home Sales - Cash-Saihat": ("200", [("I06", "200")]),
        "Home Sales - Credit Sale": ("55", [("I11", "55")]),
        "Home Sales - Mada": ("150", [("I03", "150")]),
        "Online Sales - Credit Sale": ("80", [("I04", "80")]),
    })
    assert summary == _summary("342", "210", "623.48", "93.52", "717")


def test_residual_golden(spark):
    tree, summary = tree_dict(report_residual(golden_sources(spark), DAY, DAY, None))
    assert tree == _exp({
        "Counter Sales - Card": ("40", [("I07", "40")]),
        "Counter Sales - Card-SA": ("60", [("I02", "60")]),
        "Counter Sales - Cash-Saihat": ("155", [("I01", "115"), ("I02", "40")]),
        "Counter Sales - Cash-Saihat (Return)": ("-23", [("I05", "-23")]),
        "Counter Sales - Credit Sale": ("30", [("I01", "115"), ("I02", "100"), ("I07", "40"), ("I10", "30")]),
        "Home Sales - Card-SA": ("80", [("I06", "80")]),
        "Home Sales - Cash-Saihat": ("120", [("I06", "120")]),
        "Home Sales - Credit Sale": ("255", [("I03", "200"), ("I06", "300"), ("I11", "55")]),
        "Online Sales - Credit Sale": ("80", [("I04", "80")]),
    })
    assert summary == _summary("252", "180", "693.04", "103.96", "797")


def _ledger(df):
    return {r["invoice"]: {k: v for k, v in r.asDict().items() if k not in ("invoice", "posting_date", "pos_profile")} for r in df.collect()}


def _expected_ledger(spec, columns):
    out = {}
    for inv, (total, nonzero) in spec.items():
        row = {c: D(0) for c in columns}
        row["grand_total"] = D(total)
        for k, v in nonzero.items():
            row[k] = D(v)
        out[inv] = row
    return out


def test_ledger_basic_golden(spark):
    led = report_ledger_basic(golden_sources(spark), DAY, DAY, None)
    cols = ["grand_total", "walkin_cash", "walkin_card", "home_cash", "home_card", "hunger_station", "keeta", "jahez", "to_you"]
    assert _ledger(led) == _expected_ledger({
        "I11": ("55", {}), "I10": ("30", {}), "I07": ("40", {"walkin_card": "40"}),
        "I06": ("300", {"home_cash": "200"}), "I05": ("-23", {"walkin_cash": "-23"}),
        "I04": ("80", {"jahez": "80"}), "I03": ("200", {}), "I02": ("100", {"walkin_cash": "100"}),
        "I01": ("115", {"walkin_cash": "115"}),
    }, cols)
    assert [r["invoice"] for r in led.collect()] == ["I11", "I10", "I07", "I06", "I05", "I04", "I03", "I02", "I01"]
    tot = ledger_totals(led, "basic").collect()[0]
    assert (tot["grand_total"], tot["walkin_cash"], tot["home_cash"], tot["jahez"]) == (D(897), D(192), D(200), D(80))
    assert tot["home_credit"] is None


def test_ledger_branch_golden(spark):
    led = report_ledger_branch(golden_sources(spark), DAY, DAY, None)
    cols = ["grand_total", "walkin_cash", "walkin_card", "home_cash", "home_card", "home_credit", "hunger_station", "keeta", "jahez", "to_you"]
    assert _ledger(led) == _expected_ledger({
        "I11": ("55", {"home_credit": "55"}), "I10": ("30", {}), "I07": ("40", {}),
        "I06": ("300", {"home_cash": "120", "home_card": "80"}), "I05": ("-23", {"walkin_cash": "-23"}),
        "I04": ("80", {"jahez": "80"}), "I03": ("200", {"home_card": "150"}),
        "I02": ("100", {"walkin_cash": "40", "walkin_card": "60"}), "I01": ("115", {"walkin_cash": "115"}),
    }, cols)
    assert [r["invoice"] for r in led.collect()] == ["I11", "I10", "I06", "I05", "I04", "I03", "I02", "I01", "I07"]
    tot = ledger_totals(led, "branch").collect()[0]
    assert (tot["walkin_cash"], tot["walkin_card"], tot["home_cash"], tot["home_card"], tot["home_credit"]) == (D(132), D(60), D(120), D(230), D(55))
