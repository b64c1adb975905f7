"""A small, hand-made set of sales documents for one branch and one day.

Eleven invoices of branch Saihat on 2026-01-10 cover cash with change,
split tenders, entries, an applied and an open advance, a return, both
business-day edges and a cancelled invoice.  The expected figures in the
tests were worked out by hand from the report rules."""

import datetime as dt
from decimal import Decimal as D

from tillbook import schemas
from tillbook.sources.tables import Sources

DAY = dt.date(2026, 1, 10)
MOD = dt.datetime(2026, 1, 10, 23, 0, 0)


def _inv(name, customer, time, total, paid, change, is_return=0, docstatus=1, date=DAY, is_pos=1, branch="Saihat"):
    return (name, customer, branch, date, time, docstatus, is_pos, is_return,
            D(total), None if paid is None else D(paid), None if change is None else D(change), None, MOD)


WALK = "Walk-in Customer"

INVOICES = [
    _inv("I01", WALK, "10:00:00", "115", "120", "5"),
    _inv("I02", WALK, "11:00:00", "100", "110", "10"),
    _inv("I03", "Acme", "12:00:00", "200", "0", "0"),
    _inv("I04", "JAHEZ", "13:00:00", "80", "0", "0"),
    _inv("I05", WALK, "14:00:00", "-23", "-23", "0", is_return=1),
    _inv("I06", "Acme", "15:00:00", "300", "200", "0"),
    _inv("I07", WALK, "03:30:00", "40", "40", "0"),
    _inv("I08", WALK, "04:00:00", "10", "10", "0", date=dt.date(2026, 1, 11)),
    _inv("I09", WALK, "16:00:00", "999", "999", "0", docstatus=2),
    _inv("I10", WALK, "17:00:00", "30", "0", "0"),
    _inv("I11", "Acme", "18:00:00", "55", "0", "0"),
]

_pay = []


def _p(parent, mode, amount):
    n = len(_pay) + 1
    _pay.append((f"P{n:02d}", parent, "Sales Invoice", "payments", n, mode, D(amount)))


_p("I01", "Cash-Saihat", "120")
_p("I02", "Cash-Saihat", "50")
_p("I02", "Card-SA", "60")
_p("I05", "Cash-Saihat", "-23")
_p("I06", "Cash-Saihat", "120")
_p("I06", "Card-SA", "80")
_p("I07", "Card", "40")
_p("I08", "Cash-Saihat", "10")
_p("I09", "Cash-Saihat", "999")
PAYMENTS = list(_pay)

ENTRIES = [
    ("PE1", 1, "Receive", "Mada", dt.date(2026, 1, 12), "Customer", "Acme", D("150"), None, MOD),
    ("PE2", 1, "Receive", "Cash-Saihat", DAY, "Customer", "Acme", D("125"), None, MOD),
    ("PE3", 1, "Receive", "Card-SA", DAY, "Customer", "Acme", D("70"), None, MOD),
]

REFERENCES = [
    ("R1", "PE1", 1, "Sales Invoice", "I03", D("150"), None, None),
    ("R2", "PE2", 1, "Sales Invoice", "I06", D("100"), "Sales Order", "SO1"),
    ("R3", "PE2", 2, "Sales Order", "SO1", D("25"), None, None),
    ("R4", "PE3", 1, "Sales Order", "SO2", D("70"), None, None),
]

ORDERS = [
    ("SO1", "Acme", "WH-S", DAY, 1, D("125")),
    ("SO2", "Acme", "WH-S", DAY, 1, D("70")),
]

MODES = [
    ("Cash-Saihat", "Cash", 1),
    ("Card-SA", "Bank", 1),
    ("Card", "Bank", 1),
    ("Mada", "Bank", 1),
]

PROFILES = [("Saihat", "WH-S", "Co", 0)]
USERS = [("Saihat", "u1")]


def golden_sources(spark, invoices=None, payments=None, entries=None, references=None, orders=None, modes=None, profiles=None) -> Sources:
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    return Sources(
        sales_invoice=df(INVOICES if invoices is None else invoices, schemas.SALES_INVOICE),
        invoice_payment=df(PAYMENTS if payments is None else payments, schemas.INVOICE_PAYMENT),
        payment_entry=df(ENTRIES if entries is None else entries, schemas.PAYMENT_ENTRY),
        payment_reference=df(REFERENCES if references is None else references, schemas.PAYMENT_REFERENCE),
        sales_order=df(ORDERS if orders is None else orders, schemas.SALES_ORDER),
        mode_of_payment=df(MODES if modes is None else modes, schemas.MODE_OF_PAYMENT),
        pos_profile=df(PROFILES if profiles is None else profiles, schemas.POS_PROFILE),
        pos_profile_user=df(USERS, schemas.POS_PROFILE_USER),
    )


def tree_dict(df):
    """{group label: (amount, sorted [(detail name, amount)])} and the
    summary {name: amount} of a collected tree."""
    groups, details, summary = {}, {}, {}
    for r in df.collect():
        if r["section"] > 0:
            summary[r["name"]] = r["amount"]
        elif r["indent"] == 0:
            groups[r["name"]] = r["amount"]
        else:
            details.setdefault(r["parent"], []).append((r["name"], r["amount"]))
    out = {g: (a, sorted(details.get(g, []))) for g, a in groups.items()}
    return out, summary
