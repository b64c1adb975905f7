"""Business rules as Spark column expressions.

Every function returns a ``Column`` so the rules stay inside whole-stage
code generation; none of them needs a Python UDF.  The rules deliberately
differ between reports (cash is decided by mode type, by name prefix, by
substring or by branch), so each report picks the rule it needs by name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.schemas import MONEY

__all__ = [
    "money",
    "zero",
    "nz",
    "posting_ts",
    "sales_channel",
    "sales_channel_legacy",
    "detail_channel_match",
    "is_walkin",
    "is_home_customer",
    "starts_with_ci",
    "cash_by_name",
    "entry_tender_class",
    "group_label",
    "allocation_label",
    "return_sign",
    "label_channel",
    "label_mode_only",
    "label_is_return_suffix",
    "allocation_tail",
    "allocation_is_return",
    "vat_of",
    "strict_channel",
]


def money(c: Column) -> Column:
    """Cast to the reports' money type, DECIMAL(18,2)."""
    return c.cast(MONEY)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def nz(c: Column | str) -> Column:
    """Money with NULL read as 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, zero())


def posting_ts(date_col: str = "posting_date", time_col: str = "posting_time") -> Column:
    """Posting date at posting time, as a zone-free timestamp.

    Times are ``H:MM:SS`` with an optional fraction kept to the microsecond.
    A time that does not parse, or is 24:00:00 or later, gives NULL.
    """
    text = F.concat(F.col(date_col).cast("string"), F.lit(" "), F.trim(F.col(time_col)))
    shaped = F.col(time_col).rlike(r"^\s*\d{1,2}:\d{2}:\d{2}(\.\d{1,6})?\s*$")
    return F.when(shaped, text.try_cast("timestamp_ntz"))


def _customer(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sales_channel(customer: Column | str = "customer", cfg: Settings = DEFAULT_SETTINGS) -> Column:
    """Aggregators are Online, the walk-in customer is Counter, anyone else
    (a NULL customer too) is Home.  Names compare exactly."""
    c = _customer(customer)
    return (
        F.when(c.isin(*cfg.aggregators), F.lit(cfg.online_channel))
        .when(c == F.lit(cfg.walkin_customer), F.lit(cfg.counter_channel))
        .otherwise(F.lit(cfg.home_channel))
    )


def sales_channel_legacy(customer: Column | str = "customer", cfg: Settings = DEFAULT_SETTINGS) -> Column:
    """Older rule of the till-only report: the home-sales customer is Home,
    walk-ins are Counter, everyone else (NULL too) is Online."""
    c = _customer(customer)
    return (
        F.when(c == F.lit(cfg.home_customer), F.lit(cfg.home_channel))
        .when(c == F.lit(cfg.walkin_customer), F.lit(cfg.counter_channel))
        .otherwise(F.lit(cfg.online_channel))
    )


def is_walkin(customer: Column | str = "customer", cfg: Settings = DEFAULT_SETTINGS) -> Column:
    """True for the walk-in customer; NULL customers give false."""
    return F.coalesce(_customer(customer) == F.lit(cfg.walkin_customer), F.lit(False))


def is_home_customer(customer: Column | str = "customer", cfg: Settings = DEFAULT_SETTINGS) -> Column:
    """Strict home test used by ledgers and drill-downs: a known customer who
    is neither an aggregator nor walk-in.  NULL customers give false."""
    c = _customer(customer)
    others = list(cfg.aggregators) + [cfg.walkin_customer]
    return F.coalesce(c.isNotNull() & ~c.isin(*others), F.lit(False))


def detail_channel_match(channel: Column, customer: Column | str = "customer", cfg: Settings = DEFAULT_SETTINGS) -> Column:
    """Whether a customer belongs to a group's channel for drill-down rows:
    a NULL customer belongs to no channel."""
    c = _customer(customer)
    return F.coalesce(
        F.when(channel == F.lit(cfg.online_channel), c.isin(*cfg.aggregators))
        .when(channel == F.lit(cfg.counter_channel), c == F.lit(cfg.walkin_customer))
        .when(channel == F.lit(cfg.home_channel), is_home_customer(c, cfg))
        .otherwise(F.lit(False)),
        F.lit(False),
    )


def starts_with_ci(c: Column, prefix: str) -> Column:
    """Case-insensitive prefix test (SQL ``LIKE 'prefix%'`` under a
    case-insensitive collation).  NULL stays NULL."""
    return F.lower(c).startswith(prefix.lower())


def cash_by_name(mode: Column | str = "mode_of_payment") -> Column:
    """A mode is cash when its name starts with 'Cash' in any letter case;
    NULL modes are not cash."""
    m = F.col(mode) if isinstance(mode, str) else mode
    return F.coalesce(starts_with_ci(m, "Cash"), F.lit(False))


def entry_tender_class(mode: Column | str, cfg: Settings = DEFAULT_SETTINGS) -> Column:
    """Class an entry mode as 'Cash' or 'Card' by name prefix (any case),
    else keep the name; NULL stays NULL."""
    m = F.col(mode) if isinstance(mode, str) else mode
    cash = None
    for p in cfg.entry_cash_prefixes:
        t = starts_with_ci(m, p)
        cash = t if cash is None else (cash | t)
    card = None
    for p in cfg.entry_card_prefixes:
        t = starts_with_ci(m, p)
        card = t if card is None else (card | t)
    return F.when(cash, F.lit("Cash")).when(card, F.lit("Card")).otherwise(m)


def group_label(channel: Column, mode: Column, is_return: Column, cfg: Settings = DEFAULT_SETTINGS) -> Column:
    """'<channel> - <mode>' with 'Credit Sale' for no mode and ' (Return)'
    appended for returns."""
    base = F.concat(channel, F.lit(" - "), F.coalesce(mode, F.lit(cfg.credit_label)))
    return F.when(is_return == 1, F.concat(base, F.lit(" (Return)"))).otherwise(base)


def allocation_label(channel: Column, is_return: Column, tail: Column) -> Column:
    """'<channel>[ - Return] - <tail>' as the allocation report prints it."""
    return F.when(is_return == 1, F.concat(channel, F.lit(" - Return - "), tail)).otherwise(
        F.concat(channel, F.lit(" - "), tail)
    )


def return_sign(is_return: Column | str = "is_return", total: Column | str = "grand_total") -> Column:
    """-1 for a return stored with a positive total, else +1."""
    r = F.col(is_return) if isinstance(is_return, str) else is_return
    t = F.col(total) if isinstance(total, str) else total
    return F.when((r == 1) & (t > 0), F.lit(-1)).otherwise(F.lit(1))


def label_channel(label: Column) -> Column:
    """First ' - ' segment of a label."""
    return F.substring_index(label, " - ", 1)


def label_mode_only(label: Column) -> Column:
    """Last ' - ' segment of a label with every ' (Return)' removed; this is
    the text drill-downs match payment modes against."""
    return F.replace(F.substring_index(label, " - ", -1), F.lit(" (Return)"), F.lit(""))


def label_is_return_suffix(label: Column) -> Column:
    return F.when(label.endswith(" (Return)"), F.lit(1)).otherwise(F.lit(0))


def _segments_after(label: Column, n: int) -> Column:
    parts = F.split(label, " - ", -1)
    return F.array_join(F.slice(parts, n + 1, F.greatest(F.size(parts) - n, F.lit(0))), " - ")


def allocation_is_return(label: Column) -> Column:
    """1 when the label's second ' - ' segment is 'Return'."""
    parts = F.split(label, " - ", -1)
    return F.when(F.size(parts) >= 2, F.when(F.get(parts, 1) == "Return", 1).otherwise(0)).otherwise(0)


def allocation_tail(label: Column) -> Column:
    """Label segments after the channel, and after a second segment
    'Return', rejoined with ' - '."""
    return F.when(allocation_is_return(label) == 1, _segments_after(label, 2)).otherwise(_segments_after(label, 1))


def vat_of(total: Column, cfg: Settings = DEFAULT_SETTINGS) -> Column:
    """VAT included in a total: total x rate / (1 + rate), to 2 places.

    At 15% this is total x 3 / 23, which never lands on half a cent for a
    whole-cent total, so the rounding mode cannot change the result."""
    rate = cfg.vat_rate
    num, den = rate.as_integer_ratio()
    # rate / (1 + rate) = num / (den + num), kept as exact integers.
    return money(F.bround(total * F.lit(num) / F.lit(den + num), 2))


def strict_channel(customer: Column | str = "customer", cfg: Settings = DEFAULT_SETTINGS) -> Column:
    """Channel used to match invoices to drill-down groups: like
    ``sales_channel`` but a NULL customer belongs to no channel."""
    c = _customer(customer)
    return F.when(c.isNotNull(), sales_channel(c, cfg))
