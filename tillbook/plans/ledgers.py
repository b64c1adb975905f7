"""Ledgers: one wide row per invoice spreading its total over walk-in, home
and aggregator cash and card columns.

Every per-invoice fact about payments (card sums, cash flags, known-mode
flags) comes from a single conditional aggregate over the payment rows,
instead of one correlated sub-query per fact, and joins back to invoices on
the invoice key.  The branch ledger's mode map is a literal table from the
settings (a handful of rows) and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.functions.rules import (
    cash_by_name,
    entry_tender_class,
    is_home_customer,
    is_walkin,
    money,
    nz,
    zero,
)
from tillbook.operators.scope import (
    business_day_range,
    calendar_range,
    candidate_versions,
    many_branches,
    parse_branches,
    submitted_only,
)
from tillbook.operators.tenders import scoped_invoice_references, scoped_payments
from tillbook.session import materialize
from tillbook.sources.tables import Sources

DEFAULT_FROM = "2026-01-01"
DEFAULT_TO = "2026-03-31"

BASIC_COLUMNS = [
    "posting_date", "pos_profile", "invoice", "grand_total", "walkin_cash", "walkin_card",
    "home_cash", "home_card", "hunger_station", "keeta", "jahez", "to_you",
]
BRANCH_COLUMNS = [
    "posting_date", "pos_profile", "invoice", "grand_total", "walkin_cash", "walkin_card",
    "home_cash", "home_card", "home_credit", "hunger_station", "keeta", "jahez", "to_you",
]
MONEY_COLUMNS = ["grand_total", "walkin_cash", "walkin_card", "home_cash", "home_card", "home_credit",
                 "hunger_station", "keeta", "jahez", "to_you"]


def aggregator_columns(cfg: Settings = DEFAULT_SETTINGS) -> list:
    """One column per aggregator: the invoice total when the customer is
    exactly that aggregator, else 0."""
    return [
        money(F.when(F.col("customer") == F.lit(cust), F.col("grand_total")).otherwise(zero())).alias(col)
        for cust, col in cfg.aggregator_columns
    ]


# -- basic ledger -------------------------------------------------------------

def basic_scope(src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, branches=None) -> DataFrame:
    wanted = candidate_versions(parse_branches(branches) or None, from_date, to_date)
    inv = many_branches(submitted_only(src.invoices(wanted)), branches)
    return calendar_range(inv, from_date, to_date)


def basic_payment_facts(src: Sources, scope: DataFrame) -> DataFrame:
    """Per scoped invoice: ``card`` = rows in mode exactly 'Card' (NULL when
    none) and ``has_cash`` = a row whose mode starts with 'Cash'."""
    p = scoped_payments(src, scope)
    return p.groupBy("invoice").agg(
        F.sum(F.when(F.col("mode_of_payment") == "Card", F.col("amount"))).alias("card"),
        F.bool_or(cash_by_name("mode_of_payment")).alias("has_cash"),
    )


def ledger_cash_card(src: Sources, scope: DataFrame, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    facts = basic_payment_facts(src, scope)
    inv = scope.join(facts, scope["name"] == facts["invoice"], "left").drop("invoice")
    card = nz("card")
    has_cash = F.coalesce(F.col("has_cash"), F.lit(False))
    residual = F.col("paid") - F.col("change") - card
    walk, home = is_walkin("customer", cfg), is_home_customer("customer", cfg)
    return inv.select(
        "*",
        money(F.when(walk & has_cash, residual).otherwise(zero())).alias("walkin_cash"),
        money(F.when(walk, card).otherwise(zero())).alias("walkin_card"),
        money(F.when(home & has_cash, residual).otherwise(zero())).alias("home_cash"),
        money(F.when(home, card).otherwise(zero())).alias("home_card"),
    )


def report_ledger_basic(src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, branches=None, cfg: Settings = DEFAULT_SETTINGS, ordered: bool = True) -> DataFrame:
    scope = materialize(basic_scope(src, from_date, to_date, branches), "ledger-basic-scope")
    led = ledger_cash_card(src, scope, cfg).select(
        "posting_date", "pos_profile", F.col("name").alias("invoice"), "grand_total",
        "walkin_cash", "walkin_card", "home_cash", "home_card", *aggregator_columns(cfg),
    )
    if ordered:
        led = led.orderBy(F.col("posting_date").desc(), F.col("invoice").desc())
    return led


# -- branch ledger ------------------------------------------------------------

def branch_mode_map(spark: SparkSession, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """(branch, mode, class) rows from the settings; fixed size, broadcast."""
    rows = [(b, m, "cash") for b, m in cfg.branch_cash_mode] + [(b, m, "card") for b, m in cfg.branch_card_modes]
    return F.broadcast(spark.createDataFrame(rows, "map_branch string, map_mode string, map_class string"))


def branch_scope(src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, branches=None, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    wanted = candidate_versions(parse_branches(branches) or None, from_date, to_date, extra_days=1)
    inv = many_branches(submitted_only(src.invoices(wanted)), branches)
    return business_day_range(inv, from_date, to_date, cfg.ledger_cutoff)


def branch_payment_facts(src: Sources, scope: DataFrame, keys=(), cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per scoped invoice, from one pass over its payment rows:
    ``card`` (rows in a card mode of the invoice's branch; NULL when none),
    ``cash_by_branch`` (a row in the branch's cash mode), ``cash_by_prefix``
    (a row whose mode starts with 'Cash') and ``known`` (a row in any
    branch's known mode)."""
    spark = scope.sparkSession
    p = scoped_payments(src, scope.withColumn("branch", F.col("pos_profile")), [*keys, "branch"])
    mm = branch_mode_map(spark, cfg)
    p = p.join(mm, (p["branch"] == mm["map_branch"]) & (p["mode_of_payment"] == mm["map_mode"]), "left")
    return p.groupBy(*keys, "invoice").agg(
        F.sum(F.when(F.col("map_class") == "card", F.col("amount"))).alias("card"),
        F.bool_or(F.coalesce(F.col("map_class") == "cash", F.lit(False))).alias("cash_by_branch"),
        F.bool_or(cash_by_name("mode_of_payment")).alias("cash_by_prefix"),
        F.bool_or(F.coalesce(F.col("mode_of_payment").isin(*cfg.known_modes), F.lit(False))).alias("known"),
    )


def entry_rollup(refs: DataFrame, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Per ``invoice`` of the allocations ``refs``: total allocated by submitted
    entries and one tender class from the greatest entry mode name (ignoring
    case, ties by code points); NULL class when every mode is NULL."""
    greatest = F.max(F.when(F.col("entry_mode").isNotNull(), F.struct(F.lower("entry_mode").alias("k"), F.col("entry_mode").alias("m"))))
    g = refs.groupBy("invoice").agg(
        money(F.sum("allocated_amount")).alias("amount"), greatest.alias("_top")
    )
    return g.select("invoice", entry_tender_class(F.col("_top.m"), cfg).alias("class"), "amount")


def invoice_totals_left(src: Sources, scope: DataFrame, keys=(), cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Scoped invoices with their payment facts and entry rollup attached
    (NULL where they have none); one row per scoped invoice."""
    facts = branch_payment_facts(src, scope, keys, cfg)
    refs = scoped_invoice_references(src, scope.select("name").distinct())
    roll = entry_rollup(refs, cfg).select("invoice", F.col("class").alias("entry_class"), F.col("amount").alias("entry_amount"), F.lit(True).alias("has_entry"))
    inv = scope.withColumnRenamed("name", "invoice")
    return inv.join(facts, [*keys, "invoice"], "left").join(roll, "invoice", "left")


def branch_splits(joined: DataFrame, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    card = nz("card")
    cash_branch = F.coalesce(F.col("cash_by_branch"), F.lit(False))
    known = F.coalesce(F.col("known"), F.lit(False))
    has_entry = F.coalesce(F.col("has_entry"), F.lit(False))
    residual = F.col("paid") - F.col("change") - card
    walk, home = is_walkin("customer", cfg), is_home_customer("customer", cfg)
    entry_or_total = F.when(has_entry, F.col("entry_amount")).otherwise(F.col("grand_total"))
    home_cash = F.when(
        home & (cash_branch | F.coalesce(F.col("entry_class") == "Cash", F.lit(False))),
        F.when(card > 0, residual).otherwise(entry_or_total),
    ).otherwise(zero())
    home_card = F.when(
        home & ((card > 0) | F.coalesce(F.col("entry_class") == "Card", F.lit(False))),
        F.when(card > 0, card).otherwise(entry_or_total),
    ).otherwise(zero())
    home_credit = F.when(home & ~known & ~has_entry, F.col("grand_total")).otherwise(zero())
    return joined.select(
        "*",
        money(F.when(walk & cash_branch, residual).otherwise(zero())).alias("walkin_cash"),
        money(F.when(walk, card).otherwise(zero())).alias("walkin_card"),
        money(home_cash).alias("home_cash"),
        money(home_card).alias("home_card"),
        money(home_credit).alias("home_credit"),
    )


def ledger_branch_rows(src: Sources, scope: DataFrame, keys=(), cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    led = branch_splits(invoice_totals_left(src, scope, keys, cfg), cfg)
    return led.select(*keys, "posting_ts", *[c for c in BRANCH_COLUMNS if c not in ("hunger_station", "keeta", "jahez", "to_you")], *aggregator_columns(cfg))


def report_ledger_branch(src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, branches=None, cfg: Settings = DEFAULT_SETTINGS, ordered: bool = True) -> DataFrame:
    scope = materialize(branch_scope(src, from_date, to_date, branches, cfg), "ledger-branch-scope")
    led = ledger_branch_rows(src, scope, (), cfg)
    if ordered:
        led = led.orderBy(F.col("posting_ts").desc(), F.col("invoice").desc())
    return led.select(*BRANCH_COLUMNS)


def ledger_totals(ledger: DataFrame, label: str) -> DataFrame:
    """Totals row of a ledger: the sum of every money column, 0 when empty;
    a column the ledger lacks is NULL."""
    aggs = []
    for c in MONEY_COLUMNS:
        if c in ledger.columns:
            aggs.append(money(F.coalesce(F.sum(c), zero())).alias(c))
        else:
            aggs.append(F.lit(None).cast("decimal(18,2)").alias(c))
    return ledger.agg(*aggs).select(F.lit(label).alias("ledger"), *MONEY_COLUMNS)
