"""Precedence rules: an invoice's entries beat its till payments, which
beat credit, over 04:00 business days for one branch.

Each invoice is paired with every combination of its till modes and entry
modes (joined on the invoice alone), so an entry amount repeats once per
till mode; that repetition is part of the report's answer and is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.functions.rules import (
    group_label,
    label_channel,
    label_is_return_suffix,
    label_mode_only,
    money,
    sales_channel,
    strict_channel,
)
from tillbook.operators.scope import business_day_range, candidate_versions, one_branch, submitted_only
from tillbook.operators.tenders import by_mode, with_money
from tillbook.plans import tree as T
from tillbook.session import materialize
from tillbook.sources.tables import Sources

DEFAULT_FROM = "2026-01-01"
DEFAULT_TO = "2026-03-31"
DEFAULT_BRANCH = "Saihat"


def precedence_scope(
    src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, branch=DEFAULT_BRANCH, cfg: Settings = DEFAULT_SETTINGS, invoices: DataFrame | None = None
) -> DataFrame:
    """Submitted invoices of the branch over 04:00 business days, from the current
    ``invoices`` if the caller has them."""
    if invoices is None:
        invoices = src.invoices(candidate_versions([branch] if branch else [], from_date, to_date, extra_days=1))
    inv = one_branch(submitted_only(invoices), branch)
    return business_day_range(inv, from_date, to_date, cfg.precedence_cutoff)


def invoice_dual_tenders(src: Sources, scope: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every (till mode, entry mode) pair of each scoped invoice; a side with
    no rows contributes one NULL row."""
    both = with_money(src, scope).withColumn("_pos", F.explode_outer(by_mode(F.col("payments"))))
    both = both.withColumn("_entry", F.explode_outer(by_mode(F.col("allocations"))))
    return both.select(
        *keys, F.col("name").alias("invoice"), "customer", "is_return", "grand_total", "change",
        F.col("_pos.mode").alias("pos_mode"), F.col("_pos.amount").alias("pos_amount"),
        F.col("_entry.mode").alias("entry_mode"), F.col("_entry.amount").alias("entry_amount"),
    )


def precedence_amounts(src: Sources, dual: DataFrame, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Label mode and value of each pair: entry amount first; else the till
    amount less change when the till mode's type is Cash (no floor, returns
    too); else the till amount; else the invoice total."""
    modes = src.modes().select(F.col("mode").alias("pos_mode"), F.col("type").alias("pos_type"))
    d = dual.join(modes, "pos_mode", "left")
    amount = (
        F.when(F.col("entry_amount").isNotNull(), F.col("entry_amount"))
        .when(F.col("pos_type") == "Cash", F.col("pos_amount") - F.col("change"))
        .when(F.col("pos_amount").isNotNull(), F.col("pos_amount"))
        .otherwise(F.col("grand_total"))
    )
    label_mode = F.coalesce(F.col("entry_mode"), F.col("pos_mode"))
    return d.withColumn("label_mode", label_mode).withColumn("amount", money(amount)).drop("pos_type")


def precedence_rows(src: Sources, scope: DataFrame, keys: Sequence[str] = (), cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    rows = precedence_amounts(src, invoice_dual_tenders(src, scope, keys), cfg)
    channel = sales_channel("customer", cfg)
    return rows.withColumn("label", group_label(channel, F.col("label_mode"), F.col("is_return"), cfg))


def precedence_groups(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    g = rows.groupBy(*keys, F.col("label").alias("group_label")).agg(money(F.sum("amount")).alias("amount"))
    return g.withColumn("is_return", label_is_return_suffix(F.col("group_label")))


def precedence_details(rows: DataFrame, groups: DataFrame, keys: Sequence[str] = (), cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Invoices under each group: pairs of the group's channel (NULL
    customers in none) and return flag whose entry mode or till mode equals
    the label's last segment ('Credit Sale': both NULL), summed per invoice.
    Each pair is expanded to its distinct modes and joined to the small
    group table by equality; zero and NULL sums are dropped."""
    match_modes = F.when(
        F.col("entry_mode").isNull() & F.col("pos_mode").isNull(), F.array(F.lit(cfg.credit_label))
    ).otherwise(F.array_distinct(F.array_compact(F.array(F.col("entry_mode"), F.col("pos_mode")))))
    cands = rows.select(
        *keys,
        "invoice",
        strict_channel("customer", cfg).alias("channel"),
        "is_return",
        "amount",
        F.explode(match_modes).alias("match_mode"),
        (F.col("entry_mode").isNull() & F.col("pos_mode").isNull()).alias("no_mode"),
    )
    per_inv = cands.groupBy(*keys, "channel", "is_return", "match_mode", "no_mode", "invoice").agg(F.sum("amount").alias("amount"))
    g = groups.select(
        *keys,
        "group_label",
        F.col("is_return").alias("g_is_return"),
        label_channel(F.col("group_label")).alias("g_channel"),
        label_mode_only(F.col("group_label")).alias("mode_only"),
    )
    cond = [per_inv[k] == g[k] for k in keys] + [
        per_inv["channel"] == g["g_channel"],
        per_inv["is_return"] == g["g_is_return"],
        per_inv["match_mode"] == g["mode_only"],
        # 'Credit Sale' groups take only pairs with neither mode; a real mode
        # literally named like the credit label never stands in for it.
        (g["mode_only"] != F.lit(cfg.credit_label)) | per_inv["no_mode"],
    ]
    joined = per_inv.join(g, cond, "inner")
    det = joined.groupBy(*[per_inv[k] for k in keys], "group_label", "g_is_return", "invoice").agg(F.sum("amount").alias("amount"))
    det = det.where(F.col("amount").isNotNull() & (F.col("amount") != 0))
    return det.select(*keys, "group_label", "invoice", F.col("invoice").alias("name"), money(F.col("amount")).alias("amount"), F.col("g_is_return").alias("is_return"))


def report_precedence(src: Sources, from_date=DEFAULT_FROM, to_date=DEFAULT_TO, branch=DEFAULT_BRANCH, cfg: Settings = DEFAULT_SETTINGS, ordered: bool = True) -> DataFrame:
    scope = materialize(precedence_scope(src, from_date, to_date, branch, cfg), "precedence-scope")
    rows = materialize(precedence_rows(src, scope, (), cfg), "precedence-rows")
    groups = precedence_groups(rows)
    details = precedence_details(rows, groups, (), cfg)
    summary = T.summary_rows(T.summary_figures(groups, "precedence", (), cfg), (), cfg)
    return T.assemble_tree(groups, details, summary, "precedence", ordered)
