"""Tree reports: group rows, their detail rows and the five summary rows.

A tree is one flat DataFrame with ``name, amount, invoice, parent, indent,
section, group_label, is_return``.  ``section`` 0 holds groups (indent 0)
and their details (indent 1); sections 1 to 5 are the summary rows in their
fixed order.  Summary figures are computed from group sums, never from
detail rows, since details need not add up to their groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.functions.rules import (
    allocation_tail,
    label_channel,
    label_mode_only,
    money,
    vat_of,
    zero,
)

TREE_COLUMNS = ["name", "amount", "invoice", "parent", "indent", "section", "group_label", "is_return"]

# How each rule set classes a group as cash or card from its label text.
CASH_CARD_RULES = ("allocation", "precedence", "residual")


def _cash_card_flags(label: Column, rule: str, cfg: Settings) -> tuple[Column, Column]:
    eligible = label_channel(label).isin(cfg.counter_channel, cfg.home_channel)
    if rule == "allocation":
        tail = allocation_tail(label)
        cash = tail.contains("Cash")
        card = ~cash & ~tail.contains("Sales Advance") & (tail != F.lit(cfg.credit_label))
    elif rule == "precedence":
        tail = label_mode_only(label)
        cash = tail.contains("Cash")
        card = ~cash & (tail != F.lit(cfg.credit_label))
    elif rule == "residual":
        tail = label_mode_only(label)
        cash = tail.startswith("Cash")
        card = ~cash & (tail != F.lit(cfg.credit_label))
    else:
        raise ValueError(f"unknown cash/card rule {rule!r}")
    return eligible & cash, eligible & card


def summary_figures(groups: DataFrame, rule: str, keys: Sequence[str] = (), cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Cash, card, total without VAT, VAT and total from group rows
    (``group_label``, ``amount``), per ``keys``.  With no keys this is one
    row even for an empty report, all 0."""
    cash, card = _cash_card_flags(F.col("group_label"), rule, cfg)
    aggs = [
        F.sum(F.when(cash, F.col("amount"))).alias("total_cash"),
        F.sum(F.when(card, F.col("amount"))).alias("total_card"),
        F.sum("amount").alias("total"),
    ]
    out = groups.groupBy(*keys).agg(*aggs) if keys else groups.agg(*aggs)
    out = out.select(
        *keys,
        money(F.coalesce(F.col("total_cash"), zero())).alias("total_cash"),
        money(F.coalesce(F.col("total_card"), zero())).alias("total_card"),
        money(F.coalesce(F.col("total"), zero())).alias("total"),
    )
    out = out.withColumn("total_vat", vat_of(F.col("total"), cfg))
    return out.select(
        *keys,
        "total_cash",
        "total_card",
        money(F.col("total") - F.col("total_vat")).alias("total_wo_vat"),
        "total_vat",
        "total",
    )


def summary_rows(figures: DataFrame, keys: Sequence[str] = (), cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The five summary rows (section 1 to 5) from ``summary_figures``."""
    names = cfg.summary_names
    cols = ["total_cash", "total_card", "total_wo_vat", "total_vat", "total"]
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("section"), F.lit(n).alias("name"), F.col(c).alias("amount"))
        for i, (n, c) in enumerate(zip(names, cols))
    ])
    return figures.select(*keys, F.inline(rows))


def group_tree_rows(groups: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Group rows (``group_label``, ``amount``, ``is_return``) as tree rows."""
    return groups.select(
        *keys,
        F.col("group_label").alias("name"),
        money(F.col("amount")).alias("amount"),
        F.lit(None).cast("string").alias("invoice"),
        F.lit(None).cast("string").alias("parent"),
        F.lit(0).alias("indent"),
        F.lit(0).alias("section"),
        "group_label",
        F.col("is_return").cast("int").alias("is_return"),
    )


def detail_tree_rows(details: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Detail rows (``group_label``, ``name``, ``invoice``, ``amount``,
    ``is_return``) as tree rows under their group."""
    return details.select(
        *keys,
        F.col("name"),
        money(F.col("amount")).alias("amount"),
        F.col("invoice"),
        F.col("group_label").alias("parent"),
        F.lit(1).alias("indent"),
        F.lit(0).alias("section"),
        "group_label",
        F.col("is_return").cast("int").alias("is_return"),
    )


def summary_tree_rows(summary: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return summary.select(
        *keys,
        "name",
        money(F.col("amount")).alias("amount"),
        F.lit(None).cast("string").alias("invoice"),
        F.lit(None).cast("string").alias("parent"),
        F.lit(0).alias("indent"),
        F.col("section").cast("int").alias("section"),
        F.lit(None).cast("string").alias("group_label"),
        F.lit(0).alias("is_return"),
    )


def group_order(rule: str) -> list[Column]:
    """Sort keys for group labels: code points for allocation; ignoring case
    (ties by code points) for precedence and residual; sales before returns
    for the till-only report."""
    g = F.col("group_label")
    if rule == "allocation":
        return [g]
    if rule == "pos_only":
        return [F.col("is_return"), g]
    return [F.lower(g), g]


def tree_order(rule: str) -> list[Column]:
    """Full tree order: groups in ``group_order``, each followed by its
    details by name then amount, then the summary rows by section."""
    return [F.col("section"), *group_order(rule), F.col("indent"), F.col("name"), F.col("amount")]


def assemble_tree(groups: DataFrame, details: DataFrame, summary: DataFrame | None, rule: str, ordered: bool = True) -> DataFrame:
    parts = [group_tree_rows(groups), detail_tree_rows(details)]
    if summary is not None:
        parts.append(summary_tree_rows(summary))
    tree = parts[0]
    for p in parts[1:]:
        tree = tree.unionByName(p)
    tree = tree.select(*TREE_COLUMNS)
    if ordered:
        tree = tree.orderBy(*tree_order(rule))
    return tree
