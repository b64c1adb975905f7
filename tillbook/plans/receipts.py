"""Printed receipts of the allocation and precedence reports, as lines of text.

A receipt opens with three headline figures and then lists the report's tree.
``branch_day_receipts`` prints one per report, branch and business day in a single
job, days without sales included; ``receipt`` prints any one branch and range.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.functions.rules import allocation_is_return, money, nz
from tillbook.operators.ordering import positions
from tillbook.operators.scope import date_grid, explode_business_days
from tillbook.plans import allocation as AL
from tillbook.plans import daily as D
from tillbook.plans import precedence as PR
from tillbook.plans import tree as T
from tillbook.session import materialize
from tillbook.sources.tables import Sources

# Headline name and the section of the summary row that holds its figure.
HEADLINES = (("Total Sales (With VAT)", 5), ("Total Cash", 1), ("Total Card", 2))
LINE_COLUMNS = ["line_no", "name", "amount_text", "row_class"]


def amount_text(amount: Column | str = "amount") -> Column:
    """Two decimals, no thousands separators, NULL as 0."""
    return money(nz(amount)).cast("string")


def row_class(rule: str) -> Column:
    """How a tree row is set in print.  Only the allocation receipt sets its
    summary rows apart."""
    summary = F.lit("parent") if rule == "precedence" else F.when(F.col("name").contains("VAT"), "summary").otherwise("")
    return F.when(F.col("section") > 0, summary).when(F.col("indent") == 0, "parent").otherwise("child")


def tree_lines(tree: DataFrame, rule: str, keys: Sequence[str] = ()) -> DataFrame:
    """Tree rows as lines with what they are sorted by, headlines first."""
    label = F.lower("group_label") if rule == "precedence" else F.col("group_label")
    lines = tree.select(
        *keys, "section", label.alias("_group"), "group_label", "indent", "name", "amount", row_class(rule).alias("row_class")
    )
    at = F.create_map(*[F.lit(x) for i, (_, section) in enumerate(HEADLINES) for x in (section, i - len(HEADLINES))])
    names = F.create_map(*[F.lit(x) for name, section in HEADLINES for x in (section, name)])
    heads = lines.where(F.col("section").isin(*[s for _, s in HEADLINES])).withColumns(
        {"name": names[F.col("section")], "section": at[F.col("section")], "row_class": F.lit("top-summary")}
    )
    return heads.unionByName(lines)


def numbered(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    order = [F.col(c) for c in ("section", "_group", "group_label", "indent", "name", "amount")]
    return positions(lines, order, keys, "line_no").select(*keys, "line_no", "name", amount_text().alias("amount_text"), "row_class")


def receipt(src: Sources, report: str, branch: str, from_date=None, to_date=None, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """The receipt of one report ('allocation' or 'precedence') for a branch and
    range of business days; a missing date is today."""
    build = {"allocation": AL.report_allocation, "precedence": PR.report_precedence}[report]
    today = dt.date.today()
    tree = build(src, from_date or today, to_date or today, branch, cfg, ordered=False)
    return numbered(tree_lines(tree, report))


def _tree(groups: DataFrame, details: DataFrame, days: DataFrame, rule: str, cfg: Settings) -> DataFrame:
    """The trees of all ``days`` (branch and business day) at once."""
    keys = D.KEYS
    figures = days.join(T.summary_figures(groups, rule, keys, cfg), list(keys), "left").fillna(0)
    summary = T.summary_tree_rows(T.summary_rows(figures, keys, cfg), keys)
    rows = T.group_tree_rows(groups, keys).unionByName(T.detail_tree_rows(details, keys))
    return rows.join(days, list(keys), "left_semi").unionByName(summary)


def branch_day_receipts(src: Sources, from_date=D.DEFAULT_FROM, to_date=D.DEFAULT_TO, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """A receipt per report, enabled branch and business day."""
    enabled = src.profiles().where(F.col("disabled") == 0).select(F.col("branch").alias("pos_profile"))
    days = date_grid(enabled, from_date, to_date)

    invoices = D.stored_money(src, from_date, to_date)
    lines = D.allocation_lines_by_day(src, from_date, to_date, cfg, invoices)
    is_return = allocation_is_return(F.col("label")).alias("is_return")
    details = lines.select(*D.KEYS, F.col("label").alias("group_label"), "name", "invoice", "amount", is_return)
    allocation = _tree(AL.allocation_groups(lines, D.KEYS), details, days, "allocation", cfg)

    scope = explode_business_days(invoices, from_date, to_date, cfg.precedence_cutoff)
    rows = materialize(PR.precedence_rows(src, scope, D.KEYS, cfg), "precedence-rows-by-day")
    groups = materialize(PR.precedence_groups(rows, D.KEYS), "precedence-groups-by-day")
    precedence = _tree(groups, PR.precedence_details(rows, groups, D.KEYS, cfg), days, "precedence", cfg)

    keys = ("report", *D.KEYS)
    trees = [
        tree_lines(tree, rule, D.KEYS).withColumn("report", F.lit(rule))
        for rule, tree in (("allocation", allocation), ("precedence", precedence))
    ]
    return numbered(trees[0].unionByName(trees[1]), keys)
