"""Which invoices a report looks at.

Filters on dates come in two forms.  Calendar ranges test ``posting_date``.
Business days run from a cutoff hour to the same hour next day with both
ends included, so an invoice exactly on the cutoff belongs to two adjoining
days.  Business-day filters also bound ``posting_date`` (a time of day is
under 24 hours), which lets Spark prune Parquet row groups and partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = "dt.date | str | None"


def as_date(d) -> dt.date | None:
    if d is None or d == "":
        return None
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def submitted_only(df: DataFrame) -> DataFrame:
    """Keep submitted documents (``docstatus`` 1)."""
    return df.where(F.col("docstatus") == 1)


def pos_invoices_only(df: DataFrame) -> DataFrame:
    """Keep invoices raised at the till."""
    return df.where(F.col("is_pos") == 1)


def one_branch(df: DataFrame, branch: str | None, col: str = "pos_profile") -> DataFrame:
    """Keep one branch, compared exactly; no branch keeps nothing."""
    if branch is None or branch == "":
        return df.where(F.lit(False))
    return df.where(F.col(col) == F.lit(branch))


def parse_branches(branches: str | Iterable[str] | None) -> list[str]:
    """A list, or one comma-separated string; items are trimmed and blanks
    dropped.  An empty result means every branch."""
    if branches is None:
        return []
    items = branches.split(",") if isinstance(branches, str) else list(branches)
    out = []
    for b in items:
        if b is None:
            continue
        b = str(b).strip()
        if b and b not in out:
            out.append(b)
    return out


def many_branches(df: DataFrame, branches, col: str = "pos_profile") -> DataFrame:
    """Keep the listed branches; an empty list keeps all, NULL included."""
    names = parse_branches(branches)
    if not names:
        return df
    return df.where(F.col(col).isin(*names))


def candidate_versions(branches: list[str] | None, from_date, to_date, extra_days: int = 0, any_state: bool = False) -> Column | None:
    """A condition on raw invoice versions that the current version of every
    invoice a report keeps must meet: submitted (unless ``any_state``), in ``branches`` (None: any
    branch; an empty list: none) and posted from ``from_date`` to
    ``to_date`` plus ``extra_days`` (no date test when either is missing).

    Since the current version meets it, every kept invoice has at least one
    version that does; ``Sources.invoices(where=...)`` uses this to pick
    current versions among those names only.  The condition is on plain
    columns, so it reaches the Parquet scan.  Returns None when neither
    branches nor dates are given."""
    f, t = as_date(from_date), as_date(to_date)
    dated = f is not None and t is not None
    if branches is None and not dated:
        return None
    conds = [] if any_state else [F.col("docstatus") == 1]
    if branches is not None:
        conds.append(F.col("pos_profile").isin(*branches) if branches else F.lit(False))
    if dated:
        conds.append(F.col("posting_date").between(F.lit(f), F.lit(t + dt.timedelta(days=extra_days))))
    return reduce(lambda a, b: a & b, conds)


def calendar_range(df: DataFrame, from_date, to_date, col: str = "posting_date") -> DataFrame:
    """Inclusive calendar range; with either date missing, keep all."""
    f, t = as_date(from_date), as_date(to_date)
    if f is None or t is None:
        return df
    return df.where(F.col(col).between(F.lit(f), F.lit(t)))


def _cutoff_interval(cutoff: str) -> Column:
    return F.expr(f"INTERVAL '{cutoff}' HOUR TO SECOND")


def business_window(from_date, to_date, cutoff: str) -> tuple[dt.datetime, dt.datetime]:
    f, t = as_date(from_date), as_date(to_date)
    h, m, s = (int(x) for x in cutoff.split(":"))
    off = dt.timedelta(hours=h, minutes=m, seconds=s)
    start = dt.datetime.combine(f, dt.time()) + off
    end = dt.datetime.combine(t + dt.timedelta(days=1), dt.time()) + off
    return start, end


def business_day_range(df: DataFrame, from_date, to_date, cutoff: str, ts: str = "posting_ts", date_col: str = "posting_date") -> DataFrame:
    """Posting timestamp from ``from_date`` at the cutoff to ``to_date`` + 1
    day at the cutoff, both ends included.  Skipped when a date is missing."""
    f, t = as_date(from_date), as_date(to_date)
    if f is None or t is None:
        return df
    start, end = business_window(f, t, cutoff)
    return df.where(
        F.col(date_col).between(F.lit(f), F.lit(t + dt.timedelta(days=1)))
        & F.col(ts).between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    )


def business_dates(ts: Column, cutoff: str) -> Column:
    """Array of the business days a timestamp belongs to: one day, or two
    when it falls exactly on the cutoff (it closes one day and opens the
    next)."""
    shifted = ts - _cutoff_interval(cutoff)
    d = shifted.cast("date")
    on_edge = shifted == d.cast("timestamp_ntz")
    return F.when(ts.isNull(), F.array().cast("array<date>")).when(on_edge, F.array(d, F.date_sub(d, 1))).otherwise(F.array(d))


def explode_business_days(df: DataFrame, from_date, to_date, cutoff: str, ts: str = "posting_ts", date_col: str = "posting_date", out: str = "business_date") -> DataFrame:
    """One row per (row, business day) for days in [from_date, to_date]."""
    f, t = as_date(from_date), as_date(to_date)
    df = df.where(F.col(date_col).between(F.lit(f), F.lit(t + dt.timedelta(days=1))))
    return df.withColumn(out, F.explode(business_dates(F.col(ts), cutoff))).where(F.col(out).between(F.lit(f), F.lit(t)))


def date_grid(df: DataFrame, from_date, to_date, out: str = "business_date") -> DataFrame:
    """Each row of a small dimension (such as branches) once per day of the
    range.  The range is a parameter, so the grid is rows x days."""
    f, t = as_date(from_date), as_date(to_date)
    return df.withColumn(out, F.explode(F.sequence(F.lit(f), F.lit(t), F.expr("INTERVAL 1 DAY"))))
