"""Taking decisions about rows back to the documents they are about, and long
texts in parts."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` in one, so that names added beside it cannot
    clash with them; unpack with ``select("doc.*")``."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, sha: Column) -> DataFrame:
    """The rows of ``docs`` named by ``kept``, which holds ``kept_id`` and
    ``kept_sha``, the value of ``sha`` for that row.  Of rows that share both,
    one is kept."""
    copies = Window.partitionBy("id", "sha").orderBy(F.lit(1))
    return (
        docs.select(packed(docs), F.col(id_col).alias("id"), sha.alias("sha"))
        .join(kept, (F.col("sha") == F.col("kept_sha")) & F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
        .withColumn("copy", F.row_number().over(copies))
        .where("copy = 1")
        .select("doc.*")
    )


def text_parts(text: str | None, size: int = 1 << 20) -> Iterator[str]:
    """A text in parts of about ``size`` characters, cut behind ASCII white space,
    so that lists of its words need little memory at a time."""
    text, start = text or "", 0
    while len(text) - start > size and (cut := re.compile("[ \t-\r]").search(text, start + size)):
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]
