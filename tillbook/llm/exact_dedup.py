"""Exact duplicates by a tree-merge of sorted digest runs.

Every input partition is a run of digests.  The runs are merged in rounds:
in each round the runs whose numbers agree but for their lowest bits meet,
sorted by digest, and equal neighbours fold into one entry that holds the
surviving row and the size of the group.  A text that fills a third of the
corpus is therefore one entry per run after the first round and never gathers
in one task.  The winners then travel back along the same runs, so the rows
of a hot text stay spread over as many tasks as there are runs.

An entry's 64-bit digest orders the run; entries fold only when the SHA-256
of their whole texts agrees as well.

Texts are equal when they are identical after ``A``-``Z`` are lower-cased; a
null text counts as empty.  Among equal texts the row with the largest id
stays (a null id is smaller than any other); of rows that also share the id
exactly one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.rows import keep_rows
from tillbook.session import materialize

FAN_IN_BITS = 4  # sixteen runs meet in each merge


def folded(text: Column) -> Column:
    """``text`` with only A-Z lower-cased and null as the empty string."""
    text = F.coalesce(text, F.lit(""))
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _merge(runs: DataFrame) -> DataFrame:
    """Fold equal digests inside each run."""
    return runs.groupBy("run", "digest", "sha").agg(
        F.max("best").alias("best"), F.sum("copies").alias("copies")
    )


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the folded text."""
    texts = docs.select(F.col(id_col).alias("id"), folded(F.col(text_col)).alias("text"))
    rows = materialize(
        texts.select(
            "id",
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("text").alias("digest"),
            F.sha2(F.col("text").cast("binary"), 256).alias("sha"),
        ),
        "digests",
    ).withColumn("run", F.shiftright("row", 33))

    leaves = _merge(rows.withColumn("best", F.struct("id", "row")).withColumn("copies", F.lit(1).cast("long")))
    last_run = rows.agg(F.max("run")).first()[0] or 0
    merged = leaves
    for _ in range(max(1, -(-int(last_run).bit_length() // FAN_IN_BITS))):
        merged = _merge(merged.withColumn("run", F.shiftright("run", FAN_IN_BITS)))

    winners = merged.select("digest", "sha", F.col("best").alias("winner"), F.col("copies").alias("group_size"))
    by_run = leaves.select("run", "digest", "sha").join(winners, ["digest", "sha"])
    return rows.join(by_run, ["run", "digest", "sha"]).select(
        F.col("id").alias(id_col),
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("winner.row") == F.col("row")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns
    unchanged."""
    kept = exact_groups(docs, id_col, text_col).where("kept").select(
        F.col(id_col).alias("kept_id"), F.col("text_sha256").alias("kept_sha")
    )
    return keep_rows(docs, kept, id_col, F.sha2(folded(F.col(text_col)).cast("binary"), 256))
