"""Mixing sources to target weights.

Each document gets a hash-random key.  Within its source the documents are
laid out in key order, a running total of words is computed over that order,
and the source's budget cuts it: whole passes over the source first, then the
documents before the cut once more, the one on the cut in part.  Running
totals come from contiguous key ranges (a total per range, then an offset per
range), so a source that holds a third of the corpus is spread over many
tasks.  Keys depend only on the id and the seed, so a rerun takes the same
documents.

A null text has size 0.  A null source is a source of its own and comes last.
Sources without words have target 0.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.rows import packed
from tillbook.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_RANGE = 50_000


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """One row per source: ``source_size`` and its ``target``.

    The sources, in code-point order, take ``weights`` in turn and share the
    words of the whole corpus.  No target exceeds ``max_epochs`` times its
    source; what is cut there goes to the others by weight.  Filling sources
    in order of cap over weight finds the common level in one pass."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
    )
    everywhere = Window.partitionBy()
    filled = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sources.withColumn("total", F.sum("source_size").over(everywhere))
        .withColumn("weight_left", F.sum("weight").over(everywhere) - F.sum("weight").over(filled))
        .withColumn("full", F.sum("cap").over(filled) + F.col("ratio") * F.col("weight_left") <= F.col("total"))
        .withColumn("spent", F.sum(F.when(F.col("full"), F.col("cap")).otherwise(0.0)).over(everywhere))
        .withColumn("open_weight", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everywhere))
        .withColumn("level", F.try_divide(F.col("total") - F.col("spent"), F.col("open_weight")))
        .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * F.col("level")))
        .select("source", "source_size", "target")
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (1, 2, 3),
    max_epochs: int = 3,
    seed: int = 17,
    row_col: str | None = None,
) -> DataFrame:
    """One row per document: id, ``size`` in words, ``source_size``, the
    source's ``target`` and ``taken``, the words the mix takes from it.  With
    ``row_col``, a column that tells apart even rows of one id, also ``row``,
    its value."""
    # Rows of one id and size follow their texts, so that a rerun takes the same.
    row = [F.xxhash64(text_col).alias("content"), F.col(row_col).alias("row")] if row_col else []
    sizes = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            *row,
        ).withColumn("key", F.xxhash64("id", F.lit(seed))),
        "sizes",
    )
    bits = max(1, (sizes.count() // ROWS_PER_RANGE).bit_length())
    ranged = sizes.withColumn("range", F.shiftright("key", 64 - bits))
    targets = source_targets(sizes, weights, max_epochs)

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("source", "range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select(F.col("source").alias("name"), F.col("range").alias("part"), "offset", "source_size", "target")
    )
    before = Window.partitionBy("source", "range").orderBy("key", "id", "size", *(["content", "row"] if row else [])).rowsBetween(
        Window.unboundedPreceding, -1
    )
    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.expr("try_divide(budget, source_size)").cast("long"), F.lit(0))
    rest = F.col("budget") - F.col("epochs") * F.col("source_size") - F.col("before")
    return (
        ranged.withColumn("local", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("part")))
        .withColumn("before", F.col("offset") + F.col("local"))
        .withColumn("budget", budget)
        .withColumn("epochs", epochs)
        .withColumn("taken", F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest)))
        .select(F.col("id").alias(id_col), "size", "source_size", F.col("target").cast("double"), "taken", *(["row"] if row else []))
    )


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options
) -> DataFrame:
    """The mix itself: ``docs`` with each document repeated as often as the
    mix takes it, its last repeat cut after the words taken, all columns
    unchanged.  Rows that share an id, or have none, are documents of their own."""
    # Row numbers hold only once they are written down.
    whole = materialize(docs.select(packed(docs), F.monotonically_increasing_id().alias("row")), "numbered")
    columns = (f"doc.{c}" for c in (id_col, text_col, source_col))
    plan = mix(whole, *columns, row_col="row", **options).where("taken > 0").select("row", "size", "taken")
    words = F.regexp_extract_all(F.col(f"doc.{text_col}"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    part = F.concat_ws("", F.slice(words, F.lit(1), F.col("left").cast("int")))
    return (
        whole.join(plan, "row")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.expr("cast((taken - 1) div size as int)"))))
        .withColumn("left", F.col("taken") - F.col("pass") * F.col("size"))
        .withColumn("doc", F.when(F.col("left") >= F.col("size"), F.col("doc")).otherwise(F.col("doc").withField(text_col, part)))
        .select("doc.*")
    )
