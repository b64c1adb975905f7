"""Row positions computed without moving every row to one task.

A global ``row_number()`` window sends the whole input to a single
partition.  ``positions`` instead range-partitions on the order keys,
sorts within partitions, counts rows per partition (a table as small as the
number of partitions times groups that span them) and adds each row's
offset.  Hot groups are split across partitions by the range partitioner,
so one large group does not land on one task.  The tagged rows are
checkpointed to the shared checkpoint folder so the counts and the rows
they offset come from the same, fixed partitioning even if an executor is
lost and work is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.session import checkpoint_dir


def positions(
    df: DataFrame,
    order: Sequence[Column],
    partition_by: Sequence[str] = (),
    out: str = "rank",
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its
    ``partition_by`` group, ordering by ``order`` (ties get distinct,
    arbitrary positions)."""
    keys = [F.col(c) for c in partition_by] + list(order)
    checkpoint_dir(df.sparkSession)
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid", *partition_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    w = Window.partitionBy(*partition_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = tagged.join(counts.drop("_n"), ["_pid", *partition_by], "inner")
    return joined.withColumn(out, (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int")).drop(
        "_pid", "_seq", "_first", "_offset"
    )
