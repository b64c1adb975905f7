"""Tables that grow by batches, each in a Parquet folder of its own.

Spark marks a folder once all of it is written, and readers take marked folders only.
So a stop part-way leaves nothing to see, writing the batch again replaces what is
there, and a batch that is complete is not written twice.  Which of several rows about
the same thing counts is up to the reader, who finds the batch's id in ``batch``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH = "batch"


def finished(spark: SparkSession, root: str) -> list[str]:
    """Ids of the complete batches under ``root``, in order."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, f"{BATCH}=*", "_SUCCESS"))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted(f.getPath().getParent().getName().removeprefix(f"{BATCH}=") for f in found)


def write_batch(rows: DataFrame, root: str, batch: str, *partition_by: str) -> None:
    """Write a batch unless it is complete already.  Ids are letters, digits and
    hyphens, and sort in the order of the batches."""
    if batch not in finished(rows.sparkSession, root):
        # Static: what a stopped attempt left in any partition goes.
        write = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        write.partitionBy(*partition_by).parquet(os.path.join(root, f"{BATCH}={batch}"))


def read_batches(spark: SparkSession, root: str, schema: T.StructType, last: str | None = None) -> DataFrame:
    """All complete batches, or those up to ``last``, with the column ``batch``."""
    schema = T.StructType([*schema.fields, T.StructField(BATCH, T.StringType())])
    ids = [b for b in finished(spark, root) if last is None or b <= last]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*[os.path.join(root, f"{BATCH}={b}") for b in ids])
