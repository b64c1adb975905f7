"""Session helpers: the shared checkpoint folder and recommended settings."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Adaptive execution re-plans joins from measured sizes (broadcasting a
    # side only once its real size is known), coalesces small shuffle
    # partitions and splits skewed ones (the walk-in customer and the
    # largest branch are hot keys).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Keep the wall clock out of zone conversions; all times are zone-free.
    "spark.sql.session.timeZone": "UTC",
    # Rewriting only the business days a run covers.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Shuffle sizing for large inputs: start with many partitions and let
    # adaptive execution merge them towards the advisory size, so a
    # partition stays well inside executor memory at any input size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def with_recommended_conf(builder: SparkSession.Builder) -> SparkSession.Builder:
    """``builder`` with the recommended settings.  Call it before your own
    ``.config`` calls: a later setting of the same key wins."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in
    ``spark.checkpoint.dir``; it must be set for jobs that cut lineage."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job that writes tables.

    Taken from ``tillbook.output.dir`` when set, else under the shared
    checkpoint folder, so writers on every executor see the same place."""
    import os
    import uuid

    base = spark.conf.get("tillbook.output.dir", None)
    if not base:
        base = os.path.join(checkpoint_dir(spark), "tillbook-output")
    return os.path.join(base, job, uuid.uuid4().hex)


# About how many rows one task sorts at a time: some 200 MB of invoices or payments.
TASK_ROWS = 1_000_000


def spread(df: DataFrame, *columns: str, rows: int = 0) -> DataFrame:
    """``df`` partitioned by ``columns`` over all shuffle partitions, or over more
    if ``rows``, the number of its rows, would give a task over ``TASK_ROWS``.

    Adaptive execution merges partitions by their compressed size.  Where a task
    sorts and groups several tables at once, merged ones would take gigabytes; it
    leaves those alone that are joined to a table with a set number."""
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // TASK_ROWS)), *columns)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute ``df`` once and return it read back from a Parquet table in
    the shared output folder.

    A report uses its scoped invoices, entry allocations and lines in
    several branches of its plan (groups, details, summary).  Spark would
    otherwise recompute each of them, re-reading and re-shuffling the
    invoice table, once per use: column pruning gives every copy a slightly
    different scan, so shuffle reuse does not catch them.  Writing the
    shared result once cuts that lineage, and a table on shared storage
    outlives any lost executor."""
    spark = df.sparkSession
    path = output_dir(spark, f"stage-{label}")
    df.write.parquet(path)
    _STAGED.append(path)
    return spark.read.parquet(path)


# Stage tables written by ``materialize`` in this process, oldest first.
_STAGED: list[str] = []


@contextmanager
def report_stages(spark: SparkSession):
    """Delete the stage tables of one report at the end of a ``with`` block.

    Write or collect the report inside the block.  Stages that were written
    before it stay, so another report that is still open stays readable.  Don't
    build two reports at once, in threads, under blocks that overlap."""
    before = set(_STAGED)
    try:
        yield
    finally:
        _delete_stages(spark, [p for p in _STAGED if p not in before])


def release_stages(spark: SparkSession) -> int:
    """Delete all stage tables this process wrote with ``materialize`` and
    return how many.  Call it once the reports built on them have been
    written or collected; DataFrames still reading a stage fail after."""
    return _delete_stages(spark, list(_STAGED))


def _delete_stages(spark: SparkSession, paths: list[str]) -> int:
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    n = 0
    for name in paths:
        _STAGED.remove(name)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        n += path.getFileSystem(conf).delete(path, True)
    return n
