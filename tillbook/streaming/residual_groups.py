"""Residual group totals per branch and business day, kept current as
invoice versions stream in.

Each micro-batch is valued with the residual rules into contribution rows of
(invoice, branch, business day, group label), which are stored in a folder of its
own, so a replayed micro-batch changes nothing.
Totals are the sum of every invoice's newest contribution: a draft that is submitted,
a submitted invoice that is cancelled, or a version arriving months late all revise
the right past days.  Nothing expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook import schemas
from tillbook.config import DEFAULT_SETTINGS, Settings
from tillbook.functions.rules import nz, posting_ts
from tillbook.operators.scope import as_date, business_dates
from tillbook.plans.residual import residual_rows
from tillbook.sources.batches import BATCH, read_batches, write_batch
from tillbook.sources.tables import Sources, current_versions

KEYS = ["pos_profile", "business_date", "group_label"]


def contribution_rows(src: Sources, versions: DataFrame, from_date, to_date, cfg: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Residual rows of each invoice version.  A version
    outside the report (not submitted, no branch, outside the dates) still
    yields one row with NULL ``business_date`` so that it can replace an
    earlier version's contribution."""
    f, t = as_date(from_date), as_date(to_date)
    v = versions.select(
        "name", "customer", "pos_profile", "posting_date", "docstatus", "is_return", "grand_total", "modified",
        posting_ts().alias("posting_ts"), nz("paid_amount").alias("paid"), nz("change_amount").alias("change"),
    )
    days = F.filter(business_dates(F.col("posting_ts"), cfg.residual_cutoff), lambda d: d.between(F.lit(f), F.lit(t)))
    in_report = (F.col("docstatus") == 1) & F.col("pos_profile").isNotNull()
    v = v.withColumn("business_date", F.explode_outer(F.when(in_report, days).otherwise(F.array().cast("array<date>"))))
    rows = residual_rows(src, v, ("pos_profile", "business_date", "modified"), cfg)
    return rows.select(
        "invoice", "modified", "pos_profile", "business_date", "payment_row",
        F.col("label").alias("group_label"), "amount",
    )


CONTRIBUTION = (
    "invoice string, modified timestamp_ntz, pos_profile string, business_date date, payment_row string, "
    "group_label string, amount decimal(18,2)"
)


def apply_versions(src: Sources, versions: DataFrame, root: str, batch: str, from_date, to_date, cfg: Settings = DEFAULT_SETTINGS) -> None:
    """Store the contributions of a batch of raw invoice versions, once."""
    write_batch(contribution_rows(src, current_versions(versions), from_date, to_date, cfg), root, batch)


def read_totals(spark: SparkSession, root: str) -> DataFrame:
    """Residual group totals per branch and business day, from each invoice's
    newest version.  A version that arrived in several batches counts once."""
    rows = read_batches(spark, root, T.StructType.fromDDL(CONTRIBUTION))
    newest = Window.partitionBy("invoice").orderBy(F.col("modified").desc(), BATCH)
    rows = rows.withColumn("_age", F.rank().over(newest)).where("_age = 1").where(F.col("business_date").isNotNull())
    return rows.groupBy(*KEYS).agg(F.sum("amount").cast(schemas.MONEY).alias("amount"))


def start_residual_groups_stream(
    spark: SparkSession,
    invoice_path: str,
    src: Sources,
    totals_root: str,
    checkpoint_location: str,
    from_date="2026-01-01",
    to_date="2026-03-31",
    cfg: Settings = DEFAULT_SETTINGS,
    max_files_per_trigger: int | None = None,
    file_glob: str = "*.parquet",
):
    """Start the stream over the invoice files matching ``file_glob`` in the
    folder ``invoice_path`` (read in file order) and return the query.  ``src``
    supplies the payment and mode tables.  Versions may arrive in any order and
    at any distance.

    Every micro-batch is joined to the whole payment table, so all files that
    have arrived since the last run make one, unless ``max_files_per_trigger``
    sets a limit."""
    files = spark.readStream.schema(schemas.SALES_INVOICE).option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        files = files.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = files.parquet(invoice_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        apply_versions(src, batch, totals_root, f"{batch_id:010d}", from_date, to_date, cfg)

    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )

