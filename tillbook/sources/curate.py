"""Curating raw extracts into clean tables the reports can read directly.

Raw invoice extracts hold every version of an invoice and may carry bad
codes; payment extracts repeat rows.  These jobs validate, de-duplicate and
write curated tables (plus quarantine tables holding the rejected rows with
a reason).  Writes overwrite the target as a whole, so a rerun on the same
input leaves the same table.

``merge_invoice_batch`` keeps an invoice table current as new versions arrive:
each batch is stored in its own folder, once, and the newest ``modified`` of an
invoice wins, so replaying or resuming gives the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.rules import posting_ts
from tillbook.session import spread
from tillbook.sources.batches import BATCH, read_batches, write_batch
from tillbook.sources.tables import current_versions

INVOICE_COLUMNS = [
    "name", "customer", "pos_profile", "posting_date", "posting_time", "posting_ts", "docstatus", "is_pos",
    "is_return", "grand_total", "paid_amount", "change_amount", "remarks", "modified", "valid",
]


def validated_invoices(raw: DataFrame) -> DataFrame:
    """Current version of each invoice with ``posting_ts``, ``valid`` and,
    for invalid rows, the first failed check in ``reason``."""
    cur = current_versions(raw)
    ts = posting_ts()
    reason = (
        F.when(ts.isNull(), F.lit("posting_time"))
        .when(~F.coalesce(F.col("docstatus").isin(0, 1, 2), F.lit(False)), F.lit("docstatus"))
        .when(~F.coalesce(F.col("is_pos").isin(0, 1), F.lit(False)), F.lit("is_pos"))
        .when(~F.coalesce(F.col("is_return").isin(0, 1), F.lit(False)), F.lit("is_return"))
    )
    out = cur.withColumn("posting_ts", ts).withColumn("reason", reason)
    return out.withColumn("valid", F.col("reason").isNull())


def load_sales_invoices(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write ``curated/sales_invoice`` (one current row per name, partitioned
    by posting date for pruning) and ``quarantine/sales_invoice``; return
    the curated table as read back."""
    v = validated_invoices(raw)
    cur_path = os.path.join(out_dir, "curated", "sales_invoice")
    q_path = os.path.join(out_dir, "quarantine", "sales_invoice")
    (v.select(*INVOICE_COLUMNS).repartitionByRange("posting_date", "name")
     .write.mode("overwrite").partitionBy("posting_date").parquet(cur_path))
    v.where(~F.col("valid")).select(*INVOICE_COLUMNS, "reason").write.mode("overwrite").parquet(q_path)
    spark = raw.sparkSession
    return spark.read.schema(v.select(*INVOICE_COLUMNS).schema).parquet(cur_path).select(*INVOICE_COLUMNS)


def load_invoice_payments(payments: DataFrame, invoices: DataFrame, out_dir: str) -> DataFrame:
    """Write ``curated/invoice_payment`` (each row name once, with ``orphan``
    when its parent names no invoice in any version) and
    ``quarantine/invoice_payment`` (the orphans)."""
    names = invoices.select(F.col("name").alias("_invoice")).distinct()
    p = spread(payments, "parent").distinct()
    p = p.join(names, p["parent"] == names["_invoice"], "left")
    p = p.withColumn("orphan", F.col("_invoice").isNull()).drop("_invoice")
    cols = ["name", "parent", "parenttype", "parentfield", "idx", "mode_of_payment", "amount", "orphan"]
    cur_path = os.path.join(out_dir, "curated", "invoice_payment")
    q_path = os.path.join(out_dir, "quarantine", "invoice_payment")
    p.select(*cols).write.mode("overwrite").parquet(cur_path)
    spark = payments.sparkSession
    spark.read.parquet(cur_path).where("orphan").write.mode("overwrite").parquet(q_path)
    return spark.read.parquet(cur_path).select(*cols)


def load_payment_entries(entries: DataFrame, references: DataFrame, out_dir: str) -> DataFrame:
    """Write curated entries and allocations as read, the allocation table
    with its entry's state, type, mode and date attached, and the
    allocations whose entry is missing to quarantine."""
    spark = entries.sparkSession
    entries.write.mode("overwrite").parquet(os.path.join(out_dir, "curated", "payment_entry"))
    references.write.mode("overwrite").parquet(os.path.join(out_dir, "curated", "payment_reference"))
    e = entries.select(
        F.col("name").alias("_entry"),
        "docstatus",
        "payment_type",
        F.col("mode_of_payment").alias("entry_mode"),
        F.col("posting_date").alias("entry_date"),
    )
    a = references.join(e, references["parent"] == e["_entry"], "left")
    a = a.withColumn("entry_found", F.col("_entry").isNotNull()).drop("_entry")
    cols = ["name", "parent", "idx", "reference_doctype", "reference_name", "allocated_amount", "advance_voucher_type",
            "advance_voucher_no", "docstatus", "payment_type", "entry_mode", "entry_date", "entry_found"]
    path = os.path.join(out_dir, "curated", "payment_allocation")
    a.select(*cols).write.mode("overwrite").parquet(path)
    spark.read.parquet(path).where(~F.col("entry_found")).write.mode("overwrite").parquet(
        os.path.join(out_dir, "quarantine", "payment_allocation")
    )
    return spark.read.parquet(path).select(*cols)


# -- incremental merge of invoice versions -------------------------------------

def merge_invoice_batch(batch: DataFrame, root: str, batch_id: str) -> DataFrame:
    """Add a batch of invoice versions to the table under ``root`` and return the
    current version of every invoice.  Repeated rows count once, and so does a
    batch that is applied again."""
    write_batch(batch, root, batch_id)
    return current_versions(read_batches(batch.sparkSession, root, batch.schema).drop(BATCH))


def read_raw_invoices(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SALES_INVOICE).parquet(path)
