"""Curation: loaders keep one current row per key and flag what they
reject; the merge of batches keeps the newest version, stores a batch once and
ignores batches that never completed."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillbook.plans.allocation import allocation_scope, report_allocation
from tillbook.plans.ledgers import report_ledger_basic, report_ledger_branch
from tillbook.plans.precedence import report_precedence
from tillbook.plans.residual import report_residual
from tillbook.sources import read_sources
from tillbook.sources.batches import finished, read_batches, write_batch
from tillbook.sources.curate import (
    load_invoice_payments,
    load_payment_entries,
    load_sales_invoices,
    merge_invoice_batch,
)

MERGE_SCHEMA = "name string, docstatus int, grand_total decimal(18,2), paid_amount decimal(18,2), modified timestamp_ntz"
T0, T1, T2 = (dt.datetime(2026, 1, d, 12) for d in (1, 2, 3))


def _rows(table):
    return sorted(tuple(r) for r in table.collect())


def test_merge_batch(spark, scratch_dir):
    # Invoice versions made up for the test.
    stored = spark.createDataFrame(
        [("A", 0, D("10.00"), None, T1), ("B", 1, D("20.00"), D("20.00"), T1), ("B", 0, D("20.00"), None, T0)],
        MERGE_SCHEMA,
    )
    batch = spark.createDataFrame(
        [
            ("A", 1, D("10.00"), D("10.00"), T2),  # newer: replaces
            ("A", 1, D("10.00"), D("10.00"), T2),  # repeated row: counts once
            ("B", 2, D("20.00"), D("20.00"), T0),  # older than stored: ignored
            ("C", 1, D("5.00"), None, T2),         # new name: inserted
        ],
        MERGE_SCHEMA,
    )
    root = os.path.join(scratch_dir, "invoices")
    merge_invoice_batch(stored, root, "0")
    expected = [
        ("A", 1, D("10.00"), D("10.00"), T2),
        ("B", 1, D("20.00"), D("20.00"), T1),
        ("C", 1, D("5.00"), None, T2),
    ]
    assert _rows(merge_invoice_batch(batch, root, "1")) == expected
    # Replaying the batch changes nothing.
    assert _rows(merge_invoice_batch(batch, root, "1")) == expected
    assert finished(spark, root) == ["0", "1"]

    # A batch that stopped before it was complete is ignored, then replaced.
    later = spark.createDataFrame([("C", 2, D("5.00"), None, T2 + dt.timedelta(days=1))], MERGE_SCHEMA)
    stopped = os.path.join(root, "batch=2")
    spark.createDataFrame([("Z", 1, D("1.00"), None, T2)], MERGE_SCHEMA).write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert _rows(merge_invoice_batch(batch, root, "1")) == expected
    out = _rows(merge_invoice_batch(later, root, "2"))
    assert [r[0] for r in out] == ["A", "B", "C"] and out[2][1] == 2


def test_a_stopped_batch_leaves_no_partition_behind(spark, scratch_dir):
    write_batch(spark.range(3).withColumn("day", F.col("id")), scratch_dir, "0", "day")
    os.remove(os.path.join(scratch_dir, "batch=0", "_SUCCESS"))
    rows = spark.range(1).withColumn("day", F.col("id"))
    assert read_batches(spark, scratch_dir, rows.schema).count() == 0
    write_batch(rows, scratch_dir, "0", "day")
    assert [r.asDict() for r in read_batches(spark, scratch_dir, rows.schema).collect()] == [{"id": 0, "day": 0, "batch": "0"}]


def test_load_sales_invoices(spark, scratch_dir):
    src = read_sources(spark, data_dir("odd"))
    out = load_sales_invoices(src.sales_invoice, scratch_dir)
    raw = src.sales_invoice
    assert out.count() == out.select("name").distinct().count() == raw.select("name").distinct().count()
    latest = raw.groupBy("name").agg(F.max("modified").alias("modified"))
    assert out.select("name", "modified").exceptAll(latest).count() == 0
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine", "sales_invoice"))
    assert quarantine.count() == out.where(~F.col("valid")).count()
    assert quarantine.where(F.col("reason").isNull()).count() == 0


def test_load_invoice_payments(spark, scratch_dir):
    src = read_sources(spark, data_dir("odd"))
    out = load_invoice_payments(src.invoice_payment, src.sales_invoice, scratch_dir)
    assert out.count() == out.select("name").distinct().count() == src.invoice_payment.select("name").distinct().count()
    names = src.sales_invoice.select(F.col("name").alias("parent")).distinct()
    orphans = src.invoice_payment.select("name", "parent").distinct().join(names, "parent", "left_anti")
    assert sorted(r.name for r in out.where("orphan").collect()) == sorted(r.name for r in orphans.collect())


def test_load_payment_entries(spark, scratch_dir):
    src = read_sources(spark, data_dir("odd"))
    out = load_payment_entries(src.payment_entry, src.payment_reference, scratch_dir)
    assert out.count() == src.payment_reference.count()
    missing = src.payment_reference.join(src.payment_entry.select(F.col("name").alias("parent")), "parent", "left_anti")
    assert out.where(~F.col("entry_found")).count() == missing.count()
    w = Window.partitionBy("name")
    assert out.withColumn("n", F.count(F.lit(1)).over(w)).where("n > 1").count() == 0
