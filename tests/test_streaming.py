"""The streaming residual totals equal the batch per-branch-day job once
every invoice version has arrived, even when versions arrive over several
micro-batches and the stream is stopped and restarted in between."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.golden import INVOICES, golden_sources
from tillbook import jobs, schemas
from tillbook.plans import daily
from tillbook.sources import read_sources
from tillbook.sources.batches import finished
from tillbook.streaming.residual_groups import apply_versions, read_totals, start_residual_groups_stream

FROM, TO = "2026-01-01", "2026-03-31"
ARRIVALS = ["2026-02-01 00:00:00", "2026-03-01 00:00:00"]


def _write_arrivals(raw, incoming, staging):
    """Split the invoice versions at the arrival cuts, one file per slice, so
    an invoice's later versions (cancellations, late edits) land in a later
    micro-batch than its first ones."""
    cuts = [F.lit(c).cast("timestamp_ntz") for c in ARRIVALS]
    m = F.col("modified")
    slices = [m < cuts[0], (m >= cuts[0]) & (m < cuts[1]), m >= cuts[1]]
    files = []
    for i, cond in enumerate(slices):
        out = os.path.join(staging, f"slice-{i}")
        raw.where(cond).coalesce(1).write.parquet(out)
        (part,) = glob.glob(os.path.join(out, "part-*.parquet"))
        files.append((part, os.path.join(incoming, f"arrival-{i}.parquet")))
    return files


def _run_stream(spark, incoming, src, out):
    q = start_residual_groups_stream(
        spark, incoming, src, os.path.join(out, "totals"), os.path.join(out, "checkpoint"), FROM, TO
    )
    q.awaitTermination()


def test_stream_with_restart_matches_batch(spark, scratch_dir):
    folder = data_dir("odd")
    src = read_sources(spark, folder)
    incoming = os.path.join(scratch_dir, "incoming")
    os.makedirs(incoming)
    files = _write_arrivals(src.sales_invoice, incoming, os.path.join(scratch_dir, "staging"))
    out = os.path.join(scratch_dir, "stream")

    for part, target in files[:2]:
        os.rename(part, target)
    _run_stream(spark, incoming, src, out)
    # Both files are joined to the payments at once.
    assert finished(spark, os.path.join(out, "totals")) == ["0000000000"]
    early = read_totals(spark, os.path.join(out, "totals")).count()

    os.rename(*files[2])
    _run_stream(spark, incoming, src, out)
    streamed = read_totals(spark, os.path.join(out, "totals"))

    batch = daily.residual_by_branch_day(src, FROM, TO)
    assert early > 0
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0


def test_job_streams_a_folder_of_part_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    invoices = os.path.join(folder, "sales_invoice.parquet")
    os.mkdir(folder)
    for path in glob.glob(os.path.join(data_dir("odd"), "*.parquet")):
        # Contents only: the given tables may be read-only.
        if os.path.isfile(path) and os.path.basename(path) != "sales_invoice.parquet":
            shutil.copyfile(path, os.path.join(folder, os.path.basename(path)))
    raw = read_sources(spark, data_dir("odd")).sales_invoice
    raw.repartition(3, "name").write.parquet(invoices)
    parts = sorted(glob.glob(os.path.join(invoices, "part-*.parquet")))
    assert len(parts) == 3
    # Part files need no suffix to be read.
    os.rename(parts[0], os.path.join(invoices, "000000_0"))

    streamed = jobs.streaming_residual_groups(spark, folder)
    batch = jobs.residual_by_branch_day(spark, folder)
    assert batch.count() > 0
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_late_cancellation_and_a_replayed_batch(spark, scratch_dir):
    # Invoice versions made up for the test: I01 is cancelled 113 days after
    # its posting, I02 gets an older version late, I03 arrives twice.
    def version(row, status, days):
        return (*row[:5], status, *row[6:12], row[12] + dt.timedelta(days=days))

    first = [i for i in INVOICES if i[0] != "I04"]
    late = [version(first[0], 2, 113), version(first[1], 0, -1), first[2], next(i for i in INVOICES if i[0] == "I04")]
    src = golden_sources(spark, invoices=first + late)
    expected = sorted(tuple(r) for r in daily.residual_by_branch_day(src, FROM, TO).collect())

    def rows():
        return sorted(tuple(r) for r in read_totals(spark, scratch_dir).collect())

    def apply(versions, batch):
        apply_versions(src, spark.createDataFrame(versions, schemas.SALES_INVOICE), scratch_dir, batch, FROM, TO)

    assert rows() == []
    apply(first, "0")
    before = rows()
    assert before and before != expected
    apply(late, "1")
    assert rows() == expected
    os.remove(os.path.join(scratch_dir, "batch=1", "_SUCCESS"))  # stopped just before the end
    assert rows() == before
    for batch, versions in (("1", late), ("1", late), ("0", first)):
        apply(versions, batch)
        assert rows() == expected
