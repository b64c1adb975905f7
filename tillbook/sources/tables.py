"""Source tables and the shared views every report starts from.

``Sources`` bundles the eight extracts.  Raw invoice extracts hold every
version of an invoice; ``Sources.invoices()`` keeps the current one (the
greatest ``modified``) with a ``row_number`` window, which Spark runs as a
partial top-1 per name before the shuffle and a final top-1 after it, so
only one row per name and input partition crosses the network.  A curated
table written by :mod:`tillbook.sources.curate` already holds one row per
name; pass its folder as ``curated_dir`` to skip that shuffle and let date
filters prune its partitions.

Till payment rows are clustered by their invoice once (``parent``) and
de-duplicated inside that layout, so every later per-invoice aggregate and
the join to invoices reuse the same partitioning instead of shuffling the
payment table again.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.rules import nz, posting_ts
from tillbook.session import spread


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(os.path.join(root, f"{name}.parquet"))


def current_versions(df: DataFrame, key: str = "name", version: str = "modified") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are exact copies, so which copy survives
    does not matter.  Spark plans this as a partial top-1 before the shuffle
    (``WindowGroupLimit``), which acts like a map-side combine."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where(F.col("_version_rank") == 1).drop("_version_rank")


def with_posting(invoices: DataFrame, *more: str) -> DataFrame:
    """The invoice columns that reports use, and ``more``, with the combined
    posting timestamp and ``paid``/``change`` read as 0 when NULL."""
    return invoices.select(
        "name",
        "customer",
        "pos_profile",
        "posting_date",
        "posting_time",
        posting_ts().alias("posting_ts"),
        "docstatus",
        "is_pos",
        "is_return",
        "grand_total",
        "paid_amount",
        "change_amount",
        nz("paid_amount").alias("paid"),
        nz("change_amount").alias("change"),
        *more,
    )


@dataclass
class Sources:
    """The eight extracts a report can read.

    ``sales_invoice`` may be raw (all versions) or curated (current rows
    only, ``curated=True``)."""

    sales_invoice: DataFrame
    invoice_payment: DataFrame
    payment_entry: DataFrame
    payment_reference: DataFrame
    sales_order: DataFrame
    mode_of_payment: DataFrame
    pos_profile: DataFrame
    pos_profile_user: DataFrame
    curated: bool = False
    _cache: dict = field(default_factory=dict, repr=False)

    # -- invoices -----------------------------------------------------------
    def invoices(self, where: Column | None = None) -> DataFrame:
        """Current invoice versions, any state, with the combined posting
        timestamp and ``paid``/``change`` read as 0 when NULL.

        ``where`` is a condition on raw versions that the current version of
        every invoice the caller wants meets (see
        ``operators.scope.candidate_versions``).  Only names with a version
        meeting it are de-duplicated: the condition is applied at the scan,
        the names found are semi-joined back to all their versions, and only
        those versions are shuffled, so a one-branch, one-day report does not
        shuffle the whole invoice table.  The caller still filters the
        current rows, and rows outside the condition may remain."""
        key = "invoices" if where is None else f"invoices:{where}"
        if key not in self._cache:
            inv = self.sales_invoice
            if where is not None:
                if self.curated:
                    inv = inv.where(where)
                else:
                    names = inv.where(where).select(F.col("name").alias("_candidate")).distinct()
                    inv = inv.join(names, inv["name"] == names["_candidate"], "left_semi")
            if not self.curated:
                inv = current_versions(inv)
            self._cache[key] = with_posting(inv)
        return self._cache[key]

    # -- till payment rows --------------------------------------------------
    def payment_rows(self) -> DataFrame:
        """Till payment rows as delivered, copies included."""
        return self.invoice_payment.select("name", "parent", "parenttype", "parentfield", "mode_of_payment", "amount")

    def payments(self) -> DataFrame:
        """Every till payment row once (copies share a name), any parent type.

        The table is clustered by ``parent`` first; ``distinct`` then needs no
        further shuffle, and per-invoice sums and the join to invoices reuse
        that clustering."""
        if "payments" not in self._cache:
            self._cache["payments"] = self.payment_rows().repartition("parent").distinct()
        return self._cache["payments"]

    def till_rows(self) -> DataFrame:
        """Payment rows that are the till payments of sales invoices."""
        return self.payments().where((F.col("parenttype") == "Sales Invoice") & (F.col("parentfield") == "payments"))

    # -- payment entries ----------------------------------------------------
    def references(self) -> DataFrame:
        """Allocation rows of entries in any state."""
        return self.payment_reference.select(
            F.col("name").alias("reference"),
            F.col("parent").alias("entry"),
            "reference_doctype",
            "reference_name",
            "allocated_amount",
            "advance_voucher_type",
            "advance_voucher_no",
        )

    def with_entries(self, references: DataFrame) -> DataFrame:
        """Allocation rows with the mode, type, date and arrival of their entry.

        Rows whose entry is missing or not submitted drop out; the entry's
        date and payment type are not tested.  Select the rows a report needs
        first: a few are joined without shuffling the entries of all time.  Many are
        spread, as merged tasks would sort millions of them and of entries at once."""
        entries = self.payment_entry.where(F.col("docstatus") == 1).select(
            F.col("name").alias("entry"),
            F.col("mode_of_payment").alias("entry_mode"),
            F.col("payment_type").alias("entry_type"),
            F.col("posting_date").alias("entry_date"),
            F.col("modified").alias("entry_modified"),
        )
        return spread(references, "entry").join(entries, "entry", "inner")

    def entry_references(self) -> DataFrame:
        """All allocation rows of submitted entries."""
        if "entry_refs" not in self._cache:
            self._cache["entry_refs"] = self.with_entries(self.references())
        return self._cache["entry_refs"]

    def invoice_entry_references(self) -> DataFrame:
        """Submitted-entry allocation rows that point at sales invoices."""
        return self.entry_references().where(F.col("reference_doctype") == "Sales Invoice")

    # -- small fixed tables -------------------------------------------------
    def modes(self) -> DataFrame:
        """Mode table: a few dozen rows, which Spark broadcasts by their size."""
        return self.mode_of_payment.select(F.col("name").alias("mode"), "type")

    def profiles(self) -> DataFrame:
        """Branch table: one row per till profile, broadcast by its size."""
        return self.pos_profile.select(F.col("name").alias("branch"), "warehouse", "disabled")


CURATED = ("sales_invoice", "invoice_payment", "payment_entry", "payment_reference")


def read_sources(spark: SparkSession, root: str, curated: bool = False, curated_dir: str | None = None) -> Sources:
    """Read the eight extracts from ``root`` (one Parquet file per table).

    ``curated_dir`` is the folder given to the loaders of
    :mod:`tillbook.sources.curate`: the four tables they write are then read
    from there, invoices partitioned by posting date.  ``curated`` says that
    the invoice extract in ``root`` itself has one row per name."""
    t = {n: read_table(spark, root, n) for n in schemas.TABLES if not (curated_dir and n in CURATED)}
    if curated_dir:
        for n in CURATED:
            t[n] = spark.read.schema(schemas.TABLES[n]).parquet(os.path.join(curated_dir, "curated", n))
    return Sources(curated=curated or curated_dir is not None, **t)
