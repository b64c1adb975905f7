"""Every operator at its production settings over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import collocations as _collocations
from tillbook.llm import embedding_dedup as _embedding
from tillbook.llm import exact_dedup as _exact
from tillbook.llm import mixing as _mixing
from tillbook.llm import near_dedup as _near
from tillbook.llm import pieces as _pieces
from tillbook.llm import quality as _quality
from tillbook.llm import repeated_passages as _repeats
from tillbook.llm import source_divergence as _divergence
from tillbook.llm import token_files as _files
from tillbook.llm import toxicity as _toxicity
from tillbook.llm import warc as _warc
from tillbook.session import output_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among all documents and the row that stays."""
    return _exact.exact_groups(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return _mixing.mix(_table(spark, folder, "documents"))


def _fold(parts: int) -> Column:
    """The fold a document belongs to when labels are split for held-out tests."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from three of four folds of labels."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(4) == 2
    model = _quality.fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), _quality.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four of five folds of labels."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(5) == 0
    model = _toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), _toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, made seekable and read back."""
    shared = output_dir(spark, "archives")
    archives = _warc.write_archives(_table(spark, folder, "pages"), shared)
    records = _warc.read_records(_warc.normalise(archives, shared), shared)
    return records.select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near copies among all documents and the row that stays."""
    return _near.near_classes(_table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-equal vectors among all embeddings."""
    return _embedding.near_vectors(_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    return _repeats.remove_repeats(_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and whether they read back as the
    same text."""
    model = _pieces.read_model()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    back = _pieces.decode("ids", model)
    return _pieces.encode(docs, model).select(
        "doc_id", F.size("ids").alias("n_ids"), "ids", (back == F.coalesce("text", F.lit(""))).alias("reads_back")
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids and read back, each with the number
    of ids before it and a checksum of its own."""
    shared = output_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = _files.write_ids(_table(spark, folder, "documents"), shared, tokenizer)
    return _files.read_ids(index, shared).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's words differ from other sources of its language."""
    return _divergence.divergence(_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words most belong together."""
    return _collocations.collocations(_table(spark, folder, "documents"))
