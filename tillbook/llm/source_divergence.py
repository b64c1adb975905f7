"""How the vocabulary of each source of text differs from the others' of its language.

Words repeat far more often than new ones appear, so texts are first factored into
chunks, the runs between white space:

1. Texts are read in blocks.  A block gives one row per language and chunk, with the
   chunk's count per source and its documents.
2. Each globally distinct chunk is split into terms once.
3. The terms that may be frequent are joined back to the rows of their chunks.  Blocks share no document,
   so the documents of a term are the distinct ones within each block, summed.

A language keeps the terms found in ``least_documents`` of its documents.  That is a
yes-or-no question, so a row lists no more documents than decide it: a longer list
could change no answer.  Every source then gives each kept term a share of its
words, as whole numbers per billion, and sources are compared by these.

A null text, language or source counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.rows import text_parts
from tillbook.session import materialize

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 30
SMOOTHING = 5
SHARES = 1_000_000_000
TOP_TERMS = 50
BLOCK_BYTES = 1 << 25
BROADCAST_ROWS = 1 << 20  # of a chunk and a term, so some 50 MB


class Numbers(dict):
    """Numbers things in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


class Block:
    """Chunks of the texts of one language that are read together."""

    def __init__(self):
        self.chunks, self.sources, self.size, self.texts = Numbers(), Numbers(), 0, []

    def add(self, source: int, text: str | None) -> None:
        # Only A-Z change in bytes, and only ASCII white space separates them.
        numbers = []
        for part in text_parts(text):
            chunks = part.encode().lower().split()
            numbers.append(np.fromiter(map(self.chunks.__getitem__, chunks), np.int64, len(chunks)))
        self.size += len(text or "")
        self.texts.append((self.sources[source], *np.unique(np.concatenate(numbers), return_counts=True)))

    def rows(self, most: int) -> dict[str, pa.Array]:
        """One row per chunk: its count in each source that has it, and up to
        ``most`` of its documents, numbered within the block."""
        sizes = [len(found) for _, found, _ in self.texts]
        chunk = np.concatenate([found for _, found, _ in self.texts])
        count = np.concatenate([n for _, _, n in self.texts])
        order = np.argsort(chunk, kind="stable")
        document = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
        ends = np.searchsorted(chunk[order], np.arange(len(self.chunks) + 1))
        nth = np.arange(len(order)) - np.repeat(ends[:-1], np.diff(ends))

        pair = chunk * len(self.sources) + np.repeat([s for s, _, _ in self.texts], sizes)
        pair, at = np.unique(pair, return_inverse=True)
        sums = np.bincount(at, count, len(pair)).astype(np.int64)
        chunk, source = np.divmod(pair, len(self.sources))
        pairs = np.searchsorted(chunk, np.arange(len(self.chunks) + 1))
        return {
            "chunk": pa.array(list(self.chunks), pa.binary()),
            "sources": _lists(pairs, np.array(list(self.sources), np.int64)[source]),
            "counts": _lists(pairs, sums),
            "documents": _lists(np.append(0, np.cumsum(np.minimum(np.diff(ends), most))), document[nth < most]),
        }


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def chunk_rows(docs: DataFrame, most: int) -> DataFrame:
    """``docs`` (``lang_id``, ``source_id``, ``text``) as rows of chunks per block."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, Block] = {}
        done = 0

        def close(lang: int) -> Iterator[pa.RecordBatch]:
            nonlocal done
            rows, done = blocks.pop(lang).rows(most), done + 1
            n = len(rows["chunk"])
            rows |= {"lang_id": pa.array(np.full(n, lang)), "block": pa.array(np.full(n, done))}
            whole = pa.RecordBatch.from_pydict(rows)
            for at in range(0, n, 50_000):
                yield whole.slice(at, 50_000)

        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang_id", "source_id", "text"))):
                block = blocks.setdefault(lang, Block())
                block.add(source, text)
                if block.size >= BLOCK_BYTES:
                    yield from close(lang)
        for lang in list(blocks):
            yield from close(lang)

    schema = "chunk binary, sources array<long>, counts array<long>, documents array<int>, lang_id long, block long"
    found = docs.select("lang_id", "source_id", "text").mapInArrow(read, schema)
    return found.withColumn("block", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block"))


def numbered_groups(docs: DataFrame) -> DataFrame:
    """Every pair of language and source that occurs, with numbers for both."""
    pairs = docs.select("lang", "source").distinct()
    groups = materialize(pairs.withColumn("source_id", F.monotonically_increasing_id()), "sources")
    return groups.withColumn("lang_id", F.min("source_id").over(Window.partitionBy("lang")))


def kept_term_counts(docs: DataFrame, groups: DataFrame, least_documents: int) -> DataFrame:
    """``lang_id``, ``term``, ``source_id`` and ``n``, the term's occurrences, for
    the terms that each language keeps."""
    rows = materialize(chunk_rows(docs.join(groups, ["lang", "source"]), least_documents), "chunks")
    # Both groupings use the one shuffle by chunk.
    chunks = (
        rows.select("chunk", "lang_id", F.size("documents").alias("most")).repartition("chunk")
        .groupBy("chunk", "lang_id").agg(F.sum("most").alias("most"))
        .groupBy("chunk").agg(F.collect_list(F.struct("lang_id", "most")).alias("langs"))
    )
    found = F.regexp_extract_all(F.col("chunk").cast("string"), F.lit(TERM), F.lit(0))
    split = materialize(chunks.select("chunk", "langs", F.explode(found).alias("term")).select("chunk", "term", F.inline("langs")), "chunk-terms")
    # The documents of a term are at least those of one chunk, and at most those of
    # all.  Few terms need a closer look.
    bounds = split.groupBy("lang_id", "term").agg(F.max("most").alias("least"), F.sum("most").alias("most"))
    possible = bounds.where(F.col("most") >= least_documents).select("lang_id", "term", (F.col("least") >= least_documents).alias("certain"))
    terms = materialize(split.drop("most").join(possible, ["lang_id", "term"]), "possible-terms")
    confirmed = (
        rows.select("lang_id", "chunk", "block", "documents").join(_small(terms.where("not certain")), ["lang_id", "chunk"])
        .groupBy("lang_id", "term", "block").agg(F.size(F.array_distinct(F.flatten(F.collect_list("documents")))).alias("n"))
        .groupBy("lang_id", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents)
    )
    kept = materialize(terms.where("certain").union(terms.join(confirmed.drop("n"), ["lang_id", "term"], "left_semi").select(terms.columns)), "kept-terms")
    return (
        rows.select("lang_id", "chunk", "sources", "counts").join(_small(kept), ["lang_id", "chunk"])
        .select("lang_id", "term", F.inline(F.arrays_zip("sources", "counts")))
        .groupBy("lang_id", "term", F.col("sources").alias("source_id")).agg(F.sum("counts").alias("n"))
    )


def _small(table: DataFrame) -> DataFrame:
    """A written table, sent to all executors if it has few rows; otherwise a join
    with it shuffles both sides."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def share(n: Column, words: Column, terms: Column) -> Column:
    """A term's smoothed share of all words, exact at any size."""
    exact = [c.cast("decimal(20,0)") for c in (n, words, terms)]
    top = (exact[0] + F.lit(SMOOTHING)) * F.lit(SHARES)
    return F.lit(1) + F.call_function("div", top, exact[1] + F.lit(SMOOTHING) * exact[2])


def _distances(vectors: DataFrame) -> DataFrame:
    """Sums over all terms of the differences between sources' shares.  A task
    adds up one number per pair of sources, which are the rows to return."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, rows in batch.groupby("lang_id"):
                ids = np.asarray(rows["sources"].iloc[0])
                shares = np.tile(np.asarray(rows["unseen"].iloc[0]), (len(rows), 1))
                at = np.repeat(np.arange(len(rows)), rows["found"].map(len))
                shares[at, np.searchsorted(ids, np.concatenate(rows["found"].tolist()))] = np.concatenate(rows["shares"].tolist())
                _, total = sums.setdefault(lang, (ids, np.zeros((len(ids), len(ids)), np.int64)))
                for i in range(len(ids)):
                    total[i] += np.abs(shares - shares[:, i : i + 1]).sum(0)
        for ids, total in sums.values():
            for i, one in enumerate(ids):
                yield pd.DataFrame({"source_id": one, "other_id": ids, "value": total[i]})

    parts = vectors.mapInPandas(add_up, "source_id long, other_id long, value long")
    return parts.groupBy("source_id", "other_id").agg(F.sum("value").alias("value"))


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """For each language and source: the sum of differences from each other source
    of the language (part ``pair``), and the terms that it uses more than the
    language as a whole does, the ``top_terms`` first (part ``term``)."""
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], "text")
    groups = numbered_groups(texts)
    counts = materialize(kept_term_counts(texts, groups, least_documents), "term-counts")
    in_lang = counts.groupBy("lang_id", "term").agg(F.sum("n").alias("lang_n"))
    langs = in_lang.groupBy("lang_id").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_words"))
    words = counts.groupBy("source_id").agg(F.sum("n").alias("words"))
    totals = materialize(
        groups.join(langs, "lang_id", "left").join(words, "source_id", "left").fillna(0, ["terms", "lang_words", "words"]), "source-totals"
    )

    shares = counts.join(totals.drop("lang_id"), "source_id").withColumn("share", share(F.col("n"), F.col("words"), F.col("terms")))
    usual = share(F.col("lang_n"), F.col("lang_words"), F.col("terms"))
    terms = shares.join(in_lang, ["lang_id", "term"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - usual).alias("value")
    )

    unseen = share(F.lit(0), F.col("words"), F.col("terms"))
    sources = (
        totals.where("terms > 0").groupBy("lang_id").agg(F.array_sort(F.collect_list(F.struct("source_id", unseen.alias("share")))).alias("all"))
        .select("lang_id", F.col("all.source_id").alias("sources"), F.col("all.share").alias("unseen"))
    )
    vectors = shares.groupBy("lang_id", "term").agg(F.collect_list(F.struct("source_id", "share")).alias("all"))
    vectors = vectors.select("lang_id", F.col("all.source_id").alias("found"), F.col("all.share").alias("shares"))
    others = totals.select("lang_id", F.col("source_id").alias("other_id"), F.col("source").alias("item"))
    pairs = (
        totals.join(others, "lang_id").where("source_id != other_id")
        .join(_distances(vectors.join(sources, "lang_id")), ["source_id", "other_id"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value"))
    )

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    first = terms.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(first)
