"""Phrases of two or three words that occur together more than their parts suggest.

Phrases are counted in counting quotient filters.  Words have numbers, so a phrase
is a whole number, which a reversible permutation spreads evenly.  The upper bits of
the result, the quotient, are a slot, and the filter only stores how many phrases
each slot holds; the lower bits, the remainder, are kept in full.  Nothing is lost, so
counts are exact, in a few bytes each.

1. Texts are read in blocks.  A block gives its distinct words with their counts, and
   the sequence of its words as numbers of the block.
2. Words that are frequent enough for a phrase are numbered over all languages.
3. Each block counts its phrases of such words in filters, one per shard of the
   permuted numbers, so no phrase is hot: a block sends it once.
4. The filters of a shard, sorted as they are, are merged.

A null text is empty, and a null language counts as ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.rows import text_parts
from tillbook.operators.ordering import positions
from tillbook.session import materialize

BLOCK_WORDS = 1 << 21
PART_WORDS = 1 << 20  # words of a block whose phrases are counted at a time
SHARD_PHRASES = 1 << 21  # occurrences of phrases that a shard holds on average
LEAST_COUNT = 10
LEAST_COVER = 50  # percent of a phrase's occurrences that a longer one must hold to replace it
TOP_PHRASES = 2_000

# Pieces end at these; a tab separates words as a space does.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")
NOTHING, PIECE_END, FIRST_WORD = 0, 1, 2


class Numbers(dict):
    """Words of a block, numbered in the order in which they appear."""

    def __init__(self):
        super().__init__({b"": NOTHING, b"\n": PIECE_END})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def word_sequence(text: str | None, numbers: Numbers) -> np.ndarray:
    """A text's words as numbers, with ``PIECE_END`` between pieces and last."""
    found = []
    for part in text_parts(text):
        words = part.encode().lower().translate(PLAIN).replace(b"\n", b" \n ").split(b" ")
        found.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    found = np.append(np.concatenate(found), np.int32(PIECE_END))
    return found[found != NOTHING]


def word_blocks(docs: DataFrame) -> DataFrame:
    """Per block and language of ``docs`` (``lang``, ``text``): a row with the
    sequence ``words``, and a row per distinct ``word`` with its number and count."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: dict[str, tuple[Numbers, list[np.ndarray]]] = {}
        sizes: dict[str, int] = {}
        done = 0

        def close(lang: str) -> Iterator[pd.DataFrame]:
            nonlocal done
            (numbers, parts), sizes[lang] = blocks.pop(lang), 0
            words, done = np.concatenate(parts), done + 1
            yield pd.DataFrame({"lang": [lang], "block": done, "number": None, "word": None, "n": None, "words": [words.tobytes()]})
            rows = pd.DataFrame({"word": list(numbers), "n": np.bincount(words, minlength=len(numbers))})
            rows = rows.assign(number=rows.index, lang=lang, block=done, words=None)[FIRST_WORD:]
            for at in range(0, len(rows), 50_000):
                yield rows[at : at + 50_000]

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                numbers, parts = blocks.setdefault(lang, (Numbers(), []))
                parts.append(word_sequence(text, numbers))
                sizes[lang] = sizes.get(lang, 0) + len(parts[-1])
                if sizes[lang] >= BLOCK_WORDS:
                    yield from close(lang)
        for lang in list(blocks):
            yield from close(lang)

    rows = docs.select("lang", "text").mapInPandas(read, "lang string, block long, number int, word binary, n long, words binary")
    return rows.withColumn("block", F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("block"))


@dataclass(frozen=True)
class Packing:
    """Phrases as whole numbers: three words of ``bits`` each, the third 0 in a
    phrase of two.  What does not fit in 64 bits, if anything, is the segment."""

    bits: int

    @property
    def size(self) -> int:
        return min(64, 3 * self.bits)

    def pack(self, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        b = np.uint64(self.bits)
        key = (first << (b + b)) | (second << b) | third
        return first >> np.uint64(64 - 2 * self.bits), self.permuted(key)

    def unpack(self, segment: int, key: np.ndarray) -> list[np.ndarray]:
        key, b, mask = self.restored(key), np.uint64(self.bits), np.uint64((1 << self.bits) - 1)
        first = (key >> (b + b)) | np.uint64(segment << (64 - 2 * self.bits))
        return [first, (key >> b) & mask, key & mask]

    def permuted(self, key: np.ndarray) -> np.ndarray:
        for _ in range(2):
            key = self._folded(key * np.uint64(self._odd) & self._mask)
        return key

    def restored(self, key: np.ndarray) -> np.ndarray:
        for _ in range(2):
            key = self._folded(key) * np.uint64(pow(self._odd, -1, 1 << self.size)) & self._mask
        return key

    def _folded(self, key: np.ndarray) -> np.ndarray:
        return key ^ (key >> np.uint64((self.size + 1) // 2))  # its own inverse

    @property
    def _odd(self) -> int:
        return 0x9E3779B97F4A7C15 & ((1 << self.size) - 1)

    @property
    def _mask(self) -> np.uint64:
        return np.uint64((1 << self.size) - 1)


def filter_bytes(keys: np.ndarray, counts: np.ndarray, size: int) -> bytes:
    """A filter of sorted distinct keys below 2**``size``: the number of keys in
    each slot, all remainders, and counts in a byte each, large ones apart."""
    slots = min(size, max(0, len(keys).bit_length() - 1))
    rest = size - slots
    held = np.bincount((keys >> np.uint64(rest)).astype(np.int64) if slots else np.zeros(len(keys), np.int64), minlength=1 << slots)
    held = held.astype(np.min_scalar_type(held.max(initial=0)))
    remainders = (keys & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-rest // 8)]
    large = np.flatnonzero(counts > 254)
    head = np.array([len(keys), slots, held.itemsize, len(large)], "<u8")
    small = np.minimum(counts, 255).astype(np.uint8)
    return b"".join(x.tobytes() for x in (head, held, remainders, small, counts[large].astype("<u8")))


def filter_content(data: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys, sorted, and counts of a filter."""
    n, slots, width, large = (int(x) for x in np.frombuffer(data, "<u8", 4))
    rest = size - slots
    at, used = 32, -(-rest // 8)
    held = np.frombuffer(data, f"<u{width}", 1 << slots, at)
    at += held.nbytes
    remainders = np.zeros((n, 8), np.uint8)
    remainders[:, :used] = np.frombuffer(data, np.uint8, n * used, at).reshape(n, used)
    at += n * used
    counts = np.frombuffer(data, np.uint8, n, at).astype(np.uint64)
    counts[counts == 255] = np.frombuffer(data, "<u8", large, at + n)
    quotients = np.repeat(np.arange(1 << slots, dtype=np.uint64), held)
    return (quotients << np.uint64(rest) if slots else quotients) | remainders.view("<u8").ravel(), counts


def merged(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list of keys and counts from several."""
    keys, counts = (np.concatenate(x) for x in zip(*filters))
    order = np.argsort(keys, kind="stable")  # merges runs that are sorted already
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts, starts)


def phrase_counts(blocks: DataFrame, vocabulary: DataFrame, least_count: int) -> DataFrame:
    """``first``, ``second``, ``third`` and ``a``, the occurrences, of each phrase
    of words in ``vocabulary`` (``lang``, ``word``, ``id`` from 1) that is
    frequent enough.  ``third`` is 0 in phrases of two words."""
    top = vocabulary.agg(F.coalesce(F.max("id"), F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    packing = Packing(int(top[0]).bit_length())
    split = min(packing.size, (2 * int(top[1]) // SHARD_PHRASES).bit_length())
    low = packing.size - split  # bits of a key within its shard

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for words, numbers, ids in zip(batch["words"], batch["numbers"], batch["ids"]):
                words = np.frombuffer(words, np.int32)
                known = np.zeros(words.max() + 1, np.uint64)
                known[np.asarray(numbers)] = ids
                for at in range(0, len(words), PART_WORDS):
                    # Phrases that begin in this part may end in the next.
                    n = min(PART_WORDS, len(words) - at)
                    w = np.append(known[words[at : at + n + 2]], np.zeros(2, np.uint64))
                    yield filters_of(w[:n], w[1 : n + 1], w[2 : n + 2])

    def filters_of(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> pd.DataFrame:
        two = (first > 0) & (second > 0)
        three = two & (third > 0)
        packed = [packing.pack(first[two], second[two], np.uint64(0)), packing.pack(first[three], second[three], third[three])]
        segments, keys = (np.concatenate(x) for x in zip(*packed))
        rows = []
        for segment in np.unique(segments):
            found, n = np.unique(keys[segments == segment], return_counts=True)
            ends = np.searchsorted(found >> np.uint64(low) if split else np.zeros(len(found)), np.arange((1 << split) + 1))
            for shard, (a, b) in enumerate(zip(ends, ends[1:])):
                if b > a:
                    rows.append((int(segment), shard, filter_bytes(found[a:b] & np.uint64((1 << low) - 1), n[a:b], low)))
        return pd.DataFrame(rows, columns=["segment", "shard", "filter"])

    def merge(key: tuple[int, int], filters: pd.DataFrame) -> pd.DataFrame:
        keys, counts = merged([filter_content(x, low) for x in filters["filter"]])
        often = counts >= least_count
        shard = np.uint64(key[1] << low) if split else np.uint64(0)
        words = packing.unpack(key[0], keys[often] | shard)
        return pd.DataFrame({c: x.astype(np.int64) for c, x in zip(("first", "second", "third", "a"), (*words, counts[often]))})

    known = (
        blocks.where("word is not null").join(vocabulary.select("lang", "word", "id"), ["lang", "word"])
        .groupBy("block").agg(F.collect_list(F.struct("number", "id")).alias("all"))
        .select("block", F.col("all.number").alias("numbers"), F.col("all.id").alias("ids"))
    )
    texts = blocks.where("words is not null").select("block", "words").join(known, "block").drop("block")
    filters = texts.mapInPandas(count, "segment long, shard long, filter binary")
    return filters.groupBy("segment", "shard").applyInPandas(merge, "first long, second long, third long, a long")


def score(a: Column, left: Column, right: Column) -> Column:
    """Millionths of ``a``²/(``left`` ``right``), rounded down, exact at any size."""
    a, left, right = (c.cast("decimal(13,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000), left * right)


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, top_phrases: int = TOP_PHRASES) -> DataFrame:
    """The best phrases of each language, with their counts ``a``, those of the two
    parts of their weakest cut, ``l`` and ``r``, and ``n``, all words of the
    language.  A phrase that mostly occurs inside a longer one is left out."""
    blocks = materialize(word_blocks(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")), "word-blocks")
    words = materialize(blocks.where("word is not null").groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    langs = words.groupBy("lang").agg(F.sum("n").alias("n"))
    order = [F.col("lang"), F.col("word")]
    vocabulary = materialize(positions(words.where(F.col("n") >= least_count), order, out="id"), "vocabulary")
    phrases = materialize(phrase_counts(blocks, vocabulary, least_count), "phrases")

    def word(column: str) -> DataFrame:
        return vocabulary.select(F.col("id").alias(column), F.col("word").cast("string").alias(f"{column}_word"), F.col("n").alias(f"{column}_n"))

    pairs, triples = phrases.where("third = 0").drop("third"), phrases.where("third > 0")
    firsts = vocabulary.select(F.col("id").alias("first"), "lang", F.col("word").cast("string").alias("first_word"), F.col("n").alias("first_n"))
    covered = (
        triples.select("first", "second", "a").union(triples.select("second", "third", "a"))
        .groupBy("first", "second").agg(F.max("a").alias("longer"))
    )
    two = (
        pairs.join(covered, ["first", "second"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < LEAST_COVER * F.col("a")))
        .join(firsts, "first").join(word("second"), "second")
        .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), "a", F.col("first_n").alias("l"), F.col("second_n").alias("r"))
        .withColumn("score", score(F.col("a"), F.col("l"), F.col("r")))
    )
    early = score(F.col("a"), F.col("first_n"), F.col("last_two"))
    late = score(F.col("a"), F.col("first_two"), F.col("third_n"))
    three = (
        triples.join(pairs.withColumnRenamed("a", "first_two"), ["first", "second"])
        .join(pairs.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("last_two")), ["second", "third"])
        .join(firsts, "first").join(word("second"), "second").join(word("third"), "third")
        .withColumns({"early": early, "late": late})
        .select(
            "lang", F.concat_ws(" ", "first_word", "second_word", "third_word").alias("phrase"), "a",
            F.when(F.expr("early <= late"), F.col("first_n")).otherwise(F.col("first_two")).alias("l"),
            F.when(F.expr("early <= late"), F.col("last_two")).otherwise(F.col("third_n")).alias("r"),
            F.least("early", "late").alias("score"),
        )
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_phrases)
    return ranked.join(langs, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
