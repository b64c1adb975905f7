"""Near-duplicate documents by BagMinHash signatures.

A document is the multiset of its five-word shingles.  Two documents are near
copies when the overlap of their multisets (weighted Jaccard similarity) is
at least 0.8, or as much as the caller asks for; classes of near copies are the connected components of that
relation.

1. Signatures.  Every shingle starts Poisson processes over its weight, cut
   into blocks that double in size, so that equal shingles share their
   points up to the smaller of their weights.  A register keeps the earliest
   point that falls into it.  Two documents agree in a register with a
   probability equal to their similarity.
2. Bands.  Documents that agree in all registers of a band are candidates.
   In each band the document that meets most others is compared with all of
   them.  Whoever is not linked that way is then compared with every member of
   another class, once per pair, unless too few of its shingles occur in
   other classes at all.  So no link is lost, yet a large group of copies
   costs work in proportion to its size.  The comparison is by parity
   sketches: each shingle flips one bit, so two sketches never differ in more
   bits than their multisets in shingles, and pairs too far apart are ruled
   out without reading them.
3. Verification.  Candidates count only if their exact multisets overlap
   enough.

Documents with equal multisets are one node throughout.  Words are runs of
letters and digits, lower-cased; a text of fewer than five words is one
shingle.  Texts without words, null ones included, are never linked.  The
row with the smallest id of a class stays (of rows sharing it, one).
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.llm.components import components
from tillbook.llm.rows import keep_rows
from tillbook.session import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
REGISTERS = 192
PARITY_BITS = 2048
BAND_SIZES = (6, 4, 3, 2, 1)
# How often a pair just similar enough may miss all bands.
MOST_MISSED = 1 / 16_000

_WORD = re.compile(r"\w+")
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's different shingles and how often each occurs."""
    found = _WORD.findall((text or "").lower())
    words = np.fromiter((crc32(w.encode()) for w in found), np.uint64, len(found))
    size = min(SHINGLE_WORDS, len(words))
    rolled = np.zeros(len(words) - size + 1 if size else 0, np.uint64)
    for i in range(size):
        rolled = _mixed(rolled * _STEP + words[i : len(words) - size + 1 + i])
    return np.unique(rolled, return_counts=True)


def signature(elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The earliest point in each register."""
    # Weight is covered by blocks [0,1), [1,2), [2,4), [4,8) and so on.
    blocks = np.ceil(np.log2(weights)).astype(int) + 1
    which = np.repeat(np.arange(len(elements)), blocks)
    block = np.arange(len(which)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    low = np.where(block == 0, 0.0, 2.0 ** (block - 1))
    width, weight = np.maximum(low, 1.0), weights[which]
    key = _mixed(elements[which] + block.astype(np.uint64) * _STEP)
    # Eight points per register, rounded up, mostly fill all registers in one pass.
    registers, points = np.full(REGISTERS, np.inf), -(-8 * REGISTERS // len(key))
    while len(key):
        draw = _mixed(key[:, None] + np.arange(1, points + 1, dtype=np.uint64) * _STEP)
        gaps = -np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        time = np.cumsum(gaps / width[:, None], axis=1)
        place = _mixed(draw ^ _STEP)
        height = low[:, None] + (place >> np.uint64(32)).astype(np.float64) * 2.0**-32 * width[:, None]
        inside = height < weight[:, None]
        np.minimum.at(registers, (place % np.uint64(REGISTERS)).astype(np.int64)[inside], time[inside])
        # A process is done once it is later than every register.
        going = time[:, -1] <= registers.max()
        key, low, width, weight, points = key[going], low[going], width[going], weight[going], points * 2
    return registers


def sketch_limits(similarity: float) -> tuple[int, int]:
    """Registers per band, and the most bits in which the sketches of near
    copies differ: 6 and 40 at 0.8, looser below, so that no more pairs are
    missed there."""
    agree = min(similarity, SIMILARITY)
    sizes = [n for n in BAND_SIZES if (1 - agree**n) ** (REGISTERS // n) <= MOST_MISSED]
    if agree <= 0 or not sizes:
        raise ValueError(f"signatures of {REGISTERS} registers can't find pairs of similarity {similarity}")
    # One bit per register, which differs in half of the registers that do;
    # the limit is five standard deviations above the average.
    apart = REGISTERS * (1 - agree) / 2
    return sizes[0], math.ceil(apart + 5 * math.sqrt(apart * (1 + agree) / 2))


def _node(elements: np.ndarray, weights: np.ndarray) -> bytes:
    return hashlib.blake2b(elements.tobytes() + weights.astype(np.int64).tobytes(), digest_size=16).digest()


_LONGS = T.ArrayType(T.LongType())


def _features(band_size: int) -> Callable[[str], Column]:
    @F.pandas_udf(T.StructType().add("node", "binary").add("size", "integer").add("bits", _LONGS).add("bands", _LONGS))
    def features(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            elements, weights = shingles(text)
            if not len(elements):
                rows.append((None, 0, None, None))
                continue
            values = _mixed(signature(elements, weights).view(np.uint64))
            bits = np.packbits((values & np.uint64(1)).astype(np.uint8)).view(np.int64)
            bands = np.arange(REGISTERS // band_size, dtype=np.uint64)
            for column in values.reshape(-1, band_size).T:
                bands = _mixed(bands * _STEP + column)
            rows.append((_node(elements, weights), int(weights.sum()), bits, bands.view(np.int64)))
        return pd.DataFrame(rows, columns=["node", "size", "bits", "bands"])

    return features


def parities(elements: np.ndarray) -> np.ndarray:
    """Which of the sketch's bits an odd number of ``elements`` flips."""
    flips = np.bincount((elements % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


@F.pandas_udf(T.StructType().add("node", "binary").add("elements", _LONGS).add("parity", _LONGS))
def _multiset(texts: pd.Series) -> pd.DataFrame:
    """Each occurrence of a shingle as a number of its own, so that plain set
    overlap measures multisets, and their parity sketch."""
    rows = []
    for text in texts:
        elements, weights = shingles(text)
        nth = np.arange(weights.sum()) - np.repeat(np.cumsum(weights) - weights, weights)
        each = _mixed(np.repeat(elements, weights) + nth.astype(np.uint64) * _STEP)
        rows.append((_node(elements, weights), each.view(np.int64), parities(each)))
    return pd.DataFrame(rows, columns=["node", "elements", "parity"])


def _plausible(similarity: float, most_bits: int) -> Column:
    """Whether the sketches of ``x`` and ``y`` leave them a chance."""
    apart = sum(F.bit_count(F.col("x.bits")[i].bitwiseXOR(F.col("y.bits")[i])) for i in range(REGISTERS // 64))
    sizes = F.least("x.size", "y.size") >= F.greatest("x.size", "y.size") * similarity
    return sizes & (apart <= most_bits)


def _within_reach(similarity: float) -> Column:
    """Whether the parity sketches of ``x`` and ``y`` differ in no more bits than
    near copies of their sizes can in shingles.  False only for pairs that are
    not near copies."""
    apart = F.aggregate(
        F.zip_with("x_parity", "y_parity", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, bits: total + bits
    )
    return apart * (1 + similarity) <= (F.col("x.size") + F.col("y.size")) * (1 - similarity) + 1e-6


def _verified(pairs: DataFrame, multisets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose multisets overlap enough."""
    one = multisets.select(F.col("node").alias("a"), F.col("elements").alias("of_a"))
    other = multisets.select(F.col("node").alias("b"), F.col("elements").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(one, "a").join(other, "b")
        .where(shared >= similarity * (F.size("of_a") + F.size("of_b") - shared))
        .select("a", "b")
    )


def _shared_sizes(nodes: DataFrame, multisets: DataFrame) -> DataFrame:
    """How much of each node's multiset occurs in another class of ``nodes``:
    the most that it can have in common with any node there."""
    holders = Window.partitionBy("element")
    return (
        multisets.join(nodes, "node").select("node", "class", F.explode("elements").alias("element"))
        .withColumn("elsewhere", F.min("class").over(holders) != F.max("class").over(holders))
        .groupBy("node").agg(F.count_if("elsewhere").alias("shared"))
    )


def near_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """One row per input row: its id, ``class_id`` (smallest id among its near
    copies, itself included), ``class_size``, ``kept``, and ``text_sha256``."""
    band_size, most_bits = sketch_limits(similarity)
    plausible = _plausible(similarity, most_bits)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = materialize(
        texts.select(
            "id", F.monotonically_increasing_id().alias("row"),
            F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("sha"), _features(band_size)("text").alias("f"),
        ).select("id", "row", "sha", "f.*"),
        "signatures",
    )
    nodes = rows.where("size > 0").groupBy("node").agg(
        F.first("size").alias("size"), F.first("bits").alias("bits"), F.first("bands").alias("bands"),
        F.min("row").alias("row"),
    )
    banded = nodes.select("node", "row", F.struct("node", "size", "bits").alias("doc"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    banded = materialize(banded.join(shared, "band"), "bands")
    met = banded.groupBy("node").agg(F.sum("members").alias("met"), F.first("row").alias("row"))

    # Multisets of the documents that have any candidate, read once.
    wanted = met.join(rows.select("row", F.col("id").alias("wanted_id"), F.col("sha").alias("wanted_sha")), "row")
    multisets = materialize(
        texts.withColumn("sha", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
        .join(wanted, (F.col("sha") == F.col("wanted_sha")) & F.col("id").eqNullSafe(F.col("wanted_id")), "left_semi")
        .select(_multiset("text").alias("m")).select("m.*").dropDuplicates(["node"]),
        "multisets",
    )

    hubs = banded.join(met.select("node", "met"), "node").groupBy("band").agg(F.max(F.struct("met", "doc")).alias("hub"))
    hubs = materialize(hubs.select("band", F.col("hub.doc").alias("hub")), "hubs")
    starred = (
        banded.join(hubs, "band").select(F.col("doc").alias("x"), F.col("hub").alias("y"))
        .where((F.col("x.node") != F.col("y.node")) & plausible)
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    )
    links = materialize(_verified(starred, multisets, similarity), "near-links")
    found = components(links)

    def member(doc: str) -> Column:
        return F.coalesce("component", F.col(f"{doc}.node"))

    hub_class = hubs.join(found, F.col("hub.node") == F.col("node"), "left").select("band", member("hub").alias("hub_class"))
    placed = (
        banded.select("band", "doc", "node").join(found, "node", "left").select("band", "doc", member("doc").alias("class"))
        .join(hub_class, "band").withColumn("apart", F.col("class") != F.col("hub_class"))
    )
    placed = materialize(placed.join(placed.where("apart").select("band").distinct(), "band"), "unsettled")
    # A document with too little in common with all other classes together has no near copy there.
    shared = _shared_sizes(placed.select("doc.node", "class").distinct(), multisets)
    bands = banded.groupBy("node").agg(F.collect_list("band").alias("bands"))
    placed = (
        placed.join(shared, F.col("doc.node") == F.col("node")).drop("node")
        .where(F.col("shared") >= similarity * F.col("doc.size"))
        .join(bands.join(multisets.select("node", "parity"), "node"), F.col("doc.node") == F.col("node"))
    )
    kept = ("class", "shared", "bands", "parity")
    x = placed.where("apart").select("band", *[F.col(c).alias(f"x_{c}") for c in kept], F.col("doc").alias("x"))
    y = placed.select("band", *[F.col(c).alias(f"y_{c}") for c in (*kept, "apart")], F.col("doc").alias("y"))
    most = F.least("x_shared", "y_shared")
    rest = (
        x.join(y, "band")
        .where((F.col("x_class") != F.col("y_class")) & (~F.col("y_apart") | (F.col("x.node") < F.col("y.node"))))
        .where((most >= similarity * (F.col("x.size") + F.col("y.size") - most)) & plausible)
        .where(_within_reach(similarity))
        # Two documents that share several bands meet in the smallest only.
        .where(F.array_min(F.array_intersect("x_bands", "y_bands")) == F.col("band"))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )
    more = _verified(rest, multisets, similarity)
    found = components(links.union(more))

    classed = rows.join(found, "node", "left").withColumn(
        "class", F.coalesce("component", "node", F.col("row").cast("string").cast("binary"))
    )
    classes = classed.groupBy("class").agg(F.min(F.struct("id", "row")).alias("first"), F.count(F.lit(1)).alias("class_size"))
    return classed.join(classes, "class").select(
        F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "class_size",
        (F.col("first.row") == F.col("row")).alias("kept"), F.col("sha").alias("text_sha256"),
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one row left of each class of near copies, all columns
    unchanged."""
    kept = near_classes(docs, id_col, text_col, **options).where("kept").select(
        F.col(id_col).alias("kept_id"), F.col("text_sha256").alias("kept_sha")
    )
    return keep_rows(docs, kept, id_col, F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256))
