"""Near-duplicate embeddings by iterative quantisation.

A rotation is learnt that turns vectors into balanced binary codes with little
loss (iterative quantisation).  The bits of the codes, of several such rotations
from different starts, are cut into keys of a few bits, each the index of one
Hamming table.  Vectors that share a key in any table are compared by their
original components in double precision and linked when their cosine is at least 0.9.

Keys get a bit longer each time the number of vectors doubles, so tables stay
sparse, and as many tables are used as make a pair at the threshold
miss all of them once in a thousand times.  Equal vectors are one node with a
weight.  A full bucket is cut into blocks and every pair of blocks is
compared by a task of its own, so one crowded bucket is never held whole.  A
pair that meets in several tables counts in the first.

The rotations are fitted on the Spark driver from at most ``sample_rows``
vectors in hash order; the tables hold every vector.  Vectors that are null, empty, zero or hold
null or non-finite components link with nothing, nor do vectors of different
lengths with one another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.components import components
from tillbook.session import materialize

COSINE = 0.9
SAMPLE_ROWS = 10_000
MISSED = 1e-3  # share of pairs at the threshold that no table may find
BLOCK_ROWS = 1_000


def quantising_rotation(x: np.ndarray, seed: int, steps: int = 30) -> np.ndarray:
    """A rotation after which the signs of ``x`` lie close to its values."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(x.shape[1], x.shape[1])))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(x @ rotation >= 0, 1.0, -1.0).T @ x)
        rotation = (left @ right).T
    return rotation


class HammingTables:
    """Keys of vectors in every table."""

    def __init__(self, sample: np.ndarray, rows: int, cosine: float = COSINE, missed: float = MISSED):
        size = sample.shape[1]
        self.bits = min(size, max(6, math.ceil(math.log2(max(2, rows))) - 3))
        same = (1 - math.acos(cosine) / math.pi) ** self.bits
        self.tables = math.ceil(math.log(missed) / math.log(1 - same))
        per_rotation = size // self.bits
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        rotations = [quantising_rotation(unit, i) for i in range(-(-self.tables // per_rotation))]
        self.planes = np.concatenate([r[:, : per_rotation * self.bits] for r in rotations], axis=1)
        self.planes = self.planes[:, : self.tables * self.bits]

    def keys(self, x: np.ndarray) -> np.ndarray:
        signs = (x @ self.planes >= 0).reshape(len(x), self.tables, self.bits)
        return signs @ (1 << np.arange(self.bits, dtype=np.int64))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _linked(block: pd.DataFrame, index: HammingTables, cosine: float) -> pd.DataFrame | None:
    """Links within one bucket, or between two of its blocks."""
    x, node = _unit(block["vector"]), block["node"].to_numpy()
    near = np.triu(x @ x.T >= cosine, 1)
    side = block["side"].to_numpy()
    if block["low"].iat[0] != block["high"].iat[0]:
        near &= side[:, None] != side[None, :]
    a, b = near.nonzero()
    if not len(a):
        return None
    used = np.unique(np.concatenate([a, b]))
    keys = np.zeros((len(x), index.tables), np.int64)
    keys[used] = index.keys(x[used])
    table, weight, links = block["table"].iat[0], block["weight"].to_numpy(), np.zeros(len(x), np.int64)
    for start in range(0, len(a), 100_000):
        i, j = a[start : start + 100_000], b[start : start + 100_000]
        first = ~(keys[i, :table] == keys[j, :table]).any(1)
        np.add.at(links, i[first], weight[j[first]])
        np.add.at(links, j[first], weight[i[first]])
    label = np.arange(len(x))
    while True:  # smallest position that each can reach inside the block
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        np.minimum.at(lower, b, label[a])
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    return pd.DataFrame({"node": node[used], "links": links[used], "hub": node[label[used]]})


def _usable(vector: Column) -> Column:
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda v: v != 0), F.lit(False))


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """One row per input row: its id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (whether that is the row's own)."""
    rows = materialize(
        vectors.select(
            F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.monotonically_increasing_id().alias("row")
        ).withColumn("usable", _usable(F.col("vector"))),
        "vectors",
    )
    nodes = materialize(
        rows.where("usable").groupBy("vector").agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("weight")), "nodes"
    )
    edges, counts = None, None
    for (size,) in nodes.select(F.size("vector")).distinct().collect():  # lengths of vectors: one, or a few
        own = nodes.where(F.size("vector") == size)
        sample = own.orderBy(F.xxhash64("node"), "node").limit(sample_rows).select("vector").collect()
        index = HammingTables(np.array([r.vector for r in sample], dtype=np.float64), own.count(), cosine)
        links = materialize(_links(own, index, cosine), "vector-links")
        found = links.groupBy("node").agg(F.sum("links").alias("links"))
        edges = links if edges is None else edges.union(links)
        counts = found if counts is None else counts.union(found)
    if edges is None:
        return rows.select(
            F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
            F.lit(True).alias("kept"),
        )
    found = components(edges.select(F.col("node").alias("a"), F.col("hub").alias("b")))
    placed = nodes.join(found, "node", "left").join(counts, "node", "left").select(
        "vector", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
    )
    placed = (
        rows.join(placed.withColumn("usable", F.lit(True)), ["vector", "usable"], "left")
        # A row that links with nothing is a component of its own.
        .withColumn("component", F.coalesce("component", -1 - F.col("row")))
    )
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    return placed.join(smallest, "component").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _links(nodes: DataFrame, index: HammingTables, cosine: float) -> DataFrame:
    """Per bucket: nodes with links found there, their number, and the
    smallest-placed node they hang together with."""

    @F.pandas_udf("array<long>")
    def keys(vector: pd.Series) -> pd.Series:
        return pd.Series(list(index.keys(_unit(vector))))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        bucket = ["table", "key", "low", "high"]
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            ids = batch[bucket].to_numpy()
            cuts = np.flatnonzero((ids[1:] != ids[:-1]).any(1)) + 1
            edges = [0, *cuts]
            for start, end in zip(edges, edges[1:]):  # the last bucket may go on in the next batch
                if end - start > 1 and (found := _linked(batch.iloc[start:end], index, cosine)) is not None:
                    yield found
            held = batch.iloc[edges[-1] :]
        if held is not None and len(held) > 1 and (found := _linked(held, index, cosine)) is not None:
            yield found

    keyed = materialize(nodes.select("node", F.posexplode(keys("vector")).alias("table", "key")), "keys")
    full = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    side = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    return (
        keyed.join(full, ["table", "key"]).withColumn("blocks", blocks).withColumn("side", side)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")})
        .join(nodes, "node")
        .select("table", "key", "low", "high", "side", "node", "weight", "vector")
        .repartition("table", "key", "low", "high")
        .sortWithinPartitions("table", "key", "low", "high")
        .mapInPandas(compare, "node long, links long, hub long")
    )
