"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every
    node of ``edges`` (columns ``a`` and ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then links its smaller neighbours and
    itself to that one.  The graph shrinks to stars in about as many rounds as
    the logarithm of its size.  Only edges are shuffled, and minima are taken
    before the shuffle, so a node with very many links is no burden."""
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, mark = materialize(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(small.union(low).distinct(), "links")
    return links.union(links.select("b", "b").distinct()).toDF("node", "component")
