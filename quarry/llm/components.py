"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.lineage import saved


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component`` for every id in ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest id that can be reached. Each round links the
    larger neighbours of an id, then the smaller ones, to its smallest
    neighbour, until every id hangs directly on the smallest of its component.
    Rounds grow with the logarithm of the longest chain, and an id with very
    many links is only ever aggregated or joined, never gathered.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while (now := _fingerprint(edges)) != state:
        state = now
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upward = edges.select(F.col("b").alias("a"), F.col("a").alias("v"))
        large = upward.join(lowest, "a").select(F.col("v").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.union(low.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
