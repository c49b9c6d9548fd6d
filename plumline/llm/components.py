"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumline.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b: long) to the smallest node of its component.

    Rounds of large-star and small-star linking: neighbours move to the
    smallest node that their common neighbour knows, until every component is
    a star.  The number of rounds grows with the logarithm of the longest path.
    Each round's edges are written to the shared folder.  So are the smallest
    neighbours, as a join of two plain tables can split a node of very many edges.
    """
    edges = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")),
                                F.sum(F.xxhash64("a", "b") % 1000003)).head())
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        large = stored(both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct(), "large-stars")
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = large.join(least, "a").select(F.inline(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"),
                                                                  F.col("m").alias("b")))))
        edges = stored(small.where("a != b").distinct(), "edges")
