"""Connected components of a graph that only exists as a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a`` and ``b``, bigint) to its component.

    Returns ``node`` and ``component``, the smallest node reachable. Alternates two
    contractions until nothing changes: each node passes its smallest neighbour to its
    larger neighbours, then to its smaller ones. The number of rounds grows with the
    logarithm of the longest chain, and no step holds a component in one task. Self
    loops, repeated edges and rows with a null are harmless; nodes without any other
    neighbour do not appear.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                                F.least("a", "b").alias("low")).distinct(), "edges")
    before, now = None, _state(edges)
    while now != before:
        edges = stored(_to_smaller(_to_larger(edges)), "edges")
        before, now = now, _state(edges)
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Row count and order-free hash, equal for equal edge tables."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node it sees."""
    seen = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select("low", "high"))
    least = seen.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (seen.where("other > node").join(least, "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    rest = (edges.join(least, "high").where("low <> least")
            .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return rest.union(least.select("high", "least")).distinct()
