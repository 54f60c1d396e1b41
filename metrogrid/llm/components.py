"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogrid.llm.checkpoints import saved


def _with_least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge a -> b with `least`, the smallest b of its a."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node (`component`) that each `node` of `edges` can reach.

    `edges` has columns `a` and `b`, in any direction. Nodes that only have an
    edge to themselves or a null end are left out. Every step hangs the
    neighbours of each node to its smallest one, first the larger neighbours and
    then the smaller ones, until all edges lead straight to the smallest node of
    their component; the number of steps grows with the logarithm of its size.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least_neighbour(both).where("b > a").select(
            F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        smaller = _with_least_neighbour(larger)
        edges = saved(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            smaller.select("a", F.col("least").alias("b"))).where("a != b").distinct())
