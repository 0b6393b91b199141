"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcheck.sources.tables import materialize


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Connect the neighbours in ``b`` of each ``a`` to the smallest of them and of ``a``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    near = links.join(least, "a")
    if larger_only:
        return near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = near.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node with a link.

    ``links`` holds undirected links in integer columns ``a`` and ``b``. Each
    round first connects the larger neighbours of every node, then its smaller
    ones, to the smallest of them, until only stars are left; the number of
    rounds grows with the logarithm of the longest chain. Links stay as many as
    nodes, a node with very many links is combined before the shuffle, and
    every round is stored, so a lost executor costs one round at most. An empty
    table gives an empty result; repeated links and links to oneself are fine.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = _to_smallest(both, larger_only=True).distinct()
        edges, before = materialize(_to_smallest(outward, larger_only=False).distinct(), "links"), state
