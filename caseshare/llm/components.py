"""Connected components of large graphs by alternating large-star and small-star steps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseshare.session import shared_folder

EDGES_PER_PARTITION = 50_000


def _nearest(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Each ``node`` with the smallest number among itself and its neighbours."""
    return edges.groupBy(F.col(node).alias("__node")).agg(F.least(F.min(other), F.col("__node")).alias("__least"))


def _large_star(edges: DataFrame, partitions: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    ways = F.array(F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
                   F.struct(F.col("low").alias("node"), F.col("high").alias("other")))
    both = edges.select(F.inline(ways))
    least = _nearest(both, "node", "other")
    return (both.where("other > node").join(least, F.col("node") == F.col("__node"))
            .select(F.col("other").alias("high"), F.col("__least").alias("low")).coalesce(partitions).distinct())


def _small_star(edges: DataFrame, partitions: int) -> DataFrame:
    """Link every node, and its smaller neighbours, to the smallest of them."""
    least = _nearest(edges, "high", "low")
    linked = (edges.join(least, F.col("high") == F.col("__node"))
              .select(F.explode(F.array("high", "low")).alias("high"), F.col("__least").alias("low")))
    return linked.where("high <> low").coalesce(partitions).distinct()


def _size_and_sum(edges: DataFrame) -> tuple[int, object]:
    """The number of edges and a sum of their hashes, which tell whether a round changed any."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node with a link: the smallest node it is connected to.

    Both steps keep the components and turn them towards stars around their smallest
    nodes; the number of rounds grows with the logarithm of the size. Each round is
    written to the shared checkpoint folder, so a lost executor repeats one round at most.
    A node with very many links is reduced to its minimum before it is shuffled. Edges are
    packed into partitions of a fixed size, so a small graph makes few tasks and small files.
    """
    shared_folder(links.sparkSession)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct()
    edges = edges.checkpoint()
    before = _size_and_sum(edges)
    while True:
        partitions = max(1, math.ceil(before[0] / EDGES_PER_PARTITION))
        edges = _small_star(_large_star(edges.coalesce(partitions), partitions), partitions).checkpoint()
        now = _size_and_sum(edges)
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(edges.select("low", "low").coalesce(partitions).distinct())
