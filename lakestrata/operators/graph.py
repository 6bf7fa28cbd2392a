"""Connected components of an undirected graph with the large-star / small-star method.

The method (Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii,
"Connected Components in MapReduce and Beyond", SoCC 2014) alternates two
rewrites of the edge set, each a group-by and a join, until nothing
changes; it needs a number of rounds logarithmic in the number of nodes,
not in the graph's diameter.  At the end every node points at the
smallest node of its component.  Edge sets are checkpointed each round to
cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import checkpoint


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _with_lowest(edges: DataFrame, low: DataFrame) -> DataFrame:
    """Join each edge with its node's lowest neighbour ``m``.

    The lowest neighbours are dealt out anew first, so that both sides of the
    join are plain exchanges and the edges of a hub can be split over tasks.
    """
    return edges.join(low.repartition(F.rand(7)), "u")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of ``u`` to the smallest node of ``u``'s neighbourhood."""
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _with_lowest(both.where("v > u"), low).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect ``u`` and its smaller neighbours to the smallest of them (edges point downwards)."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = _with_lowest(edges, low).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(low.select("u", F.col("m").alias("v")))


def _downwards(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()


def _content(edges: DataFrame) -> tuple:
    """Number and combined hash of the edges, to see whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node id) of every node that has an edge to another.

    ``edges`` has columns ``u`` and ``v``; direction and repeats do not matter.
    """
    current = checkpoint(_downwards(edges))
    before, after = None, _content(current)
    while after != before:
        current = checkpoint(_downwards(_small_star(_downwards(_large_star(current)))))
        before, after = after, _content(current)
    labels = _both_ways(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return labels.withColumnRenamed("u", "node")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component label of every node in column ``node``; unconnected nodes are their own component."""
    return (
        nodes.select("node")
        .distinct()
        .join(component_labels(edges), "node", "left")
        .select(F.col("node").alias("account_id"), F.coalesce("component", "node").alias("component"))
    )
