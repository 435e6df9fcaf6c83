"""Connected components of entities linked through shared values.

The bipartite input (entity, shared value) first becomes a graph of stars: every entity of a
value is joined to that value's smallest entity. The alternating large-star / small-star
contraction (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) then turns
each component into one star around its smallest node in O(log^2 n) rounds. Every step is one
min-aggregation per node and a join back to the edges, so a node or value shared by a huge
number of entities is combined map-side and never collected whole, and no pairs of a group are
ever listed. Each round's edges are checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def _symmetric(pairs: DataFrame) -> DataFrame:
    """Both directions of each (a, b) pair with a != b, once each."""
    one = pairs.where(F.col("a") != F.col("b"))
    both = one.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        one.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    return both.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of its neighbourhood."""
    low = edges.groupBy("src").agg(F.min("dst").alias("m"))
    low = low.select("src", F.least("src", "m").alias("m"))
    out = edges.join(low, "src").where(F.col("dst") > F.col("src"))
    return _symmetric(out.select(F.col("dst").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smaller = edges.where(F.col("dst") < F.col("src"))
    low = smaller.groupBy("src").agg(F.min("dst").alias("m"))
    out = smaller.join(low, "src").select(F.col("dst").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("src").alias("a"), F.col("m").alias("b"))
    return _symmetric(out.unionByName(centre))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a node to the smallest node of its component: each node
    with a smaller neighbour has just that one neighbour, which has no smaller neighbour."""
    stats = edges.groupBy("src").agg(F.min("dst").alias("m"), F.count(F.lit(1)).alias("deg"))
    leaves = stats.where(F.col("m") < F.col("src"))
    crowded = leaves.where(F.col("deg") > 1).select("src")
    centres = leaves.select(F.col("m").alias("src")).distinct()
    not_smallest = centres.join(leaves.select("src"), "src")
    return crowded.unionByName(not_smallest).limit(1).count() == 0


def bipartite_components(edges: DataFrame, node: str, link: str) -> DataFrame:
    """Map each ``node`` of ``edges`` to the smallest ``node`` of its connected component.

    Two nodes are connected when they share a ``link`` value, directly or through other nodes.
    Returns columns ``node`` and ``component``; every node of the input appears once.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(node).alias("n"), F.col(link).alias("k")).where(
        F.col("n").isNotNull() & F.col("k").isNotNull()).distinct().checkpoint()
    nodes = e.select("n").distinct()
    centres = e.groupBy("k").agg(F.min("n").alias("c"))
    graph = _symmetric(e.join(centres, "k").select(F.col("n").alias("a"), F.col("c").alias("b")))
    graph = graph.checkpoint()
    while not _is_star_forest(graph):
        graph = _small_star(_large_star(graph)).checkpoint()
    low = graph.groupBy("src").agg(F.min("dst").alias("m"))
    comp = nodes.join(low, nodes["n"] == low["src"], "left").select(
        F.col("n").alias(node),
        F.least(F.col("n"), F.coalesce(F.col("m"), F.col("n"))).alias("component"))
    return comp
