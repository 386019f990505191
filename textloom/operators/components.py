"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textloom.session import checkpoint_root


def _all_stars(links: DataFrame) -> bool:
    """Whether each node has one smaller neighbour only, and none of these has one itself."""
    ends = links.select("node", F.lit(1).alias("up")).union(links.select("other", F.lit(0)))
    open_nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("low")).where(
        (F.col("up") > 1) | ((F.col("up") == 1) & (F.col("low") == 0)))
    return open_nodes.agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node id) for the nodes of ``edges(src, dst)``.

    Alternates two steps until every group is a star around its smallest node.
    The large-star step links a node's larger neighbours to its smallest one;
    the small-star step does the same for its smaller neighbours.  Distances shrink by a constant factor,
    so long chains need few rounds, and neither step makes more edges than it
    reads.  A node with very many neighbours only meets its own one-row
    minimum in a join, which adaptive execution can split.  Each round is
    checkpointed, which keeps the lineage short.  Edges with a null end and
    loops are left out.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other")).distinct().checkpoint()
    while not _all_stars(links):
        both = links.union(links.select("other", "node"))
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        large = both.where(F.col("other") > F.col("node")).join(lowest, "node").select(
            F.col("other").alias("node"), F.least("low", "node").alias("other")).distinct()
        root = large.groupBy("node").agg(F.min("other").alias("low"))
        small = large.join(root, "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("other")),
                              F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("e")
        ).select("e.*").where(F.col("node") != F.col("other"))
        links = small.distinct().checkpoint()
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).union(roots)
