"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, source: str = "a", target: str = "b") -> DataFrame:
    """``(node, component)``: each node that has an edge, with the least node it can reach.

    Edges are undirected; null ends, loops and repeated edges change nothing
    and an empty table gives an empty result. The graph is rewired round by
    round until every node points straight at its component's least node:
    first each node's larger neighbours are linked to its least neighbour,
    then each node and its smaller neighbours are. A round only takes minima
    per node, which combine before the shuffle, and joins them back, so the
    neighbours of a hub are never gathered. Rounds grow with the logarithm
    of the longest path. Each one is checkpointed in the shared folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.select(F.greatest(source, target).alias("hi"), F.least(source, target).alias("lo"),
                          (F.col(source) != F.col(target)).alias("_proper"))
             .filter("_proper").select("hi", "lo").distinct().checkpoint())
    before = None
    while True:
        links = _link_smaller(_link_larger(links)).checkpoint()
        # A stable edge set has a stable count and hash sum.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("lo").alias("node")).distinct()
    return (links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))


def _link_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least of its neighbours and itself."""
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        links.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(least, "hi").filter("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return least.select("hi", F.col("m").alias("lo")).unionByName(moved).distinct()
