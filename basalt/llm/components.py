"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basalt.session import checkpoint_dir


def _nearest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest v of its u; a partial aggregate keeps busy nodes apart."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("least")), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as rows (u, v).

    Returns node and component, the smallest node that can be reached, for
    every node with a link to another one.  Repeated links, links in both
    directions and links of a node to itself do no harm; rows with a NULL end
    are left out.  Each step is checkpointed, so lineage stays short.
    """
    checkpoint_dir(links.sparkSession)
    ends = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    edges = links.where("u <> v").select(*ends).distinct().checkpoint()
    before = None
    while True:
        # large star: neighbours above a node move to the least of its neighbourhood
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_nearest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v"))
                 .distinct())
        # small star: a node and its neighbours below it move to the least of those
        small = _nearest(large)
        edges = (small.select("u", F.col("least").alias("v"))
                 .unionByName(small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v")))
                 .distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
