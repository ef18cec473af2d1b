"""Top ancestors in a table whose rows name their parent."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basalt.session import checkpoint_dir


def _climb(walk: DataFrame) -> DataFrame:
    """Lengthen every unfinished walk by the walk of the node it has reached."""
    reached = walk.select(F.col("node").alias("at"), F.col("at").alias("on"), F.col("steps").alias("more"),
                          F.col("least").alias("low"), F.col("done").alias("end"))
    longer = walk.where("NOT done").join(reached, "at").select(
        "node", F.col("on").alias("at"), (F.col("steps") + F.col("more")).alias("steps"),
        F.least("least", "low").alias("least"), F.col("end").alias("done"))
    return walk.where("done").unionByName(longer).checkpoint()


def _start(links: DataFrame) -> DataFrame:
    """Walks of one step to the parent, or of none where there is no parent."""
    return links.select("node", F.coalesce("parent", "node").alias("at"),
                        F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("steps"),
                        F.col("node").alias("least"), F.col("parent").isNull().alias("done"))


def top_ancestors(links: DataFrame) -> DataFrame:
    """The top ancestor of every node and the number of steps up to it: node, top, depth.

    ``links`` has node (no value twice, never NULL) and parent.  A node whose
    parent is NULL or no node is a top.  Where parents form a loop, the loop's
    smallest node is the top of all that lead there.  Walks double in length
    with every pass, so a chain of a million nodes takes about 20 passes.
    """
    checkpoint_dir(links.sparkSession)
    known = links.select(F.col("node").alias("parent"), F.lit(True).alias("known"))
    links = links.join(known, "parent", "left").select("node", F.when(F.col("known"), F.col("parent")).alias("parent"))
    walk = _start(links).checkpoint()
    left, before = walk.where("NOT done").count(), None
    while left and left != before:
        walk, before = _climb(walk), left
        left = walk.where("NOT done").count()
    tops = walk.where("done").select("node", F.col("at").alias("top"), F.col("steps").alias("depth"))
    if not left:
        return tops
    # what never arrives leads into a loop: go on until a walk is sure to have passed all of it
    lost = walk.where("NOT done")
    while lost.agg(F.min("steps")).first()[0] < left:
        lost = _climb(lost)
    heads = lost.join(lost.select("at").distinct().withColumnRenamed("at", "node"), "node", "left_semi")
    heads = heads.select(F.col("least").alias("node"), F.lit(True).alias("head")).distinct()
    opened = (links.join(lost.select("node"), "node", "left_semi").join(heads, "node", "left")
              .select("node", F.when(F.col("head").isNull(), F.col("parent")).alias("parent")))
    return tops.unionByName(top_ancestors(opened))
