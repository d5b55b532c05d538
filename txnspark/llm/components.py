"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnspark.session import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the ``a, b`` pairs; the root is its component's smallest node.

    Each round first links larger neighbours of a node to its smallest neighbour, then
    smaller ones, so long chains shrink by a factor.  Only minima per node are shuffled
    whole; rounds are cut by reliable checkpoints.  Repeated and reversed pairs and
    loops change nothing.
    """
    work_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = links.checkpoint()
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # The smallest neighbour itself has to keep its link to the centre.
        large = large.union(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(down, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(down.select("a", F.col("m").alias("b")))).distinct().checkpoint()
        # Stars are left when no centre is itself linked to a smaller node.
        centres, leaves = small.select(F.col("b").alias("a")).distinct(), small.select("a")
        if centres.join(leaves, "a", "left_semi").isEmpty():
            return small.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                centres.select(F.col("a").alias("node"), F.col("a").alias("root")))
        links = small
