"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.llm.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its least node.

    Each round hangs every node's larger neighbours, then its smaller ones,
    onto the least node that it sees, until each component is a star around
    its least node.  The number of rounds grows with the logarithm of the
    longest chain, and each round's links are checkpointed.  Null ends and
    links of a node to itself are ignored.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.col("a"), F.col("b"))).alias("a"), F.col("least").alias("b"))
        hung = checkpointed(small.where("a <> b").distinct())
        ends = hung.select("a").distinct().withColumnRenamed("a", "b")
        if hung.join(ends, "b", "left_semi").isEmpty() and hung.groupBy("a").count().where("count > 1").isEmpty():
            break
        links = hung
    return hung.select(F.col("a").alias("node"), F.col("b").alias("component")).union(hung.select("b", "b").distinct())
