"""Connected components of a graph given by its links, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyscope.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``); a component is named by its smallest node.

    Links are replaced round by round with links to ever smaller nodes: first
    every larger neighbour of a node is linked to the node's smallest neighbour,
    then every smaller one.  The rounds end when all links lead to the smallest
    node of their component, after about the logarithm of its diameter.
    """
    larger = links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("m")).distinct()
    larger = stored(larger, "links")
    before = None
    while True:
        both = larger.union(larger.select(F.col("m").alias("v"), F.col("v").alias("m"))).toDF("u", "n")
        least = both.groupBy("u").agg(F.min("n").alias("least")).withColumn("least", F.least("u", "least"))
        hooked = both.where("n > u").join(least, "u").select(F.col("n").alias("v"), F.col("least").alias("m")).distinct()
        best = hooked.groupBy("v").agg(F.min("m").alias("least"))
        joined = hooked.join(best, "v").where("m != least").select(F.col("m").alias("v"), F.col("least").alias("m"))
        larger = stored(joined.union(best.toDF("v", "m")).distinct(), "links")
        now = larger.agg(F.count("*"), F.sum(F.xxhash64("v", "m").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = larger.select(F.col("m").alias("node"), F.col("m").alias("component")).distinct()
    return larger.select(F.col("v").alias("node"), F.col("m").alias("component")).union(roots)
