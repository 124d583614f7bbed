"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fusewatch.session import cut_lineage


def _hook(links: DataFrame) -> DataFrame:
    """Point both ends of every link at the least neighbour of its larger end."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    return (links.join(least, "a")
            .select(F.explode(F.array(F.struct(F.col("a").alias("x"), "low"),
                                      F.struct(F.col("b").alias("x"), "low"))).alias("s"))
            .where("s.x != s.low").select(F.col("s.x").alias("a"), F.col("s.low").alias("b")).distinct())


def _lift(links: DataFrame) -> DataFrame:
    """Point every node at the least node among its neighbours, smaller or larger."""
    both = links.union(links.select("b", "a").toDF("a", "b"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.where("low < a").select("a", F.col("low").alias("b"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a, b``); the component is its least node.

    Each pass replaces links by links to smaller nodes until all point at their component's
    least node, after a number of passes that grows with the logarithm of the graph. Links are
    checkpointed after every pass.
    """
    now = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                   F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        now = cut_lineage(_hook(_lift(now)))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b"), F.col("b")).distinct())
