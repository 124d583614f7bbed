"""Mix sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fusewatch.llm.common import GAP, stored
from fusewatch.sources.tables import read_table

#: A source is repeated at most so many times.
MOST = 3
#: Hash seeds tried for the fractional copies; each source uses the one that lands nearest its target.
SEEDS = 32


def targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from one row per source (``source, source_size``).

    Sources in code-point order, NULL last, weigh 1, 2, 3, 1, 2, 3 and so on, and share the whole
    size. No target exceeds ``MOST`` times its source; what is cut off goes to the others by
    weight. That has a closed form: with sources sorted by size per weight, a prefix of them is
    capped and the rest share what remains. The share per weight, computed as if every earlier
    source were capped, peaks exactly at the first source that is not.
    """
    name = Window.orderBy(F.col("source").asc_nulls_last())
    ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = ratio.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (sizes.withColumn("weight", (F.row_number().over(name) - 1) % 3 + 1)
              .withColumn("cap", F.lit(float(MOST)) * F.col("source_size"))
              .withColumn("ratio", F.col("cap") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(everything).cast("double"))
              .withColumn("weights", F.sum("weight").over(everything)))
    share = ((F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.col("weights") - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = ranked.withColumn("level", share)
    return levels.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def copies(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``source_size, target`` and ``copies`` to rows with ``key, source, size``.

    The rate is target / source size. A document is taken floor(rate) times, plus once more if
    its seeded hash falls below the fraction. Draws are independent per document, so a source of
    few or uneven documents could land far from its target; several seeds are totalled in one
    pass, and each source takes the seed that comes nearest. Reruns agree.
    """
    rates = stored(targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")))
                   .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                               .otherwise(0.0)), "rates")

    def drawn(seed) -> F.Column:
        return F.pmod(F.xxhash64(F.col(key), seed), F.lit(1 << 40)) / F.lit(float(1 << 40)) \
            < F.col("rate") - F.floor("rate")

    def joined(right: DataFrame) -> DataFrame:
        right = right.withColumnRenamed("source", "_source")
        return docs.join(right, docs["source"].eqNullSafe(right["_source"])).drop("_source")

    tried = joined(rates).groupBy("source").agg(
        F.first("source_size").alias("source_size"), F.first("target").alias("target"),
        F.first("rate").alias("rate"),
        *(F.sum(F.when(drawn(F.lit(s)), F.col("size")).otherwise(0)).alias(f"s{s}") for s in range(SEEDS)))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    chosen = tried.select("source", "source_size", "target", "rate", F.array_min(F.array(*(
        F.struct(F.abs(F.col(f"s{s}") - wanted).alias("miss"), F.lit(s).alias("seed"))
        for s in range(SEEDS))))["seed"].alias("seed"))
    return joined(chosen).withColumn(
        "copies", (F.floor("rate") + drawn(F.col("seed")).cast("int")).cast("long")).drop("rate", "seed")


def sized(docs: DataFrame) -> DataFrame:
    """Add ``size``: the number of words of the text, 0 for NULL."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("size", F.size(F.array_remove(F.split(text, GAP), "")).cast("long"))


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that the mix takes from every document, repeats counted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    sizes = stored(sized(docs).drop("text"), "sizes")
    return copies(sizes).select("doc_id", "size", "source_size", "target",
                                (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")
