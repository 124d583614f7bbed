"""Prepare a training corpus: quality rules, near-duplicates, personal data, source mix, tokens.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.llm import mixing, neardup, personal, pieces, quality
from fusewatch.llm.common import stored
from fusewatch.sources.tables import read_table


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(ids.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the adaptive quality rules."""
    narrow = docs.select("doc_id", "text", "lang", "source")
    verdicts = quality.judge(stored(quality.measure(narrow).drop("text"), "measures"))
    return _only(docs, verdicts.where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, at 80% similarity."""
    return _only(docs, neardup.near_duplicates(docs, 80).where("kept"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and renew the character count."""
    masked = personal.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights. Copies are equal rows."""
    sizes = stored(mixing.sized(docs.select("doc_id", "source", "text")).drop("text"), "sizes")
    taken = mixing.copies(sizes).where("copies > 0").select("doc_id", "copies")
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(taken, "doc_id")
    return rows.select(F.explode(F.array_repeat("row", F.col("copies").cast("int"))).alias("row")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode(docs.select("doc_id", "source", "lang", "text")).drop("text")


STAGES = [
    ("quality rules", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
