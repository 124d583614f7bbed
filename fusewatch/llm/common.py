"""Shared column helpers: words of a text, and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fusewatch.session import work_folder

#: Session setting that drops a query's shuffle files when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space. NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared work folder and read it back.

    Later steps read the stored rows, so a lost executor costs a read and no recomputation. The
    shuffle files behind them are no longer needed and are dropped when the write ends.
    """
    spark = df.sparkSession
    path = work_folder(spark, f"llm-{name}")
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]
