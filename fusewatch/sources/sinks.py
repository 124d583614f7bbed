"""Writers: fused JSON folders, the incident log, CSV exports and Markdown reports.

All writes go through Spark's file commit protocol, so a folder's files appear
only when the write commits; a retried task never leaves partial files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fusewatch.functions.text import assets_text, markdown_cell
from fusewatch.schemas import FUSED_FILE_RECORD, INCIDENT_ASSETS
from fusewatch.session import list_names, path_exists

NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampNTZFormat": NTZ_FORMAT}


def fused_records(fused: DataFrame, schema: StructType = FUSED_FILE_RECORD) -> DataFrame:
    """Fused events under the file field names URL_SCORE, VIDEO_SCORE and FUSED_SCORE.

    ``schema`` may name further columns of ``fused`` to write.
    """
    more = [f.name for f in schema if f.name not in FUSED_FILE_RECORD.fieldNames()]
    return fused.select(
        "partition", "offset", "site_id", "ts",
        *([F.col("timestamp")] if "timestamp" in fused.columns else [F.lit(None).cast("string").alias("timestamp")]),
        "indicator", "type", "confidence",
        F.col("url_score").alias("URL_SCORE"), F.col("physical_score").alias("VIDEO_SCORE"),
        F.col("fused_raw").alias("FUSED_SCORE"), *more)


def write_fused_json(fused: DataFrame, path: str) -> None:
    """Append fused events as JSON lines, NULL fields written as null."""
    fused_records(fused).write.mode("append").options(**JSON_OPTIONS).json(path)


def read_fused_json(spark: SparkSession, path: str) -> DataFrame:
    """Read fused JSON lines back with the explicit file schema."""
    return spark.read.schema(FUSED_FILE_RECORD).options(**JSON_OPTIONS).json(path)


def incident_line(df: DataFrame) -> DataFrame:
    """The incident-log JSON text of incident rows (llm_summary NULL if absent)."""
    summary = F.col("llm_summary") if "llm_summary" in df.columns else F.lit(None).cast("string")
    assets = F.col("assets") if "assets" in df.columns else F.array(*[F.lit(a) for a in INCIDENT_ASSETS])
    record = F.struct("timestamp", "fused_score", "rl_action", summary.alias("llm_summary"),
                      assets.alias("assets"))
    return df.withColumn("line", F.to_json(record, {"ignoreNullFields": "false"}))


def append_incidents_once(spark: SparkSession, incidents: DataFrame, log_dir: str,
                          key: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Append incidents to a JSON-lines log, each key at most once across runs.

    A ledger beside the log records every appended key together with its
    line.  A run first writes the ledger entries of keys not yet in the ledger
    (one committed folder per run), then writes the same lines to the log in a
    folder named after the run.  A run whose log folder is missing (a crash
    between the two writes) is completed from its ledger by the next run.
    Returns the rows appended by this run.
    """
    ledger_dir = f"{log_dir.rstrip('/')}/_ledger"
    lines_dir = f"{log_dir.rstrip('/')}/lines"
    _complete_pending(spark, ledger_dir, lines_dir)
    run = uuid.uuid4().hex
    seen = _read_ledger(spark, ledger_dir)
    rows = incident_line(incidents)
    fresh = rows
    if seen is not None:
        group, order = list(key[:-1]), key[-1]
        # One id range per topic partition of the new rows (as many as the topic
        # has partitions): literal filters let Parquet statistics skip ledger
        # files outside the ranges instead of reading every key ever appended.
        ranges = rows.groupBy(*group).agg(F.min(order).alias("lo"), F.max(order).alias("hi")).collect()
        inside = F.lit(False)
        for r in ranges:
            cond = F.col(order).between(r["lo"], r["hi"])
            for g in group:
                cond = cond & (F.col(g) == r[g])
            inside = inside | cond
        fresh = rows.join(seen.where(inside).select(*key), list(key), "left_anti")
    fresh.sortWithinPartitions(*key).write.mode("overwrite").parquet(f"{ledger_dir}/run={run}")
    appended = spark.read.parquet(f"{ledger_dir}/run={run}")
    appended.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{lines_dir}/run={run}")
    return appended


def _read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame | None:
    if not _exists(spark, ledger_dir):
        return None
    runs = [f"{ledger_dir}/run={r}" for r in _runs(spark, ledger_dir)]
    return spark.read.parquet(*runs) if runs else None


def _complete_pending(spark: SparkSession, ledger_dir: str, lines_dir: str) -> None:
    if not _exists(spark, ledger_dir):
        return
    for run in _runs(spark, ledger_dir):
        if not _exists(spark, f"{lines_dir}/run={run}/_SUCCESS"):
            done = spark.read.parquet(f"{ledger_dir}/run={run}")
            done.select(F.col("line").alias("value")).write.mode("overwrite").text(f"{lines_dir}/run={run}")


def _exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def _runs(spark: SparkSession, folder: str) -> list[str]:
    """Runs whose write committed; one that crashed midway has appended nothing."""
    return sorted(n.split("=", 1)[1] for n in list_names(spark, folder)
                  if n.startswith("run=") and _exists(spark, f"{folder}/{n}/_SUCCESS"))


def read_log_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Lines of a log written by ``append_incidents_once``."""
    return spark.read.text(f"{log_dir.rstrip('/')}/lines").withColumnRenamed("value", "line")


CSV_WRITE = {"header": "true", "escape": '"', "quoteAll": "false",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "lineSep": "\n", "encoding": "UTF-8"}
# Unquoted empty fields are NULLs and quoted empty fields are empty text; a NUL
# character never occurs in the data, so it serves as the reader's NULL marker.
CSV_READ = {"header": "true", "escape": '"', "multiLine": "true", "encoding": "UTF-8",
            "nullValue": "\u0000"}


def csv_rows(incident_rows: DataFrame) -> DataFrame:
    """Incidents in CSV layout: assets rendered as a bracketed list of quoted items."""
    return incident_rows.select("site_id", "seq", "timestamp", "fused_score", "rl_action",
                                "llm_summary", assets_text(F.col("assets")).alias("assets_text"))


def write_csv(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write CSV files, each with a header line and no index column."""
    rows.write.mode(mode).options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


REPORT_TITLE = "# Incident report"


def report_text(summary_rows: DataFrame) -> DataFrame:
    """The Markdown report of each site: title, update time and a two-column table."""
    body = F.concat(
        F.lit(REPORT_TITLE + "\n"),
        F.lit("\nAs of "), F.col("report_time"), F.lit(" UTC\n\n| | This site |\n| --- | --- |\n"),
        F.lit("| Total Incidents | "), F.col("total_incidents").cast("string"), F.lit(" |\n"),
        F.lit("| Latest Action | "), F.coalesce(markdown_cell(F.col("latest_action")), F.lit("None")),
        F.lit(" |\n"),
        F.lit("| AI Analysis | "), F.coalesce(F.col("analysis_cell"), F.lit("None")), F.lit(" |\n"))
    return summary_rows.select("site_id", body.alias("value"))


def dealt_by_site(rows: DataFrame) -> DataFrame:
    """Rows dealt over all cores by site, to be written as a file each.

    The files take the time, not the rows. Without a number of partitions Spark would merge so few bytes into one task.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, "site_id")


def write_reports(summary_rows: DataFrame, path: str) -> None:
    """Overwrite one Markdown report per site (only the sites present are replaced)."""
    (dealt_by_site(report_text(summary_rows)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("site_id").text(path))


def start_console(stream: DataFrame, checkpoint: str, trigger: dict | None = None,
                  rows: int = 20):
    """Print the first ``rows`` of every micro-batch of a stream in append mode, with a checkpoint.

    Only the rows shown come to the driver. Spark's own console sink collects the whole micro-batch there.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"{'-' * 43}\nBatch: {batch_id}\n{'-' * 43}")
        batch.show(rows, truncate=False)

    return (stream.writeStream.outputMode("append").foreachBatch(show)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
            .start())
