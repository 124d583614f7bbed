"""Streaming jobs of the threat-fusion pipeline.

Each ``start_*`` function starts one streaming query and returns it; the
caller chooses the trigger (``{"availableNow": True}`` to drain what has
landed, ``{"processingTime": "10 seconds"}`` to run continuously).  Outputs
lie under ``folder``, each written once by Spark's file sink; state and
progress lie in the queries' checkpoints beside them.  Jobs that need several
outputs run one query for each.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType)

from fusewatch.functions.scoring import risk_level
from fusewatch.functions.timefmt import report_time_text
from fusewatch.inference import detection
from fusewatch.operators.series import metrics_from_counts
from fusewatch.plans import dashboard as dash
from fusewatch.plans import files as file_plans
from fusewatch.plans import incidents as inc
from fusewatch.schemas import CAMERA_READING, FUSED_FILE_RECORD
from fusewatch.session import path_exists
from fusewatch.sources import camera, feeds, incident_log, sinks
from fusewatch.sources.fusion_files import scan_lines
from fusewatch.sources.topic import decode_records, is_valid_event, reject_reason
from fusewatch.streaming import keyed

Trigger = dict

#: How long after its time a message or reading may reach its stream.
DELAY = "1 second"

INGEST_SCHEMA = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("timestamp", StringType()),
    StructField("indicator", StringType()), StructField("type", StringType()),
    StructField("confidence", DoubleType()), StructField("site_id", LongType()),
    StructField("risk_level", DoubleType())])

REJECT_SCHEMA = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("ts", TimestampNTZType()), StructField("raw_value", StringType()),
    StructField("reason", StringType())])

#: A fused event with the reading, or counted frame, behind its physical score.
LIVE_RECORD = StructType([*FUSED_FILE_RECORD.fields, StructField("reading_id", LongType()),
                          StructField("person_count", IntegerType())])

INCIDENT_SCHEMA = StructType([
    StructField("site_id", LongType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("ts", TimestampNTZType()),
    StructField("indicator", StringType()), StructField("fused_raw", DoubleType()),
    StructField("fused_score", DoubleType()), StructField("rl_action", StringType()),
    StructField("timestamp", StringType()), StructField("assets", ArrayType(StringType())),
    StructField("reading_id", LongType()), StructField("person_count", IntegerType()),
    StructField("llm_summary", StringType())])


def _sink(df: DataFrame, folder: str, name: str, trigger: Trigger, fmt: str = "parquet",
          options: dict[str, str] | None = None) -> StreamingQuery:
    """Append a stream to ``folder/name`` through Spark's file sink, which commits each micro-batch once."""
    with keyed.keyed_state(df.sparkSession):
        return (df.writeStream.format(fmt).options(**(options or {})).option("path", f"{folder}/{name}")
                .option("checkpointLocation", f"{folder}/_checkpoints/{name}").trigger(**trigger).start())


# Ingest: decode topic records and add the risk level.

def start_ingest(records: DataFrame, folder: str, trigger: Trigger) -> StreamingQuery:
    """Decode topic records into ``folder/events`` with their risk level, each record once."""
    decoded = decode_records(keyed.first_seen(records)).withColumn("risk_level", risk_level(F.col("confidence")))
    return _sink(decoded.select(*INGEST_SCHEMA.fieldNames()), folder, "events", trigger)


def start_ingest_console(spark: SparkSession, folder: str, trigger: Trigger, rows: int = 20) -> StreamingQuery:
    """Show the events that ``start_ingest`` appends to ``folder``, batch by batch."""
    events = spark.readStream.schema(INGEST_SCHEMA).parquet(f"{folder}/events")
    return sinks.start_console(events, f"{folder}/_checkpoints/console", trigger, rows)


def ingested(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INGEST_SCHEMA).parquet(f"{folder}/events")


# Fusion: score arriving events with what was known when they happened.

def _marks(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/marks"
    if not path_exists(spark, path):
        _write_mark(spark, folder, F.lit("1970-01-01 00:00:00").cast("timestamp"))
    return spark.readStream.schema("at timestamp").parquet(path)


def _write_mark(spark: SparkSession, folder: str, at) -> None:
    spark.range(1).select(at.alias("at")).write.mode("append").parquet(f"{folder}/marks")


def complete(spark: SparkSession, folder: str, upto: dt.datetime) -> None:
    """Tell the fusion in ``folder`` that both its inputs are complete up to a time (UTC).

    The fusion releases an event when messages and readings have both passed it. When one of them
    falls silent, or a stored table ends, the last events wait until this call; the next micro-batch
    releases them. Rows of up to that time that land later are dropped.
    """
    at = F.lit(upto).cast("timestamp_ntz").cast("timestamp") + F.expr(f"interval {DELAY}") + F.expr("interval 1 millisecond")
    _write_mark(spark, folder, at)


def start_fusion(records: DataFrame, readings: DataFrame, folder: str, trigger: Trigger,
                 lanes: int = keyed.LANES) -> StreamingQuery:
    """Fuse arriving threat records with camera readings into ``folder/fused`` (JSON lines).

    An event is scored with the latest reading of its site that had arrived by the time of the
    event (see ``keyed.join_live``); one that arrives later changes nothing. Copies of a record
    are dropped. Records that cannot be scored are left to ``start_rejects``.
    """
    decoded = decode_records(records)
    live = keyed.join_live(decoded.where(is_valid_event(decoded)), camera.usable_readings(readings),
                           _marks(records.sparkSession, folder), DELAY, lanes)
    # A site's events of one micro-batch go to one file, so readers that take few files at a time keep their order.
    fused = inc.score(live.repartition("site_id").withColumn("reading", F.struct("person_count")))
    return _sink(sinks.fused_records(fused, LIVE_RECORD), folder, "fused", trigger, "json", sinks.JSON_OPTIONS)


def start_rejects(records: DataFrame, folder: str, trigger: Trigger) -> StreamingQuery:
    """Append records that cannot be scored to ``folder/rejects``, each once, with the reason."""
    decoded = decode_records(records).withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())
    once = keyed.first_seen(decoded.select("topic", *REJECT_SCHEMA.fieldNames()))
    return _sink(once.select(*REJECT_SCHEMA.fieldNames()), folder, "rejects", trigger)


def fused_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The events that ``start_fusion`` appends to ``folder``, as a stream."""
    reader = spark.readStream.schema(LIVE_RECORD).options(**sinks.JSON_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(f"{folder}/fused")


def fused_output(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LIVE_RECORD).options(**sinks.JSON_OPTIONS).json(f"{folder}/fused")


def fusion_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(f"{folder}/rejects")


# Decisions: one incident per change of a site's fused score, across batches.

def start_decisions(fused: DataFrame, folder: str, trigger: Trigger,
                    narrator: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Turn a stream of fused events into incidents in ``folder/incidents``.

    Each site's last fused score is kept in the state store, so a score that ends one batch and,
    after a restart, begins the next gives one incident. ``narrator`` (optional) adds
    ``llm_summary`` to the incidents before they are written, once.
    """
    given = [c for c in ("reading_id", "person_count") if c in fused.columns]
    events = fused.select("site_id", "partition", "offset", "ts", "indicator", F.col("FUSED_SCORE").alias("fused_raw"), *given)
    kept = keyed.changes(events, ["site_id"], ["ts", "offset", "partition"], "fused_raw")
    rows = inc.incident_fields(kept, given)
    rows = narrator(rows) if narrator else rows
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in INCIDENT_SCHEMA if f.name not in rows.columns]
    return _sink(rows.select("*", *missing).select(*INCIDENT_SCHEMA.fieldNames()), folder, "incidents", trigger)


def start_incident_log(spark: SparkSession, folder: str, trigger: Trigger) -> StreamingQuery:
    """Append the incidents in ``folder/incidents`` to the log ``folder/log`` as JSON lines, each once."""
    rows = spark.readStream.schema(INCIDENT_SCHEMA).parquet(f"{folder}/incidents")
    return _sink(sinks.incident_line(rows).select(F.col("line").alias("value")), folder, "log", trigger, "text")


def decided(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INCIDENT_SCHEMA).parquet(f"{folder}/incidents")


# Decisions straight from result files of the fusion stage.

FILE_INCIDENT_SCHEMA = StructType([
    StructField("site_id", LongType()), StructField("path", StringType()),
    StructField("line_no", IntegerType()), StructField("score", DoubleType()),
    StructField("fused_score", DoubleType()), StructField("rl_action", StringType()),
    StructField("event_time", TimestampNTZType())])


def start_file_decisions(files: DataFrame, folder: str, trigger: Trigger) -> StreamingQuery:
    """Decide on result files as they land, in (modificationTime, path) order, into ``folder/incidents``."""
    lines = scan_lines(files).where(F.col("score").isNotNull())
    kept = keyed.changes(lines, ["site_id"], ["modificationTime", "path", "line_no"], "score")
    return _sink(file_plans.decision_fields(kept).select(*FILE_INCIDENT_SCHEMA.fieldNames()), folder, "incidents", trigger)


def start_file_incident_log(spark: SparkSession, folder: str, trigger: Trigger) -> StreamingQuery:
    """Append the incidents of ``start_file_decisions`` to the log ``folder/log`` as JSON lines, each once."""
    rows = spark.readStream.schema(FILE_INCIDENT_SCHEMA).parquet(f"{folder}/incidents")
    return _sink(file_plans.as_log_lines(rows).select(F.col("line").alias("value")), folder, "log", trigger, "text")


def file_decided(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FILE_INCIDENT_SCHEMA).parquet(f"{folder}/incidents")


# Export: CSV rows once, and refreshed summaries of the sites with new incidents.

CSV_SCHEMA = StructType([
    StructField("site_id", LongType()), StructField("seq", LongType()),
    StructField("timestamp", StringType()), StructField("fused_score", DoubleType()),
    StructField("rl_action", StringType()), StructField("llm_summary", StringType()),
    StructField("assets_text", StringType())])


def start_export(log: DataFrame, folder: str, trigger: Trigger) -> StreamingQuery:
    """Append the incidents of new log lines to ``folder/csv``, each once. See ``new_incidents``."""
    rows = sinks.csv_rows(incident_log.incidents(log)).observe("export", F.count("*").alias("new_incidents"))
    return _sink(rows, folder, "csv", trigger, "csv", sinks.CSV_WRITE)


def new_incidents(query: StreamingQuery) -> dict[int, int]:
    """Incidents exported by each recent micro-batch of ``start_export``."""
    return {p.batchId: p.observedMetrics["export"].new_incidents for p in query.recentProgress
            if "export" in p.observedMetrics}


def start_summaries(log: DataFrame, folder: str, trigger: Trigger,
                    clock: Callable[[], dt.datetime] | None = None) -> StreamingQuery:
    """Refresh the report and the summary row of every site that received new incidents.

    Totals and latest incidents are a streaming aggregate. Each micro-batch rewrites only the sites
    it touches, in ``folder/reports`` and ``folder/summary``.
    """
    totals = incident_log.incidents(log).groupBy("site_id").agg(
        F.count("*").alias("total_incidents"), F.max_by(F.struct("rl_action", "llm_summary"), F.col("seq")).alias("r"))

    def refresh(touched: DataFrame, batch_id: int) -> None:
        now = clock() if clock else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        summary = touched.select("site_id", report_time_text(F.lit(now).cast("timestamp_ntz")).alias("report_time"),
                                 "total_incidents", F.col("r.rl_action").alias("latest_action"),
                                 F.col("r.llm_summary").alias("latest_summary")).persist()
        sinks.write_reports(dash.summary_rows(summary), f"{folder}/reports")
        (sinks.dealt_by_site(summary).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("site_id").parquet(f"{folder}/summary"))
        summary.unpersist()

    with keyed.keyed_state(log.sparkSession):
        return (totals.writeStream.outputMode("update").foreachBatch(refresh)
                .option("checkpointLocation", f"{folder}/_checkpoints/summary").trigger(**trigger).start())


def exported(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_csv(spark, f"{folder}/csv", CSV_SCHEMA)


def export_summaries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/summary")


# Feeds to the topic, and frames to camera readings: stateless file-sink streams.

def start_feed_to_topic(downloads: DataFrame, folder: str, trigger: Trigger,
                        fmt: str = "parquet", options: dict[str, str] | None = None,
                        topic_name: str = "threat-intel-raw") -> StreamingQuery:
    """Publish the feed heads of arriving downloads as keyless topic messages.

    With ``fmt="kafka"`` the values go to ``topic_name`` on the brokers given in
    ``options``; otherwise to a folder of records (``folder/topic``).  The sink
    commits each micro-batch once, so a restart resends nothing.
    """
    messages = feeds.feed_messages(downloads).select(
        "snapshot_id", "line_pos", F.encode("value", "UTF-8").alias("value"))
    writer = (messages.select("value", "snapshot_id", "line_pos") if fmt != "kafka"
              else messages.select("value")).writeStream.format(fmt).options(**(options or {}))
    writer = writer.option("checkpointLocation", f"{folder}/_checkpoint").trigger(**trigger)
    if fmt == "kafka":
        return writer.option("topic", topic_name).start()
    return writer.option("path", f"{folder}/topic").start()


def start_frame_counts(frames: DataFrame, folder: str, trigger: Trigger,
                       detector_factory=detection.bright_blob_detector) -> StreamingQuery:
    """Count people in arriving frames and append camera readings to ``folder/readings``."""
    arrival = ("modificationTime",)
    counted = detection.count_people(camera.frame_scan(frames, arrival), detector_factory, detection.FRAME_COLUMNS + arrival)
    return _sink(detection.as_readings(counted), folder, "readings", trigger)


def counted_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings that ``start_frame_counts`` appends to ``folder``, as a stream for ``start_fusion``."""
    return spark.readStream.schema(CAMERA_READING).parquet(f"{folder}/readings")



# Live metrics: every site's headline figures and signals, kept current.

def start_live_metrics(log: DataFrame, folder: str, trigger: Trigger) -> StreamingQuery:
    """Append the new dashboard snapshot of every site that received log lines to ``folder/snapshot``.

    A site's state is a count per distinct score and its last five scores. That gives all figures,
    whatever the order in which its lines arrive.
    """
    rows = dash.series(log).select("site_id", "seq", F.col("fused_score").alias("value"), F.col("rl_action").alias("label"))
    metrics = metrics_from_counts(keyed.running_scores(rows)).withColumnRenamed("label", "rl_action")
    return _sink(dash.dashboard_snapshot(metrics, ["n"]), folder, "snapshot", trigger)


def live_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's most recent snapshot row."""
    rows = spark.read.parquet(f"{folder}/snapshot")
    own = [c for c in rows.columns if c not in ("site_id", "n")]
    newest = rows.groupBy("site_id").agg(F.max_by(F.struct(*own), F.col("n")).alias("s"))
    return newest.select("site_id", "s.*")
