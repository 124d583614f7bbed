"""Named jobs over a folder of stored tables: each takes (spark, tables_dir).

These are the entry points a scheduler or a notebook calls.  Each reads the
tables it needs from ``tables_dir`` (one Parquet dataset per table name) and
returns its result as a DataFrame; jobs whose purpose is to write (exports,
round trips, exactly-once logs) write under the session's checkpoint folder
and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusewatch.inference import detection
from fusewatch.plans import dashboard as dash
from fusewatch.plans import files, hunting
from fusewatch.plans import incidents as inc
from fusewatch.plans import log_repair, responses, validation
from fusewatch.session import cut_lineage, work_folder
from fusewatch.sources import camera, feeds, incident_log, sinks, topic
from fusewatch.sources.tables import read_table, stream_table, table_path
from fusewatch.streaming import jobs


def _threats(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "threat_messages"),
            read_table(spark, tables_dir, "camera_readings"))


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_log")


def _written(spark: SparkSession, job: str, tables: dict[str, DataFrame], out: str | None) -> dict[str, DataFrame]:
    """Write tables to a new folder of ``job`` under ``out`` (default: the shared work folder), and read them back."""
    folder = work_folder(spark, job, out)
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}")
    return {name: spark.read.schema(rows.schema).parquet(f"{folder}/{name}") for name, rows in tables.items()}


# Threat messages and camera readings.

def threat_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct topic record decoded into flat event columns."""
    return inc.threat_decode(read_table(spark, tables_dir, "threat_messages"))


def threat_rejects(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Records that cannot be scored, with the reason, written to a quarantine table."""
    rejects = inc.threat_rejects(read_table(spark, tables_dir, "threat_messages"))
    return _written(spark, "threat_rejects", {"rejects": rejects}, out)["rejects"]


def url_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL risk of every valid event, without camera data."""
    return inc.url_risk_events(read_table(spark, tables_dir, "threat_messages"))


def physical_asof_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid event with the camera reading that sets its physical score."""
    return inc.physical_asof_join(*_threats(spark, tables_dir))


def current_physical_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's latest camera reading and its physical score."""
    return inc.current_physical_risk(read_table(spark, tables_dir, "camera_readings"))


def fused_events(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every valid event with URL, physical and fused scores, written as a table."""
    fused = inc.fused_events(*_threats(spark, tables_dir))
    return _written(spark, "fused_events", {"events": fused}, out)["events"]


def incident_flagship(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One incident per change of a site's fused score, with the response action.

    Writes the incidents and, as a quarantine table, the records that could not be scored.
    """
    incidents, rejects = inc.incidents_and_rejects(*_threats(spark, tables_dir))
    return _written(spark, "incident_flagship", {"rejects": rejects, "incidents": incidents}, out)["incidents"]


def late_reading_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events scored wrongly at the time because a camera reading came late."""
    return inc.late_reading_corrections(*_threats(spark, tables_dir))


def global_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of the whole estate as one series with one change gate."""
    return inc.global_incidents(*_threats(spark, tables_dir))


def alert_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert prompt of every incident."""
    return inc.prompts(inc.incidents(*_threats(spark, tables_dir)))


def lockdown_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spell a site spent in lockdown, with its trigger, length and peak score."""
    return responses.lockdown_episodes(*_threats(spark, tables_dir))


def policy_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per site under other score weights and action thresholds."""
    return responses.policy_backtest(*_threats(spark, tables_dir))


def threat_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts that hit several sites close together, one row per campaign."""
    return responses.threat_campaigns(cut_lineage(inc.fused_events(*_threats(spark, tables_dir)).select(
        "site_id", "partition", "offset", "ts", "indicator", "fused_raw")))


# The incident log.

def incident_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log as typed incidents; a missing log is an empty table."""
    return incident_log.read_incidents(spark, table_path(tables_dir, "incident_log"))


def incident_log_rejects(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Log lines that are not JSON objects, written to a quarantine table."""
    rejects = incident_log.rejects(_log(spark, tables_dir))
    return _written(spark, "incident_log_rejects", {"rejects": rejects}, out)["rejects"]


def incident_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.incident_count(_log(spark, tables_dir))


def latest_incident(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.latest_incident(_log(spark, tables_dir))


def log_as_of(log: DataFrame) -> datetime:
    """Report time of a log snapshot: its latest write time (one value)."""
    return log.agg(F.max("written_at")).first()[0] or datetime(1970, 1, 1)


def executive_summary(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Per-site summary as of ``as_of`` (default: the log's latest write)."""
    log = _log(spark, tables_dir)
    return dash.executive_summary(log, as_of or log_as_of(log))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.score_distribution(_log(spark, tables_dir))


def score_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.score_entropy(_log(spark, tables_dir))


def signal_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.signal_peak(_log(spark, tables_dir))


def signal_rms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.signal_rms(_log(spark, tables_dir))


def signal_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.signal_load(_log(spark, tables_dir))


def incident_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.incident_severity(_log(spark, tables_dir))


def audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.audit_log(_log(spark, tables_dir))


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.site_metrics(_log(spark, tables_dir))


def score_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.score_series(dash.site_positions(_log(spark, tables_dir)))


def score_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.score_zscore(_metrics(spark, tables_dir))


def risk_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.risk_status(dash.site_recent(_log(spark, tables_dir)))


def score_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.score_forecast(dash.site_recent(_log(spark, tables_dir)))


def signal_var(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.signal_var(dash.site_recent(_log(spark, tables_dir)))


def signal_jitter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.signal_jitter(dash.site_recent(_log(spark, tables_dir)))


def running_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.running_view(_metrics(spark, tables_dir))


def anomaly_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.anomaly_incidents(_metrics(spark, tables_dir))


def signal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.signal_history(_metrics(spark, tables_dir))


def kpi_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.kpi_snapshot(dash.site_latest(_log(spark, tables_dir)))


def dashboard_snapshot(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Headline figures and the twelve signals of every site, from one refresh of the log.

    The refresh also writes the audit log and the score series, from the same state of the log.
    """
    tables = dash.dashboard_refresh(_log(spark, tables_dir))
    return _written(spark, "dashboard_snapshot", tables, out)["snapshot"]


def critical_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.critical_sites(dash.site_latest(_log(spark, tables_dir)))


def derived_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.derived_signals(dash.site_latest(_log(spark, tables_dir)))


def signal_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.signal_array(dash.site_latest(_log(spark, tables_dir)))


def estate_kpi_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dash.estate_kpi_snapshot(dash.estate_latest(_log(spark, tables_dir)))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's forecast against the score that came next, and against two plain guesses."""
    return validation.forecast_backtest(_log(spark, tables_dir))


def incident_log_repair(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The log with damaged fields recovered and incidents logged again dropped.

    Writes the repaired log in the layout of the incident log, the incidents as a typed table, and
    the unreadable lines as a table of their own.
    """
    incidents, unreadable = log_repair.repaired_incidents(_log(spark, tables_dir))
    tables = {"incident_log": log_repair.log_lines(incidents), "incidents": incidents, "unreadable": unreadable}
    return _written(spark, "incident_log_repair", tables, out)["incidents"]


# Result files of the fusion stage.

def fused_file_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every result file, with its score under the decision rules."""
    return files.fused_file_scan(read_table(spark, tables_dir, "fusion_files"))


def latest_score_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one poll sees per site: the first-line score of its newest non-empty file."""
    return files.latest_score_poll(read_table(spark, tables_dir, "fusion_files"))


def fused_folder_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents from the whole folder of result files; appended to a log folder."""
    decided = files.fused_folder_decisions(read_table(spark, tables_dir, "fusion_files"))
    log_dir = work_folder(spark, "fused_folder_decisions")
    stored = cut_lineage(decided)
    files.as_log_lines(stored).select(F.col("line").alias("value")).write.mode("append").text(log_dir)
    return stored


# Feeds and frames.

def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every successful feed download."""
    return feeds.feed_lines(read_table(spark, tables_dir, "feed_downloads"))


def threat_blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One blocklist from all feeds: every URL ever listed, and how many feeds list it now."""
    return feeds.blocklist(read_table(spark, tables_dir, "feed_downloads"))


def retro_hunt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites that a malicious host had hit before any feed listed it, to be examined again."""
    return hunting.retro_hunt(inc.fused_events(*_threats(spark, tables_dir)), read_table(spark, tables_dir, "feed_downloads"))


def feed_early_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the attacks it had warned of beforehand, how early, and what no other feed knew."""
    return hunting.feed_early_warning(read_table(spark, tables_dir, "threat_messages"),
                                      read_table(spark, tables_dir, "feed_downloads"))


def feed_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threat messages of the feed heads, published to a topic folder with no key."""
    messages = feeds.feed_messages(read_table(spark, tables_dir, "feed_downloads"))
    topic_dir = work_folder(spark, "feed_to_topic")
    stored = cut_lineage(messages)
    topic.write_topic(stored.withColumn("value", F.encode("value", "UTF-8")), "threat-intel-raw",
                      fmt="parquet", path=topic_dir)
    return stored


def feed_incident_run(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Incidents of the public feeds, from download to report, as one series for the whole estate.

    Publishes the feed heads to a topic folder in order of download, reads them back as a
    stream, fuses them with the cameras and keeps changes of the score. The run's folder
    holds ``topic``, ``fused`` (JSON lines), ``log``, ``csv`` and ``report``.
    """
    folder = work_folder(spark, "feed_incident_run", out)
    messages = feeds.feed_messages(read_table(spark, tables_dir, "feed_downloads"), keep=("fetched_at",))
    # Ids that increase with the partition and the row follow the sorted order, without one task for all.
    records = messages.orderBy("fetched_at", "snapshot_id", "line_pos").select(
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
        F.lit("threat-intel-raw").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.col("fetched_at").alias("timestamp"),
        F.lit(0).alias("timestampType"))
    records.write.parquet(f"{folder}/topic")
    subscribed = topic.read_topic(spark, "threat-intel-raw", fmt="parquet", path=f"{folder}/topic")
    jobs.start_ingest(subscribed, f"{folder}/ingest", DRAIN).awaitTermination()

    scored = cut_lineage(inc.feed_scores(jobs.ingested(spark, f"{folder}/ingest"),
                                         read_table(spark, tables_dir, "camera_readings")))
    sinks.write_fused_json(scored, f"{folder}/fused")
    appended = sinks.append_incidents_once(spark, inc.incident_fields(inc.changed(scored)), f"{folder}/log")
    log = appended.select(F.col("offset").alias("seq"), "site_id", F.col("ts").alias("written_at"), "line")
    sinks.write_csv(sinks.csv_rows(incident_log.incidents(log)), f"{folder}/csv")
    sinks.write_reports(dash.summary_rows(dash.executive_summary(log, log_as_of(log))), f"{folder}/report")
    return appended.select(F.col("ts").alias("event_time"), "indicator", "fused_raw", "fused_score", "rl_action")


def frame_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored frames with site, camera and capture time from the path."""
    return camera.frame_scan(read_table(spark, tables_dir, "camera_frames"))


def frame_person_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People counted in every stored frame, with the physical score they give."""
    return detection.count_people(camera.frame_scan(read_table(spark, tables_dir, "camera_frames")))


# Writers that read back what they wrote.

def fused_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fused events written as JSON lines and read back with the explicit schema."""
    path = work_folder(spark, "fused_json")
    sinks.write_fused_json(inc.fused_events(*_threats(spark, tables_dir)), path)
    back = sinks.read_fused_json(spark, path)
    return back.select("partition", "offset", "site_id", "ts", "indicator", "type", "confidence",
                       "URL_SCORE", "VIDEO_SCORE", "FUSED_SCORE")


def incident_log_append(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append the flagship's incidents to a JSON-lines log, each at most once."""
    log_dir = log_dir or work_folder(spark, "incident_log")
    appended = sinks.append_incidents_once(spark, inc.incidents(*_threats(spark, tables_dir)), log_dir)
    return incident_log.parse_log(appended.select(
        "site_id", "partition", "offset", "line", F.lit(0).alias("seq"))).select(
        "site_id", "partition", "offset", "timestamp", "fused_score", "rl_action", "llm_summary",
        "assets")


def incident_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed incident exported to CSV with a header, read back."""
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
    path = work_folder(spark, "incident_csv")
    sinks.write_csv(sinks.csv_rows(incident_log.incidents(_log(spark, tables_dir))), path)
    schema = StructType([StructField("site_id", LongType()), StructField("seq", LongType()),
                         StructField("timestamp", StringType()), StructField("fused_score", DoubleType()),
                         StructField("rl_action", StringType()), StructField("llm_summary", StringType()),
                         StructField("assets_text", StringType())])
    return sinks.read_csv(spark, path, schema)


def summary_report(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Each site's Markdown executive summary, overwritten in a report folder."""
    log = _log(spark, tables_dir)
    rows = cut_lineage(dash.summary_rows(dash.executive_summary(log, as_of or log_as_of(log))))
    sinks.write_reports(rows, work_folder(spark, "summary_report"))
    return rows


# Streaming jobs, drained over the stored tables and restarted once.

DRAIN = {"availableNow": True}


def _drain(start, *args) -> None:
    """Run a stream until it has consumed what has landed, then once more as a restart."""
    for _ in range(2):
        start(*args).awaitTermination()


def threat_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded topic records with their risk level, produced by the ingest stream and shown on the console."""
    folder = work_folder(spark, "threat_ingest_stream")
    _drain(jobs.start_ingest, stream_table(spark, tables_dir, "threat_messages"), folder, DRAIN)
    jobs.start_ingest_console(spark, folder, DRAIN).awaitTermination()
    return jobs.ingested(spark, folder)


def _fuse_stored(spark: SparkSession, tables_dir: str, readings: DataFrame, folder: str, last: DataFrame) -> None:
    """Run the fusion and its rejects over the stored messages, then release the last events.

    ``last`` has one row: the latest arrival time of the readings.
    """
    records = stream_table(spark, tables_dir, "threat_messages")
    start = lambda: jobs.start_fusion(records, readings, folder, DRAIN).awaitTermination()
    start()
    _drain(jobs.start_rejects, records, folder, DRAIN)
    ends = read_table(spark, tables_dir, "threat_messages").agg(F.max("timestamp").cast("timestamp_ntz").alias("at")).unionAll(last)
    jobs.complete(spark, folder, ends.agg(F.coalesce(F.max("at"), F.lit("1970-01-01").cast("timestamp_ntz"))).first()[0])
    start()


def _last_arrival(spark: SparkSession, tables_dir: str, name: str, column: str) -> DataFrame:
    return read_table(spark, tables_dir, name).agg(F.max(column).cast("timestamp_ntz").alias("at"))


def fusion_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fused events appended by the fusion stream (rejects kept apart)."""
    folder = work_folder(spark, "fusion_stream")
    _fuse_stored(spark, tables_dir, stream_table(spark, tables_dir, "camera_readings"), folder,
                 _last_arrival(spark, tables_dir, "camera_readings", "received_at"))
    return jobs.fused_output(spark, folder).select(
        "site_id", "partition", "offset", "ts", "indicator", "type", "confidence",
        F.col("URL_SCORE").alias("url_score"), F.col("VIDEO_SCORE").alias("physical_score"),
        F.col("FUSED_SCORE").alias("fused_raw"))


def _decide_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Run the decision stream over the fused events in ``folder`` and log its incidents."""
    _drain(jobs.start_decisions, jobs.fused_stream(spark, folder), folder, DRAIN)
    _drain(jobs.start_incident_log, spark, folder, DRAIN)
    return jobs.decided(spark, folder)


def decision_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents of the decision stream reading the fusion stream's JSON output."""
    folder = work_folder(spark, "decision_stream")
    _fuse_stored(spark, tables_dir, stream_table(spark, tables_dir, "camera_readings"), folder,
                 _last_arrival(spark, tables_dir, "camera_readings", "received_at"))
    return _decide_stored(spark, folder).drop("reading_id", "person_count")


def frame_incident_stream(spark: SparkSession, tables_dir: str,
                          detector_factory=detection.bright_blob_detector) -> DataFrame:
    """Incidents of threat messages scored against people counted in camera frames as they arrive.

    One stream counts the frames, the fusion stream takes its counts as camera readings, and the
    decision stream logs an incident at every change of a site's score.
    """
    folder = work_folder(spark, "frame_incident_stream")
    _drain(jobs.start_frame_counts, stream_table(spark, tables_dir, "camera_frames"), folder, DRAIN, detector_factory)
    _fuse_stored(spark, tables_dir, jobs.counted_readings(spark, folder), folder,
                 _last_arrival(spark, tables_dir, "camera_frames", "modificationTime"))
    return _decide_stored(spark, folder).select(
        "site_id", "partition", "offset", "ts", "indicator", F.col("reading_id").alias("frame_id"), "person_count",
        "fused_raw", "fused_score", "rl_action")


def fused_folder_decision_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents decided from result files as they land."""
    folder = work_folder(spark, "fused_folder_decision_stream")
    _drain(jobs.start_file_decisions, stream_table(spark, tables_dir, "fusion_files"), folder, DRAIN)
    _drain(jobs.start_file_incident_log, spark, folder, DRAIN)
    return jobs.file_decided(spark, folder)


def incident_export_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV rows exported once by the export stream, read back; reports are refreshed beside them."""
    folder = work_folder(spark, "incident_export_stream")
    log = stream_table(spark, tables_dir, "incident_log")
    query = jobs.start_export(log, folder, DRAIN)
    query.awaitTermination()
    for batch, n in jobs.new_incidents(query).items():
        print(f"[export] batch {batch}: {n} new incidents")
    _drain(jobs.start_summaries, log, folder, DRAIN)
    return jobs.exported(spark, folder)


def feed_stream_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the feed stream published to the topic folder."""
    folder = work_folder(spark, "feed_stream_to_topic")
    _drain(jobs.start_feed_to_topic, stream_table(spark, tables_dir, "feed_downloads"), folder, DRAIN)
    return spark.read.parquet(f"{folder}/topic").select(
        "snapshot_id", "line_pos", F.col("value").cast("string").alias("value"))


def frame_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera readings counted from frames by the frame stream, which ``frame_incident_stream`` scores events with."""
    folder = work_folder(spark, "frame_count_stream")
    _drain(jobs.start_frame_counts, stream_table(spark, tables_dir, "camera_frames"), folder, DRAIN)
    return spark.read.parquet(f"{folder}/readings")


def live_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's dashboard snapshot as kept current by the live metrics stream."""
    folder = work_folder(spark, "live_metrics_stream")
    _drain(jobs.start_live_metrics, stream_table(spark, tables_dir, "incident_log"), folder, DRAIN)
    return jobs.live_snapshot(spark, folder)


def incident_narratives(spark: SparkSession, tables_dir: str, generator_factory,
                        max_new_tokens: int = 25) -> DataFrame:
    """Narratives of the flagship's incidents, generated once and stored before use.

    ``generator_factory`` builds the text generator on each executor task.
    Generation is not repeatable, so the narrated incidents are written to a
    table first and every reader gets that table.
    """
    from fusewatch.inference.narrative import narrate
    rows = inc.incidents(*_threats(spark, tables_dir))
    path = work_folder(spark, "incident_narratives")
    narrate(rows, generator_factory, max_new_tokens).write.parquet(path)
    return spark.read.parquet(path).select("site_id", "partition", "offset", "fused_score",
                                           "rl_action", "llm_summary")


def site_risk_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly event count, mean and peak fused score and lockdowns of every site."""
    return inc.site_risk_timeline(inc.fused_events(*_threats(spark, tables_dir)))


def cyber_physical_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether attacks on a site and people on its cameras rise together, and which comes first."""
    return validation.cyber_physical_correlation(*_threats(spark, tables_dir))


def detector_accuracy(spark: SparkSession, tables_dir: str,
                      detector_factory=detection.bright_blob_detector) -> DataFrame:
    """How far the detector's counts and scores are off from hand counts, by number of people."""
    return validation.detector_accuracy(read_table(spark, tables_dir, "camera_frames"),
                                        read_table(spark, tables_dir, "frame_labels"), detector_factory)


def camera_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed detections, late arrivals and arrival lag of every camera."""
    return inc.camera_health(read_table(spark, tables_dir, "camera_readings"))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected topic records per site, day and reason."""
    return inc.reject_summary(read_table(spark, tables_dir, "threat_messages"))


def estate_signal_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve signals of the whole estate as one series."""
    return dash.estate_signal_array(dash.estate_latest(_log(spark, tables_dir)))
