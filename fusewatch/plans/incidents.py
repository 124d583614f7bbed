"""From threat messages and camera readings to fused scores and incidents.

The whole path is one Spark plan: decode and validate the topic records,
attach each event's latest camera reading with a chunked as-of scan, score
URL and physical risk natively, blend them, drop repeats of a site's score
with a chunked change gate and build incident records.  Each record is decoded
once into a stored table.  Narrow rows without URLs are put in order by (site,
time chunk), and the URLs are joined back last.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fusewatch.functions.numeric import round_exact
from fusewatch.functions.scoring import fuse, physical_risk, response_action, url_risk
from fusewatch.functions.text import alert_prompt
from fusewatch.functions.timefmt import ctime_text
from fusewatch.operators.ordered import (
    MAX_CHUNK_SECONDS, TARGET_CHUNK_ROWS, asof_latest, balanced_cuts, chunk_seconds_for, peak_rate)
from fusewatch.schemas import INCIDENT_ASSETS
from fusewatch.session import stored
from fusewatch.sources.camera import usable_readings
from fusewatch.sources.topic import (
    RECORD_ID, decode_records, distinct_records, is_valid_event, reject_reason)

# Width of the time chunks that bound the rows of one series in one task.  ``None``
# cuts each busy site at its own quantiles, and derives a width for the estate's series.
SITE_CHUNK_SECONDS = None
GLOBAL_CHUNK_SECONDS = None

EVENT_COLUMNS = ["site_id", "topic", "partition", "offset", "ts", "type", "confidence"]
REJECT_COLUMNS = ["partition", "offset", "ts", "raw_value", "reason"]
READING_COLUMNS = ["camera_id", "person_count"]


def threat_decode(raw: DataFrame) -> DataFrame:
    """Every distinct record with its decoded payload fields."""
    return decode_records(distinct_records(raw)).select(
        "partition", "offset", "ts", "timestamp", "indicator", "type", "confidence", "site_id")


def threat_rejects(raw: DataFrame) -> DataFrame:
    """Distinct records that cannot be scored, with the raw text and the reason."""
    decoded = decode_records(distinct_records(raw))
    return (decoded.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS))


def decoded_once(raw: DataFrame) -> DataFrame:
    """Every record decoded and stored by column, with the reason and text of those that can't be scored.

    Copies of a record are still present.
    """
    decoded = decode_records(raw).withColumn("reason", reject_reason())
    return stored(decoded.withColumn("raw_value", F.when(F.col("reason").isNotNull(), F.col("raw_value"))),
                  "decoded_records")


def valid_events(decoded: DataFrame, need_site: bool = True) -> DataFrame:
    """Decoded records that can be scored, without their texts (copies still present)."""
    conf = F.col("confidence")
    ok = is_valid_event(decoded) if need_site else (conf.isNotNull() & ~F.isnan(conf))
    return decoded.where(ok).select(*EVENT_COLUMNS)


def url_risk_events(raw: DataFrame) -> DataFrame:
    """Each valid distinct event scored by feed type and confidence alone."""
    events = valid_events(decode_records(distinct_records(raw)))
    return events.select("partition", "offset", "site_id", "type", "confidence",
                         url_risk(F.col("confidence"), F.col("type")).alias("url_score"))


def event_score(event: Column, reading: Column) -> Column:
    """Fused score of an event struct with its attached reading struct (NULL if none)."""
    return fuse(url_risk(event["confidence"], event["type"]),
                physical_risk(reading["person_count"]))


def derive_chunk_seconds(raw: DataFrame, readings: DataFrame, target_rows: int = TARGET_CHUNK_ROWS) -> int:
    """Time-chunk width that keeps the series of the whole estate near ``target_rows`` rows per chunk.

    One small aggregate row per input comes back to the driver.
    """
    ev = peak_rate(raw.select("timestamp"), [], "timestamp")
    rd = peak_rate(readings.select("ts"), [], "ts")
    return chunk_seconds_for([r["rate"] or 0.0 for r in ev.unionByName(rd).collect()], target_rows)


def site_chunks(decoded: DataFrame, readings: DataFrame, target_rows: int = TARGET_CHUNK_ROWS) -> int | DataFrame:
    """Times at which the series of busy sites are cut into chunks of about ``target_rows`` rows.

    If all rows together are no more than that, no site needs a cut and the widest chunk will do.
    """
    if decoded.count() + readings.count() <= target_rows:
        return MAX_CHUNK_SECONDS
    times = valid_events(decoded).select("site_id", F.col("ts").cast("timestamp").alias("ts")).unionAll(
        usable_readings(readings).select("site_id", F.col("ts").cast("timestamp")))
    return balanced_cuts(times, ["site_id"], "ts", target_rows)


def attach_readings(decoded: DataFrame, readings: DataFrame, keys: Sequence[str] = ("site_id",),
                    chunks: int | DataFrame | None = None, gate: bool = False,
                    scorer: Callable[[Column, Column], Column] = event_score,
                    reading_columns: Sequence[str] = READING_COLUMNS) -> DataFrame:
    """Valid distinct events, each with the latest usable reading at or before it.

    ``decoded`` comes from ``decoded_once``.  With no ``keys`` the readings of all sites form one
    series, as does every event, valid or not in its site.  Exact copies of a record are dropped in
    the same scan that attaches the readings.  With ``gate`` each event also has its own
    ``scorer`` value and that of the event before it.
    """
    if chunks is None:
        chunks = (site_chunks(decoded, readings) if keys
                  else derive_chunk_seconds(decoded.select(F.col("ts").alias("timestamp")), readings))
    events = valid_events(decoded, need_site=bool(keys))
    rd = usable_readings(readings).select(*keys, "ts", "reading_id", *reading_columns)
    tie = ("offset", "partition") if keys else ("partition", "offset")
    return asof_latest(events, rd, keys, chunks, event_tie=tie,
                       reading_cols=reading_columns, identity=RECORD_ID,
                       score=scorer if gate else None,
                       score_inputs=(("confidence", "type"), ("person_count",)))


def with_indicator(rows: DataFrame, decoded: DataFrame) -> DataFrame:
    """Join the URL of each event back by its record."""
    urls = decoded.where(F.col("confidence").isNotNull()).select(*RECORD_ID, "indicator").dropDuplicates(RECORD_ID)
    return rows.join(urls, RECORD_ID)


def score(attached: DataFrame) -> DataFrame:
    """URL, physical and fused scores of events with their attached reading."""
    url = url_risk(F.col("confidence"), F.col("type"))
    phys = physical_risk(F.col("reading.person_count"))
    return (attached.withColumn("url_score", url).withColumn("physical_score", phys)
            .withColumn("fused_raw", fuse(F.col("url_score"), F.col("physical_score"))))


def physical_asof_join(raw: DataFrame, readings: DataFrame,
                       chunk_seconds: int | None = SITE_CHUNK_SECONDS) -> DataFrame:
    """Valid events with the reading that sets their physical score (NULLs if none)."""
    return attach_readings(decoded_once(raw), readings, chunks=chunk_seconds).select(
        "partition", "offset", "site_id", "ts",
        F.col("reading.reading_id").alias("reading_id"),
        F.col("reading.reading_ts").alias("reading_ts"),
        F.col("reading.camera_id").alias("camera_id"),
        F.col("reading.person_count").alias("person_count"))


FUSED_COLUMNS = ["site_id", "partition", "offset", "ts", "indicator", "type", "confidence",
                 "url_score", "physical_score", "fused_raw"]


def fused_scored(decoded: DataFrame, readings: DataFrame, keys: Sequence[str] = ("site_id",),
                 chunks: int | DataFrame | None = None, gate: bool = False) -> DataFrame:
    """Scored events without their URLs; with ``gate`` also the previous event's score as ``_prev_score``."""
    return score(attach_readings(decoded, readings, keys, chunks, gate=gate))


def fused_events(raw: DataFrame, readings: DataFrame,
                 chunk_seconds: int | None = SITE_CHUNK_SECONDS) -> DataFrame:
    """One fused event per valid distinct record."""
    decoded = decoded_once(raw)
    return with_indicator(fused_scored(decoded, readings, chunks=chunk_seconds), decoded).select(*FUSED_COLUMNS)


INCIDENT_COLUMNS = ["site_id", "partition", "offset", "ts", "indicator", "fused_raw",
                    "fused_score", "rl_action", "timestamp", "assets"]


def incident_fields(gated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Incident records of events that passed the change gate, with the columns ``keep``."""
    return gated.select(
        "site_id", "partition", "offset", "ts", "indicator", "fused_raw",
        round_exact(F.col("fused_raw"), 2).alias("fused_score"),
        response_action(F.col("fused_raw")).alias("rl_action"),
        ctime_text(F.col("ts")).alias("timestamp"),
        F.array(*[F.lit(a) for a in INCIDENT_ASSETS]).alias("assets"), *keep)


def changed(scored: DataFrame) -> DataFrame:
    """Events whose fused score differs exactly from the previous event of the key."""
    prev = F.col("_prev_score")
    return scored.where(prev.isNull() | (F.col("fused_raw") != prev))


def incidents(raw: DataFrame, readings: DataFrame,
              chunk_seconds: int | None = SITE_CHUNK_SECONDS) -> DataFrame:
    """One incident per change of a site's fused score, with its response action.

    Sites are ordered by (ts, offset); the first event of a site is kept and
    A, A, B, A gives A, B, A.  The action uses the unrounded score.
    """
    return incidents_and_rejects(raw, readings, chunk_seconds)[0]


def incidents_and_rejects(raw: DataFrame, readings: DataFrame,
                          chunk_seconds: int | None = SITE_CHUNK_SECONDS) -> tuple[DataFrame, DataFrame]:
    """``incidents`` and ``threat_rejects`` of the same records, which are decoded once for both."""
    decoded = decoded_once(raw)
    scored = fused_scored(decoded, readings, chunks=chunk_seconds, gate=True)
    rejects = distinct_records(decoded.where(F.col("reason").isNotNull())).select(*REJECT_COLUMNS)
    return incident_fields(with_indicator(changed(scored), decoded)), rejects


def feed_scores(events: DataFrame, readings: DataFrame, chunk_seconds: int | None = GLOBAL_CHUNK_SECONDS) -> DataFrame:
    """Scores of decoded feed messages, which name no site, against the readings of all sites.

    ``timestamp`` is the event time. Each event also gets the score of the one before it.
    """
    events = events.withColumn("ts", F.to_timestamp_ntz("timestamp", F.lit("yyyy-MM-dd HH:mm:ss")))
    if chunk_seconds is None:
        chunk_seconds = derive_chunk_seconds(events.select(F.col("ts").alias("timestamp")), readings)
    usable = usable_readings(readings).select("ts", "reading_id", "person_count")
    return score(asof_latest(events, usable, (), chunk_seconds, event_tie=("offset",),
                             reading_cols=["person_count"], score=event_score,
                             score_inputs=(("confidence", "type"), ("person_count",))))


def late_reading_corrections(raw: DataFrame, readings: DataFrame,
                             chunk_seconds: int | None = SITE_CHUNK_SECONDS) -> DataFrame:
    """Events whose score changed because a camera reading came late, with both actions.

    The live score knows only the readings received by the event's time, the
    final score knows all.  Events with equal scores give no row.
    """
    decoded = decoded_once(raw)
    chunks = site_chunks(decoded, readings) if chunk_seconds is None else chunk_seconds
    final = attach_readings(decoded, readings, chunks=chunks,
                            reading_columns=["person_count", "received_at"])
    final = final.select("site_id", "partition", "offset", "ts", "confidence", "type", "reading")
    # A camera clock can run ahead: a reading counts neither before it arrived nor before its own time.
    received = usable_readings(readings).select(
        "site_id", "ts", F.greatest("ts", "received_at").alias("received_at"), "reading_id", "person_count")
    both = asof_latest(final, received, ["site_id"], chunks, reading_ts="received_at",
                       reading_cols=["person_count"], rank=["ts", "reading_id"], out="live")
    event = F.struct("confidence", "type")
    return (both.withColumn("live_score", event_score(event, F.col("live")))
            .withColumn("final_score", event_score(event, F.col("reading")))
            .where("live_score != final_score")
            .select("site_id", "partition", "offset", "ts", "live_score", "final_score",
                    response_action(F.col("live_score")).alias("live_action"),
                    response_action(F.col("final_score")).alias("final_action"),
                    "reading.reading_id", "reading.received_at"))


def global_incidents(raw: DataFrame, readings: DataFrame,
                     chunk_seconds: int | None = GLOBAL_CHUNK_SECONDS) -> DataFrame:
    """Incidents of one series over the whole estate: one camera score, one gate."""
    decoded = decoded_once(raw)
    scored = fused_scored(decoded, readings, keys=(), chunks=chunk_seconds, gate=True)
    return incident_fields(with_indicator(changed(scored), decoded))


def current_physical_risk(readings: DataFrame) -> DataFrame:
    """Each site's latest usable reading by (ts, reading_id) and its physical score.

    A plain grouped ``max_by``: partial aggregation keeps one row per site per
    task before the shuffle, so a busy site costs no more than a quiet one.
    """
    latest = usable_readings(readings).groupBy("site_id").agg(F.max_by(
        F.struct("reading_id", "ts", "camera_id", "person_count"),
        F.struct("ts", "reading_id")).alias("r"))
    return latest.select("site_id", "r.reading_id", "r.ts", "r.camera_id", "r.person_count",
                         physical_risk(F.col("r.person_count")).alias("physical_score"))


def prompts(incident_rows: DataFrame) -> DataFrame:
    """The alert prompt of every incident, the input of the narrative model."""
    return incident_rows.select("partition", "offset", alert_prompt(
        F.col("fused_raw"), F.col("rl_action")).alias("prompt"))


def site_risk_timeline(fused: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Per site and time bucket: event count, mean and peak fused score, and lockdown count.

    A grouped aggregate over tumbling windows of event time; partial
    aggregation keeps one row per (site, bucket) per task before the shuffle.
    """
    win = F.window(F.col("ts").cast("timestamp"), bucket)
    agg = fused.groupBy("site_id", win.alias("w")).agg(
        F.count("*").alias("events"), F.avg("fused_raw").alias("mean_score"),
        F.max("fused_raw").alias("peak_score"),
        F.sum(F.when(F.col("fused_raw") > 70.0, 1).otherwise(0)).cast("bigint").alias("lockdowns"))
    return agg.select("site_id", F.col("w.start").cast("timestamp_ntz").alias("bucket_start"),
                      "events", "mean_score", "peak_score", "lockdowns")


def camera_health(readings: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per site and camera: readings, failed detections, late arrivals and arrival lag.

    Camera names are compared trimmed and lower-cased, so ``CAM-01 `` and
    ``cam-01`` are one camera.  A reading is late when it arrived more than
    ``late_after_seconds`` after capture.  Copies of a reading count once.
    """
    lag = (F.unix_micros(F.col("received_at").cast("timestamp"))
           - F.unix_micros(F.col("ts").cast("timestamp"))) / F.lit(1e6)
    distinct = readings.dropDuplicates(["reading_id"])
    agg = distinct.groupBy("site_id", F.lower(F.trim(F.col("camera_id"))).alias("camera")).agg(
        F.count("*").alias("readings"),
        F.sum(F.when(F.col("person_count").isNull(), 1).otherwise(0)).cast("bigint").alias("failed"),
        F.sum(F.when(lag > F.lit(float(late_after_seconds)), 1).otherwise(0)).cast("bigint").alias("late"),
        F.avg(lag).alias("mean_lag_seconds"), F.max(lag).alias("max_lag_seconds"))
    return agg.select("site_id", "camera", "readings", "failed", "late",
                      (F.col("failed") / F.col("readings")).alias("failed_share"),
                      (F.col("late") / F.col("readings")).alias("late_share"),
                      "mean_lag_seconds", "max_lag_seconds")


def reject_summary(raw: DataFrame) -> DataFrame:
    """Rejected topic records per site, day and reason, to watch feed quality.

    The site is the payload's site id, or else the record key (the site id as
    text, which producers set even when the payload is unreadable); records
    with neither are grouped under a NULL site.  Copies of a record count once.
    """
    rejected = (decode_records(distinct_records(raw), keep=("key",))
                .withColumn("reason", reject_reason()).where(F.col("reason").isNotNull()))
    key_site = F.col("key").cast("string").try_cast("bigint")
    return (rejected.groupBy(F.coalesce(F.col("site_id"), key_site).alias("site_id"),
                             F.to_date(F.col("ts")).alias("day"), "reason")
            .agg(F.count("*").alias("records")))
