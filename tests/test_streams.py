"""Streams over several micro-batches and a restart give the batch results."""

import datetime as dt
import os
import uuid

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fusewatch.plans import dashboard as dash
from fusewatch.plans import files as file_plans
from fusewatch.plans import incidents as inc
from fusewatch.plans import incidents_sql
from fusewatch.inference import detection
from fusewatch.sources import camera, sinks
from fusewatch.sources.incident_log import incidents
from fusewatch.sources.tables import read_table, stream_table
from fusewatch.streaming import jobs, keyed
from tests.oracle import assert_matches, data_dir, duck, rows_of

DRAIN = {"availableNow": True}
SRC = data_dir("odd")


def _split(spark, name, order_col, parts):
    """Write a stored table as ``parts`` files in ``order_col`` order (test input layout)."""
    df = read_table(spark, SRC, name)
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    return [ranked.where(F.col("_b") == b).drop("_b") for b in range(1, parts + 1)]


def _land(pieces, dst, name):
    path = os.path.join(dst, f"{name}.parquet")
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(path)


def _run_twice(spark, scratch, name_order, start, parts=4):
    """Land half the files, drain, land the rest, drain again (a restart)."""
    tables = os.path.join(scratch, "in-" + uuid.uuid4().hex)
    folder = os.path.join(scratch, "out-" + uuid.uuid4().hex)
    counts = dict(zip((n for n, _ in name_order), parts)) if isinstance(parts, tuple) else {n: parts for n, _ in name_order}
    pieces = {n: _split(spark, n, o, counts[n]) for n, o in name_order}
    for n in pieces:
        _land(pieces[n][: counts[n] // 2], tables, n)
    start(tables, folder).awaitTermination()
    for n in pieces:
        _land(pieces[n][counts[n] // 2:], tables, n)
    start(tables, folder).awaitTermination()
    start(tables, folder).awaitTermination()
    return folder


def test_ingest_stream(spark, scratch):
    def start(tables, folder):
        return jobs.start_ingest(stream_table(spark, tables, "threat_messages", 1), folder, DRAIN)
    folder = _run_twice(spark, scratch, [("threat_messages", "value")], start)
    expected = inc.threat_decode(read_table(spark, SRC, "threat_messages")).withColumn(
        "risk_level", F.col("confidence") * 100.0).drop("ts")
    got = jobs.ingested(spark, folder)
    assert_matches(got, rows_of(expected),
                   ["partition", "offset"])


FUSED_COLUMNS = ["site_id", "partition", "offset", "ts", "indicator", "type", "confidence", "URL_SCORE as url_score",
                 "VIDEO_SCORE as physical_score", "FUSED_SCORE as fused_raw"]


@pytest.mark.parametrize("parts", [(4, 2), (2, 3)])
def test_fusion_and_decision_streams(spark, scratch, parts):
    """Messages and readings land in batches that don't cover the same times."""
    runs = []

    def start(tables, folder):
        runs.append(tables)
        if len(runs) == 3:
            jobs.complete(spark, folder, dt.datetime(2026, 6, 1))
        return jobs.start_fusion(stream_table(spark, tables, "threat_messages", 1),
                                 stream_table(spark, tables, "camera_readings", 1), folder, DRAIN)
    folder = _run_twice(spark, scratch, [("threat_messages", "timestamp"), ("camera_readings", "received_at")], start, parts)
    assert_matches(jobs.fused_output(spark, folder).selectExpr(*FUSED_COLUMNS), duck(SRC, incidents_sql.FUSION_STREAM_SQL),
                   ["partition", "offset"])

    for _ in range(2):
        jobs.start_rejects(stream_table(spark, runs[0], "threat_messages", 1), folder, DRAIN).awaitTermination()
        jobs.start_decisions(jobs.fused_stream(spark, folder, 9), folder, DRAIN).awaitTermination()
        jobs.start_incident_log(spark, folder, DRAIN).awaitTermination()
    raw = read_table(spark, SRC, "threat_messages")
    assert_matches(jobs.fusion_rejects(spark, folder), rows_of(inc.threat_rejects(raw)), ["partition", "offset"])
    got = jobs.decided(spark, folder).drop("reading_id", "person_count")
    assert_matches(got, duck(SRC, incidents_sql.DECISION_STREAM_SQL), ["partition", "offset"])
    assert spark.read.text(f"{folder}/log").count() == got.count()


def test_frames_are_counted_and_scored_as_they_land(spark, scratch):
    tables, folder = (os.path.join(scratch, f"{x}-{uuid.uuid4().hex}") for x in ("in", "out"))
    pieces = {n: _split(spark, n, o, 3) for n, o in (("threat_messages", "timestamp"), ("camera_frames", "modificationTime"))}
    for k in range(3):
        for n in pieces:
            _land(pieces[n][k:k + 1], tables, n)
        if k == 2:
            jobs.complete(spark, folder, dt.datetime(2026, 6, 1))
        jobs.start_frame_counts(stream_table(spark, tables, "camera_frames"), folder, DRAIN).awaitTermination()
        jobs.start_fusion(stream_table(spark, tables, "threat_messages"), jobs.counted_readings(spark, folder), folder,
                          DRAIN).awaitTermination()
        jobs.start_decisions(jobs.fused_stream(spark, folder), folder, DRAIN).awaitTermination()
    got = jobs.decided(spark, folder).drop("reading_id", "person_count")

    # The same frames as stored camera readings give the expected incidents.
    stored = os.path.join(scratch, f"frames-{uuid.uuid4().hex}")
    os.makedirs(stored)
    frames = camera.frame_scan(read_table(spark, SRC, "camera_frames"), ("modificationTime",))
    counted = detection.count_people(frames, keep=detection.FRAME_COLUMNS + ("modificationTime",))
    detection.as_readings(counted).toPandas().to_parquet(f"{stored}/camera_readings.parquet")
    os.symlink(os.path.join(SRC, "threat_messages.parquet"), f"{stored}/threat_messages.parquet")
    n = assert_matches(got, duck(stored, incidents_sql.DECISION_STREAM_SQL), ["partition", "offset"])
    assert n > 100 and jobs.decided(spark, folder).where("person_count > 0").count() > 100


def test_file_decision_stream(spark, scratch):
    def start(tables, folder):
        return jobs.start_file_decisions(stream_table(spark, tables, "fusion_files", 1), folder, DRAIN)
    folder = _run_twice(spark, scratch, [("fusion_files", F.struct("modificationTime", "path"))], start)
    expected = file_plans.fused_folder_decisions(read_table(spark, SRC, "fusion_files"))
    assert_matches(jobs.file_decided(spark, folder), rows_of(expected), ["path", "line_no"])


def test_export_stream(spark, scratch):
    counts = []

    def start(tables, folder):
        log = stream_table(spark, tables, "incident_log", 1)
        query = jobs.start_export(log, folder, DRAIN)
        query.awaitTermination()
        counts.extend(jobs.new_incidents(query).values())
        return jobs.start_summaries(log, folder, DRAIN, clock=lambda: dt.datetime(2026, 5, 1, len(counts)))
    folder = _run_twice(spark, scratch, [("incident_log", "seq")], start)
    expected = rows_of(sinks.csv_rows(incidents(read_table(spark, SRC, "incident_log"))))
    got = rows_of(jobs.exported(spark, folder))
    for r in [*got, *expected]:
        r["llm_summary"] = r["llm_summary"] or None
    assert_matches(got, expected, ["seq"])
    assert sum(counts) == len(expected) and len(counts) == 4
    summary = jobs.export_summaries(spark, folder).drop("report_time")
    want = dash.executive_summary(read_table(spark, SRC, "incident_log"), dt.datetime(2026, 5, 1)).drop("report_time")
    assert_matches(summary, rows_of(want), ["site_id"])


def test_live_metrics_stream(spark, scratch):
    def start(tables, folder):
        return jobs.start_live_metrics(stream_table(spark, tables, "incident_log", 1), folder, DRAIN)
    folder = _run_twice(spark, scratch, [("incident_log", "line")], start)
    expected = dash.dashboard_snapshot(dash.site_metrics(read_table(spark, SRC, "incident_log")))
    assert_matches(jobs.live_snapshot(spark, folder), rows_of(expected), ["site_id"], rel=1e-7)


def test_latest_known_reading_matches_brute_force():
    draw = np.random.default_rng(0)
    for _ in range(300):
        known, rank, events = draw.integers(0, 10, n := draw.integers(0, 12)), draw.integers(0, 5, (n, 2)), draw.integers(-1, 12, 6)
        for event, row in zip(events, keyed.latest_known(events, known, rank)):
            choice = [tuple(r) for r, k in zip(rank, known) if k <= event]
            assert row == -1 if not choice else tuple(rank[row]) == max(choice) and known[row] <= event


def test_latest_known_reading_is_of_the_same_site():
    draw = np.random.default_rng(2)
    for _ in range(300):
        n = draw.integers(0, 15)
        known, rank, sites = draw.integers(0, 10, n), draw.integers(0, 5, (n, 2)), draw.integers(-1, 3, n)
        events, event_sites = draw.integers(-1, 12, 8), draw.integers(-1, 4, 8)
        for event, site, row in zip(events, event_sites, keyed.latest_known(events, known, rank, event_sites, sites)):
            choice = [tuple(r) for r, k, s in zip(rank, known, sites) if k <= event and s == site]
            assert row == -1 if not choice else (tuple(rank[row]), sites[row]) == (max(choice), site) and known[row] <= event


def test_decisions_keep_the_scores_of_many_sites_in_few_keys(spark, scratch):
    """600 made-up sites score 10, and in the next batch every third of them 20."""
    folder = os.path.join(scratch, "many-sites-" + uuid.uuid4().hex)
    for batch in range(2):
        rows = spark.range(600).selectExpr(
            "id as site_id", "0 as partition", f"id + {1000 * batch} as offset", f"timestamp_ntz'2026-03-02 0{batch}:00:00' as ts",
            "'u' as indicator", f"if({batch} = 1 and id % 3 = 0, 20D, 10D) as FUSED_SCORE")
        rows.coalesce(1).write.mode("append").options(**sinks.JSON_OPTIONS).json(f"{folder}/fused")
        query = jobs.start_decisions(jobs.fused_stream(spark, folder), folder, DRAIN)
        query.awaitTermination()
    assert 0 < query.lastProgress.stateOperators[0].numRowsTotal <= keyed.GROUPS
    got = jobs.decided(spark, folder).groupBy("fused_raw").agg(F.count("*"), F.sum("site_id")).collect()
    assert sorted(map(tuple, got)) == [(10.0, 600, 600 * 599 // 2), (20.0, 200, sum(range(0, 600, 3)))]


def test_fusion_keeps_the_counted_frames_of_many_sites_in_few_keys(spark, scratch):
    """600 made-up sites, each with a frame of one to three people and an event a minute later."""
    folder = os.path.join(scratch, "many-frames-" + uuid.uuid4().hex)
    at = "timestamp_ntz'2026-03-02 00:00:00'"
    spark.range(600).selectExpr("id as reading_id", "id as site_id", "'c' as camera_id", f"{at} as ts", f"{at} as received_at",
                                "int(1 + id % 3) as person_count").coalesce(1).write.parquet(f"{folder}/readings")
    spark.range(600).selectExpr(
        "cast(null as binary) as key", """encode(concat('{"confidence": 0.5, "site_id": ', id, '}'), 'UTF-8') as value""",
        "'t' as topic", "0 as partition", "id as offset", f"{at} + interval 1 minute as timestamp", "0 as timestampType",
    ).coalesce(1).write.parquet(f"{folder}/in/threat_messages.parquet")

    def run():
        query = jobs.start_fusion(stream_table(spark, f"{folder}/in", "threat_messages"), jobs.counted_readings(spark, folder),
                                  folder, DRAIN, lanes=1)
        query.awaitTermination()
        return max(p.stateOperators[0].numRowsTotal for p in query.recentProgress)
    held = run()
    jobs.complete(spark, folder, dt.datetime(2026, 3, 3))
    run()
    got = jobs.fused_output(spark, folder)
    assert got.where("person_count = 1 + site_id % 3 and reading_id = site_id").count() == got.count() == 600
    assert 0 < held <= 2 * keyed.GROUPS


def test_fusion_packs_what_waits_for_a_quiet_input(spark, scratch):
    """Three made-up sites with one frame each. Their events come in three batches while no new frame does."""
    folder = os.path.join(scratch, "quiet-" + uuid.uuid4().hex)
    at = "timestamp_ntz'2026-03-02 00:00:00'"
    spark.range(3).selectExpr("id as reading_id", "id as site_id", "'c' as camera_id", f"{at} as ts", f"{at} as received_at",
                              "int(1 + id) as person_count").coalesce(1).write.parquet(f"{folder}/readings")

    def run():
        query = jobs.start_fusion(stream_table(spark, f"{folder}/in", "threat_messages"), jobs.counted_readings(spark, folder),
                                  folder, DRAIN, lanes=1)
        query.awaitTermination()
        return max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators)
    for minute in range(1, 4):
        spark.range(3).selectExpr(
            "cast(null as binary) as key", """encode(concat('{"confidence": 0.5, "site_id": ', id, '}'), 'UTF-8') as value""",
            "'t' as topic", "0 as partition", f"id + {10 * minute} as offset", f"{at} + interval {minute} minute as timestamp",
            "0 as timestampType").coalesce(1).write.mode("append").parquet(f"{folder}/in/threat_messages.parquet")
        assert 0 < run() <= 3
    assert not jobs.fused_output(spark, folder).count()
    jobs.complete(spark, folder, dt.datetime(2026, 3, 3))
    run()
    got = jobs.fused_output(spark, folder).where("reading_id = site_id and person_count = 1 + site_id")
    assert sorted(r.offset for r in got.collect()) == [10, 11, 12, 20, 21, 22, 30, 31, 32]


def test_ranges_merge():
    draw = np.random.default_rng(1)
    starts = ends = np.zeros(0, np.int64)
    seen = set()
    for _ in range(50):
        new = draw.integers(0, 200, 7)
        seen.update(new.tolist())
        starts, ends = keyed.merge_ranges(np.append(starts, new), np.append(ends, new + 1))
        assert [x for a, b in zip(starts, ends) for x in range(a, b)] == sorted(seen) and (starts[1:] > ends[:-1]).all()
