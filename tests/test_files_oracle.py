"""Result files, feeds and frames against their reference SQL, on stored tables."""

import json

import pytest

from fusewatch.plans import files, queries
from fusewatch.plans import files_sql as ref
from fusewatch.sources import camera, feeds
from fusewatch.sources.tables import read_table
from tests.oracle import assert_matches, data_dir, duck, rows_of

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_fused_file_scan(spark, scale):
    d = data_dir(scale)
    got = files.fused_file_scan(read_table(spark, d, "fusion_files"))
    assert_matches(got, duck(d, ref.FUSED_FILE_SCAN_SQL), ["path", "line_no"])


@pytest.mark.parametrize("scale", SCALES)
def test_latest_score_poll(spark, scale):
    d = data_dir(scale)
    got = files.latest_score_poll(read_table(spark, d, "fusion_files"))
    assert_matches(got, duck(d, ref.LATEST_SCORE_POLL_SQL), ["site_id"])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("chunk_seconds", [60, 3600 * 24])
def test_fused_folder_decisions(spark, scale, chunk_seconds):
    d = data_dir(scale)
    got = files.fused_folder_decisions(read_table(spark, d, "fusion_files"), chunk_seconds)
    assert_matches(got, duck(d, ref.FUSED_FOLDER_DECISIONS_SQL), ["path", "line_no"])


@pytest.mark.parametrize("scale", SCALES)
def test_feed_lines(spark, scale):
    d = data_dir(scale)
    got = feeds.feed_lines(read_table(spark, d, "feed_downloads"))
    assert_matches(got, duck(d, ref.FEED_LINES_SQL), ["snapshot_id", "line_pos"])


@pytest.mark.parametrize("scale", SCALES)
def test_feed_to_topic(spark, scale):
    d = data_dir(scale)
    got = rows_of(feeds.feed_messages(read_table(spark, d, "feed_downloads")))
    exp = duck(d, ref.FEED_TO_TOPIC_SQL)
    for rows in (got, exp):
        for r in rows:
            r["value"] = json.dumps(json.loads(r["value"]), sort_keys=True)
    assert_matches(got, exp, ["snapshot_id", "line_pos"])


@pytest.mark.parametrize("scale", SCALES)
def test_frame_scan(spark, scale):
    d = data_dir(scale)
    got = camera.frame_scan(read_table(spark, d, "camera_frames"))
    assert_matches(got, duck(d, ref.FRAME_SCAN_SQL), ["path"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feed_incident_run(spark, scale):
    d = data_dir(scale)
    n = assert_matches(queries.feed_incident_run(spark, d), duck(d, ref.FEED_INCIDENT_RUN_SQL), ["event_time"])
    assert n > 0
