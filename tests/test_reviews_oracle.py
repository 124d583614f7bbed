"""Feed reviews, checks of the scores and the log repair against their reference SQL or by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fusewatch.plans import dashboard_sql, hunting, hunting_sql, log_repair, queries, validation, validation_sql
from fusewatch.schemas import CAMERA_READING
from fusewatch.sources.tables import read_table
from tests.oracle import assert_matches, data_dir, duck, rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_retro_hunt(spark, folder):
    assert_matches(queries.retro_hunt(spark, folder), duck(folder, hunting_sql.RETRO_HUNT_SQL), ["host", "site_id"])


def test_feed_early_warning(spark, folder):
    assert assert_matches(queries.feed_early_warning(spark, folder), duck(folder, hunting_sql.FEED_EARLY_WARNING_SQL),
                          ["feed_name"]) > 1


def test_forecast_backtest(spark, folder):
    got = validation.forecast_backtest(read_table(spark, folder, "incident_log"), chunk_ids=37)
    assert_matches(got, duck(folder, validation_sql.FORECAST_BACKTEST_SQL), ["site_id"], rel=2e-6)


def test_cyber_physical_correlation(spark, folder):
    got = queries.cyber_physical_correlation(spark, folder)
    assert_matches(got, duck(folder, validation_sql.CYBER_PHYSICAL_CORRELATION_SQL), ["site_id", "lag_hours"], rel=2e-6)


def test_correlation_of_a_site_where_people_never_change(spark):
    """Site 1 always has 2 people on camera, site 2 has as many as attacks. Events are made up for the test."""
    start = dt.datetime(2026, 3, 2)
    attacks = [(site, start + dt.timedelta(hours=h)) for site in (1, 2) for h in range(5) for _ in range(h + 1)]
    raw = spark.createDataFrame(
        [(bytearray(f'{{"site_id": {site}, "confidence": 0.5}}', "utf-8"), "t", 0, i, at) for i, (site, at) in enumerate(attacks)],
        "value binary, topic string, partition int, offset long, timestamp timestamp_ntz")
    readings = spark.createDataFrame(
        [(10 * site + h, site, 1, at := start + dt.timedelta(hours=h), at, 2 if site == 1 else h + 1)
         for site in (1, 2) for h in range(5)], CAMERA_READING)
    got = {(r.site_id, r.lag_hours): (r.hours, r.correlation) for r in validation.cyber_physical_correlation(raw, readings).collect()}
    assert len(got) == 2 * 49 and got[1, 0] == (5, None) and got[2, 0] == (5, 1.0) and got[2, 2] == (3, 1.0) and got[2, 3] == (2, None)


def test_incident_log_repair(spark, folder):
    log = read_table(spark, folder, "incident_log")
    kept, unreadable = log_repair.repaired_incidents(log, chunk_ids=37)
    assert_matches(kept, duck(folder, dashboard_sql.INCIDENT_LOG_REPAIR_SQL), ["seq"])
    assert unreadable.columns == log.columns and unreadable.count() > 0
    again, none = log_repair.repaired_incidents(log_repair.log_lines(kept))
    assert_matches(again, rows_of(kept), ["seq"])
    assert none.count() == 0


def _frame(*people: int) -> bytes:
    """A made-up 8x3 PGM picture, bright where ``people`` stand."""
    return b"P5 8 3 255\n" + bytes(200 if i in people else 10 for i in range(24))


def test_detector_accuracy(spark):
    frames = [("a", _frame(0, 3)), ("b", _frame(0, 1)), ("c", _frame()), ("cut", _frame(1)[:-2]), ("none", b""),
              ("unlabelled", _frame(5))]
    day = dt.datetime(2026, 3, 2)
    labels = [(1, "a", day, 1), (2, "a", day, 2), (3, "a", day, None), (4, "b", day, 2), (5, "c", day, 2),
              (6, "cut", day, 1), (7, "none", day, 0), (8, "gone", day, 1)]
    got = validation.detector_accuracy(
        spark.createDataFrame(frames, "path string, content binary").withColumn("length", F.length("content")),
        spark.createDataFrame(labels, "label_id long, path string, labelled_at timestamp_ntz, person_count int"))
    assert [tuple(r) for r in got.collect()] == [(2, 3, 1, 2, 0, 1.0, -20.0)]
