"""Incident-log analytics against their reference SQL, on stored tables."""

import pytest
from pyspark.sql import functions as F

from fusewatch.operators.ordered import id_chunk
from fusewatch.operators.series import latest_metrics, running_metrics
from fusewatch.plans import dashboard as dash
from fusewatch.plans import dashboard_sql as ref
from fusewatch.sources import incident_log
from fusewatch.sources.tables import read_table
from tests.oracle import assert_matches, data_dir, duck

SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def ctx(request, spark):
    d = data_dir(request.param)
    log = read_table(spark, d, "incident_log")
    return d, log, dash.site_metrics(log, chunk_ids=37)


ROW_VIEWS = [
    (dash.score_series, ref.SCORE_SERIES_SQL, ["site_id", "position"]),
    (dash.score_zscore, ref.SCORE_ZSCORE_SQL, ["seq"]),
    (dash.risk_status, ref.RISK_STATUS_SQL, ["seq"]),
    (dash.score_forecast, ref.SCORE_FORECAST_SQL, ["seq"]),
    (dash.signal_var, ref.SIGNAL_VAR_SQL, ["seq"]),
    (dash.signal_jitter, ref.SIGNAL_JITTER_SQL, ["seq"]),
    (dash.running_view, ref.RUNNING_METRICS_SQL, ["seq"]),
    (dash.anomaly_incidents, ref.ANOMALY_INCIDENTS_SQL, ["seq"]),
    (dash.kpi_snapshot, ref.KPI_SNAPSHOT_SQL, ["site_id"]),
    (dash.dashboard_snapshot, ref.DASHBOARD_SNAPSHOT_SQL, ["site_id"]),
    (dash.critical_sites, ref.CRITICAL_SITES_SQL, ["site_id"]),
    (dash.derived_signals, ref.DERIVED_SIGNALS_SQL, ["site_id"]),
    (dash.signal_array, ref.SIGNAL_ARRAY_SQL, ["site_id", "position"]),
    (dash.signal_history, ref.SIGNAL_HISTORY_SQL, ["seq", "position"]),
]


@pytest.mark.parametrize("view,sql,key", ROW_VIEWS, ids=[v[0].__name__ for v in ROW_VIEWS])
def test_metric_views(ctx, view, sql, key):
    d, _, metrics = ctx
    assert_matches(view(metrics), duck(d, sql), key, rel=1e-7)


SNAPSHOTS = [v for v in ROW_VIEWS if v[0] in (
    dash.kpi_snapshot, dash.dashboard_snapshot, dash.critical_sites, dash.derived_signals, dash.signal_array)]


def test_snapshots_from_totals(ctx):
    d, log, _ = ctx
    latest = dash.site_latest(log)
    for view, sql, key in SNAPSHOTS:
        assert_matches(view(latest), duck(d, sql), key, rel=1e-7)
    assert_matches(dash.estate_kpi_snapshot(dash.estate_latest(log)), duck(d, ref.ESTATE_KPI_SNAPSHOT_SQL), ["seq"], rel=1e-7)
    assert_matches(dash.score_series(dash.site_positions(log, chunk_ids=37)), duck(d, ref.SCORE_SERIES_SQL), ["seq"])


def test_recent_metrics_need_no_counts(ctx):
    d, log, _ = ctx
    recent = dash.site_recent(log, chunk_ids=37)
    for view, sql, key in ROW_VIEWS:
        if view in (dash.risk_status, dash.score_forecast, dash.signal_var, dash.signal_jitter):
            assert_matches(view(recent), duck(d, sql), key, rel=1e-7)
    assert not {"entropy", "z", "peak"} & set(recent.columns)


def test_flat_history_has_no_deviation(spark):
    rows = spark.range(200_000).selectExpr("0 as k", "id as seq", "33.3D as fused_score")
    running = running_metrics(rows, ["k"], ["seq"], id_chunk(F.col("seq"), 30_000))
    assert running.where("z <> 0").count() == 0
    assert latest_metrics(rows, ["k"], ["seq"]).select("n", "z", "entropy").collect() == [(200_000, 0.0, 0.0)]


LOG_VIEWS = [
    (incident_log.incidents, ref.INCIDENT_LOG_SCAN_SQL, ["seq"]),
    (incident_log.rejects, ref.INCIDENT_LOG_REJECTS_SQL, ["seq"]),
    (dash.incident_count, ref.INCIDENT_COUNT_SQL, ["site_id"]),
    (dash.latest_incident, ref.LATEST_INCIDENT_SQL, ["site_id"]),
    (dash.score_distribution, ref.SCORE_DISTRIBUTION_SQL, ["site_id", "fused_score"]),
    (dash.score_entropy, ref.SCORE_ENTROPY_SQL, ["site_id"]),
    (dash.signal_peak, ref.SIGNAL_PEAK_SQL, ["site_id"]),
    (dash.signal_rms, ref.SIGNAL_RMS_SQL, ["site_id"]),
    (dash.signal_load, ref.SIGNAL_LOAD_SQL, ["site_id"]),
    (dash.incident_severity, ref.INCIDENT_SEVERITY_SQL, ["seq"]),
    (dash.audit_log, ref.AUDIT_LOG_SQL, ["site_id", "rank"]),
]


@pytest.mark.parametrize("view,sql,key", LOG_VIEWS, ids=[v[0].__name__ for v in LOG_VIEWS])
def test_log_views(ctx, view, sql, key):
    d, log, _ = ctx
    assert_matches(view(log), duck(d, sql), key, rel=1e-9)


def test_estate_kpi(ctx):
    d, log, _ = ctx
    assert_matches(dash.estate_kpi_snapshot(dash.estate_metrics(log, chunk_seconds=3600)),
                   duck(d, ref.ESTATE_KPI_SNAPSHOT_SQL), ["seq"], rel=1e-7)


def test_estate_signal_array(ctx):
    d, log, _ = ctx
    assert_matches(dash.estate_signal_array(dash.estate_metrics(log, chunk_seconds=7200)),
                   duck(d, ref.ESTATE_SIGNAL_ARRAY_SQL), ["position"], rel=1e-7)
