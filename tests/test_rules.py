"""Scoring, rounding and series rules on small rows built here, odd ones included."""

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fusewatch.functions import (
    audit_severity, fuse, physical_risk, response_action, round_exact, round_scaled, url_risk)
from fusewatch.operators.ordered import change_gate, id_chunk
from fusewatch.plans import dashboard as dash

SCORING = [
    (0.85, "phishing", 0, 62.5, 0, 37.5, "ALERT-ADMIN"),
    (0.85, "phishing", 1, 62.5, 20, 45.5, "ISOLATE-NETWORK"),
    (0.85, "phishing", 4, 62.5, 80, 69.5, "ISOLATE-NETWORK"),
    (0.85, "phishing", 7, 62.5, 100, 77.5, "EMERGENCY-LOCKDOWN"),
    (1.0, "malware_delivery", 5, 90, 100, 94, "EMERGENCY-LOCKDOWN"),
    (1.0, "other", 5, 50, 100, 70, "ISOLATE-NETWORK"),
    (0.0, "other", 5, 0, 100, 40, "ALERT-ADMIN"),
    (0.5, "Phishing", 0, 25, 0, 15, "ALERT-ADMIN"),
    (0.5, None, 0, 25, 0, 15, "ALERT-ADMIN"),
    (2.0, "malware_delivery", 0, 100, 0, 60, "ISOLATE-NETWORK"),
    (-1.0, "other", 0, -50, 0, -30, "ALERT-ADMIN"),
]


def test_scoring_cases(spark):
    df = spark.createDataFrame([r[:3] for r in SCORING], "c double, t string, p int")
    out = df.select(url_risk(F.col("c"), F.col("t")).alias("u"),
                    physical_risk(F.col("p")).alias("v")).select(
        "u", "v", fuse(F.col("u"), F.col("v")).alias("f")).select(
        "u", "v", "f", response_action(F.col("f")).alias("a")).collect()
    for row, case in zip(out, SCORING):
        assert row.u == pytest.approx(case[3]) and row.v == pytest.approx(case[4])
        assert row.f == pytest.approx(case[5], abs=1e-9) and row.a == case[6]


def test_url_risk_rejects_null_and_nan(spark):
    df = spark.createDataFrame([(None, "phishing"), (float("nan"), "phishing")], "c double, t string")
    assert [r.u for r in df.select(url_risk(F.col("c"), F.col("t")).alias("u")).collect()] == [None, None]


def test_float_narrowing(spark):
    row = spark.createDataFrame([(0.851, "phishing", 0)], "c double, t string, p int").select(
        fuse(url_risk(F.col("c"), F.col("t")), physical_risk(F.col("p"))).alias("f")).first()
    assert row.f == 37.529999542236325


def test_two_rounding_modes(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (0.125,), (-0.001,)], "x double")
    rows = df.select(round_exact(F.col("x")).alias("e"), round_scaled(F.col("x"), 2).alias("s")).collect()
    assert [r.e for r in rows] == [2.67, 2.67, 0.12, 0.0]
    assert [r.s for r in rows] == [2.68, 2.66, 0.12, 0.0]
    assert all(math.copysign(1, r.e) == 1 for r in rows)


def test_severity(spark):
    df = spark.createDataFrame([(75.0, "EMERGENCY-LOCKDOWN"), (81.0, "x"), (80.0, "x"), (60.0, "x"),
                                (None, None), (None, " emergency-lockdown")], "s double, a string")
    got = [r.v for r in df.select(audit_severity(F.col("s"), F.col("a")).alias("v")).collect()]
    assert got == ["HIGH", "HIGH", "ELEVATED", "NORMAL", "NORMAL", "HIGH"]


def test_change_gate_drops_only_repeats(spark):
    # Scores 37.5, 37.5, NULL, 37.5, 45.5, 37.5 in one site; NULLs are not events.
    scores = [37.5, 37.5, None, 37.5, 45.5, 37.5, 70.001, 70.004]
    df = spark.createDataFrame([(1, i, s) for i, s in enumerate(scores)], "k long, o long, v double")
    for width in (1, 2, 100):
        kept = change_gate(df.where(F.col("v").isNotNull()), ["k"], ["o"], "v",
                           chunk=id_chunk(F.col("o"), width)).orderBy("o").collect()
        assert [r.v for r in kept] == [37.5, 45.5, 37.5, 70.001, 70.004]
        actions = spark.createDataFrame([(r.v,) for r in kept], "v double").select(
            round_exact(F.col("v")).alias("s"), response_action(F.col("v")).alias("a")).collect()
        assert [(a.s, a.a) for a in actions][-2:] == [(70.0, "EMERGENCY-LOCKDOWN")] * 2


def _log_rows(scores, site=7, start=100):
    """Incident-log lines made up for the test, one per score (None gives a NULL score)."""
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i, s in enumerate(scores):
        line = ('{"timestamp": "x", "fused_score": %s, "rl_action": "ALERT-ADMIN", '
                '"llm_summary": "s", "assets": []}' % ("null" if s is None else repr(s)))
        rows.append(Row(seq=start + i, site_id=site, written_at=base + dt.timedelta(minutes=i), line=line))
    return rows


SERIES = [
    ([60, 50, 40], 0, 0, 0, "STABLE", 66.666667, 5.066228, 0),
    ([82, 90, 85, 94], 0, 0, 0, "STABLE", 21.1875, 8.787064, 2),
    ([82, 90, 85, 94, 88], 1.609, 0.05, 91, "CRITICAL", 16.96, 8.789653, 1.5),
    ([70, 90, 80, 75, 85], 1.609, 0.85, 92.5, "ELEVATED", 50, 8.031189, 2.5),
    ([50, 50, 50, 50, 50], 0, 0, 50, "STABLE", 0, 5, 0),
    ([50, 50, 50, 50, 50, 60], 0.451, 1e10, 65, "ELEVATED", 16, 5.18009, 5),
    ([60, 50, 40, 30, 20], 1.609, -2.24, 0, "STABLE", 200, 4.242641, -10),
    ([37.5, 45.5, 53.5, 45.5, 77.5], 1.332, 5.66, 97.5, "ELEVATED", 189.44, 5.369404, 12),
    ([37.5, 45.5, 53.5, 45.5, 77.5, 61.5], 1.561, 0.7, 69.5, "ELEVATED", 143.36, 5.507192, 8),
]


@pytest.mark.parametrize("case", SERIES, ids=[str(c[0]) for c in SERIES])
@pytest.mark.parametrize("width", [1, 3, 1000])
def test_series_cases(spark, case, width):
    scores, entropy, z, forecast, status, var, rms, jit = case
    log = spark.createDataFrame(_log_rows([float(s) for s in scores]))
    last = dash.dashboard_snapshot(dash.site_metrics(log, chunk_ids=width)).first()
    assert last.entropy == pytest.approx(entropy) and last.z == pytest.approx(z)
    assert last.forecast == pytest.approx(forecast) and last.status == status
    assert round(last.var, 6) == pytest.approx(var) and round(last.rms, 6) == pytest.approx(rms)
    assert last.jit == pytest.approx(jit)


def test_signal_bands_of_last_series(spark):
    log = spark.createDataFrame(_log_rows([37.5, 45.5, 53.5, 45.5, 77.5, 61.5]))
    rows = dash.signal_array(dash.site_metrics(log, chunk_ids=2)).orderBy("position").collect()
    got = {r.label: (r.value, r.band) for r in rows}
    assert [r.label for r in rows] == ["VAR", "DRIFT", "PEAK", "DECAY", "BIAS", "FREQ", "RMS", "JIT",
                                       "GAIN", "LOAD", "SN-R", "VECT"]
    assert got["VAR"] == (143.36, "HIGH") and got["PEAK"] == (77.5, "HIGH")
    assert got["DECAY"] == (0.78, "MEDIUM") and got["GAIN"] == (0.88, "MEDIUM")
    assert got["DRIFT"] == (0.35, "LOW") and got["VECT"] == (0.43, "LOW")
    assert got["LOAD"] == (6.0, "HIGH") and got["SN-R"] == (44.2, "HIGH")


def test_load_wraps_and_nulls_are_skipped(spark):
    for n, load in [(99, 99), (100, 0), (101, 1)]:
        log = spark.createDataFrame(_log_rows([float(i % 7) for i in range(n)] + [None]))
        assert dash.signal_load(log).first().load == load
        assert dash.dashboard_snapshot(dash.site_metrics(log, chunk_ids=16)).first().load == load


def test_audit_log_takes_ten_newest(spark):
    log = spark.createDataFrame(_log_rows([float(i) for i in range(12)]))
    rows = dash.audit_log(log).orderBy("rank").collect()
    assert [r.seq for r in rows] == list(range(111, 101, -1)) and rows[0].rank == 1


def test_missing_log_is_empty(spark, scratch):
    from fusewatch.sources.incident_log import read_incidents
    empty = read_incidents(spark, scratch + "/no-such-log")
    assert empty.count() == 0 and "fused_score" in empty.columns
    assert dash.kpi_snapshot(dash.site_metrics(empty.select("seq", "site_id", "written_at", F.lit("").alias("line")))).count() == 0


def test_partitioning_does_not_change_metrics(spark):
    rows = []
    for site in range(5):
        rows += _log_rows([float((i * 37 + site) % 11) * 9.5 for i in range(40)], site=site, start=site * 1000)
    log = spark.createDataFrame(rows)
    a = {(r.seq): r for r in dash.running_view(dash.site_metrics(log, chunk_ids=3)).collect()}
    b = {(r.seq): r for r in dash.running_view(dash.site_metrics(log.repartition(7), chunk_ids=1 << 20)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in ("n", "entropy", "z", "stat_state", "status", "forecast"):
            assert a[k][c] == pytest.approx(b[k][c]), (k, c)
