"""Threat scoring and incidents against their reference SQL, on stored tables."""

import pytest

from fusewatch.operators import ordered
from fusewatch.plans import incidents as inc
from fusewatch.plans import incidents_sql as ref
from fusewatch.sources.tables import read_table
from tests.oracle import assert_matches, data_dir, duck

SCALES = ["sf0.001", "odd"]


def _inputs(spark, d):
    return read_table(spark, d, "threat_messages"), read_table(spark, d, "camera_readings")


@pytest.mark.parametrize("scale", SCALES)
def test_threat_decode(spark, scale):
    d = data_dir(scale)
    raw, _ = _inputs(spark, d)
    n = assert_matches(inc.threat_decode(raw), duck(d, ref.THREAT_DECODE_SQL), ["partition", "offset"])
    assert n > 0


@pytest.mark.parametrize("scale", SCALES)
def test_threat_rejects(spark, scale):
    d = data_dir(scale)
    raw, _ = _inputs(spark, d)
    assert_matches(inc.threat_rejects(raw), duck(d, ref.THREAT_REJECTS_SQL), ["partition", "offset"])


@pytest.mark.parametrize("scale", SCALES)
def test_url_risk(spark, scale):
    d = data_dir(scale)
    raw, _ = _inputs(spark, d)
    assert_matches(inc.url_risk_events(raw), duck(d, ref.URL_RISK_SQL), ["partition", "offset"])


@pytest.mark.parametrize("scale", SCALES)
def test_physical_asof_join(spark, scale):
    d = data_dir(scale)
    raw, rd = _inputs(spark, d)
    assert_matches(inc.physical_asof_join(raw, rd), duck(d, ref.PHYSICAL_ASOF_JOIN_SQL),
                   ["partition", "offset"])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("chunk_seconds", [600, 3600 * 24 * 365])
def test_fused_events(spark, scale, chunk_seconds):
    d = data_dir(scale)
    raw, rd = _inputs(spark, d)
    assert_matches(inc.fused_events(raw, rd, chunk_seconds=chunk_seconds),
                   duck(d, ref.FUSED_EVENTS_SQL), ["partition", "offset"])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("chunk_seconds", [300, 3600])
def test_incident_flagship(spark, scale, chunk_seconds):
    d = data_dir(scale)
    raw, rd = _inputs(spark, d)
    n = assert_matches(inc.incidents(raw, rd, chunk_seconds=chunk_seconds),
                       duck(d, ref.INCIDENT_FLAGSHIP_SQL), ["partition", "offset"])
    assert n > 100


@pytest.mark.parametrize("scale", SCALES)
def test_global_incidents(spark, scale):
    d = data_dir(scale)
    raw, rd = _inputs(spark, d)
    assert_matches(inc.global_incidents(raw, rd, chunk_seconds=120),
                   duck(d, ref.GLOBAL_INCIDENTS_SQL), ["partition", "offset"])


@pytest.mark.parametrize("scale", SCALES)
def test_current_physical_risk(spark, scale):
    d = data_dir(scale)
    _, rd = _inputs(spark, d)
    assert_matches(inc.current_physical_risk(rd), duck(d, ref.CURRENT_PHYSICAL_RISK_SQL), ["site_id"])


@pytest.mark.parametrize("scale", SCALES)
def test_alert_prompts(spark, scale):
    d = data_dir(scale)
    raw, rd = _inputs(spark, d)
    assert_matches(inc.prompts(inc.incidents(raw, rd)), duck(d, ref.ALERT_PROMPTS_SQL),
                   ["partition", "offset"])


@pytest.mark.parametrize("scale", SCALES)
def test_derived_chunks_split_dense_sites(spark, scale):
    d = data_dir(scale)
    raw, rd = _inputs(spark, d)
    cuts = inc.site_chunks(inc.decoded_once(raw), rd, target_rows=3)
    assert cuts.where("size(_cuts) > 5").count() > 1
    assert_matches(inc.incidents(raw, rd, chunk_seconds=cuts), duck(d, ref.INCIDENT_FLAGSHIP_SQL),
                   ["partition", "offset"])
    wide = inc.derive_chunk_seconds(raw, rd, target_rows=50)
    assert_matches(inc.global_incidents(raw, rd, chunk_seconds=wide), duck(d, ref.GLOBAL_INCIDENTS_SQL),
                   ["partition", "offset"])


@pytest.mark.parametrize("scale", SCALES)
def test_site_risk_timeline(spark, scale):
    d = data_dir(scale)
    raw, rd = _inputs(spark, d)
    assert_matches(inc.site_risk_timeline(inc.fused_events(raw, rd)), duck(d, ref.SITE_RISK_TIMELINE_SQL),
                   ["site_id", "bucket_start"])


@pytest.mark.parametrize("scale", SCALES)
def test_camera_health(spark, scale):
    d = data_dir(scale)
    _, rd = _inputs(spark, d)
    assert_matches(inc.camera_health(rd), duck(d, ref.CAMERA_HEALTH_SQL), ["site_id", "camera"])


@pytest.mark.parametrize("scale", SCALES)
def test_reject_summary(spark, scale):
    d = data_dir(scale)
    raw, _ = _inputs(spark, d)
    assert_matches(inc.reject_summary(raw), duck(d, ref.REJECT_SUMMARY_SQL), ["site_id", "day", "reason"])


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("chunk_seconds", [600, None])
def test_late_reading_corrections(spark, scale, chunk_seconds):
    d = data_dir(scale)
    raw, rd = _inputs(spark, d)
    n = assert_matches(inc.late_reading_corrections(raw, rd, chunk_seconds),
                       duck(d, ref.LATE_READING_CORRECTIONS_SQL), ["partition", "offset"])
    assert n > 0


def test_messages_are_decoded_once_and_urls_stay_out_of_the_scan(spark, monkeypatch):
    d = data_dir("sf0.001")
    decoded, scanned = [], []
    decode, cut = inc.decode_records, ordered.cut_lineage
    monkeypatch.setattr(inc, "decode_records", lambda raw: decoded.append(1) or decode(raw))
    monkeypatch.setattr(ordered, "cut_lineage", lambda df: scanned.append(df.schema.simpleString()) or cut(df))
    incidents, rejects = inc.incidents_and_rejects(*_inputs(spark, d))
    assert incidents.count() > 0 and rejects.count() > 0
    assert len(decoded) == 1 and scanned and not any("indicator" in s for s in scanned)
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (incidents, rejects)]
    assert not any("parse_json" in p or "from_json" in p for p in plans)


def test_bursts_are_split_and_quiet_keys_stay_whole(spark):
    burst = "timestamp_micros(1000000000000000 + id % 900 * 10 + if(id < 900, 0, 86400000000 * (id - 900)))"
    rows = spark.range(1000).selectExpr("1 AS site_id", f"{burst} AS ts").unionAll(
        spark.range(40).selectExpr("2 AS site_id", "timestamp_seconds(id * 1000000) AS ts"))
    cuts = ordered.balanced_cuts(rows, ["site_id"], "ts", target_rows=100)
    sizes = ordered.with_chunks(rows, ["site_id"], "ts", cuts).groupBy("site_id", ordered.CHUNK).count().collect()
    assert [r["count"] for r in sizes if r.site_id == 2] == [40]
    busy = [r["count"] for r in sizes if r.site_id == 1]
    assert len(busy) == 10 and max(busy) <= 110
