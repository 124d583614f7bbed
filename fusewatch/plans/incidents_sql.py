"""Reference SQL (DuckDB) for the threat-scoring queries, used as test oracles.

Each constant is a standalone query over views named after the tables
(``threat_messages``, ``camera_readings``).  It states the same rules as the
Spark plans with a different formulation: JSON types are checked field by
field, and the camera reading is found with an ``ASOF LEFT JOIN``.
"""

# Distinct topic records decoded into typed payload fields.
DECODED_RECORDS = """
rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM threat_messages ORDER BY topic, "partition", "offset"
), txt AS (
  SELECT topic, "partition", "offset", "timestamp" AS ts, TRY(decode(value)) AS s,
    TRY_CAST(TRY(decode("key")) AS BIGINT) AS key_site FROM rec
), valid AS (
  SELECT *, CASE WHEN json_valid(s) THEN CAST(s AS JSON) END AS js FROM txt
), obj AS (
  SELECT * REPLACE (CASE WHEN json_type(js) = 'OBJECT' THEN js END AS js),
    COALESCE(json_type(js) = 'OBJECT', false) AS is_obj FROM valid
), dec AS (
  SELECT "partition", "offset", ts, s AS raw_value, is_obj, key_site,
    CASE WHEN is_obj AND json_type(js, '$.timestamp') = 'VARCHAR'
         THEN json_extract_string(js, '$.timestamp') END AS "timestamp",
    CASE WHEN is_obj AND json_type(js, '$.indicator') = 'VARCHAR'
         THEN json_extract_string(js, '$.indicator') END AS indicator,
    CASE WHEN is_obj AND json_type(js, '$.type') = 'VARCHAR'
         THEN json_extract_string(js, '$.type') END AS "type",
    CASE WHEN is_obj AND json_type(js, '$.confidence') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(js, '$.confidence') AS DOUBLE) END AS confidence,
    CASE WHEN is_obj AND json_type(js, '$.site_id') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(js, '$.site_id') AS BIGINT) END AS site_id
  FROM obj
)"""

VALID_EVENTS = DECODED_RECORDS + """,
ev AS (
  SELECT * FROM dec
  WHERE site_id IS NOT NULL AND confidence IS NOT NULL AND NOT isnan(confidence)
)"""

URL_SCORE_EXPR = """CAST(LEAST(confidence * 50.0::DOUBLE + CASE
      WHEN "type" = 'malware_delivery' THEN 40.0::DOUBLE
      WHEN "type" = 'phishing' THEN 20.0::DOUBLE ELSE 0.0::DOUBLE END, 100.0::DOUBLE) AS FLOAT)"""

# One reading per (site, ts): the greatest reading_id among usable readings.
LATEST_READINGS = """
rd AS (
  SELECT DISTINCT ON (site_id, ts) site_id, ts, reading_id, camera_id, person_count
  FROM camera_readings WHERE person_count IS NOT NULL
  ORDER BY site_id, ts, reading_id DESC
)"""

THREAT_DECODE_SQL = "WITH " + DECODED_RECORDS + """
SELECT "partition", "offset", ts, "timestamp", indicator, "type", confidence, site_id FROM dec
"""

THREAT_REJECTS_SQL = "WITH " + DECODED_RECORDS + """
SELECT "partition", "offset", ts, raw_value,
  CASE WHEN NOT is_obj THEN 'unparsable' WHEN site_id IS NULL THEN 'no_site'
       ELSE 'no_confidence' END AS reason
FROM dec
WHERE NOT is_obj OR site_id IS NULL OR confidence IS NULL OR isnan(confidence)
"""

URL_RISK_SQL = "WITH " + VALID_EVENTS + """
SELECT "partition", "offset", site_id, "type", confidence, """ + URL_SCORE_EXPR + """ AS url_score
FROM ev
"""

ASOF_EVENTS = VALID_EVENTS + "," + LATEST_READINGS + """,
j AS (
  SELECT ev.*, rd.reading_id, rd.ts AS reading_ts, rd.camera_id, rd.person_count
  FROM ev ASOF LEFT JOIN rd ON ev.site_id = rd.site_id AND ev.ts >= rd.ts
)"""

PHYSICAL_ASOF_JOIN_SQL = "WITH " + ASOF_EVENTS + """
SELECT "partition", "offset", site_id, ts, reading_id, reading_ts, camera_id, person_count FROM j
"""

SCORED = """,
f0 AS (
  SELECT *, """ + URL_SCORE_EXPR + """ AS url_score,
    CAST(LEAST(COALESCE(person_count, 0) * 20.0::DOUBLE, 100.0::DOUBLE) AS FLOAT) AS physical_score
  FROM j
), fused AS (
  SELECT *, CAST(url_score AS DOUBLE) * 0.6::DOUBLE + CAST(physical_score AS DOUBLE) * 0.4::DOUBLE
    AS fused_raw
  FROM f0
)"""

FUSED = ASOF_EVENTS + SCORED

# An event's reading is the latest of those taken and received by the time of the event.
LIVE_FUSED = VALID_EVENTS + """,
known AS (
  SELECT ev."partition", ev."offset", arg_max(r.person_count, (r.ts, r.reading_id)) AS person_count
  FROM ev LEFT JOIN camera_readings r ON r.site_id = ev.site_id AND r.ts <= ev.ts AND r.received_at <= ev.ts
    AND r.person_count IS NOT NULL
  GROUP BY ev."partition", ev."offset"
), j AS (SELECT ev.*, known.person_count FROM ev JOIN known USING ("partition", "offset"))""" + SCORED

FUSION_STREAM_SQL = "WITH " + LIVE_FUSED + """
SELECT site_id, "partition", "offset", ts, indicator, "type", confidence, url_score,
  physical_score, fused_raw FROM fused
"""

FUSED_EVENTS_SQL = "WITH " + FUSED + """
SELECT site_id, "partition", "offset", ts, indicator, "type", confidence, url_score,
  physical_score, fused_raw FROM fused
"""

INCIDENT_ROWS = """
SELECT site_id, "partition", "offset", ts, indicator, fused_raw,
  CAST(printf('%.2f', fused_raw) AS DOUBLE) + 0.0 AS fused_score,
  CASE WHEN fused_raw > 70 THEN 'EMERGENCY-LOCKDOWN' WHEN fused_raw > 40 THEN 'ISOLATE-NETWORK'
       ELSE 'ALERT-ADMIN' END AS rl_action,
  strftime(ts, '%a %b ') || lpad(CAST(day(ts) AS VARCHAR), 2, ' ') || strftime(ts, ' %H:%M:%S %Y')
    AS "timestamp",
  ['Network-Gateway', 'CCTV-Main'] AS assets
FROM gated WHERE prev IS NULL OR fused_raw <> prev
"""

INCIDENT_FLAGSHIP_SQL = "WITH " + FUSED + """,
gated AS (
  SELECT *, lag(fused_raw) OVER (PARTITION BY site_id ORDER BY ts, "offset") AS prev FROM fused
)""" + INCIDENT_ROWS

GLOBAL_INCIDENTS_SQL = "WITH " + DECODED_RECORDS + """,
ev AS (SELECT * FROM dec WHERE confidence IS NOT NULL AND NOT isnan(confidence)),
rd AS (
  SELECT DISTINCT ON (ts) ts, reading_id, person_count FROM camera_readings
  WHERE person_count IS NOT NULL ORDER BY ts, reading_id DESC
), j AS (SELECT ev.*, rd.person_count FROM ev ASOF LEFT JOIN rd ON ev.ts >= rd.ts),
fused AS (
  SELECT *, CAST(""" + URL_SCORE_EXPR + """ AS DOUBLE) * 0.6::DOUBLE
    + CAST(CAST(LEAST(COALESCE(person_count, 0) * 20.0::DOUBLE, 100.0::DOUBLE) AS FLOAT) AS DOUBLE)
      * 0.4::DOUBLE AS fused_raw
  FROM j
), gated AS (
  SELECT *, lag(fused_raw) OVER (ORDER BY ts, "partition", "offset") AS prev FROM fused
)""" + INCIDENT_ROWS

CURRENT_PHYSICAL_RISK_SQL = """
SELECT site_id, arg_max(reading_id, (ts, reading_id)) AS reading_id, max(ts) AS ts,
  arg_max(camera_id, (ts, reading_id)) AS camera_id,
  arg_max(person_count, (ts, reading_id)) AS person_count,
  CAST(LEAST(arg_max(person_count, (ts, reading_id)) * 20.0::DOUBLE, 100.0::DOUBLE) AS FLOAT)
    AS physical_score
FROM camera_readings WHERE person_count IS NOT NULL GROUP BY site_id
"""

ALERT_PROMPTS_SQL = "WITH " + FUSED + """,
gated AS (
  SELECT *, lag(fused_raw) OVER (PARTITION BY site_id ORDER BY ts, "offset") AS prev FROM fused
)
SELECT "partition", "offset",
  'Security Alert: Fused Threat Score is ' || CAST(fused_raw AS VARCHAR) || '. Action: ' ||
  CASE WHEN fused_raw > 70 THEN 'EMERGENCY-LOCKDOWN' WHEN fused_raw > 40 THEN 'ISOLATE-NETWORK'
       ELSE 'ALERT-ADMIN' END || '. Analysis:' AS prompt
FROM gated WHERE prev IS NULL OR fused_raw <> prev
"""

THREAT_INGEST_SQL = "WITH " + DECODED_RECORDS + """
SELECT "partition", "offset", "timestamp", indicator, "type", confidence, site_id,
  confidence * 100.0::DOUBLE AS risk_level FROM dec
"""

FUSED_JSON_ROUNDTRIP_SQL = "WITH " + FUSED + """
SELECT "partition", "offset", site_id, ts, indicator, "type", confidence, url_score AS URL_SCORE,
  physical_score AS VIDEO_SCORE, fused_raw AS FUSED_SCORE FROM fused
"""

DECISION_STREAM_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS llm_summary FROM (WITH " + LIVE_FUSED + """,
gated AS (
  SELECT *, lag(fused_raw) OVER (PARTITION BY site_id ORDER BY ts, "offset") AS prev FROM fused
)""" + INCIDENT_ROWS + ")"

INCIDENT_LOG_APPEND_SQL = """SELECT site_id, "partition", "offset", "timestamp", fused_score, rl_action,
  CAST(NULL AS VARCHAR) AS llm_summary, assets FROM (""" + INCIDENT_FLAGSHIP_SQL + ")"

SITE_RISK_TIMELINE_SQL = "WITH " + FUSED + """
SELECT site_id, time_bucket(INTERVAL 1 HOUR, ts) AS bucket_start, count(*) AS events,
  avg(fused_raw) AS mean_score, max(fused_raw) AS peak_score,
  CAST(sum(CASE WHEN fused_raw > 70 THEN 1 ELSE 0 END) AS BIGINT) AS lockdowns
FROM fused GROUP BY site_id, time_bucket(INTERVAL 1 HOUR, ts)
"""

CAMERA_HEALTH_SQL = """
WITH r AS (
  SELECT DISTINCT ON (reading_id) * FROM camera_readings ORDER BY reading_id
), l AS (
  SELECT *, lower(trim(camera_id)) AS camera,
    (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lag FROM r
)
SELECT site_id, camera, count(*) AS readings,
  CAST(sum(CASE WHEN person_count IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS failed,
  CAST(sum(CASE WHEN lag > 3600 THEN 1 ELSE 0 END) AS BIGINT) AS late,
  sum(CASE WHEN person_count IS NULL THEN 1 ELSE 0 END) / count(*) AS failed_share,
  sum(CASE WHEN lag > 3600 THEN 1 ELSE 0 END) / count(*) AS late_share,
  avg(lag) AS mean_lag_seconds, max(lag) AS max_lag_seconds
FROM l GROUP BY site_id, camera
"""

REJECT_SUMMARY_SQL = "WITH " + DECODED_RECORDS + """,
rej AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'unparsable' WHEN site_id IS NULL THEN 'no_site'
                 ELSE 'no_confidence' END AS reason
  FROM dec WHERE NOT is_obj OR site_id IS NULL OR confidence IS NULL OR isnan(confidence)
)
SELECT COALESCE(site_id, key_site) AS site_id, CAST(ts AS DATE) AS day, reason, count(*) AS records
FROM rej GROUP BY ALL
"""

LATE_READING_CORRECTIONS_SQL = "WITH " + FUSED + """,
live AS (
  SELECT f."partition", f."offset", f.ts,
    CAST(f.url_score AS DOUBLE) * 0.6::DOUBLE + CAST(CAST(LEAST(COALESCE(
      arg_max(r.person_count, (r.ts, r.reading_id)), 0) * 20.0::DOUBLE, 100.0::DOUBLE) AS FLOAT) AS DOUBLE)
      * 0.4::DOUBLE AS live_score
  FROM fused f LEFT JOIN camera_readings r
    ON r.site_id = f.site_id AND r.ts <= f.ts AND r.received_at <= f.ts AND r.person_count IS NOT NULL
  GROUP BY f."partition", f."offset", f.ts, f.url_score
), both_scores AS (
  SELECT f.*, l.live_score, r.received_at FROM fused f JOIN live l USING ("partition", "offset")
  LEFT JOIN (SELECT DISTINCT reading_id, received_at FROM camera_readings) r USING (reading_id)
)
SELECT site_id, "partition", "offset", ts, live_score, fused_raw AS final_score,
  CASE WHEN live_score > 70 THEN 'EMERGENCY-LOCKDOWN' WHEN live_score > 40 THEN 'ISOLATE-NETWORK'
       ELSE 'ALERT-ADMIN' END AS live_action,
  CASE WHEN fused_raw > 70 THEN 'EMERGENCY-LOCKDOWN' WHEN fused_raw > 40 THEN 'ISOLATE-NETWORK'
       ELSE 'ALERT-ADMIN' END AS final_action,
  reading_id, received_at
FROM both_scores WHERE live_score <> fused_raw
"""
