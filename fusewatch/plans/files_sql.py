"""Reference SQL (DuckDB) for the result-file and feed queries, used as test oracles."""

FILE_LINES = """
f AS (
  SELECT path, CAST(regexp_extract(path, 'site=([0-9]+)', 1) AS BIGINT) AS site_id,
    modificationTime, TRY(decode(content)) AS txt FROM fusion_files
), l AS (
  SELECT path, site_id, modificationTime,
    CASE WHEN txt = '' THEN [] ELSE string_split(regexp_replace(txt, '\\n$', ''), chr(10)) END AS ls
  FROM f
), u AS (
  SELECT path, site_id, modificationTime, unnest(ls) AS line,
    unnest(generate_series(0, len(ls) - 1)) AS line_no
  FROM l
), v AS (
  SELECT *, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS js0 FROM u
), o AS (
  SELECT *, CASE WHEN json_type(js0) = 'OBJECT' THEN js0 END AS js FROM v
), lines AS (
  SELECT path, site_id, modificationTime, CAST(line_no AS INTEGER) AS line_no,
    CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' THEN json_extract_string(js, '$.timestamp') END AS "timestamp",
    CASE WHEN json_type(js, '$.indicator') = 'VARCHAR' THEN json_extract_string(js, '$.indicator') END AS indicator,
    CASE WHEN json_type(js, '$.type') = 'VARCHAR' THEN json_extract_string(js, '$.type') END AS "type",
    CASE WHEN json_type(js, '$.confidence') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(js, '$.confidence') AS DOUBLE) END AS confidence,
    CASE WHEN json_type(js, '$.URL_SCORE') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(js, '$.URL_SCORE') AS DOUBLE) END AS URL_SCORE,
    CASE WHEN json_type(js, '$.VIDEO_SCORE') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(js, '$.VIDEO_SCORE') AS DOUBLE) END AS VIDEO_SCORE,
    CASE WHEN json_type(js, '$.FUSED_SCORE') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(json_extract(js, '$.FUSED_SCORE') AS DOUBLE) END AS FUSED_SCORE,
    CASE WHEN js IS NULL THEN NULL WHEN NOT json_exists(js, '$.FUSED_SCORE') THEN 0.0::DOUBLE
         WHEN json_type(js, '$.FUSED_SCORE') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(js, '$.FUSED_SCORE') AS DOUBLE) END AS score
  FROM o
)"""

FUSED_FILE_SCAN_SQL = "WITH " + FILE_LINES + "\nSELECT * FROM lines"

LATEST_SCORE_POLL_SQL = "WITH " + FILE_LINES + """,
newest AS (
  SELECT site_id, arg_max(path, (modificationTime, path)) AS path, max(modificationTime) AS modificationTime
  FROM fusion_files f2
  JOIN (SELECT path AS p2, CAST(regexp_extract(path, 'site=([0-9]+)', 1) AS BIGINT) AS site_id FROM fusion_files) s
    ON s.p2 = f2.path
  WHERE length > 0 GROUP BY site_id
)
SELECT n.site_id, n.path, n.modificationTime, l.score
FROM newest n JOIN lines l ON l.path = n.path AND l.line_no = 0
WHERE l.score IS NOT NULL"""

FUSED_FOLDER_DECISIONS_SQL = "WITH " + FILE_LINES + """,
g AS (
  SELECT *, lag(score) OVER (PARTITION BY site_id ORDER BY modificationTime, path, line_no) AS prev
  FROM lines WHERE score IS NOT NULL
)
SELECT site_id, path, line_no, score, CAST(printf('%.2f', score) AS DOUBLE) + 0.0 AS fused_score,
  CASE WHEN score > 70 THEN 'EMERGENCY-LOCKDOWN' WHEN score > 40 THEN 'ISOLATE-NETWORK'
       ELSE 'ALERT-ADMIN' END AS rl_action,
  try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') AS event_time
FROM g WHERE prev IS NULL OR score <> prev"""

FEED_LINES_SQL = """
WITH ok AS (
  SELECT snapshot_id, feed_name, fetched_at, body FROM feed_downloads
  WHERE status = 200 AND body IS NOT NULL
), t AS (
  SELECT *, CASE WHEN body = '' THEN []
    ELSE regexp_split_to_array(
      regexp_replace(body, '(\\r\\n|[\\n\\x0B\\x0C\\r\\x1C-\\x1E\\x{85}\\x{2028}\\x{2029}])$', ''),
      '\\r\\n|[\\n\\x0B\\x0C\\r\\x1C-\\x1E\\x{85}\\x{2028}\\x{2029}]') END AS ls
  FROM ok
)
SELECT snapshot_id, feed_name, fetched_at, CAST(unnest(generate_series(0, len(ls) - 1)) AS INTEGER) AS line_pos,
  unnest(ls) AS line
FROM t"""

FEED_TO_TOPIC_SQL = """
WITH lines AS (""" + FEED_LINES_SQL.replace("WITH ok", "WITH ok", 1) + """)
SELECT snapshot_id, line_pos,
  json_object('timestamp', strftime(fetched_at, '%Y-%m-%d %H:%M:%S'), 'indicator', line,
              'type', 'phishing', 'confidence', 0.85::DOUBLE)::VARCHAR AS value
FROM lines WHERE line_pos < 3"""

FRAME_SCAN_SQL = """
SELECT path, CAST(regexp_extract(path, 'site=([0-9]+)', 1) AS BIGINT) AS site_id,
  CAST(regexp_extract(path, 'cam=([0-9]{2})', 1) AS INTEGER) AS camera,
  strptime(regexp_extract(path, '/([0-9]{8}T[0-9]{6})([0-9]{6})Z_', 1) || '.' ||
           regexp_extract(path, '/([0-9]{8}T[0-9]{6})([0-9]{6})Z_', 2), '%Y%m%dT%H%M%S.%f') AS captured_at,
  CAST(regexp_extract(path, '_([0-9]+)\\.pgm$', 1) AS BIGINT) AS frame_id, length, content
FROM camera_frames WHERE length > 0"""

FEED_INCIDENT_RUN_SQL = """
WITH lines AS (""" + FEED_LINES_SQL + """),
ev AS (
  SELECT date_trunc('second', fetched_at) AS event_time, line AS indicator,
    row_number() OVER (ORDER BY fetched_at, snapshot_id, line_pos) AS place
  FROM lines WHERE line_pos < 3
), rd AS (
  SELECT ts, arg_max(person_count, reading_id) AS person_count
  FROM camera_readings WHERE person_count IS NOT NULL GROUP BY ts
), fused AS (
  SELECT ev.*, 62.5::DOUBLE * 0.6::DOUBLE
    + LEAST(COALESCE(rd.person_count, 0) * 20.0::DOUBLE, 100.0::DOUBLE) * 0.4::DOUBLE AS fused_raw
  FROM ev ASOF LEFT JOIN rd ON ev.event_time >= rd.ts
), gated AS (SELECT *, lag(fused_raw) OVER (ORDER BY place) AS prev FROM fused)
SELECT event_time, indicator, fused_raw, round(fused_raw, 2) AS fused_score,
  CASE WHEN fused_raw > 70 THEN 'EMERGENCY-LOCKDOWN' WHEN fused_raw > 40 THEN 'ISOLATE-NETWORK'
       ELSE 'ALERT-ADMIN' END AS rl_action
FROM gated WHERE prev IS NULL OR fused_raw <> prev
"""
