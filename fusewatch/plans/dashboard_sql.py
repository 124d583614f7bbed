"""Reference SQL (DuckDB) for the incident-log analytics, used as test oracles.

Plain unchunked windows over each site's series; the running entropy is
recomputed from scratch for every row by a self-join on the series prefix.
"""

# Parsed incidents: JSON objects only, fields of the wrong JSON type NULL.
PARSED = """
lines AS (
  SELECT seq, site_id, written_at, CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS js0
  FROM incident_log
), obj AS (
  SELECT *, CASE WHEN json_type(js0) = 'OBJECT' THEN js0 END AS js FROM lines
), inc AS (
  SELECT seq, site_id, written_at,
    CASE WHEN json_type(js, '$.timestamp') = 'VARCHAR' THEN json_extract_string(js, '$.timestamp') END
      AS "timestamp",
    CASE WHEN json_type(js, '$.fused_score') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
      THEN CAST(json_extract(js, '$.fused_score') AS DOUBLE) END AS fused_score,
    CASE WHEN json_type(js, '$.rl_action') = 'VARCHAR' THEN json_extract_string(js, '$.rl_action') END
      AS rl_action,
    CASE WHEN json_type(js, '$.llm_summary') = 'VARCHAR' THEN json_extract_string(js, '$.llm_summary') END
      AS llm_summary,
    CASE WHEN json_type(js, '$.assets') = 'ARRAY' THEN CAST(json_extract(js, '$.assets') AS VARCHAR[]) END
      AS assets
  FROM obj WHERE js IS NOT NULL
)"""


def _series(partition: str, order: str, running_entropy: bool = True) -> str:
    part = f"PARTITION BY {partition} " if partition else ""
    return PARSED + f""",
s AS (
  SELECT *, fused_score AS x, row_number() OVER (PARTITION BY {partition or 'NULL'} ORDER BY {order}) AS n
  FROM inc WHERE fused_score IS NOT NULL
), m0 AS (
  SELECT *,
    avg(x) OVER wp AS mu, stddev_pop(x) OVER wp AS sigma,
    lag(x, 1) OVER w AS x1, lag(x, 2) OVER w AS x2, lag(x, 3) OVER w AS x3, lag(x, 4) OVER w AS x4,
    max(x) OVER wu AS peak, sqrt(avg(x * x) OVER wu) / 10 AS rms,
    max(n) OVER (PARTITION BY {partition or 'NULL'}) AS total
  FROM s
  WINDOW w AS ({part}ORDER BY {order}),
         wp AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         wu AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), m1 AS (
  SELECT *,
    CASE WHEN n >= 5 THEN (x4 + x3 + x2 + x1 + x) / 5 WHEN n = 4 THEN (x3 + x2 + x1 + x) / 4
         WHEN n = 3 THEN (x2 + x1 + x) / 3 WHEN n = 2 THEN (x1 + x) / 2 ELSE x END AS rm
  FROM m0
), prefix AS (
  SELECT a.site_id AS a_site, a.seq AS a_seq, a.n AS a_n, b.x AS bx, count(*) AS c
  FROM s a JOIN s b ON {'a.site_id = b.site_id AND ' if partition else ''}b.n <= a.n
  {'' if running_entropy else 'WHERE a.n = (SELECT max(n) FROM s)'}
  GROUP BY ALL
), ent AS (
  SELECT a_site, a_seq, -sum((c / a_n) * ln(c / a_n)) AS h FROM prefix GROUP BY ALL
), m AS (
  SELECT m1.*,
    CASE WHEN n < 5 THEN 0.0 ELSE round_even((x - mu) / (sigma + 1e-9) * 100, 0) / 100 + 0.0 END AS z,
    rm AS recent_mean,
    CASE WHEN n < 5 THEN 0.0 ELSE round_even((x + (x - x4) * 0.5) * 10, 0) / 10 + 0.0 END AS forecast,
    CASE WHEN n <= 3 THEN 0.0 ELSE (x - x2) / 2 END AS jit,
    n % 100 AS load,
    CASE WHEN n >= 5 THEN ((x4 - rm) ^ 2 + (x3 - rm) ^ 2 + (x2 - rm) ^ 2 + (x1 - rm) ^ 2 + (x - rm) ^ 2) / 5
         WHEN n = 4 THEN ((x3 - rm) ^ 2 + (x2 - rm) ^ 2 + (x1 - rm) ^ 2 + (x - rm) ^ 2) / 4
         WHEN n = 3 THEN ((x2 - rm) ^ 2 + (x1 - rm) ^ 2 + (x - rm) ^ 2) / 3
         WHEN n = 2 THEN ((x1 - rm) ^ 2 + (x - rm) ^ 2) / 2 ELSE 0.0 END AS var,
    CASE WHEN n < 5 THEN 0.0 ELSE round_even(ent.h * 1000, 0) / 1000 + 0.0 END AS entropy
  FROM m1 LEFT JOIN ent ON ent.a_seq = m1.seq AND ent.a_site IS NOT DISTINCT FROM m1.site_id
), mm AS (
  SELECT *,
    CASE WHEN abs(z) > 1.96 THEN 'ANOMALY' ELSE 'NOMINAL' END AS stat_state,
    CASE WHEN n < 5 THEN 'STABLE' WHEN recent_mean > 80 THEN 'CRITICAL'
         WHEN recent_mean > 50 THEN 'ELEVATED' ELSE 'STABLE' END AS status,
    z * 0.5 AS drift, entropy / 2 AS decay, (x - 50) / 10 AS bias,
    CASE WHEN forecast = 0 THEN 1.0 ELSE x / forecast END AS gain,
    x * z / 100 AS vect, 1.5 AS freq, 44.2 AS snr
  FROM m
)"""


SITE_SERIES = _series("site_id", "seq")
ESTATE_SERIES = _series("", "written_at, seq", running_entropy=False)

SCORE_SERIES_SQL = "WITH " + SITE_SERIES + """
SELECT site_id, n - 1 AS position, seq, written_at, fused_score FROM mm"""

SCORE_ZSCORE_SQL = "WITH " + SITE_SERIES + """
SELECT site_id, seq, n, fused_score, z, stat_state FROM mm"""

RISK_STATUS_SQL = "WITH " + SITE_SERIES + """
SELECT site_id, seq, n, fused_score, recent_mean, status FROM mm"""

SCORE_FORECAST_SQL = "WITH " + SITE_SERIES + """
SELECT site_id, seq, n, fused_score, forecast FROM mm"""

SIGNAL_VAR_SQL = "WITH " + SITE_SERIES + "\nSELECT site_id, seq, n, var FROM mm"

SIGNAL_JITTER_SQL = "WITH " + SITE_SERIES + "\nSELECT site_id, seq, n, jit FROM mm"

RUNNING_METRICS_SQL = "WITH " + SITE_SERIES + """
SELECT site_id, seq, n, fused_score, entropy, z, stat_state, status, forecast FROM mm"""

ANOMALY_INCIDENTS_SQL = "WITH " + SITE_SERIES + """
SELECT site_id, seq, n, fused_score, z, rl_action FROM mm WHERE stat_state = 'ANOMALY'"""

KPI_SNAPSHOT_SQL = "WITH " + SITE_SERIES + """
SELECT site_id, seq, fused_score, rl_action, forecast, entropy, z, stat_state, status
FROM mm WHERE n = total"""

DASHBOARD_SNAPSHOT_SQL = "WITH " + SITE_SERIES + """
SELECT site_id, seq, fused_score, rl_action, forecast, entropy, z, stat_state, status,
  var, drift, peak, decay, bias, freq, rms, jit, gain, load, snr, vect
FROM mm WHERE n = total"""

ESTATE_KPI_SNAPSHOT_SQL = "WITH " + ESTATE_SERIES + """
SELECT seq, fused_score, rl_action, forecast, entropy, z, stat_state, status
FROM mm WHERE n = total"""

CRITICAL_SITES_SQL = "WITH " + SITE_SERIES + """
SELECT site_id, seq, fused_score, recent_mean FROM mm WHERE n = total AND status = 'CRITICAL'"""

DERIVED_SIGNALS_SQL = "WITH " + SITE_SERIES + """
SELECT site_id, drift, decay, bias, gain, vect, freq, snr FROM mm WHERE n = total"""

_SIGNALS = ["VAR:var", "DRIFT:drift", "PEAK:peak", "DECAY:decay", "BIAS:bias", "FREQ:freq",
            "RMS:rms", "JIT:jit", "GAIN:gain", "LOAD:load", "SN-R:snr", "VECT:vect"]


def _signal_rows(extra: str, where: str, lead: str = "site_id") -> str:
    parts = []
    for pos, item in enumerate(_SIGNALS):
        label, col = item.split(":")
        parts.append(
            f"SELECT {lead}{extra}{', ' if lead or extra else ''}{pos} AS position, '{label}' AS label, "
            f"CAST(printf('%.2f', abs(CAST({col} AS DOUBLE))) AS DOUBLE) + 0.0 AS value, "
            f"CASE WHEN abs({col}) > 1.5 THEN 'HIGH' WHEN abs({col}) > 0.5 THEN 'MEDIUM' "
            f"ELSE 'LOW' END AS band FROM mm {where}")
    return "\nUNION ALL\n".join(parts)


SIGNAL_ARRAY_SQL = "WITH " + SITE_SERIES + "\n" + _signal_rows("", "WHERE n = total")
SIGNAL_HISTORY_SQL = "WITH " + SITE_SERIES + "\n" + _signal_rows(", seq", "")
ESTATE_SIGNAL_ARRAY_SQL = "WITH " + ESTATE_SERIES + "\n" + _signal_rows("", "WHERE n = total", lead="")

INCIDENT_LOG_SCAN_SQL = "WITH " + PARSED + """
SELECT seq, site_id, written_at, "timestamp", fused_score, rl_action, llm_summary, assets FROM inc"""

INCIDENT_LOG_REJECTS_SQL = "WITH " + PARSED + """
SELECT l.seq, l.site_id, l.written_at, l.line FROM incident_log l
WHERE NOT COALESCE(json_valid(l.line) AND json_type(CAST(CASE WHEN json_valid(l.line) THEN l.line END AS JSON)) = 'OBJECT', false)"""

INCIDENT_COUNT_SQL = "WITH " + PARSED + """
SELECT site_id, count(*) AS incidents FROM inc GROUP BY site_id"""

LATEST_INCIDENT_SQL = "WITH " + PARSED + """
SELECT site_id, seq, written_at, "timestamp", fused_score, rl_action, llm_summary, assets
FROM inc QUALIFY seq = max(seq) OVER (PARTITION BY site_id)"""

SCORE_DISTRIBUTION_SQL = "WITH " + PARSED + """
SELECT site_id, fused_score, count(*) AS incidents,
  count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share
FROM inc WHERE fused_score IS NOT NULL GROUP BY site_id, fused_score"""

SCORE_ENTROPY_SQL = "WITH " + PARSED + """,
d AS (
  SELECT site_id, count(*) AS c, sum(count(*)) OVER (PARTITION BY site_id) AS total
  FROM inc WHERE fused_score IS NOT NULL GROUP BY site_id, fused_score
)
SELECT site_id, max(total) AS "rows",
  CASE WHEN max(total) < 5 THEN 0.0
       ELSE round_even(-sum((c / total) * ln(c / total)) * 1000, 0) / 1000 + 0.0 END AS entropy
FROM d GROUP BY site_id"""

SIGNAL_PEAK_SQL = "WITH " + PARSED + """
SELECT site_id, max(fused_score) AS peak FROM inc WHERE fused_score IS NOT NULL GROUP BY site_id"""

SIGNAL_RMS_SQL = "WITH " + PARSED + """
SELECT site_id, sqrt(avg(fused_score * fused_score)) / 10 AS rms
FROM inc WHERE fused_score IS NOT NULL GROUP BY site_id"""

SIGNAL_LOAD_SQL = "WITH " + PARSED + """
SELECT site_id, count(*) % 100 AS load FROM inc WHERE fused_score IS NOT NULL GROUP BY site_id"""

SEVERITY = """CASE WHEN COALESCE(upper(rl_action) LIKE '%LOCKDOWN%', false) OR COALESCE(fused_score > 80, false)
       THEN 'HIGH' WHEN COALESCE(fused_score > 60, false) THEN 'ELEVATED' ELSE 'NORMAL' END"""

INCIDENT_SEVERITY_SQL = "WITH " + PARSED + """
SELECT seq, site_id, fused_score, rl_action,
  COALESCE(upper(rl_action) LIKE '%LOCKDOWN%', false) AS lockdown, """ + SEVERITY + """ AS severity
FROM inc"""

AUDIT_LOG_SQL = "WITH " + PARSED + """
SELECT site_id, CAST(row_number() OVER (PARTITION BY site_id ORDER BY seq DESC) AS INTEGER) AS "rank",
  seq, "timestamp", fused_score, rl_action, llm_summary, """ + SEVERITY + """ AS severity
FROM inc QUALIFY "rank" <= 10"""

INCIDENT_CSV_EXPORT_SQL = "WITH " + PARSED + """
SELECT site_id, seq, "timestamp", fused_score, rl_action, llm_summary,
  CASE WHEN assets IS NULL THEN NULL
       ELSE '[' || array_to_string(list_transform(assets, lambda a: '''' || a || ''''), ', ') || ']' END
    AS assets_text
FROM inc"""

EXECUTIVE_SUMMARY_SQL = "WITH " + PARSED + """
SELECT site_id, strftime(max(max(written_at)) OVER (), '%Y-%m-%d %H:%M:%S.%f') AS report_time,
  count(*) AS total_incidents, arg_max(rl_action, seq) AS latest_action,
  arg_max(llm_summary, seq) AS latest_summary
FROM inc GROUP BY site_id"""

SUMMARY_REPORT_SQL = "WITH s AS (" + EXECUTIVE_SUMMARY_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT site_id, report_time, total_incidents, latest_action,
  regexp_replace(replace(replace(latest_summary, '\\', '\\\\'), '|', '\\|'), '\r\n|\n|\r', '<br>', 'g')
    AS analysis_cell
FROM s"""

INCIDENT_LOG_REPAIR_SQL = "WITH " + PARSED + r""",
texts AS (
  SELECT inc.* EXCLUDE (fused_score, rl_action), rl_action AS action_text,
    try_strptime(substr("timestamp", 5), '%b %d %H:%M:%S %Y') AS occurred_at,
    COALESCE(fused_score, CASE WHEN json_type(js, '$.fused_score') = 'VARCHAR'
      AND regexp_full_match(json_extract_string(js, '$.fused_score'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
      THEN CAST(json_extract_string(js, '$.fused_score') AS DOUBLE) END) AS fused_score,
    upper(regexp_replace(rl_action, '^\s+|\s+$', '', 'g')) AS known
  FROM inc JOIN (SELECT seq, js FROM obj) USING (seq)
), fixed AS (
  SELECT seq, site_id, written_at, occurred_at, fused_score, CASE WHEN known IN
    ('NO-OP', 'ALERT-ADMIN', 'ISOLATE-NETWORK', 'EMERGENCY-LOCKDOWN') THEN known ELSE action_text END AS rl_action,
    llm_summary, assets FROM texts
), placed AS (
  SELECT *, row(occurred_at, fused_score, rl_action, llm_summary, assets) AS v,
    lag(row(occurred_at, fused_score, rl_action, llm_summary, assets)) OVER w AS before, row_number() OVER w AS place
  FROM fixed WINDOW w AS (PARTITION BY site_id ORDER BY seq)
)
SELECT * EXCLUDE (v, before, place) FROM placed WHERE place = 1 OR v IS DISTINCT FROM before
"""
