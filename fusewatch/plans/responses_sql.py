"""Reference SQL (DuckDB) for the policy reviews and the blocklist, used as test oracles."""

from fusewatch.plans.files_sql import FEED_LINES_SQL
from fusewatch.plans.incidents_sql import FUSED

LOCKDOWN_EPISODES_SQL = "WITH " + FUSED + """,
placed AS (
  SELECT *, row_number() OVER w AS place, lead(ts) OVER w AS next_ts FROM fused
  WINDOW w AS (PARTITION BY site_id ORDER BY ts, "offset")
), runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY site_id ORDER BY place) AS run FROM placed WHERE fused_raw > 70
)
SELECT site_id, first("partition" ORDER BY place) AS "partition", first("offset" ORDER BY place) AS "offset",
  first(indicator ORDER BY place) AS indicator, first(physical_score ORDER BY place) AS physical_score,
  min(ts) AS started_at, last(next_ts ORDER BY place) AS ended_at,
  (epoch_us(last(next_ts ORDER BY place)) - epoch_us(min(ts))) / 1e6 AS seconds,
  count(*) AS events, max(fused_raw) AS peak_score
FROM runs GROUP BY site_id, run
"""

POLICY_BACKTEST_SQL = "WITH " + FUSED + """,
weights(camera_percent, u, c) AS (
  VALUES (20, 0.8::DOUBLE, 0.2::DOUBLE), (40, 0.6::DOUBLE, 0.4::DOUBLE), (60, 0.4::DOUBLE, 0.6::DOUBLE)
), scored AS (
  SELECT *, u * CAST(url_score AS DOUBLE) + c * CAST(physical_score AS DOUBLE) AS score FROM fused, weights
), gated AS (
  SELECT *, lag(score) OVER (PARTITION BY camera_percent, site_id ORDER BY ts, "offset") AS prev FROM scored
), policies AS (
  SELECT * FROM (SELECT unnest([30, 40, 50]) AS isolate_above), (SELECT unnest([60, 70, 80]) AS lockdown_above)
), acted AS (
  SELECT *, prev IS NULL OR score <> prev AS kept,
    CASE WHEN score > lockdown_above THEN 2 WHEN score > isolate_above THEN 1 ELSE 0 END AS act,
    CASE WHEN fused_raw > 70 THEN 2 WHEN fused_raw > 40 THEN 1 ELSE 0 END AS now_act
  FROM gated, policies
)
SELECT camera_percent, isolate_above, lockdown_above, site_id, count(*) FILTER (kept) AS incidents,
  count(*) FILTER (kept AND act = 2) AS lockdowns, count(*) FILTER (kept AND act = 1) AS isolations,
  count(*) FILTER (kept AND act = 0) AS alerts, count(*) FILTER (act <> now_act) AS changed
FROM acted GROUP BY ALL
"""

THREAT_CAMPAIGNS_SQL = "WITH " + FUSED + r""",
placed AS (
  SELECT *, regexp_extract(substr(indicator, instr(indicator, '://') + 3), '^[^/?#\s]*') AS place
  FROM fused WHERE instr(indicator, '://') > 0
), hosts AS (
  SELECT *, lower(regexp_replace(regexp_replace(place, '^.*@', ''), ':[0-9]+$', '')) AS host FROM placed
), gaps AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY host ORDER BY ts, "partition", "offset") > INTERVAL 24 HOUR AS quiet
  FROM hosts WHERE host <> ''
), numbered AS (
  SELECT *, sum(CASE WHEN quiet THEN 1 ELSE 0 END) OVER (
    PARTITION BY host ORDER BY ts, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS campaign FROM gaps
)
SELECT host, min(ts) AS started_at, max(ts) AS ended_at,
  first(site_id ORDER BY ts, "partition", "offset") AS first_site_id, count(DISTINCT site_id) AS sites,
  count(*) AS events, max(fused_raw) AS peak_score
FROM numbered GROUP BY host, campaign HAVING count(DISTINCT site_id) >= 2
"""

BLOCKLIST_SQL = "WITH lines AS (" + FEED_LINES_SQL + r"""), urls AS (
  SELECT *, regexp_replace(line, '^[\s\x0B\pZ\x1C-\x1F\x{85}]+|[\s\x0B\pZ\x1C-\x1F\x{85}]+$', '', 'g') AS url
  FROM lines
), kept AS (SELECT * FROM urls WHERE url <> '' AND url NOT LIKE '#%'),
newest AS (
  SELECT DISTINCT ON (feed_name) feed_name, snapshot_id AS newest_id FROM kept
  ORDER BY feed_name, fetched_at DESC, snapshot_id DESC
)
SELECT url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT snapshot_id) AS downloads,
  count(DISTINCT feed_name) AS feeds, count(DISTINCT feed_name) FILTER (snapshot_id = newest_id) AS active_feeds
FROM kept JOIN newest USING (feed_name) GROUP BY url
"""
