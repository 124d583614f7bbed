"""Reference SQL (DuckDB) for the feed reviews, used as test oracles."""

from fusewatch.plans.files_sql import FEED_LINES_SQL
from fusewatch.plans.incidents_sql import FUSED

# Events and feed lines with the host of their URL, lower-case and without user and port.
HOSTS = FUSED + r""",
places AS (
  SELECT *, regexp_extract(substr(indicator, instr(indicator, '://') + 3), '^[^/?#\s]*') AS place
  FROM fused WHERE instr(indicator, '://') > 0
), hits AS (
  SELECT *, lower(regexp_replace(regexp_replace(place, '^.*@', ''), ':[0-9]+$', '')) AS host FROM places
), feed_rows AS (""" + FEED_LINES_SQL + r"""), urls AS (
  SELECT *, regexp_replace(line, '^[\s\x0B\pZ\x1C-\x1F\x{85}]+|[\s\x0B\pZ\x1C-\x1F\x{85}]+$', '', 'g') AS url
  FROM feed_rows
), listed_places AS (
  SELECT *, regexp_extract(substr(url, instr(url, '://') + 3), '^[^/?#\s]*') AS place
  FROM urls WHERE url NOT LIKE '#%' AND instr(url, '://') > 0
), listings AS (
  SELECT *, lower(regexp_replace(regexp_replace(place, '^.*@', ''), ':[0-9]+$', '')) AS host FROM listed_places
)"""

RETRO_HUNT_SQL = "WITH " + HOSTS + """,
first_listing AS (
  SELECT DISTINCT ON (host) host, fetched_at AS listed_at, feed_name FROM listings WHERE host <> ''
  ORDER BY host, fetched_at, snapshot_id
)
SELECT host, site_id, listed_at, feed_name, min(ts) AS first_hit_at, max(ts) AS last_hit_at, count(*) AS events,
  max(fused_raw) AS peak_score
FROM hits JOIN first_listing USING (host) WHERE ts < listed_at GROUP BY host, site_id, listed_at, feed_name
"""

FEED_EARLY_WARNING_SQL = "WITH " + HOSTS + """,
since AS (SELECT feed_name, host, min(fetched_at) AS known_at FROM listings WHERE host <> '' GROUP BY ALL),
met AS (
  SELECT h."partition", h."offset", h.ts, s.feed_name, s.known_at,
    count(*) FILTER (s.known_at <= h.ts) OVER (PARTITION BY h."partition", h."offset") AS warnings
  FROM hits h JOIN since s USING (host)
), found AS (
  SELECT feed_name, count(*) FILTER (known_at <= ts) AS warned, count(*) FILTER (known_at <= ts AND warnings = 1) AS only_warned,
    count(*) FILTER (known_at > ts) AS late,
    avg((epoch_us(ts) - epoch_us(known_at)) / 3.6e9) FILTER (known_at <= ts) AS mean_lead_hours
  FROM met GROUP BY feed_name
)
SELECT f.feed_name, (SELECT count(*) FROM since s WHERE s.feed_name = f.feed_name) AS hosts,
  (SELECT count(*) FROM hits WHERE host <> '') AS events, COALESCE(warned, 0) AS warned,
  COALESCE(only_warned, 0) AS only_warned, COALESCE(late, 0) AS late, mean_lead_hours
FROM (SELECT DISTINCT feed_name FROM feed_downloads) f LEFT JOIN found USING (feed_name)
"""
