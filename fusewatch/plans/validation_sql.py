"""Reference SQL (DuckDB) for the checks of forecast and correlation, used as test oracles."""

from fusewatch.plans.dashboard_sql import SITE_SERIES
from fusewatch.plans.incidents_sql import VALID_EVENTS

FORECAST_BACKTEST_SQL = "WITH " + SITE_SERIES + """,
guesses AS (
  SELECT site_id, n, x, forecast, lead(x) OVER w AS next_x,
    avg(x) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mean_x
  FROM mm WINDOW w AS (PARTITION BY site_id ORDER BY seq)
)
SELECT site_id, count(*) AS tests, round(avg(abs(forecast - next_x)), 6) AS forecast_error,
  round(avg(abs(x - next_x)), 6) AS repeat_error, round(avg(abs(mean_x - next_x)), 6) AS average_error
FROM guesses WHERE n >= 5 AND next_x IS NOT NULL GROUP BY site_id
"""

CYBER_PHYSICAL_CORRELATION_SQL = "WITH " + VALID_EVENTS + """,
span AS (SELECT date_trunc('hour', min(ts)) AS first, date_trunc('hour', max(ts)) AS last FROM ev),
hours AS (SELECT unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS h FROM span),
lags AS (SELECT CAST(unnest(generate_series(-24, 24)) AS INTEGER) AS lag_hours),
attacked AS (SELECT site_id, date_trunc('hour', ts) AS h, count(*) AS attacks FROM ev GROUP BY ALL),
seen AS (
  SELECT site_id, date_trunc('hour', ts) AS h, max(person_count) AS people FROM camera_readings
  WHERE person_count IS NOT NULL GROUP BY ALL
), sites AS (SELECT site_id FROM attacked INTERSECT SELECT site_id FROM seen),
pairs AS (
  SELECT s.site_id, l.lag_hours, p.people, COALESCE(a.attacks, 0) AS attacks
  FROM sites s CROSS JOIN lags l JOIN seen p ON p.site_id = s.site_id JOIN hours USING (h)
  JOIN hours later ON later.h = p.h + l.lag_hours * INTERVAL 1 HOUR
  LEFT JOIN attacked a ON a.site_id = s.site_id AND a.h = later.h
), found AS (
  SELECT site_id, lag_hours, count(*) AS hours, CASE WHEN count(*) >= 3 AND min(people) < max(people)
    AND min(attacks) < max(attacks) THEN round(corr(people, attacks), 6) END AS correlation
  FROM pairs GROUP BY ALL
)
SELECT site_id, lag_hours, COALESCE(hours, 0) AS hours, correlation
FROM (SELECT * FROM sites CROSS JOIN lags) LEFT JOIN found USING (site_id, lag_hours)
"""
