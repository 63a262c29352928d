"""Reference SQL (DuckDB) of the feature-table jobs."""

from tarmac.plans.departures_sql import DENSITY_ARCHIVE, DEPARTED_ARCHIVE, DEPARTED_LIVE, FLAT_LIVE
from tarmac.plans.weather_sql import HOURLY_FROM_ANALYSIS, HOURLY_FROM_GRID, pivot_points, points_ready

FLIGHTS_WITH_DENSITY = f"""
SELECT d.*, n.flight_within_60min, CAST(d.dep_scheduled AS DATE) AS date, hour(d.dep_scheduled)::BIGINT AS time
FROM ({DEPARTED_ARCHIVE}) d JOIN ({DENSITY_ARCHIVE}) n
  ON d.dep_ap_iata_code IS NOT DISTINCT FROM n.dep_ap_iata_code AND d.dep_scheduled = n.dep_scheduled
 AND d.arr_ap_iata_code IS NOT DISTINCT FROM n.arr_ap_iata_code
"""

BUILD_FEATURE_HISTORY = f"""
SELECT f.status, f.dep_ap_iata_code, f.dep_delay, f.dep_ap_terminal, f.dep_ap_gate, f.arr_ap_iata_code,
       f.airline_iata_code, f.flight_iata_number, f.flight_within_60min, f.date, f.time,
       month(f.date)::BIGINT AS month,
       ceil((epoch(f.arr_scheduled) - epoch(f.dep_scheduled)) / 60)::BIGINT AS trip_time,
       isodow(f.date)::BIGINT AS day_of_week,
       w.temperature, w.visibility, w.pressure, w.humidity, w.gusts_wind, w.wind_speed, w.wind_dir,
       w.total_cloud, w.low_cloud, w.medium_cloud, w.high_cloud, w.sort_prep
FROM ({FLIGHTS_WITH_DENSITY}) f JOIN ({HOURLY_FROM_GRID}) w
  ON f.dep_ap_iata_code = w.site AND f.date = w.date AND f.time = w.time
"""

UNMATCHED_FLIGHTS = f"""
SELECT f.dep_ap_iata_code, f.dep_scheduled, f.arr_ap_iata_code, f.flight_iata_number
FROM ({FLIGHTS_WITH_DENSITY}) f
WHERE NOT EXISTS (SELECT 1 FROM ({HOURLY_FROM_GRID}) w
                  WHERE f.dep_ap_iata_code = w.site AND f.date = w.date AND f.time = w.time)
"""


def _daily(day: str) -> str:
    """Feature rows of live departures of local day ``day``; grid weather first, else the analysis."""
    return f"""
WITH d AS (SELECT * FROM ({DEPARTED_LIVE}) WHERE flight_date = {day}),
n AS (SELECT a.dep_ap_iata_code, a.sched_utc, a.arr_ap_iata_code, count(*)::BIGINT AS flight_within_60min
      FROM d a JOIN d b ON a.dep_ap_iata_code IS NOT DISTINCT FROM b.dep_ap_iata_code
       AND a.flight_date = b.flight_date AND abs(epoch(a.sched_utc) - epoch(b.sched_utc)) <= 1740
      GROUP BY a.dep_ap_iata_code, a.sched_utc, a.arr_ap_iata_code),
w AS (SELECT * EXCLUDE (rk, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY site, date, time ORDER BY rk) AS rn FROM (
          SELECT *, 0 AS rk FROM ({HOURLY_FROM_GRID}) UNION ALL SELECT *, 1 AS rk FROM ({HOURLY_FROM_ANALYSIS})))
      WHERE rn = 1),
f AS (SELECT d.*, n.flight_within_60min, CAST(d.dep_scheduled AS DATE) AS date,
             hour(d.dep_scheduled)::BIGINT AS time
      FROM d JOIN n ON d.dep_ap_iata_code IS NOT DISTINCT FROM n.dep_ap_iata_code AND d.sched_utc = n.sched_utc
       AND d.arr_ap_iata_code IS NOT DISTINCT FROM n.arr_ap_iata_code)
SELECT f.status, f.dep_ap_iata_code, f.dep_delay, f.dep_ap_terminal, f.dep_ap_gate, f.arr_ap_iata_code,
       f.airline_iata_code, f.flight_iata_number, f.flight_within_60min, f.date, f.time,
       month(f.date)::BIGINT AS month,
       coalesce(ceil((epoch(f.arr_scheduled) - epoch(f.dep_scheduled)) / 60)::BIGINT, 0) AS trip_time,
       isodow(f.date)::BIGINT AS day_of_week,
       w.temperature, w.visibility, w.pressure, w.humidity, w.gusts_wind, w.wind_speed, w.wind_dir,
       w.total_cloud, w.low_cloud, w.medium_cloud, w.high_cloud, w.sort_prep
FROM f JOIN w ON f.dep_ap_iata_code = w.site AND f.date = w.date AND f.time = w.time
"""


DAILY_FEATURE_BACKFILL = _daily("(SELECT max(flight_date) FROM live_flights) - INTERVAL 2 DAY")

FORECAST_HISTORY = f"""
WITH listed AS (
  SELECT r.run_id, l.*, max(l.fetched_at) OVER (PARTITION BY r.run_id, l.flight_date) AS newest
  FROM scoring_runs r JOIN ({FLAT_LIVE}) l ON l.site = r.site AND l.fetched_at <= r.scored_at AND l.flight_date IN (r.as_of, r.as_of + 1)),
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, dep_ap_iata_code, sched_utc, arr_ap_iata_code ORDER BY flight_date, doc_pos) AS rn
    FROM listed WHERE fetched_at = newest)
  WHERE rn = 1 AND sched_utc IS NOT NULL AND status = 'scheduled'),
n AS (
  SELECT a.run_id, a.flight_date, a.doc_pos, count(*)::BIGINT AS flight_within_60min
  FROM s a JOIN s b ON a.run_id = b.run_id AND a.flight_date = b.flight_date AND abs(epoch(a.sched_utc) - epoch(b.sched_utc)) <= 1740
  GROUP BY ALL),
docs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.run_id, p.*, row_number() OVER (PARTITION BY r.run_id ORDER BY try_cast(p.approved_time AS TIMESTAMPTZ) DESC, p.fetched_at DESC) AS rn
    FROM scoring_runs r JOIN weather_points p ON p.site = r.site AND p.kind = 'forecast' AND p.fetched_at <= r.scored_at)
  WHERE rn = 1),
-- The run stands in for the site, so that each run's forecast stays a series of its own.
ready AS ({points_ready(pivot_points("SELECT run_id AS site, kind, approved_time, fetched_at, timeSeries FROM docs"))}),
w AS (
  SELECT * FROM (
    SELECT x.*, CAST(timezone(t.tz, valid_utc) AS DATE) AS date, hour(timezone(t.tz, valid_utc))::BIGINT AS time,
           row_number() OVER (PARTITION BY x.site, CAST(timezone(t.tz, valid_utc) AS DATE), hour(timezone(t.tz, valid_utc)) ORDER BY valid_utc) AS rn
    FROM ready x JOIN scoring_runs r ON r.run_id = x.site JOIN sites t ON t.site = r.site)
  WHERE rn = 1)
SELECT s.run_id, s.sched_utc, s.status, s.dep_ap_iata_code, d.dep_delay, s.dep_ap_terminal, s.dep_ap_gate, s.arr_ap_iata_code,
       s.airline_iata_code, s.flight_iata_number, n.flight_within_60min, w.date, w.time, month(w.date)::BIGINT AS month,
       ceil((epoch(s.arr_scheduled) - epoch(s.dep_scheduled)) / 60)::BIGINT AS trip_time, isodow(w.date)::BIGINT AS day_of_week,
       w.temperature, w.visibility, w.pressure, w.humidity, w.gusts_wind, w.wind_speed, w.wind_dir,
       w.total_cloud, w.low_cloud, w.medium_cloud, w.high_cloud, w.sort_prep
FROM s JOIN n USING (run_id, flight_date, doc_pos)
JOIN w ON w.site = s.run_id AND w.date = CAST(s.dep_scheduled AS DATE) AND w.time = hour(s.dep_scheduled)
LEFT JOIN ({DEPARTED_LIVE}) d ON d.dep_ap_iata_code IS NOT DISTINCT FROM s.dep_ap_iata_code AND d.sched_utc = s.sched_utc
  AND d.arr_ap_iata_code IS NOT DISTINCT FROM s.arr_ap_iata_code
"""


def _rule(c: str, ok: str, missing: str = "") -> str:
    gone = f"({c} IS NULL{missing})"
    return f"SELECT '{c}' AS rule, count(*) FILTER ({gone})::BIGINT AS missing, count(*) FILTER (NOT {gone} AND NOT ({ok}))::BIGINT AS broken FROM feature_store"


BROKEN_RULES = " UNION ALL ".join([
    _rule("time", "time BETWEEN 0 AND 23"), _rule("month", "month = month(date)"), _rule("day_of_week", "day_of_week = isodow(date)"),
    _rule("flight_within_60min", "flight_within_60min >= 1"),
    *[_rule(c, f"{c} >= 0", f" OR isnan({c})") for c in ("visibility", "gusts_wind", "wind_speed")],
    _rule("pressure", "pressure BETWEEN 1 AND 8"), _rule("humidity", "humidity BETWEEN 1 AND 6"),
    *[_rule(c, f"{c} BETWEEN 0 AND 8") for c in ("total_cloud", "low_cloud", "medium_cloud", "high_cloud")],
    _rule("sort_prep", "sort_prep BETWEEN 0 AND 6"), _rule("wind_dir", "wind_dir IN ('W', 'SW', 'S', 'SE', 'E', 'NE', 'N', 'NW')"),
    *[_rule(c, f"NOT regexp_matches({c}, '[A-Z]')") for c in ("dep_ap_iata_code", "arr_ap_iata_code", "airline_iata_code")],
    """
SELECT 'key', 0, coalesce(sum(n), 0)::BIGINT FROM (
  SELECT sum(n) AS n FROM (SELECT *, count(*) AS n FROM feature_store GROUP BY ALL)
  GROUP BY date, time, dep_ap_iata_code, arr_ap_iata_code, flight_iata_number HAVING count(*) > 1)
"""])
