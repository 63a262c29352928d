"""Reference SQL (DuckDB) of the calendar and landing-log jobs."""

from tarmac.plans.weather_sql import CELLS_FOR_SITES, HOURLY_FROM_GRID

ARCHIVE_DAYS = """
SELECT site, CAST(unnest(generate_series(min(flight_date)::TIMESTAMP, max(flight_date)::TIMESTAMP,
                                         INTERVAL 1 DAY)) AS DATE) AS date
FROM archive_flights GROUP BY site
"""


def spine(days: str) -> str:
    """Every local hour of each (site, date) with its earliest UTC hour and grid file label."""
    return f"""
WITH c AS (
  SELECT d.site, d.date, s.tz,
         timezone('UTC', unnest(generate_series(d.date::TIMESTAMP - INTERVAL 15 HOUR,
                                                d.date::TIMESTAMP + INTERVAL 38 HOUR, INTERVAL 1 HOUR))) AS valid_utc
  FROM ({days}) d JOIN sites s ON d.site = s.site),
l AS (SELECT site, date, valid_utc, timezone(tz, valid_utc) AS local FROM c)
SELECT site, date, hour(local)::BIGINT AS time, min(valid_utc) AS valid_utc,
       strftime(timezone('UTC', min(valid_utc)), '%Y%m%d%H') AS slot
FROM l WHERE CAST(local AS DATE) = date
GROUP BY site, date, hour(local)
"""


LOCAL_DAY_SPINE = spine(ARCHIVE_DAYS)

WEATHER_HOUR_COVERAGE = f"""
WITH sp AS ({spine(f"SELECT * FROM ({ARCHIVE_DAYS}) WHERE site IN (SELECT site FROM ({CELLS_FOR_SITES}))")}),
w AS (SELECT DISTINCT site, date, time FROM ({HOURLY_FROM_GRID}))
SELECT sp.site, sp.date, count(*)::INTEGER AS hours, count(w.site)::INTEGER AS covered,
       (count(*) - count(w.site))::INTEGER AS missing
FROM sp LEFT JOIN w ON sp.site = w.site AND sp.date = w.date AND sp.time = w.time
GROUP BY sp.site, sp.date
"""

LANDING_DUPLICATES = """
SELECT feed, site, slot, count(*)::BIGINT AS copies, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, sum(n_bytes)::BIGINT AS total_bytes
FROM landed_files GROUP BY feed, site, slot HAVING count(*) > 1
"""

RESUME_INGEST_MANIFEST = """
WITH f AS (
  SELECT feed, site, slot,
         CASE feed WHEN 'archive' THEN try_strptime(slot, '%Y-%m-%d')
                   WHEN 'grid' THEN try_strptime(slot, '%Y%m%d%H') END AS t
  FROM landed_files WHERE feed IN ('archive', 'grid') AND site IN (SELECT site FROM sites)),
b AS (SELECT feed, site, min(t) AS lo, max(t) AS hi FROM f WHERE t IS NOT NULL GROUP BY feed, site),
e AS (
  SELECT feed, site,
         unnest(generate_series(lo, hi, CASE feed WHEN 'archive' THEN INTERVAL 1 DAY ELSE INTERVAL 1 HOUR END)) AS t
  FROM b),
x AS (SELECT feed, site,
              CASE feed WHEN 'archive' THEN strftime(t, '%Y-%m-%d') ELSE strftime(t, '%Y%m%d%H') END AS slot FROM e)
SELECT feed, site, slot FROM x
WHERE NOT EXISTS (SELECT 1 FROM landed_files l WHERE l.feed = x.feed AND l.site = x.site AND l.slot = x.slot)
"""

WEATHER_FEED_FRESHNESS = r"""
WITH documents AS (
  SELECT site, feed, landed_at,
         CASE WHEN feed = 'grid' AND regexp_full_match(slot, '\d{10}') THEN try_strptime(slot, '%Y%m%d%H')
              WHEN feed IN ('analysis', 'forecast') AND regexp_full_match(slot, '\d{8}T\d{6}') THEN try_strptime(slot, '%Y%m%dT%H%M%S')
         END AS document
  FROM landed_files),
newest AS (
  SELECT r.run_id, r.site, r.scored_at, r.as_of, f.feed, timezone('UTC', max(d.document)) AS newest_document
  FROM scoring_runs r CROSS JOIN (VALUES ('analysis'), ('forecast'), ('grid')) f(feed)
  LEFT JOIN documents d ON d.site = r.site AND d.feed = f.feed AND d.landed_at <= r.scored_at
  GROUP BY ALL)
SELECT *, floor(epoch(scored_at) - epoch(newest_document))::BIGINT AS age_seconds, coalesce(age_seconds > 86400, true) AS stale
FROM newest
"""
