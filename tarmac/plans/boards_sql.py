"""Reference SQL (DuckDB) of the published-board jobs."""

from tarmac.plans.departures_sql import LATEST_LIVE

MINUTES = "(CAST(split_part({x}, ':', 1) AS INTEGER) * 60 + CAST(split_part({x}, ':', 2) AS INTEGER))"

DISTINCT_TIMETABLE = f"""
SELECT site, date, airport, flight_number, ontime, delayed,
       ((({MINUTES.format(x='delayed')} - {MINUTES.format(x='ontime')}) % 1440 + 1440) % 1440)::INTEGER AS delay
FROM (SELECT DISTINCT site, date, airport, flight_number, ontime, delayed FROM departure_boards)
"""

ATTACH_DESTINATION_NAMES = f"""
SELECT t.site, t.date, t.airport, a.name, t.flight_number, t.ontime, t.delayed, t.delay
FROM ({DISTINCT_TIMETABLE}) t JOIN airports a ON lower(a.code) = t.airport
"""

POSSIBLE_DESTINATIONS = f"""
SELECT row_number() OVER (ORDER BY name)::INTEGER AS position, name
FROM (SELECT DISTINCT name FROM ({ATTACH_DESTINATION_NAMES}))
"""

SEARCH_FLIGHTS = f"""
SELECT site, airport, flight_number, ontime, delayed, delay FROM ({DISTINCT_TIMETABLE})
WHERE date = (SELECT max(date) FROM departure_boards)
  AND CAST(split_part(ontime, ':', 1) AS INTEGER) = 8 AND delay < 10
"""

DAY_TIMETABLE = f"""
WITH t AS ({DISTINCT_TIMETABLE}),
s AS (SELECT site FROM t GROUP BY site ORDER BY count(*) DESC, site LIMIT 1)
SELECT airport, flight_number, ontime, delayed FROM t
WHERE site = (SELECT site FROM s) AND date = (SELECT max(date) FROM departure_boards) - INTERVAL 1 DAY
"""

PUBLISHED_BOARD_ACCURACY = f"""
WITH predicted AS (
  SELECT *, CASE WHEN delay >= 720 THEN delay - 1440 ELSE delay END AS predicted
  FROM ({DISTINCT_TIMETABLE}) WHERE flight_number <> '0'),
actual AS (
  SELECT site, flight_date, arr_ap_iata_code, flight_iata_number, dep_delay,
         row_number() OVER (PARTITION BY site, flight_date, arr_ap_iata_code, flight_iata_number ORDER BY sched_utc, doc_pos) AS rn
  FROM ({LATEST_LIVE}) WHERE status = 'departed' AND sched_utc IS NOT NULL AND dep_delay IS NOT NULL)
SELECT p.site, p.date, count(*)::BIGINT AS predictions, count(a.dep_delay)::BIGINT AS matched,
       avg(abs(predicted - dep_delay)) AS mae, avg((predicted - dep_delay) ** 2) AS mse, avg(predicted - dep_delay) AS bias
FROM predicted p LEFT JOIN actual a
  ON a.rn = 1 AND a.site = p.site AND a.flight_date = p.date AND a.arr_ap_iata_code = p.airport AND a.flight_iata_number = p.flight_number
GROUP BY p.site, p.date
"""
