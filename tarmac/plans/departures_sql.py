"""Reference SQL (DuckDB) of the departure jobs, over the landed tables as views.

Each constant states in plain SQL what the job of the same name returns;
the tests compare the Spark jobs with them.
"""

FLAT_ARCHIVE = r"""
SELECT site, flight_date, doc_pos, status,
       departure.iataCode AS dep_ap_iata_code,
       coalesce(departure.delay, 0)::BIGINT AS dep_delay,
       try_cast(departure.scheduledTime AS TIMESTAMP) AS dep_scheduled,
       coalesce(try_cast(nullif(regexp_extract(departure.terminal, '(\d+)', 1), '') AS BIGINT), 0) AS dep_ap_terminal,
       coalesce(departure.gate, '0') AS dep_ap_gate,
       try_cast(arrival.scheduledTime AS TIMESTAMP) AS arr_scheduled,
       arrival.iataCode AS arr_ap_iata_code,
       CASE WHEN airline.iataCode IS NULL OR airline.iataCode = '' THEN '0' ELSE airline.iataCode END AS airline_iata_code,
       CASE WHEN flight.iataNumber IS NULL OR flight.iataNumber = '' THEN '0' ELSE flight.iataNumber END AS flight_iata_number
FROM archive_flights
"""

DEDUPED_ARCHIVE = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY dep_ap_iata_code, dep_scheduled, arr_ap_iata_code
                               ORDER BY flight_date, doc_pos, site) AS rn
  FROM ({FLAT_ARCHIVE}) WHERE dep_scheduled IS NOT NULL)
WHERE rn = 1
"""

DEPARTED_ARCHIVE = f"SELECT * FROM ({DEDUPED_ARCHIVE}) WHERE status = 'active'"

DENSITY_ARCHIVE = f"""
WITH d AS ({DEPARTED_ARCHIVE})
SELECT a.dep_ap_iata_code, a.dep_scheduled, a.arr_ap_iata_code, count(*)::BIGINT AS flight_within_60min
FROM d a JOIN d b
  ON a.dep_ap_iata_code IS NOT DISTINCT FROM b.dep_ap_iata_code
 AND abs(epoch(a.dep_scheduled) - epoch(b.dep_scheduled)) <= 1740
GROUP BY a.dep_ap_iata_code, a.dep_scheduled, a.arr_ap_iata_code
"""

FLAT_LIVE = r"""
SELECT l.site, l.flight_date, l.fetched_at, l.doc_pos,
       lower(locationAndStatus.flightLegStatusEnglish) AS status,
       lower(flightLegIdentifier.departureAirportIata) AS dep_ap_iata_code,
       lower(flightLegIdentifier.arrivalAirportIata) AS arr_ap_iata_code,
       coalesce(lower(airlineOperator.iata), '0') AS airline_iata_code,
       coalesce(lower(flightId), '0') AS flight_iata_number,
       coalesce(try_cast(nullif(regexp_extract(locationAndStatus.terminal, '(\d+)', 1), '') AS BIGINT), 0) AS dep_ap_terminal,
       coalesce(locationAndStatus.gate, '0') AS dep_ap_gate,
       try_cast(departureTime.scheduledUtc AS TIMESTAMPTZ) AS sched_utc,
       try_cast(departureTime.actualUtc AS TIMESTAMPTZ) AS actual_utc,
       timezone(s.tz, sched_utc) AS dep_scheduled,
       coalesce(timezone(s.tz, try_cast(arrivalTime AS TIMESTAMPTZ)), dep_scheduled) AS arr_scheduled,
       CASE WHEN actual_utc IS NOT NULL AND sched_utc IS NOT NULL
            THEN greatest(0, ceil((epoch(actual_utc) - epoch(sched_utc)) / 60))::BIGINT END AS dep_delay
FROM live_flights l LEFT JOIN sites s ON l.site = s.site
"""

LATEST_LIVE = f"""
SELECT * EXCLUDE (latest) FROM (
  SELECT *, max(fetched_at) OVER (PARTITION BY site, flight_date) AS latest FROM ({FLAT_LIVE}))
WHERE fetched_at = latest
"""

DEPARTED_LIVE = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY dep_ap_iata_code, sched_utc, arr_ap_iata_code
                               ORDER BY doc_pos, flight_date, fetched_at, site) AS rn
  FROM ({LATEST_LIVE}) WHERE sched_utc IS NOT NULL)
WHERE rn = 1 AND status = 'departed'
"""

SELECT_RELATIVE_DAY = f"""
SELECT * FROM ({LATEST_LIVE})
WHERE flight_date = (SELECT max(flight_date) FROM live_flights) - INTERVAL 1 DAY
"""

ORDER_DEPARTURES = f"""
SELECT site, flight_date,
       row_number() OVER (PARTITION BY site, flight_date ORDER BY sched_utc, doc_pos)::INTEGER AS position,
       doc_pos, sched_utc, flight_iata_number, arr_ap_iata_code
FROM ({LATEST_LIVE}) WHERE sched_utc IS NOT NULL
"""

TIMETABLE_LABELS = f"""
SELECT dep_ap_iata_code, sched_utc, arr_ap_iata_code, flight_iata_number,
       strftime(dep_scheduled, '%H:%M') AS ontime,
       strftime(dep_scheduled + to_minutes(dep_delay), '%H:%M') AS delayed
FROM ({DEPARTED_LIVE}) WHERE dep_delay IS NOT NULL
"""

LIVE_STATUS_CHANGES = f"""
WITH per_fetch AS (
  SELECT dep_ap_iata_code, sched_utc, arr_ap_iata_code, fetched_at, status FROM (
    SELECT *, row_number() OVER (PARTITION BY dep_ap_iata_code, sched_utc, arr_ap_iata_code, fetched_at
                                 ORDER BY doc_pos, flight_date, site) AS rn
    FROM ({FLAT_LIVE}) WHERE sched_utc IS NOT NULL) WHERE rn = 1)
SELECT dep_ap_iata_code, sched_utc, arr_ap_iata_code, count(*)::BIGINT AS fetches,
       arg_min_null(status, fetched_at) AS first_status, arg_max_null(status, fetched_at) AS last_status,
       (count(DISTINCT status) > 1 OR (bool_or(status IS NULL) AND bool_or(status IS NOT NULL))) AS changed
FROM per_fetch GROUP BY dep_ap_iata_code, sched_utc, arr_ap_iata_code
"""

ROUTE_RELIABILITY = f"""
SELECT dep_ap_iata_code, arr_ap_iata_code, count(*)::BIGINT AS scheduled,
       count(*) FILTER (status = 'active')::BIGINT AS flown,
       count(*) FILTER (lower(status) = 'cancelled')::BIGINT AS cancelled,
       avg(dep_delay) FILTER (status = 'active') AS mean_delay,
       quantile_cont(dep_delay::DOUBLE, 0.9) FILTER (status = 'active') AS p90_delay
FROM ({DEDUPED_ARCHIVE}) GROUP BY dep_ap_iata_code, arr_ap_iata_code
"""

AIRPORT_DIMENSION = """
WITH pairs AS (
  SELECT DISTINCT lower(flightLegIdentifier.arrivalAirportIata) AS code, arrivalAirportEnglish AS name
  FROM live_flights
  WHERE flightLegIdentifier.arrivalAirportIata IS NOT NULL AND arrivalAirportEnglish IS NOT NULL)
SELECT row_number() OVER (ORDER BY name, code)::INTEGER AS position, code, name FROM pairs
"""

EXPORT_FLAT_DEPARTURES = f"""
SELECT flight_date, count(*)::BIGINT AS rows FROM ({FLAT_ARCHIVE}) GROUP BY flight_date
"""


def _past(name: str, column: str, known: str = "true") -> str:
    same = f"AND b.{column} IS NOT DISTINCT FROM a.{column} AND {known}"
    return f"count(*) FILTER (b.day IS NOT NULL {same})::BIGINT AS {name}_flights, avg(b.dep_delay) FILTER (b.day IS NOT NULL {same}) AS {name}_delay"


PAST_DELAYS = f"""
WITH d AS (SELECT *, CAST(dep_scheduled AS DATE) AS day FROM ({DEPARTED_ARCHIVE}))
SELECT a.dep_ap_iata_code, a.dep_scheduled, a.arr_ap_iata_code, {_past("site", "dep_ap_iata_code")}, {_past("route", "arr_ap_iata_code")},
       {_past("airline", "airline_iata_code", "a.airline_iata_code IS DISTINCT FROM '0'")},
       {_past("number", "flight_iata_number", "a.flight_iata_number IS DISTINCT FROM '0'")}
FROM d a LEFT JOIN d b ON a.dep_ap_iata_code IS NOT DISTINCT FROM b.dep_ap_iata_code AND b.day <= a.day - 2
GROUP BY a.dep_ap_iata_code, a.dep_scheduled, a.arr_ap_iata_code
"""
