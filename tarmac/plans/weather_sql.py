"""Reference SQL (DuckDB) of the weather jobs, over the landed tables as views."""


def _when_chain(x: str, edges: list[float], last: int) -> str:
    parts = " ".join(f"WHEN {x} < {e!r} THEN {i}" for i, e in enumerate(edges, start=1))
    return f"(CASE WHEN {x} IS NULL THEN NULL {parts} ELSE {last} END)::INTEGER"


# Humidity class edges, pressure bin edges (hPa) and wind-label edges (degrees).
HUMIDITY = _when_chain("{x}", [0.375, 0.5, 0.625, 0.75, 0.875], 6)
PRESSURE = _when_chain("{x}", [981.25, 992.5, 1003.75, 1015.0, 1026.25, 1037.5, 1048.75], 8)
WIND_LABEL = ("(CASE WHEN {x} IS NULL THEN NULL WHEN {x} < -157.5 THEN 'W' WHEN {x} < -112.5 THEN 'SW' "
              "WHEN {x} < -67.5 THEN 'S' WHEN {x} < -22.5 THEN 'SE' WHEN {x} < 22.5 THEN 'E' "
              "WHEN {x} < 67.5 THEN 'NE' WHEN {x} < 112.5 THEN 'N' WHEN {x} < 157.5 THEN 'NW' ELSE 'W' END)")
OKTAS = ("(CASE WHEN {x} IS NULL THEN NULL ELSE "
         + " + ".join(f"({{x}} >= {(2 * k - 1) / 16!r})::INTEGER" for k in range(1, 9)) + " END)::INTEGER")


def humidity(x: str) -> str:
    return HUMIDITY.replace("{x}", x)


def pressure(x: str) -> str:
    return PRESSURE.replace("{x}", x)


def wind_label(x: str) -> str:
    return WIND_LABEL.replace("{x}", x)


def oktas(x: str) -> str:
    return OKTAS.replace("{x}", x)


def nn(x: str) -> str:
    """NaN as NULL (``isnan`` misses some NaN bit patterns in Parquet data; ``isfinite``/``isinf`` do not)."""
    return f"(CASE WHEN isfinite({x}) OR isinf({x}) THEN {x} END)"


CELLS_FOR_SITES = f"""
SELECT site, valid_utc, variable, cell_idx, value FROM (
  SELECT s.site, g.valid_utc, g.variable, g.cell_idx, {nn('g.value')} AS value,
         row_number() OVER (PARTITION BY s.site, g.valid_utc, g.variable
                            ORDER BY g.cell_idx, {nn('g.value')} NULLS LAST) AS rn
  FROM grid_cells g JOIN sites s
    ON g.lat BETWEEN s.lat_min AND s.lat_max AND g.lon BETWEEN s.lon_min AND s.lon_max)
WHERE rn = 1
"""

GRID_NAMES = [
    ("temperature", "Temperature"), ("visibility", "Visibility"), ("pressure", "Pressure reduced to MSL"),
    ("humidity", "Relative humidity"), ("gusts_wind", "Wind gusts"), ("u_wind", "u-component of wind"),
    ("v_wind", "v-component of wind"), ("prep_1h", "1 hour precipitation"),
    ("snow_1h", "1 hour fresh snow cover"), ("gradient_snow", "Snowfall (convective + stratiform) gradient"),
    ("total_cloud", "Total cloud cover"), ("low_cloud", "Low cloud cover"), ("medium_cloud", "Medium cloud cove"),
    ("high_cloud", "High cloud cover"), ("type_prep", "Type of precipitation"), ("sort_prep", "Sort of precipitation"),
]

PIVOT_GRID = (
    "SELECT site, valid_utc, "
    + ", ".join(f"max(CASE WHEN variable = '{n}' THEN value END) AS {c}" for c, n in GRID_NAMES)
    + f" FROM ({CELLS_FOR_SITES}) GROUP BY site, valid_utc"
)

CONVERT_UNITS = f"""
SELECT site, valid_utc, temperature - 273.15 AS temperature, visibility / 1000.0 AS visibility,
       pressure / 100.0 AS pressure, humidity, gusts_wind, u_wind, v_wind, total_cloud, low_cloud,
       medium_cloud, high_cloud, sort_prep
FROM ({PIVOT_GRID})
"""

BIN_HUMIDITY = f"SELECT site, valid_utc, {humidity('humidity')} AS humidity FROM ({PIVOT_GRID})"
CLOUD_OKTAS = (f"SELECT site, valid_utc, {oktas('total_cloud')} AS total_cloud, {oktas('low_cloud')} AS low_cloud, "
               f"{oktas('medium_cloud')} AS medium_cloud, {oktas('high_cloud')} AS high_cloud FROM ({PIVOT_GRID})")
BIN_PRESSURE = f"SELECT site, valid_utc, {pressure('pressure / 100.0')} AS pressure FROM ({PIVOT_GRID})"
GRID_ANGLE = "(CASE WHEN u_wind IS NOT NULL AND v_wind IS NOT NULL THEN degrees(atan2(v_wind, u_wind)) END)"
WIND_FROM_COMPONENTS = (f"SELECT site, valid_utc, sqrt(u_wind * u_wind + v_wind * v_wind) AS wind_speed, "
                        f"{wind_label(GRID_ANGLE)} AS wind_dir FROM ({PIVOT_GRID})")


def localized(source: str, columns: str) -> str:
    """Local date and hour in the site's zone; a repeated local hour keeps the earlier UTC hour."""
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY site, date, time ORDER BY valid_utc) AS rn FROM (
    SELECT {columns}, CAST(timezone(s.tz, x.valid_utc) AS DATE) AS date,
           hour(timezone(s.tz, x.valid_utc))::BIGINT AS time
    FROM ({source}) x JOIN sites s ON x.site = s.site))
WHERE rn = 1
"""


LOCALIZE_HOURLY = f"SELECT site, date, time, valid_utc FROM ({localized(PIVOT_GRID, 'x.site, x.valid_utc')})"

GRID_READY = f"""
SELECT site, valid_utc, temperature - 273.15 AS temperature, visibility / 1000.0 AS visibility,
       {pressure('pressure / 100.0')} AS pressure, {humidity('humidity')} AS humidity, gusts_wind,
       sqrt(u_wind * u_wind + v_wind * v_wind) AS wind_speed, {wind_label(GRID_ANGLE)} AS wind_dir,
       {oktas('total_cloud')} AS total_cloud, {oktas('low_cloud')} AS low_cloud,
       {oktas('medium_cloud')} AS medium_cloud, {oktas('high_cloud')} AS high_cloud,
       CAST(trunc(sort_prep) AS INTEGER) AS sort_prep
FROM ({PIVOT_GRID})
"""

HOURLY_COLUMNS = ("site, date, time, temperature, visibility, pressure, humidity, gusts_wind, wind_speed, "
                  "wind_dir, total_cloud, low_cloud, medium_cloud, high_cloud, sort_prep")
HOURLY_FROM_GRID = f"SELECT {HOURLY_COLUMNS} FROM ({localized(GRID_READY, 'x.*')})"

POINT_NAMES = [
    ("temperature", "t", "t"), ("visibility", "vis", "vis"), ("pressure", "msl", "msl"), ("humidity", "r", "r"),
    ("gusts_wind", "gust", "gust"), ("wind_speed", "ws", "ws"), ("wind_dir", "wd", "wd"),
    ("total_cloud", "tcc", "tcc_mean"), ("low_cloud", "lcc", "lcc_mean"), ("medium_cloud", "mcc", "mcc_mean"),
    ("high_cloud", "hcc", "hcc_mean"), ("sort_prep", "prsort", "pcat"),
]
MEASURES = ", ".join(c for c, _, _ in POINT_NAMES)


def _measure(col: str, a: str, f: str) -> str:
    v = (f"list_filter(entry.parameters, lambda p: p.name = CASE WHEN kind = 'analysis' THEN '{a}' "
         f"WHEN kind = 'forecast' THEN '{f}' END)[1]['values'][1]")
    return f"{nn(v)} AS {col}"


def pivot_points(documents: str) -> str:
    """One row per document and distinct valid time; the smaller list position wins."""
    return f"""
WITH e AS (
  SELECT site, kind, approved_time, fetched_at, unnest(timeSeries) AS entry,
         generate_subscripts(timeSeries, 1) AS pos
  FROM ({documents})),
m AS (
  SELECT site, kind, approved_time, fetched_at, pos, try_cast(entry.validTime AS TIMESTAMPTZ) AS valid_utc,
         {', '.join(_measure(*n) for n in POINT_NAMES)}
  FROM e)
SELECT site, kind, approved_time, fetched_at, valid_utc, {MEASURES} FROM (
  SELECT *, row_number() OVER (PARTITION BY site, kind, approved_time, fetched_at, valid_utc
                               ORDER BY pos, {MEASURES}) AS rn
  FROM m WHERE valid_utc IS NOT NULL)
WHERE rn = 1
"""


PIVOT_POINTS = pivot_points("SELECT * FROM weather_points")

BEARING_ANGLE = "((((450.0 - wind_dir) % 360.0) + 360.0) % 360.0 - 180.0)"
WIND_FROM_BEARING = (f"SELECT site, kind, approved_time, fetched_at, valid_utc, {wind_label(BEARING_ANGLE)} AS wind_dir "
                     f"FROM ({PIVOT_POINTS})")


def points_ready(source: str) -> str:
    return f"""
SELECT site, valid_utc, temperature, visibility, {pressure('pressure')} AS pressure,
       {humidity('humidity / 100.0')} AS humidity, gusts_wind, wind_speed, {wind_label(BEARING_ANGLE)} AS wind_dir,
       CAST(round(total_cloud) AS INTEGER) AS total_cloud, CAST(round(low_cloud) AS INTEGER) AS low_cloud,
       CAST(round(medium_cloud) AS INTEGER) AS medium_cloud, CAST(round(high_cloud) AS INTEGER) AS high_cloud,
       CAST(trunc(sort_prep) AS INTEGER) AS sort_prep
FROM ({source})
"""


NEWEST_ANALYSIS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY site, valid_utc
                               ORDER BY fetched_at DESC, try_cast(approved_time AS TIMESTAMPTZ) DESC) AS rn
  FROM ({pivot_points("SELECT * FROM weather_points WHERE kind = 'analysis'")}))
WHERE rn = 1
"""
HOURLY_FROM_ANALYSIS = f"SELECT {HOURLY_COLUMNS} FROM ({localized(points_ready(NEWEST_ANALYSIS), 'x.*')})"

LATEST_FORECAST_DOC = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY site
                               ORDER BY try_cast(approved_time AS TIMESTAMPTZ) DESC, fetched_at DESC) AS rn
  FROM weather_points WHERE kind = 'forecast')
WHERE rn = 1
"""
LATEST_ANALYSIS_DOC = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY site
                               ORDER BY fetched_at DESC, try_cast(approved_time AS TIMESTAMPTZ) DESC) AS rn
  FROM weather_points WHERE kind = 'analysis')
WHERE rn = 1
"""
HOURLY_FROM_FORECAST = (f"SELECT {HOURLY_COLUMNS} FROM "
                        f"({localized(points_ready(pivot_points(LATEST_FORECAST_DOC)), 'x.*')})")

FORECAST_HORIZON_TOMORROW = f"""
WITH p AS ({pivot_points(LATEST_FORECAST_DOC)}),
s AS (SELECT p.*, t.tz,
             timezone(t.tz, CAST(CAST(timezone(t.tz, try_cast(p.approved_time AS TIMESTAMPTZ)) AS DATE)
                                 + INTERVAL 1 DAY AS TIMESTAMP)) AS start
      FROM p JOIN sites t ON p.site = t.site)
SELECT site, valid_utc, CAST(timezone(tz, valid_utc) AS DATE) AS date, hour(timezone(tz, valid_utc))::BIGINT AS time
FROM s WHERE valid_utc >= start AND valid_utc < start + INTERVAL 30 HOUR
"""

ANALYSIS_HOURS = f"""
WITH p AS ({pivot_points(LATEST_ANALYSIS_DOC)}),
s AS (SELECT p.*, t.tz, max(p.valid_utc) OVER (PARTITION BY p.site) AS newest
      FROM p JOIN sites t ON p.site = t.site)
SELECT site, valid_utc, CAST(timezone(tz, valid_utc) AS DATE) AS date, hour(timezone(tz, valid_utc))::BIGINT AS time
FROM s
WHERE valid_utc >= timezone(tz, CAST(CAST(timezone(tz, newest) AS DATE) AS TIMESTAMP)) AND valid_utc <= newest
"""

ROTATE_SITES = """
WITH c AS (SELECT site, (lat_min + lat_max) / 2 AS lat, (lon_min + lon_max) / 2 AS lon FROM sites),
pole AS (SELECT avg(lat) - 90.0 AS plat, avg(lon) AS plon FROM c),
r AS (SELECT site, lat, lon, radians(plat + 90.0) AS cc, radians(lat) AS la, radians(lon - plon) AS d
      FROM c, pole)
SELECT site, lat, lon,
       degrees(asin(greatest(-1.0, least(1.0, cos(cc) * sin(la) - sin(cc) * cos(la) * cos(d))))) AS rot_lat,
       CASE WHEN degrees(atan2(cos(la) * sin(d), cos(cc) * cos(la) * cos(d) + sin(cc) * sin(la))) = -180.0 THEN 180.0
            ELSE degrees(atan2(cos(la) * sin(d), cos(cc) * cos(la) * cos(d) + sin(cc) * sin(la))) END AS rot_lon
FROM r
"""

ERROR_MEASURES = [c for c, _, _ in POINT_NAMES if c != "sort_prep"]
SMALLEST = ", ".join(f"min({c}) AS {c}" for c in ERROR_MEASURES)


def _error_rows(c: str) -> str:
    e = f"f.{c} - o.{c}"
    turned = f"CASE WHEN {e} > 180 THEN {e} - 360 WHEN {e} <= -180 THEN {e} + 360 ELSE {e} END" if c == "wind_dir" else e
    return f"SELECT site, '{c}' AS measure, lead_hours, {turned} AS e FROM f JOIN o USING (site, valid_utc)"


FORECAST_ACCURACY = f"""
WITH p AS (SELECT *, try_cast(approved_time AS TIMESTAMPTZ) AS approved FROM ({PIVOT_POINTS})),
o AS (SELECT site, valid_utc, {SMALLEST} FROM (
        SELECT *, rank() OVER (PARTITION BY site, valid_utc ORDER BY fetched_at DESC, approved DESC) AS r FROM p WHERE kind = 'analysis')
      WHERE r = 1 GROUP BY ALL),
f AS (SELECT site, valid_utc, floor((epoch(valid_utc) - epoch(approved)) / 3600)::INTEGER AS lead_hours, {SMALLEST} FROM (
        SELECT *, rank() OVER (PARTITION BY site, approved, valid_utc ORDER BY fetched_at DESC) AS r FROM p WHERE kind = 'forecast')
      WHERE r = 1 GROUP BY site, valid_utc, approved),
e AS ({" UNION ALL ".join(_error_rows(c) for c in ERROR_MEASURES)})
SELECT site, measure, lead_hours, count(*)::BIGINT AS pairs, avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM e WHERE lead_hours >= 0 AND e IS NOT NULL GROUP BY ALL
"""
