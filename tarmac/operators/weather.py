"""Weather operators: grid cells to sites, pivots, units, local hours and point documents."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import weather as W
from tarmac.functions.timeops import local_to_instant, parse_instant, to_local
from tarmac.operators.common import checked_broadcast, first_per_key

# Grid variable names (as decoded from the hourly grid files) and our column names.
GRID_VARIABLES = [
    ("temperature", "Temperature"),
    ("visibility", "Visibility"),
    ("pressure", "Pressure reduced to MSL"),
    ("humidity", "Relative humidity"),
    ("gusts_wind", "Wind gusts"),
    ("u_wind", "u-component of wind"),
    ("v_wind", "v-component of wind"),
    ("prep_1h", "1 hour precipitation"),
    ("snow_1h", "1 hour fresh snow cover"),
    ("gradient_snow", "Snowfall (convective + stratiform) gradient"),
    ("total_cloud", "Total cloud cover"),
    ("low_cloud", "Low cloud cover"),
    ("medium_cloud", "Medium cloud cove"),
    ("high_cloud", "High cloud cover"),
    ("type_prep", "Type of precipitation"),
    ("sort_prep", "Sort of precipitation"),
]
UNUSED_GRID_COLUMNS = ["prep_1h", "snow_1h", "gradient_snow", "type_prep"]
CLOUD_COLUMNS = ["total_cloud", "low_cloud", "medium_cloud", "high_cloud"]

# Point-feed parameter names per measure: (column, analysis name, forecast name).
POINT_PARAMETERS = [
    ("temperature", "t", "t"),
    ("visibility", "vis", "vis"),
    ("pressure", "msl", "msl"),
    ("humidity", "r", "r"),
    ("gusts_wind", "gust", "gust"),
    ("wind_speed", "ws", "ws"),
    ("wind_dir", "wd", "wd"),
    ("total_cloud", "tcc", "tcc_mean"),
    ("low_cloud", "lcc", "lcc_mean"),
    ("medium_cloud", "mcc", "mcc_mean"),
    ("high_cloud", "hcc", "hcc_mean"),
    ("sort_prep", "prsort", "pcat"),
]
POINT_MEASURES = [c for c, _, _ in POINT_PARAMETERS]
DOCUMENT_KEY = ["site", "kind", "approved_time", "fetched_at"]

HOURLY_COLUMNS = [
    "site", "date", "time", "temperature", "visibility", "pressure", "humidity", "gusts_wind",
    "wind_speed", "wind_dir", "total_cloud", "low_cloud", "medium_cloud", "high_cloud", "sort_prep",
]

# Side of the square lat/lon tiles used to turn the box predicate into an equi-join.
TILE_DEGREES = 0.1


def _tile(c: Column, size: float) -> Column:
    return F.floor(c / F.lit(size)).cast("long")


def grid_cells_for_sites(grid: DataFrame, sites: DataFrame, tile: float = TILE_DEGREES) -> DataFrame:
    """Per (site, hour, variable), the value of the inside cell with the smallest ``cell_idx``.

    Should that cell be listed more than once with different values, the
    smallest non-missing value is taken, so the result is deterministic.

    A cell is inside when ``lat_min <= lat <= lat_max`` and ``lon_min <= lon <= lon_max``.
    The box predicate alone would be a nested loop of cells against sites, so
    every box is expanded into the coarse tiles it touches and cells meet
    sites through an equi-join on the tile, followed by the exact bounds.
    """
    boxes = sites.select("site", "lat_min", "lat_max", "lon_min", "lon_max")
    tiles = (boxes
             .withColumn("tile_lat", F.explode(F.sequence(_tile(F.col("lat_min"), tile),
                                                         _tile(F.col("lat_max"), tile))))
             .withColumn("tile_lon", F.explode(F.sequence(_tile(F.col("lon_min"), tile),
                                                         _tile(F.col("lon_max"), tile)))))
    cells = (grid.withColumn("tile_lat", _tile(F.col("lat"), tile))
                 .withColumn("tile_lon", _tile(F.col("lon"), tile)))
    inside = (cells.join(checked_broadcast(tiles), ["tile_lat", "tile_lon"], "inner")
                   .filter(F.col("lat").between(F.col("lat_min"), F.col("lat_max"))
                           & F.col("lon").between(F.col("lon_min"), F.col("lon_max"))))
    inside = inside.select("site", "valid_utc", "variable", "cell_idx", W.nan_to_null("value").alias("value"))
    return first_per_key(inside, ["site", "valid_utc", "variable"],
                         [F.col("cell_idx"), F.col("value").asc_nulls_last()])


def pivot_grid_variables(site_cells: DataFrame) -> DataFrame:
    """One row per (site, UTC hour) with the sixteen grid variables as columns, source units."""
    aggs = [F.max(F.when(F.col("variable") == name, F.col("value"))).alias(col)
            for col, name in GRID_VARIABLES]
    return site_cells.groupBy("site", "valid_utc").agg(*aggs)


def convert_weather_units(pivot: DataFrame) -> DataFrame:
    """Grid weather in degrees Celsius, kilometres and hectopascals, without unused precipitation."""
    return (pivot.withColumn("temperature", W.kelvin_to_celsius("temperature"))
                 .withColumn("visibility", W.metres_to_km("visibility"))
                 .withColumn("pressure", W.pascal_to_hpa("pressure"))
                 .drop(*UNUSED_GRID_COLUMNS))


def localize_hours(df: DataFrame, sites: DataFrame, ts: str = "valid_utc", by: Sequence[str] = ()) -> DataFrame:
    """Add each site's local ``date`` and hour ``time``; on a repeated local hour keep the earlier UTC hour.

    With several series per site, ``by`` names the columns that tell them apart.
    """
    tz = checked_broadcast(sites.select("site", "tz"))
    local = to_local(F.col(ts), F.col("tz"))
    x = (df.join(tz, "site", "inner")
           .withColumn("date", F.to_date(local))
           .withColumn("time", F.hour(local).cast("long"))
           .drop("tz"))
    return first_per_key(x, ["site", *by, "date", "time"], [F.col(ts)])


def hourly_weather_from_grid(pivot: DataFrame, sites: DataFrame) -> DataFrame:
    """Model-ready hourly grid weather per site and local hour."""
    x = pivot.select(
        "site", "valid_utc",
        W.kelvin_to_celsius("temperature").alias("temperature"),
        W.metres_to_km("visibility").alias("visibility"),
        W.bin_pressure(W.pascal_to_hpa("pressure")).alias("pressure"),
        W.bin_humidity("humidity").alias("humidity"),
        F.col("gusts_wind"),
        W.wind_speed("u_wind", "v_wind").alias("wind_speed"),
        W.wind_from_components("u_wind", "v_wind").alias("wind_dir"),
        *[W.cloud_oktas(c).alias(c) for c in CLOUD_COLUMNS],
        F.col("sort_prep").cast("int").alias("sort_prep"),
    )
    return localize_hours(x, sites).select(*HOURLY_COLUMNS, "valid_utc")


def _named(wanted: Column):
    """Predicate on a parameter struct: its name equals ``wanted``."""
    return lambda p: p["name"] == wanted


def pivot_point_series(raw: DataFrame) -> DataFrame:
    """One row per point document and distinct valid hour, with the twelve named measures.

    Each measure is the first value of the first parameter carrying its name
    (the name depends on the document kind); when a valid time repeats, the
    entry at the smaller list position wins. Hours are keyed by ``validTime``,
    so a missing hour shifts nothing.
    """
    x = raw.select(*DOCUMENT_KEY, F.posexplode("timeSeries").alias("_pos", "_entry"))
    measures = []
    for col, analysis_name, forecast_name in POINT_PARAMETERS:
        wanted = (F.when(F.col("kind") == "analysis", F.lit(analysis_name))
                   .when(F.col("kind") == "forecast", F.lit(forecast_name)))
        first = F.get(F.filter("_entry.parameters", _named(wanted)), 0)
        measures.append(W.nan_to_null(F.get(first["values"], 0)).alias(col))
    x = x.select(*DOCUMENT_KEY, "_pos",
                 parse_instant(F.col("_entry.validTime")).alias("valid_utc"), *measures)
    x = x.filter(F.col("valid_utc").isNotNull())
    x = first_per_key(x, DOCUMENT_KEY + ["valid_utc"], [F.col("_pos")] + [F.col(m) for m in POINT_MEASURES])
    return x.select(*DOCUMENT_KEY, "valid_utc", *POINT_MEASURES)


def model_ready_points(points: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Point measures binned and labelled as the grid's: pressure bins, humidity classes, wind labels."""
    return points.select(
        "site", "valid_utc", *carry,
        F.col("temperature"), F.col("visibility"),
        W.bin_pressure("pressure").alias("pressure"),
        W.bin_humidity("humidity", scale=100.0).alias("humidity"),
        F.col("gusts_wind"), F.col("wind_speed"),
        W.wind_from_bearing("wind_dir").alias("wind_dir"),
        *[F.round(c).cast("int").alias(c) for c in CLOUD_COLUMNS],
        F.col("sort_prep").cast("int").alias("sort_prep"),
    )


def latest_document(raw: DataFrame, kind: str, order: list[Column]) -> DataFrame:
    """Per site, the point document of ``kind`` that comes first by ``order``."""
    docs = raw.filter(F.col("kind") == kind)
    return first_per_key(docs, ["site"], order)


def forecast_order() -> list[Column]:
    """Newest approved time first, then newest fetch."""
    return [parse_instant(F.col("approved_time")).desc(), F.col("fetched_at").desc()]


def analysis_order() -> list[Column]:
    """Newest fetch first, then newest approved time."""
    return [F.col("fetched_at").desc(), parse_instant(F.col("approved_time")).desc()]


def hourly_weather_from_analysis(raw: DataFrame, sites: DataFrame,
                                 within: tuple[_dt.datetime, _dt.datetime] | None = None) -> DataFrame:
    """Hourly analysis weather per site and local hour, each hour from the newest fetch.

    ``within`` limits the UTC hours, from the first up to before the second.
    """
    points = pivot_point_series(raw.filter(F.col("kind") == "analysis"))
    if within:
        points = points.filter((F.col("valid_utc") >= F.lit(within[0])) & (F.col("valid_utc") < F.lit(within[1])))
    newest = first_per_key(points, ["site", "valid_utc"],
                           [F.col("fetched_at").desc(), parse_instant(F.col("approved_time")).desc()])
    return localize_hours(model_ready_points(newest), sites).select(*HOURLY_COLUMNS, "valid_utc")


def hourly_weather_from_forecast(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Hourly weather per site and local hour from each site's latest forecast document."""
    points = pivot_point_series(latest_document(raw, "forecast", forecast_order()))
    return localize_hours(model_ready_points(points), sites).select(*HOURLY_COLUMNS, "valid_utc")


def select_forecast_horizon(raw: DataFrame, sites: DataFrame, day: str = "tomorrow",
                            hours: int = 30) -> DataFrame:
    """The forecast hours used to score ``today``'s or ``tomorrow``'s departures at each site.

    Today starts at the first whole local hour after the approved time; tomorrow
    at local midnight of the following day. The horizon spans ``hours`` hours.
    """
    day = day.strip().lower()
    if day not in ("today", "tomorrow"):
        raise ValueError("day must be 'today' or 'tomorrow'")
    doc = latest_document(raw, "forecast", forecast_order())
    tz = checked_broadcast(sites.select("site", "tz"))
    approved = F.date_trunc("second", parse_instant(F.col("approved_time")))
    approved_local = to_local(approved, F.col("tz"))
    if day == "today":
        # Counted on the instant: the wall clock repeats an hour when clocks go back.
        left = 3600 - 60 * F.minute(approved_local) - F.second(approved_local)
        start = F.timestamp_add("SECOND", left, approved)
    else:
        start = local_to_instant(F.date_add(F.to_date(approved_local), 1).cast("timestamp_ntz"), F.col("tz"))
    doc = doc.join(tz, "site", "inner").withColumn("_start", start)
    points = pivot_point_series(doc.drop("_start", "tz")).join(
        doc.select(*DOCUMENT_KEY, "_start", "tz"), DOCUMENT_KEY, "inner")
    end = F.col("_start") + F.expr(f"INTERVAL {int(hours)} HOURS")
    local = to_local(F.col("valid_utc"), F.col("tz"))
    return (points.filter((F.col("valid_utc") >= F.col("_start")) & (F.col("valid_utc") < end))
                  .select("site", "valid_utc", F.to_date(local).alias("date"),
                          F.hour(local).cast("long").alias("time")))


def select_analysis_hours(raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Today's observed hours per site: local midnight through the newest hour of the latest analysis."""
    doc = latest_document(raw, "analysis", analysis_order())
    tz = checked_broadcast(sites.select("site", "tz"))
    points = pivot_point_series(doc).join(tz, "site", "inner")
    w = Window.partitionBy("site")
    local = to_local(F.col("valid_utc"), F.col("tz"))
    x = points.withColumn("_newest", F.max("valid_utc").over(w))
    midnight = local_to_instant(F.to_date(to_local(F.col("_newest"), F.col("tz"))).cast("timestamp_ntz"),
                                F.col("tz"))
    return (x.filter((F.col("valid_utc") >= midnight) & (F.col("valid_utc") <= F.col("_newest")))
             .select("site", "valid_utc", F.to_date(local).alias("date"),
                     F.hour(local).cast("long").alias("time")))


def rotate_coordinates(df: DataFrame, pole_lat: float, pole_lon: float) -> DataFrame:
    """Rotated-pole latitude and longitude in degrees of ``lat``/``lon`` columns."""
    c = F.radians(F.lit(pole_lat + 90.0))
    lat, d = F.radians("lat"), F.radians(F.col("lon") - F.lit(pole_lon))
    arg = F.cos(c) * F.sin(lat) - F.sin(c) * F.cos(lat) * F.cos(d)
    rot_lat = F.degrees(F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), arg))))
    rot_lon = F.degrees(F.atan2(F.cos(lat) * F.sin(d), F.cos(c) * F.cos(lat) * F.cos(d) + F.sin(c) * F.sin(lat)))
    rot_lon = F.when(rot_lon == -180.0, F.lit(180.0)).otherwise(rot_lon)
    return df.select("site", "lat", "lon", rot_lat.alias("rot_lat"), rot_lon.alias("rot_lon"))


FORECAST_MEASURES = [c for c in POINT_MEASURES if c != "sort_prep"]


def _newest_values(points: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per key, the measures of the first row by ``order``; of rows that tie, each measure's smallest value that is there."""
    w = Window.partitionBy(*keys).orderBy(*order)
    first = points.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1)
    return first.groupBy(*keys).agg(*[F.min(c).alias(c) for c in FORECAST_MEASURES])


def forecast_errors(raw: DataFrame) -> DataFrame:
    """Errors of forecasts against the weather then observed, per site, measure and whole hours of lead time.

    Each hour's observation comes from its newest analysis, each forecast from
    the newest fetch of its document; missing values aren't filled from older
    ones. Bearings differ by at most half a turn.
    """
    points = pivot_point_series(raw).withColumn("approved", parse_instant("approved_time"))
    newest = F.col("fetched_at").desc()
    observed = _newest_values(points.filter(F.col("kind") == "analysis"), ["site", "valid_utc"], [newest, F.col("approved").desc()])
    forecast = _newest_values(points.filter(F.col("kind") == "forecast"), ["site", "valid_utc", "approved"], [newest])
    lead = F.floor((F.unix_micros("valid_utc") - F.unix_micros("approved")) / F.lit(3_600_000_000)).cast("int")
    pairs = (forecast.withColumn("lead_hours", lead).filter("lead_hours >= 0")
             .join(observed.select("site", "valid_utc", *[F.col(c).alias(f"seen_{c}") for c in FORECAST_MEASURES]), ["site", "valid_utc"]))
    found = []
    for c in FORECAST_MEASURES:
        e = F.col(c) - F.col(f"seen_{c}")
        if c == "wind_dir":
            e = 180 - F.pmod(180 - e, F.lit(360.0))
        found.append(F.struct(F.lit(c).alias("measure"), F.count(e).alias("pairs"), F.avg(e).alias("bias"), F.avg(F.abs(e)).alias("mae"),
                              F.sqrt(F.avg(e * e)).alias("rmse")))
    return (pairs.groupBy("site", "lead_hours").agg(F.array(*found).alias("errors")).select("site", "lead_hours", F.inline("errors"))
            .filter("pairs > 0").select("site", "measure", "lead_hours", "pairs", "bias", "mae", "rmse"))
