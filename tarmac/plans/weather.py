"""Weather jobs over the decoded grid and the point documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import weather as W
from tarmac.operators import weather as WE
from tarmac.sources.tables import read_table


def grid_cells_for_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, hour and variable, the value of the first grid cell inside the site's box."""
    return WE.grid_cells_for_sites(read_table(spark, data_dir, "grid_cells"), read_table(spark, data_dir, "sites"))


def pivot_grid_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per site and UTC hour with the sixteen grid variables in source units."""
    return WE.pivot_grid_variables(grid_cells_for_sites(spark, data_dir))


def convert_weather_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid weather in degrees Celsius, kilometres and hectopascals."""
    return WE.convert_weather_units(pivot_grid_variables(spark, data_dir))


def bin_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Humidity class 1-6 of each site-hour."""
    return pivot_grid_variables(spark, data_dir).select("site", "valid_utc",
                                                        W.bin_humidity("humidity").alias("humidity"))


def cloud_oktas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four cloud-cover fractions of each site-hour in eighths of sky."""
    return pivot_grid_variables(spark, data_dir).select(
        "site", "valid_utc", *[W.cloud_oktas(c).alias(c) for c in WE.CLOUD_COLUMNS])


def bin_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sea-level pressure of each site-hour as one of eight bins."""
    return pivot_grid_variables(spark, data_dir).select(
        "site", "valid_utc", W.bin_pressure(W.pascal_to_hpa("pressure")).alias("pressure"))


def wind_from_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind speed and eight-point direction of each site-hour from the u and v components."""
    return pivot_grid_variables(spark, data_dir).select(
        "site", "valid_utc", W.wind_speed("u_wind", "v_wind").alias("wind_speed"),
        W.wind_from_components("u_wind", "v_wind").alias("wind_dir"))


def localize_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid hours re-keyed to each site's local date and hour; a repeated hour keeps the earlier UTC hour."""
    pivot = pivot_grid_variables(spark, data_dir).select("site", "valid_utc")
    return WE.localize_hours(pivot, read_table(spark, data_dir, "sites")).select("site", "date", "time", "valid_utc")


def hourly_weather_from_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready hourly grid weather per site and local hour."""
    sites = read_table(spark, data_dir, "sites")
    return WE.hourly_weather_from_grid(pivot_grid_variables(spark, data_dir), sites).select(*WE.HOURLY_COLUMNS)


def pivot_point_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per point document and valid hour with the twelve named measures."""
    return WE.pivot_point_series(read_table(spark, data_dir, "weather_points"))


def wind_from_bearing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-feed bearings labelled in the grid's direction convention."""
    return pivot_point_series(spark, data_dir).select(
        *WE.DOCUMENT_KEY, "valid_utc", W.wind_from_bearing("wind_dir").alias("wind_dir"))


def hourly_weather_from_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready hourly weather from the point analysis documents, newest fetch first."""
    return WE.hourly_weather_from_analysis(read_table(spark, data_dir, "weather_points"),
                                           read_table(spark, data_dir, "sites")).select(*WE.HOURLY_COLUMNS)


def hourly_weather_from_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready hourly weather from each site's latest forecast document."""
    return WE.hourly_weather_from_forecast(read_table(spark, data_dir, "weather_points"),
                                           read_table(spark, data_dir, "sites")).select(*WE.HOURLY_COLUMNS)


def select_forecast_horizon(spark: SparkSession, data_dir: str, day: str = "tomorrow") -> DataFrame:
    """The thirty forecast hours that score today's or tomorrow's departures at each site."""
    return WE.select_forecast_horizon(read_table(spark, data_dir, "weather_points"),
                                      read_table(spark, data_dir, "sites"), day)


def select_analysis_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Today's observed hours per site from the latest analysis document."""
    return WE.select_analysis_hours(read_table(spark, data_dir, "weather_points"),
                                    read_table(spark, data_dir, "sites"))


def forecast_weather_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the forecasts that boards are scored on were from the weather then observed."""
    return WE.forecast_errors(read_table(spark, data_dir, "weather_points"))


def rotate_site_coordinates(spark: SparkSession, data_dir: str, pole_lat: float | None = None,
                            pole_lon: float | None = None) -> DataFrame:
    """Each site's box centre on a rotated-pole grid.

    Without an explicit pole the grid is centred on the sites themselves: the
    pole sits 90 degrees south of their mean centre, which maps that centre
    to (0, 0), as limited-area weather grids are placed over their region.
    """
    sites = read_table(spark, data_dir, "sites").select(
        "site", ((F.col("lat_min") + F.col("lat_max")) / 2).alias("lat"),
        ((F.col("lon_min") + F.col("lon_max")) / 2).alias("lon"))
    if pole_lat is None or pole_lon is None:
        centre = sites.agg(F.avg("lat"), F.avg("lon")).first()
        pole_lat = centre[0] - 90.0 if pole_lat is None else pole_lat
        pole_lon = centre[1] if pole_lon is None else pole_lon
    return WE.rotate_coordinates(sites, float(pole_lat), float(pole_lon))
