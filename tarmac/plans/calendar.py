"""Calendar and landing-log jobs: hour spines, weather coverage, re-downloads and resume points."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import calendar as CA
from tarmac.operators.features import grid_hourly
from tarmac.operators.weather import grid_cells_for_sites
from tarmac.sources.tables import read_table


def local_day_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every local hour of every archive day per site, with its UTC hour and grid file label."""
    days = CA.date_range_per_site(read_table(spark, data_dir, "archive_flights"))
    return CA.local_day_spine(days, read_table(spark, data_dir, "sites")).select(
        "site", "date", "time", "valid_utc", "slot")


def weather_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and local day, how many local hours have grid weather."""
    sites = read_table(spark, data_dir, "sites")
    grid = read_table(spark, data_dir, "grid_cells")
    with_cells = grid_cells_for_sites(grid, sites).select("site").distinct()
    days = CA.date_range_per_site(read_table(spark, data_dir, "archive_flights")).join(
        with_cells, "site", "left_semi")
    spine = CA.local_day_spine(days, sites)
    return CA.weather_hour_coverage(spine, grid_hourly(grid, sites)).select(
        "site", "date", "hours", "covered", "missing")


def landing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files landed more than once, with their first and last landing and total size."""
    landed = read_table(spark, data_dir, "landed_files")
    return (landed.groupBy("feed", "site", "slot")
                  .agg(F.count(F.lit(1)).alias("copies"), F.min("landed_at").alias("first_landed"),
                       F.max("landed_at").alias("last_landed"), F.sum("n_bytes").alias("total_bytes"))
                  .filter(F.col("copies") > 1))


def resume_ingest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive days and grid hours inside each site's landed range that still have to be fetched."""
    return CA.missing_slots(read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "sites"))


def weather_feed_freshness(spark: SparkSession, data_dir: str, max_age: _dt.timedelta = _dt.timedelta(hours=24)) -> DataFrame:
    """Per scoring run and weather feed, the age of the newest landed document; stale beyond ``max_age`` or without any."""
    return CA.feed_freshness(read_table(spark, data_dir, "scoring_runs"), read_table(spark, data_dir, "landed_files"),
                             int(max_age.total_seconds()))
