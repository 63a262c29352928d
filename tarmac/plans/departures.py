"""Departure jobs over the archive and live feeds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import documents as DO
from tarmac.operators import flights as FL
from tarmac.operators import timetable as TT
from tarmac.operators.features import departed_archive, departed_live
from tarmac.session import new_run_dir
from tarmac.sources.files import read_stage, write_stage
from tarmac.sources.tables import read_table

RELATIVE_DAYS = {"two_days_ago": -2, "yesterday": -1, "today": 0, "tomorrow": 1}


def _live(spark: SparkSession, data_dir: str) -> DataFrame:
    return FL.flatten_live(read_table(spark, data_dir, "live_flights"), read_table(spark, data_dir, "sites"))


def latest_flight_date(spark: SparkSession, data_dir: str) -> _dt.date | None:
    """The newest local day with a live document (one small aggregate)."""
    return read_table(spark, data_dir, "live_flights").agg(F.max("flight_date")).first()[0]


def flatten_archive_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive entry as a flat departure row, read with the declared nested schema."""
    return FL.flatten_archive(read_table(spark, data_dir, "archive_flights"))


def dedupe_codeshares(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archive listing per physical departure: the first in document order."""
    return FL.dedupe_codeshares(flatten_archive_departures(spark, data_dir))


def departed_archive_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive flights that flew: first listing per departure, then status ``active``."""
    return departed_archive(read_table(spark, data_dir, "archive_flights"))


def traffic_density_60min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures of the same origin scheduled within 29 minutes of each departed archive flight."""
    counted = FL.flights_within(departed_archive_flights(spark, data_dir))
    return counted.select("dep_ap_iata_code", "dep_scheduled", "arr_ap_iata_code", "flight_within_60min")


def past_delay_features(spark: SparkSession, data_dir: str, lag: int = 2) -> DataFrame:
    """How late each departed archive flight's origin, route, airline and number left until ``lag`` days before."""
    return FL.past_delays(departed_archive_flights(spark, data_dir), lag)


def flatten_live_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live entry flattened: lower-case codes, numeric terminal, UTC and local times, delay."""
    return _live(spark, data_dir)


def latest_live_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of the most recently fetched document of each site and local day."""
    return FL.latest_documents(_live(spark, data_dir))


def select_relative_day(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None,
                        day: str = "yesterday") -> DataFrame:
    """Latest listings of one day counted from ``as_of`` (default: the newest live day)."""
    if day not in RELATIVE_DAYS:
        raise ValueError(f"day must be one of {sorted(RELATIVE_DAYS)}")
    as_of = as_of or latest_flight_date(spark, data_dir)
    target = F.date_add(F.lit(as_of), RELATIVE_DAYS[day])
    return latest_live_listings(spark, data_dir).filter(F.col("flight_date") == target)


def departed_live_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departed live flights, one listing per departure, from each day's latest document."""
    return departed_live(read_table(spark, data_dir, "live_flights"), read_table(spark, data_dir, "sites"))


def order_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each latest listing in its site's day, by scheduled time then position."""
    return FL.order_departures(latest_live_listings(spark, data_dir))


def timetable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time and delayed ``HH:mm`` labels of departed live flights with a known delay."""
    x = departed_live_flights(spark, data_dir).filter(F.col("dep_delay").isNotNull())
    return FL.clock_labels(x).select("dep_ap_iata_code", "sched_utc", "arr_ap_iata_code",
                                     "flight_iata_number", "ontime", "delayed")


def route_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each route, how many scheduled departures flew or were cancelled, and how late those that flew left."""
    return FL.route_reliability(dedupe_codeshares(spark, data_dir))


def ingest_departure_documents(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Flat departure rows of all downloaded files; unreadable files are written to ``quarantine_dir``, which must be new."""
    documents = read_table(spark, data_dir, "departure_documents")
    DO.unreadable_files(documents).write.parquet(quarantine_dir or new_run_dir(spark, "unreadable_departure_files"))
    return DO.departures_in_files(documents, read_table(spark, data_dir, "sites"))


def live_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each live departure's status evolves across fetches."""
    return FL.status_changes(_live(spark, data_dir))


def airport_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination codes and names as the live feed spells them, sorted by name."""
    return TT.airport_dimension(read_table(spark, data_dir, "live_flights"))


def export_flat_departures(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write flattened archive departures as JSON Lines, one folder per local day, and count them back.

    Only the days written are replaced; other days already in ``out_dir`` stay.
    The returned counts are read back from the written folders.
    """
    out_dir = out_dir or new_run_dir(spark, "flat_departures")
    flat = flatten_archive_departures(spark, data_dir)
    write_stage(flat, out_dir, "json", by=["flight_date"])
    days = flat.select("flight_date").distinct()
    back = read_stage(spark, out_dir, "json", schemas.FLAT_ARCHIVE)
    return back.join(days, "flight_date", "left_semi").groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("rows"))
