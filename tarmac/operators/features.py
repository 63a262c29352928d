"""Flight-weather feature rows: history from the archive, daily rows from live documents."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.timeops import ceil_minutes, iso_weekday, ntz_seconds
from tarmac.operators import flights as FL
from tarmac.operators import weather as WE
from tarmac.operators.common import checked_broadcast, first_per_key
from tarmac.schemas import FEATURE_COLUMNS

WEATHER_MEASURES = WE.HOURLY_COLUMNS[3:]
JOIN_KEYS = ["dep_ap_iata_code", "date", "time"]
# Largest site-day or departure-key set a daily job broadcasts; beyond it the join shuffles.
DAY_ROWS_BOUND = 1_000_000


def with_local_hour(flights: DataFrame, ts: str = "dep_scheduled") -> DataFrame:
    """Local ``date`` and hour ``time`` of the scheduled departure (a 10:59 flight has hour 10)."""
    return (flights.withColumn("date", F.to_date(ts))
                   .withColumn("time", F.hour(ts).cast("long")))


def weather_by_origin(hourly: DataFrame) -> DataFrame:
    return hourly.select(F.col("site").alias("dep_ap_iata_code"), "date", "time", *WEATHER_MEASURES)


def feature_rows(joined: DataFrame, trip_default_zero: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Select the 26 feature columns from flights joined to their hourly weather."""
    trip = ceil_minutes(ntz_seconds("arr_scheduled") - ntz_seconds("dep_scheduled"))
    if trip_default_zero:
        trip = F.coalesce(trip, F.lit(0).cast("long"))
    return (joined.withColumn("month", F.month("date").cast("long"))
                  .withColumn("day_of_week", iso_weekday("date"))
                  .withColumn("trip_time", trip)
                  .withColumn("flight_within_60min", F.col("flight_within_60min").cast("long"))
                  .select(*FEATURE_COLUMNS, *(keep or [])))


def grid_hourly(grid: DataFrame, sites: DataFrame) -> DataFrame:
    """Model-ready hourly grid weather per site and local hour."""
    cells = WE.grid_cells_for_sites(grid, sites)
    return WE.hourly_weather_from_grid(WE.pivot_grid_variables(cells), sites)


def departed_archive(archive_raw: DataFrame) -> DataFrame:
    """First listing per departure, then the archive's departed status, in that order."""
    return FL.filter_status(FL.dedupe_codeshares(FL.flatten_archive(archive_raw)), FL.ARCHIVE_DEPARTED)


def history_features(archive_raw: DataFrame, grid: DataFrame, sites: DataFrame,
                     stage: Callable[[DataFrame], DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """The archive feature rows, and the departed flights dropped for lack of weather.

    Density counts every departed archive flight of the same origin within
    the window, across midnight and day documents; flights then meet the
    hourly weather of their origin, local date and hour. A caller that uses
    both results gives ``stage``, which stores the rows they are taken from,
    so that flights meet the weather only once.
    """
    weather = weather_by_origin(grid_hourly(grid, sites)).withColumn("_met", F.lit(True))
    flights = with_local_hour(FL.flights_within(departed_archive(archive_raw)))
    rows = feature_rows(flights.join(weather, JOIN_KEYS, "left"), keep=["dep_scheduled", "_met"])
    if stage:
        rows = stage(rows)
    unmatched = rows.filter(F.col("_met").isNull())
    return (rows.filter("_met").select(*FEATURE_COLUMNS),
            unmatched.select("dep_ap_iata_code", "dep_scheduled", "arr_ap_iata_code", "flight_iata_number"))


def preferred_weather(grid_weather: DataFrame, analysis_weather: DataFrame) -> DataFrame:
    """Grid weather where it has the site, date and hour; the point analysis otherwise."""
    cols = ["site", "date", "time", *WEATHER_MEASURES]
    both = (grid_weather.select(*cols, F.lit(0).alias("_rank"))
            .unionByName(analysis_weather.select(*cols, F.lit(1).alias("_rank"))))
    return first_per_key(both, ["site", "date", "time"], [F.col("_rank")]).drop("_rank")


def departed_live(live_raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Departed live flights from each day's latest document, one listing per departure."""
    latest = FL.latest_documents(FL.flatten_live(live_raw, sites))
    return FL.filter_status(FL.dedupe_live(latest), FL.LIVE_DEPARTED)


def departed_live_day(live_raw: DataFrame, sites: DataFrame, day: _dt.date,
                      bound: int = DAY_ROWS_BOUND) -> DataFrame:
    """Departed live flights of the documents of local ``day``; the same rows as
    ``departed_live(...)`` restricted to that day, without shuffling the whole feed.

    The latest documents are found without a shuffle of the feed
    (``latest_documents``). Only listings that share a departure key with
    the day's listings can compete in the keep-first deduplication, so the
    window runs over those alone. Keys are matched null-safely, as the
    window groups missing values together. Both joined sides are broadcast
    only under ``bound`` rows.
    """
    latest = FL.latest_documents(FL.flatten_live(live_raw, sites), bound)
    keys = latest.filter(F.col("flight_date") == F.lit(day)).select(*FL.LIVE_FLIGHT_KEY).distinct()
    k = checked_broadcast(keys, bound).alias("_k")
    same = [F.col(f"_l.{c}").eqNullSafe(F.col(f"_k.{c}")) for c in FL.LIVE_FLIGHT_KEY]
    rivals = latest.alias("_l").join(k, reduce(lambda a, b: a & b, same), "left_semi")
    departed = FL.filter_status(FL.dedupe_live(rivals), FL.LIVE_DEPARTED)
    return departed.filter(F.col("flight_date") == F.lit(day))


def daily_features(departed: DataFrame, weather: DataFrame) -> DataFrame:
    """Feature rows of live departures; density counts only flights of the same origin and day."""
    flights = FL.flights_within(departed, by=("dep_ap_iata_code", "flight_date"), ts="sched_utc")
    joined = with_local_hour(flights).join(weather_by_origin(weather), JOIN_KEYS, "inner")
    return feature_rows(joined, trip_default_zero=True)


def utc_window(day: _dt.date, before_days: int = 2, after_days: int = 3) -> tuple[_dt.datetime, _dt.datetime]:
    """A UTC range that covers every local hour of ``day`` and of the days beside it, in any zone."""
    start = _dt.datetime.combine(day - _dt.timedelta(days=before_days), _dt.time())
    return start, start + _dt.timedelta(days=before_days + after_days)


def known_documents(runs: DataFrame, documents: DataFrame, keys: list[str], newest: list[str]) -> DataFrame:
    """Per row of ``runs``, the document with its ``keys`` that comes last by ``newest`` among those fetched until the run.

    ``documents`` holds one row per document; runs without one are left out.
    """
    met = runs.join(documents, keys).filter(F.col("fetched_at") <= F.col("scored_at"))
    return met.groupBy("run_id", *keys).agg(F.max(F.struct(*newest)).alias("_last")).select("run_id", *keys, "_last.*")


def forecast_features(runs: DataFrame, live_raw: DataFrame, points_raw: DataFrame, sites: DataFrame) -> DataFrame:
    """Feature rows as each scoring run could have had them, with the delays that followed.

    A run sees the newest departure documents of its day and the next, and the
    newest forecast, that were fetched by then. Only ``dep_delay`` comes from
    later documents; it is null where no such flight departed.
    """
    runs = runs.select("run_id", "site", "scored_at", "as_of").distinct()
    days = runs.select("run_id", "site", "scored_at", F.explode(F.array("as_of", F.date_add("as_of", 1))).alias("flight_date"))
    fetched = live_raw.select("site", "flight_date", "fetched_at").distinct()
    seen = known_documents(days, fetched, ["site", "flight_date"], ["fetched_at"])
    flat = FL.flatten_live(live_raw, sites)
    listed = flat.drop("dep_delay").join(seen, ["site", "flight_date", "fetched_at"])
    once = FL.dedupe_codeshares(listed, [*FL.LIVE_FLIGHT_KEY, "run_id"], ("flight_date", "doc_pos"))
    flights = FL.flights_within(FL.filter_status(once, FL.LIVE_SCHEDULED), by=("run_id", "flight_date"), ts="sched_utc")

    forecasts = points_raw.filter(F.col("kind") == "forecast")
    approved = forecasts.select("site", "fetched_at", "approved_time", WE.parse_instant("approved_time").alias("approved")).distinct()
    used = known_documents(runs, approved, ["site"], ["approved", "fetched_at", "approved_time"]).drop("approved")
    document = ["fetched_at", "approved_time"]
    points = WE.pivot_point_series(forecasts.join(used.select("site", *document).distinct(), ["site", *document], "left_semi"))
    hourly = WE.localize_hours(WE.model_ready_points(points, document), sites, by=document)
    weather = hourly.join(used, ["site", *document]).select("run_id", "site", "date", "time", *WEATHER_MEASURES)

    later = departed_live(live_raw, sites).select(*[F.col(c).alias(f"_{c}") for c in FL.LIVE_FLIGHT_KEY], "dep_delay")
    joined = with_local_hour(flights).join(weather, ["run_id", "site", "date", "time"])
    joined = joined.join(later, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FL.LIVE_FLIGHT_KEY], "left")
    return feature_rows(joined, trip_default_zero=True, keep=["run_id", "sched_utc"]).select("run_id", "sched_utc", *FEATURE_COLUMNS)
