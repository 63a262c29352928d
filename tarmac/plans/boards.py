"""Departure-board jobs: published boards, destination names, search and prediction."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import schemas
from tarmac.functions.timeops import iso_weekday
from tarmac.operators import flights as FL
from tarmac.operators import model as M
from tarmac.operators import timetable as TT
from tarmac.operators import weather as WE
from tarmac.operators.features import with_local_hour
from tarmac.plans.departures import latest_flight_date, latest_live_listings
from tarmac.plans.model import MATRIX_COLUMNS, model_inputs
from tarmac.session import new_run_dir
from tarmac.sources import store
from tarmac.sources.tables import read_table

PREDICTED_BOARD = "site string, date date, airport string, flight_number string, ontime string, delayed string, delay int"
# Boards are stored by the day of the document that lists the flight; one after midnight has a later local date.
STORED_BOARD = PREDICTED_BOARD + ", flight_date date"


def distinct_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published boards without republished copies, with each flight's delay in minutes."""
    return TT.distinct_boards(read_table(spark, data_dir, "departure_boards"))


def attach_destination_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board rows with the destination's English name; unknown destinations drop out."""
    return TT.attach_destination_names(distinct_timetable(spark, data_dir), read_table(spark, data_dir, "airports"))


def possible_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted destination names of all published boards, for the search form."""
    return TT.possible_destinations(attach_destination_names(spark, data_dir))


def search_flights(spark: SparkSession, data_dir: str, day: _dt.date | None = None, hour: int = 8,
                   max_delay: int = 10, destinations: Sequence[str] | None = None) -> DataFrame:
    """Published flights of one day and hour expected less than ``max_delay`` minutes late."""
    board = distinct_timetable(spark, data_dir)
    day = day or read_table(spark, data_dir, "departure_boards").agg(F.max("date")).first()[0]
    return TT.search_flights(board, day, hour, max_delay, destinations)


def day_timetable(spark: SparkSession, data_dir: str, site: str | None = None, as_of: _dt.date | None = None,
                  day: str = "today") -> DataFrame:
    """One site's whole board for today or tomorrow (``day`` in any case, blanks ignored)."""
    board = distinct_timetable(spark, data_dir)
    which = day.strip().lower()
    if which not in ("today", "tomorrow"):
        raise ValueError("day must be 'today' or 'tomorrow'")
    if site is None:
        site = (board.groupBy("site").count()
                     .orderBy(F.desc("count"), F.asc("site")).first()["site"])
    if as_of is None:
        as_of = board.agg(F.max("date")).first()[0] - _dt.timedelta(days=1)
    date = as_of + _dt.timedelta(days=1 if which == "tomorrow" else 0)
    return TT.day_timetable(board, site, date)


def published_board_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the published delay predictions against the flights' real delays, per site and day."""
    return TT.board_accuracy(distinct_timetable(spark, data_dir), latest_live_listings(spark, data_dir))


def scheduled_flights(spark: SparkSession, data_dir: str, days: Sequence[_dt.date]) -> DataFrame:
    """Scheduled live flights of ``days``: latest document, one listing per departure.

    Other days' documents are left out first: they may list the same departures.
    """
    documents = read_table(spark, data_dir, "live_flights").filter(F.col("flight_date").isin(list(days)))
    latest = FL.latest_documents(FL.flatten_live(documents, read_table(spark, data_dir, "sites")))
    return FL.filter_status(FL.dedupe_live(latest), FL.LIVE_SCHEDULED)


def predict_boards(flights: DataFrame, forecast: DataFrame, saved: M.SavedModel) -> DataFrame:
    """Predicted boards: flights meet the forecast of their origin's local hour, are encoded and scored."""
    x = with_local_hour(flights).join(
        forecast.withColumnRenamed("site", "dep_ap_iata_code").drop("valid_utc"),
        ["dep_ap_iata_code", "date", "time"], "inner")
    x = x.withColumn("month", F.month("date").cast("long")).withColumn("day_of_week", iso_weekday("date"))
    matrix = M.encode_model_matrix(x, saved.thresholds, label=False,
                                   carry=["site", "date", "flight_date", "arr_ap_iata_code", "flight_iata_number", "dep_scheduled"])
    scored = saved.score(matrix).withColumnRenamed("predicted_delay", "delay")
    return FL.clock_labels(scored, "dep_scheduled", "delay").select(
        "site", "date", F.col("arr_ap_iata_code").alias("airport"),
        F.col("flight_iata_number").alias("flight_number"), "ontime", "delayed", "delay", "flight_date")


def predict_departure_boards(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None,
                             model_dir: str | None = None, version: int | None = None,
                             boards_dir: str | None = None) -> DataFrame:
    """Publish predicted boards for ``as_of`` and the day after, replacing only those two days.

    A day without scheduled flights loses the board it had.

    The model is loaded from ``model_dir`` (pinned ``version`` or latest);
    without a ``model_dir`` one is trained on the stored features and saved first.
    """
    as_of = as_of or latest_flight_date(spark, data_dir)
    if model_dir is None:
        model_dir = new_run_dir(spark, "models")
        thresholds, matrix = model_inputs(spark, data_dir)
        fit = M.fit_delay_model(matrix.filter(F.col("split").isin("train", "validation")).select(*MATRIX_COLUMNS))
        M.save_model(spark, fit, model_dir, thresholds, M.BoostParams())
    saved = M.load_model(spark, model_dir, version)
    days = [as_of, as_of + _dt.timedelta(days=1)]
    forecast = WE.hourly_weather_from_forecast(read_table(spark, data_dir, "weather_points"),
                                               read_table(spark, data_dir, "sites"))
    boards = predict_boards(scheduled_flights(spark, data_dir, days), forecast, saved)
    boards_dir = boards_dir or new_run_dir(spark, "boards")
    schema = T.StructType.fromDDL(STORED_BOARD)
    store.replace_partitions(boards.unionByName(store.day_markers(spark, days, schema)), boards_dir, ["flight_date"], schema)
    return published_boards(spark, boards_dir, days)


def published_boards(spark: SparkSession, boards_dir: str, days: Sequence[_dt.date]) -> DataFrame:
    """The stored boards of ``days``."""
    return store.read_store(spark, boards_dir, T.StructType.fromDDL(STORED_BOARD),
                            columns=T.StructType.fromDDL(PREDICTED_BOARD).fieldNames(),
                            where=F.col("flight_date").isin(list(days)) & F.col("site").isNotNull())
