"""Departure-board operators: distinct boards, names, search, day boards and destination lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.timeops import hhmm_minutes
from tarmac.operators.common import checked_broadcast, dense_position

MINUTES_PER_DAY = 1440
BOARD_COLUMNS = ["site", "date", "airport", "flight_number", "ontime", "delayed"]


def distinct_boards(boards: DataFrame) -> DataFrame:
    """Published boards without republished copies, with the delay in minutes (wraps at midnight)."""
    delay = F.pmod(hhmm_minutes("delayed") - hhmm_minutes("ontime"), F.lit(MINUTES_PER_DAY))
    return boards.select(*BOARD_COLUMNS).distinct().withColumn("delay", delay.cast("int"))


def attach_destination_names(board: DataFrame, airports: DataFrame) -> DataFrame:
    """Board rows with the destination's English name; unknown destinations drop out."""
    names = checked_broadcast(airports.select(F.lower("code").alias("airport"), "name"))
    return (board.join(names, "airport", "inner")
                 .select("site", "date", "airport", "name", "flight_number", "ontime",
                         "delayed", "delay"))


def search_flights(board: DataFrame, day, hour: int = 8, max_delay: int = 10,
                   destinations: Sequence[str] | None = None) -> DataFrame:
    """Flights of ``day`` scheduled in ``hour`` with delay strictly below ``max_delay``.

    ``destinations`` are codes compared case-insensitively; ``None`` means all.
    """
    x = board.filter((F.col("date") == F.lit(day))
                     & (F.split("ontime", ":").getItem(0).try_cast("int") == F.lit(int(hour)))
                     & (F.col("delay") < F.lit(int(max_delay))))
    if destinations:
        x = x.filter(F.lower("airport").isin([d.lower() for d in destinations]))
    return x.select("site", "airport", "flight_number", "ontime", "delayed", "delay")


def day_timetable(board: DataFrame, site: str, day) -> DataFrame:
    """A whole day's board of one site, without the site and date columns."""
    return (board.filter((F.col("site") == F.lit(site)) & (F.col("date") == F.lit(day)))
                 .select("airport", "flight_number", "ontime", "delayed"))


def possible_destinations(named: DataFrame) -> DataFrame:
    """Sorted distinct destination names; bounded by the airport dimension."""
    names = named.select("name").distinct()
    return dense_position(names, [F.col("name")]).select("position", "name")


def airport_dimension(live_raw: DataFrame) -> DataFrame:
    """Destination codes and English names as the live feed reports them, sorted by name.

    Names keep their exact spelling, so case or trailing-blank variants are
    separate pairs; the result is bounded by codes times spelling variants.
    """
    pairs = (live_raw.select(F.lower("flightLegIdentifier.arrivalAirportIata").alias("code"),
                             F.col("arrivalAirportEnglish").alias("name"))
                     .filter(F.col("code").isNotNull() & F.col("name").isNotNull())
                     .distinct())
    return dense_position(pairs, [F.col("name"), F.col("code")]).select("position", "code", "name")


def board_accuracy(board: DataFrame, listings: DataFrame) -> DataFrame:
    """Per site and day, how far the published delays were from those of the flights that departed.

    ``board`` comes from :func:`distinct_boards`, ``listings`` are each day's
    latest. A published delay of half a day or more means an early departure.
    Flights without a number can't be matched and are left out.
    """
    early = F.col("delay") >= MINUTES_PER_DAY // 2
    predicted = board.filter("flight_number != '0'").select(
        "site", "date", "airport", "flight_number", F.when(early, F.col("delay") - MINUTES_PER_DAY).otherwise(F.col("delay")).alias("predicted"))
    departed = listings.filter("status = 'departed' AND sched_utc IS NOT NULL AND dep_delay IS NOT NULL")
    actual = departed.groupBy("site", F.col("flight_date").alias("date"), F.col("arr_ap_iata_code").alias("airport"),
                              F.col("flight_iata_number").alias("flight_number")).agg(
        F.min_by("dep_delay", F.struct("sched_utc", "doc_pos")).alias("actual"))
    error = F.col("predicted") - F.col("actual")
    return predicted.join(actual, ["site", "date", "airport", "flight_number"], "left").groupBy("site", "date").agg(
        F.count(F.lit(1)).alias("predictions"), F.count("actual").alias("matched"),
        F.avg(F.abs(error)).alias("mae"), F.avg(error * error).alias("mse"), F.avg(error).alias("bias"))
