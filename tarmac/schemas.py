"""Declared schemas of every landed table and of the tables the jobs write.

Sources are always read with these schemas, never inferred, so a malformed
file fails fast instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AIRPORTS = _struct(("code", S), ("name", S))

SITES = _struct(
    ("site", S), ("tz", S), ("lat_min", D), ("lat_max", D), ("lon_min", D), ("lon_max", D)
)

# One entry of an archive day document (``data[]``), keyed by the document.
ARCHIVE_ENTRY = _struct(
    ("status", S),
    ("departure", _struct(("iataCode", S), ("delay", L), ("scheduledTime", S),
                          ("terminal", S), ("gate", S))),
    ("arrival", _struct(("iataCode", S), ("scheduledTime", S))),
    ("airline", _struct(("iataCode", S))),
    ("flight", _struct(("iataNumber", S))),
)
ARCHIVE_FLIGHTS = T.StructType(
    [T.StructField("site", S), T.StructField("flight_date", T.DateType()),
     T.StructField("doc_pos", I)] + ARCHIVE_ENTRY.fields
)
ARCHIVE_DOCUMENT = _struct(("data", T.ArrayType(ARCHIVE_ENTRY)))

# One entry of a live day document (``flights[]``), keyed by the document fetch.
LIVE_ENTRY = _struct(
    ("flightId", S), ("arrivalAirportEnglish", S), ("arrivalTime", S),
    ("departureTime", _struct(("scheduledUtc", S), ("actualUtc", S))),
    ("locationAndStatus", _struct(("flightLegStatusEnglish", S), ("terminal", S), ("gate", S))),
    ("flightLegIdentifier", _struct(("departureAirportIata", S), ("arrivalAirportIata", S))),
    ("airlineOperator", _struct(("iata", S))),
)
LIVE_FLIGHTS = T.StructType(
    [T.StructField("site", S), T.StructField("flight_date", T.DateType()),
     T.StructField("fetched_at", T.TimestampType()), T.StructField("doc_pos", I)]
    + LIVE_ENTRY.fields
)
LIVE_DOCUMENT = _struct(("flights", T.ArrayType(LIVE_ENTRY)))

POINT_SERIES = T.ArrayType(_struct(
    ("validTime", S),
    ("parameters", T.ArrayType(_struct(("name", S), ("values", T.ArrayType(D))))),
))
WEATHER_POINTS = _struct(
    ("site", S), ("kind", S), ("approved_time", S), ("fetched_at", T.TimestampType()),
    ("timeSeries", POINT_SERIES),
)

GRID_CELLS = _struct(
    ("valid_utc", T.TimestampType()), ("variable", S), ("cell_idx", L),
    ("lat", D), ("lon", D), ("value", D),
)

FEATURE_KEY = ["date", "time", "dep_ap_iata_code", "arr_ap_iata_code", "flight_iata_number"]

FEATURES = _struct(
    ("status", S), ("dep_ap_iata_code", S), ("dep_delay", L), ("dep_ap_terminal", L),
    ("dep_ap_gate", S), ("arr_ap_iata_code", S), ("airline_iata_code", S),
    ("flight_iata_number", S), ("flight_within_60min", L), ("date", T.DateType()),
    ("time", L), ("month", L), ("trip_time", L), ("day_of_week", L),
    ("temperature", D), ("visibility", D), ("pressure", I), ("humidity", I),
    ("gusts_wind", D), ("wind_speed", D), ("wind_dir", S), ("total_cloud", I),
    ("low_cloud", I), ("medium_cloud", I), ("high_cloud", I), ("sort_prep", I),
)
FEATURE_COLUMNS = FEATURES.fieldNames()

MODEL_RUNS = _struct(
    ("timestamp", T.TimestampType()), ("dataset_size", L), ("mae", D), ("mse", D)
)

DEPARTURE_BOARDS = _struct(
    ("site", S), ("date", T.DateType()), ("airport", S), ("flight_number", S),
    ("ontime", S), ("delayed", S),
)

LANDED_FILES = _struct(
    ("feed", S), ("site", S), ("slot", S), ("landed_at", T.TimestampType()), ("n_bytes", L)
)

SCORING_RUNS = _struct(("run_id", L), ("site", S), ("scored_at", T.TimestampType()), ("as_of", T.DateType()))

# Departure files as downloaded, with the JSON text in ``body``.
DEPARTURE_DOCUMENTS = _struct(
    ("file", S), ("feed", S), ("site", S), ("flight_date", T.DateType()), ("landed_at", T.TimestampType()), ("body", S)
)

TABLES: dict[str, T.StructType] = {
    "airports": AIRPORTS,
    "sites": SITES,
    "archive_flights": ARCHIVE_FLIGHTS,
    "live_flights": LIVE_FLIGHTS,
    "weather_points": WEATHER_POINTS,
    "grid_cells": GRID_CELLS,
    "feature_store": FEATURES,
    "model_runs": MODEL_RUNS,
    "departure_boards": DEPARTURE_BOARDS,
    "landed_files": LANDED_FILES,
    "scoring_runs": SCORING_RUNS,
    "departure_documents": DEPARTURE_DOCUMENTS,
}

# Flat departure rows shared by both feeds after flattening.
FLAT_ARCHIVE = _struct(
    ("site", S), ("flight_date", T.DateType()), ("doc_pos", I), ("status", S),
    ("dep_ap_iata_code", S), ("dep_delay", L), ("dep_scheduled", T.TimestampNTZType()),
    ("dep_ap_terminal", L), ("dep_ap_gate", S), ("arr_scheduled", T.TimestampNTZType()),
    ("arr_ap_iata_code", S), ("airline_iata_code", S), ("flight_iata_number", S),
)
