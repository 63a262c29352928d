"""Boundary cases of the column operators and row operators, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import timeops as TO
from tarmac.functions import weather as W
from tarmac.operators import calendar as CA
from tarmac.operators import flights as FL
from tarmac.operators import model as M
from tarmac.operators import profiling as P
from tarmac.operators import timetable as TT
from tarmac.operators import weather as WE
from tarmac.session import checkpoint_dir

SITES = [("arn", "Europe/Stockholm", 59.0, 60.0, 17.0, 18.0)]


def sites(spark):
    return spark.createDataFrame(SITES, schemas.SITES)


def col_values(df, c):
    return [r[c] for r in df.collect()]


def test_humidity_classes(spark):
    df = spark.createDataFrame([(0.0,), (0.375,), (0.874,), (0.875,), (None,)], "h double")
    assert col_values(df.select(W.bin_humidity("h").alias("x")), "x") == [1, 2, 5, 6, None]


def test_cloud_eighths(spark):
    df = spark.createDataFrame([(0.0624,), (0.0625,), (0.5,), (0.9375,), (None,)], "f double")
    assert col_values(df.select(W.cloud_oktas("f").alias("x")), "x") == [0, 1, 4, 8, None]


def test_pressure_bins(spark):
    df = spark.createDataFrame([(960.0,), (981.25,), (1013.25,), (1048.75,), (None,)], "p double")
    assert col_values(df.select(W.bin_pressure("p").alias("x")), "x") == [1, 2, 4, 8, None]


def test_wind_from_components(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 1.0), (-1.0, 0.0), (1.0, -1.0), (0.0, 0.0), (None, 1.0)],
                               "u double, v double")
    got = col_values(df.select(W.wind_from_components("u", "v").alias("x")), "x")
    assert got == ["E", "N", "W", "SE", "E", None]


def test_wind_from_bearing(spark):
    df = spark.createDataFrame([(0.0,), (45.0,), (90.0,), (180.0,), (None,)], "wd double")
    assert col_values(df.select(W.wind_from_bearing("wd").alias("x")), "x") == ["S", "SW", "W", "N", None]


def test_departure_delay_minutes(spark):
    base = dt.datetime(2024, 5, 4, 8, 15)
    rows = [(base, base + dt.timedelta(seconds=s)) for s in (-120, 0, 1, 60, 61)] + [(base, None)]
    df = spark.createDataFrame(rows, "s timestamp, a timestamp")
    assert col_values(df.select(TO.delay_minutes("s", "a").alias("x")), "x") == [0, 0, 1, 1, 2, None]


def test_local_time_across_spring_change(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 31, 0, 30),), (dt.datetime(2024, 3, 31, 1, 30),)], "t timestamp")
    got = col_values(df.select(TO.hhmm(TO.to_local("t", F.lit("Europe/Stockholm"))).alias("x")), "x")
    assert got == ["01:30", "03:30"]


def test_weekday_monday_first(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2023, 1, 1),)], "d date")
    assert col_values(df.select(TO.iso_weekday("d").alias("x")), "x") == [1, 7]


def test_clock_labels_wrap_midnight(spark):
    rows = [(dt.datetime(2024, 1, 1, 23, 50), 19), (dt.datetime(2024, 1, 1, 10, 30), 75),
            (dt.datetime(2024, 1, 1, 10, 30), -5)]
    df = FL.clock_labels(spark.createDataFrame(rows, "dep_scheduled timestamp_ntz, dep_delay int"))
    assert [(r.ontime, r.delayed) for r in df.collect()] == [("23:50", "00:09"), ("10:30", "11:45"), ("10:30", "10:25")]


def test_density_examples(spark):
    day = dt.datetime(2024, 5, 4)
    times = [day.replace(hour=10), day.replace(hour=10, minute=29), day.replace(hour=10, minute=30)]
    df = spark.createDataFrame([("arn", t) for t in times], "dep_ap_iata_code string, dep_scheduled timestamp_ntz")
    got = FL.flights_within(df).orderBy("dep_scheduled").collect()
    assert [r.flight_within_60min for r in got] == [2, 3, 2]
    crowd = spark.createDataFrame([("arn", day.replace(hour=23, minute=59, second=s)) for s in range(60)],
                                  "dep_ap_iata_code string, dep_scheduled timestamp_ntz")
    assert {r.flight_within_60min for r in FL.flights_within(crowd).collect()} == {60}


def test_localize_keeps_earlier_hour_on_autumn_change(spark):
    rows = [("arn", dt.datetime(2023, 10, 29, 0, 0)), ("arn", dt.datetime(2023, 10, 29, 1, 0))]
    df = spark.createDataFrame(rows, "site string, valid_utc timestamp")
    got = WE.localize_hours(df, sites(spark)).collect()
    assert len(got) == 1 and got[0].time == 2 and got[0].valid_utc == dt.datetime(2023, 10, 29, 0, 0)


def test_spine_on_clock_changes(spark):
    days = spark.createDataFrame([("arn", dt.date(2024, 3, 31)), ("arn", dt.date(2024, 10, 27))], "site string, date date")
    spine = CA.local_day_spine(days, sites(spark))
    spring = [r.time for r in spine.filter(F.col("date") == dt.date(2024, 3, 31)).collect()]
    autumn = spine.filter(F.col("date") == dt.date(2024, 10, 27))
    assert len(spring) == 23 and 2 not in spring
    assert autumn.count() == 24
    repeated = autumn.filter(F.col("time") == 2).first()
    assert repeated.valid_utc == dt.datetime(2024, 10, 27, 0, 0) and repeated.slot == "2024102700"


def _archive(spark, entries):
    rows = [("arn", dt.date(2024, 5, 4), i, *e) for i, e in enumerate(entries)]
    return spark.createDataFrame(rows, schemas.ARCHIVE_FLIGHTS)


def test_flatten_archive_defaults(spark):
    raw = _archive(spark, [
        ("active", ("arn", None, "2024-05-04T10:15:00.000", None, None), ("lla", None), ("", ), (None,)),
        ("active", ("arn", 5, "2024-05-04T11:15:00.000", "Terminal 2 (gates F1-F38)", "F3"), ("lla", "x"),
         ("sk",), ("sk1",)),
    ])
    a, b = FL.flatten_archive(raw).orderBy("doc_pos").collect()
    assert (a.dep_delay, a.dep_ap_terminal, a.dep_ap_gate, a.airline_iata_code, a.flight_iata_number) == (0, 0, "0", "0", "0")
    assert a.arr_scheduled is None and a.dep_scheduled == dt.datetime(2024, 5, 4, 10, 15)
    assert (b.dep_delay, b.dep_ap_terminal, b.arr_scheduled) == (5, 2, None)


def test_dedupe_before_status_filter(spark):
    sched = "2024-05-04T10:15:00.000"
    raw = _archive(spark, [
        ("cancelled", ("arn", 0, sched, "1", "A"), ("lla", None), ("sk",), ("sk1",)),
        ("active", ("arn", 0, sched, "1", "A"), ("lla", None), ("dy",), ("dy1",)),
    ])
    departed = FL.filter_status(FL.dedupe_codeshares(FL.flatten_archive(raw)), FL.ARCHIVE_DEPARTED)
    assert departed.count() == 0


def test_live_terminal_and_arrival_default(spark):
    fetched = dt.datetime(2024, 5, 4, 12, 0)
    rows = [("arn", dt.date(2024, 5, 4), fetched, 0, "SK1", "Luleå", None, ("2024-05-04T08:15:00Z", None),
             ("Departed", "T5", None), ("ARN", "LLA"), ("SK",)),
            ("arn", dt.date(2024, 5, 4), fetched, 1, None, "Luleå", "2024-05-04T09:15:00Z",
             ("2024-05-04T08:20:00Z", "2024-05-04T08:21:01Z"), ("Departed", None, "G1"), ("ARN", "LLA"), (None,))]
    flat = FL.flatten_live(spark.createDataFrame(rows, schemas.LIVE_FLIGHTS), sites(spark)).orderBy("doc_pos").collect()
    assert flat[0].dep_ap_terminal == 5 and flat[1].dep_ap_terminal == 0
    assert flat[0].arr_scheduled == flat[0].dep_scheduled == dt.datetime(2024, 5, 4, 10, 15)
    assert flat[0].dep_delay is None and flat[1].dep_delay == 2
    assert (flat[1].airline_iata_code, flat[1].flight_iata_number, flat[0].dep_ap_gate) == ("0", "0", "0")
    assert flat[0].status == "departed" and flat[0].dep_ap_iata_code == "arn"


def test_point_series_first_parameter_and_missing_hour(spark):
    # A made-up point document: one hour missing, one repeated hour, one repeated parameter.
    series = [
        ("2024-05-04T10:00:00Z", [("t", [1.0]), ("t", [9.0]), ("ws", [float("nan")])]),
        ("2024-05-04T12:00:00Z", [("t", [3.0])]),
        ("2024-05-04T12:00:00Z", [("t", [7.0])]),
    ]
    doc = spark.createDataFrame([("arn", "analysis", "2024-05-04T12:10:00Z", dt.datetime(2024, 5, 4, 12, 20), series)],
                                schemas.WEATHER_POINTS)
    rows = WE.pivot_point_series(doc).orderBy("valid_utc").collect()
    assert [(r.valid_utc.hour, r.temperature) for r in rows] == [(10, 1.0), (12, 3.0)]
    assert rows[0].wind_speed is None and rows[0].visibility is None


def test_model_rows_delay_limit(spark):
    df = spark.createDataFrame([(62,), (63,), (None,)], "dep_delay bigint")
    assert sorted(col_values(P.profile_rows(df, 62), "dep_delay"), key=lambda x: (x is None, x)) == [62, None]
    assert col_values(P.model_rows(df), "dep_delay") == [62]


def test_thresholds_interpolate(spark):
    df = spark.createDataFrame([(float(v), float(v)) for v in range(1, 9)], "visibility double, gusts_wind double")
    row = P.quantile_thresholds(df).first()
    assert row.visibility_threshold == pytest.approx(1.875) and row.gusts_threshold == pytest.approx(6.95)


def test_temperature_flags_then_truncation(spark):
    rows = [(t, "sk", "lla") for t in (-0.9, 0.5, 20.7)]
    df = spark.createDataFrame(rows, "temperature double, airline_iata_code string, arr_ap_iata_code string")
    for c, v in [("dep_delay", 1), ("month", 6), ("wind_dir", "SE"), ("visibility", 10.0), ("gusts_wind", 1.0),
                 ("sort_prep", 0), ("day_of_week", 3), ("low_cloud", 0), ("time", 8)]:
        df = df.withColumn(c, F.lit(v))
    m = M.encode_model_matrix(df, M.Thresholds(5.0, 5.0)).collect()
    assert [(r.below_zero, r.over_twenty_degree, r.temperature) for r in m] == [(1, 0, 0), (0, 0, 0), (0, 1, 20)]
    assert all(r.local_flight == 1 for r in m)


def test_board_delay_and_search_across_midnight(spark):
    boards = spark.createDataFrame([("arn", dt.date(2024, 5, 4), "lla", "sk1", "23:50", "00:09"),
                                    ("arn", dt.date(2024, 5, 4), "lla", "sk1", "23:50", "00:09"),
                                    ("arn", dt.date(2024, 5, 4), "cph", "sk2", "23:10", "23:15")],
                                   schemas.DEPARTURE_BOARDS)
    board = TT.distinct_boards(boards)
    assert sorted(col_values(board, "delay")) == [5, 19]
    found = TT.search_flights(board, dt.date(2024, 5, 4), 23, 10).collect()
    assert [r.flight_number for r in found] == ["sk2"]
    assert TT.search_flights(board, dt.date(2024, 5, 4), 23, 30, ["LLA"]).count() == 1


def test_a_cluster_needs_a_shared_folder():
    class OnCluster:
        """Stands in for a session on a cluster without a checkpoint folder."""
        master, conf = "spark://head:7077", {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"}
        sparkContext = property(lambda self: self)

        def getCheckpointDir(self):
            return None

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(OnCluster())
