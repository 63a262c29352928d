"""Checks of stored features, forecasts seen from the past, and what a model relies on."""

import datetime as dt

from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import features as FE
from tarmac.operators import model as M
from tarmac.operators.flights import PAST_GROUPS, past_delays
from tarmac.operators.profiling import model_rows
from tarmac.operators.validation import count_broken_rules, with_broken_rules
from tarmac.sources.tables import read_table


def row(**changes):
    """A feature row made up for these tests, which breaks no rule."""
    day = dt.date(2024, 5, 6)
    good = dict(status="departed", dep_ap_iata_code="aaa", dep_delay=3, dep_ap_terminal=1, dep_ap_gate="0", arr_ap_iata_code="bbb", airline_iata_code="x1",
                flight_iata_number="x11", flight_within_60min=1, date=day, time=9, month=5, trip_time=60, day_of_week=1, temperature=1.0, visibility=9.0,
                pressure=4, humidity=3, gusts_wind=2.0, wind_speed=1.0, wind_dir="W", total_cloud=0, low_cloud=0, medium_cloud=0, high_cloud=0, sort_prep=0)
    return tuple((good | changes)[c] for c in schemas.FEATURE_COLUMNS)


def test_rows_name_the_rules_they_break(spark):
    nan = float("nan")
    rows = [row(), row(), row(time=24, month=6), row(time=8, visibility=nan, wind_dir=None), row(time=7, wind_dir="w", visibility=-1.0),
            row(time=6, temperature=nan), row(time=6, temperature=nan), row(time=5, temperature=None), row(time=5, temperature=2.0), row(time=4, airline_iata_code="X1")]
    checked = with_broken_rules(spark.createDataFrame(rows, schemas.FEATURES))
    got = sorted((r["time"], sorted(r["broken_rules"])) for r in checked.collect())
    assert got == [(4, ["airline_iata_code"]), (5, ["key"]), (5, ["key"]), (6, []), (6, []), (7, ["visibility", "wind_dir"]), (8, []), (9, []), (9, []),
                   (24, ["month", "time"])]
    once = {r["rule"]: (r["missing"], r["broken"]) for r in count_broken_rules(checked).collect()}
    assert once["visibility"] == (1, 1) and once["key"] == (0, 2) and once["humidity"] == (0, 0)
    twice = count_broken_rules(with_broken_rules(spark.createDataFrame(rows + rows, schemas.FEATURES)))
    assert {r["rule"]: (r["missing"], r["broken"]) for r in twice.collect()} == {k: (2 * m, 2 * b) for k, (m, b) in once.items()}


def test_later_documents_change_only_the_delay(spark, odd):
    runs, live, points, sites = (read_table(spark, odd, t) for t in ("scoring_runs", "live_flights", "weather_points", "sites"))
    busiest = FE.forecast_features(runs, live, points, sites).groupBy("run_id").count().orderBy(F.desc("count"), "run_id").first()
    one = runs.filter(F.col("run_id") == busiest["run_id"])
    run = one.first()
    then = F.col("fetched_at") <= F.lit(run["scored_at"])
    whole = FE.forecast_features(one, live, points, sites).drop("dep_delay")
    known = FE.forecast_features(one, live.filter(then), points.filter(then), sites).drop("dep_delay")
    assert whole.count() and whole.exceptAll(known).isEmpty() and known.exceptAll(whole).isEmpty()


def test_past_delays_wait_for_the_lag(spark):
    times = [("2024-05-01", 10), ("2024-05-02", 20), ("2024-05-03", 30), ("2024-05-07", 40)]
    flights = spark.createDataFrame([("aaa", d, "bbb", "x1", "0", n) for d, n in times],
                                    "dep_ap_iata_code string, day string, arr_ap_iata_code string, airline_iata_code string, flight_iata_number string, dep_delay bigint")
    flights = flights.withColumn("dep_scheduled", F.col("day").cast("timestamp_ntz"))
    got = past_delays(flights).orderBy("dep_scheduled").select("site_flights", "site_delay", "airline_delay", "number_flights", "number_delay").collect()
    assert [tuple(r) for r in got] == [(0, None, None, 0, None), (0, None, None, 0, None), (1, 10.0, 10.0, 0, None), (3, 20.0, 20.0, 0, None)]


def test_past_delays_meet_departures_in_one_shuffle(spark):
    # Made up: missing codes equal each other, "0" is unknown, rows repeat and one has no time.
    rows = [(a, d, b, c, n, late) for d, late in (("2024-05-01", 10), ("2024-05-02", 20), ("2024-05-04", 60), (None, 5))
            for a, b, c, n in (("aaa", "bbb", "x1", "x11"), ("aaa", "bbb", "x1", "x11"), ("aaa", None, None, None), (None, "bbb", "0", "0"))]
    names = ["dep_ap_iata_code", "day", "arr_ap_iata_code", "airline_iata_code", "flight_iata_number", "dep_delay"]
    flights = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'dep_delay' else 'string'}" for c in names))
    found = past_delays(flights.withColumn("dep_scheduled", F.col("day").cast("timestamp_ntz")))
    got = found.filter("dep_scheduled IS NOT NULL").withColumn("day", F.to_date("dep_scheduled").cast("string")).drop("dep_scheduled")

    def past(own, shared):
        i = names.index(shared)
        if i > 2 and own[i] == "0":
            return 0, None
        late = [r[5] for r in rows if (r[0], r[i]) == (own[0], own[i]) and (r[1] is None or int(r[1][-2:]) <= int(own[1][-2:]) - 2)]
        return len(late), sum(late) / len(late) if late else None

    groups = ["dep_ap_iata_code", "arr_ap_iata_code", "airline_iata_code", "flight_iata_number"]
    wanted = [(r[0], r[2], *[x for g in groups for x in past(r, g)], r[1]) for r in rows if r[1]]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, wanted))
    assert found.filter("dep_scheduled IS NULL AND site_flights = 0 AND site_delay IS NULL").count() == 4
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 2 * len(PAST_GROUPS) + 1


def test_flights_meet_the_weather_once(spark, odd):
    archive, grid, sites = (read_table(spark, odd, t) for t in ("archive_flights", "grid_cells", "sites"))
    # Made up: flights without an origin or with one that has no weather, each listed twice.
    lost = [archive.limit(3).withColumn("departure", F.col("departure").withField("iataCode", F.lit(c).cast("string"))) for c in (None, "zzz")]
    archive = archive.unionByName(lost[0]).unionByName(lost[0]).unionByName(lost[1]).unionByName(lost[1]).withColumn("status", F.lit("active"))
    kept = []
    features, unmatched = FE.history_features(archive, grid, sites, lambda rows: kept.append(rows.localCheckpoint()) or kept[0])
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (features, unmatched)]
    assert len(kept) == 1 and not any(word in plan for plan in plans for word in ("Join", "Window"))
    flights = FE.with_local_hour(FE.departed_archive(archive))
    hours = FE.weather_by_origin(FE.grid_hourly(grid, sites)).select(*FE.JOIN_KEYS)
    wanted = flights.join(hours, FE.JOIN_KEYS, "left_anti").select(*unmatched.columns)
    assert not unmatched.filter("dep_ap_iata_code IS NULL").isEmpty() and not unmatched.filter("dep_ap_iata_code = 'zzz'").isEmpty()
    assert unmatched.exceptAll(wanted).isEmpty() and wanted.exceptAll(unmatched).isEmpty()
    assert features.count() == flights.join(hours, FE.JOIN_KEYS).count() > 0


def test_model_relies_on_what_it_learned_from(spark, small, monkeypatch):
    monkeypatch.setattr(M, "SHUFFLED_ROWS", 200)
    # Made up: the delay follows the hour alone, and one column has a single value.
    rows = model_rows(read_table(spark, small, "feature_store")).withColumn("dep_delay", F.when(F.col("time") < 12, 0).otherwise(50).cast("long"))
    rows = rows.withColumn("low_cloud", F.lit(3)).cache()
    thresholds = M.fit_thresholds(rows)
    model = M.fit_delay_model(M.encode_model_matrix(rows, thresholds), M.BoostParams(num_trees=3, max_depth=3))
    found = {r["factor"]: r for r in M.factor_importance(model, thresholds, rows).collect()}
    rows.unpersist()
    assert set(found) == set(M.INPUT_COLUMNS) and len({r["mae"] for r in found.values()}) == 1
    assert found["time"]["rank"] == 1 and found["time"]["importance"] > 5
    assert found["low_cloud"]["importance"] == 0
