"""Laws of the jobs without a fixed output: approximate quantiles, the run log, predicted boards."""

import datetime as dt
import os

from pyspark.sql import functions as F
from tarmac.functions.timeops import hhmm_minutes
from tarmac.operators import model as M
from tarmac.operators import profiling as P
from tarmac.plans import boards, model, profiling
from tarmac.sources.tables import read_table


def _rank_error(values, q, x):
    n = len(values)
    below = sum(1 for v in values if v < x)
    at_or_below = sum(1 for v in values if v <= x)
    target = q * (n - 1)
    return 0 if below <= target <= at_or_below else min(abs(below - target), abs(at_or_below - target)) / n


def test_approximate_quantiles_within_one_percent_rank(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    rows = P.profile_rows(read_table(spark, sf, "feature_store"), 62)
    approx = profiling.approx_quantile_thresholds(spark, sf).first()
    vis = sorted(r[0] for r in rows.select(P.numeric_value(rows, "visibility")).collect() if r[0] is not None)
    gust = sorted(r[0] for r in rows.select(P.numeric_value(rows, "gusts_wind")).collect() if r[0] is not None)
    assert _rank_error(vis, 0.125, approx.visibility_threshold) <= 0.01
    assert _rank_error(gust, 0.85, approx.gusts_threshold) <= 0.01
    summary = {r.column: r for r in profiling.approx_describe_feature_columns(spark, sf).collect()}
    temps = sorted(r[0] for r in P.profile_rows(read_table(spark, sf, "feature_store"))
                   .select(P.numeric_value(rows, "temperature")).collect() if r[0] is not None)
    for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        assert _rank_error(temps, q, summary["temperature"][name]) <= 0.01


def test_predicted_boards_labels_and_dates(spark, small, scratch):
    thresholds, matrix = model.model_inputs(spark, small)
    fit = M.fit_delay_model(matrix.select(*model.MATRIX_COLUMNS), M.BoostParams(num_trees=3, max_depth=3))
    models = os.path.join(scratch, "models")
    M.save_model(spark, fit, models, thresholds, M.BoostParams(num_trees=3, max_depth=3))
    as_of = read_table(spark, small, "live_flights").agg(F.max("flight_date")).first()[0]
    out = boards.predict_departure_boards(spark, small, as_of=as_of, model_dir=models,
                                          boards_dir=os.path.join(scratch, "boards"))
    rows = out.withColumn("gap", F.pmod(hhmm_minutes("delayed") - hhmm_minutes("ontime"), F.lit(1440))).collect()
    assert rows, "expected scheduled flights with forecast weather"
    assert all(r.gap == r.delay % 1440 for r in rows)


def test_boards_keep_flights_after_midnight_and_clear_emptied_days(spark, data_root, scratch):
    sf, day = os.path.join(data_root, "sf0.01"), dt.date(2024, 11, 1)
    thresholds, matrix = model.model_inputs(spark, sf)
    few = M.BoostParams(num_trees=2, max_depth=2)
    models, stored = os.path.join(scratch, "models"), os.path.join(scratch, "boards")
    M.save_model(spark, M.fit_delay_model(matrix.select(*model.MATRIX_COLUMNS), few), models, thresholds, few)
    first = boards.predict_departure_boards(spark, sf, day, models, boards_dir=stored)
    assert first.filter(F.col("date") == day + dt.timedelta(days=2)).count() == 2
    before = boards.published_boards(spark, stored, [day + dt.timedelta(days=1)]).count()

    # The same feed without the first day's documents.
    less = os.path.join(scratch, "less")
    os.makedirs(less)
    for table in ("sites", "weather_points"):
        os.symlink(os.path.join(sf, f"{table}.parquet"), os.path.join(less, f"{table}.parquet"))
    read_table(spark, sf, "live_flights").filter(F.col("flight_date") != day).write.parquet(os.path.join(less, "live_flights.parquet"))
    boards.predict_departure_boards(spark, less, day - dt.timedelta(days=1), models, boards_dir=stored)
    assert boards.published_boards(spark, stored, [day]).count() == 0
    assert boards.published_boards(spark, stored, [day + dt.timedelta(days=1)]).count() == before > 0


def test_interrupted_save_does_not_block_the_next(spark, small, scratch):
    thresholds, matrix = model.model_inputs(spark, small)
    few = M.BoostParams(num_trees=2, max_depth=2)
    fit = M.fit_delay_model(matrix.select(*model.MATRIX_COLUMNS), few)
    fit.save(os.path.join(scratch, "v1", "model"))  # what is left of a save without its last step
    assert M.save_model(spark, fit, scratch, thresholds, few) == 2
    assert M.load_model(spark, scratch).version == 2
    assert M.save_model(spark, fit, scratch, thresholds, few) == 3
