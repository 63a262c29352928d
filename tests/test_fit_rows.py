"""Fits on repeated rows: few weighted rows, no delay lost, the same errors as on single rows."""

import pytest
from pyspark.sql import functions as F

from tarmac.functions.encoding import MODEL_FEATURES
from tarmac.operators import model as M
from tarmac.operators.profiling import model_rows
from tarmac.plans import model as plans
from tarmac.sources.tables import read_table


def _repeated(spark, rows):
    """Rows with 50 combinations of features, and delays that follow the combination and a row's own number."""
    kind = F.pmod("id", F.lit(50))
    flags = {c: F.pmod(F.floor(kind / 2 ** i), F.lit(2)) if i < 6 else F.lit(0) for i, c in enumerate(MODEL_FEATURES)}
    delay = F.pmod(kind * 7, F.lit(30)) + F.pmod(F.xxhash64("id"), F.lit(9))
    return spark.range(rows).select(delay.cast("int").alias(M.LABEL), *[v.cast("int").alias(c) for c, v in flags.items()])


def test_fit_rows_do_not_grow_with_repeats(spark, monkeypatch):
    monkeypatch.setattr(M, "PORTIONS", 1000)
    for rows in (3000, 30_000):
        df = _repeated(spark, rows).withColumn("temperature", F.when(F.col("month") == 1, None).otherwise(F.col("temperature")))
        portions = M.weighted_portions(M.counted_rows(df), rows).cache()
        total = portions.agg(F.count("*"), F.sum("_weight"), F.sum(F.col("_weight") * F.col(M.LABEL)), F.max("_weight")).first()
        assert total[0] <= 1000 + 50 and total[3] <= rows / 1000
        assert total[1] == rows and total[2] == pytest.approx(df.agg(F.sum(M.LABEL)).first()[0])


def test_small_tables_are_fitted_row_by_row(spark):
    df = _repeated(spark, 500)
    portions = M.weighted_portions(M.counted_rows(df), 500)
    assert portions.filter("_weight != 1").isEmpty()
    assert sorted(map(tuple, portions.drop("_weight").collect())) == sorted(map(tuple, df.collect()))


def test_trees_on_portions_equal_trees_on_rows(spark, monkeypatch):
    df = _repeated(spark, 6000).cache()
    whole = M.BoostParams(num_trees=4, max_depth=4, subsample=1.0)
    errors = []
    for portions in (10_000, 100):
        monkeypatch.setattr(M, "PORTIONS", portions)
        model = M.fit_delay_model(df, whole)
        errors.append(M.regression_metrics(M.predict(model, df)).first())
        assert M.rmse_by_round(model, df)[-1] ** 2 == pytest.approx(errors[-1]["mse"])
    assert errors[0]["rows"] == 6000 and tuple(errors[0]) == pytest.approx(tuple(errors[1]))


def test_tuning_fits_shed_their_earlier_trees(spark, monkeypatch):
    fit, intervals = M.fit_delay_model, []
    monkeypatch.setattr(M, "fit_delay_model", lambda rows, params: intervals.append(params.checkpoint_interval) or fit(rows, params))
    scores = M.cross_validate(_repeated(spark, 300), [(3, 2, 0.1, 0.8)], folds=2)
    assert scores.count() == 2 and len(intervals) == 2 and all(0 < i < 5 for i in intervals)
    assert spark.sparkContext.getCheckpointDir()


def _scored_rows(monkeypatch):
    """The number of rows of each matrix that is scored from now on."""
    predict, scored = M.predict, []
    monkeypatch.setattr(M, "predict", lambda model, matrix: scored.append(matrix.count()) or predict(model, matrix))
    return scored


def _four_copies(spark, small, scratch):
    rows = read_table(spark, small, "feature_store")
    rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(4)))).drop("copy").write.parquet(f"{scratch}/feature_store.parquet")


def test_retraining_scores_repeated_rows_once(spark, small, scratch, monkeypatch):
    few = M.BoostParams(num_trees=3, max_depth=3)
    monkeypatch.setattr(M, "BoostParams", lambda: few)
    _four_copies(spark, small, scratch)
    scored = _scored_rows(monkeypatch)
    run = plans.retrain(spark, scratch).first()
    thresholds, matrix = plans.model_inputs(spark, scratch)
    test = matrix.filter("split = 'test'")
    assert run["dataset_size"] == matrix.count() and scored[0] <= test.count() / 4
    model = M.fit_delay_model(matrix.filter("split != 'test'"), few)
    single = test.select(M.LABEL, *MODEL_FEATURES)
    assert (run["mae"], run["mse"]) == pytest.approx(tuple(M.regression_metrics(M.predict(model, single)).first())[1:])


def test_training_scores_repeated_rows_once(spark, small, scratch, monkeypatch):
    fit, few = M.fit_delay_model, M.BoostParams(num_trees=3, max_depth=3)
    monkeypatch.setattr(M, "fit_delay_model", lambda rows, params: fit(rows, few))
    _four_copies(spark, small, scratch)
    scored = _scored_rows(monkeypatch)
    errors = {r["split"]: r for r in plans.train_delay_model(spark, scratch).collect()}
    sizes = {r["split"]: r["count"] for r in plans.split_dataset(spark, scratch).groupBy("split").count().collect()}
    assert {s: r["rows"] for s, r in errors.items()} == {s: sizes[s] for s in ("train", "test")}
    assert sum(scored) <= (sizes["train"] + sizes["test"]) / 4


def test_factor_importance_scores_each_combination_once(spark, small, monkeypatch):
    rows = model_rows(read_table(spark, small, "feature_store"))
    thresholds = M.fit_thresholds(rows)
    model = M.fit_delay_model(M.encode_model_matrix(rows, thresholds), M.BoostParams(num_trees=3, max_depth=3))
    scored = _scored_rows(monkeypatch)
    found = M.factor_importance(model, thresholds, rows).collect()
    assert len(found) == len(M.INPUT_COLUMNS) and sum(scored) < 6 * rows.count()
    errors = M.regression_metrics(M.predict(model, M.encode_model_matrix(rows, thresholds))).first()
    assert {r["mae"] for r in found} == {found[0]["mae"]} and found[0]["mae"] == pytest.approx(errors["mae"])
