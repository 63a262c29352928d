"""Model laws: beats the mean on a planted signal, survives save and load, scores rows independently."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.functions.encoding import MODEL_FEATURES
from tarmac.operators import model as M

FEW = M.BoostParams(num_trees=5, max_depth=3)


@pytest.fixture(scope="module")
def planted(spark):
    """Encoded rows whose delay is 15 minutes longer in snow and at night, plus noise."""
    df = spark.range(3000).select("id",
        *[F.when(F.rand(i) < 0.3, 1).otherwise(0).cast("int").alias(c) for i, c in enumerate(MODEL_FEATURES)])
    df = df.withColumn("temperature", (F.rand(99) * 30 - 10).cast("int"))
    df = df.withColumn("dep_delay", (F.col("snow") * 15 + F.col("night") * 15 + F.rand(5) * 4).cast("int"))
    return M.assign_split(df, 1).cache()


def test_model_beats_mean_predictor(planted):
    train, test = planted.filter("split != 'test'"), planted.filter("split = 'test'")
    model = M.fit_delay_model(train, FEW)
    mae = M.regression_metrics(M.predict(model, test)).first()["mae"]
    mean = train.agg(F.avg("dep_delay")).first()[0]
    assert mae < M.mean_predictor_metrics(test, mean).first()["mae"]


def test_saved_model_scores_identically_and_checks_schema(spark, planted, scratch):
    model = M.fit_delay_model(planted, FEW)
    before = M.score_delays(model, planted).select("id", "predicted_delay")
    root = os.path.join(scratch, "models")
    v1 = M.save_model(spark, model, root, M.Thresholds(1.0, 2.0), FEW)
    v2 = M.save_model(spark, model, root, M.Thresholds(3.0, 4.0), FEW)
    assert (v1, v2) == (1, 2) and M.model_versions(spark, root) == [1, 2]
    assert M.load_model(spark, root).version == 2
    pinned = M.load_model(spark, root, 1)
    assert pinned.thresholds == M.Thresholds(1.0, 2.0)
    after = pinned.score(planted).select("id", "predicted_delay")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    with pytest.raises(ValueError):
        pinned.score(planted.withColumn("month", F.col("month").cast("double")))


def test_prediction_does_not_depend_on_batch(planted):
    model = M.fit_delay_model(planted, FEW)
    whole = M.score_delays(model, planted).filter("id < 50").select("id", "predicted_delay")
    part = M.score_delays(model, planted.filter("id < 50").repartition(3)).select("id", "predicted_delay")
    assert whole.exceptAll(part).count() == 0


def test_early_stopping_law(planted):
    train, valid = planted.filter("split = 'train'"), planted.filter("split = 'validation'")
    rounds = M.early_stopping_rounds(train, valid, M.BoostParams(max_depth=2, step_size=0.9), patience=3,
                                     max_rounds=40, first_fit=8)
    best = min(rounds, key=lambda r: (r[1], r[0]))[0]
    assert rounds[-1][0] == best + 3 or rounds[-1][0] == 40


def test_rank_candidates_shares_ties(spark):
    scores = spark.createDataFrame([(3, 3, 0.1, 0.8, 0, 1.0), (3, 3, 0.1, 0.8, 1, 3.0),
                                    (8, 3, 0.1, 0.8, 0, 2.0), (8, 3, 0.1, 0.8, 1, 2.0),
                                    (13, 3, 0.1, 0.8, 0, 5.0), (13, 3, 0.1, 0.8, 1, 5.0)],
                                   "num_trees int, max_depth int, step_size double, subsample double, fold int, rmse double")
    ranked = {r.num_trees: (r["rank"], r.std_rmse) for r in M.rank_candidates(scores).collect()}
    assert ranked[3][0] == ranked[8][0] == 1 and ranked[13][0] == 3
    assert ranked[3][1] == pytest.approx(1.0)
