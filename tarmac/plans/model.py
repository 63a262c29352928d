"""Delay-model jobs: encoding, splitting, training, scoring, persistence, logging and tuning."""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions.encoding import MODEL_FEATURES
from tarmac.operators import model as M
from tarmac.operators.common import dense_position
from tarmac.operators.profiling import model_rows
from tarmac.session import new_run_dir
from tarmac.sources import store
from tarmac.sources.tables import read_table

KEY_COLUMNS = schemas.FEATURE_KEY
MATRIX_COLUMNS = [M.LABEL] + MODEL_FEATURES
# The settings documented as the best model, next to the nightly model's coded settings.
DOCUMENTED_BEST = M.BoostParams(num_trees=45, max_depth=15, step_size=0.05, subsample=0.85)


def model_inputs(spark: SparkSession, data_dir: str, seed: int = 42) -> tuple[M.Thresholds, DataFrame]:
    """Fitted thresholds, and model rows with their split, key columns and encoded features."""
    features = read_table(spark, data_dir, "feature_store")
    thresholds = M.fit_thresholds(features)
    rows = M.assign_split(model_rows(features), seed, columns=schemas.FEATURE_COLUMNS)
    matrix = M.encode_model_matrix(rows, thresholds, carry=KEY_COLUMNS + ["split"])
    return thresholds, matrix


def encode_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label and the twenty integer model features of every model row."""
    return model_inputs(spark, data_dir)[1].select(*MATRIX_COLUMNS)


def ordinal_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older thirteen-feature encoding with an ordinal wind direction."""
    return M.ordinal_model_matrix(read_table(spark, data_dir, "feature_store"))


def split_dataset(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train, validation or test for every model row, from its own values and the seed."""
    rows = model_rows(read_table(spark, data_dir, "feature_store"))
    return M.assign_split(rows, seed, columns=schemas.FEATURE_COLUMNS).select(*KEY_COLUMNS, "dep_delay", "split")


def delay_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of always predicting the mean delay: the bar a delay model must beat."""
    return M.mean_predictor_metrics(encode_model_matrix(spark, data_dir))


def _fit_on(matrix: DataFrame, splits: list[str], params: M.BoostParams = M.BoostParams()):
    return M.fit_delay_model(matrix.filter(F.col("split").isin(splits)), params)


def train_delay_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fit the nightly boosted trees on the train share; errors on train and test and the mean-predictor bar."""
    counted = M.counted_rows(model_inputs(spark, data_dir, seed)[1], "split").persist()
    try:
        model = _fit_on(counted, ["train"])
        label, n = F.col(M.LABEL), F.col("_weight")
        train_mean = counted.filter(F.col("split") == "train").agg(M.weighted_mean(label, n)).first()[0]
        scored = M.predict(model, counted.filter(F.col("split").isin("train", "test")))
        e = F.col("prediction") - label
        errors = scored.groupBy("split").agg(
            F.sum(n).alias("rows"), M.weighted_mean(F.abs(e), n).alias("mae"), M.weighted_mean(e * e, n).alias("mse"),
            M.weighted_mean(F.abs(label - F.lit(train_mean)), n).alias("baseline_mae"))
        return spark.createDataFrame(errors.collect(), errors.schema)
    finally:
        counted.unpersist()


def delay_factor_importance(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Which stored inputs the nightly model relies on: the error it gains on the test share when one is shuffled."""
    thresholds, matrix = model_inputs(spark, data_dir, seed)
    rows = M.assign_split(model_rows(read_table(spark, data_dir, "feature_store")), seed, columns=schemas.FEATURE_COLUMNS)
    return M.factor_importance(_fit_on(matrix, ["train"]), thresholds, rows.filter(F.col("split") == "test"), seed)


def train_with_early_stopping(spark: SparkSession, data_dir: str, seed: int = 42, patience: int = 10,
                              max_rounds: int = 200) -> DataFrame:
    """Validation RMSE per boosting round, stopping after ``patience`` rounds without a new minimum."""
    _, matrix = model_inputs(spark, data_dir, seed)
    rounds = M.early_stopping_rounds(matrix.filter(F.col("split") == "train").select(*MATRIX_COLUMNS),
                                     matrix.filter(F.col("split") == "validation").select(*MATRIX_COLUMNS),
                                     patience=patience, max_rounds=max_rounds)
    best = min(rounds, key=lambda r: (r[1], r[0]))[0]
    return spark.createDataFrame([(r, v, r == best) for r, v in rounds],
                                 "round int, validation_rmse double, chosen boolean")


def score_delays(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Whole-minute predicted delays of every model row, from a model fitted on the train share."""
    _, matrix = model_inputs(spark, data_dir, seed)
    model = _fit_on(matrix, ["train"])
    return M.score_delays(model, matrix).select(*KEY_COLUMNS, M.LABEL, "predicted_delay")


def score_with_saved_model(spark: SparkSession, data_dir: str, version: int | None = None,
                           model_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Fit, save under a new version with schema and thresholds, load (pinned or latest), and score."""
    model_dir = model_dir or new_run_dir(spark, "models")
    thresholds, matrix = model_inputs(spark, data_dir, seed)
    params = M.BoostParams()
    M.save_model(spark, _fit_on(matrix, ["train"], params), model_dir, thresholds, params)
    saved = M.load_model(spark, model_dir, version)
    return saved.score(matrix).select(*KEY_COLUMNS, M.LABEL, "predicted_delay")


def retrain(spark: SparkSession, data_dir: str, run_ts: _dt.datetime | None = None,
            model_dir: str | None = None, log_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Nightly retraining: encode, split 80/20, fit, evaluate, save the model and log the run."""
    run_ts = run_ts or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
    model_dir = model_dir or new_run_dir(spark, "models")
    log_dir = log_dir or new_run_dir(spark, "model_runs")
    thresholds, matrix = model_inputs(spark, data_dir, seed)
    counted = M.counted_rows(matrix, "split").persist()
    try:
        size = counted.agg(F.sum("_weight")).first()[0] or 0
        params = M.BoostParams()
        model = _fit_on(counted, ["train", "validation"], params)
        metrics = M.regression_metrics(M.predict(model, counted.filter(F.col("split") == "test"))).first()
    finally:
        counted.unpersist()
    M.save_model(spark, model, model_dir, thresholds, params)
    run = spark.createDataFrame([(run_ts, size, metrics["mae"], metrics["mse"])], schemas.MODEL_RUNS)
    log_performance(run, log_dir)
    return run


def backtest(features: DataFrame, blocks: int = 5, params: M.BoostParams = M.BoostParams()) -> DataFrame:
    """Errors of models trained on past days only, for each of ``blocks`` equal runs of days but the first.

    Thresholds are fitted on each block's training rows alone, so later rows
    can't change an earlier block's model. The blocks are fitted side by side.
    """
    rows = model_rows(features)
    days = dense_position(rows.select("date").distinct(), [F.col("date")])
    last = days.agg(F.max("position")).first()[0] or 1
    days = days.select("date", F.ceil(F.col("position") * blocks / last).cast("int").alias("block"))
    dated = rows.join(F.broadcast(days), "date").persist()

    def judged(block):
        past, now = dated.filter(F.col("block") < block["block"]), dated.filter(F.col("block") == block["block"])
        thresholds = M.fit_thresholds(past)
        train, test = (M.encode_model_matrix(x, thresholds).select(*MATRIX_COLUMNS) for x in (past, now))
        size, mean = train.agg(F.count("*"), F.avg(M.LABEL)).first()
        errors = M.regression_metrics(M.predict(M.fit_delay_model(train, params), test)).first()
        return (*block, size, errors["rows"], errors["mae"], errors["mse"], M.mean_predictor_metrics(test, mean).first()["mae"])

    try:
        found = dated.groupBy("block").agg(F.min("date"), F.max("date")).orderBy("block").collect()
        with ThreadPoolExecutor(max_workers=blocks) as pool:
            out = list(pool.map(judged, found[1:]))
    finally:
        dated.unpersist()
    return features.sparkSession.createDataFrame(out, "block int, first_date date, last_date date, train_rows bigint, test_rows bigint, mae double, mse double, baseline_mae double")


def backtest_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nightly model's errors on the days that follow its training days, block by block."""
    return backtest(read_table(spark, data_dir, "feature_store"))


def log_performance(run: DataFrame, log_dir: str) -> None:
    """Append runs to the performance log, keyed by timestamp (a repeated timestamp replaces its row)."""
    store.upsert(run, log_dir, ["timestamp"], [], schemas.MODEL_RUNS)


def retrain_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged row of one nightly retraining run."""
    return retrain(spark, data_dir)


def log_model_performance(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """The run log after appending a retraining run; the landed log is imported when none is given."""
    if log_dir is None:
        log_dir = new_run_dir(spark, "model_runs")
        log_performance(read_table(spark, data_dir, "model_runs"), log_dir)
    retrain(spark, data_dir, log_dir=log_dir)
    return store.read_store(spark, log_dir, schemas.MODEL_RUNS)


def performance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log for display, newest first; a run logged twice appears once."""
    runs = read_table(spark, data_dir, "model_runs").dropDuplicates(["timestamp"])
    return dense_position(runs, [F.col("timestamp").desc()]).select(
        "position", "timestamp", "mae", "mse", "dataset_size")


def tune_delay_model(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 42,
                     parallelism: int | None = None) -> DataFrame:
    """Three-fold cross-validated grid search over boosted-tree settings on the train share."""
    _, matrix = model_inputs(spark, data_dir, seed)
    train = matrix.filter(F.col("split") == "train").select(*MATRIX_COLUMNS)
    scores = M.cross_validate(train, M.tuning_grid(), folds, seed, parallelism)
    return M.rank_candidates(scores)


def rank_candidates(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 42) -> DataFrame:
    """Rank the nightly model's settings against the documented best by cross-validated RMSE."""
    _, matrix = model_inputs(spark, data_dir, seed)
    train = matrix.filter(F.col("split") == "train").select(*MATRIX_COLUMNS)
    grid = [(p.num_trees, p.max_depth, p.step_size, p.subsample) for p in (M.BoostParams(), DOCUMENTED_BEST)]
    ranked = M.rank_candidates(M.cross_validate(train, grid, folds, seed))
    return ranked.withColumn("best", F.col("rank") == 1)
