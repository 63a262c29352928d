"""Delay model: encoding, reproducible splits, boosted trees, scoring, persistence and tuning.

Training and scoring run on MLlib (``VectorAssembler`` + ``GBTRegressor``),
so every boosting round is a distributed Spark job. Boosting scans its rows
once per tree level; equal rows are therefore counted first and fitted by weight.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tarmac import schemas
from tarmac.functions.encoding import MODEL_FEATURES, model_flags
from tarmac.functions.weather import wind_ordinal
from tarmac.operators.profiling import model_rows, profile_rows, quantile_thresholds
from tarmac.session import checkpoint_dir

LABEL = "dep_delay"
HASH_BUCKETS = 1_000_000
# Shares of the reproducible split: train, validation, test.
SPLIT_SHARES = (0.7, 0.1, 0.2)
# Rows of one group are fitted in portions of at most this share of all rows, so that a round's subsample stays even.
PORTIONS = 20_000
ORDINAL_FEATURES = [
    "dep_delay", "dep_ap_terminal", "flight_within_60min", "time", "month", "day_of_week",
    "temperature", "visibility", "pressure", "humidity", "wind_speed", "total_cloud",
    "sort_prep", "wind_dir",
]


@dataclass(frozen=True)
class BoostParams:
    """Boosted-tree settings; the defaults are the nightly model's."""
    num_trees: int = 38
    max_depth: int = 7
    step_size: float = 0.1
    subsample: float = 0.8
    max_bins: int = 128
    seed: int = 42
    # Boosting rounds between checkpoints of the running predictions (-1: none).
    checkpoint_interval: int = 10


@dataclass(frozen=True)
class Thresholds:
    """Encoding thresholds fitted on the stored features: low visibility and strong gusts."""
    visibility: float | None
    gusts: float | None


def fit_thresholds(features: DataFrame, approximate: bool = False) -> Thresholds:
    """Fit both thresholds on rows whose delay is missing or within the model limit."""
    row = quantile_thresholds(profile_rows(features, 62), approximate).first()
    return Thresholds(row["visibility_threshold"], row["gusts_threshold"])


def encode_model_matrix(features: DataFrame, thresholds: Thresholds,
                        carry: Sequence[str] = (), label: bool = True) -> DataFrame:
    """The label and the twenty integer model features in vector order, plus ``carry`` columns."""
    vis = F.lit(thresholds.visibility).cast("double")
    gust = F.lit(thresholds.gusts).cast("double")
    flags = model_flags(vis, gust)
    cols = [F.col(c) for c in carry]
    if label:
        cols.append(F.col(LABEL).cast("int").alias(LABEL))
    cols += [e.alias(n) for n, e in flags.items()]
    return features.select(*cols)


def ordinal_model_matrix(features: DataFrame) -> DataFrame:
    """The older thirteen-feature encoding with an ordinal wind direction (delay limit 120)."""
    x = profile_rows(features, 120)
    return x.select(
        "dep_delay", "dep_ap_terminal", "flight_within_60min", "time", "month", "day_of_week",
        "temperature", "visibility",
        F.col("pressure").cast("long").alias("pressure"), F.col("humidity").cast("long").alias("humidity"),
        "wind_speed", F.col("total_cloud").cast("long").alias("total_cloud"),
        F.col("sort_prep").cast("long").alias("sort_prep"), wind_ordinal("wind_dir").alias("wind_dir"))


def row_bucket(df: DataFrame, seed: int, columns: Sequence[str] | None = None) -> F.Column:
    """A bucket in ``[0, HASH_BUCKETS)`` from the row's own values and the seed.

    Unlike ``randomSplit`` it depends neither on partitioning nor on row order,
    and identical rows always land in the same bucket.
    """
    cols = list(columns or df.columns)
    return F.pmod(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols]), F.lit(HASH_BUCKETS))


def assign_split(df: DataFrame, seed: int = 42, shares: Sequence[float] = SPLIT_SHARES,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``split`` in {train, validation, test} with the given shares."""
    b = row_bucket(df, seed, columns)
    train_edge = int(round(shares[0] * HASH_BUCKETS))
    valid_edge = int(round((shares[0] + shares[1]) * HASH_BUCKETS))
    return df.withColumn("split", F.when(b < train_edge, "train")
                         .when(b < valid_edge, "validation").otherwise("test"))


def assign_fold(df: DataFrame, folds: int, seed: int = 42, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``fold`` in ``0..folds-1`` from the row's values, independent of the split's hash."""
    cols = list(columns or df.columns)
    h = F.xxhash64(F.lit(int(seed) + 7919), *[F.col(c) for c in cols])
    return df.withColumn("fold", F.pmod(h, F.lit(folds)).cast("int"))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[f"_v_{c}" for c in MODEL_FEATURES], outputCol="features")


def with_vector_inputs(df: DataFrame) -> DataFrame:
    """Vector inputs for the assembler: features as doubles, a missing temperature as 0."""
    return df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_v_{c}")
                            for c in MODEL_FEATURES])


def _regressor(p: BoostParams) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="_label", predictionCol="prediction", weightCol="_weight",
                        maxIter=p.num_trees, maxDepth=p.max_depth, stepSize=p.step_size,
                        subsamplingRate=p.subsample, maxBins=p.max_bins, seed=p.seed,
                        checkpointInterval=p.checkpoint_interval, lossType="squared")


def training_frame(matrix: DataFrame) -> DataFrame:
    return with_vector_inputs(matrix).withColumn("_label", F.col(LABEL).cast("double"))


def row_weight(matrix: DataFrame) -> F.Column:
    """How many rows each row stands for: its ``_weight``, or 1 in a matrix without counts."""
    return F.col("_weight") if "_weight" in matrix.columns else F.lit(1).cast("long")


def counted_rows(matrix: DataFrame, *keys: str) -> DataFrame:
    """The distinct rows of ``keys``, label and features, and how often each occurs as ``_weight``."""
    return matrix.groupBy(*keys, LABEL, *MODEL_FEATURES).agg(F.sum(row_weight(matrix)).alias("_weight"))


def weighted_portions(counted: DataFrame, rows: int) -> DataFrame:
    """Rows with equal features, dealt evenly by delay to weighted portions that stand for their mean delay.

    The features take few values each, so there are far fewer combinations than
    rows. A tree splits on features only: its best splits and leaf values are
    those of the single rows. Up to ``PORTIONS`` rows, each row is a portion.
    """
    most = math.ceil(rows / PORTIONS) or 1
    equal = Window.partitionBy(*MODEL_FEATURES)
    portions = F.ceil(F.sum("_weight").over(equal) / most)
    before = F.sum("_weight").over(equal.orderBy(LABEL)) - F.col("_weight")
    dealt = (counted.select("*", portions.alias("portions"), before.alias("before"))
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.least("_weight", "portions") - 1)).alias("turn"))
             .withColumn("portion", (F.col("before") + F.col("turn")) % F.col("portions"))
             .withColumn("n", F.floor((F.col("_weight") - 1 - F.col("turn")) / F.col("portions")) + 1))
    return dealt.groupBy(*MODEL_FEATURES, "portion").agg(
        (F.sum(F.col("n") * F.col(LABEL)) / F.sum("n")).alias(LABEL), F.sum("n").alias("_weight")).select(LABEL, *MODEL_FEATURES, "_weight")


def fit_partitions(rows: int) -> int:
    """Partitions to fit on: few for small matrices, as every tree level runs a task for each, and at most a million rows in one."""
    return max(1, min(64, math.ceil(rows / 20_000)), math.ceil(rows / 1_000_000))


def fit_delay_model(train: DataFrame, params: BoostParams = BoostParams(), partitions: int | None = None) -> PipelineModel:
    """Fit assembler and boosted regression trees on an encoded matrix.

    Each boosting round draws its subsample per partition. Rows are therefore
    dealt by their values to ``partitions``, a number that follows from the
    row count unless given, and sorted there, so that the model depends on
    neither the cluster nor the input's layout.
    """
    counted = counted_rows(train).persist(StorageLevel.MEMORY_AND_DISK)
    data = None
    try:
        portions = weighted_portions(counted, counted.agg(F.sum("_weight")).first()[0] or 0).persist(StorageLevel.MEMORY_AND_DISK)
        dealt = portions.repartition(partitions or fit_partitions(portions.count()), *portions.columns).sortWithinPartitions(*portions.columns)
        data = training_frame(dealt).persist(StorageLevel.MEMORY_AND_DISK)
        data.count()
        portions.unpersist()
        return Pipeline(stages=[_assembler(), _regressor(params)]).fit(data)
    finally:
        counted.unpersist()
        if data is not None:
            data.unpersist()


def predict(model: PipelineModel, matrix: DataFrame) -> DataFrame:
    """Add the untruncated ``prediction``; helper columns are dropped again."""
    scored = model.transform(with_vector_inputs(matrix))
    return scored.drop("features", *[f"_v_{c}" for c in MODEL_FEATURES])


def score_delays(model: PipelineModel, matrix: DataFrame) -> DataFrame:
    """Add ``predicted_delay``: the prediction truncated toward zero, not clamped."""
    return predict(model, matrix).withColumn("predicted_delay", F.col("prediction").cast("int")).drop("prediction")


def weighted_mean(value: F.Column, weight: F.Column) -> F.Column:
    return F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))


def regression_metrics(scored: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows, MAE and MSE of untruncated predictions; counted rows weigh as many as they stand for."""
    e, n = F.col("prediction") - F.col(label).cast("double"), row_weight(scored)
    return scored.agg(F.coalesce(F.sum(n), F.lit(0)).alias("rows"), weighted_mean(F.abs(e), n).alias("mae"), weighted_mean(e * e, n).alias("mse"))


def mean_predictor_metrics(matrix: DataFrame, mean: float | None = None) -> DataFrame:
    """Rows, the mean delay, and MAE and MSE of always predicting that mean."""
    y = F.col(LABEL).cast("double")
    if mean is None:
        mean = matrix.agg(F.avg(y)).first()[0]
    m = F.lit(mean).cast("double")
    return matrix.agg(F.count(F.lit(1)).alias("rows"), m.alias("mean_delay"),
                      F.avg(F.abs(y - m)).alias("mae"), F.avg((y - m) * (y - m)).alias("mse"))


# Stored columns that the encoding turns into model inputs.
INPUT_COLUMNS = ["wind_dir", "visibility", "temperature", "gusts_wind", "sort_prep", "month", "airline_iata_code",
                 "arr_ap_iata_code", "day_of_week", "low_cloud", "time"]
# Rows that exchange values with each other; they are drawn at random from all rows.
SHUFFLED_ROWS = 100_000


def factor_importance(model: PipelineModel, thresholds: Thresholds, rows: DataFrame, seed: int = 42) -> DataFrame:
    """Per stored input column, the error that the model gains when the column's values are permuted among ``rows``.

    Rows are dealt at random into groups that a task can sort, and each takes
    the values of the next row in its group's random order, one column at a
    time. Equal encoded rows are counted, and each combination of features is
    scored once. Errors are summed exactly, so a column with a single value has
    exactly 0.
    """
    checkpoint_dir(rows.sparkSession)
    drawn = rows.select(LABEL, *INPUT_COLUMNS, F.rand(seed).alias("draw")).checkpoint()
    groups = math.ceil(drawn.count() / SHUFFLED_ROWS) or 1
    w = Window.partitionBy(F.floor(F.col("draw") * groups)).orderBy("draw")
    values = F.struct(*INPUT_COLUMNS)
    first = F.first(values).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dealt = drawn.select(LABEL, *INPUT_COLUMNS, F.coalesce(F.lead(values).over(w), first).alias("other"))

    # The empty name stands for the rows as they are.
    turns = dealt.select("*", F.explode(F.array(*map(F.lit, ["", *INPUT_COLUMNS]))).alias("factor")).select(LABEL, "factor", *[
        F.when(F.col("factor") == c, F.col("other")[c]).otherwise(F.col(c)).alias(c) for c in INPUT_COLUMNS])
    counted = counted_rows(encode_model_matrix(turns, thresholds, ["factor"]), "factor")
    combinations = counted.groupBy(*MODEL_FEATURES).agg(F.collect_list(F.struct("factor", LABEL, "_weight")).alias("rows"))
    scored = predict(model, combinations).select("prediction", F.inline("rows"))
    error = F.abs(F.col("prediction") - F.col(LABEL)).cast("decimal(24,10)") * F.col("_weight").cast("decimal(12,0)")
    sums = scored.groupBy("factor").agg(F.sum(error).alias("error"), F.sum("_weight").alias("n"))
    # One row per column from here on.
    every = Window.partitionBy(F.lit(0))
    found = sums.withColumn("plain", F.max(F.when(F.col("factor") == "", F.col("error"))).over(every)).filter("factor != ''").select(
        "factor", (F.col("plain").cast("double") / F.col("n")).alias("mae"),
        ((F.col("error") - F.col("plain")).cast("double") / F.col("n")).alias("importance"))
    return found.select("factor", "mae", (F.col("mae") + F.col("importance")).alias("permuted_mae"), "importance",
                        F.rank().over(every.orderBy(F.desc("importance"))).alias("rank"))


# ---------------------------------------------------------------- persistence

MODEL_INPUT_SCHEMA = [(c, "int") for c in MODEL_FEATURES]
MODEL_OUTPUT_SCHEMA = [("prediction", "double")]


def _read_meta(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(
            "version long, created_at string, input_schema string, output_schema string, "
            "visibility_threshold double, gusts_threshold double, params string"
        ).json(f"{root.rstrip('/')}/v*/meta")
    except AnalysisException:
        return None


def model_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions saved under ``root``, ascending."""
    meta = _read_meta(spark, root)
    if meta is None:
        return []
    return sorted(r["version"] for r in meta.select("version").distinct().collect())


def _begun_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions with any model file, those of interrupted saves included."""
    try:
        files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/v*/model/metadata").select("path")
        return [r[0] for r in files.select(F.regexp_extract("path", r"/v(\d+)/model/metadata/", 1).cast("long")).distinct().collect()]
    except AnalysisException:
        return []


def save_model(spark: SparkSession, model: PipelineModel, root: str, thresholds: Thresholds,
               params: BoostParams) -> int:
    """Save the model, its input and output schema and the thresholds under the next version.

    ``meta`` is written last and marks a complete save. A number that an
    interrupted save has taken is not used again.
    """
    version = max([*model_versions(spark, root), *_begun_versions(spark, root)], default=0) + 1
    base = f"{root.rstrip('/')}/v{version}"
    model.save(f"{base}/model")
    meta = {
        "version": version,
        "created_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
        "input_schema": json.dumps(MODEL_INPUT_SCHEMA),
        "output_schema": json.dumps(MODEL_OUTPUT_SCHEMA),
        "visibility_threshold": thresholds.visibility,
        "gusts_threshold": thresholds.gusts,
        "params": json.dumps(asdict(params)),
    }
    spark.createDataFrame([meta]).coalesce(1).write.mode("errorifexists").json(f"{base}/meta")
    return version


@dataclass
class SavedModel:
    version: int
    model: PipelineModel
    thresholds: Thresholds
    input_schema: list[tuple[str, str]]

    def check_input(self, matrix: DataFrame) -> None:
        """Reject scoring input whose feature columns do not match the saved input schema."""
        have = dict(matrix.dtypes)
        missing = [(c, t) for c, t in self.input_schema if have.get(c) != t]
        if missing:
            raise ValueError(f"scoring input does not match the saved model schema: {missing}")

    def score(self, matrix: DataFrame) -> DataFrame:
        self.check_input(matrix)
        return score_delays(self.model, matrix)


def load_model(spark: SparkSession, root: str, version: int | None = None) -> SavedModel:
    """Load the pinned ``version``, or the latest one when none is given."""
    meta = _read_meta(spark, root)
    if meta is None:
        raise FileNotFoundError(f"no saved model under {root}")
    if version is None:
        row = meta.orderBy(F.desc("version")).first()
    else:
        row = meta.filter(F.col("version") == version).first()
        if row is None:
            raise FileNotFoundError(f"model version {version} not saved under {root}")
    model = PipelineModel.load(f"{root.rstrip('/')}/v{row['version']}/model")
    schema = [tuple(x) for x in json.loads(row["input_schema"])]
    return SavedModel(row["version"], model, Thresholds(row["visibility_threshold"], row["gusts_threshold"]),
                      schema)


# ------------------------------------------------------------------- tuning

def rmse_by_round(model: PipelineModel, data: DataFrame) -> list[float]:
    """Root mean squared error of the first 1, 2, ... trees of a fitted model on ``data``."""
    gbt = model.stages[-1]
    frame = model.stages[0].transform(training_frame(counted_rows(data)))
    losses = gbt.evaluateEachIteration(frame, "squared")
    return [math.sqrt(x) for x in losses]


def early_stopping_rounds(train: DataFrame, validation: DataFrame, params: BoostParams = BoostParams(),
                          patience: int = 10, max_rounds: int = 200, first_fit: int = 32) -> list[tuple[int, float]]:
    """Validation RMSE per round until ``patience`` rounds bring no new minimum, or ``max_rounds``.

    Trees of a boosted model do not depend on how many follow them, so the
    model is fitted with a growing round budget (doubling) and each fit is
    evaluated round by round until the stopping round is inside the budget.
    """
    budget = min(first_fit, max_rounds)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    validation = validation.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while True:
            p = BoostParams(**{**asdict(params), "num_trees": budget})
            rmses = rmse_by_round(fit_delay_model(train, p), validation)
            best, best_round = math.inf, 0
            for r, v in enumerate(rmses, start=1):
                if v < best:
                    best, best_round = v, r
                if r - best_round >= patience:
                    return list(enumerate(rmses[:r], start=1))
            if budget >= max_rounds:
                return list(enumerate(rmses, start=1))
            budget = min(budget * 2, max_rounds)
    finally:
        train.unpersist()
        validation.unpersist()


def tuning_grid(num_trees: Iterable[int] = range(3, 39, 5), max_depth: Iterable[int] = range(3, 14, 2),
                step_size: Iterable[float] = (0.1, 0.3, 0.5, 0.7, 0.9),
                subsample: Iterable[float] = (0.6, 0.7, 0.8, 0.9)) -> list[tuple[int, int, float, float]]:
    return [(t, d, s, q) for t in num_trees for d in max_depth for s in step_size for q in subsample]


def cross_validate(matrix: DataFrame, grid: Sequence[tuple[int, int, float, float]], folds: int = 3,
                   seed: int = 42, parallelism: int | None = None) -> DataFrame:
    """Fold RMSE of every candidate ``(num_trees, max_depth, step_size, subsample)``.

    Candidates that differ only in the number of trees share one fit with
    the largest tree count, evaluated round by round; the remaining fits run
    concurrently as independent Spark jobs (by default as many as the cluster
    has task slots). Between checkpoints, every task carries the trees
    fitted since the last one; with deep trees that takes longer than the
    fitting itself, so tuning fits checkpoint every other round.
    """
    spark = matrix.sparkSession
    checkpoint_dir(spark)
    if parallelism is None:
        parallelism = spark.sparkContext.defaultParallelism
    data = assign_fold(matrix, folds, seed).persist(StorageLevel.MEMORY_AND_DISK)
    shapes = sorted({(d, s, q) for _, d, s, q in grid})
    trees_for = {shape: sorted({t for t, d, s, q in grid if (d, s, q) == shape}) for shape in shapes}
    jobs = [(shape, k) for shape in shapes for k in range(folds)]

    def run(job):
        (d, s, q), k = job
        top = trees_for[(d, s, q)][-1]
        fit = fit_delay_model(data.filter(F.col("fold") != k),
                              BoostParams(num_trees=top, max_depth=d, step_size=s, subsample=q, seed=seed,
                                          checkpoint_interval=2))
        rmses = rmse_by_round(fit, data.filter(F.col("fold") == k))
        return [(t, d, float(s), float(q), k, rmses[t - 1]) for t in trees_for[(d, s, q)]]

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = [r for part in pool.map(run, jobs) for r in part]
    finally:
        data.unpersist()
    return spark.createDataFrame(
        rows, "num_trees int, max_depth int, step_size double, subsample double, fold int, rmse double")


def rank_candidates(fold_scores: DataFrame) -> DataFrame:
    """Mean and population deviation of fold RMSE per candidate, ranked ascending (ties share a rank)."""
    from pyspark.sql import Window
    keys = ["num_trees", "max_depth", "step_size", "subsample"]
    g = fold_scores.groupBy(*keys).agg(F.avg("rmse").alias("mean_rmse"), F.stddev_pop("rmse").alias("std_rmse"))
    return g.withColumn("rank", F.rank().over(Window.orderBy("mean_rmse")).cast("int"))
