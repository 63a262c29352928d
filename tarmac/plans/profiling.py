"""Profiling jobs over the stored feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import profiling as P
from tarmac.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str, limit: int = 120) -> DataFrame:
    return P.profile_rows(read_table(spark, data_dir, "feature_store"), limit)


def describe_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max per analysis column; mode of wind direction."""
    return P.describe_columns(_rows(spark, data_dir))


def approx_describe_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric column summary with approximate quartiles (rank error well under 1%)."""
    return P.describe_columns(_rows(spark, data_dir), approximate=True)


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histograms of the numeric analysis columns and wind-direction counts."""
    return P.histograms(_rows(spark, data_dir), bins=bins)


def box_stats(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts of every numeric analysis column."""
    return P.box_stats(_rows(spark, data_dir), k=k)


def mean_delay_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay per level of each categorical feature, with a 95% interval."""
    return P.mean_delay_by_category(_rows(spark, data_dir))


def delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay per operating airline, with a 95% interval.

    Airlines are the most skewed dimension (one code carries about a tenth of
    all listings); the grouped average is folded map-side before the shuffle,
    so a busy airline costs one buffer per partition. ``'0'`` (unknown
    airline) is a group of its own.
    """
    per = P.mean_delay_by_category(_rows(spark, data_dir), ["airline_iata_code"])
    return per.select(F.col("level").alias("airline_iata_code"), "n", "mean_delay", "sd", "ci_low", "ci_high")


def delay_pair_density(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Two-dimensional bin counts of six features against departure delay."""
    return P.pair_density(_rows(spark, data_dir), bins=bins)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the eighteen analysis columns."""
    return P.correlation_matrix(_rows(spark, data_dir))


def mean_delay_by_wind_and_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay by wind direction and part of day over the model rows."""
    return P.mean_delay_by_wind_and_daypart(P.model_rows(read_table(spark, data_dir, "feature_store")))


def fit_quantile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The low-visibility and strong-gust thresholds, exact percentiles."""
    return P.quantile_thresholds(_rows(spark, data_dir, 62))


def approx_quantile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two thresholds from approximate percentiles, for very large feature tables."""
    return P.quantile_thresholds(_rows(spark, data_dir, 62), approximate=True)
