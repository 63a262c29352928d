"""Rules that stored feature rows must keep, and a count of those that don't."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions.timeops import iso_weekday
from tarmac.operators.weather import CLOUD_COLUMNS

WIND_LABELS = ["W", "SW", "S", "SE", "E", "NE", "N", "NW"]
CODE_COLUMNS = ["dep_ap_iata_code", "arr_ap_iata_code", "airline_iata_code"]
KEY_RULE = "key"


def value_rules() -> dict[str, Column]:
    """Per column, what a value that is there must fulfil."""
    return {
        "time": F.col("time").between(0, 23),
        "month": F.col("month") == F.month("date"),
        "day_of_week": F.col("day_of_week") == iso_weekday("date"),
        "flight_within_60min": F.col("flight_within_60min") >= 1,
        **{c: F.col(c) >= 0 for c in ("visibility", "gusts_wind", "wind_speed")},
        "pressure": F.col("pressure").between(1, 8),
        "humidity": F.col("humidity").between(1, 6),
        **{c: F.col(c).between(0, 8) for c in CLOUD_COLUMNS},
        "sort_prep": F.col("sort_prep").between(0, 6),
        "wind_dir": F.col("wind_dir").isin(WIND_LABELS),
        **{c: ~F.col(c).rlike("[A-Z]") for c in CODE_COLUMNS},
    }


def _missing(features: DataFrame, c: str) -> Column:
    gone = F.col(c).isNull()
    return gone | F.isnan(c) if dict(features.dtypes)[c] == "double" else gone


def with_broken_rules(features: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of all rules that a row breaks.

    Missing values break no rule; a month or weekday without a date to compare
    does. Rows that share a feature key but differ in another column break the
    rule ``key``, null and NaN counting as equal to themselves; exact copies don't.
    """
    rest = F.struct(*[c for c in schemas.FEATURE_COLUMNS if c not in schemas.FEATURE_KEY])
    alike = Window.partitionBy(*schemas.FEATURE_KEY)
    broken = [F.when(~_missing(features, c) & ~F.coalesce(ok, F.lit(False)), F.lit(c)) for c, ok in value_rules().items()]
    differs = F.when(~F.min(rest).over(alike).eqNullSafe(F.max(rest).over(alike)), F.lit(KEY_RULE))
    return features.withColumn("broken_rules", F.array_compact(F.array(*broken, differs)))


def count_broken_rules(checked: DataFrame) -> DataFrame:
    """Per rule, the rows whose value is missing and those that break it, from rows with their ``broken_rules``."""
    counts = [F.struct(F.lit(c).alias("rule"), F.count_if(_missing(checked, c)).alias("missing"),
                       F.count_if(F.array_contains("broken_rules", c)).alias("broken")) for c in value_rules()]
    keys = F.struct(F.lit(KEY_RULE).alias("rule"), F.lit(0).cast("long").alias("missing"),
                    F.count_if(F.array_contains("broken_rules", KEY_RULE)).alias("broken"))
    return checked.agg(F.array(*counts, keys).alias("rules")).select(F.inline("rules"))
