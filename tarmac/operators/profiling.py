"""Profiling of the stored feature table: summaries, histograms, box plots, group means, correlations.

Every statistic is computed by Spark aggregates. Column summaries run as one
global aggregate (partial per partition, one small final merge) and are then
reshaped into one row per column, instead of unpivoting the whole table.
Two-pass statistics (histograms, whiskers, 2-D bins) fetch only a handful
of scalars per column between the passes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.encoding import MODEL_DELAY_LIMIT, PROFILE_DELAY_LIMIT, daypart
from tarmac.functions.weather import nan_to_null, wind_ordinal
from tarmac.operators.distribution import exact_quantiles

# Numeric analysis columns of the feature table, and its one text column.
NUMERIC_ANALYSIS_COLUMNS = [
    "dep_delay", "dep_ap_terminal", "flight_within_60min", "time", "month", "day_of_week",
    "temperature", "visibility", "pressure", "humidity", "gusts_wind", "wind_speed",
    "total_cloud", "low_cloud", "medium_cloud", "high_cloud", "sort_prep",
]
TEXT_ANALYSIS_COLUMN = "wind_dir"
CATEGORY_COLUMNS = [
    "dep_ap_terminal", "month", "day_of_week", "pressure", "humidity", "wind_dir",
    "total_cloud", "low_cloud", "medium_cloud", "high_cloud", "sort_prep",
]
PAIR_FEATURES = ["flight_within_60min", "time", "temperature", "visibility", "gusts_wind", "wind_speed"]
CORRELATION_COLUMNS = [
    "dep_ap_terminal", "flight_within_60min", "time", "month", "day_of_week", "temperature",
    "visibility", "pressure", "humidity", "gusts_wind", "wind_speed", "wind_dir", "total_cloud",
    "low_cloud", "medium_cloud", "high_cloud", "sort_prep", "dep_delay",
]
QUARTILES = [0.25, 0.5, 0.75]
# Percentiles of the two encoding thresholds: low visibility and strong gusts.
VISIBILITY_PERCENTILE = 0.125
GUSTS_PERCENTILE = 0.85
APPROX_ACCURACY = 10000
Z95 = 1.96
# Column pairs correlated in one aggregate; more would pass the 100 fields up to which Spark compiles it.
PAIRS_AT_ONCE = 9

SUMMARY_COLUMNS = ["column", "count", "mean", "std", "min", "q25", "q50", "q75", "max",
                   "distinct", "top", "freq"]


def profile_rows(features: DataFrame, limit: int = PROFILE_DELAY_LIMIT) -> DataFrame:
    """Rows whose delay is missing or at most ``limit``; repeated rows all count."""
    return features.filter(F.col("dep_delay").isNull() | (F.col("dep_delay") <= limit))


def model_rows(features: DataFrame, limit: int = MODEL_DELAY_LIMIT) -> DataFrame:
    """Rows with a delay label of at most ``limit`` minutes."""
    return features.filter(F.col("dep_delay").isNotNull() & (F.col("dep_delay") <= limit))


def numeric_value(df: DataFrame, c: str) -> Column:
    """A numeric column as double, NaN as NULL."""
    x = F.col(c).cast("double")
    return nan_to_null(x) if dict(df.dtypes)[c] in ("double", "float") else x


def _reshape(one_row: DataFrame, structs: list[Column]) -> DataFrame:
    return one_row.select(F.inline(F.array(*structs)))


def describe_columns(df: DataFrame, numeric: Sequence[str] = NUMERIC_ANALYSIS_COLUMNS,
                     text: Sequence[str] = (TEXT_ANALYSIS_COLUMN,), approximate: bool = False) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of numeric columns; mode of text columns.

    Quartiles are exact (linear interpolation) unless ``approximate``, which
    uses ``percentile_approx`` for columns with too many distinct values.
    """
    aggs = []
    exact = {} if approximate else exact_quantiles(df, {c: numeric_value(df, c) for c in numeric}, QUARTILES)
    for i, c in enumerate(numeric):
        v = numeric_value(df, c)
        q = F.percentile_approx(v, QUARTILES, APPROX_ACCURACY) if approximate else F.first(F.lit(exact[c]))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), q.cast("array<double>").alias(f"q{i}"), F.max(v).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").alias("count"),
                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"),
                        F.col(f"lo{i}").alias("min"), F.col(f"q{i}")[0].alias("q25"),
                        F.col(f"q{i}")[1].alias("q50"), F.col(f"q{i}")[2].alias("q75"),
                        F.col(f"hi{i}").alias("max"), F.lit(None).cast("long").alias("distinct"),
                        F.lit(None).cast("string").alias("top"), F.lit(None).cast("long").alias("freq"))
               for i, c in enumerate(numeric)]
    out = _reshape(wide, structs)
    if approximate:
        return out
    for c in text:
        counts = df.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("v")).count()
        mode = counts.agg(
            F.sum("count").alias("count"), F.count(F.lit(1)).alias("distinct"),
            F.min_by("v", F.struct(F.negative("count"), F.col("v"))).alias("top"),
            F.max("count").alias("freq"))
        nd = F.lit(None).cast("double")
        text_row = mode.select(F.lit(c).alias("column"), F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                               nd.alias("mean"), nd.alias("std"), nd.alias("min"), nd.alias("q25"),
                               nd.alias("q50"), nd.alias("q75"), nd.alias("max"),
                               F.col("distinct").cast("long"), F.col("top"), F.col("freq").cast("long"))
        out = out.unionByName(text_row)
    return out.select(*SUMMARY_COLUMNS)


def _bounds(df: DataFrame, exprs: dict[str, Column]) -> dict[str, tuple]:
    """Min and max of each expression, as driver-side scalars (two per column)."""
    row = df.agg(*[a for k, e in exprs.items() for a in (F.min(e).alias(f"lo_{k}"), F.max(e).alias(f"hi_{k}"))]).first()
    return {k: (row[f"lo_{k}"], row[f"hi_{k}"]) for k in exprs}


def equal_width_bin(x: Column, lo: float, hi: float, bins: int) -> Column:
    """``floor((x - lo) / (hi - lo) * bins) + 1`` capped at ``bins``; bin 1 when ``lo == hi``."""
    if lo == hi:
        return F.when(x.isNotNull(), F.lit(1))
    raw = F.floor((x - F.lit(float(lo))) / F.lit(float(hi) - float(lo)) * F.lit(bins)) + 1
    return F.when(x.isNotNull(), F.least(raw, F.lit(bins))).cast("int")


def histograms(df: DataFrame, numeric: Sequence[str] = NUMERIC_ANALYSIS_COLUMNS,
               text: Sequence[str] = (TEXT_ANALYSIS_COLUMN,), bins: int = 20) -> DataFrame:
    """Equal-width bin counts of numeric columns and value counts of text columns."""
    values = {c: numeric_value(df, c) for c in numeric}
    bounds = _bounds(df, values)
    cells = []
    for c in numeric:
        lo, hi = bounds[c]
        if lo is None:
            continue
        cells.append(F.struct(F.lit(c).alias("column"), equal_width_bin(values[c], lo, hi, bins).alias("bin"),
                              F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi")))
    parts = []
    if cells:
        exploded = df.select(F.explode(F.array(*cells)).alias("c")).select("c.*").filter(F.col("bin").isNotNull())
        counted = exploded.groupBy("column", "bin", "lo", "hi").count()
        parts.append(counted.select(
            "column", "bin",
            (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("lower"),
            (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("upper"),
            F.lit(None).cast("string").alias("value"), F.col("count")))
    for c in text:
        parts.append(df.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).count().select(
            F.lit(c).alias("column"), F.lit(None).cast("int").alias("bin"),
            F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
            "value", "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def box_stats(df: DataFrame, numeric: Sequence[str] = NUMERIC_ANALYSIS_COLUMNS, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at ``k`` IQR and the count of values outside the fences, per column."""
    values = {c: numeric_value(df, c) for c in numeric}
    qrow = exact_quantiles(df, values, QUARTILES)
    aggs, rows = [], []
    for i, c in enumerate(numeric):
        q = qrow[c]
        if q is None:
            rows.append((c, None, None, None))
            continue
        q1, med, q3 = (float(x) for x in q)
        iqr = q3 - q1
        low_fence, high_fence = q1 - k * iqr, q3 + k * iqr
        v = values[c]
        aggs += [F.min(F.when(v >= F.lit(low_fence), v)).alias(f"lw{i}"),
                 F.max(F.when(v <= F.lit(high_fence), v)).alias(f"uw{i}"),
                 F.count(F.when((v < F.lit(low_fence)) | (v > F.lit(high_fence)), v)).alias(f"o{i}")]
        rows.append((c, q1, med, q3))
    wide = df.agg(*aggs) if aggs else df.limit(1).select(F.lit(1).alias("_"))
    structs = []
    for i, (c, q1, med, q3) in enumerate(rows):
        has = q1 is not None
        structs.append(F.struct(
            F.lit(c).alias("column"), F.lit(q1).cast("double").alias("q1"),
            F.lit(med).cast("double").alias("median"), F.lit(q3).cast("double").alias("q3"),
            (F.col(f"lw{i}") if has else F.lit(None)).cast("double").alias("lower_whisker"),
            (F.col(f"uw{i}") if has else F.lit(None)).cast("double").alias("upper_whisker"),
            (F.col(f"o{i}") if has else F.lit(0)).cast("long").alias("outliers")))
    return _reshape(wide, structs)


def mean_delay_by_category(df: DataFrame, columns: Sequence[str] = CATEGORY_COLUMNS,
                           target: str = "dep_delay") -> DataFrame:
    """Mean delay per level of each categorical column, with a normal-approximation 95% interval."""
    x = df.filter(F.col(target).isNotNull())
    levels = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level"))
                       for c in columns])
    long = x.select(F.col(target).cast("double").alias("_y"), F.explode(levels).alias("_f"))
    g = long.groupBy(F.col("_f.feature").alias("feature"), F.col("_f.level").alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean_delay"), F.stddev_samp("_y").alias("sd"))
    half = F.lit(Z95) * F.col("sd") / F.sqrt(F.col("n"))
    return g.select("feature", "level", "n", "mean_delay", "sd",
                    (F.col("mean_delay") - half).alias("ci_low"), (F.col("mean_delay") + half).alias("ci_high"))


def pair_density(df: DataFrame, features: Sequence[str] = PAIR_FEATURES, target: str = "dep_delay",
                 bins: int = 20) -> DataFrame:
    """Two-dimensional equal-width bin counts of each feature against the target."""
    x = df.filter(F.col(target).isNotNull())
    y = F.col(target).cast("double")
    vals = {f: numeric_value(x, f) for f in features}
    exprs = {}
    for i, f in enumerate(features):
        exprs[f"x{i}"] = vals[f]
        exprs[f"y{i}"] = F.when(vals[f].isNotNull(), y)
    bounds = _bounds(x, exprs)
    cells = []
    for i, f in enumerate(features):
        (xlo, xhi), (ylo, yhi) = bounds[f"x{i}"], bounds[f"y{i}"]
        if xlo is None:
            continue
        cells.append(F.when(vals[f].isNotNull(), F.struct(
            F.lit(f).alias("feature"), equal_width_bin(vals[f], xlo, xhi, bins).alias("x_bin"),
            equal_width_bin(y, ylo, yhi, bins).alias("y_bin"))))
    if not cells:
        return x.sparkSession.createDataFrame([], "feature string, x_bin int, y_bin int, count bigint")
    exploded = x.select(F.explode(F.filter(F.array(*cells), lambda s: s.isNotNull())).alias("c")).select("c.*")
    return exploded.groupBy("feature", "x_bin", "y_bin").count()


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are present.

    Pairs are dealt into groups of ``PAIRS_AT_ONCE``; each row is expanded once
    per group, and partial aggregation folds a group to one small buffer per
    partition before the shuffle. ``regr_sxy / sqrt(regr_sxx * regr_syy)`` with
    ``try_divide`` gives NULL for zero variance or fewer than two rows.
    """
    vals = [(wind_ordinal(c).cast("double") if c == TEXT_ANALYSIS_COLUMN else numeric_value(df, c))
            for c in columns]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    pairs += [(-1, -1)] * (-len(pairs) % PAIRS_AT_ONCE)
    slots = range(PAIRS_AT_ONCE)
    # The first and the second column of the pair that each group has in a slot.
    first, second = ([F.get(F.lit([p[side] for p in pairs[k::PAIRS_AT_ONCE]]), F.col("_g")) for k in slots] for side in (0, 1))
    long = (df.select(F.array(*vals).alias("_v"), F.explode(F.lit(list(range(len(pairs) // PAIRS_AT_ONCE)))).alias("_g"))
              .select("_g", *[F.get("_v", at[k]).alias(f"{x}{k}") for x, at in (("a", first), ("b", second)) for k in slots]))
    r = [F.try_divide(F.regr_sxy(f"b{k}", f"a{k}"), F.sqrt(F.regr_sxx(f"b{k}", f"a{k}") * F.regr_syy(f"b{k}", f"a{k}"))) for k in slots]
    per_group = long.groupBy("_g").agg(*[r[k].alias(f"r{k}") for k in slots])
    per_pair = per_group.select(F.inline(F.array(*[F.struct(first[k].alias("i"), second[k].alias("j"), F.col(f"r{k}").alias("r")) for k in slots]))
                                ).filter("i >= 0")
    names = F.array(*[F.lit(c) for c in columns])
    both = per_pair.select(F.explode(F.array(
        F.struct(names[F.col("i")].alias("x"), names[F.col("j")].alias("y"), F.col("r")),
        F.when(F.col("i") != F.col("j"),
               F.struct(names[F.col("j")].alias("x"), names[F.col("i")].alias("y"), F.col("r"))),
    )).alias("_o")).filter(F.col("_o").isNotNull())
    return both.select("_o.x", "_o.y", "_o.r")


def mean_delay_by_wind_and_daypart(df: DataFrame) -> DataFrame:
    """Mean delay per wind direction (NULL its own group) and part of day."""
    return (df.withColumn("daypart", daypart("time"))
              .groupBy("wind_dir", "daypart")
              .agg(F.count(F.lit(1)).alias("flights"), F.avg("dep_delay").alias("mean_delay")))


def quantile_thresholds(df: DataFrame, approximate: bool = False) -> DataFrame:
    """The low-visibility and strong-gust thresholds of the model encoding, as one row."""
    vis, gust = nan_to_null("visibility"), nan_to_null("gusts_wind")
    if approximate:
        return df.agg(F.percentile_approx(vis, VISIBILITY_PERCENTILE, APPROX_ACCURACY).cast("double").alias("visibility_threshold"),
                      F.percentile_approx(gust, GUSTS_PERCENTILE, APPROX_ACCURACY).cast("double").alias("gusts_threshold"))
    found = [exact_quantiles(df, {"value": x}, [share])["value"] for x, share in ((vis, VISIBILITY_PERCENTILE), (gust, GUSTS_PERCENTILE))]
    return df.sparkSession.createDataFrame([tuple(x and x[0] for x in found)], "visibility_threshold double, gusts_threshold double")
