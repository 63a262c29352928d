"""Exact order statistics and distances of distributions, without holding a column's values in one task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import checkpoint_dir

# percentile_approx misses a rank by at most one in so many rows.
ACCURACY = 10_000


def exact_quantiles(df: DataFrame, values: Mapping[str, Column], shares: Sequence[float]) -> dict[str, list[float] | None]:
    """Quantiles of each named column by linear interpolation, as from the sorted values; None for a column without values.

    An approximate percentile brackets each rank. The rows below a bracket are
    counted, and only the values inside, about one in a thousand rows, are sorted.
    A bracket that misses its ranks, as it may in a short table, is widened.
    """
    names = list(values)
    data = df.select(*[values[c].cast("double").alias(f"v{i}") for i, c in enumerate(names)])
    n = data.agg(*[F.count(f"v{i}").alias(f"v{i}") for i in range(len(names))]).first()
    ranks = {(i, k): share * (n[i] - 1) for i in range(len(names)) if n[i] for k, share in enumerate(shares)}
    found: dict[tuple[int, int], float] = {}
    margin = 2 / ACCURACY
    while left := [key for key in ranks if key not in found]:
        edges = {i: [min(1.0, max(0.0, shares[k] + side * (margin + 2 / n[i]))) for j, k in left if j == i for side in (-1, 1)] for i, _ in left}
        bounds = data.agg(*[F.percentile_approx(f"v{i}", e, ACCURACY).alias(f"v{i}") for i, e in edges.items()]).first()
        brackets = []
        for i in edges:
            own = bounds[f"v{i}"]
            brackets += [(i, k, *own[2 * at:2 * at + 2]) for at, k in enumerate(k for j, k in left if j == i)]
        below = data.agg(*[F.count_if(F.col(f"v{i}") < F.lit(low)).alias(f"{i}_{k}") for i, k, low, _ in brackets]).first()
        inside = [F.when(F.col(f"v{i}").between(low, high), F.struct(F.lit(i).alias("i"), F.lit(k).alias("k"), F.col(f"v{i}").alias("value"))) for i, k, low, high in brackets]
        counted = data.select(F.explode(F.array_compact(F.array(*inside))).alias("x")).groupBy("x.i", "x.k", "x.value").count()
        start = F.create_map(*[F.lit(x) for i, k, *_ in brackets for x in (f"{i}_{k}", below[f"{i}_{k}"])])
        upto = F.sum("count").over(Window.partitionBy("i", "k").orderBy("value")) + start[F.concat_ws("_", "i", "k")]
        rank = F.create_map(*[F.lit(x) for i, k, *_ in brackets for x in (f"{i}_{k}", ranks[i, k])])[F.concat_ws("_", "i", "k")]
        placed = counted.select("i", "k", "value", "count", upto.alias("upto"), rank.alias("rank"))
        holds = [(F.col("upto") - F.col("count") <= at(F.col("rank"))) & (F.col("upto") > at(F.col("rank"))) for at in (F.floor, F.ceil)]
        for r in placed.groupBy("i", "k").agg(*[F.max(F.when(h, F.col("value"))).alias(x) for h, x in zip(holds, ("low", "high"))]).collect():
            if r["low"] is not None and r["high"] is not None:
                part = ranks[r["i"], r["k"]] - math.floor(ranks[r["i"], r["k"]])
                found[r["i"], r["k"]] = r["low"] if r["low"] == r["high"] else (1 - part) * r["low"] + part * r["high"]
        margin *= 10
    return {c: [found[i, k] for k in range(len(shares))] if n[i] else None for i, c in enumerate(names)}


def largest_gap(counts: DataFrame) -> DataFrame:
    """Per ``column``, the greatest distance between two sides' cumulative shares: ``distance``.

    ``counts`` has the occurrences ``a`` and ``b`` of each ``value``. Values are
    put in ranges; sums carried from range to range and a running sum within
    each give the cumulative counts, so no task needs more than one range.
    """
    spark = counts.sparkSession
    checkpoint_dir(spark)
    ranges = counts.repartitionByRange("column", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    sums = ranges.groupBy("column", "range").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    earlier = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column")
    carried = sums.select("column", "range", *[F.coalesce(F.sum(x).over(earlier), F.lit(0)).alias(f"{x}_before") for x in "ab"],
                          *[F.sum(x).over(whole).alias(f"{x}_all") for x in "ab"])
    here = Window.partitionBy("column", "range").orderBy("value")
    share = [F.try_divide(F.col(f"{x}_before") + F.sum(x).over(here), F.col(f"{x}_all")) for x in "ab"]
    gaps = ranges.join(carried, ["column", "range"]).select("column", F.abs(share[0] - share[1]).alias("gap"))
    return gaps.groupBy("column").agg(F.max("gap").alias("distance"))


def drift(stored: DataFrame, current: DataFrame, numeric: Mapping[str, Column], text: Sequence[str]) -> DataFrame:
    """How far each column's distribution in ``current`` is from that in ``stored``, from 0 (equal) to 1 (disjoint).

    Numeric columns have the Kolmogorov-Smirnov distance, text columns half the
    sum of the differences of their labels' shares. NULL and NaN are only
    counted; the distance is NULL if either side has no values.
    """
    def long(df: DataFrame, side: str) -> DataFrame:
        numbers = [F.struct(F.lit(c).alias("column"), v.cast("double").alias("value"), F.lit(None).cast("string").alias("label")) for c, v in numeric.items()]
        labels = [F.struct(F.lit(c).alias("column"), F.lit(None).cast("double").alias("value"), F.col(c).alias("label")) for c in text]
        return df.select(F.explode(F.array(*numbers, *labels)).alias("x")).groupBy("x.column", "x.value", "x.label").agg(F.count("*").alias(side))

    both = (long(stored, "a").withColumn("b", F.lit(0).cast("long")).unionByName(long(current, "b").withColumn("a", F.lit(0).cast("long")))
            .groupBy("column", "value", "label").agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    there = F.col("value").isNotNull() | F.col("label").isNotNull()
    count = lambda x, when: F.coalesce(F.sum(F.when(when, F.col(x))), F.lit(0))
    totals = both.groupBy("column").agg(count("a", there).alias("stored_count"), count("b", there).alias("current_count"),
                                        count("a", ~there).alias("stored_missing"), count("b", ~there).alias("current_missing"))
    gaps = largest_gap(both.filter("value IS NOT NULL").select("column", "value", "a", "b"))
    shares = [F.try_divide(F.col(x), F.col(n)) for x, n in (("a", "stored_count"), ("b", "current_count"))]
    mixes = both.filter("label IS NOT NULL").join(totals, "column").groupBy("column").agg((F.sum(F.abs(shares[0] - shares[1])) / 2).alias("distance"))
    distance = F.when((F.col("stored_count") > 0) & (F.col("current_count") > 0), F.col("distance"))
    every = stored.sparkSession.createDataFrame([(c,) for c in [*numeric, *text]], "column string")
    filled = every.join(totals, "column", "left").join(gaps.unionByName(mixes), "column", "left").fillna(0, ["stored_count", "current_count", "stored_missing", "current_missing"])
    return filled.select("column", "stored_count", "current_count", "stored_missing", "current_missing", distance.alias("distance"))
