"""Exact quantiles against sorted values, laws of the drift distance, and training on past days only."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import distribution
from tarmac.operators import model as M
from tarmac.operators.distribution import drift, exact_quantiles
from tarmac.operators.profiling import numeric_value
from tarmac.plans.boards import scheduled_flights
from tarmac.plans.model import backtest
from tarmac.sources.tables import read_table


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_quantiles_equal_those_of_sorted_values(spark, monkeypatch, accuracy):
    monkeypatch.setattr(distribution, "ACCURACY", accuracy)
    rng = random.Random(accuracy)
    columns = {"ties": lambda: float(rng.choice([1, 1, 1, 2, 7])), "spread": lambda: rng.gauss(0, 50), "gaps": lambda: rng.choice([None, math.nan, rng.random()]),
               "none": lambda: None}
    for n in (0, 1, 2, 3, 700):
        rows = [tuple(f() for f in columns.values()) for _ in range(n)]
        df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(3)
        shares = [0.0, 0.125, 0.5, 0.85, 1.0]
        found = exact_quantiles(df, {c: numeric_value(df, c) for c in columns}, shares)
        for i, c in enumerate(columns):
            values = [r[i] for r in rows if r[i] is not None and not math.isnan(r[i])]
            assert found[c] == (pytest.approx(np.quantile(values, shares).tolist()) if values else None)


def test_drift_laws(spark):
    rng = random.Random(3)
    rows = lambda n, shift: spark.createDataFrame(
        [(rng.choice([None, float(rng.randint(0, 9) + shift)]), rng.random() + 5 * shift, rng.choice(["N", "S", None][:3 - shift]), None) for _ in range(n)],
        "a double, b double, wind string, empty double")
    a, b = rows(300, 0).persist(), rows(200, 1).persist()
    measure = lambda x, y: {r["column"]: r for r in drift(x, y, {c: F.col(c) for c in ("a", "b", "empty")}, ["wind"]).collect()}
    found = measure(a, b)

    def shares(df, c):
        values = [r[0] for r in df.select(c).collect() if r[0] is not None]
        return {v: values.count(v) / len(values) for v in set(values)}

    p, q = shares(a, "a"), shares(b, "a")
    gap = max(abs(sum(s for v, s in p.items() if v <= x) - sum(s for v, s in q.items() if v <= x)) for x in {*p, *q})
    assert found["a"]["distance"] == pytest.approx(gap) and found["b"]["distance"] == 1 and found["empty"]["distance"] is None
    p, q = shares(a, "wind"), shares(b, "wind")
    assert found["wind"]["distance"] == pytest.approx(sum(abs(p.get(x, 0) - q.get(x, 0)) for x in "NS") / 2)
    assert found["a"]["stored_count"] + found["a"]["stored_missing"] == 300 and found["empty"]["current_missing"] == 200
    distances = {c: r["distance"] for c, r in found.items()}
    for other in (measure(b, a), measure(a.union(a).union(a), b)):
        assert {c: r["distance"] for c, r in other.items()} == pytest.approx(distances)
    assert {r["distance"] for c, r in measure(a, a).items() if c != "empty"} == {0}


def test_later_days_leave_earlier_blocks_alone(spark, small):
    features = read_table(spark, small, "feature_store").withColumn("date", F.date_add("date", F.pmod(F.xxhash64("flight_iata_number"), F.lit(10)).cast("int")))
    few = M.BoostParams(num_trees=2, max_depth=2)
    before = {r.block: r for r in backtest(features, params=few).collect()}
    assert sorted(before) == [2, 3, 4, 5]
    assert all(a.train_rows + a.test_rows == b.train_rows and a.last_date < b.first_date for a, b in zip(before.values(), list(before.values())[1:]))
    late = F.col("date") >= F.lit(before[5].first_date)
    changed = features.withColumn("dep_delay", F.when(late, F.lit(3)).otherwise(F.col("dep_delay"))).withColumn("visibility", F.when(late, 0.0).otherwise(F.col("visibility")))
    after = {r.block: r for r in backtest(changed, params=few).collect()}
    assert [after[b] for b in (2, 3, 4)] == [before[b] for b in (2, 3, 4)] and after[5].baseline_mae != before[5].baseline_mae


def test_older_documents_with_the_same_departures_leave_the_board_whole(spark, small, scratch):
    live = read_table(spark, small, "live_flights")
    day = live.agg(F.max("flight_date")).first()[0]
    whole = scheduled_flights(spark, small, [day]).count()
    # A made-up earlier day whose document lists the same departures.
    older = live.filter(F.col("flight_date") == day).withColumn("flight_date", F.lit(day - dt.timedelta(days=40)))
    live.unionByName(older).write.parquet(f"{scratch}/live_flights.parquet")
    read_table(spark, small, "sites").write.parquet(f"{scratch}/sites.parquet")
    assert whole > 0 and scheduled_flights(spark, scratch, [day]).count() == whole
