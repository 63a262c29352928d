"""Properties: exact counts against brute force, partitions of flights, idempotent stores, splits."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import features as FE
from tarmac.operators import flights as FL
from tarmac.operators import model as M
from tarmac.operators.profiling import model_rows
from tarmac.sources.tables import read_table
from tests.oracle import spark_rows


def test_density_matches_brute_force_across_buckets(spark):
    rng = random.Random(7)
    start = dt.datetime(2024, 10, 26, 22, 0)
    rows = [(rng.choice(["arn", "got"]), start + dt.timedelta(seconds=rng.randrange(0, 3 * 86400, 60)))
            for _ in range(400)]
    rows += [("arn", dt.datetime(2024, 10, 27, 23, 59)), ("arn", dt.datetime(2024, 10, 28, 0, 28))]
    df = spark.createDataFrame(rows, "dep_ap_iata_code string, dep_scheduled timestamp_ntz")
    got = sorted((r[0], r[1], r[2]) for r in FL.flights_within(df, bucket_seconds=3600).collect())
    want = sorted((a, t, sum(1 for b, u in rows if b == a and abs((u - t).total_seconds()) <= 1740))
                  for a, t in rows)
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, small):
    raw = read_table(spark, small, "archive_flights")
    a = sorted(map(tuple, FL.dedupe_codeshares(FL.flatten_archive(raw)).collect()))
    b = sorted(map(tuple, FL.dedupe_codeshares(FL.flatten_archive(raw.repartition(7))).collect()))
    assert a == b


def test_one_day_of_departed_live_flights_equals_the_whole_feed_filtered(spark, odd, small):
    for path in (odd, small):
        live, sites = read_table(spark, path, "live_flights"), read_table(spark, path, "sites")
        for (day,) in live.select("flight_date").distinct().collect():
            whole = FE.departed_live(live, sites).filter(F.col("flight_date") == F.lit(day))
            assert spark_rows(FE.departed_live_day(live, sites, day)) == spark_rows(whole)


def test_split_shares_and_stability(spark, data_root):
    rows = model_rows(read_table(spark, os.path.join(data_root, "sf0.01"), "feature_store"))
    n = rows.count()
    assert n >= 10_000
    split = M.assign_split(rows, 42, columns=schemas.FEATURE_COLUMNS)
    shares = {r.split: r["count"] / n for r in split.groupBy("split").count().collect()}
    for name, target in zip(["train", "validation", "test"], M.SPLIT_SHARES):
        assert abs(shares[name] - target) <= 0.01
    again = M.assign_split(rows.repartition(5).orderBy(F.rand(3)), 42, columns=schemas.FEATURE_COLUMNS)
    assert split.exceptAll(again).count() == 0
    other = M.assign_split(rows, 7, columns=schemas.FEATURE_COLUMNS)
    assert split.exceptAll(other).count() > 0
