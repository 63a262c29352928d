"""Results must not depend on partitioning, clock changes or NaN measures. The rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tarmac.operators.model import BoostParams, MODEL_FEATURES, fit_delay_model, predict
from tarmac.operators.weather import select_forecast_horizon
from tarmac.plans.model import model_inputs
from tarmac.sources.tables import read_table


def test_model_ignores_input_partitions(spark, small):
    _, matrix = model_inputs(spark, small)
    rows = matrix.select("dep_delay", *MODEL_FEATURES)
    few = BoostParams(num_trees=3, max_depth=3)
    a, b = (predict(fit_delay_model(rows.repartition(n), few, partitions=4), rows.distinct()).orderBy(*rows.columns).collect() for n in (2, 7))
    assert all(abs(x["prediction"] - y["prediction"]) < 1e-6 for x, y in zip(a, b))


def test_today_starts_at_the_next_hour_when_clocks_go_back(spark, small):
    series = [(f"2024-10-27T{h:02d}:00:00Z", [("t", [1.0])]) for h in range(6)]
    docs = spark.createDataFrame([("aaa", "forecast", "2024-10-27T00:10:00Z", dt.datetime(2024, 10, 27, 0, 20), series)],
                                 read_table(spark, small, "weather_points").schema)
    sites = read_table(spark, small, "sites").limit(1).withColumns({"site": F.lit("aaa"), "tz": F.lit("Europe/Stockholm")})
    assert select_forecast_horizon(docs, sites, "today").agg(F.min("valid_utc")).first()[0] == dt.datetime(2024, 10, 27, 1)
