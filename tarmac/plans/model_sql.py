"""Reference SQL (DuckDB) of the deterministic model-input jobs."""

from tarmac.plans.profiling_sql import FIT_QUANTILE_THRESHOLDS, WIND_CODE

MODEL_ROWS = "SELECT * FROM feature_store WHERE dep_delay IS NOT NULL AND dep_delay <= 62"


def _flag(cond: str) -> str:
    return f"(CASE WHEN {cond} THEN 1 ELSE 0 END)::INTEGER"


ENCODE_MODEL_MATRIX = f"""
SELECT dep_delay::INTEGER AS dep_delay, month::INTEGER AS month, CAST(trunc(temperature) AS INTEGER) AS temperature,
       {_flag("wind_dir = 'SE'")} AS se_wind, {_flag("wind_dir IN ('E', 'NE', 'N')")} AS ne_wind,
       {_flag("visibility <= t.visibility_threshold")} AS low_visibility,
       {_flag("temperature <= 0")} AS below_zero, {_flag("temperature > 20")} AS over_twenty_degree,
       {_flag("gusts_wind <= t.gusts_threshold")} AS normal_wind,
       {_flag("gusts_wind > t.gusts_threshold")} AS strong_wind,
       {_flag("sort_prep = 1")} AS snow, {_flag("month IN (1, 7, 12)")} AS up_months,
       {_flag("month IN (2, 3, 4, 5, 10)")} AS down_months,
       {_flag("airline_iata_code IN ('hp', 'n9') OR arr_ap_iata_code IN ('lla', 'krf', 'mhq', 'oer')")} AS local_flight,
       {_flag("day_of_week IN (2, 3, 4)")} AS mid_week, {_flag("day_of_week NOT IN (2, 3, 4, 7)")} AS extreme_week,
       {_flag("low_cloud = 0")} AS perfect_sky,
       {_flag("time BETWEEN 21 AND 23 OR time BETWEEN 0 AND 5")} AS night,
       {_flag("time BETWEEN 6 AND 10")} AS morning, {_flag("time BETWEEN 15 AND 17")} AS afternoon,
       {_flag("NOT (time BETWEEN 21 AND 23 OR time BETWEEN 0 AND 5) AND NOT time BETWEEN 6 AND 17")} AS evening
FROM ({MODEL_ROWS}) f, ({FIT_QUANTILE_THRESHOLDS}) t
"""

ORDINAL_MODEL_MATRIX = f"""
SELECT dep_delay, dep_ap_terminal, flight_within_60min, time, month, day_of_week, temperature, visibility,
       pressure::BIGINT AS pressure, humidity::BIGINT AS humidity, wind_speed, total_cloud::BIGINT AS total_cloud,
       sort_prep::BIGINT AS sort_prep, ({WIND_CODE})::BIGINT AS wind_dir
FROM feature_store WHERE dep_delay IS NULL OR dep_delay <= 120
"""

DELAY_BASELINE_METRICS = f"""
WITH m AS ({ENCODE_MODEL_MATRIX}), a AS (SELECT avg(dep_delay) AS mu FROM m)
SELECT count(*)::BIGINT AS rows, any_value(mu) AS mean_delay, avg(abs(dep_delay - mu)) AS mae,
       avg((dep_delay - mu) * (dep_delay - mu)) AS mse
FROM m, a
"""

PERFORMANCE_HISTORY = """
SELECT row_number() OVER (ORDER BY timestamp DESC)::INTEGER AS position, timestamp, mae, mse, dataset_size
FROM (SELECT DISTINCT ON (timestamp) * FROM model_runs)
"""
