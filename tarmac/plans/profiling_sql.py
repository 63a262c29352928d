"""Reference SQL (DuckDB) of the profiling jobs, built from the same column lists."""

from tarmac.operators.profiling import (
    CATEGORY_COLUMNS, CORRELATION_COLUMNS, NUMERIC_ANALYSIS_COLUMNS, PAIR_FEATURES,
)
from tarmac.plans.weather_sql import nn

DOUBLE_COLUMNS = {"temperature", "visibility", "gusts_wind", "wind_speed"}
PROFILE_ROWS = "SELECT * FROM feature_store WHERE dep_delay IS NULL OR dep_delay <= 120"
THRESHOLD_ROWS = "SELECT * FROM feature_store WHERE dep_delay IS NULL OR dep_delay <= 62"
WIND_CODE = ("CASE wind_dir WHEN 'SW' THEN 0 WHEN 'S' THEN 1 WHEN 'SE' THEN 2 WHEN 'E' THEN 3 "
             "WHEN 'NE' THEN 4 WHEN 'N' THEN 5 WHEN 'NW' THEN 6 WHEN 'W' THEN 7 END")


def value(c: str) -> str:
    """A column as double with NaN as NULL."""
    if c == "wind_dir":
        return f"CAST(({WIND_CODE}) AS DOUBLE)"
    return nn(f"CAST({c} AS DOUBLE)") if c in DOUBLE_COLUMNS else f"CAST({c} AS DOUBLE)"


DESCRIBE_NUMERIC = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count({value(c)})::BIGINT AS count, avg({value(c)}) AS mean, "
    f"stddev_samp({value(c)}) AS std, min({value(c)}) AS min, quantile_cont({value(c)}, 0.25) AS q25, "
    f"quantile_cont({value(c)}, 0.5) AS q50, quantile_cont({value(c)}, 0.75) AS q75, max({value(c)}) AS max, "
    f"NULL::BIGINT AS distinct, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM ({PROFILE_ROWS})"
    for c in NUMERIC_ANALYSIS_COLUMNS)

DESCRIBE_TEXT = f"""
SELECT 'wind_dir' AS "column", coalesce(sum(n), 0)::BIGINT AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std,
       NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max,
       count(*)::BIGINT AS distinct, arg_min(v, (-n, v)) AS top, max(n)::BIGINT AS freq
FROM (SELECT wind_dir AS v, count(*) AS n FROM ({PROFILE_ROWS}) WHERE wind_dir IS NOT NULL GROUP BY wind_dir)
"""

DESCRIBE_FEATURE_COLUMNS = f"{DESCRIBE_NUMERIC} UNION ALL {DESCRIBE_TEXT}"


def _bins(x: str, lo: str, hi: str, bins: int) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {lo} = {hi} THEN 1 "
            f"ELSE least(floor(({x} - {lo}) / ({hi} - {lo}) * {bins}) + 1, {bins}) END")


def histograms(bins: int = 20) -> str:
    parts = []
    for c in NUMERIC_ANALYSIS_COLUMNS:
        parts.append(f"""
SELECT '{c}' AS "column", b::INTEGER AS bin, lo + (b - 1) * (hi - lo) / {float(bins)} AS lower,
       lo + b * (hi - lo) / {float(bins)} AS upper, NULL::VARCHAR AS value, count(*)::BIGINT AS count
FROM (SELECT {_bins('x', 'lo', 'hi', bins)} AS b, lo, hi
      FROM (SELECT {value(c)} AS x FROM ({PROFILE_ROWS})) r,
           (SELECT min({value(c)}) AS lo, max({value(c)}) AS hi FROM ({PROFILE_ROWS})) m
      WHERE x IS NOT NULL)
GROUP BY b, lo, hi""")
    parts.append(f"""
SELECT 'wind_dir' AS "column", NULL::INTEGER AS bin, NULL::DOUBLE AS lower, NULL::DOUBLE AS upper,
       wind_dir AS value, count(*)::BIGINT AS count
FROM ({PROFILE_ROWS}) WHERE wind_dir IS NOT NULL GROUP BY wind_dir""")
    return " UNION ALL ".join(parts)


FEATURE_HISTOGRAMS = histograms()


def box_stats(k: float = 1.5) -> str:
    parts = []
    for c in NUMERIC_ANALYSIS_COLUMNS:
        parts.append(f"""
SELECT * FROM (
  WITH r AS (SELECT {value(c)} AS x FROM ({PROFILE_ROWS}) WHERE {value(c)} IS NOT NULL),
  q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM r)
  SELECT '{c}' AS "column", q.q1, q.median, q.q3,
         min(CASE WHEN r.x >= q.q1 - {k} * (q.q3 - q.q1) THEN r.x END) AS lower_whisker,
         max(CASE WHEN r.x <= q.q3 + {k} * (q.q3 - q.q1) THEN r.x END) AS upper_whisker,
         count(CASE WHEN r.x < q.q1 - {k} * (q.q3 - q.q1) OR r.x > q.q3 + {k} * (q.q3 - q.q1) THEN 1 END)::BIGINT
           AS outliers
  FROM q LEFT JOIN r ON TRUE GROUP BY q.q1, q.median, q.q3)""")
    return " UNION ALL ".join(parts)


BOX_STATS = box_stats()

MEAN_DELAY_BY_CATEGORY = f"""
WITH r AS (SELECT * FROM ({PROFILE_ROWS}) WHERE dep_delay IS NOT NULL),
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS VARCHAR) AS level, CAST(dep_delay AS DOUBLE) AS y FROM r" for c in CATEGORY_COLUMNS)})
SELECT feature, level, count(*)::BIGINT AS n, avg(y) AS mean_delay, stddev_samp(y) AS sd,
       avg(y) - 1.96 * stddev_samp(y) / sqrt(count(*)) AS ci_low,
       avg(y) + 1.96 * stddev_samp(y) / sqrt(count(*)) AS ci_high
FROM l GROUP BY feature, level
"""

# Mean delay per airline with its normal-approximation 95% interval.
DELAY_BY_AIRLINE = f"""
SELECT airline_iata_code, count(*)::BIGINT AS n, avg(y) AS mean_delay, stddev_samp(y) AS sd,
       avg(y) - 1.96 * stddev_samp(y) / sqrt(count(*)) AS ci_low,
       avg(y) + 1.96 * stddev_samp(y) / sqrt(count(*)) AS ci_high
FROM (SELECT airline_iata_code, CAST(dep_delay AS DOUBLE) AS y FROM ({PROFILE_ROWS}) WHERE dep_delay IS NOT NULL)
GROUP BY airline_iata_code
"""


def pair_density(bins: int = 20) -> str:
    parts = []
    for f in PAIR_FEATURES:
        parts.append(f"""
SELECT '{f}' AS feature, ({_bins('x', 'xlo', 'xhi', bins)})::INTEGER AS x_bin,
       ({_bins('y', 'ylo', 'yhi', bins)})::INTEGER AS y_bin, count(*)::BIGINT AS count
FROM (SELECT {value(f)} AS x, CAST(dep_delay AS DOUBLE) AS y FROM ({PROFILE_ROWS})
      WHERE dep_delay IS NOT NULL AND {value(f)} IS NOT NULL) r,
     (SELECT min({value(f)}) AS xlo, max({value(f)}) AS xhi, min(CAST(dep_delay AS DOUBLE)) AS ylo,
             max(CAST(dep_delay AS DOUBLE)) AS yhi
      FROM ({PROFILE_ROWS}) WHERE dep_delay IS NOT NULL AND {value(f)} IS NOT NULL) m
GROUP BY 1, 2, 3""")
    return " UNION ALL ".join(parts)


DELAY_PAIR_DENSITY = pair_density()


def _corr(a: str, b: str) -> str:
    xa, xb = value(a), value(b)
    den = f"sqrt(regr_sxx({xb}, {xa}) * regr_syy({xb}, {xa}))"
    return f"CASE WHEN {den} = 0 THEN NULL ELSE regr_sxy({xb}, {xa}) / {den} END"


FEATURE_CORRELATION_MATRIX = " UNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, {_corr(a, b)} AS r FROM ({PROFILE_ROWS})"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)

MEAN_DELAY_BY_WIND_AND_DAYPART = """
SELECT wind_dir,
       CASE WHEN time BETWEEN 21 AND 23 OR time BETWEEN 0 AND 5 THEN 'night'
            WHEN time BETWEEN 6 AND 10 THEN 'morning' WHEN time BETWEEN 11 AND 14 THEN 'late_morning'
            WHEN time BETWEEN 15 AND 17 THEN 'afternoon' ELSE 'evening' END AS daypart,
       count(*)::BIGINT AS flights, avg(dep_delay) AS mean_delay
FROM feature_store WHERE dep_delay IS NOT NULL AND dep_delay <= 62
GROUP BY 1, 2
"""

FIT_QUANTILE_THRESHOLDS = f"""
SELECT quantile_cont({value('visibility')}, 0.125) AS visibility_threshold,
       quantile_cont({value('gusts_wind')}, 0.85) AS gusts_threshold
FROM ({THRESHOLD_ROWS})
"""
