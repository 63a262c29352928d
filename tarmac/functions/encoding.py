"""Model-feature flags of the delay model, as 0/1 integer columns.

Every flag is ``when(condition, 1).otherwise(0)``, so NULL input gives 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.weather import nan_to_null

# Wind labels flagged as south-east and as north-easterly.
SE_WIND = ["SE"]
NE_WIND = ["E", "NE", "N"]
# Months with more and with fewer delays.
UP_MONTHS = [1, 7, 12]
DOWN_MONTHS = [2, 3, 4, 5, 10]
# Regional carriers and regional destinations that make a flight local.
LOCAL_AIRLINES = ["hp", "n9"]
LOCAL_DESTINATIONS = ["lla", "krf", "mhq", "oer"]
# Weekdays (Monday 1) of mid week, and Sunday.
MID_WEEK = [2, 3, 4]
SUNDAY = 7
# Delay limits in minutes: rows above are dropped for the model and for profiling.
MODEL_DELAY_LIMIT = 62
PROFILE_DELAY_LIMIT = 120

# The twenty model features, in vector order, after the label ``dep_delay``.
MODEL_FEATURES = [
    "month", "temperature", "se_wind", "ne_wind", "low_visibility", "below_zero",
    "over_twenty_degree", "normal_wind", "strong_wind", "snow", "up_months", "down_months",
    "local_flight", "mid_week", "extreme_week", "perfect_sky", "night", "morning",
    "afternoon", "evening",
]


def flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def daypart(hour: str | Column) -> Column:
    """night 21-23 and 0-5, morning 6-10, late_morning 11-14, afternoon 15-17, else evening."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return (F.when(h.between(21, 23) | h.between(0, 5), "night")
            .when(h.between(6, 10), "morning")
            .when(h.between(11, 14), "late_morning")
            .when(h.between(15, 17), "afternoon")
            .otherwise("evening"))


def model_flags(visibility_threshold: Column, gusts_threshold: Column) -> dict[str, Column]:
    """The twenty feature expressions over feature-table columns, in vector order."""
    t, visibility, gusts = (nan_to_null(c) for c in ("temperature", "visibility", "gusts_wind"))
    h = F.col("time")
    night = h.between(21, 23) | h.between(0, 5)
    return {
        "month": F.col("month").cast("int"),
        "temperature": t.cast("int"),
        "se_wind": flag(F.col("wind_dir").isin(SE_WIND)),
        "ne_wind": flag(F.col("wind_dir").isin(NE_WIND)),
        "low_visibility": flag(visibility <= visibility_threshold),
        "below_zero": flag(t <= 0),
        "over_twenty_degree": flag(t > 20),
        "normal_wind": flag(gusts <= gusts_threshold),
        "strong_wind": flag(gusts > gusts_threshold),
        "snow": flag(F.col("sort_prep") == 1),
        "up_months": flag(F.col("month").isin(UP_MONTHS)),
        "down_months": flag(F.col("month").isin(DOWN_MONTHS)),
        "local_flight": flag(F.col("airline_iata_code").isin(LOCAL_AIRLINES)
                             | F.col("arr_ap_iata_code").isin(LOCAL_DESTINATIONS)),
        "mid_week": flag(F.col("day_of_week").isin(MID_WEEK)),
        "extreme_week": flag(~F.col("day_of_week").isin(MID_WEEK + [SUNDAY])),
        "perfect_sky": flag(F.col("low_cloud") == 0),
        "night": flag(night),
        "morning": flag(h.between(6, 10)),
        "afternoon": flag(h.between(15, 17)),
        "evening": flag(~night & ~h.between(6, 17)),
    }
