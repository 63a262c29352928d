"""Calendar operators: local-day hour spines, weather coverage and the ingest manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.timeops import to_local
from tarmac.operators.common import checked_broadcast

# Hours either side of a UTC day that can still fall on the same local day (zones reach +-14 h).
ZONE_REACH_HOURS = 15


def date_range_per_site(df: DataFrame, date_col: str = "flight_date") -> DataFrame:
    """Every date from each site's smallest to its largest ``date_col``."""
    bounds = df.groupBy("site").agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.select("site", F.explode(F.sequence("_lo", "_hi")).alias("date"))


def local_day_spine(days: DataFrame, sites: DataFrame) -> DataFrame:
    """Every local hour that exists on each (site, date), with the UTC hour that supplies it.

    Candidate UTC hours around the day are mapped to local time and kept when
    they land on the day; a repeated local hour (clocks going back) keeps the
    earlier UTC hour, and a skipped hour (clocks going forward) is absent.
    ``slot`` is the grid's hourly file label ``yyyyMMddHH``.
    """
    tz = checked_broadcast(sites.select("site", "tz"))
    midnight = F.col("date").cast("timestamp")
    reach = F.expr(f"INTERVAL {ZONE_REACH_HOURS} HOURS")
    candidates = F.sequence(midnight - reach, midnight + F.expr("INTERVAL 23 HOURS") + reach,
                            F.expr("INTERVAL 1 HOUR"))
    x = (days.join(tz, "site", "inner")
             .withColumn("valid_utc", F.explode(candidates))
             .withColumn("_local", to_local(F.col("valid_utc"), F.col("tz")))
             .filter(F.to_date("_local") == F.col("date"))
             .withColumn("time", F.hour("_local").cast("long")))
    spine = x.groupBy("site", "date", "time").agg(F.min("valid_utc").alias("valid_utc"))
    return spine.withColumn("slot", F.date_format("valid_utc", "yyyyMMddHH"))


def weather_hour_coverage(spine: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per site and local day: hours that exist, hours with weather, and hours missing."""
    have = hourly.select("site", "date", "time").distinct().withColumn("_has", F.lit(1))
    x = spine.join(have, ["site", "date", "time"], "left")
    return (x.groupBy("site", "date")
             .agg(F.count(F.lit(1)).cast("int").alias("hours"),
                  F.count("_has").cast("int").alias("covered"))
             .withColumn("missing", (F.col("hours") - F.col("covered")).cast("int")))


# Landing-log slot labels per feed: (feed, parse format, Spark step, label format).
MANIFEST_FEEDS = [
    ("archive", "yyyy-MM-dd", "INTERVAL 1 DAY", "yyyy-MM-dd"),
    ("grid", "yyyyMMddHH", "INTERVAL 1 HOUR", "yyyyMMddHH"),
]


def missing_slots(landed: DataFrame, sites: DataFrame) -> DataFrame:
    """Archive days and grid hours between each site's first and last landed slot that never landed.

    Ranges are expanded with ``sequence`` per (feed, site) and compared with
    the landed slots through an anti-join, so a restart resumes exactly at
    the gaps; a slot landed twice counts as landed.
    """
    served = sites.select("site").distinct()
    parts = []
    for feed, fmt, step, label in MANIFEST_FEEDS:
        rows = (landed.filter(F.col("feed") == feed)
                      .join(checked_broadcast(served), "site", "left_semi")
                      .withColumn("_t", F.try_to_timestamp(F.col("slot"), F.lit(fmt)))
                      .filter(F.col("_t").isNotNull()))
        bounds = rows.groupBy("site").agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
        expected = (bounds.select("site", F.explode(F.sequence("_lo", "_hi", F.expr(step))).alias("_t"))
                          .select(F.lit(feed).alias("feed"), "site", F.date_format("_t", label).alias("slot")))
        done = landed.filter(F.col("feed") == feed).select("feed", "site", "slot")
        parts.append(expected.join(done, ["feed", "site", "slot"], "left_anti"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# How each weather feed names a document's time in its slot: digits to find, and the same as a timestamp.
SLOT_TIMES = {
    "analysis": (r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3 $4:$5:$6"),
    "forecast": (r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3 $4:$5:$6"),
    "grid": (r"\A(\d{4})(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3 $4:00:00"),
}


def feed_freshness(runs: DataFrame, landed: DataFrame, max_age_seconds: int) -> DataFrame:
    """For each run and weather feed, the newest document landed by then, its age, and whether that is too old.

    Landings and runs of a site and feed share one timeline, on which a running
    maximum carries the newest document time to each run; no run is paired with
    the landings before it.
    """
    document = F.coalesce(*[F.when((F.col("feed") == feed) & F.col("slot").rlike(digits), F.regexp_replace("slot", digits, text)).try_cast("timestamp")
                            for feed, (digits, text) in SLOT_TIMES.items()])
    documents = landed.select("site", "feed", F.col("landed_at").alias("at"), document.alias("document")).filter("document IS NOT NULL")
    asked = runs.select("site", F.explode(F.lit(list(SLOT_TIMES))).alias("feed"), F.col("scored_at").alias("at"), F.struct("run_id", "as_of").alias("run"))
    up_to_now = Window.partitionBy("site", "feed").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = (asked.unionByName(documents, allowMissingColumns=True)
              .withColumn("newest_document", F.max("document").over(up_to_now)).filter("run IS NOT NULL"))
    age = F.unix_seconds("at") - F.unix_seconds("newest_document")
    return newest.select("run.run_id", "site", F.col("at").alias("scored_at"), "run.as_of", "feed", "newest_document", age.alias("age_seconds"),
                         F.coalesce(age > max_age_seconds, F.lit(True)).alias("stale"))
