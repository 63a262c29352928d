"""Departure-feed operators: flatten, deduplicate codeshares, status filter, traffic density."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.timeops import (
    delay_minutes, hhmm, ntz_seconds, parse_instant, parse_wall_clock, to_local,
)
from tarmac.operators.common import checked_broadcast, first_per_key
from tarmac.session import checkpoint_dir

# Feed defaults for missing values.
MISSING_CODE = "0"
# Statuses that mark a flight as flown in each feed, and as still to fly.
ARCHIVE_DEPARTED = "active"
LIVE_DEPARTED = "departed"
LIVE_SCHEDULED = "scheduled"

FLIGHT_KEY = ["dep_ap_iata_code", "dep_scheduled", "arr_ap_iata_code"]
LIVE_FLIGHT_KEY = ["dep_ap_iata_code", "sched_utc", "arr_ap_iata_code"]

FLAT_ARCHIVE_COLUMNS = [
    "site", "flight_date", "doc_pos", "status", "dep_ap_iata_code", "dep_delay",
    "dep_scheduled", "dep_ap_terminal", "dep_ap_gate", "arr_scheduled", "arr_ap_iata_code",
    "airline_iata_code", "flight_iata_number",
]
FLAT_LIVE_COLUMNS = [
    "site", "flight_date", "fetched_at", "doc_pos", "status", "dep_ap_iata_code",
    "arr_ap_iata_code", "airline_iata_code", "flight_iata_number", "dep_ap_terminal",
    "dep_ap_gate", "sched_utc", "actual_utc", "dep_scheduled", "arr_scheduled", "dep_delay",
]


def terminal_number(c: Column) -> Column:
    """First run of digits of a terminal text as a number; 0 when NULL or without digits."""
    digits = F.regexp_extract(c, r"(\d+)", 1)
    return F.coalesce(digits.try_cast("long"), F.lit(0).cast("long"))


def code_or_missing(c: Column, empty_too: bool = True) -> Column:
    """The feed's ``'0'`` for a missing (and optionally empty) code."""
    cond = c.isNull() | (c == "") if empty_too else c.isNull()
    return F.when(cond, F.lit(MISSING_CODE)).otherwise(c)


def flatten_archive(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One flat departure row per archive entry, repeats included, with the feed's defaults.

    Columns named in ``carry`` are kept as they are, after the others.
    """
    dep = F.col("departure")
    return raw.select(
        "site", "flight_date", "doc_pos", "status",
        dep["iataCode"].alias("dep_ap_iata_code"),
        F.coalesce(dep["delay"], F.lit(0).cast("long")).alias("dep_delay"),
        parse_wall_clock(dep["scheduledTime"]).alias("dep_scheduled"),
        terminal_number(dep["terminal"]).alias("dep_ap_terminal"),
        F.coalesce(dep["gate"], F.lit(MISSING_CODE)).alias("dep_ap_gate"),
        parse_wall_clock(F.col("arrival.scheduledTime")).alias("arr_scheduled"),
        F.col("arrival.iataCode").alias("arr_ap_iata_code"),
        code_or_missing(F.col("airline.iataCode")).alias("airline_iata_code"),
        code_or_missing(F.col("flight.iataNumber")).alias("flight_iata_number"),
        *carry,
    )


def dedupe_codeshares(flat: DataFrame, keys: Sequence[str] = FLIGHT_KEY,
                      order: Sequence[str] = ("flight_date", "doc_pos", "site")) -> DataFrame:
    """First listing in document order of each physical departure (scheduled time, origin, destination)."""
    return first_per_key(flat.filter(F.col(keys[1]).isNotNull()), keys, [F.col(c) for c in order])


def filter_status(df: DataFrame, allowed: str | Sequence[str]) -> DataFrame:
    """Keep rows whose status is one of ``allowed``, compared exactly; runs after deduplication."""
    allowed = [allowed] if isinstance(allowed, str) else list(allowed)
    return df.filter(F.col("status").isin(allowed))


def flights_within(df: DataFrame, minutes: int = 60, by: Sequence[str] = ("dep_ap_iata_code",),
                   ts: str = "dep_scheduled", bucket_seconds: int = 86400,
                   name: str | None = None) -> DataFrame:
    """Add ``flight_within_<minutes>min``: rows of the same ``by`` group scheduled within the window.

    Two flights count as within when ``ceil(|dt seconds| / 60) < minutes / 2``,
    which for 60 minutes is at most 1,740 s apart; the row itself is counted.

    A plain range window partitioned by airport would put a hub's whole
    history in one task. Rows are instead bucketed by ``(group, time bucket)``;
    rows close to a bucket edge are copied into the neighbouring bucket, each
    bucket is counted with an exact range frame, and only each row's home copy
    is kept. The counts equal the unbucketed window because the reach is
    shorter than a bucket.
    """
    reach = 60 * (math.ceil(minutes / 2) - 1)
    if reach >= bucket_seconds:
        raise ValueError("bucket_seconds must exceed the counting reach")
    name = name or f"flight_within_{minutes}min"
    t = F.col(ts)
    secs = ntz_seconds(t) if dict(df.dtypes)[ts] == "timestamp_ntz" else F.unix_seconds(t)
    b = F.lit(bucket_seconds)
    x = (df.withColumn("_e", secs)
           .withColumn("_b", F.floor(F.col("_e") / b).cast("long")))
    copies = F.array(
        F.struct(F.col("_b").alias("bucket"), F.lit(True).alias("home")),
        F.when(F.col("_e") - F.col("_b") * b <= reach,
               F.struct((F.col("_b") - 1).alias("bucket"), F.lit(False).alias("home"))),
        F.when((F.col("_b") + 1) * b - F.col("_e") <= reach,
               F.struct((F.col("_b") + 1).alias("bucket"), F.lit(False).alias("home"))),
    )
    x = x.withColumn("_c", F.explode(F.filter(copies, lambda s: s.isNotNull())))
    w = (Window.partitionBy(*by, F.col("_c.bucket"))
         .orderBy("_e").rangeBetween(-reach, reach))
    counted = x.withColumn(name, F.count(F.lit(1)).over(w))
    return counted.filter(F.col("_c.home")).drop("_e", "_b", "_c")


def flatten_live(raw: DataFrame, sites: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One flat row per live entry: lower-case codes, numeric terminal, UTC and local times, delay.

    Columns named in ``carry`` are kept as they are, after the others.
    """
    tz = checked_broadcast(sites.select("site", "tz"))
    x = raw.join(tz, "site", "left")
    sched = parse_instant(F.col("departureTime.scheduledUtc"))
    actual = parse_instant(F.col("departureTime.actualUtc"))
    arrival = parse_instant(F.col("arrivalTime"))
    x = x.select(
        "site", "flight_date", "fetched_at", "doc_pos",
        F.lower(F.col("locationAndStatus.flightLegStatusEnglish")).alias("status"),
        F.lower(F.col("flightLegIdentifier.departureAirportIata")).alias("dep_ap_iata_code"),
        F.lower(F.col("flightLegIdentifier.arrivalAirportIata")).alias("arr_ap_iata_code"),
        code_or_missing(F.lower(F.col("airlineOperator.iata")), False).alias("airline_iata_code"),
        code_or_missing(F.lower(F.col("flightId")), False).alias("flight_iata_number"),
        terminal_number(F.col("locationAndStatus.terminal")).alias("dep_ap_terminal"),
        code_or_missing(F.col("locationAndStatus.gate"), False).alias("dep_ap_gate"),
        sched.alias("sched_utc"), actual.alias("actual_utc"),
        to_local(sched, F.col("tz")).alias("dep_scheduled"),
        to_local(arrival, F.col("tz")).alias("_arr_local"),
        *carry,
    )
    return (x.withColumn("arr_scheduled", F.coalesce("_arr_local", "dep_scheduled"))
             .withColumn("dep_delay", delay_minutes("sched_utc", "actual_utc"))
             .select(*FLAT_LIVE_COLUMNS, *carry))


# Largest set of (site, day) documents joined as a broadcast; beyond it the join shuffles.
SITE_DAY_BOUND = 1_000_000


def latest_documents(flat: DataFrame, bound: int = SITE_DAY_BOUND) -> DataFrame:
    """Entries of the most recently fetched document of each (site, local day).

    The newest fetch per site-day is a partial aggregate (one small row per
    site-day leaves each partition), and entries are kept by a semi join on
    it, broadcast only under ``bound`` site-days; the feed itself is not
    shuffled.
    """
    newest = flat.groupBy("site", "flight_date").agg(F.max("fetched_at").alias("fetched_at"))
    return flat.join(checked_broadcast(newest, bound), ["site", "flight_date", "fetched_at"], "left_semi")


def dedupe_live(latest: DataFrame) -> DataFrame:
    """One listing per physical live departure: smallest position among the latest documents."""
    return dedupe_codeshares(latest, LIVE_FLIGHT_KEY, ("doc_pos", "flight_date", "fetched_at", "site"))


def order_departures(latest: DataFrame) -> DataFrame:
    """Number each site's departures of a local day in scheduled order, ties by position."""
    w = Window.partitionBy("site", "flight_date").orderBy("sched_utc", "doc_pos")
    return (latest.filter(F.col("sched_utc").isNotNull())
                  .withColumn("position", F.row_number().over(w).cast("int"))
                  .select("site", "flight_date", "position", "doc_pos", "sched_utc",
                          "flight_iata_number", "arr_ap_iata_code"))


def clock_labels(df: DataFrame, sched: str = "dep_scheduled", delay: str = "dep_delay") -> DataFrame:
    """Add ``ontime`` and ``delayed`` ``HH:mm`` labels; the delayed clock wraps past midnight."""
    late = F.timestamp_add("MINUTE", F.col(delay), F.col(sched))
    return df.withColumn("ontime", hhmm(sched)).withColumn("delayed", hhmm(late))


def route_reliability(flat: DataFrame) -> DataFrame:
    """Per route: scheduled, flown and cancelled departures, and the mean and 90th percentile delay of those that flew.

    ``flat`` holds one listing per departure. The percentile keeps a count per
    distinct delay in whole minutes, so a busy route costs no more than a quiet one.
    """
    flown = F.col("status") == ARCHIVE_DEPARTED
    delay = F.when(flown, F.col("dep_delay"))
    return flat.groupBy("dep_ap_iata_code", "arr_ap_iata_code").agg(
        F.count(F.lit(1)).alias("scheduled"), F.count_if(flown).alias("flown"),
        F.count_if(F.lower("status") == "cancelled").alias("cancelled"),
        F.avg(delay).alias("mean_delay"), F.percentile(delay, 0.9).alias("p90_delay"))


def status_changes(flat: DataFrame) -> DataFrame:
    """Per live departure: number of fetches, first and last status, and whether it ever changed.

    One shuffle on the departure key serves both the per-fetch deduplication
    and the per-departure aggregate, since a partitioning on a key prefix
    satisfies both groupings.
    """
    x = flat.filter(F.col("sched_utc").isNotNull()).repartition(*LIVE_FLIGHT_KEY)
    per_fetch = x.groupBy(*LIVE_FLIGHT_KEY, "fetched_at").agg(
        F.min_by("status", F.struct("doc_pos", "flight_date", "site")).alias("status"))
    return per_fetch.groupBy(*LIVE_FLIGHT_KEY).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min_by("status", "fetched_at").alias("first_status"),
        F.max_by("status", "fetched_at").alias("last_status"),
        ((F.countDistinct("status") > 1)
         | (F.max(F.col("status").isNull()) & F.max(F.col("status").isNotNull()))).alias("changed"),
    )


# Whose past delays a departure is given: the origin's, and those of its departures that also share a column.
PAST_GROUPS = {"site": [], "route": ["arr_ap_iata_code"], "airline": ["airline_iata_code"], "number": ["flight_iata_number"]}


def past_delays(departed: DataFrame, lag: int = 2) -> DataFrame:
    """Number and mean delay of earlier departures of each departure's origin, route, airline and flight number.

    Earlier means at least ``lag`` local days before. Delays are first summed
    per group and day, so a running sum over a group's days, not its flights,
    tells the past of each day. An unknown airline or flight number has no past.

    The departures and all their groups' pasts then meet by origin and day, in
    one shuffle: however long the history, an origin's day stays small.
    """
    checkpoint_dir(departed.sparkSession)
    flights = departed.select(*FLIGHT_KEY, "airline_iata_code", "flight_iata_number", "dep_delay", F.to_date("dep_scheduled").alias("_day")).checkpoint()
    out = flights.drop("dep_delay")
    for name, shared in PAST_GROUPS.items():
        keys = ["dep_ap_iata_code", *shared]
        days = flights.groupBy(*keys, "_day").agg(F.count(F.lit(1)).alias("n"), F.sum("dep_delay").alias("total"))
        if name in ("airline", "number"):
            days = days.filter(F.col(shared[0]).isNull() | (F.col(shared[0]) != MISSING_CODE))
        before = Window.partitionBy(*keys).orderBy(F.unix_date("_day")).rangeBetween(Window.unboundedPreceding, -lag)
        past = days.select(*keys, "_day", F.lit(name).alias("_group"), F.sum("n").over(before).alias("_flights"),
                           F.try_divide(F.sum("total").over(before), F.sum("n").over(before)).alias("_delay"))
        out = out.unionByName(past.filter("_day IS NOT NULL AND _flights > 0"), allowMissingColumns=True)
    # Each task sorts its rows once per group, so it gets half as many as in other shuffles.
    parts = 2 * int(departed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = out.repartition(parts, "dep_ap_iata_code", "_day")
    for name, shared in reversed(PAST_GROUPS.items()):
        same = Window.partitionBy("dep_ap_iata_code", "_day", *shared)
        own = F.col("_group") == name
        out = (out.withColumns({f"{name}{c}": F.max(F.when(own, F.col(c))).over(same) for c in ("_flights", "_delay")})
                  .filter(F.col("_group").isNull() | ~own))
    return out.select(*FLIGHT_KEY, *[c for name in PAST_GROUPS for c in (F.coalesce(f"{name}_flights", F.lit(0).cast("long")).alias(f"{name}_flights"), f"{name}_delay")])
