"""Judge page captures by the URL lists that were in force when each page was fetched.

Lists are logs: an entry is added on one day and may be removed or added again
later. The log becomes intervals in which an entry is valid, and a capture
meets the entries for its host, the domains above it and the paths it lies
under that were valid at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.text import small_or_shuffled

BROADCAST_INTERVALS = 1_000_000


def validity_intervals(changes: DataFrame) -> DataFrame:
    """When each entry was valid: ``list``, ``entry``, ``valid_from`` and ``valid_until`` (exclusive, null while it lasts).

    ``changes`` has ``list``, ``entry``, ``changed_at`` and ``added`` (false: removed).
    Repeated rows and changes that change nothing don't matter; of opposite ones
    at the same time the removal counts. Rows with a null are ignored.
    """
    clean = (changes.select("list", F.lower(F.trim("entry")).alias("entry"), "changed_at", "added").dropna()
             .groupBy("list", "entry", "changed_at").agg(F.bool_and("added").alias("added")))
    w = Window.partitionBy("list", "entry").orderBy("changed_at")
    turns = clean.withColumn("before", F.lag("added", 1, False).over(w)).filter("added != before")
    return (turns.withColumn("valid_until", F.lead("changed_at").over(w)).filter("added")
            .select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_until"))


def entries_above(url: Column) -> Column:
    """What a list may name to cover the URL: its host, the domains above it, and the host with each leading path."""
    clean = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_extract(clean, r"^(?:[^/@]*@)?([^/:]*)", 1)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(clean, r"^[^/]*(/.*)$", 1), "/"), lambda x: x != "")
    paths = F.when(F.size(steps) > 0, F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i), "/"))))
    return F.when(host != "", F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """For each ``page_id`` of ``captures`` (``page_id``, ``url``, ``fetched_at``): is it ``listed``, by which ``lists`` and ``entries``.

    A capture without a readable URL or fetch time is on no list. Rows that
    repeat a ``page_id`` and its fetch time count as one capture. Other columns
    are ignored.
    """
    keyed = captures.select("page_id", "fetched_at", F.explode_outer(entries_above(F.col("url"))).alias("entry"))
    valid = small_or_shuffled(validity_intervals(changes).withColumnRenamed("entry", "named"), BROADCAST_INTERVALS)
    then = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    met = keyed.join(valid, (F.col("entry") == F.col("named")) & then, "left")
    return (met.groupBy("page_id", "fetched_at")
            .agg(F.array_sort(F.collect_set("list")).alias("lists"), F.array_sort(F.collect_set("named")).alias("entries"))
            .withColumn("listed", F.size("lists") > 0))
