"""Landed JSON documents and staged CSV / JSON Lines outputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import use_utc

# NULL marker of staged CSV, so that NULL and the empty string survive a round trip.
CSV_NULL = "\\N"


def read_departure_documents(spark: SparkSession, path: str) -> DataFrame:
    """Downloaded departure files under ``path``, each with its whole text as ``body``.

    Files are named ``<feed>/<site>/<flight_date>/<landing time>.json``, with
    times like ``20240504T101500`` in UTC; a part of another form gives NULL.
    """
    use_utc(spark)
    texts = spark.read.option("wholetext", True).option("pathGlobFilter", "*.json").option("recursiveFileLookup", True).text(path)
    named = texts.select(F.regexp_extract("_metadata.file_path", r"[^/]+/[^/]+/[^/]+/[^/]+\z", 0).alias("file"), F.col("value").alias("body"))
    part = F.split("file", "/")
    return named.select("file", F.get(part, 0).alias("feed"), F.get(part, 1).alias("site"), F.get(part, 2).try_cast("date").alias("flight_date"),
                        F.try_to_timestamp(F.get(part, 3), F.lit("yyyyMMdd'T'HHmmss'.json'")).alias("landed_at"), "body")


def read_stage(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a staged output written by :func:`write_stage` (headed CSV or JSON Lines)."""
    use_utc(spark)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).option("nullValue", CSV_NULL).csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unknown stage format {fmt!r}")


def write_stage(df: DataFrame, path: str, fmt: str = "json", by: Sequence[str] = ()) -> None:
    """Write a stage output, replacing only the partitions present in ``df`` (dynamic overwrite)."""
    w = (df.hint("rebalance", *by) if by else df).write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
    if by:
        w = w.partitionBy(*by)
    if fmt == "csv":
        w.option("header", True).option("nullValue", CSV_NULL).csv(path)
    elif fmt == "json":
        w.json(path)
    else:
        raise ValueError(f"unknown stage format {fmt!r}")
