"""Column expressions and small plan helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import new_run_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def alphanumeric_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters and digits and of all non-ASCII characters; a null text has none."""
    parts = F.split(lower_ascii(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def gram_hash(words: Column, at: Column, width: int) -> Column:
    """64-bit hash of ``width`` consecutive words starting at the 0-based position ``at``."""
    return F.xxhash64(*[F.get(words, at + i) for i in range(width)])


def store(df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder on shared storage and read it back.

    What follows starts from the files, so a lost executor never makes Spark
    repeat the work behind them.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_or_shuffled(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows; beyond, Spark joins it by shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def joined(values: Column) -> Column:
    """Distinct strings of an array, ascending, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(values)), ",")


def named(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Only ``columns``, so that extra columns of an input can never clash with working names."""
    return df.select(*columns)


def cut(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """The rows of an Arrow batch in slices whose ``sizes``, one for each row, add up to about ``most``."""
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def in_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in slices of about ``most_bytes`` of one text column, so that long texts don't add up."""
    for batch in batches:
        yield from cut(batch, pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), most_bytes)
