"""Shared relational helpers: keep-first per key, checked broadcasts, dense positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dimension tables keyed by a three-letter airport code hold at most 26**3 rows.
AIRPORT_CODE_BOUND = 26 ** 3


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each key by ``order``.

    ``row_number() == 1`` lets Spark insert a partial window-group limit before
    the shuffle, so repeated keys are cut down map-side; unlike
    ``dropDuplicates`` the surviving row is deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def checked_broadcast(df: DataFrame, max_rows: int = AIRPORT_CODE_BOUND) -> DataFrame:
    """Broadcast ``df`` only if it holds at most ``max_rows`` rows; otherwise leave the join to a shuffle.

    The check is one small action (``limit(max_rows + 1).count()``) over a
    dimension table, so a table that outgrows its bound silently falls back
    to a sort-merge or shuffled-hash join instead of exhausting memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def dense_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """1-based position of each row in a total order.

    Only for results whose size is bounded by a dimension (destination names,
    airport codes, nightly runs): the unpartitioned window gathers them in one
    task, which a bounded dimension tolerates.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))
