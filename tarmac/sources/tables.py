"""Read landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac import schemas
from tarmac.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    DataFrame stays lazy; callers select and filter what they need.
    """
    use_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
