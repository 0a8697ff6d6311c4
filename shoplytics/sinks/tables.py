"""Parquet tables with declared schemas and partition columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned table with its declared schema.

    The schema includes the partition columns, so their types are not
    guessed from folder names.
    """
    return spark.read.schema(schema).parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_cols: Sequence[str]) -> None:
    """Create an empty table at ``path`` so that reads before the first write work."""
    empty = spark.createDataFrame([], schema)
    (empty.write.mode("append").partitionBy(*partition_cols).parquet(path))
