"""Reading the shop's Parquet tables by their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.sources.schemas import (
    ACTION_SCHEMA,
    AD_RECORD_SCHEMA,
    DIMENSION_SCHEMAS,
)


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    Extra columns are ignored; a missing column raises an analysis error.
    Columns that already have their type are selected as they are: a
    no-op cast would leave an alias that keeps Spark from reusing a
    shuffle between two uses of the same scan.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    return df.select([F.col(f.name) if actual.get(f.name) == f.dataType
                      else F.col(f.name).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The user action log, bound to its 13 declared columns."""
    return bind(read_table(spark, folder, "user_visit_action"), ACTION_SCHEMA)


def read_ad_records(spark: SparkSession, folder: str) -> DataFrame:
    """The ad-click topic as stored records (record_id, partition, arrival, line)."""
    return bind(read_table(spark, folder, "ads_log"), AD_RECORD_SCHEMA)


def read_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of user_info, product_info or city_info, bound to its schema."""
    return bind(read_table(spark, folder, name), DIMENSION_SCHEMAS[name])
