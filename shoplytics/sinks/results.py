"""Lasting result tables: every run adds its rows, and earlier runs stay readable.

A run's rows go to a partition of their own that no other run writes, so
runs may overlap in time and a DataFrame of an earlier run never changes.
In a table with one result per day, a small list names the run that each
day's current rows come from; replacing a day adds to that list.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.session import table_dir

RUN = "run"


class ResultTable:
    """A table in the shared folder that many runs append to."""

    def __init__(self, spark: SparkSession, name: str, schema: T.StructType):
        self.spark, self.schema, self.path = spark, schema, table_dir(spark, name)

    def append(self, rows: DataFrame) -> DataFrame:
        """Store a run's rows and return them read back, and no others."""
        return self._stored(rows, uuid.uuid4().hex)

    def _stored(self, rows: DataFrame, run: str) -> DataFrame:
        folder = f"{self.path}/{RUN}={run}"
        rows.select(*self.schema.fieldNames()).write.parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def rows(self) -> DataFrame:
        """The rows of all runs, with the run they come from."""
        schema = T.StructType([*self.schema.fields, T.StructField(RUN, T.StringType())])
        return self.spark.read.option("basePath", self.path).schema(schema).parquet(f"{self.path}/{RUN}=*")


class DailyTable(ResultTable):
    """A table that holds one result per day, which a later run replaces."""

    _CURRENT = "date date, run string, written_ns long"

    def replace_days(self, rows: DataFrame) -> DataFrame:
        """Store a run's days in place of their earlier rows and return them read back."""
        run = uuid.uuid4().hex
        folder = f"{self.path}/{RUN}={run}"
        rows.select(*self.schema.fieldNames()).write.partitionBy("date").parquet(folder)
        stored = self.spark.read.schema(self.schema).parquet(folder)
        (stored.select("date").distinct()
         .select("date", F.lit(run).alias(RUN), F.lit(time.time_ns()).alias("written_ns"))
         .coalesce(1).write.mode("append").parquet(f"{self.path}/current"))
        return stored

    def rows(self) -> DataFrame:
        """Each day's current rows."""
        current = (self.spark.read.schema(self._CURRENT).parquet(f"{self.path}/current")
                   .groupBy("date").agg(F.max_by(RUN, "written_ns").alias(RUN)))
        return super().rows().join(current, ["date", RUN]).select(*self.schema.fieldNames())
