"""Relational exports of small ranking results over JDBC.

Rows are appended, never replacing the table; the writer creates the table
when it is absent.  ``num_partitions`` writers insert in parallel, each with
batched inserts, and results are read back filtered by task id, with the
filter pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_rows(df: DataFrame, url: str, table: str, properties: dict | None = None,
                num_partitions: int = 1, batch_size: int = 1000) -> None:
    props = dict(properties or {})
    writer = (df.repartition(num_partitions) if num_partitions > 1 else df.coalesce(1))
    (writer.write.format("jdbc")
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size))
     .option("numPartitions", str(num_partitions))
     .options(**props)
     .mode("append").save())


def read_task_rows(spark: SparkSession, url: str, table: str, task_id: str,
                   properties: dict | None = None) -> DataFrame:
    props = dict(properties or {})
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**props).load()
            .where(F.col("task_id") == F.lit(task_id)))
