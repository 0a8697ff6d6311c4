"""Streaming sources of ad-click topic records.

Both give (record_id, kafka_partition, arrival_ts, value), the shape of
the stored topic table, so every stream job accepts either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.sources.schemas import AD_RECORD_SCHEMA

# Record ids from Kafka: the partition in the high bits, the offset below.
_OFFSET_BITS = 40


def read_ad_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                  starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Read the ad-click topic from Kafka; offsets are tracked by the query checkpoint.

    Needs the Spark Kafka connector on the classpath.  Spark assigns each
    query its own consumer group, so concurrent jobs do not compete for
    partitions.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << _OFFSET_BITS) + F.col("offset")).alias("record_id"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"))


def read_ad_record_files(spark: SparkSession, folder: str,
                         max_files_per_trigger: int | None = 1) -> DataFrame:
    """Read topic records from Parquet files as they land in ``folder``.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch,
    or all new files at once when it is None.
    """
    reader = spark.readStream.schema(AD_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
