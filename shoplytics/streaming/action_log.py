"""Filling the stored action table from the incoming action log.

Every action is stored once, under the day it happened, however often and
under whatever load day it is sent.  A stored action carries a digest of
its columns, so a batch is compared with earlier ones by reading that one
column of the days it touches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.times import date_of_epoch_ms, parse_action_time
from shoplytics.sinks.keyed import BATCH_COLUMN, LogStore
from shoplytics.sinks.merges import distinct_days
from shoplytics.sinks.tables import ensure_table, read_partitioned
from shoplytics.sources.schemas import ACTION_COLUMNS, ACTION_SCHEMA

DEFAULT_TRIGGER = {"processingTime": "1 minute"}
DIGEST = "digest"
# What makes two rows the same action: all columns but the load day.
_CONTENT = [c for c in ACTION_COLUMNS if c != "date"]
_STORED_TYPES = {"date": T.DateType(), "action_time": T.TimestampType()}
_STORED_SCHEMA = T.StructType([T.StructField(f.name, _STORED_TYPES.get(f.name, f.dataType)) for f in ACTION_SCHEMA]
                              + [T.StructField(DIGEST, T.BinaryType()), T.StructField(BATCH_COLUMN, T.LongType())])

DAY_PARTS = 16


def _part(time: Column) -> Column:
    """The part of its day that an action is compared and written in."""
    return F.pmod(F.hash("user_id", time), F.lit(DAY_PARTS))


def _short(digest: Column) -> Column:
    """128 bits tell actions apart; tables may also hold digests of full length."""
    return F.substring(digest, 1, 16)


def read_action_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The action log as a stream of Parquet files landing in ``folder``, all new ones at once by default."""
    reader = spark.readStream.schema(ACTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


class ActionTable:
    """Actions partitioned by their true day, each stored once."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        ensure_table(spark, path, _STORED_SCHEMA, ["date", BATCH_COLUMN])

    def _stored(self) -> DataFrame:
        return read_partitioned(self.spark, self.path, _STORED_SCHEMA)

    def rows(self) -> DataFrame:
        return self._stored().select(*ACTION_COLUMNS)

    def unknown(self, actions: DataFrame, batch_id: int) -> DataFrame:
        """A batch's actions that no earlier batch holds, each once, as they are stored.

        The rows are dealt out once, by day and part of the day's actions.
        Repeats in the batch and in the table meet there, and the rows are
        written from there, so that a day gets few files.
        """
        time = parse_action_time(F.col("action_time"))
        days = distinct_days(actions.select(date_of_epoch_ms(F.unix_millis(time)).alias("date")))
        sent = actions.select(date_of_epoch_ms(F.unix_millis(time)).alias("date"), _part(time).alias("part"),
                              F.struct(*_CONTENT).alias("action"), F.lit(None).cast("binary").alias("stored"))
        known = (self._stored().where(F.col("date").isin(days) & (F.col(BATCH_COLUMN) < int(batch_id)))
                 .select("date", _part(F.col("action_time")).alias("part"), F.lit(None).cast(sent.schema["action"].dataType)
                         .alias("action"), _short(F.col(DIGEST)).alias("stored")))
        digest = _short(F.unhex(F.sha2(F.to_json("action", {"ignoreNullFields": "false"}), 256)))
        new = (sent.union(known).repartition("date", "part")
               .groupBy("date", "part", F.coalesce("stored", digest).alias(DIGEST))
               .agg(F.any_value("action").alias("action"), F.count("stored").alias("times_stored"))
               .where("times_stored = 0"))
        return (new.select("date", "action.*", DIGEST, F.lit(int(batch_id)).cast("long").alias(BATCH_COLUMN))
                .withColumn("action_time", parse_action_time(F.col("action_time"))).select(*_STORED_SCHEMA.fieldNames()))

    def add(self, actions: DataFrame, batch_id: int) -> None:
        """Store a batch's actions that no earlier batch holds.

        ``actions`` are rows of the log with valid times.  A batch that is
        delivered again is compared with the batches before it only, and
        so replaces its own partitions by the same rows.
        """
        (self.unknown(actions, batch_id).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date", BATCH_COLUMN).parquet(self.path))


@dataclass
class IngestStores:
    actions: ActionTable
    rejects: LogStore

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "IngestStores":
        return cls(ActionTable(spark, f"{folder}/actions"), LogStore(spark, f"{folder}/rejects", ACTION_SCHEMA))


def start_action_ingest(actions: DataFrame, stores: IngestStores, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Store new actions; rows without a valid time go unchanged to a quarantine table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = parse_action_time(F.col("action_time")).isNotNull()
        batch = batch.persist()
        try:
            stores.rejects.append(batch.where(~valid), batch_id)
            stores.actions.add(batch.where(valid), batch_id)
        finally:
            batch.unpersist()

    return (actions.writeStream.queryName("action_ingest").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(**(trigger or DEFAULT_TRIGGER)).foreachBatch(write).start())
