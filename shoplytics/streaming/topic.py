"""A stored ad-click topic, replayed as a stream from checkpointed offsets.

``write_topic`` numbers the records of every topic partition and stores
them in segments of consecutive offsets.  ``replay_topic`` reads them back
as a stream through a data source of its own: the stream's checkpoint
holds the next offset of each partition, each micro-batch takes a bounded
range from every partition, and each segment of a range is read by its own
task.  A restarted query goes on at the stored offsets.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from shoplytics.functions.times import floor_div

# Executors get this module by value and need only pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENT_RECORDS = 1_000_000
CHUNK_MS = 60_000
_STORED = "kafka_partition int, offset long, record_id long, arrival_us long, value string"


def with_offsets(records: DataFrame, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Add each record's 0-based ``offset`` in its topic partition, by arrival and then record id.

    A partition is numbered in time chunks, each by its own task, and a
    chunk starts where a running sum of the earlier chunks' sizes ends.
    """
    chunked = records.withColumn("chunk", floor_div(F.unix_millis("arrival_ts"), chunk_ms))
    sizes = chunked.groupBy("kafka_partition", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("kafka_partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("kafka_partition", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("kafka_partition", "chunk").orderBy("arrival_ts", "record_id"))
    return (chunked.withColumn("place", place).join(starts, ["kafka_partition", "chunk"])
            .select(*records.columns, (F.col("start") + F.col("place") - 1).alias("offset")))


def write_topic(records: DataFrame, path: str, segment_records: int = SEGMENT_RECORDS) -> None:
    """Store ``records`` in a new folder, by partition and segment and in order of offset.

    A small table beside them holds the next free offset of each partition.
    """
    segment = F.expr(f"offset div {int(segment_records)}")
    (with_offsets(records).withColumn("segment", segment).withColumn("arrival_us", F.unix_micros("arrival_ts"))
     .select("kafka_partition", "segment", "offset", "record_id", "arrival_us", "value")
     .repartition("kafka_partition", "segment").sortWithinPartitions("kafka_partition", "segment", "offset")
     .write.partitionBy("kafka_partition", "segment").parquet(f"{path}/records"))
    (records.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("next_offset"))
     .withColumn("segment_records", F.lit(int(segment_records)).cast("long"))
     .coalesce(1).write.parquet(f"{path}/ends"))


class Range(NamedTuple):
    """Offsets ``start`` up to but not including ``stop`` of one segment."""

    partition: int
    segment: int
    start: int
    stop: int


def ranges_between(start: dict[str, int], end: dict[str, int], segment_records: int) -> list[Range]:
    """The new offsets of every partition, cut at the borders of segments."""
    found = []
    for partition, stop in end.items():
        at = start.get(partition, 0)
        while at < stop:
            segment = at // segment_records
            upto = min(stop, (segment + 1) * segment_records)
            found.append(Range(int(partition), segment, at, upto))
            at = upto
    return found


def _open_segment(path: str, part: Range):
    from pyarrow import dataset, fs

    folder = f"{path}/records/kafka_partition={part.partition}/segment={part.segment}"
    if re.match("[a-z0-9]+:/", folder):
        filesystem, folder = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))
    else:
        filesystem = fs.LocalFileSystem()
    return dataset.dataset(folder, filesystem=filesystem, format="parquet")


class TopicReader(DataSourceStreamReader):
    """Plans offset ranges on the driver and reads segments on the executors."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.segment_records = int(options["segmentRecords"])
        self.most = int(options["maxOffsetsPerPartition"])
        self.ends = {p: int(n) for p, n in (x.split(":") for x in options["ends"].split(",") if x)}
        self.position: dict[str, int] | None = None

    def initialOffset(self) -> dict:
        return dict.fromkeys(self.ends, 0)

    def latestOffset(self) -> dict:
        start = self.position or self.initialOffset()
        self.position = start | {p: min(end, start.get(p, 0) + self.most) for p, end in self.ends.items()
                                 if end > start.get(p, 0)}
        return self.position

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # A restarted query first asks for its last batch again, which tells where to go on.
        self.position = end
        return [InputPartition(tuple(r)) for r in ranges_between(start, end, self.segment_records)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        from pyarrow import dataset

        part = Range(*partition.value)
        offset = dataset.field("offset")
        names = ["offset", "record_id", "arrival_us", "value"]
        for batch in _open_segment(self.path, part).to_batches(
                columns=names, filter=(offset >= part.start) & (offset < part.stop)):
            if batch.num_rows:
                own = pa.array([part.partition] * batch.num_rows, pa.int32())
                yield pa.RecordBatch.from_arrays([own, *batch.columns], ["kafka_partition", *names])


class StoredTopic(DataSource):
    """The stream format behind ``replay_topic``."""

    @classmethod
    def name(cls) -> str:
        return "stored_topic"

    def schema(self) -> str:
        return _STORED

    def streamReader(self, schema) -> TopicReader:
        return TopicReader(self.options)


def replay_topic(spark: SparkSession, path: str, max_offsets_per_trigger: int = 8_000_000) -> DataFrame:
    """Stream a topic stored by ``write_topic``: its records and their offsets.

    Columns: kafka_partition, offset, record_id, arrival_ts, value.  The
    records come unchanged, also bad lines and lines sent twice.  A
    micro-batch takes up to ``max_offsets_per_trigger`` records, the same
    share from each partition.  With an ``availableNow`` trigger a run
    delivers one such batch.
    """
    ends = spark.read.parquet(f"{path}/ends").collect()
    spark.dataSource.register(StoredTopic)
    stream = (spark.readStream.format("stored_topic")
              .option("path", path)
              .option("ends", ",".join(f"{r.kafka_partition}:{r.next_offset}" for r in ends))
              .option("segmentRecords", str(ends[0].segment_records if ends else SEGMENT_RECORDS))
              .option("maxOffsetsPerPartition", str(max(1, max_offsets_per_trigger // max(1, len(ends)))))
              .load())
    return stream.select("kafka_partition", "offset", "record_id",
                         F.timestamp_micros("arrival_us").alias("arrival_ts"), "value")
