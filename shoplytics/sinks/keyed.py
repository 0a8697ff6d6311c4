"""Keyed stores on Parquet, idempotent per batch id, with periodic snapshots.

They take the place of an external key-value store: a set (the
blacklist), counters (running click totals) and replaceable values (each
day and area's top-ads list).  Each batch writes its own ``batch_id``
partition in overwrite mode, so a redelivered batch replaces its earlier
copy instead of adding to it.  Batch ids are scoped by the store's folder,
one per query.

So that a long-running stream does not re-read its history each batch,
``compact(b)`` stores the state as of batch ``b`` as a snapshot.  The
batches after a snapshot have a folder of their own, so a read lists one
snapshot and the few batches since, however old the store is.  In stores
partitioned by day, a snapshot writes only the days that changed since the
one before, and lists for every day the snapshot that holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.sinks.tables import ensure_table, read_partitioned

BATCH_COLUMN = "batch_id"
SNAPSHOT_COLUMN = "upto"
_INDEX = "part string, holder long"


def _with(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(n, T.LongType()) for n in names])


class _BatchStore:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_cols: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.schema = schema
        # Extra partition columns (such as the day) let a read joined to a
        # batch's keys skip the partitions the batch does not touch.
        self.partition_cols = list(partition_cols)
        self.stored_schema = _with(schema, BATCH_COLUMN)
        self.snapshot_schema = _with(schema, BATCH_COLUMN, SNAPSHOT_COLUMN)
        self.batches_path = f"{path}/batches"
        self.snapshots_path = f"{path}/snapshots"
        self._made = {self._since(None)}
        ensure_table(spark, self._since(None), self.stored_schema, [BATCH_COLUMN, *self.partition_cols])
        ensure_table(spark, self.snapshots_path, self.snapshot_schema,
                     [SNAPSHOT_COLUMN, *self.partition_cols])
        # A snapshot counts once it is named here, which happens after all its days are in place.
        self.complete_path = f"{path}/complete"
        self.complete_schema = _with(T.StructType([]), SNAPSHOT_COLUMN)
        ensure_table(spark, self.complete_path, self.complete_schema, [])
        self._snapshots = sorted(
            r[SNAPSHOT_COLUMN] for r in
            read_partitioned(spark, self.complete_path, self.complete_schema).distinct().collect())
        self._parts: dict[int, dict[str, int]] = {}

    # -- reading

    def _only(self, df: DataFrame, only: dict | None) -> DataFrame:
        """Keep rows whose partition columns take the given values (pruned at listing)."""
        for col, values in (only or {}).items():
            df = df.where(F.col(col).isin(list(values)))
        return df

    def _since(self, snapshot: int | None) -> str:
        """The folder of the batches between a snapshot and the next one."""
        return f"{self.batches_path}/since={-1 if snapshot is None else snapshot}"

    def _all_batches(self) -> DataFrame:
        """The rows that all batches stored, as they are."""
        return read_partitioned(self.spark, self.batches_path, self.stored_schema)

    def _batches(self, after: int | None, upto: int | None, only: dict | None = None) -> DataFrame:
        """The rows of the batches after the snapshot ``after``, which is the latest one at or before ``upto``."""
        folder = self._since(after)
        if folder not in self._made:
            ensure_table(self.spark, folder, self.stored_schema, [BATCH_COLUMN, *self.partition_cols])
            self._made.add(folder)
        df = self._only(read_partitioned(self.spark, folder, self.stored_schema), only)
        if after is not None:
            df = df.where(F.col(BATCH_COLUMN) > F.lit(int(after)))
        if upto is not None:
            df = df.where(F.col(BATCH_COLUMN) <= F.lit(int(upto)))
        return df

    def _base(self, upto: int | None, strictly_before: int | None = None) -> int | None:
        """The latest snapshot usable for a read up to ``upto``."""
        usable = [s for s in self._snapshots
                  if (upto is None or s <= upto) and (strictly_before is None or s < strictly_before)]
        return usable[-1] if usable else None

    def _rows_upto(self, upto: int | None, strictly_before: int | None = None,
                   only: dict | None = None) -> DataFrame:
        """Snapshot rows plus later batch rows, all in the stored schema."""
        base = self._base(upto, strictly_before)
        rows = self._batches(base, upto, only)
        if base is None:
            return rows
        return self._only(self._snapshot(base), only).unionByName(rows)

    def _held_days(self, snapshot: int) -> dict[str, int]:
        """For each partition value of a snapshot, as text, the snapshot that wrote it last."""
        if snapshot not in self._parts:
            stored = self.spark.read.schema(_INDEX).parquet(f"{self.path}/index/{SNAPSHOT_COLUMN}={snapshot}")
            self._parts[snapshot] = {r["part"]: r["holder"] for r in stored.collect()}
        return self._parts[snapshot]

    def _snapshot(self, snapshot: int) -> DataFrame:
        """The state that a snapshot stands for, in the stored schema."""
        if not self.partition_cols:
            folders = [f"{self.snapshots_path}/{SNAPSHOT_COLUMN}={snapshot}"]
        else:
            folders = [f"{self.snapshots_path}/{SNAPSHOT_COLUMN}={holder}/{self.partition_cols[0]}={part}"
                       for part, holder in self._held_days(snapshot).items()]
        if not folders:
            return self.spark.createDataFrame([], self.stored_schema)
        return (self.spark.read.option("basePath", self.snapshots_path).schema(self.snapshot_schema).parquet(*folders)
                .select(*self.stored_schema.fieldNames()))

    def _resolve(self, rows: DataFrame, as_of: int) -> DataFrame:
        raise NotImplementedError

    def stored_batch(self, batch_id: int) -> DataFrame:
        """The rows that one batch stored, as they are."""
        return self._all_batches().where(F.col(BATCH_COLUMN) == int(batch_id)).select(*self.schema.fieldNames())

    # -- writing

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.select(*self.schema.fieldNames()).withColumn(
            BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        folder = self._since(self._base(None, strictly_before=int(batch_id)))
        # The whole batch is replaced, also days that a redelivered batch no longer has.
        (rows.drop(BATCH_COLUMN).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*self.partition_cols).parquet(f"{folder}/{BATCH_COLUMN}={int(batch_id)}"))

    def compact(self, upto: int) -> None:
        """Write the state as of batch ``upto`` as a snapshot; safe to repeat."""
        before = self._base(upto, strictly_before=upto)
        rows, held = self._rows_upto(upto, strictly_before=upto), {}
        if self.partition_cols:
            part = F.col(self.partition_cols[0])
            changed = [r[0] for r in self._batches(before, upto).select(part.cast("string")).distinct().collect()]
            rows = rows.where(part.isin([F.lit(v).cast(self.schema[self.partition_cols[0]].dataType) for v in changed]))
            held = (self._held_days(before) if before is not None else {}) | dict.fromkeys(changed, int(upto))
        state = self._resolve(rows, upto)
        # Written as a folder of its own, so that an empty state leaves one too.
        (state.select(*self.stored_schema.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*self.partition_cols).parquet(f"{self.snapshots_path}/{SNAPSHOT_COLUMN}={int(upto)}"))
        if self.partition_cols:
            (self.spark.createDataFrame(list(held.items()), _INDEX).coalesce(1).write.mode("overwrite")
             .parquet(f"{self.path}/index/{SNAPSHOT_COLUMN}={int(upto)}"))
            self._parts[int(upto)] = held
        done = self.spark.createDataFrame([(int(upto),)], self.complete_schema)
        done.coalesce(1).write.mode("append").parquet(self.complete_path)
        self._snapshots = sorted(set(self._snapshots) | {int(upto)})

    def maybe_compact(self, batch_id: int, every: int | None) -> None:
        if every and batch_id % every == 0:
            self.compact(batch_id)


class SetStore(_BatchStore):
    """A set of members, such as banned user ids.

    A batch stores only members not already stored by earlier batch ids, so
    the table never holds a member twice, and replaying a batch id writes
    the same rows again.
    """

    def __init__(self, spark: SparkSession, path: str, member_schema: T.StructType):
        super().__init__(spark, path, member_schema)
        self.keys = member_schema.fieldNames()

    def _resolve(self, rows: DataFrame, as_of: int) -> DataFrame:
        return rows.select(*self.keys).distinct().withColumn(BATCH_COLUMN, F.lit(int(as_of)).cast("long"))

    def add(self, members: DataFrame, batch_id: int) -> None:
        new = (members.select(*self.keys).distinct()
               .join(self.members_before(batch_id), self.keys, "left_anti"))
        self._write(new, batch_id)

    def members_upto(self, batch_id: int | None) -> DataFrame:
        return self._rows_upto(batch_id).select(*self.keys)

    def members_before(self, batch_id: int) -> DataFrame:
        """The set as it stood before ``batch_id``; a retry sees the same set."""
        return self.members_upto(int(batch_id) - 1)

    def members(self) -> DataFrame:
        return self.members_upto(None).distinct()

    def stored(self) -> DataFrame:
        """The rows the batches stored, as they are; each member appears once."""
        return self._all_batches().select(*self.keys)


class CounterStore(_BatchStore):
    """Counters per key: each batch stores its deltas, totals are their sums."""

    def __init__(self, spark: SparkSession, path: str, key_schema: T.StructType,
                 value_column: str = "click_count", partition_cols: Sequence[str] = ()):
        schema = T.StructType(list(key_schema.fields) + [T.StructField(value_column, T.LongType())])
        super().__init__(spark, path, schema, partition_cols)
        self.keys = key_schema.fieldNames()
        self.value = value_column

    def _sum(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.sum(self.value).cast("long").alias(self.value))

    def _resolve(self, rows: DataFrame, as_of: int) -> DataFrame:
        return self._sum(rows).withColumn(BATCH_COLUMN, F.lit(int(as_of)).cast("long"))

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        self._write(self._sum(deltas), batch_id)

    def totals_upto(self, batch_id: int | None, only: dict | None = None) -> DataFrame:
        """Totals including batch ``batch_id`` and none after it.

        ``only`` maps partition columns to the values to read, such as the
        days a batch touched, so the other partitions are never listed.
        """
        return self._sum(self._rows_upto(batch_id, only=only))

    def totals_before(self, batch_id: int) -> DataFrame:
        return self.totals_upto(int(batch_id) - 1)

    def totals(self) -> DataFrame:
        return self.totals_upto(None)


class ValueStore(_BatchStore):
    """Replaceable values per key: a batch replaces the keys it writes.

    The current value of a key is the one written by its latest batch id;
    keys a batch does not touch keep their stored values.
    """

    def __init__(self, spark: SparkSession, path: str, key_columns: Sequence[str],
                 schema: T.StructType, partition_cols: Sequence[str] = ()):
        super().__init__(spark, path, schema, partition_cols)
        self.keys = list(key_columns)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        if len(values) == 1:
            # A single number is kept in place in a hash table; a struct would need a sort.
            return (rows.groupBy(*self.keys).agg(F.max_by(values[0], BATCH_COLUMN).alias(values[0]),
                                                 F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
                    .select(*self.stored_schema.fieldNames()))
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values, BATCH_COLUMN), BATCH_COLUMN).alias("_value"))
        return latest.select(*[F.col(c) if c in self.keys else F.col(f"_value.{c}").alias(c)
                               for c in self.stored_schema.fieldNames()])

    def _resolve(self, rows: DataFrame, as_of: int) -> DataFrame:
        return self._latest(rows)

    def put(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows, batch_id)

    def current(self, upto_batch: int | None = None, only: dict | None = None) -> DataFrame:
        """Each key's latest value, optionally as of batch ``upto_batch``.

        ``only`` restricts the read to partition values, as in ``CounterStore``.
        """
        return self._latest(self._rows_upto(upto_batch, only=only)).select(*self.schema.fieldNames())


class LogStore(_BatchStore):
    """Rows appended per batch id; a replayed batch id replaces its rows."""

    def _resolve(self, rows: DataFrame, as_of: int) -> DataFrame:
        return rows

    def append(self, rows: DataFrame, batch_id: int) -> None:
        self._write(rows, batch_id)

    def rows(self) -> DataFrame:
        return self._all_batches().select(*self.schema.fieldNames())
