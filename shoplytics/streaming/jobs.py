"""Streaming ad-click jobs.

Each job takes a streaming DataFrame of topic records (from
``read_ad_topic`` or ``read_ad_record_files``), a checkpoint folder and
its stores, and starts its queries.  Offsets and state live in the
checkpoint, and every store write is keyed by the micro-batch id, so a
restarted query resumes where it stopped and a replayed batch changes
nothing.  The per-batch logic reuses the batch operators, so a stream and
its batch form give the same answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplytics.functions.times import floor_epoch_ms
from shoplytics.operators import ads
from shoplytics.sinks.console import print_rows
from shoplytics.sinks.keyed import CounterStore, LogStore, SetStore, ValueStore
from shoplytics.sinks.merges import add_click_counts, distinct_days
from shoplytics.sources import ad_log
from shoplytics.sources.schemas import CLICK_SCHEMA

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}

_S, _L, _D, _TS = T.StringType(), T.LongType(), T.DateType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


AD_COUNT_KEYS = _schema(("date", _D), ("area", _S), ("city", _S), ("ad_id", _S))
USER_COUNT_KEYS = _schema(("date", _D), ("ad_id", _S), ("user_id", _S))
USER_COUNT_ROWS = _schema(("date", _D), ("ad_id", _S), ("user_id", _S), ("click_count", _L))
AREA_COUNT_ROWS = _schema(("date", _D), ("area", _S), ("ad_id", _S), ("click_count", _L))
AREA_COUNT_ROWS_KEYS = _schema(("date", _D), ("area", _S), ("ad_id", _S))
TOP_ADS_ROWS = _schema(("date", _D), ("area", _S), ("top_ads", _S))
TREND_ROWS = _schema(("window_end", _TS), ("bucket_start", _TS), ("click_count", _L))
MEMBER = _schema(("user_id", _S))
REJECT_ROWS = _schema(("record_id", _L), ("value", _S))
TOPIC_ROWS = _schema(("kafka_partition", T.IntegerType()), ("offset", _L), ("record_id", _L),
                     ("arrival_ts", _TS), ("value", _S))


def _start(df: DataFrame, name: str, checkpoint: str, trigger: dict | None, output_mode: str,
           batch_fn) -> StreamingQuery:
    writer = (df.writeStream.queryName(name)
              .option("checkpointLocation", checkpoint)
              .outputMode(output_mode)
              .trigger(**(trigger or DEFAULT_TRIGGER))
              .foreachBatch(batch_fn))
    return writer.start()


def _clicks(records: DataFrame, *keep: str) -> DataFrame:
    return ad_log.click_rows(records, *keep)


# ------------------------------------------------------------ decoding


@dataclass
class DecodeStores:
    clicks: LogStore
    rejects: LogStore

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "DecodeStores":
        return cls(LogStore(spark, f"{folder}/clicks", CLICK_SCHEMA),
                   LogStore(spark, f"{folder}/rejects", REJECT_ROWS))


def start_decode(records: DataFrame, stores: DecodeStores, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Decode each micro-batch once; clicks to one table, rejects to a quarantine table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = ad_log.with_decoded_fields(batch).persist()
        try:
            stores.clicks.append(decoded.where(F.col("is_click")).select(*CLICK_SCHEMA.fieldNames()),
                                 batch_id)
            stores.rejects.append(decoded.where(~F.col("is_click")).select("record_id", "value"),
                                  batch_id)
        finally:
            decoded.unpersist()

    return _start(records, "ad_log_decode", checkpoint, trigger, "append", write)


# ------------------------------------------------------------ topic log


def topic_log_store(spark: SparkSession, folder: str) -> LogStore:
    return LogStore(spark, folder, TOPIC_ROWS)


def start_topic_log(records: DataFrame, store: LogStore, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Store every record of a replayed topic once, unchanged and in order of offset."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.append(batch.sortWithinPartitions("kafka_partition", "offset"), batch_id)

    return _start(records, "topic_log", checkpoint, trigger, "append", write)


# ------------------------------------------------------------ running counts


def start_click_counts(records: DataFrame, totals: CounterStore, checkpoint: str,
                       trigger: dict | None = None,
                       compact_every: int | None = None) -> StreamingQuery:
    """Add each batch's (date, area, city, ad) counts to the stored totals."""

    def write(batch: DataFrame, batch_id: int) -> None:
        add_click_counts(totals, batch, batch_id)
        totals.maybe_compact(batch_id, compact_every)

    return _start(_clicks(records), "ad_click_counts", checkpoint, trigger, "append", write)


def click_count_store(spark: SparkSession, folder: str) -> CounterStore:
    return CounterStore(spark, folder, AD_COUNT_KEYS, partition_cols=["date"])


def start_user_daily_counts(records: DataFrame, store: ValueStore, checkpoint: str,
                            trigger: dict | None = None,
                            compact_every: int | None = None) -> StreamingQuery:
    """Per (date, ad, user) counts held in checkpointed streaming state.

    Update mode emits the keys a batch changed; their new counts replace
    the stored ones.  State is kept forever, so a late click adds to its own day.
    """
    counts = _clicks(records).groupBy("date", "ad_id", "user_id").agg(F.count(F.lit(1)).alias("click_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        store.put(batch, batch_id)
        store.maybe_compact(batch_id, compact_every)

    return _start(counts, "ad_user_daily_counts", checkpoint, trigger, "update", write)


def user_count_store(spark: SparkSession, folder: str) -> ValueStore:
    return ValueStore(spark, folder, ["date", "ad_id", "user_id"], USER_COUNT_ROWS, partition_cols=["date"])


# ------------------------------------------------------------ top ads


@dataclass
class TopAdsStores:
    counts: ValueStore
    top: ValueStore

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "TopAdsStores":
        return cls(ValueStore(spark, f"{folder}/counts", ["date", "area", "ad_id"], AREA_COUNT_ROWS,
                              partition_cols=["date"]),
                   ValueStore(spark, f"{folder}/top", ["date", "area"], TOP_ADS_ROWS))


def start_top_ads(records: DataFrame, stores: TopAdsStores, checkpoint: str, k: int = 3,
                  trigger: dict | None = None,
                  compact_every: int | None = None) -> StreamingQuery:
    """Keep each (date, area)'s top ``k`` ads current from running counts.

    Streaming state holds the counts; each batch's changed counts are
    stored, and every (date, area) the batch touched is re-ranked over all
    of its stored counts, not only the changed ones, replacing its list.
    State is kept forever, so a late click adds to its own day.
    """
    counts = _clicks(records).groupBy("date", "area", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            stores.counts.put(batch, batch_id)
            touched = batch.select("date", "area").distinct()
            days = distinct_days(touched)
            full = (stores.counts.current(batch_id, only={"date": days})
                    .join(touched, ["date", "area"], "left_semi"))
            stores.top.put(ads.top_ads_json(ads.rank_area_ads(full, k)), batch_id)
        finally:
            batch.unpersist()
        stores.counts.maybe_compact(batch_id, compact_every)
        stores.top.maybe_compact(batch_id, compact_every)

    return _start(counts, "area_top3_ads", checkpoint, trigger, "update", write)


# ------------------------------------------------------------ trend


def start_click_trend(records: DataFrame, store: ValueStore, checkpoint: str,
                      window_seconds: int = 60, slide_seconds: int = 10, bucket_seconds: int = 10,
                      trigger: dict | None = None, show: bool = False,
                      compact_every: int | None = None) -> StreamingQuery:
    """Sliding-window click trend by event time, refreshed every batch.

    There is no watermark: a late click updates its own old windows.  State
    counts each click once, in its bucket; a batch's changed buckets are
    then copied to the windows that hold them.  These rows replace the
    stored ones, sorted by window and ascending bucket; ``show`` also
    prints them.
    """
    bucket = floor_epoch_ms(F.col("epoch_ms"), bucket_seconds * 1000)
    counts = _clicks(records).groupBy(bucket.alias("bucket_ms")).agg(F.count(F.lit(1)).alias("click_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        ordered = (ads.bucket_windows(batch, window_seconds * 1000, slide_seconds * 1000, bucket_seconds * 1000)
                   .orderBy("window_end", "bucket_start").persist())
        try:
            if show:
                print_rows(ordered)
            store.put(ordered, batch_id)
        finally:
            ordered.unpersist()
        store.maybe_compact(batch_id, compact_every)

    return _start(counts, "ad_click_trend", checkpoint, trigger, "update", write)


def trend_store(spark: SparkSession, folder: str) -> ValueStore:
    return ValueStore(spark, folder, ["window_end", "bucket_start"], TREND_ROWS)


# ------------------------------------------------------------ fraud gate


@dataclass
class GateStores:
    blacklist: SetStore
    admitted: ValueStore
    rejects: LogStore

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "GateStores":
        return cls(SetStore(spark, f"{folder}/blacklist", MEMBER),
                   ValueStore(spark, f"{folder}/admitted", ["date", "ad_id", "user_id"], USER_COUNT_ROWS),
                   LogStore(spark, f"{folder}/rejects", REJECT_ROWS))


def start_blacklist_gate(records: DataFrame, stores: GateStores, checkpoint: str,
                         threshold: int = ads.DEFAULT_THRESHOLD,
                         trigger: dict | None = None,
                         compact_every: int | None = None) -> list[StreamingQuery]:
    """The fraud gate with its (date, ad, user) counts in checkpointed job state.

    Starts two queries: rejects to the quarantine table, and the gate.  A
    user's clicks are all admitted up to the batch that bans them, so
    until then the running count is the admitted count.  Users banned by
    an earlier batch are dropped from each batch's changed counts; the
    others' counts replace the stored ones, and those that reach the
    threshold add a ban.
    """
    counts = _clicks(records).groupBy("date", "ad_id", "user_id").agg(F.count(F.lit(1)).alias("click_count"))

    def write_rejects(batch: DataFrame, batch_id: int) -> None:
        stores.rejects.append(ad_log.reject_records(batch), batch_id)

    def write_gate(batch: DataFrame, batch_id: int) -> None:
        admitted = batch.join(stores.blacklist.members_before(batch_id), "user_id", "left_anti").persist()
        try:
            stores.admitted.put(admitted, batch_id)
            stores.blacklist.add(admitted.where(F.col("click_count") >= F.lit(threshold)).select("user_id"), batch_id)
        finally:
            admitted.unpersist()
        stores.admitted.maybe_compact(batch_id, compact_every)
        stores.blacklist.maybe_compact(batch_id, compact_every)

    rejects = _start(records, "ad_log_rejects", f"{checkpoint}/rejects", trigger, "append",
                     write_rejects)
    gate = _start(counts, "ad_blacklist", f"{checkpoint}/gate", trigger, "update", write_gate)
    return [rejects, gate]


@dataclass
class StoredGateStores:
    blacklist: SetStore
    counts: CounterStore

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "StoredGateStores":
        return cls(SetStore(spark, f"{folder}/blacklist", MEMBER),
                   CounterStore(spark, f"{folder}/counts", USER_COUNT_KEYS,
                                partition_cols=["date"]))


def start_stored_blacklist_gate(records: DataFrame, stores: StoredGateStores, checkpoint: str,
                                threshold: int = ads.DEFAULT_THRESHOLD,
                                trigger: dict | None = None,
                                compact_every: int | None = None) -> StreamingQuery:
    """The fraud gate with counts and blacklist in external keyed tables.

    Each batch reads the blacklist as stored by earlier batch ids (so a
    retry sees the same gate), drops the banned users' clicks, adds the
    admitted counts to the stored (date, ad, user) counters, and bans the
    users whose stored totals, up to this batch, reach the threshold.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        gate = stores.blacklist.members_before(batch_id)
        admitted = batch.join(gate, "user_id", "left_anti")
        deltas = admitted.groupBy("date", "ad_id", "user_id").agg(
            F.count(F.lit(1)).alias("click_count")).persist()
        try:
            stores.counts.add(deltas, batch_id)
            touched = deltas.select("date", "ad_id", "user_id")
            days = distinct_days(touched)
            totals = (stores.counts.totals_upto(batch_id, only={"date": days})
                      .join(touched, ["date", "ad_id", "user_id"], "left_semi"))
            stores.blacklist.add(totals.where(F.col("click_count") >= F.lit(threshold))
                                 .select("user_id"), batch_id)
        finally:
            deltas.unpersist()
        stores.counts.maybe_compact(batch_id, compact_every)
        stores.blacklist.maybe_compact(batch_id, compact_every)

    return _start(_clicks(records), "ad_blacklist_store", checkpoint, trigger, "append", write)


def run_until_idle(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to finish; raise if one failed."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")
