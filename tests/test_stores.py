"""Keyed stores: idempotent batch writes, as-of reads and snapshots."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import types as T

from shoplytics.sinks.keyed import CounterStore, SetStore, ValueStore

KEY = T.StructType([T.StructField("k", T.StringType())])
VALUE_ROWS = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())])


def _folder() -> str:
    return tempfile.mkdtemp(prefix="shoplytics-store-test-")


def _deltas(spark, pairs):
    return spark.createDataFrame(pairs, "k string, click_count long")


@pytest.mark.parametrize("compact_every", [None, 1, 2])
def test_counters_count_a_replayed_batch_once(spark, compact_every):
    store = CounterStore(spark, _folder(), KEY)
    batches = {1: [("a", 1), ("b", 2)], 2: [("a", 3)], 3: [("c", 1), ("a", 1)], 4: [("b", 5)]}
    for b, pairs in batches.items():
        store.add(_deltas(spark, pairs), b)
        store.maybe_compact(b, compact_every)
    store.add(_deltas(spark, batches[3]), 3)
    store.compact(4)
    store.compact(4)
    assert {tuple(r) for r in store.totals().collect()} == {("a", 5), ("b", 7), ("c", 1)}
    assert {tuple(r) for r in store.totals_upto(2).collect()} == {("a", 4), ("b", 2)}
    assert {tuple(r) for r in store.totals_before(4).collect()} == {("a", 5), ("b", 2), ("c", 1)}
    # A new store over the same folder finds the snapshots.
    again = CounterStore(spark, store.path, KEY)
    assert {tuple(r) for r in again.totals().collect()} == {("a", 5), ("b", 7), ("c", 1)}


def test_set_keeps_each_member_once_across_snapshots(spark):
    store = SetStore(spark, _folder(), KEY)
    rows = lambda *ks: spark.createDataFrame([(k,) for k in ks], KEY)
    store.add(rows("u1", "u2", "u2"), 1)
    store.compact(1)
    store.add(rows("u2", "u3"), 2)
    store.add(rows("u2", "u3"), 2)
    store.compact(2)
    store.add(rows("u1", "u4"), 3)
    assert sorted(r.k for r in store.stored().collect()) == ["u1", "u2", "u3", "u4"]
    assert sorted(r.k for r in store.members_before(2).collect()) == ["u1", "u2"]
    assert sorted(r.k for r in store.members().collect()) == ["u1", "u2", "u3", "u4"]


def test_values_keep_untouched_keys_and_read_as_of(spark):
    store = ValueStore(spark, _folder(), ["k"], VALUE_ROWS)
    put = lambda pairs, b: store.put(spark.createDataFrame(pairs, VALUE_ROWS), b)
    put([("a", "1"), ("b", "1")], 1)
    put([("a", "2")], 2)
    store.compact(2)
    put([("b", "3"), ("c", "3")], 3)
    assert {tuple(r) for r in store.current().collect()} == {("a", "2"), ("b", "3"), ("c", "3")}
    assert {tuple(r) for r in store.current(1).collect()} == {("a", "1"), ("b", "1")}
    assert {tuple(r) for r in store.current(2).collect()} == {("a", "2"), ("b", "1")}


def test_day_partitions_prune_reads_to_the_touched_days(spark):
    import datetime as dt
    from shoplytics.streaming.jobs import USER_COUNT_KEYS
    store = CounterStore(spark, _folder(), USER_COUNT_KEYS, partition_cols=["date"])
    for b in range(1, 4):
        rows = [(dt.date(2026, 3, d), "a", "u", b) for d in range(1, 6)]
        store.add(spark.createDataFrame(rows, "date date, ad_id string, user_id string, click_count long"), b)
        store.maybe_compact(b, 2)
    day = dt.date(2026, 3, 4)
    read = store.totals_upto(3, only={"date": [day]})
    assert [tuple(r) for r in read.collect()] == [(day, "a", "u", 6)]
    plan = read._jdf.queryExecution().executedPlan().toString()
    import re
    filters = re.findall(r"PartitionFilters: \[[^]]*\]", plan)
    assert filters and all(re.search(r"\(date#\d+ = 2026-03-04\)", f) for f in filters)
    assert {tuple(r) for r in store.totals().collect()} == {
        (dt.date(2026, 3, d), "a", "u", 6) for d in range(1, 6)}


def test_reads_list_one_snapshot_and_the_batches_since(spark):
    import datetime as dt
    from shoplytics.streaming.jobs import USER_COUNT_KEYS
    store = CounterStore(spark, _folder(), USER_COUNT_KEYS, partition_cols=["date"])
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    for b in range(9):
        days = [first, second] if b == 0 else [second]
        store.add(spark.createDataFrame([(d, "a", "u", 1) for d in days],
                                        "date date, ad_id string, user_id string, click_count long"), b)
        store.maybe_compact(b, 2)
    assert {tuple(r) for r in store.totals().collect()} == {(first, "a", "u", 1), (second, "a", "u", 9)}
    files = store.totals().inputFiles()
    assert len(files) == 2, "one file for each day of the snapshot"
    assert {f.split("upto=")[1].split("/")[0] for f in files} == {"0", "8"}, "an unchanged day is not written again"


def test_a_redelivered_batch_loses_the_days_it_no_longer_has(spark):
    import datetime as dt
    from shoplytics.streaming.jobs import USER_COUNT_KEYS
    store = CounterStore(spark, _folder(), USER_COUNT_KEYS, partition_cols=["date"])
    kind = "date date, ad_id string, user_id string, click_count long"
    store.add(spark.createDataFrame([(dt.date(2026, 3, d), "a", "u", 1) for d in (1, 2)], kind), 1)
    store.add(spark.createDataFrame([(dt.date(2026, 3, 2), "a", "u", 1)], kind), 1)
    assert [r.date.day for r in store.totals().collect()] == [2]


def test_latest_numbers_are_found_without_a_sort(spark):
    store = ValueStore(spark, _folder(), ["k"], spark.createDataFrame([], "k string, click_count long").schema)
    for batch, pairs in enumerate(([("a", 1), ("b", 2)], [("a", 3), ("b", None)])):
        store.put(_deltas(spark, pairs), batch)
    current = store.current()
    assert "SortAggregate" not in current._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, current.collect())) == [("a", 3), ("b", None)]
