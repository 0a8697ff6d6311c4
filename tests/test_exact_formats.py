"""Formats are matched to the last character, and stored results belong to one run."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplytics.functions.times import parse_action_time
from shoplytics.operators.ads import ad_user_daily_counts
from shoplytics.plans import batch
from shoplytics.sinks.keyed import CounterStore
from shoplytics.sources import ad_log
from shoplytics.streaming.jobs import AREA_COUNT_ROWS_KEYS


@pytest.mark.parametrize("end", ["\n", "\r\n", " "])
def test_times_with_a_trailing_line_break_are_invalid(spark, end):
    rows = spark.createDataFrame([("2026-03-01 10:00:00" + end,), ("2026-03-01 10:00:00",)], "t string")
    assert rows.where(parse_action_time(F.col("t")).isNull()).count() == 1


def test_every_reject_has_a_reason_and_padded_times_decode(spark):
    # Made-up lines: one valid with a padded time, three broken ones.
    lines = ["0000000000001767225600000 north city 1 2", "5\n a b c d", "5 a b c", None]
    records = spark.createDataFrame([(i, v, dt.datetime(2026, 1, 1)) for i, v in enumerate(lines)],
                                    "record_id long, value string, arrival_ts timestamp")
    assert [r.record_id for r in ad_log.decode_clicks(records).collect()] == [0]
    assert ad_user_daily_counts(ad_log.click_rows(records)).count() == 1
    rejects = ad_log.reject_counts_by_reason(records).agg(F.sum("records")).first()[0]
    assert rejects == ad_log.reject_records(records).count() == 3


def test_a_second_run_leaves_the_first_result_alone(spark, sf0001):
    first = batch.hot_category_top10(spark, sf0001)
    before = first.collect()
    nothing = batch.hot_category_top10(spark, sf0001, params={"startDate": "1999-01-01", "endDate": "1999-01-02"})
    assert nothing.count() == 0
    assert before and first.collect() == before


def test_a_snapshot_without_its_mark_is_not_used(spark, tmp_path):
    def totals():
        return CounterStore(spark, str(tmp_path / "s"), AREA_COUNT_ROWS_KEYS, partition_cols=["date"])

    rows = spark.createDataFrame([(dt.date(2026, 3, d), "a", "1", 5) for d in (1, 2)],
                                 "date date, area string, ad_id string, delta long")
    store = totals()
    store.add(rows.toDF(*store.schema.fieldNames()), 1)
    whole = sorted(map(tuple, store.totals().collect()))
    store.compact(1)
    # A stop in the middle leaves one day of the next snapshot and no mark.
    half = spark.read.schema(store.snapshot_schema).parquet(store.snapshots_path).where("date = '2026-03-01'")
    half.select(*[F.lit(2).cast("long").alias(c) if c == "snapshot" or c == store.snapshot_schema.names[-1] else c
                  for c in store.snapshot_schema.names]).write.mode("append").partitionBy(
        store.snapshot_schema.names[-1], "date").parquet(store.snapshots_path)
    assert sorted(map(tuple, totals().totals().collect())) == whole
