"""The stored topic: offsets without gaps, and a replay that goes on where it stopped."""

from __future__ import annotations

import tempfile

import pytest

from shoplytics.operators import ads
from shoplytics.sources import ad_log
from shoplytics.streaming import jobs, topic
from tests import fixtures

ONCE = {"availableNow": True}


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="shoplytics-topic-test-")


def expected(records):
    rows, out = sorted(records.collect(), key=lambda r: (r.kafka_partition, r.arrival_ts, r.record_id)), []
    for r in rows:
        offset = out[-1][1] + 1 if out and out[-1][0] == r.kafka_partition else 0
        out.append((r.kafka_partition, offset, r.record_id, r.arrival_ts, r.value))
    return out


def test_ranges_are_cut_at_segments():
    got = topic.ranges_between({"0": 3}, {"0": 12, "1": 4, "2": 0}, 5)
    assert [tuple(r) for r in got] == [(0, 0, 3, 5), (0, 1, 5, 10), (0, 2, 10, 12), (1, 0, 0, 4)]


def test_offsets_do_not_depend_on_the_chunk(spark, odd):
    from shoplytics.sources.tables import read_ad_records
    records = read_ad_records(spark, odd)
    want = expected(records)
    for chunk_ms in (1, 3_600_000):
        got = topic.with_offsets(records, chunk_ms).select("kafka_partition", "offset", "record_id", "arrival_ts", "value")
        assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == want


def test_each_record_is_delivered_once_across_stops(spark, work):
    lines = [f"{1704067200000 + i} north c{i % 3} u{i % 5} a{i % 4}" for i in range(40)] + ["bad line", None, ""]
    records = fixtures.ad_records(spark, [lines[:20], lines[20:], lines[:2]])
    topic.write_topic(records, f"{work}/topic", segment_records=3)
    log = jobs.topic_log_store(spark, f"{work}/log")
    totals = jobs.click_count_store(spark, f"{work}/totals")
    batches = []
    for run in range(3):
        jobs.run_until_idle([jobs.start_topic_log(topic.replay_topic(spark, f"{work}/topic", 24), log, f"{work}/a", ONCE),
                             jobs.start_click_counts(topic.replay_topic(spark, f"{work}/topic", 24), totals,
                                                     f"{work}/b", ONCE)])
        batches.append(log.rows().count())
    want = expected(records)
    assert batches == [sum(r[1] < n for r in want) for n in (8, 16, 24)] and batches[-1] == len(want)
    assert sorted(map(tuple, log.rows().collect()), key=lambda r: r[:2]) == want
    counts = ads.ad_click_counts(ad_log.click_rows(records))
    assert sorted(map(tuple, totals.totals().collect())) == sorted(map(tuple, counts.collect()))


def test_a_running_replay_takes_batch_after_batch(spark, work):
    records = fixtures.ad_records(spark)
    topic.write_topic(records, f"{work}/topic")
    log = jobs.topic_log_store(spark, f"{work}/log")
    query = jobs.start_topic_log(topic.replay_topic(spark, f"{work}/topic", 3), log, f"{work}/a",
                                 {"processingTime": "0 seconds"})
    query.processAllAvailable()
    query.stop()
    assert sorted(map(tuple, log.rows().collect()), key=lambda r: r[:2]) == expected(records)
