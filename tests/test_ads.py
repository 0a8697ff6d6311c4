"""Ad-click analyses on hand-built topic records."""

from __future__ import annotations

import datetime as dt

from shoplytics.operators import ads
from shoplytics.sources import ad_log
from tests import fixtures

JAN1, JAN2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _ts(seconds: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)


def _clicks(spark, arrival=False):
    recs = fixtures.ad_records(spark)
    clicks = ad_log.click_rows(recs, "arrival_ts")
    if arrival:
        from pyspark.sql import functions as F
        clicks = clicks.withColumn("arrival_ms", F.unix_millis("arrival_ts"))
    return clicks


def test_decoding_splits_clicks_and_rejects(spark):
    recs = fixtures.ad_records(spark)
    assert ad_log.decode_clicks(recs).count() == 9
    assert [r.value for r in ad_log.reject_records(recs).collect()] == ["bad line"]


def test_decoding_rules(spark):
    lines = ["1 a b c d", "1 a b c d extra", "1 a b c d ", "1 a  b c d", "1.5 a b c d",
             "x1 a b c d", "1 a b c", "", None, " 1 a b c d", "-5 a b c d",
             "99999999999999999999 a b c d", "9223372036854775807 a b c d",
             "1 a b c d " + "z" * 5000, "1 a\tb c d e"]
    recs = spark.createDataFrame([(i, 0, fixtures.ARRIVAL_START, v) for i, v in enumerate(lines)],
                                 "record_id long, kafka_partition int, arrival_ts timestamp, value string")
    got = {r.record_id: (r.area, r.ad_id) for r in ad_log.decode_clicks(recs).collect()}
    assert got == {0: ("a", "d"), 1: ("a", "d"), 2: ("a", "d"), 10: ("a", "d"),
                   13: ("a", "d"), 14: ("a\tb", "e")}
    rejects = {r.record_id for r in ad_log.reject_records(recs).collect()}
    assert rejects | set(got) == set(range(len(lines))) and not rejects & set(got)


def test_reject_reasons_name_the_first_failing_check(spark):
    # Made-up lines: one per reject reason, plus clicks that must get no reason.
    lines = ["1 a b c d", "1 a  b c d", "1.5 a b c d", "1 a b c", "", None, " 1 a b c d",
             "9223372036854775807 a b c d", "1 a b c d ", "1 a b c  d", "x a  b"]
    recs = spark.createDataFrame([(i, 0, fixtures.ARRIVAL_START, v) for i, v in enumerate(lines)],
                                 "record_id long, kafka_partition int, arrival_ts timestamp, value string")
    got = {r.record_id: r.reason
           for r in recs.select("record_id", ad_log.reject_reason().alias("reason")).collect()}
    assert got == {0: None, 1: "empty_field", 2: "bad_time", 3: "too_few_fields",
                   4: "too_few_fields", 5: "missing_line", 6: "bad_time", 7: "bad_time",
                   8: None, 9: "empty_field", 10: "too_few_fields"}
    rejects = {r.record_id for r in ad_log.reject_records(recs).collect()}
    assert rejects == {i for i, reason in got.items() if reason is not None}
    counts = {(r.reason, r.records) for r in ad_log.reject_counts_by_reason(recs).collect()}
    assert counts == {("empty_field", 2), ("bad_time", 3), ("too_few_fields", 3),
                      ("missing_line", 1)}


def test_wire_lines_round_trip(spark):
    recs = fixtures.ad_records(spark)
    clicks = ad_log.decode_clicks(recs)
    lines = ad_log.publish_lines(clicks)
    again = ad_log.decode_clicks(lines.join(recs.select("record_id", "kafka_partition", "arrival_ts"),
                                            "record_id"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clicks.collect()))


def test_counts_keep_late_clicks_under_their_own_day(spark):
    rows = {tuple(r) for r in ads.ad_click_counts(_clicks(spark)).collect()}
    assert len(rows) == 7 and sum(r[4] for r in rows) == 9
    assert (JAN1, "north", "c1", "a1", 3) in rows


def test_blacklist_and_gate_replay(spark):
    assert {r.user_id for r in ads.blacklist(_clicks(spark), 3).collect()} == {"u1"}
    admitted = {tuple(r) for r in ads.admitted_clicks(_clicks(spark, True), 3, 5).collect()}
    assert admitted == {(JAN1, "a1", "u1", 4), (JAN1, "a2", "u2", 2), (JAN1, "a3", "u2", 1),
                        (JAN2, "a2", "u2", 1)}
    blocked = [tuple(r) for r in ads.blocked_clicks(_clicks(spark, True), 3, 5).collect()]
    # Batch 1 arrives at 00:00:20; its slot ends at 00:00:25.
    assert blocked == [("u1", 1, _ts(25))]


def test_top_ads_json_sums_cities_and_breaks_ties_by_id(spark):
    got = {(r.date, r.area): r.top_ads for r in ads.area_top_ads_json(_clicks(spark), 3).collect()}
    assert got == {(JAN1, "north"): '[{"a1":4},{"a2":1},{"a3":1}]',
                   (JAN1, "south"): '[{"a2":1}]',
                   (JAN2, "north"): '[{"a2":1}]'}


def test_trend_windows_slide_over_buckets(spark):
    rows = {(r.window_end, r.bucket_start): r.click_count
            for r in ads.click_trend(_clicks(spark)).collect()}
    assert {b: n for (e, b), n in rows.items() if e == _ts(60)} == {_ts(0): 4, _ts(10): 3}
    assert {b: n for (e, b), n in rows.items() if e == _ts(70)} == {_ts(10): 3, _ts(60): 1}
    buckets = {r.bucket_start: r.click_count for r in ads.click_buckets(_clicks(spark)).collect()}
    assert all(sum(n for (e, b), n in rows.items() if b == k) == 6 * v for k, v in buckets.items())


def test_trend_by_arrival_uses_arrival_windows(spark):
    rows = {(r.window_end, r.bucket_start): r.click_count
            for r in ads.click_trend_by_arrival(_clicks(spark, True)).collect()}
    # Batch 2 arrives at 00:00:30: the late click (event 00:00:03) shows in
    # windows ending 00:00:40 to 00:01:30, under its own event bucket.
    assert rows[(_ts(40), _ts(0))] == 3 + 1
    assert (_ts(100), _ts(0)) not in rows or rows[(_ts(100), _ts(0))] == 1
