"""Stream jobs over a three-batch replay equal their batch forms, also after a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from shoplytics.operators import ads
from shoplytics.sources import ad_log
from shoplytics.streaming import jobs
from shoplytics.streaming.sources import read_ad_record_files
from tests import fixtures

ONCE = {"availableNow": True}
JAN1, JAN2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _write_batches(spark, folder, batches):
    """One Parquet folder per batch, written in order, read one per trigger."""
    records = fixtures.ad_records(spark, fixtures.AD_BATCHES)
    offsets = [0]
    for lines in fixtures.AD_BATCHES:
        offsets.append(offsets[-1] + len(lines))
    for b in batches:
        (records.where(records.record_id.between(offsets[b], offsets[b + 1] - 1)).coalesce(1)
         .write.parquet(f"{folder}/slice-{b:04d}"))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="shoplytics-stream-test-")


def _stream(spark, folder):
    return read_ad_record_files(spark, f"{folder}/slice-*", 1)


def test_blacklist_gate_in_job_state(spark, work):
    _write_batches(spark, f"{work}/in", [0, 1, 2])
    stores = jobs.GateStores.at(spark, f"{work}/store")
    jobs.run_until_idle(jobs.start_blacklist_gate(_stream(spark, f"{work}/in"), stores,
                                                  f"{work}/cp", 3, ONCE, compact_every=2))
    assert {r.user_id for r in stores.blacklist.members().collect()} == {"u1"}
    admitted = {tuple(r) for r in stores.admitted.current().collect()}
    assert admitted == {(JAN1, "a1", "u1", 4), (JAN1, "a2", "u2", 2), (JAN1, "a3", "u2", 1),
                        (JAN2, "a2", "u2", 1)}
    assert [r.value for r in stores.rejects.rows().collect()] == ["bad line"]


def test_blacklist_gate_in_stores_survives_restart(spark, work):
    _write_batches(spark, f"{work}/in", [0, 1])
    stores = jobs.StoredGateStores.at(spark, f"{work}/store")
    jobs.run_until_idle([jobs.start_stored_blacklist_gate(_stream(spark, f"{work}/in"), stores,
                                                          f"{work}/cp", 3, ONCE, compact_every=1)])
    _write_batches(spark, f"{work}/in", [2])
    jobs.run_until_idle([jobs.start_stored_blacklist_gate(_stream(spark, f"{work}/in"), stores,
                                                          f"{work}/cp", 3, ONCE)])
    assert [r.user_id for r in stores.blacklist.stored().collect()] == ["u1"]
    counts = {tuple(r) for r in stores.counts.totals().collect()}
    # u1's click on a4 came after the ban and was dropped.
    assert (JAN1, "a4", "u1", 1) not in counts
    assert (JAN1, "a1", "u1", 4) in counts


def test_click_counts_resume_and_ignore_replayed_batches(spark, work):
    _write_batches(spark, f"{work}/in", [0])
    store = jobs.click_count_store(spark, f"{work}/store")
    jobs.run_until_idle([jobs.start_click_counts(_stream(spark, f"{work}/in"), store,
                                                 f"{work}/cp", ONCE)])
    _write_batches(spark, f"{work}/in", [1, 2])
    jobs.run_until_idle([jobs.start_click_counts(_stream(spark, f"{work}/in"), store,
                                                 f"{work}/cp", ONCE)])
    # Redelivering batch 1 by hand changes nothing.
    from shoplytics.sinks.merges import add_click_counts
    recs = fixtures.ad_records(spark)
    add_click_counts(store, ad_log.click_rows(recs.where("record_id between 3 and 6")), 1)
    want = ads.ad_click_counts(ad_log.click_rows(recs))
    got = store.totals()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_top_ads_trend_and_user_counts_equal_batch(spark, work):
    _write_batches(spark, f"{work}/in", [0, 1, 2])
    recs = fixtures.ad_records(spark)
    clicks = ad_log.click_rows(recs)

    top = jobs.TopAdsStores.at(spark, f"{work}/top")
    trend = jobs.trend_store(spark, f"{work}/trend")
    users = jobs.user_count_store(spark, f"{work}/users")
    qs = [jobs.start_top_ads(_stream(spark, f"{work}/in"), top, f"{work}/cp-top", 3, ONCE,
                             compact_every=1),
          jobs.start_click_trend(_stream(spark, f"{work}/in"), trend, f"{work}/cp-trend",
                                 trigger=ONCE),
          jobs.start_user_daily_counts(_stream(spark, f"{work}/in"), users, f"{work}/cp-users",
                                       ONCE)]
    jobs.run_until_idle(qs)
    for got, want in [(top.top.current(), ads.area_top_ads_json(clicks, 3)),
                      (trend.current(), ads.click_trend(clicks)),
                      (users.current(), ads.ad_user_daily_counts(clicks))]:
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_each_batch_of_the_trend_is_printed_in_order(spark, work, capsys):
    _write_batches(spark, f"{work}/in", [0, 1, 2])
    store = jobs.trend_store(spark, f"{work}/trend")
    jobs.run_until_idle([jobs.start_click_trend(_stream(spark, f"{work}/in"), store, f"{work}/cp", trigger=ONCE, show=True)])
    printed = capsys.readouterr().out.split("window_end\tbucket_start\tclick_count\n")[1:]
    batches = [[line for line in text.splitlines() if line.startswith("2024")] for text in printed]
    assert [len(b) for b in batches] == [store.stored_batch(b).count() for b in range(3)]
    assert all(b and b == sorted(b) for b in batches)


# Made-up clicks with times in year 287168 and 500 BC.
FAR_LINES = ["9000000000000000 north x u1 a1"] * 3 + ["-77946192000000 north x u2 a1", "1704067201000 north c1 u1 a1"]


def test_a_click_of_any_year_passes_every_stream(spark, work):
    records = fixtures.ad_records(spark, [FAR_LINES])
    records.write.parquet(f"{work}/in/slice-0")
    top = jobs.TopAdsStores.at(spark, f"{work}/top")
    gate, stored = jobs.GateStores.at(spark, f"{work}/gate"), jobs.StoredGateStores.at(spark, f"{work}/stored")
    trend = jobs.trend_store(spark, f"{work}/trend")
    jobs.run_until_idle([
        jobs.start_top_ads(_stream(spark, f"{work}/in"), top, f"{work}/c1", 3, ONCE, compact_every=1),
        *jobs.start_blacklist_gate(_stream(spark, f"{work}/in"), gate, f"{work}/c2", 3, ONCE, compact_every=1),
        jobs.start_stored_blacklist_gate(_stream(spark, f"{work}/in"), stored, f"{work}/c3", 3, ONCE, compact_every=1),
        jobs.start_click_trend(_stream(spark, f"{work}/in"), trend, f"{work}/c4", trigger=ONCE, show=True)])
    clicks = ad_log.click_rows(records)
    want = ads.area_top_ads_json(clicks, 3)
    assert top.top.current().exceptAll(want).count() == 0 and top.top.current().count() == 3
    assert [r.user_id for r in gate.blacklist.members().collect()] == ["u1"]
    assert [r.user_id for r in stored.blacklist.members().collect()] == ["u1"]
    assert trend.current().exceptAll(ads.click_trend(clicks)).count() == 0


def test_top_ads_upsert_takes_a_click_of_any_year(spark, work):
    from shoplytics.sinks.keyed import CounterStore, ValueStore
    from shoplytics.sinks.merges import upsert_top_ads
    counts = CounterStore(spark, f"{work}/counts", jobs.AREA_COUNT_ROWS_KEYS, partition_cols=["date"])
    top = ValueStore(spark, f"{work}/top", ["date", "area"], jobs.TOP_ADS_ROWS)
    clicks = ad_log.click_rows(fixtures.ad_records(spark, [FAR_LINES]))
    upsert_top_ads(counts, top, clicks, 0)
    assert top.current().exceptAll(ads.area_top_ads_json(clicks, 3)).count() == 0 and top.current().count() == 3


def test_decode_stream_partitions_records(spark, work):
    _write_batches(spark, f"{work}/in", [0, 1, 2])
    stores = jobs.DecodeStores.at(spark, f"{work}/store")
    jobs.run_until_idle([jobs.start_decode(_stream(spark, f"{work}/in"), stores, f"{work}/cp",
                                           ONCE)])
    assert stores.clicks.rows().count() == 9
    assert stores.rejects.rows().count() == 1
