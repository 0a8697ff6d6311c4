"""Properties of the physical plans and of the results."""

from __future__ import annotations

import pytest

from shoplytics.plans import batch

BATCH_JOBS = [
    "category_action_counts", "top_category_click_rows", "area_hot_category_top3",
    "session_action_order", "page_transitions", "action_next_gaps", "page_avg_dwell_time",
    "page_flow_conversion", "ad_click_counts", "area_top3_ads", "ad_clicks_admitted",
    "ad_clicks_blocked", "ad_click_trend", "ad_click_trend_by_arrival", "ad_blacklist",
    "ad_log_reject_reasons", "page_flow_session_funnel",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_batch_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = _plan(getattr(batch, name)(spark, sf0001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name} plans {banned}"


def test_per_group_top_k_is_cut_before_the_shuffle(spark, sf0001):
    df = batch.hot_category_session_top10(spark, sf0001)
    from shoplytics.operators import categories
    from shoplytics.sources.tables import read_actions
    ranked = categories.top_sessions_per_category(read_actions(spark, sf0001), 10, 10, "t")
    ranked.collect()
    assert "WindowGroupLimit" in ranked._jdf.queryExecution().executedPlan().toString()
    assert df.count() > 0


def test_date_bounds_reach_the_parquet_scan(spark, sf0001):
    df = batch.actions_in_date_range(spark, sf0001, "2026-03-08", "2026-03-21")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-03-08)" in text


def test_scans_read_only_the_needed_columns(spark, sf0001):
    text = _plan(batch.page_visits(spark, sf0001))
    assert "ReadSchema: struct<page_id:bigint,action_time:string>" in text


def test_funnel_reads_only_flow_pages(spark, sf0001):
    from shoplytics.operators import sessions
    from shoplytics.sources.actions import timed_actions
    from shoplytics.sources.tables import read_actions
    steps = sessions.flow_page_steps(timed_actions(read_actions(spark, sf0001)), [1, 2, 3])
    text = _plan(steps)
    assert "In(page_id, [1,2,3])" in text
    assert "ReadSchema: struct<session_id:string,page_id:bigint,action_time:string>" in text


@pytest.mark.parametrize("name", ["page_transitions", "category_action_counts", "ad_clicks_admitted",
                                  "session_action_order"])
def test_results_do_not_depend_on_partition_count(spark, sf0001, name):
    job = getattr(batch, name)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, job(spark, sf0001).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, job(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == b


def _zone_free(df):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


@pytest.mark.parametrize("name", ["action_next_gaps", "page_avg_dwell_time", "ad_click_counts",
                                  "ad_click_trend", "ad_clicks_blocked", "typed_user_actions",
                                  "daily_hot_category_top10"])
def test_results_do_not_depend_on_session_zone(spark, sf0001, name):
    job = getattr(batch, name)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        a = sorted(map(repr, _zone_free(job(spark, sf0001)).collect()))
        # A zone with a daylight-saving jump inside the data's dates.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        b = sorted(map(repr, _zone_free(job(spark, sf0001)).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a == b
