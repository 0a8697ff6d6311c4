"""Batch jobs over the action log and the stored ad-click topic.

Every job takes a SparkSession and the folder holding the shop's Parquet
tables and returns a DataFrame.  Jobs that store results add a run to a
lasting table below the session's shared folder (``spark.checkpoint.dir``)
and return that run's rows, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.functions.times import parse_action_time
from shoplytics.operators import (ads, attribution, categories, keywords, products, profiles, recommendations, sessions,
                                  users)
from shoplytics.session import fresh_dir, run_dir
from shoplytics.sinks.console import print_rows
from shoplytics.sinks.results import DailyTable, ResultTable
from shoplytics.sources import ad_log, catalog
from shoplytics.sources.actions import in_date_range, timed_actions, typed_actions_with_rejects
from shoplytics.sources.params import JobParams, load_params
from shoplytics.sources.tables import read_actions, read_ad_records, read_dimension

DEFAULT_TASK_ID = "task-0001"
DATE_RANGE = ("2026-03-08", "2026-03-21")
EARLIER_WEEK = ("2026-03-08", "2026-03-14")
LATER_WEEK = ("2026-03-15", "2026-03-21")
FRAUD_THRESHOLD = 100
ACTION_DATABASE = "shop"


def _actions(spark: SparkSession, folder: str, params: JobParams | None = None) -> DataFrame:
    params = params or JobParams()
    return in_date_range(read_actions(spark, folder), params.start_date, params.end_date)


def _clicks(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return ad_log.click_rows(read_ad_records(spark, folder), *keep)


def _clicks_with_arrival(spark: SparkSession, folder: str) -> DataFrame:
    return _clicks(spark, folder, "arrival_ts").withColumn("arrival_ms", F.unix_millis("arrival_ts"))


def result_table(spark: SparkSession, name: str) -> ResultTable:
    """The lasting table of a job's results, by the table's name; ``rows()`` reads it."""
    kind = DailyTable if name in _DAILY_TABLES else ResultTable
    return kind(spark, name, T.StructType.fromDDL((_RUN_TABLES | _DAILY_TABLES)[name]))


_RUN_TABLES = {
    "category_top10": "category_id string, click_count long, order_count long, pay_count long, task_id string",
    "category_top10_session_count": "category_id string, session_id string, click_count long, task_id string",
    "user_action_rejects": "column string, rejects long",
}
_DAILY_TABLES = {
    "daily_category_top10":
        "rank int, category_id string, click_count long, order_count long, pay_count long, date date",
    "daily_site_report": "active_users long, new_users long, sessions long, clicks long, orders long, payments long, "
                         "paying_users long, date date",
    "top3_ads_per_day": "area string, top_ads string, date date",
}


# ---------------------------------------------------------------- action log

def actions_in_date_range(spark: SparkSession, folder: str, start_date=DATE_RANGE[0],
                          end_date=DATE_RANGE[1]) -> DataFrame:
    """Actions whose logged date lies in the inclusive range, all 13 columns."""
    return in_date_range(read_actions(spark, folder), start_date, end_date)


def typed_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """The action log with real dates and times, null ids and array id lists.

    The number of invalid action times is added to the result table
    ``user_action_rejects``; counting them reads that one column only.
    """
    actions = read_actions(spark, folder)
    invalid = F.count_if(parse_action_time(F.col("action_time")).isNull())
    result_table(spark, "user_action_rejects").append(
        actions.agg(invalid.alias("rejects")).withColumn("column", F.lit("action_time")))
    typed, _ = typed_actions_with_rejects(actions)
    return typed


def typed_user_actions_with_rejects(spark: SparkSession, folder: str, out: str) -> int:
    """Write the typed log to ``out`` and return the number of invalid action times.

    The rejects are counted while the rows are written, in the same pass.
    """
    typed, observation = typed_actions_with_rejects(read_actions(spark, folder))
    typed.write.mode("errorifexists").parquet(out)
    return int(observation.get["rejects"])


def action_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Each action's kind by the ranking precedence: click, order, pay or null."""
    return categories.action_kinds(read_actions(spark, folder))


def category_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per category named by a click, order or payment."""
    return categories.category_tokens(read_actions(spark, folder))


def category_action_counts(spark: SparkSession, folder: str, params=None) -> DataFrame:
    """Click, order and pay counts for every category."""
    return categories.category_action_counts(_actions(spark, folder, load_params(params)))


def hot_category_top10(spark: SparkSession, folder: str, params=None, k: int = 10,
                       task_id: str | None = None) -> DataFrame:
    """Top ``k`` categories, added as one run to the ``category_top10`` result table."""
    p = load_params(params)
    task_id = task_id or p.task_id or DEFAULT_TASK_ID
    top = categories.hot_categories(_actions(spark, folder, p), k, task_id)
    return result_table(spark, "category_top10").append(top).select(*top.columns)


def hot_category_rank_changes(spark: SparkSession, folder: str, earlier: tuple[str, str] = EARLIER_WEEK,
                              later: tuple[str, str] = LATER_WEEK, k: int = 10) -> DataFrame:
    """How the top ``k`` categories moved from one range of dates to another.

    Each range is ranked as a run of ``hot_category_top10`` under a new
    task id, which adds it to the stored table; only these two runs are
    compared.
    """
    runs = []
    for start, end in (earlier, later):
        task_id = categories.new_task_id()
        runs += [task_id, hot_category_top10(spark, folder, {"startDate": start, "endDate": end}, k, task_id)]
    return categories.rank_changes(*runs)


def hot_category_session_top10(spark: SparkSession, folder: str, params=None,
                               k_categories: int = 10, k_sessions: int = 10,
                               task_id: str | None = None) -> DataFrame:
    """Top sessions of each top category, appended to ``category_top10_session_count``."""
    p = load_params(params)
    task_id = task_id or p.task_id or DEFAULT_TASK_ID
    rows = categories.top_sessions_per_category(_actions(spark, folder, p), k_categories,
                                                k_sessions, task_id)
    return result_table(spark, "category_top10_session_count").append(rows).select(*rows.columns)


def category_session_clicks(spark: SparkSession, folder: str, params=None) -> DataFrame:
    """Click rows per category and session."""
    return categories.category_session_clicks(_actions(spark, folder, load_params(params)))


def top_category_click_rows(spark: SparkSession, folder: str, params=None, k: int = 10) -> DataFrame:
    """Click rows of the top ``k`` categories."""
    return categories.top_category_click_rows(_actions(spark, folder, load_params(params)), k)


def daily_hot_category_top10(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each day's top ``k`` categories, which replace those stored for the day."""
    ranked = categories.daily_top_categories(read_actions(spark, folder), k)
    return result_table(spark, "daily_category_top10").replace_days(ranked).select(
        "date", "rank", "category_id", "click_count", "order_count", "pay_count")


def area_hot_category_top3(spark: SparkSession, folder: str, params=None, k: int = 3) -> DataFrame:
    """Each area's top ``k`` categories, areas from city_info."""
    return categories.area_top_categories(_actions(spark, folder, load_params(params)),
                                          read_dimension(spark, folder, "city_info"), k)


def _timed(spark: SparkSession, folder: str, params=None) -> DataFrame:
    return timed_actions(_actions(spark, folder, load_params(params)))


def session_action_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid action with its 1-based step in its session."""
    return sessions.session_steps(_timed(spark, folder))


def page_transitions(spark: SparkSession, folder: str, params=None) -> DataFrame:
    """Counts of every page-to-next-page transition inside sessions."""
    return sessions.page_transitions(_timed(spark, folder, params))


def page_visits(spark: SparkSession, folder: str, params=None) -> DataFrame:
    """Valid actions per page."""
    return sessions.page_visits(_timed(spark, folder, params))


def action_next_gaps(spark: SparkSession, folder: str, params=None) -> DataFrame:
    """Milliseconds from each action to its session's next action."""
    return sessions.next_gaps(_timed(spark, folder, params))


def page_avg_dwell_time(spark: SparkSession, folder: str, params=None) -> DataFrame:
    """Mean dwell per page, to the session's next action, truncated."""
    return sessions.page_dwell_time(_timed(spark, folder, params))


def page_flow_conversion(spark: SparkSession, folder: str, params=None) -> DataFrame:
    """Single-hop conversion rates along the target page flow."""
    p = load_params(params)
    return sessions.page_flow_conversion(_timed(spark, folder, p), p.flow)


def page_flow_session_funnel(spark: SparkSession, folder: str, params=None) -> DataFrame:
    """How far along the target page flow each session gets, counted per step.

    A session reaches step k when its actions, in session order, contain the
    flow's first k pages in that order, not necessarily adjacent (greedy
    earliest match).  The numbered flow-page actions and each step's reach
    table are written to the shared folder, so every step reads short
    lineage and nothing is recomputed.
    """
    p = load_params(params)
    flow = p.flow
    steps_path = fresh_dir(spark, "funnel", "steps")
    sessions.flow_page_steps(_timed(spark, folder, p), flow).write.mode("errorifexists").parquet(steps_path)
    steps = spark.read.parquet(steps_path)
    reach_tables = []
    for k, page in enumerate(flow, start=1):
        reached = (sessions.first_reach(steps, page) if k == 1
                   else sessions.next_reach(steps, reach_tables[-1], page))
        path = fresh_dir(spark, "funnel", f"reach_{k}")
        reached.write.mode("errorifexists").parquet(path)
        reach_tables.append(spark.read.parquet(path))
    return sessions.funnel_counts(reach_tables, flow)


# ---------------------------------------------------------------- users and products

def daily_site_report(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's daily figures, printed in full and replacing those stored for the day."""
    report = users.daily_report(read_actions(spark, folder))
    stored = result_table(spark, "daily_site_report").replace_days(report).select(*report.columns)
    print_rows(stored.orderBy("date"))
    return stored


def user_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many users of each first day come back on each later day."""
    return users.retention_cohorts(read_actions(spark, folder))


def user_visits(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Visits rebuilt from what each user did; a longer pause ends one."""
    return users.user_visits(read_actions(spark, folder), gap_minutes)


def search_keyword_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """For each search keyword, how many searching sessions go on to click and to order."""
    return keywords.keyword_conversion(read_actions(spark, folder))


def products_ordered_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products with their common orders and their lift over chance."""
    return products.products_ordered_together(read_actions(spark, folder))


def unpaid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered products without a later payment, for reminders to their users."""
    return products.unpaid_orders(read_actions(spark, folder), read_dimension(spark, folder, "user_info"),
                                  read_dimension(spark, folder, "product_info"))


def area_hot_product_top3(spark: SparkSession, folder: str, params=None, k: int = 3) -> DataFrame:
    """Each area's most clicked products, with the city that clicks them most."""
    return products.area_top_products(_actions(spark, folder, load_params(params)), read_dimension(spark, folder, "city_info"),
                                      read_dimension(spark, folder, "product_info"), k)


def product_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """For each product, how many users go from a click to an order to a payment, and how fast."""
    return products.purchase_funnel(read_actions(spark, folder))


def product_recommendations(spark: SparkSession, folder: str, n: int = 20, k: int = 10) -> DataFrame:
    """``k`` products for each customer that they have not ordered, by what similar customers ordered."""
    return recommendations.recommendations(read_actions(spark, folder), read_dimension(spark, folder, "product_info"), n, k)


def user_profiles(spark: SparkSession, folder: str, threshold: int = FRAUD_THRESHOLD) -> DataFrame:
    """One profile per user: registration, activity in the shop, home city and ad clicks."""
    return profiles.user_profiles(read_actions(spark, folder), read_dimension(spark, folder, "user_info"),
                                  read_dimension(spark, folder, "city_info"), _clicks(spark, folder), threshold)


def user_segments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """All users in ``k`` segments of similar shopping activity."""
    return profiles.user_segments(read_actions(spark, folder), k)


# ---------------------------------------------------------------- catalog

def _database(spark: SparkSession, database: str) -> str:
    catalog.ensure_database(spark, database, run_dir(spark, "warehouse", f"{database}.db"))
    return database


def action_tables_load(spark: SparkSession, folder: str, database: str = ACTION_DATABASE,
                       table: str = "user_visit_action") -> DataFrame:
    """Replace the catalog's action table, partitioned by day, and read it back."""
    db = _database(spark, database)
    catalog.load_action_table(read_actions(spark, folder), db, table)
    return catalog.read_back_actions(spark, db, table)


def dimension_tables_load(spark: SparkSession, folder: str,
                          database: str = ACTION_DATABASE) -> DataFrame:
    """Replace user_info, product_info and city_info; report rows read back."""
    db = _database(spark, database)
    tables = {name: read_dimension(spark, folder, name)
              for name in ("user_info", "product_info", "city_info")}
    return catalog.load_dimension_tables(spark, tables, db)


def catalog_action_scan(spark: SparkSession, folder: str, database: str = ACTION_DATABASE,
                        table: str = "user_visit_action") -> DataFrame:
    """Load the action table into the catalog, then scan it by database and name."""
    action_tables_load(spark, folder, database, table)
    return catalog.scan_action_table(spark, database, table)


# ---------------------------------------------------------------- ad clicks

def ad_log_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clicks from the topic's lines."""
    return ad_log.decode_clicks(read_ad_records(spark, folder))


def ad_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot be decoded, written to a quarantine table and read back."""
    rejects = ad_log.reject_records(read_ad_records(spark, folder))
    path = fresh_dir(spark, "quarantine", "ad_log")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def ad_log_reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined records counted per arrival day and reject reason."""
    return ad_log.reject_counts_by_reason(read_ad_records(spark, folder))


def ad_user_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day, ad and user."""
    return ads.ad_user_daily_counts(_clicks(spark, folder))


def ad_blacklist(spark: SparkSession, folder: str, threshold: int = FRAUD_THRESHOLD) -> DataFrame:
    """Users with at least ``threshold`` clicks on one ad in one day."""
    return ads.blacklist(_clicks(spark, folder), threshold)


def ad_threshold_offenders(spark: SparkSession, folder: str,
                           threshold: int = FRAUD_THRESHOLD) -> DataFrame:
    """Each (day, ad, user) at or over the threshold."""
    return ads.threshold_offenders(_clicks(spark, folder), threshold)


def ad_clicks_admitted(spark: SparkSession, folder: str, threshold: int = FRAUD_THRESHOLD,
                       batch_seconds: int = 5) -> DataFrame:
    """Counts of the clicks the fraud gate admits in an arrival-batch replay."""
    return ads.admitted_clicks(_clicks_with_arrival(spark, folder), threshold, batch_seconds)


def ad_clicks_blocked(spark: SparkSession, folder: str, threshold: int = FRAUD_THRESHOLD,
                      batch_seconds: int = 5) -> DataFrame:
    """Per banned user, the clicks the gate dropped and when the ban came."""
    return ads.blocked_clicks(_clicks_with_arrival(spark, folder), threshold, batch_seconds)


def ad_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day, area, city and ad."""
    return ads.ad_click_counts(_clicks(spark, folder))


def area_ad_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per day, area and ad."""
    return ads.area_ad_daily_counts(_clicks(spark, folder))


def area_top3_ads(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Ranked top ``k`` ads per day and area."""
    return ads.area_top_ads(_clicks(spark, folder), k)


def area_top3_ads_json(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Top-ads JSON lists, which replace those stored under their date, one field per area."""
    lists = ads.area_top_ads_json(_clicks(spark, folder), k)
    return result_table(spark, "top3_ads_per_day").replace_days(lists).select("date", "area", "top_ads")


def ad_payment_attribution(spark: SparkSession, folder: str, lookback_hours: int = 24) -> DataFrame:
    """Each ad's clicks and the payments credited to it as its users' last click."""
    return attribution.payments_per_ad(_clicks(spark, folder), read_actions(spark, folder), lookback_hours)


def ad_billable_clicks(spark: SparkSession, folder: str, threshold: int = FRAUD_THRESHOLD) -> DataFrame:
    """Clicks to bill per day and ad, without repeats and fraudulent users."""
    return ads.billable_clicks(_clicks(spark, folder), threshold)


def ad_click_buckets(spark: SparkSession, folder: str, bucket_seconds: int = 10) -> DataFrame:
    """Clicks per ten-second event-time bucket."""
    return ads.click_buckets(_clicks(spark, folder), bucket_seconds)


def ad_click_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per ten-second bucket in every sliding one-minute window."""
    return ads.click_trend(_clicks(spark, folder))


def ad_click_trend_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """The trend with windows chosen by arrival time and buckets by event time."""
    return ads.click_trend_by_arrival(_clicks_with_arrival(spark, folder))


def ad_log_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded clicks as canonical wire lines, also written to a folder of text files."""
    lines = ad_log.publish_lines(ad_log.decode_clicks(read_ad_records(spark, folder)))
    ad_log.write_lines_to_folder(lines, fresh_dir(spark, "published", "ad_log"))
    return lines
