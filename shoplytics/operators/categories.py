"""Category rankings over the action log.

An action counts for one kind only: a click if it names a click category,
else an order if its order list is not blank, else a payment if its pay
list is not blank.  A click adds one to its category; an order or payment
adds one per token of its list.  Rankings order by clicks, then orders,
then payments, all descending, with ties broken by category id as text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.text import id_tokens
from shoplytics.operators.topk import top_k, top_k_per_group
from shoplytics.sources.actions import (
    KIND_CLICK,
    KIND_ORDER,
    KIND_PAY,
    action_kind,
    is_click,
)

COUNT_COLUMNS = ["click_count", "order_count", "pay_count"]


def new_task_id() -> str:
    """A fresh id for one run of a ranking job."""
    return str(uuid.uuid4())


def action_kinds(actions: DataFrame) -> DataFrame:
    """Every action with its kind: 'click', 'order', 'pay' or null."""
    return actions.select("session_id", "action_time", "page_id", action_kind().alias("kind"))


def category_tokens(actions: DataFrame, *keep: str) -> DataFrame:
    """One row per category an action names, with its kind.

    A click gives its click category as text; an order or payment gives
    one row per token of the list its kind selects.  ``keep`` columns are
    carried along (for grouping by day or city).
    """
    kind = action_kind()
    ids = (F.when(kind == F.lit(KIND_CLICK), F.array(F.col("click_category_id").cast("string")))
           .when(kind == F.lit(KIND_ORDER), id_tokens(F.col("order_category_ids")))
           .when(kind == F.lit(KIND_PAY), id_tokens(F.col("pay_category_ids"))))
    return (actions
            .select("session_id", *keep, kind.alias("kind"), ids.alias("_ids"))
            .select("session_id", *keep, F.explode("_ids").alias("category_id"), "kind"))


def _kind_counts() -> list:
    return [F.count_if(F.col("kind") == F.lit(k)).alias(c)
            for k, c in zip([KIND_CLICK, KIND_ORDER, KIND_PAY], COUNT_COLUMNS)]


def category_action_counts(actions: DataFrame, *by: str) -> DataFrame:
    """Click, order and pay counts per category (and per ``by`` columns).

    One pass: the tokens are counted into three measures at once, and the
    aggregation is partial on the map side, so the shuffle carries one row
    per category and task.
    """
    return category_tokens(actions, *by).groupBy(*by, "category_id").agg(*_kind_counts())


def ranking_order() -> list:
    return [F.col("click_count").desc(), F.col("order_count").desc(),
            F.col("pay_count").desc(), F.col("category_id").asc()]


def top_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest categories by clicks, orders, payments."""
    return top_k(category_action_counts(actions), ranking_order(), k)


def hot_categories(actions: DataFrame, k: int = 10, task_id: str | None = None) -> DataFrame:
    """The top ``k`` categories of a run, each row tagged with the run's task id."""
    task_id = task_id or new_task_id()
    return top_categories(actions, k).select(
        F.lit(task_id).alias("task_id"), "category_id", *COUNT_COLUMNS)


def rank_changes(earlier_id: str, earlier: DataFrame, later_id: str, later: DataFrame) -> DataFrame:
    """Each category of two rankings with its place and clicks in both, null where a ranking lacks it.

    The rankings are the few rows that ``hot_categories`` gives.
    """
    def placed(ranking: DataFrame, name: str) -> DataFrame:
        place = F.row_number().over(Window.orderBy(*ranking_order()))
        return ranking.select("category_id", place.alias(f"{name}_rank"), F.col("click_count").alias(f"{name}_clicks"))

    both = placed(earlier, "earlier").join(placed(later, "later"), "category_id", "full")
    return both.select("category_id", F.lit(earlier_id).alias("earlier_task_id"), F.lit(later_id).alias("later_task_id"),
                       "earlier_rank", "later_rank", "earlier_clicks", "later_clicks")


def click_rows(actions: DataFrame, *cols: str) -> DataFrame:
    """Click actions with their category as text."""
    return actions.where(is_click()).select(
        F.col("click_category_id").cast("string").alias("category_id"), *cols)


def category_session_clicks(actions: DataFrame) -> DataFrame:
    """Click rows per (category, session), for every category."""
    return (click_rows(actions, "session_id")
            .groupBy("category_id", "session_id")
            .agg(F.count(F.lit(1)).alias("click_count")))


def top_category_click_rows(actions: DataFrame, k: int = 10) -> DataFrame:
    """Click rows whose category is among the ``k`` top categories.

    The top list has at most ``k`` rows, so it is broadcast to a semi join
    and the click rows are never shuffled.
    """
    top = F.broadcast(top_categories(actions, k).select("category_id"))
    return (click_rows(actions, "session_id", "user_id", "click_product_id", "action_time")
            .join(top, "category_id", "left_semi")
            .select("session_id", "user_id", "category_id", "click_product_id", "action_time"))


def top_sessions_per_category(actions: DataFrame, k_categories: int = 10, k_sessions: int = 10,
                              task_id: str | None = None) -> DataFrame:
    """For each top category, its ``k_sessions`` sessions with most clicks.

    Click rows are semi-joined to the broadcast top list, counted per
    (category, session) with a map-side partial count, then cut to the top
    sessions per category; ties by session id, ties at the cut are cut.
    """
    task_id = task_id or new_task_id()
    top = F.broadcast(top_categories(actions, k_categories).select("category_id"))
    counts = (click_rows(actions, "session_id")
              .join(top, "category_id", "left_semi")
              .groupBy("category_id", "session_id")
              .agg(F.count(F.lit(1)).alias("click_count")))
    ranked = top_k_per_group(counts, ["category_id"],
                             [F.col("click_count").desc(), F.col("session_id").asc()], k_sessions)
    return ranked.select(F.lit(task_id).alias("task_id"), "category_id", "session_id", "click_count")


def daily_top_categories(actions: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` top categories, ranked 1..k; days are the logged date column."""
    counts = category_action_counts(actions, "date")
    ranked = top_k_per_group(counts, ["date"], ranking_order(), k)
    return ranked.select(F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
                         "rank", "category_id", *COUNT_COLUMNS)


def area_top_categories(actions: DataFrame, cities: DataFrame, k: int = 3) -> DataFrame:
    """Each area's ``k`` top categories, with areas from the city table.

    Counts are first reduced to (city, category) on the map side; only that
    small result meets the city table, so the join never sees raw actions.
    Actions of a city missing from the table are left out.
    """
    per_city = category_action_counts(actions, "city_id")
    per_area = (per_city.join(cities.select("city_id", "area"), "city_id", "inner")
                .groupBy("area", "category_id")
                .agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS]))
    ranked = top_k_per_group(per_area, ["area"], ranking_order(), k)
    return ranked.select("area", "rank", "category_id", *COUNT_COLUMNS)
