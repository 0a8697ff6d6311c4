"""The action log: date ranges, typed binding, action kinds and valid timed actions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shoplytics.functions.text import id_tokens, not_blank
from shoplytics.functions.times import parse_action_time

KIND_CLICK = "click"
KIND_ORDER = "order"
KIND_PAY = "pay"

_ID_LIST_COLUMNS = ["order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def _date_bound(value) -> str | None:
    """Normalise an optional bound to ``yyyy-MM-dd``; null or blank is open."""
    if value is None:
        return None
    if isinstance(value, _dt.date):
        return value.isoformat()
    text = str(value).strip()
    if not text:
        return None
    return _dt.date.fromisoformat(text).isoformat()


def in_date_range(actions: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Keep actions whose ``date`` lies within the inclusive bounds.

    The bounds compare against the raw ``yyyy-MM-dd`` column, whose text
    order is date order, so the filter reaches the Parquet reader and, on a
    table partitioned by ``date``, prunes whole partitions.
    """
    start, end = _date_bound(start_date), _date_bound(end_date)
    if start is not None:
        actions = actions.where(F.col("date") >= F.lit(start))
    if end is not None:
        actions = actions.where(F.col("date") <= F.lit(end))
    return actions


def is_click() -> Column:
    """A click names a category: neither null nor -1."""
    c = F.col("click_category_id")
    return c.isNotNull() & (c != F.lit(-1))


def action_kind() -> Column:
    """click, else order if the order list is not blank, else pay, else null."""
    return (F.when(is_click(), F.lit(KIND_CLICK))
            .when(not_blank(F.col("order_category_ids")), F.lit(KIND_ORDER))
            .when(not_blank(F.col("pay_category_ids")), F.lit(KIND_PAY)))


def typed_actions(actions: DataFrame) -> DataFrame:
    """Real dates and times, nulls for the -1 ids and id lists as arrays."""
    return actions.select(
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        "user_id", "session_id", "page_id",
        parse_action_time(F.col("action_time")).alias("action_time"),
        "search_keyword",
        F.nullif(F.col("click_category_id"), F.lit(-1)).alias("click_category_id"),
        F.nullif(F.col("click_product_id"), F.lit(-1)).alias("click_product_id"),
        *[id_tokens(F.col(c)).alias(c) for c in _ID_LIST_COLUMNS],
        "city_id",
    )


def invalid_time_count() -> Column:
    """Aggregate: the number of actions whose action_time does not parse."""
    return F.count_if(parse_action_time(F.col("action_time")).isNull())


def timed_actions(actions: DataFrame, *extra: str) -> DataFrame:
    """Valid actions with a page and a real time, as (session_id, page_id, ts, ts_ms).

    Rows without a page or with a malformed time are left out; everything
    after this point orders a session by ``ts_ms`` then ``page_id``.
    """
    ts = parse_action_time(F.col("action_time"))
    return (actions
            .select("session_id", "page_id", ts.alias("ts"), *extra)
            .where(F.col("page_id").isNotNull() & F.col("ts").isNotNull())
            .withColumn("ts_ms", F.unix_millis("ts")))


def typed_actions_with_rejects(actions: DataFrame) -> tuple[DataFrame, Observation]:
    """Typed actions plus an observation that counts invalid action times.

    The count is gathered while the typed rows are computed, with no extra
    pass; read ``observation.get["rejects"]`` after an action on the frame.
    """
    observation = Observation("action_time_rejects")
    observed = actions.observe(observation, invalid_time_count().alias("rejects"))
    return typed_actions(observed), observation
