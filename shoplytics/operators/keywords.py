"""What sessions do after searching for a keyword."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.times import parse_action_time
from shoplytics.sources.actions import KIND_CLICK, KIND_ORDER, action_kind


def normal_keyword(text: Column) -> Column:
    """Lower case with single spaces and none at the ends; white space is what Unicode counts as such."""
    return F.lower(F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " ")))


def keyword_conversion(actions: DataFrame) -> DataFrame:
    """For each keyword, the sessions that search for it and those that click and order from then on.

    A session clicks at or after its first search exactly when its last
    click is not earlier.  So one pass keeps the first search per keyword
    and the last click and order, and no session's actions are put in order.
    """
    kind, keyword = action_kind(), F.nullif(normal_keyword(F.col("search_keyword")), F.lit(""))
    per_session = (actions.select("session_id", keyword.alias("keyword"), kind.alias("kind"),
                                  parse_action_time(F.col("action_time")).alias("ts"))
                   .where(F.col("ts").isNotNull()).groupBy("session_id", "keyword")
                   .agg(F.count(F.lit(1)).alias("searches"), F.min("ts").alias("first_search"),
                        *[F.max(F.when(F.col("kind") == k, F.col("ts"))).alias(k) for k in (KIND_CLICK, KIND_ORDER)]))
    whole = Window.partitionBy("session_id")
    later = per_session.select("keyword", "searches", *[
        F.coalesce(F.max(k).over(whole) >= F.col("first_search"), F.lit(False)).alias(k) for k in (KIND_CLICK, KIND_ORDER)])
    return (later.where(F.col("keyword").isNotNull()).groupBy("keyword")
            .agg(F.sum("searches").alias("search_count"), F.count(F.lit(1)).alias("session_count"),
                 F.count_if(KIND_CLICK).alias("clicking_sessions"), F.count_if(KIND_ORDER).alias("ordering_sessions"))
            .withColumn("order_rate", F.col("ordering_sessions") / F.col("session_count")))
