"""Crediting payments in the shop to the ad their user clicked last.

This is an as-of join: for every payment, the latest earlier click of the
same user.  Clicks and payments are lined up per user and time chunk
rather than per user, so a bot's history is spread over many tasks.  What
a chunk cannot know, the last click before it began, comes from a small
table with one row per user and chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.times import floor_div, parse_action_time
from shoplytics.sources.actions import KIND_PAY, action_kind

CHUNK_MS = 3_600_000


def payment_times(actions: DataFrame) -> DataFrame:
    """``(user_id, ms, n)``: payments per user, as text, and time; malformed times are left out."""
    ms = F.unix_millis(parse_action_time(F.col("action_time")))
    return (actions.where(action_kind() == KIND_PAY)
            .select(F.col("user_id").cast("string").alias("user_id"), ms.alias("ms"))
            .where(F.col("ms").isNotNull()).groupBy("user_id", "ms").agg(F.count(F.lit(1)).alias("n")))


def credited_payments(clicks: DataFrame, payments: DataFrame, lookback_ms: int, chunk_ms: int = CHUNK_MS) -> DataFrame:
    """``(user_id, ad_id, n)`` for each payment time with a click at most ``lookback_ms`` before it.

    Of clicks at the same time, the one with the lowest ad id counts.
    """
    click_times = clicks.groupBy("user_id", F.col("epoch_ms").alias("ms")).agg(F.min("ad_id").alias("ad_id"))
    events = (click_times.withColumn("n", F.lit(None).cast("long"))
              .unionByName(payments.withColumn("ad_id", F.lit(None).cast("string")))
              .withColumn("chunk", floor_div(F.col("ms"), chunk_ms))
              .withColumn("click", F.when(F.col("ad_id").isNotNull(), F.struct("ms", "ad_id"))))
    # A click at the payment's own time comes first, so that it counts.
    so_far = (Window.partitionBy("user_id", "chunk").orderBy("ms", F.col("n").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("user_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    inside = (events.withColumn("last", F.last("click", ignorenulls=True).over(so_far))
              .where(F.col("n").isNotNull()).select("user_id", "chunk", "ms", "n", "last"))
    before = (events.groupBy("user_id", "chunk").agg(F.max("click").alias("click"))
              .select("user_id", "chunk", F.last("click", ignorenulls=True).over(earlier).alias("before")))
    credit = F.coalesce("last", "before")
    return (inside.join(before, ["user_id", "chunk"]).withColumn("credit", credit)
            .where(F.col("credit.ms") >= F.col("ms") - lookback_ms)
            .select("user_id", F.col("credit.ad_id").alias("ad_id"), "n"))


def payments_per_ad(clicks: DataFrame, actions: DataFrame, lookback_hours: int = 24,
                    chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Each clicked ad with its clicks, the payments credited to it and the users who made them."""
    credited = credited_payments(clicks, payment_times(actions), lookback_hours * 3_600_000, chunk_ms)
    per_ad = (credited.groupBy("ad_id", "user_id").agg(F.sum("n").alias("n"))
              .groupBy("ad_id").agg(F.sum("n").alias("payments"), F.count(F.lit(1)).alias("users")))
    return (clicks.groupBy("ad_id").agg(F.count(F.lit(1)).alias("click_count")).join(per_ad, "ad_id", "left")
            .select("ad_id", "click_count", F.coalesce("payments", F.lit(0)).alias("payment_count"),
                    F.coalesce("users", F.lit(0)).alias("paying_users")))
