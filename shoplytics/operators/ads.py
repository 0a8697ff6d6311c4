"""Ad-click analyses over decoded clicks.

Every count groups by real key columns, so an id holding ``_`` or ``-``
cannot corrupt a key, and every aggregation is partial on the map side: a
hot ad or a bot user adds rows to one task's hash table, not to a shuffle.
Inputs are the output of ``click_rows`` (clicks with ``epoch_ms``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.render import ranked_pairs_json
from shoplytics.functions.times import floor_div, floor_epoch_ms
from shoplytics.operators.topk import top_k_per_group

DEFAULT_THRESHOLD = 100


def _count() -> F.Column:
    return F.count(F.lit(1)).alias("click_count")


def ad_user_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (event date, ad, user)."""
    return clicks.groupBy("date", "ad_id", "user_id").agg(_count())


def threshold_offenders(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Each (date, ad, user) whose clicks reach ``threshold``, with the count."""
    return ad_user_daily_counts(clicks).where(F.col("click_count") >= F.lit(threshold))


def blacklist(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users who clicked one ad at least ``threshold`` times in one day."""
    return threshold_offenders(clicks, threshold).select("user_id").distinct()


def ad_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (date, area, city, ad)."""
    return clicks.groupBy("date", "area", "city", "ad_id").agg(_count())


def area_ad_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (date, area, ad), cities summed."""
    return clicks.groupBy("date", "area", "ad_id").agg(_count())


def rank_area_ads(area_counts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads per (date, area), ties by ad id as text."""
    ranked = top_k_per_group(area_counts, ["date", "area"],
                             [F.col("click_count").desc(), F.col("ad_id").asc()], k)
    return ranked.select("date", "area", "rank", "ad_id", "click_count")


def area_top_ads(clicks: DataFrame, k: int = 3) -> DataFrame:
    """Ranked rows of each day and area's top ``k`` ads."""
    return rank_area_ads(area_ad_daily_counts(clicks), k)


def top_ads_json(ranked: DataFrame) -> DataFrame:
    """One row per (date, area) with its ranked ads as ``[{"ad":n},...]``.

    Each group holds at most ``k`` ranked rows, so gathering them is bounded.
    """
    lists = ranked.groupBy("date", "area").agg(
        F.sort_array(F.collect_list(F.struct("rank", "ad_id", "click_count"))).alias("_ranked"))
    return lists.select("date", "area",
                        ranked_pairs_json(F.col("_ranked"), "ad_id", "click_count").alias("top_ads"))


def area_top_ads_json(clicks: DataFrame, k: int = 3) -> DataFrame:
    return top_ads_json(area_top_ads(clicks, k))


def click_buckets(clicks: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Clicks per event-time bucket, floored to ``bucket_seconds`` since the epoch."""
    b = floor_epoch_ms(F.col("epoch_ms"), bucket_seconds * 1000)
    return (clicks.groupBy(b.alias("bucket_ms")).agg(_count())
            .select(F.timestamp_millis("bucket_ms").alias("bucket_start"), "click_count"))


def _window_ends(start_ms: F.Column, first_offset_ms: int, last_offset_ms: int,
                 slide_ms: int) -> F.Column:
    """Multiples of ``slide_ms`` in [start + first_offset, start + last_offset]."""
    lo = -floor_epoch_ms(-(start_ms + F.lit(first_offset_ms)), slide_ms)
    hi = floor_epoch_ms(start_ms + F.lit(last_offset_ms), slide_ms)
    return F.when(lo <= hi, F.sequence(lo, hi, F.lit(slide_ms).cast("long")))


def click_trend(clicks: DataFrame, window_seconds: int = 60, slide_seconds: int = 10,
                bucket_seconds: int = 10) -> DataFrame:
    """For every sliding window, clicks per event-time bucket inside it.

    A window is [end - length, end) with end a multiple of the slide; a
    bucket [b, b + size) lies in it when end - length <= b and b + size <=
    end.  Buckets are counted once, then each count is copied to the few
    windows holding it, so raw clicks are never multiplied.
    """
    b = floor_epoch_ms(F.col("epoch_ms"), bucket_seconds * 1000)
    buckets = clicks.groupBy(b.alias("bucket_ms")).agg(_count())
    return bucket_windows(buckets, window_seconds * 1000, slide_seconds * 1000, bucket_seconds * 1000)


def bucket_windows(buckets: DataFrame, length: int, slide: int, size: int) -> DataFrame:
    """Copy the counts of (bucket_ms, click_count) to the sliding windows that hold them; all spans in ms."""
    ends = _window_ends(F.col("bucket_ms"), size, length, slide)
    return (buckets.select(F.explode(ends).alias("end_ms"), "bucket_ms", "click_count")
            .select(F.timestamp_millis("end_ms").alias("window_end"),
                    F.timestamp_millis("bucket_ms").alias("bucket_start"), "click_count"))


def click_trend_by_arrival(clicks: DataFrame, window_seconds: int = 60, slide_seconds: int = 10,
                           bucket_seconds: int = 10) -> DataFrame:
    """Windows that select clicks by arrival time, bucketed by event time.

    A click arriving at t belongs to the windows [end - length, end) holding
    t.  With the length a multiple of the slide, that depends only on t's
    slide slot, so clicks are counted per (slot, bucket) first and each
    count is copied to its slot's windows.  Needs ``arrival_ms``.
    """
    if window_seconds % slide_seconds:
        raise ValueError("the window length must be a multiple of the slide")
    length, slide, size = window_seconds * 1000, slide_seconds * 1000, bucket_seconds * 1000
    slot = floor_epoch_ms(F.col("arrival_ms"), slide)
    b = floor_epoch_ms(F.col("epoch_ms"), size)
    counts = clicks.groupBy(slot.alias("slot_ms"), b.alias("bucket_ms")).agg(_count())
    ends = F.sequence(F.col("slot_ms") + F.lit(slide), F.col("slot_ms") + F.lit(length),
                      F.lit(slide).cast("long"))
    return (counts
            .select(F.explode(ends).alias("end_ms"), "bucket_ms", "click_count")
            .groupBy("end_ms", "bucket_ms").agg(F.sum("click_count").cast("long").alias("click_count"))
            .select(F.timestamp_millis("end_ms").alias("window_end"),
                    F.timestamp_millis("bucket_ms").alias("bucket_start"), "click_count"))


def gate_replay(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                batch_seconds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Replay the fraud gate over arrival batches in closed form.

    Batch = arrival time floored to ``batch_seconds``.  A user is banned at
    the end of the first batch in which a running (date, ad) count of their
    clicks reaches ``threshold``; from the next batch on all their clicks
    are dropped.  Nothing is dropped before the ban, so the running counts
    of admitted clicks are the running counts of all clicks.

    Returns ``(per_batch, bans)``: clicks per (user, date, ad, batch) and
    each banned user's ban batch.  Needs ``arrival_ms``.
    """
    batch_ms = batch_seconds * 1000
    # Decoded clicks always have a user; saying so keeps both uses of the
    # per-batch counts identical, so Spark computes them once.
    per_batch = (clicks.where(F.col("user_id").isNotNull())
                 .groupBy("user_id", "date", "ad_id",
                          floor_div(F.col("arrival_ms"), batch_ms).alias("batch"))
                 .agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("batch").isNotNull()))
    running = Window.partitionBy("user_id", "date", "ad_id").orderBy("batch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    bans = (per_batch.withColumn("running", F.sum("n").over(running))
            .where(F.col("running") >= F.lit(threshold))
            .groupBy("user_id").agg(F.min("batch").alias("ban_batch")))
    return per_batch, bans


def admitted_clicks(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                    batch_seconds: int = 5) -> DataFrame:
    """Per (date, ad, user) counts of the clicks the gate admits."""
    per_batch, bans = gate_replay(clicks, threshold, batch_seconds)
    kept = (per_batch.join(bans, "user_id", "left")
            .where(F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch"))))
    return kept.groupBy("date", "ad_id", "user_id").agg(F.sum("n").cast("long").alias("click_count"))


def blocked_clicks(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                   batch_seconds: int = 5) -> DataFrame:
    """Per banned user: clicks the gate dropped and the end of the banning batch."""
    per_batch, bans = gate_replay(clicks, threshold, batch_seconds)
    dropped = per_batch.join(bans, "user_id", "inner").where(F.col("batch") > F.col("ban_batch"))
    return (dropped.groupBy("user_id")
            .agg(F.sum("n").cast("long").alias("blocked_clicks"),
                 F.max("ban_batch").alias("ban_batch"))
            .select("user_id", "blocked_clicks",
                    F.timestamp_millis((F.col("ban_batch") + F.lit(1)) * F.lit(batch_seconds * 1000))
                    .alias("ban_batch_end")))


def billable_clicks(clicks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Clicks per (date, ad) split into repeats, fraudulent ones and those to bill.

    Clicks equal in instant, area, city, user and ad are one click sent
    again.  They are counted together by all these fields, so repeats are
    found however far apart they arrived; a banned user's remaining clicks
    are all fraudulent.
    """
    different = clicks.groupBy("date", "ad_id", "user_id", "epoch_ms", "area", "city").agg(_count())
    per_user = different.groupBy("date", "ad_id", "user_id").agg(
        F.sum("click_count").alias("click_count"), F.count(F.lit(1)).alias("once"))
    banned = per_user.where(F.col("click_count") >= threshold).select("user_id").distinct().withColumn("banned", F.lit(True))
    fraud = F.sum(F.when(F.col("banned"), F.col("once")).otherwise(0))
    return (per_user.join(banned, "user_id", "left").groupBy("date", "ad_id")
            .agg(F.sum("click_count").alias("click_count"), (F.sum("click_count") - F.sum("once")).alias("repeat_count"),
                 fraud.alias("fraud_count"), (F.sum("once") - fraud).alias("billable_count")))
