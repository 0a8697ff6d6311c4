"""One batch's update of the keyed stores, shared by stream jobs and batch replays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.operators import ads
from shoplytics.sinks.keyed import CounterStore, SetStore, ValueStore


def add_click_counts(totals: CounterStore, clicks: DataFrame, batch_id: int) -> None:
    """Add one batch's (date, area, city, ad) counts; a repeated batch id counts once."""
    totals.add(ads.ad_click_counts(clicks), batch_id)


def distinct_days(keys: DataFrame) -> list[Column]:
    """The days among a batch's keys, few enough to read, as constants that prune a store's partitions.

    They pass through Python as numbers, since a click may name a year that Python's dates cannot hold.
    """
    days = keys.select(F.unix_date("date").alias("day")).distinct().collect()
    return [F.date_from_unix_date(F.lit(r["day"])) for r in days if r["day"] is not None]


def upsert_top_ads(counts: CounterStore, top: ValueStore, clicks: DataFrame, batch_id: int,
                   k: int = 3) -> None:
    """Add one batch to the running (date, area, ad) counts and refresh its keys' lists.

    Every (date, area) the batch touches is re-ranked over all of its counts
    up to this batch, and its stored list replaced; untouched keys keep
    their stored lists.
    """
    deltas = ads.area_ad_daily_counts(clicks).persist()
    counts.add(deltas, batch_id)
    touched = deltas.select("date", "area").distinct()
    only = {"date": distinct_days(touched)}
    full = counts.totals_upto(batch_id, only=only).join(touched, ["date", "area"], "left_semi")
    top.put(ads.top_ads_json(ads.rank_area_ads(full, k)), batch_id)
    deltas.unpersist()


def merge_members(blacklist: SetStore, members: DataFrame, batch_id: int) -> None:
    """Add members not yet stored; a repeated merge stores nothing new."""
    blacklist.add(members.select("user_id").where(F.col("user_id").isNotNull()), batch_id)
