"""What each user does in the shop: activity counts, profiles and segments of similar behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators import ads
from shoplytics.sources.actions import KIND_CLICK, KIND_ORDER, KIND_PAY, action_kind, is_click

ACTIVITY = ("active_days", "clicks", "orders", "payments")


def user_activity(actions: DataFrame) -> DataFrame:
    """Each user's first, last and number of active days, and their clicks, orders and payments.

    Rows are counted per user and day first, so distinct days are a plain
    count and a crawler is a few rows by the time it reaches one task.
    """
    days = (actions.select("user_id", F.col("date").try_cast("date").alias("date"), action_kind().alias("kind"))
            .groupBy("user_id", "date")
            .agg(*[F.count_if(F.col("kind") == kind).alias(name)
                   for kind, name in ((KIND_CLICK, "clicks"), (KIND_ORDER, "orders"), (KIND_PAY, "payments"))]))
    return days.groupBy("user_id").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("date").alias("active_days"),
        *[F.sum(c).alias(c) for c in ("clicks", "orders", "payments")])


def _most_frequent(rows: DataFrame, column: str) -> DataFrame:
    """``(user_id, <column>)``: each user's most frequent value, of equals the lowest."""
    return (rows.groupBy("user_id", column).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("user_id").agg(F.max_by(column, F.struct("n", -F.col(column))).alias(column)))


def user_profiles(actions: DataFrame, users: DataFrame, cities: DataFrame, clicks: DataFrame,
                  threshold: int = ads.DEFAULT_THRESHOLD) -> DataFrame:
    """One row per registered or acting user, with what is known of them in the shop and on ads.

    Every input is brought to one row per user before it is joined.
    Counts are 0 and other columns null where a user has no such rows.
    """
    known_city = actions.select("user_id", "city_id").join(cities.select("city_id"), "city_id", "left_semi")
    home = (_most_frequent(known_city, "city_id").join(cities, "city_id")
            .select("user_id", F.col("city_name").alias("home_city"), F.col("area").alias("home_area")))
    category = (_most_frequent(actions.where(is_click()), "click_category_id")
                .withColumnRenamed("click_category_id", "top_category"))
    on_ads = (ads.ad_user_daily_counts(clicks).groupBy(F.col("user_id").alias("ad_user"))
              .agg(F.sum("click_count").alias("ad_clicks"), F.max("click_count").alias("most")))
    profiles = (users.select("user_id", "username").join(user_activity(actions), "user_id", "full")
                .join(category, "user_id", "left").join(home, "user_id", "left")
                .join(on_ads, F.col("user_id").cast("string") == F.col("ad_user"), "left"))
    return profiles.select(
        "user_id", "username", "first_day", "last_day",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ACTIVITY], "top_category", "home_city", "home_area",
        F.coalesce("ad_clicks", F.lit(0)).alias("ad_clicks"),
        F.coalesce(F.col("most") >= threshold, F.lit(False)).alias("blacklisted"))


def _best_division(positions: DataFrame, k: int, starts: int) -> KMeansModel:
    """Of several k-means runs, the one with the most segments in use, then with the smallest distances.

    Every run starts from ``k`` different positions taken at random.
    """
    def rank(model: KMeansModel) -> tuple[int, float]:
        return -sum(size > 0 for size in model.summary.clusterSizes), model.summary.trainingCost

    runs = [KMeans(k=k, seed=seed, initMode="random", maxIter=200, tol=1e-4, weightCol="users").fit(positions)
            for seed in range(starts)]
    return min(runs, key=rank)


def user_segments(actions: DataFrame, k: int = 5, starts: int = 8) -> DataFrame:
    """All users in ``k`` segments of similar activity, numbered from the least active one.

    Users are placed by the logarithms of their four activity counts.
    Segments are fitted to the different positions, each weighted by its
    users: that gives the same segments as fitting all users, from far
    fewer rows.  There are fewer segments if there are fewer positions.
    """
    activity = user_activity(actions).select("user_id", *ACTIVITY)
    place = array_to_vector(F.array(*[F.log1p(F.col(c).cast("double")) for c in ACTIVITY])).alias("features")
    positions = (activity.groupBy(*ACTIVITY).agg(F.count(F.lit(1)).cast("double").alias("users"))
                 .select(place, "users").persist())
    try:
        k = min(k, positions.count())
        if k < 2:
            return activity.select("user_id", F.lit(1).alias("segment"), *ACTIVITY)
        model = _best_division(positions, k, starts)
    finally:
        positions.unpersist()
    centers = [float(c.sum()) for c in model.clusterCenters()]
    number = {c: i for i, c in enumerate(sorted(range(len(centers)), key=centers.__getitem__), start=1)}
    segment = F.array(*[F.lit(number[c]) for c in range(len(centers))])[F.col("prediction")]
    return (model.transform(activity.select("*", place))
            .select("user_id", segment.alias("segment"), *ACTIVITY))
