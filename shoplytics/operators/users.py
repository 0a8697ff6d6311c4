"""Users over time: daily reports, returning cohorts and visits rebuilt from actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.times import floor_div, parse_action_time
from shoplytics.sources.actions import KIND_CLICK, KIND_ORDER, KIND_PAY, action_kind


def _logged_day() -> Column:
    return F.col("date").try_cast("date").alias("date")


def _of_kind(kind: str) -> Column:
    return F.count_if(F.col("kind") == kind)


def daily_report(actions: DataFrame) -> DataFrame:
    """Users, new users, sessions, clicks, orders, payments and paying users of every logged day.

    The log is counted once, per day, user and session.  Each distinct
    count is a plain count over that smaller table, so no row is copied.
    """
    base = (actions.select(_logged_day(), "user_id", "session_id", action_kind().alias("kind"))
            .groupBy("date", "user_id", "session_id")
            .agg(_of_kind(KIND_CLICK).alias("clicks"), _of_kind(KIND_ORDER).alias("orders"),
                 _of_kind(KIND_PAY).alias("payments")))
    user_days = base.groupBy("date", "user_id").agg(*[F.sum(c).alias(c) for c in ("clicks", "orders", "payments")])
    per_day = user_days.groupBy("date").agg(
        F.count(F.lit(1)).alias("active_users"), *[F.sum(c).alias(c) for c in ("clicks", "orders", "payments")],
        F.count_if(F.col("payments") > 0).alias("paying_users"))
    sessions = (base.groupBy("date", "session_id").agg(F.lit(1).alias("one"))
                .groupBy("date").agg(F.count(F.lit(1)).alias("sessions")))
    new = (user_days.groupBy("user_id").agg(F.min("date").alias("date"))
           .groupBy("date").agg(F.count(F.lit(1)).alias("new_users")))
    return (per_day.join(sessions, "date").join(new, "date", "left")
            .select("date", "active_users", F.coalesce("new_users", F.lit(0)).alias("new_users"), "sessions",
                    "clicks", "orders", "payments", "paying_users"))


def retention_cohorts(actions: DataFrame) -> DataFrame:
    """How many users of each first day are active on each later day.

    A user's days are gathered as a set, which partial aggregation keeps
    to one entry a day however often the user acts.
    """
    days = actions.select("user_id", _logged_day()).groupBy("user_id").agg(F.collect_set("date").alias("days"))
    counts = (days.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
              .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    # On day 0 the whole cohort is active.
    size = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return (counts.withColumn("cohort_users", size)
            .select("cohort_date", "day_number", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("retention")))


def user_visits(actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's visits: runs of actions no more than ``gap_minutes`` apart, whatever their session ids.

    Time is cut into slots as long as the gap, so a user's actions of one
    slot always belong to one visit.  Only the slots are put in order for
    each user: their number is bounded by the length of the log, however
    many actions a crawler sends.  The actions then take their slot's visit
    and are counted by visit and session.
    """
    gap = int(gap_minutes * 60)
    valid = (actions.select("user_id", "session_id", "page_id", parse_action_time(F.col("action_time")).alias("ts"),
                            (action_kind() == KIND_ORDER).alias("ordered"))
             .where(F.col("page_id").isNotNull() & F.col("ts").isNotNull())
             .withColumn("slot", floor_div(F.unix_seconds("ts"), max(gap, 1))))
    slots = valid.groupBy("user_id", "slot").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_order))
    begun = slots.withColumn("begun", F.when(F.coalesce(pause > gap, F.lit(True)), F.col("first")))
    visits = (begun.withColumn("visit_start", F.max("begun").over(in_order))
              .withColumn("visit_end", F.max("last").over(Window.partitionBy("user_id", "visit_start")))
              .select(F.col("user_id").alias("visitor"), F.col("slot").alias("visit_slot"), "visit_start", "visit_end"))
    own = F.col("user_id").eqNullSafe(F.col("visitor")) & (F.col("slot") == F.col("visit_slot"))
    visit = ["user_id", "visit_start", "visit_end"]
    per_session = valid.join(visits, own).groupBy(*visit, "session_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("ordered").alias("orders"),
        F.min(F.when(F.col("ts") == F.col("visit_start"), F.col("page_id"))).alias("entry"),
        F.max(F.when(F.col("ts") == F.col("visit_end"), F.col("page_id"))).alias("exit"))
    return per_session.groupBy(*visit).agg(
        F.sum("n").alias("action_count"), F.sum("orders").alias("order_count"), F.count(F.lit(1)).alias("session_count"),
        F.min("entry").alias("entry_page"), F.max("exit").alias("exit_page"))
