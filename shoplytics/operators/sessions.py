"""Session paths: action order, page transitions, gaps, dwell time and flow conversion.

A session is the valid actions sharing a session id, ordered by time and
then page.  Ordering a whole session in one window puts a long session on
one task, and the crawler's sessions span weeks.  So each session is cut
into time chunks (an hour by default) and the window runs per (session,
chunk), which spreads a long session over many tasks.  A small per-chunk
summary (first and last action, or size), aggregated on the map side from
the input, links each chunk to the next and carries step offsets; a long
session costs one summary row per chunk, not one oversized task.

Each job reads the big shuffle of the windowed actions once; everything
else it needs (chunk summaries, visits) comes from columnar rescans whose
shuffles carry only map-side partial aggregates.  A second reader of the
windowed shuffle would fetch and sort every action again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.functions.times import floor_div

DEFAULT_CHUNK_MS = 3_600_000

_PAIR_COLUMNS = ["session_id", "page_id", "ts_ms", "next_page", "next_ts_ms"]


def _chunked(timed: DataFrame, chunk_ms: int) -> DataFrame:
    # Session ids and times of valid actions are never null; stating it
    # keeps every use of the windowed rows identical, so Spark shuffles the
    # actions once even where a join would infer these filters on one side.
    return (timed.withColumn("chunk", floor_div(F.col("ts_ms"), chunk_ms))
            .where(F.col("session_id").isNotNull() & F.col("chunk").isNotNull()))


def _chunk_window() -> Window:
    return Window.partitionBy("session_id", "chunk").orderBy("ts_ms", "page_id")


def _session_chunks() -> Window:
    return Window.partitionBy("session_id").orderBy("chunk")


def _windowed(timed: DataFrame, chunk_ms: int) -> DataFrame:
    """Each valid action with its successor inside its chunk (null for the chunk's last)."""
    w = _chunk_window()
    return (_chunked(timed, chunk_ms)
            .select("session_id", "chunk", "page_id", "ts_ms",
                    F.lead("page_id").over(w).alias("next_page"),
                    F.lead("ts_ms").over(w).alias("next_ts_ms")))


def _cross_chunk(timed: DataFrame, chunk_ms: int) -> DataFrame:
    """Each chunk's last action paired with the first action of the session's next chunk.

    The per-chunk first and last actions are aggregated from the input on
    the map side, so this shuffle is small; it is lined up per session, two
    values per chunk.
    """
    ends = (_chunked(timed, chunk_ms).groupBy("session_id", "chunk")
            .agg(F.min(F.struct("ts_ms", "page_id")).alias("first"),
                 F.max(F.struct("ts_ms", "page_id")).alias("last")))
    return (ends
            .select("session_id", "last", F.lead("first").over(_session_chunks()).alias("nxt"))
            .where(F.col("nxt").isNotNull())
            .select("session_id",
                    F.col("last.page_id").alias("page_id"), F.col("last.ts_ms").alias("ts_ms"),
                    F.col("nxt.page_id").alias("next_page"), F.col("nxt.ts_ms").alias("next_ts_ms")))


def action_successors(timed: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Each valid action that has a successor in its session, with that successor.

    Columns: session_id, page_id, ts_ms, next_page, next_ts_ms.  Input is
    the output of ``timed_actions``.  Within a chunk the successor comes
    from ``lead``; a chunk's last action takes the first action of the
    session's next non-empty chunk.
    """
    inner = (_windowed(timed, chunk_ms).where(F.col("next_ts_ms").isNotNull())
             .select(*_PAIR_COLUMNS))
    return inner.unionByName(_cross_chunk(timed, chunk_ms).select(*_PAIR_COLUMNS))


def _pair_counts(timed: DataFrame, chunk_ms: int) -> tuple[DataFrame, DataFrame]:
    """(local, cross) counts of (page, next page) inside and across chunks.

    ``local`` counts a chunk's last action under a null next page.
    """
    local = (_windowed(timed, chunk_ms)
             .groupBy(F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page"))
             .agg(F.count(F.lit(1)).alias("n")))
    cross = (_cross_chunk(timed, chunk_ms)
             .groupBy(F.col("page_id").alias("from_page"), F.col("next_page").alias("to_page"))
             .agg(F.count(F.lit(1)).alias("n")))
    return local, cross


def _transitions(local: DataFrame, cross: DataFrame) -> DataFrame:
    return (local.where(F.col("to_page").isNotNull()).unionByName(cross)
            .groupBy("from_page", "to_page")
            .agg(F.sum("n").cast("long").alias("transitions")))


def session_steps(timed: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Number each session's valid actions 1, 2, ... in time order.

    Columns: session_id, action_time (timestamp), page_id, step.  The step
    is the row number inside the chunk plus the number of the session's
    actions in earlier chunks.  Chunk sizes are counted from the input with
    a map-side partial count, so their shuffle carries one row per
    (session, chunk) and task.
    """
    local = (_chunked(timed, chunk_ms)
             .select("session_id", "chunk", "page_id", "ts_ms",
                     F.row_number().over(_chunk_window()).cast("long").alias("local_step")))
    sizes = (_chunked(timed, chunk_ms).groupBy("session_id", "chunk")
             .agg(F.count(F.lit(1)).alias("n")))
    before = Window.partitionBy("session_id").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (sizes
               .select("session_id", "chunk",
                       F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long").alias("offset"))
               .repartition("session_id", "chunk"))
    return (local.join(offsets, ["session_id", "chunk"], "inner")
            .select("session_id", F.timestamp_millis("ts_ms").alias("action_time"), "page_id",
                    (F.col("offset") + F.col("local_step")).alias("step")))


def page_visits(timed: DataFrame) -> DataFrame:
    """Valid actions per page: the denominator of page conversion."""
    return timed.groupBy("page_id").agg(F.count(F.lit(1)).alias("visits"))


def page_transitions(timed: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Occurrences of each (page, next page) pair inside sessions, self-pairs included."""
    local, cross = _pair_counts(timed, chunk_ms)
    return _transitions(local, cross)


def next_gaps(timed: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Each action with a successor and the milliseconds until it."""
    return action_successors(timed, chunk_ms).select(
        "session_id", "page_id",
        F.timestamp_millis(F.col("ts_ms")).alias("action_time"),
        (F.col("next_ts_ms") - F.col("ts_ms")).alias("gap_ms"))


def page_dwell_time(timed: DataFrame, chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Mean gap to the next action per page, truncated to whole milliseconds."""
    gaps = next_gaps(timed, chunk_ms)
    return gaps.groupBy("page_id").agg(
        F.expr("sum(gap_ms) div count(gap_ms)").alias("avg_dwell_ms"))


_HOP_SCHEMA = T.StructType([T.StructField("from_page", T.LongType()),
                            T.StructField("to_page", T.LongType())])


def flow_hops(spark: SparkSession, flow: list[int]) -> DataFrame:
    """The distinct adjacent pairs of a page flow, as a small literal table."""
    hops = sorted({(int(a), int(b)) for a, b in zip(flow, flow[1:])})
    return spark.createDataFrame(hops, _HOP_SCHEMA)


def page_flow_conversion(timed: DataFrame, flow: list[int],
                         chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Single-hop conversion along a page flow.

    transitions counts directly consecutive (a, b) actions; from_visits
    counts every valid action on a, session ends included; rate is their
    unrounded ratio.  Hops that never occur have no row.  The hop list has
    one row per flow step, so it is broadcast; transition and visit counts
    are aggregated before they meet, and both come from one windowed pass
    and one chunk summary.
    """
    spark = timed.sparkSession
    hops = F.broadcast(flow_hops(spark, flow))
    local, cross = _pair_counts(timed, chunk_ms)
    transitions = _transitions(local, cross).join(hops, ["from_page", "to_page"], "left_semi")
    # Visits are counted from the input with a map-side partial count: a
    # cheap columnar scan, rather than a second read of the windowed shuffle.
    first_pages = sorted({int(a) for a, _ in zip(flow, flow[1:])})
    visits = (timed.where(F.col("page_id").isin(first_pages))
              .groupBy(F.col("page_id").alias("from_page"))
              .agg(F.count(F.lit(1)).alias("from_visits")))
    return (transitions.join(visits, "from_page", "inner")
            .select("from_page", "to_page", "transitions", "from_visits",
                    F.try_divide(F.col("transitions").cast("double"),
                                 F.col("from_visits").cast("double")).alias("rate")))


def flow_page_steps(timed: DataFrame, flow: list[int],
                    chunk_ms: int = DEFAULT_CHUNK_MS) -> DataFrame:
    """Actions on pages of the flow, numbered in session order: session_id, page_id, step.

    Only the relative order of these actions matters to a funnel, so the
    others are dropped before the windowed shuffle.
    """
    pages = sorted({int(p) for p in flow})
    return (session_steps(timed.where(F.col("page_id").isin(pages)), chunk_ms)
            .select("session_id", "page_id", "step"))


def first_reach(steps: DataFrame, page: int) -> DataFrame:
    """Each session's first step on ``page``: session_id, step."""
    return (steps.where(F.col("page_id") == F.lit(page))
            .groupBy("session_id").agg(F.min("step").alias("step")))


def next_reach(steps: DataFrame, reached: DataFrame, page: int) -> DataFrame:
    """For sessions in ``reached``, the first later step on ``page``: session_id, step.

    ``reached`` has one row per session, so a session with many actions on
    the page is a skewed key only on one side, which adaptive skew-join
    handling splits; the minimum is partially aggregated before its shuffle.
    """
    later = (steps.where(F.col("page_id") == F.lit(page))
             .select("session_id", F.col("step").alias("later_step")))
    return (later.join(reached, "session_id", "inner")
            .where(F.col("later_step") > F.col("step"))
            .groupBy("session_id").agg(F.min("later_step").alias("step")))


def funnel_counts(reach_tables: list[DataFrame], flow: list[int]) -> DataFrame:
    """Sessions reaching each flow step, with the share kept from the step before.

    Columns: step (1-based), page_id, sessions, step_rate (null at step 1,
    and where no session reached the step before).
    """
    if not reach_tables:
        raise ValueError("the page flow has no pages")
    counts = [r.agg(F.count(F.lit(1)).alias("sessions"))
              .select(F.lit(k).alias("step"), F.lit(int(page)).cast("long").alias("page_id"),
                      "sessions")
              for k, (r, page) in enumerate(zip(reach_tables, flow), start=1)]
    table = counts[0]
    for c in counts[1:]:
        table = table.unionByName(c)
    # One row per flow step: a window without partitions over a handful of rows.
    before = F.lag("sessions").over(Window.orderBy("step"))
    return table.select("step", "page_id", "sessions",
                        F.try_divide(F.col("sessions").cast("double"),
                                     before.cast("double")).alias("step_rate"))
