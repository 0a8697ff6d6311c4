"""Time parsing and bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ACTION_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
MS_PER_DAY = 86_400_000


def strict_action_time_ok(text: Column) -> Column:
    """True when the text has exactly the ``yyyy-MM-dd HH:mm:ss`` shape."""
    return F.coalesce(text.rlike(_ACTION_TIME_SHAPE), F.lit(False))


def parse_action_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; anything else is null.

    The shape check rejects other separators, surrounding spaces and epoch
    numbers; the cast rejects impossible dates and times such as Feb 30 or
    hour 24.  A ``Z`` suffix reads the text as UTC whatever the session
    zone, so differences between two times never pick up a daylight-saving
    jump.  Spark's built-in string-to-timestamp cast is used rather than a
    pattern formatter: it is several times cheaper per row.
    """
    return F.when(strict_action_time_ok(text), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def floor_epoch_ms(ms: Column, step_ms: int) -> Column:
    """Floor epoch milliseconds to a multiple of ``step_ms``, exactly, also below zero."""
    return ms - F.pmod(ms, F.lit(step_ms).cast("long"))


def floor_div(ms: Column, step_ms: int) -> Column:
    """``floor(ms / step_ms)`` in exact long arithmetic."""
    return F.call_function("div", floor_epoch_ms(ms, step_ms), F.lit(step_ms).cast("long"))


def date_of_epoch_ms(ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant."""
    return F.date_from_unix_date(floor_div(ms, MS_PER_DAY).cast("int"))
