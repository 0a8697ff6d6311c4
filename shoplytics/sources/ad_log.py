"""The ad-click wire format: decoding topic records, rejects and canonical lines.

A line is ``epoch_ms area city user_id ad_id`` with fields split by single
spaces.  A record is a click when its line is present, has at least five
fields, field one is an integer and fields two to five are non-empty;
extra fields are ignored.  Everything else is a reject.  The same
expressions serve batch DataFrames and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.times import date_of_epoch_ms
from shoplytics.sources.schemas import CLICK_COLUMNS

FIELD_SEPARATOR = " "
# A click line: an integer, then four non-empty fields, then optionally a
# space and anything else.  Splitting on single spaces, a field is non-empty
# exactly when it holds a character other than a space.
_CLICK_LINE = r"(?s)^-?[0-9]+( [^ ]+){4}( .*)?\z"
# Largest epoch-ms value whose microseconds still fit a long.
_MAX_EPOCH_MS = 9_223_372_036_854_775


def with_decoded_fields(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded click fields and an ``is_click`` flag to each record.

    One regular expression checks the wire shape, and the line is split at
    most six ways, so a very long trailing field is never split further.
    Fields of rejects are meaningless; callers keep them only for clicks.
    """
    line = F.col(value_col)
    first = F.substring_index(line, FIELD_SEPARATOR, 1).try_cast("long")
    ms = F.when(first.between(F.lit(-_MAX_EPOCH_MS), F.lit(_MAX_EPOCH_MS)), first)
    is_click = F.coalesce(line.rlike(_CLICK_LINE), F.lit(False)) & ms.isNotNull()
    parts = F.split(line, FIELD_SEPARATOR, 6)
    return (records
            .withColumn("epoch_ms", ms)
            .withColumn("is_click", is_click)
            .withColumn("_parts", parts)
            .withColumn("ts", F.timestamp_millis(F.col("epoch_ms")))
            .withColumn("date", date_of_epoch_ms(F.col("epoch_ms")))
            .withColumn("area", F.get(F.col("_parts"), 1))
            .withColumn("city", F.get(F.col("_parts"), 2))
            .withColumn("user_id", F.get(F.col("_parts"), 3))
            .withColumn("ad_id", F.get(F.col("_parts"), 4))
            .drop("_parts"))


def decode_clicks(records: DataFrame, *keep: str) -> DataFrame:
    """Typed clicks (record_id, ts, date, area, city, user_id, ad_id), plus ``keep`` columns."""
    decoded = with_decoded_fields(records)
    return decoded.where(F.col("is_click")).select(*CLICK_COLUMNS, *keep)


def click_rows(records: DataFrame, *keep: str) -> DataFrame:
    """Clicks with their epoch milliseconds, for arithmetic on event time."""
    decoded = with_decoded_fields(records)
    return decoded.where(F.col("is_click")).select(*CLICK_COLUMNS, "epoch_ms", *keep)


def reject_records(records: DataFrame) -> DataFrame:
    """Records that are not clicks: record_id and the raw line, null kept."""
    decoded = with_decoded_fields(records)
    return decoded.where(~F.col("is_click")).select("record_id", "value")


# Why a record is a reject, checked in this order; the first that holds wins.
REJECT_REASONS = ("missing_line", "too_few_fields", "bad_time", "empty_field")
_INTEGER_FIELD = r"^-?[0-9]+\z"


def reject_reason(value_col: str = "value") -> Column:
    """The first reject reason that holds for a record's line, null for a click.

    The cases partition exactly the records ``with_decoded_fields`` does not
    flag as clicks: no line; fewer than five fields; a first field that is
    not an integer of epoch milliseconds in range; an empty field among
    fields two to five (two spaces in a row).
    """
    line = F.col(value_col)
    parts = F.split(line, FIELD_SEPARATOR, 6)
    first = F.get(parts, 0)
    ms = first.try_cast("long")
    time_ok = (F.coalesce(first.rlike(_INTEGER_FIELD), F.lit(False))
               & F.coalesce(ms.between(F.lit(-_MAX_EPOCH_MS), F.lit(_MAX_EPOCH_MS)), F.lit(False)))
    any_empty = F.exists(F.slice(parts, 2, 4), lambda f: f == F.lit(""))
    return (F.when(line.isNull(), F.lit(REJECT_REASONS[0]))
            .when(F.size(parts) < 5, F.lit(REJECT_REASONS[1]))
            .when(~time_ok, F.lit(REJECT_REASONS[2]))
            .when(any_empty, F.lit(REJECT_REASONS[3])))


def reject_counts_by_reason(records: DataFrame) -> DataFrame:
    """Rejects per arrival day (UTC) and reason: arrival_date, reason, records.

    A feed-monitoring summary of the quarantine.  The count is partial on
    the map side, so the shuffle carries at most one row per day and
    reason from each task, however many records are rejected.
    """
    arrival_date = date_of_epoch_ms(F.unix_millis(F.col("arrival_ts")))
    return (records
            .select(arrival_date.alias("arrival_date"), reject_reason().alias("reason"))
            .where(F.col("reason").isNotNull())
            .groupBy("arrival_date", "reason")
            .agg(F.count(F.lit(1)).alias("records")))


def wire_line(clicks: DataFrame) -> Column:
    """The canonical line of a decoded click; epoch ms as plain digits."""
    return F.concat_ws(FIELD_SEPARATOR,
                       F.unix_millis(F.col("ts")).cast("string"),
                       F.col("area"), F.col("city"), F.col("user_id"), F.col("ad_id"))


def publish_lines(clicks: DataFrame) -> DataFrame:
    """(record_id, value) with each click as its canonical wire line."""
    return clicks.select("record_id", wire_line(clicks).alias("value"))


def write_lines_to_folder(lines: DataFrame, folder: str) -> None:
    """Write the lines as a folder of text files, one line per click."""
    lines.select("value").write.mode("errorifexists").text(folder)


def write_lines_to_topic(lines: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish the lines to a Kafka topic, keyed by record id.

    Needs the Spark Kafka connector on the classpath.
    """
    (lines.select(F.col("record_id").cast("string").alias("key"), F.col("value"))
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
