"""Small hand-built inputs with known answers, including awkward rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplytics.sources.schemas import ACTION_SCHEMA, AD_RECORD_SCHEMA

# (session, page, action_time, click_category_id, order_category_ids, pay_category_ids).
# Row 6 and row 7 share a second; row 9's order list is one space; row 4's pay
# list ends with an empty token; s3 crosses midnight.
ACTION_ROWS = [
    ("s1", 1, "2019-01-01 10:00:00", 1, None, None),
    ("s1", 2, "2019-01-01 10:00:10", 1, None, None),
    ("s1", 3, "2019-01-01 10:00:30", -1, "1,2", None),
    ("s1", 1, "2019-01-01 10:01:00", -1, None, "1,2,"),
    ("s2", 1, "2019-01-01 11:00:00", 2, "3", None),
    ("s2", 9, "2019-01-01 11:00:05", -1, "2,2", "3"),
    ("s2", 2, "2019-01-01 11:00:05", 1, None, None),
    ("s3", 1, "2019-01-01 23:59:59", 2, None, None),
    ("s3", 2, "2019-01-02 00:00:04", -1, " ", "4"),
    ("s4", 3, "2019-01-02 08:00:00", -1, None, None),
]


def actions(spark: SparkSession, rows=ACTION_ROWS) -> DataFrame:
    full = []
    for session, page, time, click, orders, pays in rows:
        day = time[:10] if time and len(time) >= 10 else "2019-01-01"
        full.append((day, 7, session, page, time, None, click, 5 if click != -1 else -1,
                     orders, orders, pays, pays, 1))
    return spark.createDataFrame(full, ACTION_SCHEMA)


# Ad-click lines in three arrival batches, threshold 3.  1704067200000 is
# 2024-01-01 00:00:00 UTC.  The last batch holds a late click and a click
# of the next day; "bad line" is not a click.
AD_BATCHES = [
    ["1704067201000 north c1 u1 a1",
     "1704067202000 north c1 u1 a1",
     "1704067209000 north c2 u2 a2"],
    ["1704067211000 north c2 u1 a1",
     "1704067212000 north c1 u1 a1",
     "1704067213000 north c1 u2 a3",
     "bad line"],
    ["1704067261000 north c1 u1 a4",
     "1704067203000 south c3 u2 a2",
     "1704153600000 north c1 u2 a2"],
]

ARRIVAL_START = dt.datetime(2024, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def ad_records(spark: SparkSession, batches=AD_BATCHES, batch_seconds: int = 10) -> DataFrame:
    """Records with arrival times that put each batch in its own 5-second slot."""
    rows, rid = [], 0
    for b, lines in enumerate(batches):
        for i, line in enumerate(lines):
            arrival = ARRIVAL_START + dt.timedelta(seconds=batch_seconds * (b + 1), milliseconds=i)
            rows.append((rid, b % 8, arrival, line))
            rid += 1
    return spark.createDataFrame(rows, AD_RECORD_SCHEMA)
