"""Order-insensitive comparison of Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["user_visit_action", "ads_log", "user_info", "product_info", "city_info"]


def duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(folder) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(values) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in values)


def assert_same(spark_rows, duck_rows, limit: int = 5) -> None:
    got, want = rows(spark_rows), rows(duck_rows)
    if got == want:
        return
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    raise AssertionError(
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"unexpected {extra}; missing {missing}")
