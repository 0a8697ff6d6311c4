"""Catalog tables: loading the action log and dimensions, scanning by declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.sources.schemas import ACTION_COLUMNS, ACTION_SCHEMA, DIMENSION_SCHEMAS
from shoplytics.sources.tables import bind


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it does not exist, optionally at ``location``."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_quote(database)}"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)


def qualified(database: str, table: str) -> str:
    return f"{_quote(database)}.{_quote(table)}"


def load_action_table(actions: DataFrame, database: str, table: str = "user_visit_action") -> None:
    """Replace ``database.table`` with the action log, partitioned by ``date``.

    The rebalance hint lets adaptive execution cut the write into evenly
    sized tasks by day, splitting a day that holds far more rows than the
    others, so each task writes few, well-sized files.
    """
    (bind(actions, ACTION_SCHEMA)
     .hint("rebalance", "date")
     .write.mode("overwrite")
     .format("parquet")
     .partitionBy("date")
     .saveAsTable(qualified(database, table)))


def scan_action_table(spark: SparkSession, database: str, table: str = "user_visit_action") -> DataFrame:
    """Select ``database`` and read its action table bound to the 13 declared columns.

    Columns bind by name; extra columns are ignored and a missing one fails
    the analysis.  The table is resolved while the database is current; the
    session's current database is restored afterwards.
    """
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return bind(spark.table(_quote(table)), ACTION_SCHEMA)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def read_back_actions(spark: SparkSession, database: str, table: str = "user_visit_action") -> DataFrame:
    """The loaded table in the declared column order."""
    return spark.table(qualified(database, table)).select(*ACTION_COLUMNS)


def load_dimension_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str) -> DataFrame:
    """Replace each dimension table and report the rows read back from it.

    Returns (table_name, row_count), one row per written table.
    """
    counts = []
    for name, df in tables.items():
        (bind(df, DIMENSION_SCHEMAS[name]).write.mode("overwrite").format("parquet")
         .saveAsTable(qualified(database, name)))
        counts.append(spark.table(qualified(database, name))
                      .agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
