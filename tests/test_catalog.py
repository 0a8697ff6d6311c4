"""Catalog loads and scans."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException

from shoplytics.sources import catalog
from shoplytics.sources.schemas import ACTION_COLUMNS
from shoplytics.sources.tables import read_actions, read_dimension
from tests import fixtures


@pytest.fixture(scope="module")
def database(spark):
    name = "shop_catalog_test"
    catalog.ensure_database(spark, name, tempfile.mkdtemp(prefix="shoplytics-db-") + "/db")
    return name


def test_loading_twice_leaves_one_copy(spark, database, sf0001):
    actions = read_actions(spark, sf0001)
    catalog.load_action_table(actions, database, "actions")
    catalog.load_action_table(actions, database, "actions")
    back = catalog.read_back_actions(spark, database, "actions")
    assert back.columns == ACTION_COLUMNS
    assert back.exceptAll(actions).count() == 0 and actions.exceptAll(back).count() == 0
    parts = spark.sql(f"SHOW PARTITIONS {database}.actions").count()
    assert parts == actions.select("date").distinct().count()


def test_scan_binds_by_name_and_fails_on_a_missing_column(spark, database):
    acts = fixtures.actions(spark)
    reordered = acts.select(*reversed(acts.columns)).withColumn("extra", acts.city_id)
    reordered.write.mode("overwrite").saveAsTable(f"{database}.wide_actions")
    scanned = catalog.scan_action_table(spark, database, "wide_actions")
    assert scanned.columns == ACTION_COLUMNS and scanned.count() == 10
    acts.drop("city_id").write.mode("overwrite").saveAsTable(f"{database}.short_actions")
    with pytest.raises(AnalysisException):
        catalog.scan_action_table(spark, database, "short_actions")


def test_dimension_loads_report_rows_read_back(spark, database, sf0001):
    tables = {n: read_dimension(spark, sf0001, n) for n in ("user_info", "product_info", "city_info")}
    catalog.load_dimension_tables(spark, tables, database).collect()
    counts = {r.table_name: r.row_count for r in
              catalog.load_dimension_tables(spark, tables, database).collect()}
    assert counts == {n: df.count() for n, df in tables.items()}
