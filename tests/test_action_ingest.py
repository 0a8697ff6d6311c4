"""The stored action table: each action once, under its true day, whatever the batches."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from shoplytics.sources.schemas import ACTION_COLUMNS
from shoplytics.streaming.action_log import IngestStores, read_action_files, start_action_ingest
from shoplytics.streaming.jobs import run_until_idle
from tests.test_products_and_users import table

ONCE = {"availableNow": True}


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="shoplytics-ingest-test-")


def ingest(spark, work, stores, files=None):
    run_until_idle([start_action_ingest(read_action_files(spark, f"{work}/in/*", files), stores, f"{work}/checkpoint", ONCE)])



def test_an_action_sent_again_is_stored_once(spark, work):
    first = [{"session_id": "a"}, {"session_id": "a"}, {"session_id": "b", "search_keyword": ""}, {"session_id": "b"},
             {"session_id": "x", "action_time": "2024-01-01 24:00:00"}, {"session_id": "x", "action_time": None}]
    later = [{"session_id": "a", "date": "2024-01-02"}, {"session_id": "A"}, {"session_id": "x", "action_time": None},
             {"session_id": "c", "date": "2024-01-02", "action_time": "2024-01-01 23:59:59"}]
    day, stores = dt.date(2024, 1, 1), IngestStores.at(spark, f"{work}/store")
    want = [(day, "A", None), (day, "a", None), (day, "b", ""), (day, "b", None), (day, "c", None)]
    for i, rows in enumerate((first, later, first)):
        table(spark, rows).coalesce(1).write.parquet(f"{work}/in/{i}")
        ingest(spark, work, stores)
        if i:
            got = stores.actions.rows().select("date", "session_id", "search_keyword").collect()
            assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert stores.actions.rows().columns == ACTION_COLUMNS
    assert stores.rejects.rows().count() == 5


def test_a_redelivered_batch_changes_nothing(spark, work):
    stores = IngestStores.at(spark, f"{work}/store")
    batches = [table(spark, [{"session_id": s} for s in names]) for names in ("ab", "bc", "")]
    for i in (0, 1, 1, 0, 2):
        stores.actions.add(batches[i], i)
    assert sorted(r.session_id for r in stores.actions.rows().collect()) == ["a", "b", "c"]


@pytest.mark.parametrize("files", [1, 3])
def test_batches_do_not_change_the_table(spark, work, odd, files):
    from shoplytics.sources.tables import read_actions
    actions = read_actions(spark, odd)
    actions.repartition(4).write.parquet(f"{work}/in/0")
    stores = IngestStores.at(spark, f"{work}/store")
    ingest(spark, work, stores, files)
    content = [c for c in ACTION_COLUMNS if c != "date"]
    typed = actions.where("try_cast(action_time as timestamp) is not null and length(action_time) = 19 "
                          "and action_time rlike '^[0-9-]{10} [0-9:]{8}$'").select(*content).distinct()
    got = stores.actions.rows()
    assert got.count() == typed.count() == got.distinct().count()
    assert got.where("date <> to_date(action_time)").isEmpty()
    assert got.withColumn("action_time", got.action_time.cast("string")).select(*content).exceptAll(typed).isEmpty()


def test_actions_are_dealt_out_once(spark, work):
    stores = IngestStores.at(spark, f"{work}/store")
    stores.actions.add(table(spark, [{"session_id": "a"}]), 0)
    new = stores.actions.unknown(table(spark, [{"session_id": s} for s in "aab"]), 1)
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert [r.session_id for r in new.collect()] == ["b"]
