"""Stored results: runs stay apart and readable, days are replaced, rejects can be read."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import types as T

from shoplytics.operators import categories
from shoplytics.plans import batch
from shoplytics.sinks.results import DailyTable, ResultTable
from shoplytics.sources.tables import read_actions


def test_runs_add_up_and_keep_their_own_rows(spark):
    table = ResultTable(spark, f"test-{uuid.uuid4().hex}", T.StructType.fromDDL("id long, name string"))
    first = table.append(spark.createDataFrame([(1, "a"), (1, "a")], "id long, name string"))
    second = table.append(spark.createDataFrame([("b", 2)], "name string, id long"))
    empty = table.append(first.limit(0))
    assert [r.id for r in first.collect()] == [1, 1] and [tuple(r) for r in second.collect()] == [(2, "b")]
    assert empty.count() == 0 and sorted(r.id for r in table.rows().collect()) == [1, 1, 2]
    assert table.rows().select("run").distinct().count() == 2


def test_a_later_run_replaces_its_days_only(spark):
    table = DailyTable(spark, f"test-{uuid.uuid4().hex}", T.StructType.fromDDL("n long, date date"))
    one, two, three = (dt.date(2024, 1, d) for d in (1, 2, 3))
    first = table.replace_days(spark.createDataFrame([(1, one), (2, two), (3, two)], "n long, date date"))
    table.replace_days(spark.createDataFrame([(4, two), (5, three)], "n long, date date"))
    table.replace_days(first.limit(0))
    assert sorted(map(tuple, table.rows().collect())) == [(1, one), (4, two), (5, three)]
    assert sorted(r.n for r in first.collect()) == [1, 2, 3]


def test_both_runs_of_a_ranking_stand_in_one_table(spark, sf0001):
    ids = [categories.new_task_id() for _ in range(2)]
    runs = [batch.hot_category_top10(spark, sf0001, task_id=i, k=k) for i, k in zip(ids, (10, 4))]
    stored = batch.result_table(spark, "category_top10").rows()
    assert [stored.where(stored.task_id == i).count() for i in ids] == [10, 4]
    assert [{r.task_id for r in run.collect()} for run in runs] == [{i} for i in ids]


def test_rejected_times_can_be_read(spark, odd):
    typed = batch.typed_user_actions(spark, odd)
    rejects = batch.result_table(spark, "user_action_rejects").rows().collect()
    assert typed.where("action_time is null").count() in {r.rejects for r in rejects if r.column == "action_time"}


@pytest.mark.parametrize("ranges", [(batch.EARLIER_WEEK, batch.LATER_WEEK), (("1999-01-01", "1999-01-02"), batch.LATER_WEEK)])
def test_rank_changes_between_two_ranges(spark, odd, ranges):
    got = batch.hot_category_rank_changes(spark, odd, *ranges).collect()
    want: dict = {}
    for i, (start, end) in enumerate(ranges):
        actions = read_actions(spark, odd).where(f"date between '{start}' and '{end}'")
        counts = sorted(categories.category_action_counts(actions).collect(),
                        key=lambda r: (-r.click_count, -r.order_count, -r.pay_count, r.category_id))
        for place, r in enumerate(counts[:10], 1):
            want.setdefault(r.category_id, [None] * 4)[i], want[r.category_id][i + 2] = place, r.click_count
    assert {r.category_id: [r.earlier_rank, r.later_rank, r.earlier_clicks, r.later_clicks] for r in got} == want
    assert len({(r.earlier_task_id, r.later_task_id) for r in got}) == 1 and got[0].earlier_task_id != got[0].later_task_id
