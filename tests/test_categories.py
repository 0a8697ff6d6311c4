"""Category rankings on hand-built actions."""

from __future__ import annotations

from shoplytics.operators import categories
from shoplytics.sources.actions import in_date_range
from tests import fixtures


def test_counts_follow_kind_precedence_and_tokens(spark):
    got = {tuple(r) for r in categories.category_action_counts(fixtures.actions(spark)).collect()}
    # Category 3 is hidden by precedence; repeats count; a blank list falls through.
    assert got == {("1", 3, 1, 1), ("2", 2, 3, 1), ("4", 0, 0, 1)}


def test_top_categories_order_and_task_id(spark):
    rows = categories.hot_categories(fixtures.actions(spark), 10, "t1").collect()
    assert [(r.category_id, r.click_count) for r in rows] == [("1", 3), ("2", 2), ("4", 0)]
    assert {r.task_id for r in rows} == {"t1"}


def test_top_sessions_skip_categories_without_clicks(spark):
    rows = categories.top_sessions_per_category(fixtures.actions(spark), 10, 10, "t1").collect()
    got = {(r.category_id, r.session_id, r.click_count) for r in rows}
    assert got == {("1", "s1", 2), ("1", "s2", 1), ("2", "s2", 1), ("2", "s3", 1)}


def test_top_sessions_cut_ties_at_k(spark):
    rows = categories.top_sessions_per_category(fixtures.actions(spark), 10, 1, "t1").collect()
    got = {(r.category_id, r.session_id) for r in rows}
    # Category 2 ties s2 and s3 at one click: the smaller session id wins.
    assert got == {("1", "s1"), ("2", "s2")}


def test_tokens_drop_empty_keep_repeats_and_spaces(spark):
    rows = [("s", 1, "2019-01-01 10:00:00", -1, "1,,2, 4,2", None),
            ("s", 1, "2019-01-01 10:00:01", -1, ",", "9"),
            ("s", 1, "2019-01-01 10:00:02", None, "\t", "5")]
    got = sorted((r.category_id, r.kind) for r in
                 categories.category_tokens(fixtures.actions(spark, rows)).collect())
    # ',' is not blank: the order wins and gives no tokens; a tab is blank.
    assert got == [(" 4", "order"), ("1", "order"), ("2", "order"), ("2", "order"), ("5", "pay")]


def test_date_range_bounds_are_inclusive_and_open_when_blank(spark):
    acts = fixtures.actions(spark)
    assert in_date_range(acts, "2019-01-02", "2019-01-02").count() == 2
    assert in_date_range(acts, None, " ").count() == 10
    assert in_date_range(acts, "", "2019-01-01").count() == 8


def test_typed_binding_counts_rejects_in_the_same_pass(spark, tmp_path):
    from shoplytics.sources.actions import typed_actions_with_rejects
    rows = fixtures.ACTION_ROWS + [("s9", 1, "2019-02-30 10:00:00", -1, None, None),
                                   ("s9", 1, None, -1, None, None)]
    typed, observation = typed_actions_with_rejects(fixtures.actions(spark, rows))
    got = typed.collect()
    assert len(got) == 12 and sum(r.action_time is None for r in got) == 2
    assert observation.get["rejects"] == 2
    lists = {r.pay_category_ids and tuple(r.pay_category_ids) for r in got}
    assert ("1", "2") in lists and ("4",) in lists
