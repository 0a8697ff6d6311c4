"""Session paths on hand-built actions."""

from __future__ import annotations

import pytest

from shoplytics.operators import sessions
from shoplytics.sources.actions import in_date_range, timed_actions
from tests import fixtures


def _timed(spark, end=None, rows=fixtures.ACTION_ROWS):
    return timed_actions(in_date_range(fixtures.actions(spark, rows), None, end))


@pytest.mark.parametrize("chunk_ms", [sessions.DEFAULT_CHUNK_MS, 7_000, 1_000])
def test_flow_conversion(spark, chunk_ms):
    got = {(r.from_page, r.to_page): (r.transitions, r.from_visits) for r in
           sessions.page_flow_conversion(_timed(spark), [1, 2, 3, 4], chunk_ms).collect()}
    # Same-second actions order by page, so s2 reads 1, 2, 9; no 3 -> 4 row.
    assert got == {(1, 2): (3, 4), (2, 3): (1, 3)}


@pytest.mark.parametrize("chunk_ms", [sessions.DEFAULT_CHUNK_MS, 7_000, 1_000])
def test_dwell_time_truncates_and_counts_zero_gaps(spark, chunk_ms):
    got = {r.page_id: r.avg_dwell_ms for r in
           sessions.page_dwell_time(_timed(spark), chunk_ms).collect()}
    assert got == {1: 6666, 2: 10000, 3: 30000}


def test_date_filter_cuts_a_session(spark):
    flow = {(r.from_page, r.to_page): (r.transitions, r.from_visits) for r in
            sessions.page_flow_conversion(_timed(spark, "2019-01-01"), [1, 2, 3, 4]).collect()}
    assert flow == {(1, 2): (2, 4), (2, 3): (1, 2)}
    dwell = {r.page_id: r.avg_dwell_ms for r in
             sessions.page_dwell_time(_timed(spark, "2019-01-01")).collect()}
    assert dwell[1] == 7500


@pytest.mark.parametrize("chunk_ms", [sessions.DEFAULT_CHUNK_MS, 7_000, 1_000])
def test_steps_number_each_session_from_one(spark, chunk_ms):
    rows = sessions.session_steps(_timed(spark), chunk_ms).collect()
    by_session = {}
    for r in rows:
        by_session.setdefault(r.session_id, []).append((r.step, r.page_id))
    assert sorted(by_session["s1"]) == [(1, 1), (2, 2), (3, 3), (4, 1)]
    assert sorted(by_session["s2"]) == [(1, 1), (2, 2), (3, 9)]
    assert sorted(by_session["s3"]) == [(1, 1), (2, 2)]


def test_invalid_times_and_missing_pages_are_left_out(spark):
    rows = [("s", 1, "2019-01-01 10:00:00", -1, None, None),
            ("s", 2, "2019-02-30 10:00:00", -1, None, None),
            ("s", 3, " 2019-01-01 10:00:01", -1, None, None),
            ("s", 4, "2019-01-01T10:00:02", -1, None, None),
            ("s", 5, "1546336800000", -1, None, None),
            ("s", 6, "", -1, None, None),
            ("s", 7, None, -1, None, None),
            ("s", None, "2019-01-01 10:00:03", -1, None, None),
            ("s", 8, "2019-01-01 10:00:04", -1, None, None)]
    pairs = {(r.from_page, r.to_page) for r in
             sessions.page_transitions(_timed(spark, rows=rows)).collect()}
    assert pairs == {(1, 8)}


def test_repeated_rows_give_self_transitions(spark):
    rows = [("s", 1, "2019-01-01 10:00:00", -1, None, None)] * 3
    got = {(r.from_page, r.to_page, r.transitions) for r in
           sessions.page_transitions(_timed(spark, rows=rows)).collect()}
    assert got == {(1, 1, 2)}


def test_long_session_across_many_chunks_matches_one_window(spark):
    # A session of 500 actions, one every 7 seconds, cut into 1-second chunks.
    rows = [("long", i % 5 + 1, f"2019-01-01 {10 + i * 7 // 3600:02d}:{i * 7 // 60 % 60:02d}:{i * 7 % 60:02d}",
             -1, None, None) for i in range(500)]
    timed = _timed(spark, rows=rows)
    steps = sorted((r.step, r.page_id) for r in sessions.session_steps(timed, 1_000).collect())
    assert steps == [(i + 1, i % 5 + 1) for i in range(500)]
    gaps = sessions.next_gaps(timed, 1_000).collect()
    assert len(gaps) == 499 and {g.gap_ms for g in gaps} == {7000}


def _funnel(timed, flow, chunk_ms):
    steps = sessions.flow_page_steps(timed, flow, chunk_ms)
    reached = [sessions.first_reach(steps, flow[0])]
    for page in flow[1:]:
        reached.append(sessions.next_reach(steps, reached[-1], page))
    return {r.step: (r.page_id, r.sessions, r.step_rate)
            for r in sessions.funnel_counts(reached, flow).collect()}


# (session, page, action_time) rows for funnels: a repeats page 2 within one second,
# b has pages 1 and 2 in the same second, d crosses hour chunks, e's page 1 has a bad time.
FUNNEL_ROWS = [
    ("a", 2, "2019-01-01 10:00:00"), ("a", 1, "2019-01-01 10:00:01"),
    ("a", 3, "2019-01-01 10:00:02"), ("a", 2, "2019-01-01 10:00:03"),
    ("a", 2, "2019-01-01 10:00:03"), ("a", 3, "2019-01-01 10:00:04"),
    ("b", 2, "2019-01-01 10:00:00"), ("b", 1, "2019-01-01 10:00:00"),
    ("b", 3, "2019-01-01 10:00:05"),
    ("c", 2, "2019-01-01 10:00:00"), ("c", 3, "2019-01-01 10:00:01"),
    ("d", 1, "2019-01-01 10:00:00"), ("d", 2, "2019-01-01 12:00:00"),
    ("d", 2, "2019-01-01 12:00:01"), ("d", 3, "2019-01-01 13:00:00"),
    ("e", 1, "2019-01-01 10:00"), ("e", 2, "2019-01-01 10:00:01"),
    ("e", 2, "2019-01-01 10:00:02"), ("e", 3, "2019-01-01 10:00:03"),
]


@pytest.mark.parametrize("chunk_ms", [sessions.DEFAULT_CHUNK_MS, 7_000, 1_000])
def test_session_funnel_matches_pages_in_order(spark, chunk_ms):
    rows = [(s, p, t, -1, None, None) for s, p, t in FUNNEL_ROWS]
    timed = _timed(spark, rows=rows)
    assert _funnel(timed, [1, 2, 2, 3], chunk_ms) == {
        1: (1, 3, None), 2: (2, 3, 1.0), 3: (2, 2, 2 / 3), 4: (3, 2, 1.0)}
    assert _funnel(timed, [3, 4], chunk_ms) == {1: (3, 5, None), 2: (4, 0, 0.0)}
    assert _funnel(timed, [9, 1], chunk_ms) == {1: (9, 0, None), 2: (1, 0, None)}
