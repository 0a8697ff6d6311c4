"""Awkward cases of the product, user, keyword and attribution analyses, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter
from itertools import combinations

import pytest

from shoplytics.operators import attribution, keywords, products, recommendations, users
from shoplytics.sources.schemas import ACTION_SCHEMA


def table(spark, rows):
    """Actions from dicts; columns that a row lacks take the log's usual blanks."""
    usual = {"date": "2024-01-01", "user_id": 1, "session_id": "s", "page_id": 1, "action_time": "2024-01-01 00:00:00",
             "click_category_id": -1, "click_product_id": -1, "city_id": 1}
    return spark.createDataFrame([tuple((usual | r).get(f) for f in ACTION_SCHEMA.fieldNames()) for r in rows], ACTION_SCHEMA)


@pytest.mark.parametrize("block", [1, 3, 64])
def test_pairs_do_not_depend_on_how_baskets_are_cut(spark, block):
    rng = random.Random(1)
    lists = [",".join(rng.choices("abcdefghij 0", k=rng.randrange(1, 9))) for _ in range(60)]
    lists += [",".join(map(str, range(150))), None, "", ",,", "z", "10,9,10"]
    baskets = [b for x in lists if (b := set((x or "").split(",")) - {""})]
    pairs, single = Counter(p for b in baskets for p in combinations(sorted(b), 2)), Counter(i for b in baskets for i in b)
    got = products.products_ordered_together(table(spark, [{"order_product_ids": x} for x in lists]), block).collect()
    assert {(r.product_a, r.product_b): r.order_count for r in got} == pairs and len(got) == len(pairs)
    assert all(r.lift == pytest.approx(r.order_count * len(baskets) / (single[r.product_a] * single[r.product_b])) for r in got)


@pytest.mark.parametrize("chunk_ms", [1_000, 3_600_000, 10 ** 12])
def test_payments_go_to_the_latest_click_whatever_the_chunk(spark, chunk_ms):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    clicks = [(str(rng.randrange(4)), int(start.timestamp() + rng.randrange(300_000)) * 1000, f"a{rng.randrange(9)}")
              for _ in range(120)]
    clicks += [(u, ms, "a0") for u, ms, _ in clicks[:20]]
    pays = [(rng.randrange(5), start + dt.timedelta(seconds=rng.randrange(400_000))) for _ in range(80)]
    pays += [(int(u), dt.datetime.fromtimestamp(ms / 1000 + shift, dt.timezone.utc)) for u, ms, _ in clicks[:10]
             for shift in (0, 7200, 7201)]
    want = Counter()
    for user, at in pays:
        ms = int(at.timestamp() * 1000)
        known = [(-c, ad) for u, c, ad in clicks if u == str(user) and ms - 7_200_000 <= c <= ms]
        want.update([(str(user), min(known)[1])] if known else [])
    actions = table(spark, [{"user_id": u, "pay_category_ids": "1", "action_time": f"{t:%Y-%m-%d %H:%M:%S}"} for u, t in pays])
    got = attribution.credited_payments(spark.createDataFrame(clicks, "user_id string, epoch_ms long, ad_id string"),
                                        attribution.payment_times(actions), 7_200_000, chunk_ms)
    assert {tuple(r) for r in got.groupBy("user_id", "ad_id").sum("n").collect()} == {(*k, n) for k, n in want.items()}


def test_keywords_ignore_case_and_unicode_spaces(spark):
    rows = [{"search_keyword": k} for k in (" Été  SAC　", "été sac", "   ", "", None, "漢字\u0085x")]
    got = keywords.keyword_conversion(table(spark, rows)).collect()
    assert {(r.keyword, r.search_count, r.session_count) for r in got} == {("été sac", 2, 1), ("漢字 x", 1, 1)}


def test_a_visit_ends_only_after_more_than_the_gap(spark):
    times = ["00:00:00", "00:30:00", "01:00:01", "01:00:01"]
    got = users.user_visits(table(spark, [{"action_time": f"2024-01-01 {t}", "page_id": p, "session_id": str(p)}
                                          for p, t in enumerate(times)])).orderBy("visit_start").collect()
    assert [(r.action_count, r.session_count, r.entry_page, r.exit_page) for r in got] == [(2, 2, 0, 1), (2, 2, 2, 3)]


@pytest.mark.parametrize("gap", [0, 1, 30])
def test_visits_match_a_walk_over_each_users_actions(spark, gap):
    rng = random.Random(gap)
    start = dt.datetime(2024, 1, 1, 23)
    acts = [(rng.choice([1, 2, None]), start + dt.timedelta(seconds=rng.choice([1, 30, 60, 1800]) * rng.randrange(60)),
             rng.choice("abc"), rng.randrange(9), rng.choice([None, "5"])) for _ in range(200)]
    want = []
    for user in (1, 2, None):
        own = sorted((a for a in acts if a[0] == user), key=lambda a: a[1])
        runs = [[own[0]]]
        for a in own[1:]:
            if a[1] - runs[-1][-1][1] > dt.timedelta(minutes=gap):
                runs.append([])
            runs[-1].append(a)
        want += [(user, f"{r[0][1]}", f"{r[-1][1]}", len(r), sum(a[4] is not None for a in r), len({a[2] for a in r}),
                  min(a[3] for a in r if a[1] == r[0][1]), max(a[3] for a in r if a[1] == r[-1][1])) for r in runs]
    got = users.user_visits(table(spark, [{"user_id": u, "action_time": f"{t}", "session_id": s, "page_id": p,
                                           "order_category_ids": o} for u, t, s, p, o in acts]), gap)
    rows = got.withColumns({c: got[c].cast("string") for c in ("visit_start", "visit_end")}).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr)


def test_only_time_slots_are_ordered_for_a_user(spark):
    plan = users.user_visits(table(spark, [{}]))._jdf.queryExecution().executedPlan().toString()
    windows = re.findall(r"Window \[.*", plan)
    assert windows and all("slot#" in w or "visit_start#" in w for w in windows)


def test_recommendations_are_counted_in_tasks_of_limited_size(spark, monkeypatch):
    actions = table(spark, [{"user_id": u, "order_product_ids": f"{u % 4},{u % 3},a"} for u in range(20)])
    names = spark.createDataFrame([(1, "one")], "product_id long, product_name string")
    whole = sorted(map(tuple, recommendations.recommendations(actions, names, 4).collect()))
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 20)
    cut = recommendations.recommendations(actions, names, 4)
    assert "15), REPARTITION_BY_NUM" in cut._jdf.queryExecution().executedPlan().toString()
    assert whole and sorted(map(tuple, cut.collect())) == whole


def test_empty_tables_give_empty_reports(spark):
    nothing = table(spark, [{}]).limit(0)
    for report in (users.daily_report, users.retention_cohorts, users.user_visits, keywords.keyword_conversion,
                   products.products_ordered_together, products.purchase_funnel):
        assert report(nothing).count() == 0
