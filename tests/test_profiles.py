"""User segments, profiles and recommendations on rows with known answers."""

from __future__ import annotations

import numpy as np
import pytest

from shoplytics.operators import profiles, recommendations
from shoplytics.plans import batch
from tests.test_products_and_users import table


def distances(rows):
    """Each user's squared distance to every segment's mean position, and the segments in the same order."""
    at = np.log1p(np.array([[r.active_days, r.clicks, r.orders, r.payments] for r in rows], float))
    segment = np.array([r.segment for r in rows])
    numbers = np.unique(segment)
    centers = np.array([at[segment == s].mean(axis=0) for s in numbers])
    return at, ((at[:, None] - centers) ** 2).sum(axis=2), np.searchsorted(numbers, segment)


def lloyd(at, k, rng):
    """The total of squared distances after plain k-means from one random start."""
    centers = at[rng.choice(len(at), k, replace=False)]
    for _ in range(60):
        nearest = ((at[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        centers = np.array([at[nearest == c].mean(axis=0) if (nearest == c).any() else centers[c] for c in range(k)])
    return ((at[:, None] - centers) ** 2).sum(axis=2).min(axis=1).sum()


@pytest.mark.parametrize("folder", ["sf0001", "odd", "sf001"])
def test_segments_are_tight_and_hold_every_user(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = batch.user_segments(spark, folder).collect()
    users = {r.user_id for r in batch.read_actions(spark, folder).select("user_id").distinct().collect()}
    assert len(rows) == len(users) and {r.user_id for r in rows} == users
    at, away, own = distances(rows)
    assert {r.segment for r in rows} == set(range(1, min(5, len(np.unique(at, axis=0))) + 1))
    chosen = away[np.arange(len(rows)), own]
    assert (chosen <= away.min(axis=1) + 1e-9).mean() >= 0.99
    rng = np.random.default_rng(3)
    assert chosen.sum() <= 1.1 * min(lloyd(at, 5, rng) for _ in range(30)) + 1e-9


def test_few_positions_give_few_segments(spark):
    rows = [{"user_id": u, "click_category_id": 1} for u in (1, 2, 3, 3, 3)]
    got = {r.user_id: r.segment for r in profiles.user_segments(table(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 2}
    one = profiles.user_segments(table(spark, rows[:2])).collect()
    assert {r.segment for r in one} == {1}
    assert profiles.user_segments(table(spark, rows).limit(0)).count() == 0


def test_profile_ties_go_to_the_lowest_id_and_unknown_cities_do_not_count(spark):
    acts = [{"user_id": 1, "click_category_id": c, "city_id": city} for c, city in ((9, 99), (9, 99), (4, 3), (4, 2))]
    cities = spark.createDataFrame([(2, "two", "south"), (3, "three", "north")], "city_id long, city_name string, area string")
    users = spark.createDataFrame([(1, "ann"), (7, "bob")], "user_id long, username string")
    clicks = spark.createDataFrame([("d", "a", "7")] * 3 + [("d", "a", "07"), ("e", "a", "7")],
                                   "date string, ad_id string, user_id string")
    got = {r.user_id: r for r in profiles.user_profiles(table(spark, acts), users, cities, clicks, 3).collect()}
    assert set(got) == {1, 7}
    assert (got[1].top_category, got[1].home_city, got[1].clicks, got[1].ad_clicks, got[1].blacklisted) == (4, "two", 4, 0, False)
    assert (got[7].first_day, got[7].active_days, got[7].ad_clicks, got[7].blacklisted) == (None, 0, 4, True)


def test_recommendations_leave_out_what_a_customer_has(spark):
    lists = {1: "a,b,,a", 2: "a,b,c", 3: "c, d", 4: "a", 5: None, 6: "z"}
    names = spark.createDataFrame([(1, "one")], "product_id long, product_name string")
    got = recommendations.recommendations(table(spark, [{"user_id": u, "order_product_ids": x} for u, x in lists.items()]), names)
    assert {(r.user_id, r.rank, r.product_id, r.support, round(r.best_similarity, 3)) for r in got.collect()} == {
        (1, 1, "c", 2, 0.333), (2, 1, " d", 1, 0.5), (3, 1, "b", 1, 0.333), (3, 2, "a", 1, 0.25),
        (4, 1, "b", 1, 0.667), (4, 2, "c", 1, 0.25)}
