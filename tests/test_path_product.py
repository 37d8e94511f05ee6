"""Test that path-based scoring matches matrix-based recommendations without building the matrix."""

import random

import pytest
from pairpick.operators.selection import select_recommendations
from pairpick.plans import recommend as plan
from tests import brute_force
from tests.support import assert_rows_equal, make_feed_df, collect_sorted_rows, table


@pytest.fixture(scope="module")
def rows():
    """Long user histories of rarely rated items.

    Includes duplicates, ties, a hot item, a user with only negative ratings and an isolated user.
    """
    rng = random.Random(5)
    items = [*brute_force.EDGE_CASE_ITEMS, *(f"i{n}" for n in range(400))]
    rated_pairs = [
        (u, item) for u in range(30) for item in ("best", *rng.choices(items, k=30))
    ]
    rows = [
        (u, item, rng.choice([-2.0, 0.0, 1.0, 1.5]) if u else -3.0)
        for u, item in rated_pairs
    ]
    return [
        *rows,
        (2**40, "alone", 2.0),
        (31, "best", 0.0),
        (None, "best", 1.0),
        (1, None, 1.0),
    ]


def test_seeded_tie_breaking_considers_all_tied_items(spark, rows):
    ratings = make_feed_df(spark, rows)
    scores = brute_force.flatten_to_rows(brute_force.scores(rows))
    scores = table(spark, "user_id bigint, item_id string, score double", scores)
    expected = collect_sorted_rows(
        select_recommendations(scores, ratings, floor=None, seed=42)
    )
    assert_rows_equal(plan.recommend(ratings, floor=None, seed=42), expected)
