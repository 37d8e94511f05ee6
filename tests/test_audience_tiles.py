"""Test that each tile emits only the users who could be in an item's top-k audience."""

from pairpick.operators import scoring
from pairpick.plans.lists import item_audience
from tests.support import assert_rows_equal, make_feed_df, collect_sorted_rows, table


def test_tile_keeps_top_users_and_breaks_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(scoring, "task_count", lambda spark: 1)
    matrix_df = table(
        spark, "item_a string, item_b string, cnt long", [("new", "own", 1)]
    )
    ratings_df = make_feed_df(
        spark, [(user, "own", user % 5 + 1.0) for user in range(30)] + [(4, "new", 1.0)]
    )
    scored_df = scoring.score_candidates(matrix_df, ratings_df, audience=2).filter(
        "item_id = 'new'"
    )
    assert_rows_equal(
        scored_df, [(4, "new", 5.0, 1.0), (9, "new", 5.0, None), (14, "new", 5.0, None)]
    )


def test_tile_pruning_preserves_audiences(shop, monkeypatch):
    expected = collect_sorted_rows(item_audience(shop, 3))
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", -1)
    assert_rows_equal(item_audience(shop, 3), expected)
