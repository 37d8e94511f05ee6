"""Tests that the similar-user search shuffles only rows that can still produce a match."""

from pairpick.approx import similar_sets
from pairpick.operators.skew import tiled_join
from tests.support import make_feed_df

USERS = 20


def test_small_groups_are_not_replicated_and_finished_items_are_pruned(
    spark, monkeypatch
):
    right_row_counts = []

    def spy_tiled_join(left, right, keys):
        if "circle" in keys:
            right_row_counts.append(right.count())
        return tiled_join(left, right, keys)

    monkeypatch.setattr(similar_sets, "tiled_join", spy_tiled_join)
    rows = [
        (u, i, 1.0) for u in range(USERS) for i in ("b0", "b1", f"own-{u}", f"also-{u}")
    ]
    assert similar_sets.similar_users(make_feed_df(spark, rows)).isEmpty()
    assert right_row_counts == [3 * USERS, USERS]
