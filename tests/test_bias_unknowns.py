"""Test that the bias solver's state has one variable per item, regardless of the user count."""

from pairpick.graph import solver
from pairpick.learning.biases import rating_biases
from pairpick.sources.scratch import IterationState
from tests.support import assert_rows_equal, make_feed_df


def test_iteration_state_excludes_users(spark, monkeypatch):
    state_row_counts = set()

    class IterationStateSpy(IterationState):
        def advance(self, df):
            super().advance(df)
            state_row_counts.add(self.rows.count())

    monkeypatch.setattr(solver, "IterationState", IterationStateSpy)
    users = range(45)
    ratings_df = make_feed_df(
        spark,
        [(u, *item_rating) for u in users for item_rating in (("a", 4.0), ("b", 2.0))],
    )
    item_biases = [("item", "a", 45, 0.9), ("item", "b", 45, -0.9)]
    assert_rows_equal(
        rating_biases(ratings_df),
        [*item_biases, *(("user", f"{u}", 2, 0.0) for u in users)],
    )
    assert state_row_counts == {2}
