"""Test that an alternating least squares (ALS) iteration shuffles factors, not ratings."""

from contextlib import contextmanager

from pairpick.graph.links import sender
from pairpick.learning import least_squares
from tests.support import make_feed_df

SIZE = 20


def test_factors_are_sent_once_per_task_not_per_rating(spark, monkeypatch):
    link_counts = []

    @contextmanager
    def sender_spy(links_df, **kwargs):
        link_counts.append(links_df.count())
        with sender(links_df, **kwargs) as send:
            yield send

    monkeypatch.setattr(least_squares, "sender", sender_spy)
    ratings_df = make_feed_df(
        spark, [(user, f"i{n}", 3.0) for user in range(SIZE) for n in range(SIZE)]
    )
    user_factors_df, item_factors_df = least_squares.factorize(
        ratings_df, 2, 0.1, passes=1
    )
    assert (
        link_counts
        == [user_factors_df.count(), item_factors_df.count()]
        == [SIZE, SIZE]
    )
