"""Test that only recommendation lists that need fallback items are re-ranked."""

from pairpick.operators.ordering import top_k
from pairpick.plans import lists
from tests.support import assert_rows_equal, make_feed_df, parse_rating_triples


def test_full_list_is_not_reranked(spark, monkeypatch):
    reranked_users = set()

    def top_k_spy(df, *args):
        reranked_users.update(row.user_id for row in df.collect())
        return top_k(df, *args)

    monkeypatch.setattr(lists, "top_k", top_k_spy)
    ratings_df = make_feed_df(
        spark, parse_rating_triples("1,a,2 2,a,1 2,b,1 2,c,1 3,a,1 3,b,1 4,z,1")
    )
    expected = [(1, 1, "b", "model"), (1, 2, "c", "model"), (2, 1, "z", "popular")]
    expected += [(3, 1, "c", "model"), (3, 2, "z", "popular")]
    expected += [(4, 1, "a", "popular"), (4, 2, "b", "popular")]
    assert_rows_equal(lists.recommend_with_fallback(ratings_df, n=2), expected)
    assert reranked_users == {2, 3, 4}
