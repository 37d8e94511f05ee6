"""Test that explanations are looked up in one triangle of the matrix, for either pair order."""

from pairpick.operators.skew import lookup_join
from pairpick.plans import lists
from tests.support import assert_rows_equal, make_feed_df, parse_rating_triples


def test_explanation_lookup_uses_one_matrix_triangle(spark, monkeypatch):
    lookup_row_counts = []

    def lookup_join_spy(df, lookup_df, *args):
        lookup_row_counts.append(lookup_df.count())
        return lookup_join(df, lookup_df, *args)

    monkeypatch.setattr(lists, "lookup_join", lookup_join_spy)
    explanations_df = lists.explain_try_pick(
        make_feed_df(spark, parse_rating_triples("1,a,2 1,c,3 2,a,1 2,b,1 2,c,1"))
    )
    assert_rows_equal(
        explanations_df, [(1, 1, "b", 5.0, "c", 3.0), (1, 2, "b", 5.0, "a", 2.0)]
    )
    assert lookup_row_counts[-1] == 3
