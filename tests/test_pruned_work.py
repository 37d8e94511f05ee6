"""Test that pruned recommendations rank the matrix in batches and derive bounds from the matrix product."""

import pytest

from pairpick.approx import pruning
from pairpick.operators import scoring
from pairpick.operators.neighbours import top_k_neighbours
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_feed_df,
    collect_sorted_rows,
    table,
    parse_rating_triples,
)

MATRIX_SCHEMA = "item_a string, item_b string, cnt bigint"


def test_batched_ranks_and_cutoffs_match_window_ranking(spark, shop_rows, parcelled):
    cells = brute_force.flatten_to_rows(brute_force.matrix(shop_rows))
    matrix_df = table(spark, MATRIX_SCHEMA, cells)
    expected = collect_sorted_rows(top_k_neighbours(matrix_df, 3, with_cut=True))
    assert_rows_equal(
        top_k_neighbours(matrix_df, 3, with_cut=True, size=len(cells)), expected
    )
    assert parcelled == [["item_a", "item_b", "cnt"]]


@pytest.mark.parametrize("broadcast_bytes", [scoring.BROADCAST_BYTES, -1])
def test_bounds_are_computed_without_ratings_lookup_join(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(
        pruning, "lookup_join", lambda *_: pytest.fail("the ratings were joined")
    )
    cells = [("a", "a", 20), ("x", "a", 9), ("y", "a", 2), ("x", "b", 4), ("z", "b", 3)]
    ratings_df = make_feed_df(
        spark, parse_rating_triples("1,a,5 1,b,-1 2,b,2 2,x,1 3,alone,4")
    )
    assert_rows_equal(
        pruning.pruned_try_picks(
            table(spark, MATRIX_SCHEMA, cells), ratings_df, neighbours=1
        ),
        [(1, "x", 38.0, 44.0), (2, None, None, 6.0), (3, None, None, 0.0)],
    )
