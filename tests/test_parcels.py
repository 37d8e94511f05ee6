"""Test that batched (parcel) shuffles return the same results as row-level shuffles."""

from functools import partial

import pytest
from pairpick.operators import cell_tasks, cooccurrence, parcels, scoring
from pairpick.operators.cooccurrence import count_pairs, sum_stored_cells
from pairpick.operators.ratings import materialize_aggregated_ratings, aggregate_ratings
from pairpick.operators.selection import select_picks
from pairpick.operators.skew import HotKeys
from pairpick.sources.scratch import materialize
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_feed_df,
    collect_sorted_rows,
    table,
    parse_rating_triples,
)


@pytest.mark.parametrize("hot_rows", [1_000, 6])
def test_count_pairs_with_and_without_hot_keys(
    shop, shop_rows, parcelled, monkeypatch, hot_rows
):
    monkeypatch.setattr(cooccurrence, "HotKeys", partial(HotKeys, piece_rows=hot_rows))
    monkeypatch.setattr(cell_tasks, "BATCH_PAIRS", 100)
    assert_rows_equal(
        count_pairs(materialize_aggregated_ratings(shop)),
        brute_force.flatten_to_rows(brute_force.matrix(shop_rows)),
    )
    assert len(parcelled) == (2 if hot_rows == 6 else 1)


def test_aggregation_keeps_latest_rating_and_treats_null_seq_as_earliest(
    spark, parcelled
):
    rows = [
        (1, "a", 5.0, None),
        (1, "a", 1.0, -(2**63)),
        (1, "b", 2.0, 7),
        (1, "b", 3.0, 7),
    ]
    rows += [
        (1, "b", 4.0, 6),
        (2, "", -1.0, None),
        (2, "", -2.0, None),
        (None, "a", 1.0, 1),
    ]
    ratings_df = table(
        spark, "user_id bigint, item_id string, rating double, seq bigint", rows * 2
    )
    expected = [(1, "a", 4, -(2**63), 1.0), (1, "b", 6, 7, 3.0), (2, "", 4, None, -1.0)]
    assert_rows_equal(aggregate_ratings(ratings_df, size=16), expected)
    assert_rows_equal(aggregate_ratings(ratings_df), expected)
    assert len(parcelled) == 1


def test_sum_stored_cells_is_exact_and_drops_zero_totals(spark, parcelled):
    cells = [
        ("a", "b", 2),
        ("a", "b", -2),
        ("b", "a", 2**60),
        ("b", "a", 1),
        ("é", "", 3),
    ]
    cells_df = table(spark, "item_a string, item_b string, cnt bigint", cells)
    assert_rows_equal(sum_stored_cells(cells_df), [("b", "a", 2**60 + 1), ("é", "", 3)])
    assert len(parcelled) == 1


@pytest.mark.parametrize("max_groups", [parcels.MAX_GROUPS, 0])
def test_tiled_scoring_returns_ratings_only_for_top_rated_items(
    spark, monkeypatch, max_groups
):
    monkeypatch.setattr(parcels, "MAX_GROUPS", max_groups)
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(scoring, "task_count", lambda spark: 1)
    rows = parse_rating_triples("1,a,5 1,b,5 1,c,1 2,b,2 2,d,-3")
    aggregated_df = materialize_aggregated_ratings(make_feed_df(spark, rows))
    scores_df = scoring.score_candidates(
        materialize(count_pairs(aggregated_df)), aggregated_df, 1, favourites=True
    )
    rated_pairs = [
        row[:2] for row in collect_sorted_rows(scores_df) if row[3] is not None
    ]
    assert rated_pairs == [(1, "a"), (1, "b"), (2, "b")]
    assert_rows_equal(select_picks(scores_df), brute_force.picks(rows))
