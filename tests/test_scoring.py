"""Tests that all matrix multiplication strategies produce the same scores."""

from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairpick.operators import blocked_product, scoring, tile_product
from pairpick.operators.blocked_product import StripeIndex, ScoreTerm
from pairpick.operators.cooccurrence import count_pairs
from pairpick.operators.product_size import (
    TILE_BYTES,
    ColumnBucket,
    TileGrid,
    ProductSize,
    choose_grid,
)
from pairpick.operators.ratings import materialize_aggregated_ratings
from pairpick.operators.scoring import (
    SCORE,
    compute_partial_products,
    score_candidates,
    sum_scores,
)
from pairpick.operators.selection import select_picks, select_recommendations
from pairpick.plans.recommend import recommend, recommend_with_matrix
from pairpick.sources.scratch import materialize
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_feed_df,
    collect_sorted_rows,
    table,
    parse_rating_triples,
)


@pytest.fixture(scope="module")
def model(shop):
    aggregated_df = materialize_aggregated_ratings(shop)
    return materialize(count_pairs(aggregated_df)), aggregated_df


@pytest.fixture(
    params=["broadcast", "blocked", "blocked on a large grid with heavy users"]
)
def layout(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(scoring, "BROADCAST_BYTES", -1)
    if "heavy" in request.param:
        grid = TileGrid(5, 7, user_ratings=6, routed=True)
        monkeypatch.setattr(scoring, "choose_grid", lambda *args: grid)
        monkeypatch.setattr(blocked_product, "COPIES_PER_TASK", 2)
        monkeypatch.setattr(blocked_product, "MAX_TASKS", 1)


def test_summed_partial_products_match_brute_force_scores(model, shop_rows):
    expected = brute_force.flatten_to_rows(brute_force.scores(shop_rows))
    assert_rows_equal(sum_scores(compute_partial_products(*model)), expected)


def test_scores_and_picks_match_brute_force(layout, model, shop_rows):
    latest_ratings = brute_force.latest(shop_rows)
    scores = brute_force.scores(shop_rows)
    expected = [
        (*pair, score, latest_ratings.get(pair)) for pair, score in scores.items()
    ]
    assert_rows_equal(score_candidates(*model), expected)
    assert_rows_equal(
        select_picks(score_candidates(*model, best=1)), brute_force.picks(shop_rows)
    )


def test_scores_asymmetric_matrix_without_diagonal(layout, spark):
    cells = [("x", "y", 2), ("z", "y", -3), ("y", "unrated", 7)]
    matrix_df = table(spark, "item_a string, item_b string, cnt bigint", cells)
    assert_rows_equal(
        score_candidates(
            matrix_df, make_feed_df(spark, parse_rating_triples("1,x,1 1,y,4 2,new,5"))
        ),
        [
            (1, "x", 8.0, 1.0),
            (1, "y", None, 4.0),
            (1, "z", -12.0, None),
            (2, "new", None, 5.0),
        ],
    )


@pytest.mark.parametrize("rating_type", ["double", "decimal(3, 1)"])
def test_preserves_id_and_rating_types(layout, spark, rating_type):
    matrix_df = table(
        spark, "item_a int, item_b int, cnt int", [(10, 1, 2), (9, 1, 2), (1, 1, 1)]
    )
    ratings_df = spark.sql(
        f"SELECT 'ann' AS user_id, 1L AS item_id, 2::{rating_type} AS rating"
    )
    scored_df = score_candidates(matrix_df, ratings_df, best=1)
    assert scored_df.drop("score").dtypes == ratings_df.dtypes
    assert_rows_equal(select_picks(scored_df), [("ann", 9, 1)])


def test_seeded_tie_break_considers_all_tied_items(layout, spark):
    rows = [(user, "hub", 3.0) for user in range(300)] + [
        (0, f"tied-{n}", 1.0) for n in range(20)
    ]
    rows += [(1, f"own-{n}", -2.0) for n in range(8)]
    ratings_df = make_feed_df(spark, rows)
    scores = brute_force.flatten_to_rows(brute_force.scores(rows))
    scores = table(spark, "user_id bigint, item_id string, score double", scores)
    expected = collect_sorted_rows(select_recommendations(scores, ratings_df, seed=42))

    assert len({row[1] for row in expected if row[0]}) > 20
    assert_rows_equal(recommend(ratings_df, seed=42), expected)
    matrix_df = materialize(count_pairs(materialize_aggregated_ratings(ratings_df)))
    assert_rows_equal(recommend_with_matrix(matrix_df, ratings_df, seed=42), expected)


def test_top_n_with_multiple_sums_ranks_by_rounded_first_sum(layout, spark):
    cells = [(f"i{n:02}", "own", 1 + n * 1e-9) for n in range(30)] + [
        ("a", "own", 0.99)
    ]
    matrix_df = table(spark, "item_a string, item_b string, cnt double", cells)
    ratings_df = make_feed_df(
        spark,
        parse_rating_triples("1,own,2 2,own,-1")
        + [(2, f"x{n}", 1.0) for n in range(9)],
    )
    sums = {**SCORE, "reach": ScoreTerm("length(item_a)", "1")}
    scored_df = score_candidates(matrix_df, ratings_df, best=1, decimals=6, sums=sums)
    top_per_user = scored_df.filter("rating IS NULL").groupBy("user_id")
    top_per_user = top_per_user.agg(
        F.expr("min(struct(-round(score, 6), item_id, score, reach)) AS best")
    )
    assert dict(scored_df.dtypes)["reach"] == "bigint"
    assert_rows_equal(
        top_per_user.select("user_id", "best.item_id", "best.score", "best.reach"),
        [(1, "i00", 2.0, 3), (2, "a", -0.99, 1)],
    )


def test_large_decimal_scores_are_exact(layout, spark):
    cells = [("p", "a", 3), ("q", "b", 1), ("q", "c", 1)]
    matrix_df = table(spark, "item_a string, item_b string, cnt bigint", cells)
    large_rating = 10**20
    rows = [(1, "a", "0.10"), (1, "b", "0.10"), (1, "c", "0.20")]
    rows += [
        (2, "a", f"{large_rating}"),
        (2, "b", f"{large_rating}.01"),
        (2, "c", f"{2 * large_rating}"),
    ]
    schema = "user_id int, item_id string, rating decimal(38, 2)"
    ratings_df = table(
        spark, schema, [(user, item, Decimal(value)) for user, item, value in rows]
    )

    expected = [(1, "p", "0.30"), (1, "q", "0.30")]
    expected += [(2, "p", f"{3 * large_rating}.00"), (2, "q", f"{3 * large_rating}.01")]
    scored_df = score_candidates(matrix_df, ratings_df).filter("rating IS NULL")
    assert_rows_equal(
        scored_df.selectExpr("user_id", "item_id", "string(score)"), expected
    )
    picks_df = select_picks(score_candidates(matrix_df, ratings_df, best=1))
    assert_rows_equal(picks_df, [(1, "p", None), (2, "q", None)])


def test_rating_replication_is_bounded_by_matrix_column_length(spark):
    catalog = [f"i{n}" for n in range(500)]
    cells = [cell for i in catalog for cell in ((i, "best"), ("best", i), (i, i))]
    matrix_df = table(spark, "item_a string, item_b string", cells)
    ratings_df = make_feed_df(
        spark, [(1, item, 1.0) for item in ("best", "unknown", *catalog)]
    )
    replicated_df = StripeIndex(matrix_df, TileGrid(1, 50, 200, routed=True)).copy(
        ratings_df, "user_id"
    )
    replica_counts = Counter(row.item_id for row in replicated_df.collect())
    assert (
        replica_counts.pop("best"),
        replica_counts.pop("unknown"),
        max(replica_counts.values()),
    ) == (50, 1, 2)


def test_tile_count_can_exceed_32_bits(monkeypatch, spark):
    grid = TileGrid(2**20, 2**20, user_ratings=100, routed=True)
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(scoring, "choose_grid", lambda *args: grid)
    monkeypatch.setattr(blocked_product, "MAX_TASKS", 1)
    rows = parse_rating_triples("1,a,5 2,a,3 2,b,4 3,b,2 3,c,1")
    assert_rows_equal(recommend(make_feed_df(spark, rows)), brute_force.picks(rows))


items = st.sampled_from(brute_force.EDGE_CASE_ITEMS)
numbers = st.integers(-2, 3).map(float)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    cells=st.dictionaries(st.tuples(items, items), numbers, max_size=60),
    rated=st.dictionaries(st.tuples(st.integers(0, 6), items), numbers, max_size=25),
    best=st.none() | st.integers(1, 3),
    batch_terms=st.sampled_from([1, 10, 1000]),
    dense_ratio=st.sampled_from([0, 1000]),
)
def test_single_tile_matches_brute_force(cells, rated, best, batch_terms, dense_ratio):
    scores = defaultdict(float)
    for (user, item), rating in rated.items():
        for (a, b), count in cells.items():
            if b == item:
                scores[user, a] += count * rating
    expected = [(*pair, scores.get(pair), rating) for pair, rating in rated.items()]
    for user in {user for user, _ in rated}:
        unrated = sorted(
            (-s, a) for (u, a), s in scores.items() if u == user and (u, a) not in rated
        )
        expected += [
            (user, item, -neg_score, None) for neg_score, item in unrated[:best]
        ]

    string_type = pa.string()
    int_type = pa.int64()
    float_type = pa.float64()
    columns = pa.Table.from_pylist(
        [
            {"item_a": a, "item_b": b, "stripe": 0, "score": n}
            for (a, b), n in cells.items()
        ],
        pa.schema(
            {
                "item_a": string_type,
                "item_b": string_type,
                "stripe": int_type,
                "score": float_type,
            }
        ),
    )
    ratings = pa.Table.from_pylist(
        [
            {"user_id": u, "item_id": i, "score": r, "rating": r}
            for (u, i), r in rated.items()
        ],
        pa.schema(
            {
                "user_id": int_type,
                "item_id": string_type,
                "score": float_type,
                "rating": float_type,
            }
        ),
    )
    requests = pa.Table.from_pylist(
        [
            {"item_b": item, "stripe": 0, "block": 0}
            for item in {item for _, item in rated}
        ],
        pa.schema({"item_b": string_type, "stripe": int_type, "block": int_type}),
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tile_product, "BATCH_TERMS", batch_terms)
        patch.setattr(tile_product, "DENSE_RATIO", dense_ratio)
        packed = tile_product.pack_columns(columns, requests, ["score"])
        assert_rows_equal(
            tile_product.multiply_tile(ratings, packed, ["score"], best, None), expected
        )


def make_product_size(
    n_items: int, typical_bytes: int, bestseller_bytes: int
) -> ProductSize:
    typical_bucket = ColumnBucket(
        n_items, 15, typical_bytes / 30, n_items * typical_bytes, typical_bytes
    )
    bestseller_bucket = ColumnBucket(
        1, n_items * 5, bestseller_bytes / 30, bestseller_bytes, bestseller_bytes
    )
    return ProductSize(
        [typical_bucket, bestseller_bucket], 0, n_items * 20, n_items * 20 * 100, 0
    )


@pytest.mark.parametrize(
    "column", [1_200, 40_000, 10**9], ids=["sparse", "dense", "bestseller"]
)
@pytest.mark.parametrize("n_items", [10**4, 10**7, 10**10])
@pytest.mark.parametrize("best", [None, 10])
def test_tile_size_is_bounded_at_any_scale(best, n_items, column):
    size = make_product_size(n_items, min(column, 40_000), column)
    grid = choose_grid(size, best, tasks=4000)
    assert grid.tiles >= 4000 and grid.user_ratings >= 100
    replicated_bytes = sum(
        c.total_bytes * min(c.raters, grid.blocks) for c in size.columns
    )
    assert replicated_bytes / grid.tiles <= TILE_BYTES
    assert size.rating_bytes / grid.blocks <= TILE_BYTES
    assert (
        best
        or sum(c.total_bytes * c.raters for c in size.columns) / grid.tiles
        <= TILE_BYTES
    )


@pytest.mark.parametrize("column", [10**8, 10**9, 10**11])
def test_single_skewed_column_does_not_over_replicate_ratings(column):
    grid = choose_grid(make_product_size(10**9, 1_200, column), 1, tasks=4000)
    assert grid.stripes <= 20 + 2 * column / TILE_BYTES
    assert grid.routed or grid.stripes <= 44
