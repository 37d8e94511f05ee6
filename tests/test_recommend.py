import math

import pytest

from pairpick.operators.cooccurrence import cooccurrence, item_pairs
from pairpick.operators.popularity import get_popular_unrated_items
from pairpick.operators.ratings import (
    InvalidRatingError,
    get_latest_ratings,
    materialize_aggregated_ratings,
    build_user_vectors,
    explode_user_vectors,
)
from pairpick.operators.selection import (
    filter_above_floor,
    pick_buy_again,
    pick_try,
    select_recommendations,
)
from pairpick.plans.recommend import recommend
from pairpick.schemas import SchemaError
from tests import brute_force
from tests.brute_force import flatten_to_rows
from tests.support import (
    assert_rows_equal,
    make_feed_df,
    collect_sorted_rows,
    table,
    parse_rating_triples,
)

SCORES_SCHEMA = "user_id bigint, item_id string, score double"

WORKED_EXAMPLES = {
    "own rating outranks score": (
        """1,101,5.0 1,102,4.5 1,103,3.5  2,101,3.0 2,102,4.0 2,104,4.0  3,101,2.0 3,103,5.0
        3,105,1.5  4,101,4.0 4,102,1.0 4,103,2.5 4,104,4.5  5,100,3.0 5,104,3.0  10,107,2.0""",
        [
            (1, "104", "101"),
            (2, "103", "102"),
            (3, "102", "103"),
            (4, "105", "104"),
            (5, "101", "104"),
            (10, None, "107"),
        ],
    ),
    "the last of repeated ratings counts": (
        "1,101,5.0 1,101,2.0 1,102,3.0 2,102,4.0",
        [(1, None, "102"), (2, "101", "102")],
    ),
    "ties go to the smallest id": (
        "1,101,4.0 2,101,3.0 2,102,5.0 2,103,5.0",
        [(1, "102", "101"), (2, None, "102")],
    ),
    "zero is a rating and the floor is exclusive": (
        "1,101,-2.0 2,101,0.0 3,101,-0.5 4,101,1.0 4,102,2.0 5,101,-1.0",
        [
            (1, None, None),
            (2, "102", "101"),
            (3, "102", "101"),
            (4, None, "102"),
            (5, None, None),
        ],
    ),
    "no ratings": ("", []),
}


@pytest.mark.parametrize(
    ("lines", "picks"), WORKED_EXAMPLES.values(), ids=WORKED_EXAMPLES
)
def test_worked_example(spark, lines, picks):
    assert_rows_equal(
        recommend(make_feed_df(spark, parse_rating_triples(lines))), picks
    )


@pytest.mark.parametrize("floor", [-1.0, 4.0, None])
def test_recommendations_match_brute_force_in_any_row_order(shop, shop_rows, floor):
    expected = brute_force.picks(shop_rows, -math.inf if floor is None else floor)
    assert_rows_equal(recommend(shop.repartition(5), floor), expected)


def test_strict_mode_error_includes_invalid_row(spark):
    with pytest.raises(InvalidRatingError, match="nan"):
        recommend(make_feed_df(spark, [(1, "a", 1.0), (1, "b", math.nan)]), strict=True)


def test_schema_error_lists_all_invalid_columns(spark):
    with pytest.raises(
        SchemaError, match="item_id is missing; column rating is string"
    ):
        recommend(table(spark, "user_id int, rating string", []))


def test_cooccurrence_counts_every_pair_of_rows(shop, shop_rows):
    expected = flatten_to_rows(brute_force.matrix(shop_rows))
    assert_rows_equal(cooccurrence(shop), expected)
    assert_rows_equal(item_pairs(shop).groupBy("item_a", "item_b").count(), expected)


def test_latest_rating_breaks_ties_by_value_and_is_idempotent(spark):
    rows = [(1, "a", 5.0, 1), (1, "a", 2.0, 2), (1, "a", 3.0, 2), (1, "a", math.nan, 3)]
    ratings_df = table(
        spark, "user_id int, item_id string, rating double, seq int", rows
    )
    assert_rows_equal(
        get_latest_ratings(get_latest_ratings(ratings_df)), [(1, "a", 3.0, 2)]
    )
    assert_rows_equal(get_latest_ratings(ratings_df.drop("seq")), [(1, "a", 5.0)])


def test_user_vectors_split_long_histories_into_bounded_chunks(shop, shop_rows):
    vectors_df = build_user_vectors(shop, max_entries=7)
    chunks = [
        items
        for _, items in sorted(
            row[1:] for row in collect_sorted_rows(vectors_df) if row[0] == 0
        )
    ]
    assert {len(items) for items in chunks[:-1]} == {7}
    entries = [
        (0, entry["item_id"], entry["rating"]) for items in chunks for entry in items
    ]
    assert entries == sorted(
        row for row in brute_force.filter_valid_rows(shop_rows) if row[0] == 0
    )
    assert_rows_equal(
        explode_user_vectors(vectors_df), brute_force.filter_valid_rows(shop_rows)
    )


def test_selection_handles_null_nan_and_infinite_scores(spark):
    item_scores = {
        "a": None,
        "b": math.nan,
        "c": -math.inf,
        "d": -1.0,
        "e": -0.5,
        "f": math.inf,
    }
    scores_df = table(
        spark,
        SCORES_SCHEMA,
        [(user, *pair) for user in (1, 2) for pair in item_scores.items()],
    )
    ratings_df = make_feed_df(
        spark, parse_rating_triples("1,a,5 1,b,4 1,c,4 1,f,0 1,unscored,5 3,a,5")
    )

    assert {row[1] for row in collect_sorted_rows(filter_above_floor(scores_df))} == {
        "e",
        "f",
    }
    assert_rows_equal(
        pick_try(scores_df, ratings_df), [(1, "e", -0.5), (2, "f", math.inf)]
    )
    assert_rows_equal(pick_buy_again(scores_df, ratings_df), [(1, "c", 4.0, -math.inf)])
    assert_rows_equal(
        select_recommendations(scores_df, ratings_df),
        [(1, "e", "c"), (2, "f", None), (3, None, None)],
    )


def test_positive_and_negative_zero_scores_tie(spark):
    scores_df = table(
        spark,
        SCORES_SCHEMA,
        [(1, "a", -0.0), (1, "b", 0.0), (2, "a", 0.0), (2, "b", -0.0)],
    )
    assert_rows_equal(
        pick_try(scores_df, make_feed_df(spark, [])).drop("score"), [(1, "a"), (2, "a")]
    )
    assert_rows_equal(
        select_recommendations(scores_df, make_feed_df(spark, [])),
        [(1, "a", None), (2, "a", None)],
    )


def test_seeded_tie_breaking_is_uniform_and_deterministic(spark):
    candidates = [("a", 2.0), ("b", 2.0), ("c", 1.0)]
    scores_df = table(
        spark,
        SCORES_SCHEMA,
        [(user, *candidate) for user in range(600) for candidate in candidates],
    )
    empty_ratings_df = make_feed_df(spark, [])
    picks = collect_sorted_rows(
        pick_try(scores_df, empty_ratings_df, seed=42).drop("score")
    )

    assert {item for _, item in picks} == {"a", "b"}
    assert 0.4 <= sum(item == "a" for _, item in picks) / 600 <= 0.6
    assert (
        collect_sorted_rows(
            pick_try(scores_df, empty_ratings_df, seed=43).drop("score")
        )
        != picks
    )
    recommendations_df = select_recommendations(
        scores_df.repartition(7), empty_ratings_df, seed=42
    )
    assert_rows_equal(recommendations_df.drop("buy_again_item"), picks)


def test_popular_unrated_items_handle_long_user_history(spark, shop, shop_rows):
    raters = brute_force.users_by_item(shop_rows)
    rated_items = brute_force.items_by_user(shop_rows)
    popular_items = sorted(raters, key=lambda item: (-len(raters[item]), item))
    users = [*rated_items, 12345]
    expected = [
        (user, rank, item)
        for user in users
        for rank, item in enumerate(
            [i for i in popular_items if i not in rated_items[user]][:25], 1
        )
    ]
    users_df = table(spark, "user_id bigint", [(user,) for user in users])
    assert_rows_equal(
        get_popular_unrated_items(materialize_aggregated_ratings(shop), users_df, 25),
        expected,
    )
