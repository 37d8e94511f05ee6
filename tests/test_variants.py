"""Compare each recommender variant against a brute-force reference on a small edge-case dataset."""

import math
import random
from collections import Counter
from itertools import cycle, product

import pytest

from pairpick.graph.groups import item_communities
from pairpick.operators.allocation import allocate_try_picks
from pairpick.operators.ratings import explode_user_vectors
from pairpick.plans import lists, saved_model, weighted
from pairpick.plans.recommend import recommend_available_items, recommend_distinct_users
from pairpick.plans.reconcile import reconcile_saved_scores
from pairpick.sources.text_readers import SKIP
from tests import brute_force
from tests.brute_force import (
    best,
    candidate_scores,
    drop_diagonal,
    flatten_to_rows,
    latest,
    matrix,
    shared_raters,
)
from tests.support import (
    assert_rows_equal,
    make_feed_df,
    table,
    parse_rating_triples,
    write_lines,
)

MATRIX_SCHEMA = "item_a string, item_b string, cnt bigint"


def test_distinct_user_model_ignores_duplicates(shop, shop_rows):
    expected = brute_force.picks(shop_rows, cells=shared_raters(shop_rows))
    assert expected != brute_force.picks(shop_rows)
    assert_rows_equal(recommend_distinct_users(shop.union(shop)), expected)


def test_all_items_contribute_to_scores_but_only_available_items_are_picked(
    spark, shop, shop_rows
):
    items = sorted(brute_force.users_by_item(shop_rows))[1:]
    availability = cycle([True, False, True, None])
    catalog_rows = [
        (item, f" {item}'s", available) for item, available in zip(items, availability)
    ]
    titles = {item: title for item, title, available in catalog_rows if available}
    cells = {
        (a, b): count for (a, b), count in matrix(shop_rows).items() if a in titles
    }
    expected = [
        (
            user,
            try_item,
            titles.get(try_item),
            buy_again_item,
            titles.get(buy_again_item),
        )
        for user, try_item, buy_again_item in brute_force.picks(shop_rows, cells=cells)
    ]
    catalog_df = table(
        spark, "item_id string, title string, available boolean", catalog_rows
    )
    assert_rows_equal(recommend_available_items(shop, catalog_df), expected)


def test_top_n_items_per_user_and_users_per_item(shop, shop_rows):
    scores = candidate_scores(shop_rows)
    assert_rows_equal(lists.recommend_top_n(shop), best(scores, 10))
    scores_by_item = {(item, user): score for (user, item), score in scores.items()}
    assert_rows_equal(lists.item_audience(shop, n=12), best(scores_by_item, 12))


def test_short_lists_are_filled_with_popular_items(shop, shop_rows):
    raters = brute_force.users_by_item(shop_rows)
    rated_items = brute_force.items_by_user(shop_rows)
    popular_items = sorted(raters, key=lambda item: (-len(raters[item]), item))
    model_recs = best(candidate_scores(shop_rows), 10)
    expected = []
    for user in {row[0] for row in shop_rows} - {None}:
        recs = {
            item: "model" for rec_user, _, item, _ in model_recs if rec_user == user
        }
        recs |= {
            item: "popular"
            for item in popular_items
            if item not in {*recs, *rated_items[user]}
        }
        expected += [(user, rank, *rec) for rank, rec in enumerate(recs.items(), 1)][
            :10
        ]
    assert_rows_equal(lists.recommend_with_fallback(shop), expected)


def test_pick_explanation_lists_largest_score_terms(shop, shop_rows):
    cells = matrix(shop_rows)
    top_picks = {
        user: (item, score)
        for user, _, item, score in best(candidate_scores(shop_rows), 1)
    }
    terms = {
        (user, rated_item): cells[top_picks[user][0], rated_item] * rating
        for (user, rated_item), rating in latest(shop_rows).items()
        if user in top_picks and cells[top_picks[user][0], rated_item]
    }
    expected = [
        (user, rank, *top_picks[user], rated_item, term)
        for user, rank, rated_item, term in best(terms, 3)
    ]
    assert_rows_equal(lists.explain_try_pick(shop), expected)


def test_cosine_neighbours_are_pruned_per_rated_item(shop, shop_rows):
    counts = shared_raters(shop_rows)
    cosines = {
        (b, a): counts[a, b] / math.sqrt(counts[a, a] * counts[b, b])
        for a, b in drop_diagonal(counts)
    }
    top_neighbours = {(a, b): cosine for b, _, a, cosine in best(cosines, 4)}
    expected = best(candidate_scores(shop_rows, top_neighbours), 10)
    assert_rows_equal(weighted.recommend_pruned_cosine(shop, neighbours=4), expected)


def test_time_decay_uses_latest_rating_day(shop, shop_rows):
    today = max(row[3] for row in shop_rows)
    last_day = Counter()
    for row in shop_rows:
        if brute_force.filter_valid_rows([row]):
            last_day[row[:2]] = max(last_day[row[:2]], row[3])
    decayed_ratings = {
        p: r * 0.5 ** ((today - last_day[p]) / 30) for p, r in latest(shop_rows).items()
    }
    top_picks = best(
        candidate_scores(flatten_to_rows(decayed_ratings), matrix(shop_rows)),
        1,
        decimals=6,
    )
    expected = [(user, item, score) for user, _, item, score in top_picks]
    assert_rows_equal(weighted.recommend_time_decay(shop), expected)


def test_prediction_is_weighted_mean_of_users_other_ratings(spark):
    ratings_df = make_feed_df(
        spark, parse_rating_triples("1,a,5 1,b,2 1,c,1 2,a,1 2,a,3 2,x,4 3,b,1 3,x,1")
    )
    targets_df = table(
        spark, "user_id long, item_id string", [(1, "x"), (1, "a"), (1, "?"), (9, "a")]
    )
    expected = [
        (1, "x", 2, 4.0),
        (1, "a", 2, 1.5),
        (1, "?", 0, None),
        (9, "a", 0, None),
    ]
    assert_rows_equal(weighted.predict_ratings(ratings_df, targets_df), expected)


def test_predictions_match_for_history_and_matrix_row_scans(spark, shop, shop_rows):
    latest_ratings = latest(shop_rows)
    cells = matrix(shop_rows)
    expected = []
    for user, item in product(*map(set, zip(*latest_ratings))):
        terms = [
            (cells.get((item, b)), r)
            for (u, b), r in latest_ratings.items()
            if u == user and b != item
        ]
        terms = [(cnt, rating) for cnt, rating in terms if cnt]
        mean = (
            sum(c * r for c, r in terms) / sum(c for c, _ in terms) if terms else None
        )
        expected.append((user, item, len(terms), mean))
    targets_df = table(
        spark, "user_id long, item_id string", [row[:2] for row in expected]
    )
    assert_rows_equal(weighted.predict_ratings(shop, targets_df), expected)


def test_rebuild_overwrites_saved_model(spark, tmp_path, shop, shop_rows):
    saved_model.build_cooccurrence_model(
        make_feed_df(spark, parse_rating_triples("1,old,1")), str(tmp_path)
    )
    assert_rows_equal(
        saved_model.build_cooccurrence_model(shop, str(tmp_path)),
        flatten_to_rows(matrix(shop_rows)),
    )
    histories_df = spark.read.parquet(str(tmp_path / "histories"))
    assert_rows_equal(
        explode_user_vectors(histories_df), brute_force.filter_valid_rows(shop_rows)
    )


def test_saved_matrix_is_used_as_is(spark, tmp_path):
    # The last line of each file is deliberately malformed.
    matrix_path = write_lines(
        tmp_path / "m", ["x:a\t9", "x:a\t1", "y:a,2", "b:a\t1", "z:b\t-1", "w:a"]
    )
    lines = ["1,a,1", "01,a,5", "1,b,2", "2,b,1", "3,unknown,5", "4,a"]
    ratings_path = write_lines(tmp_path / "r", lines)
    picks_df = saved_model.recommend_from_saved_model(
        spark, matrix_path, ratings_path, str(tmp_path / "p"), SKIP
    )
    assert_rows_equal(picks_df, [(1, "y", "b"), (2, None, None), (3, None, None)])


def test_communities_match_synchronous_weighted_label_propagation(shop, shop_rows):
    edges = drop_diagonal(shared_raters(shop_rows))
    labels = {item: item for item in brute_force.users_by_item(shop_rows)}
    for _ in range(3):
        votes = Counter({(item, label): 0 for item, label in labels.items()})
        votes.update(
            {(item, labels[item]): weight for item, _, _, weight in best(edges, 1)}
        )
        for (item, neighbour), weight in edges.items():
            votes[item, labels[neighbour]] += weight
        labels = {item: label for item, _, label, _ in best(votes, 1)}
    community_sizes = Counter(labels.values())
    expected = [(item, label, community_sizes[label]) for item, label in labels.items()]
    assert_rows_equal(item_communities(shop, passes=3), expected)


@pytest.mark.parametrize("quota", [2, 1000])
def test_allocation_matches_sequential_greedy_assignment(spark, quota):
    rng = random.Random(2)
    values = [None, math.nan, -1.0, -0.0, 0.0, 1.0, 2.0, 2.0, 3.0, math.inf]
    items = [*brute_force.EDGE_CASE_ITEMS, *"defghijk"]
    scores = {
        (u, i): rng.choice(values) for u in range(60) for i in rng.sample(items, 3)
    }
    rated_pairs = rng.sample(sorted(scores), 20)
    eligible = {
        p: s
        for p, s in scores.items()
        if p not in rated_pairs and s is not None and s > -1
    }
    assignments = dict.fromkeys((user for user, _ in eligible), (None, None))
    quota_used = Counter()
    for user, item in sorted(eligible, key=lambda pair: (-eligible[pair], pair)):
        if assignments[user] == (None, None) and quota_used[item] < quota:
            assignments[user] = (item, eligible[user, item])
            quota_used[item] += 1

    scores_df = table(
        spark, "user_id bigint, item_id string, score double", flatten_to_rows(scores)
    )
    result_df = allocate_try_picks(
        scores_df, make_feed_df(spark, [(*pair, 1.0) for pair in rated_pairs]), quota
    )
    assert_rows_equal(
        result_df, [(user, *assignment) for user, assignment in assignments.items()]
    )


def test_reconciliation_reports_only_true_mismatches(spark, tmp_path):
    ratings_path = write_lines(
        tmp_path / "r", ["1,a,9", "01,a,2", "1,b,0", "2,b,-1", "2,c:d,5"]
    )
    # The last line is deliberately truncated.
    lines = ["1:a\t7", "01:a\t8.000000001", "1:b,4.1", "2:a\t-2e0", "3:a\t0", "2:b"]
    expected = [(1, "b", "differs", 4.1, 4.0), (2, "b", "not_saved", None, -2.0)]
    expected += [(3, "a", "only_saved", 0.0, None)]
    scores_path = write_lines(tmp_path / "s", lines)
    assert_rows_equal(
        reconcile_saved_scores(spark, scores_path, ratings_path, SKIP), expected
    )
