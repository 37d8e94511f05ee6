import math
import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from pairpick.approx import similar_sets
from pairpick.approx.pruning import approx_try_pick, frequent_pairs, pruned_try_picks
from pairpick.approx.similar_sets import similar_items, similar_users
from pairpick.approx.sketches import (
    estimate_reach,
    build_reach_sketches,
    score_quantiles,
)
from pairpick.operators.cooccurrence import count_pairs
from pairpick.operators.ratings import materialize_aggregated_ratings
from tests import brute_force
from tests.brute_force import EDGE_CASE_ROWS, jaccard
from tests.support import assert_rows_equal, make_feed_df, collect_sorted_rows, table


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [("x", "tea"), ("y", "tea"), ("7", None)]
    return table(spark, "item_id string, category string", rows)


def test_reach_estimate_is_within_tolerance_at_every_level(spark, catalog):
    rows = [(user, "x", 1.0) for user in range(20_000)] * 2
    rows += [(user, "y", 1.0) for user in range(15_000, 30_000)] + EDGE_CASE_ROWS
    users_by_group = defaultdict(list)
    for user, item, _ in brute_force.filter_valid_rows(rows):
        category = "tea" if item in ("x", "y") else "unknown"
        for group in (("item", item), ("category", category), ("all", "all")):
            users_by_group[group].append(user)

    actual = collect_sorted_rows(
        estimate_reach(build_reach_sketches(make_feed_df(spark, rows)), catalog)
    )
    assert {row[:2]: row[2] for row in actual} == {
        group: len(users) for group, users in users_by_group.items()
    }
    for level, name, _, n_users in actual:
        assert n_users == pytest.approx(len(set(users_by_group[level, name])), rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, catalog):
    rng = random.Random(5)
    tea_scores = [round(rng.expovariate(0.1), 2) for _ in range(20_000)]
    scores = {"tea": tea_scores, "unknown": [3.0, -1.0]}
    rows = [("x", value) for value in tea_scores] + [("7", 3.0), ("unlisted", -1.0)]
    rows += [("x", invalid_score) for invalid_score in (None, math.nan, math.inf)]
    actual = collect_sorted_rows(
        score_quantiles(table(spark, "item_id string, score double", rows), catalog)
    )

    assert {row[:2] for row in actual} == {
        (c, pct) for c in scores for pct in (10, 50, 90, 99)
    }
    for category, pct, n_scores, score in actual:
        assert n_scores == len(scores[category]) and score in scores[category]
        assert (
            100 * sum(value < score for value in scores[category]) / n_scores
            <= pct + 0.5
        )
        assert (
            100 * sum(value <= score for value in scores[category]) / n_scores
            >= pct - 0.5
        )


@pytest.mark.parametrize("share", [0.002, 0.03])
def test_frequent_pairs_match_exact_heavy_hitters(shop, shop_rows, share):
    pair_counts = {
        (a, b): count
        for (a, b), count in brute_force.matrix(shop_rows).items()
        if a < b
    }
    heavy_hitters = {
        pair: count
        for pair, count in pair_counts.items()
        if count >= share * sum(pair_counts.values())
    }
    assert 0 < len(heavy_hitters) < len(pair_counts)
    assert_rows_equal(
        frequent_pairs(shop, share), brute_force.flatten_to_rows(heavy_hitters)
    )


def test_frequent_pairs_is_empty_without_cooccurrences(spark):
    assert_rows_equal(frequent_pairs(make_feed_df(spark, EDGE_CASE_ROWS)), [])


def test_similar_items_has_no_false_positives_and_high_recall(spark, shop_rows):
    rows = shop_rows + [(800, f"only-mine-{n}", 1.0) for n in range(4)]
    raters = brute_force.users_by_item(rows)
    similarities = {
        (a, b): jaccard(raters[a], raters[b])
        for a, b in combinations(sorted(raters), 2)
    }
    expected = {
        (*pair, similarity)
        for pair, similarity in similarities.items()
        if similarity >= 0.3
    }

    actual = collect_sorted_rows(similar_items(make_feed_df(spark, rows)))
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected)
    assert {row for row in expected if row[2] == 1} <= set(actual) <= expected


def test_similar_users_returns_up_to_five_matches_per_user(spark):
    skewed_rows = [
        (u, item, 1.0) for u in range(2000, 2300) for item in ("b0", "b1", f"own-{u}")
    ]
    rows = brute_force.generate_ratings(seed=2, users=200, rows=1400) + skewed_rows
    item_sets = {
        u: items
        for u, items in brute_force.items_by_user(rows).items()
        if len(items) >= 3
    }
    similarities = (
        (u, v, jaccard(item_sets[u], item_sets[v]))
        for u, v in permutations(item_sets, 2)
    )
    true_matches = {match for match in similarities if match[2] >= 0.5}

    actual = collect_sorted_rows(similar_users(make_feed_df(spark, rows)))
    assert len(set(actual)) == len(actual) and set(actual) <= true_matches
    match_counts = Counter(user for user, _, _ in true_matches)
    assert Counter(user for user, _, _ in actual) == {
        u: min(n, 5) for u, n in match_counts.items()
    }


def test_comparisons_scale_linearly_with_many_unmatched_users(spark, monkeypatch):
    generate_candidates = similar_sets._meetings
    comparisons = Counter()
    for n_users in (2000, 4000):

        def generate_candidates_spy(*args, n_users=n_users):
            candidates_df = generate_candidates(*args)
            comparisons[n_users] += candidates_df.count()
            return candidates_df

        monkeypatch.setattr(similar_sets, "_meetings", generate_candidates_spy)
        rows = [
            (u, item, 1.0) for u in range(n_users) for item in ("b0", "b1", f"own-{u}")
        ]
        rows += [(u, f"also-{u}", 1.0) for u in range(n_users) if u % 4]
        assert similar_users(make_feed_df(spark, rows)).count() == 5 * n_users / 4
    assert comparisons[4000] < 2.5 * comparisons[2000] and comparisons[4000] < 20 * 4000


def test_pruned_picks_have_valid_bounds_and_are_near_optimal(spark, shop_rows):
    rows = shop_rows + [(4, "b0", -3.0), (7, "b1", -2.0)]
    scores = brute_force.scores(rows)
    latest_ratings = brute_force.latest(rows)
    unrated_scores = {
        pair: score for pair, score in scores.items() if pair not in latest_ratings
    }
    best_scores = defaultdict(float)
    for (user, _), score in unrated_scores.items():
        best_scores[user] = max(best_scores[user], score)

    aggregated_df = materialize_aggregated_ratings(make_feed_df(spark, rows))
    for user, item, lower_bound, upper_bound in collect_sorted_rows(
        pruned_try_picks(count_pairs(aggregated_df), aggregated_df, 3)
    ):
        assert best_scores[user] <= upper_bound and (
            item is None or lower_bound <= unrated_scores[user, item]
        )

    picks = collect_sorted_rows(
        approx_try_pick(make_feed_df(spark, rows), neighbours=3)
    )
    assert sorted(user for user, _ in picks) == sorted(brute_force.items_by_user(rows))
    assert all(item is None or (user, item) in unrated_scores for user, item in picks)
    assert all(
        unrated_scores[user, item] >= 0.9 * best_scores[user]
        for user, item in picks
        if best_scores[user] > 0
    )
