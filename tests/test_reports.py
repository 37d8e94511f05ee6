"""Test each report against a pure-Python reference implementation or a hand-computed example."""

import datetime
import math
from collections import Counter
from itertools import pairwise
from statistics import mean, median
from types import SimpleNamespace

import pytest

from pairpick.analytics import evaluation, quality, sequences, similarity
from pairpick.schemas import RATING_FEED_SCHEMA
from tests import brute_force
from tests.brute_force import (
    best,
    candidate_scores,
    drop_diagonal,
    latest,
    matrix,
    shared_raters,
    filter_valid_rows,
)
from tests.support import START, assert_rows_equal, make_feed_df, table


def row_totals(cells: dict) -> Counter:
    totals = Counter()
    for (a, _), value in cells.items():
        totals[a] += value
    return totals


@pytest.fixture(scope="module")
def split(shop_rows):
    """Split ratings into training data and each user's held-out items from the last two weeks."""
    cutoff = max(row[3] for row in shop_rows) - 14
    training = [row for row in shop_rows if row[3] <= cutoff]
    holdout_items = brute_force.items_by_user(
        [row for row in shop_rows if row[3] > cutoff]
    )
    training_items = brute_force.items_by_user(training)
    return SimpleNamespace(
        training=training, own=dict(training_items), later=dict(holdout_items)
    )


def test_related_item_share_is_normalized_by_full_row_total(shop, shop_rows):
    cells = drop_diagonal(matrix(shop_rows))
    expected = [(*row, row[3] / row_totals(cells)[row[0]]) for row in best(cells, 10)]
    assert_rows_equal(similarity.related_items(shop), expected)


def test_similarity_and_significance_count_distinct_users(spark):
    rows = brute_force.generate_ratings(users=120, rows=900)
    counts = shared_raters(rows)
    n_users = len(brute_force.items_by_user(rows))
    similar, significant = [], []
    for (a, b), n_both in (
        (pair, n_both) for pair, n_both in counts.items() if pair[0] < pair[1]
    ):
        n_a, n_b = counts[a, a], counts[b, b]
        lift = n_both * n_users / (n_a * n_b)
        similar.append(
            (
                a,
                b,
                n_both,
                n_both / math.sqrt(n_a * n_b),
                n_both / (n_a + n_b - n_both),
                lift,
            )
        )
        observed = [n_both, n_a - n_both, n_b - n_both, n_users - n_a - n_b + n_both]
        expected = [
            p * q / n_users for p in (n_a, n_users - n_a) for q in (n_b, n_users - n_b)
        ]
        llr = 2 * sum(o * math.log(o / e) for o, e in zip(observed, expected) if o)
        significant += [(a, b, n_both, llr)] * (lift > 1 and llr >= 10.83)
    assert 0 < len(significant) < len(similar)
    assert_rows_equal(similarity.item_similarity(make_feed_df(spark, rows)), similar)
    assert_rows_equal(
        similarity.significant_item_pairs(make_feed_df(spark, rows)), significant
    )


def test_bought_together_counts_distinct_orders_including_single_item_orders(spark):
    order_lines = [
        (1, 10),
        (1, 10),
        (1, 9),
        (2, 10),
        (2, None),
        *((3, item) for item in range(4, 11)),
    ]
    counts = shared_raters([(*line, 1.0) for line in order_lines])
    expected = [
        (*row, row[3] / counts[row[0], row[0]])
        for row in best(drop_diagonal(counts), 5)
    ]
    assert (10, 1, 9, 2, 2 / 3) in expected
    orders_df = table(spark, "order_id bigint, item_id bigint", order_lines)
    assert_rows_equal(similarity.bought_together(orders_df), expected)


def test_capped_histories_keep_most_recent_items(shop, shop_rows):
    latest_seqs = {row[:2]: seq for seq, row in enumerate(filter_valid_rows(shop_rows))}
    recent_rows = [(user, item, 1.0) for user, _, item, _ in best(latest_seqs, 3)]
    assert_rows_equal(
        sequences.cooccurrence_capped_histories(shop, 3),
        brute_force.flatten_to_rows(matrix(recent_rows)),
    )


def test_transitions_use_event_time_order_and_exclude_self_transitions(shop, shop_rows):
    events = sorted(
        (row for row in shop_rows if filter_valid_rows([row])),
        key=lambda row: (row[0], row[3]),
    )
    transitions = drop_diagonal(
        Counter((a[1], b[1]) for a, b in pairwise(events) if a[0] == b[0])
    )
    expected = [
        (a, b, count, count / row_totals(transitions)[a])
        for (a, b), count in transitions.items()
    ]
    assert_rows_equal(sequences.next_item_transitions(shop), expected)


def test_load_profile_counts_rows_per_quality_category(spark):
    first_day = START.date()
    second_day = START.date() + datetime.timedelta(1)
    rows = [(1, 1, "a", math.nan, None, first_day)] * 2 + [
        (2, None, "a", 10.0, START, first_day)
    ]
    rows += [(3, 1, "a", 0.5, START, second_day)]
    rows += [(4, 2, "a", 0.0, START + datetime.timedelta(1), second_day)]
    expected = [(first_day, 3, 1, 3, 1, 0, 1, 1), (second_day, 2, 0, 0, 1, 1, 2, 1)]
    assert_rows_equal(
        quality.profile_rating_loads(table(spark, RATING_FEED_SCHEMA, rows)), expected
    )


def test_inflating_users_are_ranked_by_excess_pairs_from_duplicates(shop, shop_rows):
    row_counts = Counter(row[0] for row in filter_valid_rows(shop_rows))
    rated_items = brute_force.items_by_user(shop_rows)
    excess_pairs = {
        (None, user): n**2 - len(rated_items[user]) ** 2
        for user, n in row_counts.items()
    }
    total = matrix(shop_rows).total()
    expected = [
        (
            rank,
            user,
            row_counts[user],
            len(rated_items[user]),
            n_excess,
            row_counts[user] ** 2 / total,
        )
        for _, rank, user, n_excess in best(excess_pairs, 100)
        if n_excess
    ]
    assert_rows_equal(quality.matrix_inflating_users(shop), expected)


def test_run_sizes_and_summaries_per_item(shop, shop_rows):
    cells = matrix(shop_rows)
    latest_ratings = latest(shop_rows)
    rating_counts = Counter(row[:2] for row in filter_valid_rows(shop_rows))
    column_sizes = Counter(b for _, b in cells)
    total_products = sum(column_sizes[item] for _, item in latest_ratings)
    sizes, summaries = [], []
    for item, users in brute_force.users_by_item(shop_rows).items():
        n_products = len(users) * column_sizes[item]
        n_pairs = row_totals(cells)[item]
        sizes.append(
            (
                item,
                len(users),
                column_sizes[item],
                n_pairs,
                n_products,
                n_products / total_products,
            )
        )
        counts, values = zip(
            *((rating_counts[user, item], latest_ratings[user, item]) for user in users)
        )
        n_repeat_users = sum(count > 1 for count in counts)
        summaries.append(
            (
                item,
                sum(counts),
                len(users),
                n_repeat_users,
                mean(values),
                median(values),
            )
        )
    assert_rows_equal(quality.run_size_by_item(shop), sizes)
    assert_rows_equal(quality.item_rating_summary(shop), summaries)


def test_backtest_evaluates_users_in_both_training_and_holdout(shop, split):
    eval_picks = [
        row for row in brute_force.picks(split.training) if row[0] in split.later
    ]
    raters = brute_force.users_by_item(split.training)
    popular_items = sorted(raters, key=lambda item: (-len(raters[item]), item))
    strategies = {
        "try": {user: item for user, item, _ in eval_picks},
        "buy_again": {user: item for user, _, item in eval_picks},
        "popular": {
            u: next(i for i in popular_items if i not in split.own[u])
            for u, _, _ in eval_picks
        },
    }
    expected = []
    for name, picks in strategies.items():
        n_picks = sum(item is not None for item in picks.values())
        hits = sum(item in split.later[user] for user, item in picks.items())
        expected.append((name, len(eval_picks), n_picks, hits, hits / len(eval_picks)))
    assert_rows_equal(evaluation.backtest_picks(shop), expected)


def test_ranking_metrics_are_averaged_over_users_with_new_items(shop, split):
    relevant = {
        user: split.later.get(user, set()) - rated_items
        for user, rated_items in split.own.items()
    }
    recommendations = best(candidate_scores(split.training), 10)
    expected = []

    def compute_dcg(ranks) -> float:
        return sum(1 / math.log2(rank + 1) for rank in ranks)

    for k in (1, 5, 10):
        metrics = []
        for user, items in ((user, items) for user, items in relevant.items() if items):
            hits = [
                rank
                for u, rank, item, _ in recommendations
                if u == user and item in items and rank <= k
            ]
            ndcg = compute_dcg(hits) / compute_dcg(range(1, min(k, len(items)) + 1))
            first_hit_rank = min(hits, default=math.inf)
            metrics.append(
                (len(hits) / k, len(hits) / len(items), ndcg, 1 / first_hit_rank)
            )
        expected.append((k, len(metrics), *map(mean, zip(*metrics))))
    assert_rows_equal(evaluation.evaluate_top_n(shop), expected)


def test_tuning_evaluates_each_neighbour_count_separately(shop, split):
    expected = []
    for k in (5, 10, 20, 50):
        pruned_cells = {
            (a, b): count
            for b, _, a, count in best(drop_diagonal(matrix(split.training)), k)
        }
        picks = [
            row
            for row in best(candidate_scores(split.training, pruned_cells), 1)
            if row[0] in split.later
        ]
        hits = sum(item in split.later[user] for user, _, item, _ in picks)
        expected.append((k, len(pruned_cells), len(picks), hits))
    assert_rows_equal(evaluation.tune_neighbour_count(shop), expected)


def test_coverage_includes_never_recommended_items(spark, shop, shop_rows):
    item_categories = {"alone": "solo", "7": None} | {
        f"b{n}": "books" for n in range(20)
    }
    pick_counts = Counter(item for _, item, _ in brute_force.picks(shop_rows))
    expected = []
    for category in ("solo", "books", "unknown"):
        items = brute_force.users_by_item(shop_rows)
        counts = [
            pick_counts[item]
            for item in items
            if (item_categories.get(item) or "unknown") == category
        ]
        abs_diff_sum = sum(abs(a - b) for a in counts for b in counts)
        gini = abs_diff_sum / (2 * len(counts) * sum(counts)) if sum(counts) else None
        expected.append(
            (category, len(counts), sum(map(bool, counts)), sum(counts), gini)
        )
    catalog_df = table(
        spark, "item_id string, category string", list(item_categories.items())
    )
    assert_rows_equal(evaluation.recommendation_coverage(shop, catalog_df), expected)
