from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pairpick.graph.bundles import frequent_item_sets
from pairpick.graph.groups import item_components, ratings_dense_core
from pairpick.graph.walks import item_pagerank, related_items_by_walk
from tests import brute_force
from tests.brute_force import EDGE_CASE_ROWS
from tests.support import (
    assert_rows_equal,
    make_feed_df,
    collect_sorted_rows,
    parse_rating_triples,
)


def build_adjacency_matrix(rows: list[tuple]) -> tuple[list[str], np.ndarray]:
    cells = brute_force.matrix(rows)
    items = sorted({a for a, _ in cells})
    return items, np.array(
        [[float(cells[a, b] if a != b else 0) for b in items] for a in items]
    )


def test_connected_components_span_long_chain(spark):
    chain = [
        (1000 + n, f"link-{n + offset:03}", 1.0)
        for n in range(150)
        for offset in (0, 1)
    ]
    rows = chain + parse_rating_triples("1,x,1 1,y,1 2,y,1 2,,1") + EDGE_CASE_ROWS
    expected = [(f"link-{n:03}", "link-000", 151) for n in range(151)]
    expected += [(item, "", 3) for item in ("", "x", "y")]
    expected += [(item, item, 1) for item in ("alone", "7", "A", "a:b")]
    assert_rows_equal(item_components(make_feed_df(spark, rows)), expected)


def test_pagerank_matches_stationary_distribution(shop, shop_rows):
    items, adjacency = build_adjacency_matrix(shop_rows)
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / len(
        items
    )
    expected = dict(zip(items, np.linalg.matrix_power(transitions, 512)[0]))
    assert dict(collect_sorted_rows(item_pagerank(shop))) == pytest.approx(
        expected, rel=1e-7
    )


def test_random_walk_probabilities_are_within_tolerance(spark, shop_rows):
    rows = shop_rows + parse_rating_triples("800,twin-1,1 800,twin-2,1")
    items, adjacency = build_adjacency_matrix(rows)
    for row in adjacency:
        row[np.argsort(-row, kind="stable")[10:]] = 0
    transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
    endpoint_probs = sum(
        0.4 * np.linalg.matrix_power(0.6 * transitions, length) for length in range(60)
    )
    expected = {
        (a, b): p
        for a, row in zip(items, endpoint_probs)
        for b, p in zip(items, row)
        if a != b
    }

    actual = {
        (a, b): p
        for a, b, p in collect_sorted_rows(
            related_items_by_walk(make_feed_df(spark, rows))
        )
    }
    assert all(
        abs(p - expected[pair]) <= 0.01 <= expected[pair] for pair, p in actual.items()
    )
    assert {pair for pair, p in expected.items() if p >= 0.03} <= actual.keys()


@pytest.mark.parametrize("minimum", [4, 40])
def test_dense_core_matches_brute_force_k_core(shop, shop_rows, minimum):
    core, previous_size = brute_force.latest(shop_rows), None
    while previous_size != len(core):
        previous_size = len(core)
        user_degrees, item_degrees = Counter(u for u, _ in core), Counter(
            i for _, i in core
        )
        core = {
            (u, i): r
            for (u, i), r in core.items()
            if min(user_degrees[u], item_degrees[i]) >= minimum
        }
    assert bool(core) == (minimum == 4)
    assert_rows_equal(
        ratings_dense_core(shop, minimum, minimum), brute_force.flatten_to_rows(core)
    )


def test_frequent_item_sets_match_brute_force(shop, shop_rows):
    counts = Counter(
        subset
        for items in brute_force.items_by_user(shop_rows).values()
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(items), size)
    )
    expected = [
        (
            list(items),
            n,
            n
            / min(
                counts[antecedent] for antecedent in combinations(items, len(items) - 1)
            ),
        )
        for items, n in counts.items()
        if n >= 3 and len(items) >= 2
    ]
    assert max(len(items) for items, _, _ in expected) >= 4
    assert_rows_equal(frequent_item_sets(shop, min_users=3), expected)


def test_frequent_item_sets_handle_user_who_rated_every_item(spark):
    catalog = [f"i{n:04}" for n in range(1500)]
    rows = [(user, item, 1.0) for n, item in enumerate(catalog) for user in (-1, n)]
    item_sets_df = frequent_item_sets(
        make_feed_df(spark, [*rows, (0, "i0001", 1.0)]), min_users=2
    )
    assert_rows_equal(item_sets_df, [(["i0000", "i0001"], 2, 1.0)])
