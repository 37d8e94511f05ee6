"""Partition locality: with disjoint communities, a node's value goes to one task, not one per edge."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from pairpick.graph import links, solver, walks
from pairpick.learning import embeddings, least_squares
from tests.support import assert_rows_equal, make_feed_df

CLUBS, SIZE = 12, 6
NODES = CLUBS * SIZE


@pytest.fixture(scope="module")
def ratings(spark):
    """Communities of ``SIZE`` users who rate the same ``SIZE`` items, with partition coalescing off."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return make_feed_df(
        session,
        [(u, f"{u // SIZE}-{i}", 3.0) for u in range(NODES) for i in range(SIZE)],
    )


def copies(df, column: str) -> int:
    return df.select(F.spark_partition_id(), column).distinct().count()


def test_dense_neighbourhood_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(links, "HUB_LINKS", 40)
    clique_df = spark.range(1600).selectExpr("id div 40 AS source", "id % 40 AS target")
    nodes_df = links.assign_node_numbers(spark.range(41).toDF("node"), clique_df)
    numbers = {row.number for row in nodes_df.collect()}
    assert (
        len(numbers) == 41 and len({number >> links.ROW_BITS for number in numbers}) > 4
    )


def test_each_factor_vector_is_sent_to_one_partition(ratings, monkeypatch):
    copy_counts = []
    original_solve = least_squares._solved

    def solve_spy(df, *args):
        copy_counts.append(copies(df, "factors"))
        return original_solve(df, *args)

    monkeypatch.setattr(least_squares, "_solved", solve_spy)
    users_df, items_df = least_squares.factorize(
        ratings, 2, 0.1, passes=1, confidence=20.0
    )
    assert users_df.count() == items_df.count() == max(copy_counts) == NODES


def test_walk_endpoints_are_sent_to_one_partition(ratings, monkeypatch):
    copy_counts = []

    def at_home_spy(*args):
        copy_counts.append(copies(links.at_home(*args), "item_a"))
        return links.at_home(*args)

    monkeypatch.setattr(walks, "at_home", at_home_spy)
    related_df = walks.related_items_by_walk(ratings)
    assert related_df.count() == NODES * (SIZE - 1) and set(copy_counts) == {NODES}


def track_partial_sum_counts(monkeypatch, module) -> list[int]:
    """Patch ``module.sender`` to record the number of (partition, target) partial sums per iteration."""
    counts = []

    @contextmanager
    def sender_spy(*args, **kwargs):
        with links.sender(*args, **kwargs) as send:

            def count_and_send(values_df):
                counts.append(copies(send(values_df), "target"))
                return send(values_df)

            yield count_and_send

    monkeypatch.setattr(module, "sender", sender_spy)
    return counts


def test_each_item_vector_is_summed_in_one_partition(ratings, monkeypatch):
    counts = track_partial_sum_counts(monkeypatch, embeddings)
    vectors_df = embeddings.item_vectors(ratings, dimensions=2, passes=1)
    assert vectors_df.columns == ["item_id", "n_users", "embedding"]
    assert counts == [vectors_df.count()] == [NODES]


def test_each_pagerank_score_is_summed_in_one_partition(ratings, monkeypatch):
    counts = track_partial_sum_counts(monkeypatch, solver)
    assert_rows_equal(
        walks.item_pagerank(ratings).select("importance"), [(1 / NODES,)] * NODES
    )
    assert set(counts) == {NODES}
