"""Test jobs on ratings with two hot items, with auto-broadcast and adaptive execution disabled."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairpick.graph.bundles import frequent_item_sets
from pairpick.operators.popularity import get_popular_unrated_items
from pairpick.operators.ratings import get_rated_pairs
from pairpick.operators.skew import lookup_join, tiled_join
from pairpick.plans import weighted
from pairpick.sources.scratch import materialize
from tests.support import assert_rows_equal, make_feed_df, table

USERS = range(3000)


@pytest.fixture(scope="module")
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.adaptive.enabled", "false")
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return isolated_session


@pytest.fixture(scope="module")
def ratings(session):
    """All users rate ``a``, and users with odd IDs also rate ``b``."""
    return make_feed_df(
        session, [(u, item, 1.0 + u % 5) for u in USERS for item in "ab"[: 1 + u % 2]]
    )


@pytest.mark.parametrize(
    ("how", "kept"), [("left_semi", {1}), ("left_anti", {2, None})]
)
def test_semi_and_anti_lookup_joins_distribute_rows_without_duplicates(
    session, how, kept
):
    rows = [((1, 2, None)[n % 3], n) for n in range(900)]
    keys_df = table(session, "key int", [(1,), (1,), (3,)])
    joined_df = lookup_join(
        table(session, "key int, n int", rows), keys_df, ["key"], ["n"], how, 10
    )
    assert_rows_equal(joined_df, [row for row in rows if row[0] in kept])
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 200


def test_hot_item_is_recommended_to_all_users_who_have_not_rated_it(ratings):
    pairs_df = materialize(get_rated_pairs(ratings))
    recommendations_df = get_popular_unrated_items(
        pairs_df, pairs_df.select("user_id").distinct(), 2
    )
    assert_rows_equal(recommendations_df, [(user, 1, "b") for user in USERS[::2]])


def test_hot_items_form_frequent_item_set(ratings):
    assert_rows_equal(frequent_item_sets(ratings), [(["a", "b"], len(USERS) // 2, 1.0)])


def test_predict_ratings_handles_single_hot_item_pair(session, ratings):
    candidates_df = table(
        session, "user_id long, item_id string", [(user, "b") for user in USERS]
    )
    expected = [(user, "b", 1, 1.0 + user % 5) for user in USERS]
    assert_rows_equal(weighted.predict_ratings(ratings, candidates_df), expected)


def test_long_user_history_is_not_replicated_per_candidate(spark, monkeypatch):
    join_row_counts = []

    def tiled_join_spy(*args):
        joined_df = tiled_join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(weighted, "tiled_join", tiled_join_spy)
    other_users = range(1, 101)
    rows = [(u, f"stock-{n}", 4.0) for n in other_users for u in (0, n)]
    rows += [(n, f"new-{n}", 1.0) for n in other_users]
    candidates_df = table(
        spark, "user_id long, item_id string", [(0, f"new-{n}") for n in other_users]
    )
    expected = [(0, f"new-{n}", 1, 4.0) for n in other_users]
    assert_rows_equal(
        weighted.predict_ratings(make_feed_df(spark, rows), candidates_df), expected
    )
    assert sum(join_row_counts) == len(other_users)
