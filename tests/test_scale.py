"""Test query plans and the code paths for very large groups, triggered here with low thresholds."""

import random
from collections import Counter
from functools import partial
from itertools import accumulate, combinations_with_replacement
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from pairpick.graph.links import sender, remap_ids
from pairpick.operators.cooccurrence import upper_counts
from pairpick.operators.ordering import (
    order_by_key,
    top_k,
    with_global_row_number,
    with_previous_value,
    with_running_total,
)
from pairpick.operators.ratings import get_rated_pairs, count_raters_per_item
from pairpick.operators.skew import lookup_join, tiled_join, triangle_join
from pairpick.plans.recommend import recommend
from pairpick.sources.scratch import (
    IterationState,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from tests.support import assert_rows_equal, table


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


@pytest.fixture(scope="module")
def lopsided_rows():
    """Skewed ``(key, at, value)`` rows, most of which share one hot key."""
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "m", "z"]
    return [(rng.choice(keys), seq, rng.randint(1, 9)) for seq in range(240)]


@pytest.fixture(scope="module")
def lopsided(spark, lopsided_rows):
    return materialize(table(spark, "key string, at int, value int", lopsided_rows))


def test_tiled_join_is_exact_and_distributes_hot_key(spark, lopsided, lopsided_rows):
    right_rows = [("hot", n) for n in range(40)] + [
        ("hot", 0),
        ("a", 1),
        (None, 2),
        ("unmatched", 3),
    ]
    right_df = table(spark, "key string, other int", right_rows)
    joined_df = tiled_join(lopsided, right_df, ["key"], piece_rows=10)

    expected = [
        (*row, other)
        for row in lopsided_rows
        for key, other in right_rows
        if key == row[0]
    ]
    assert_rows_equal(joined_df, expected)
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < len(expected) / 3


@pytest.mark.parametrize("piece_rows", [10, 1000], ids=["tiled", "plain"])
def test_triangle_join_emits_each_pair_once(spark, lopsided_rows, piece_rows):
    rows = [(key, seq) for key, seq, _ in lopsided_rows]
    input_df = table(spark, "key string, at int", [*rows, ("hot", None), (None, 1)])
    join_sides = (input_df.toDF("key", name) for name in "ab")
    joined_df = triangle_join(*join_sides, ["key"], ["a", "b"], piece_rows)

    pairs = combinations_with_replacement(rows, 2)
    expected = [(key, a, b) for (key, a), (other_key, b) in pairs if key == other_key]
    assert_rows_equal(
        joined_df.selectExpr("key", "least(a, b)", "greatest(a, b)"), expected
    )


def test_upper_counts_are_exact_for_long_history_with_triangular_tiling(
    lopsided, lopsided_rows, monkeypatch
):
    small_tile_join = partial(triangle_join, piece_rows=10)
    monkeypatch.setattr(
        "pairpick.operators.cooccurrence.triangle_join", small_tile_join
    )
    pairs = combinations_with_replacement(lopsided_rows, 2)
    expected = [
        (a, b, m * n)
        for (user, a, m), (other_user, b, n) in pairs
        if user == other_user
    ]
    assert_rows_equal(
        upper_counts(lopsided.toDF("user_id", "item_id", "times")), expected
    )


def test_lookup_join_is_exact_and_distributes_hot_and_null_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [((1, None, n)[n % 3], n) for n in range(900)]
    names = {1: "hot", 2: "cold", 3: "unused"}
    joined_df = lookup_join(
        table(session, "key int, n int", rows),
        table(session, "key bigint, name string", list(names.items())),
        ["key"],
        ["n"],
        "left",
        piece_rows=10,
    )
    assert_rows_equal(joined_df, [(key, n, names.get(key)) for key, n in rows])
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < len(rows) / 4


def test_hot_key_lookup_uses_adaptive_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    ids_df = session.range(30_000, numPartitions=8)
    pairs_df = ids_df.selectExpr("id AS user_id", "if(id % 10 = 0, id, -1) AS item_id")
    remapped_df = remap_ids(
        pairs_df, materialize(count_raters_per_item(pairs_df)), "item_id"
    )

    assert Counter(n_raters for _, n_raters in remapped_df.collect()) == {
        27_000: 27_000,
        1: 3_000,
    }
    assert "skew=true" in get_query_plan(remapped_df, capsys)


@pytest.mark.parametrize("window_rows", [1, 1000], ids=["sliced", "plain"])
def test_running_totals_and_previous_values(lopsided, lopsided_rows, window_rows):
    expected_totals, expected_previous = [], []
    for key in {row[0] for row in lopsided_rows}:
        group = [row for row in reversed(lopsided_rows) if row[0] == key]
        values = [row[2] for row in group]
        expected_totals += [
            (*row, total) for row, total in zip(group, accumulate(values))
        ]
        expected_previous += [
            (*row, previous) for row, previous in zip(group, [None, *values])
        ]

    args = (lopsided, ["key"], [F.desc("at")], "value", "result", window_rows)
    assert_rows_equal(with_running_total(*args), expected_totals)
    assert_rows_equal(with_previous_value(*args), expected_previous)


def test_global_row_number_avoids_single_partition(lopsided, lopsided_rows, capsys):
    numbered_df = with_global_row_number(lopsided, ["key", "at"], "position")
    assert_rows_equal(
        numbered_df,
        [(*row, position) for position, row in enumerate(sorted(lopsided_rows), 1)],
    )
    assert "SinglePartition" not in get_query_plan(numbered_df, capsys)


def test_keys_sort_numerically_or_as_concatenated_text(spark):
    keys_df = table(
        spark, "user_id int, item_id string", [(2, "7"), (1, "7"), (10, "7")]
    )
    for as_text, expected_users in ((False, [1, 2, 10]), (True, [10, 1, 2])):
        assert [
            row.user_id
            for row in order_by_key(keys_df, keys_df.columns, as_text).collect()
        ] == expected_users


def test_hub_node_sends_one_message_per_edge(spark, lopsided, lopsided_rows):
    messages_df = table(spark, "source string, message int", [("hot", 1), ("a", 2)])
    with sender(lopsided.toDF("source", "target", "weight"), hub_links=40) as send:
        expected = [
            (dst, {"hot": 1, "a": 2}[src])
            for src, dst, _ in lopsided_rows
            if src in ("hot", "a")
        ]
        assert_rows_equal(send(messages_df).select("target", "message"), expected)


def test_top_k_applies_partial_limit_before_shuffle(lopsided, capsys):
    assert "row_number(), 3, Partial" in get_query_plan(
        top_k(lopsided, ["key"], ["at"], 3), capsys
    )


def test_filters_and_projections_are_pushed_down_to_scan(shop, capsys):
    plan = get_query_plan(get_rated_pairs(materialize(shop)), capsys)
    assert "ReadSchema: struct<user_id:bigint,item_id:string,rating:double>" in plan
    assert "LessThan(rating,Infinity)" in plan


def test_small_matrix_product_avoids_python_udfs_and_cross_joins(shop, capsys):
    plan = get_query_plan(recommend(shop), capsys)
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_dir = get_input_dir(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_dir = get_input_dir(materialize(spark.range(3)))
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert outer_dir.exists() and not scoped_dir.exists()


def test_iteration_retains_only_latest_state(spark):
    state = IterationState(spark.range(4), total="sum(id)")
    initial_dir = get_input_dir(state.rows)
    state.advance(state.rows.selectExpr("id * 2 AS id"))
    assert state.measures == {"total": 12} and not initial_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
