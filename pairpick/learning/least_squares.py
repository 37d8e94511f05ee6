"""Skew-tolerant alternating least squares (ALS): an id's entries need not fit in one task.

The models follow Zhou et al. (2008) for explicit ratings, and Hu, Koren and Volinsky (2008) for
implicit feedback. A hot key's entries are split across tasks and the partial sums are merged before
solving, so the factors do not depend on how the entries are split.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import combinations_with_replacement

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from pairpick.functions.vectors import array_expr
from pairpick.graph.links import at_home, assign_node_numbers, sender
from pairpick.learning import normal_equations
from pairpick.learning.normal_equations import (
    of_entries,
    of_partial_sums,
    solve_normal_equations,
)
from pairpick.operators.skew import HotKeys, lookup_join
from pairpick.schemas import USER_ITEM_KEY
from pairpick.session import task_count_for_rows
from pairpick.sources.scratch import IterationState, materialize

cloudpickle.register_pickle_by_value(normal_equations)

# Entry count above which an id is aggregated across several tasks.
SPLIT_ROWS = 500_000
# Approximate size of an entry with its factors, relative to a narrow row.
ENTRY_WIDTH = 2
SEED = 7


def _compute_gram_matrix(factors: DataFrame, rank: int) -> np.ndarray:
    upper_indices = list(combinations_with_replacement(range(rank), 2))
    sums = factors.selectExpr(
        *(f"nvl(sum(factors[{i}] * factors[{j}]), 0)" for i, j in upper_indices)
    )
    gram = np.zeros((rank, rank))
    for (i, j), value in zip(upper_indices, sums.first()):
        gram[i, j] = gram[j, i] = value
    return gram


def _solved(
    rows: DataFrame, read: Callable, gram: np.ndarray, penalty: float
) -> DataFrame:
    target_type = rows.schema["target"].dataType.simpleString()
    return rows.sortWithinPartitions("target").mapInArrow(
        lambda batches: solve_normal_equations(read(batches), gram, penalty),
        f"target {target_type}, is_split boolean, numbers array<double>",
    )


@contextmanager
def _prepare_als_half_step(
    entries: DataFrame, penalty: float, split_rows: int
) -> Iterator[Callable[[DataFrame, np.ndarray], DataFrame]]:
    """Yield a function that solves for the target factors given fixed source factors.

    Entries stay partitioned by target. A source's factors are sent once to each partition that
    needs them.
    """
    hot_targets = HotKeys(entries, ["target"], split_rows)
    links = hot_targets.split(hot_targets.flag(entries, "is_split"), by=["source"])
    tasks = task_count_for_rows(entries.sparkSession, entries.count() * ENTRY_WIDTH)
    join_keys = ["source", "home"]
    links = (
        at_home(links, "target", tasks, "piece")
        .drop("piece")
        .sortWithinPartitions(join_keys)
    )
    with ExitStack() as stack:
        stack.callback(links.persist().unpersist)
        links.count()
        routing_table = links.select(join_keys).distinct().toDF("source", "target")
        send = stack.enter_context(sender(routing_table, homes=True))

        def solve_target_factors(factors: DataFrame, gram: np.ndarray) -> DataFrame:
            messages = send(factors.toDF("source", "factors")).withColumnRenamed(
                "target", "home"
            )
            routed_factors = messages.select(*join_keys, "factors").repartitionById(
                tasks, "home"
            )
            entries_with_factors = links.join(
                routed_factors.hint("merge"), join_keys
            ).drop(*join_keys)
            results = _solved(entries_with_factors, of_entries, gram, penalty)
            if hot_targets:
                results = materialize(results)
                partial_sums = results.filter("is_split").selectExpr(
                    "target", "false AS is_split", "numbers"
                )
                hot_factors = _solved(
                    partial_sums.repartition("target"), of_partial_sums, gram, penalty
                )
                results = results.filter("NOT is_split").union(hot_factors)
            return results.selectExpr("target", "numbers AS factors")

        yield solve_target_factors


def _build_id_mappings(entries: DataFrame) -> list[DataFrame]:
    """Build ``user_id, number`` and ``item_id, number`` to co-locate users with their items."""
    user_hash, item_hash = (f"xxhash64('{key}', {key})" for key in USER_ITEM_KEY)
    links = entries.selectExpr(
        f"stack(2, {user_hash}, {item_hash}, {item_hash}, {user_hash}) AS (source, target)"
    )
    users, items = (
        entries.select(key)
        .distinct()
        .selectExpr(key, f"'{key}' AS side", f"{node_hash} AS node")
        for key, node_hash in zip(USER_ITEM_KEY, (user_hash, item_hash))
    )
    nodes = assign_node_numbers(
        users.unionByName(items, allowMissingColumns=True), links, hops=4
    )
    return [
        nodes.filter(f"side = '{key}'").select(key, "number") for key in USER_ITEM_KEY
    ]


def factorize(
    entries: DataFrame,
    rank: int,
    penalty: float,
    passes: int,
    confidence: float | None = None,
    split_rows: int = SPLIT_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Fit an ALS model and return ``user_id, factors`` and ``item_id, factors``.

    ``entries`` is a materialized ``user_id, item_id, rating`` table. The factors' dot products
    approximate the ratings. If ``confidence`` is set, they instead approximate 1 for observed
    pairs, weighted by ``1 + confidence * rating``, and 0 for all other pairs.
    """
    if confidence is None:
        loss_exprs = ["1d AS weight", "double(rating) AS goal"]
    else:
        loss_exprs = [
            f"{confidence!r}d * rating AS weight",
            f"1 + {confidence!r}d * rating AS goal",
        ]

    user_mapping, item_mapping = _build_id_mappings(entries)
    for key, id_mapping in zip(USER_ITEM_KEY, (user_mapping, item_mapping)):
        joined = lookup_join(
            entries.select(*USER_ITEM_KEY, "rating"), id_mapping, [key], USER_ITEM_KEY
        )
        entries = materialize(joined.drop(key).withColumnRenamed("number", key))

    def prepare_half_step(source_col: str, target_col: str):
        links = entries.selectExpr(
            f"{source_col} AS source", f"{target_col} AS target", *loss_exprs
        )
        return _prepare_als_half_step(links, penalty, split_rows)

    def compute_shared_gram(factors: DataFrame) -> np.ndarray:
        return (
            np.zeros((rank, rank))
            if confidence is None
            else _compute_gram_matrix(factors, rank)
        )

    initial_scale = math.sqrt(3 / rank) / 2**63
    initial_expr = array_expr(
        lambda i: f"xxhash64({SEED}, {i}, user_id) * {initial_scale!r}d", rank
    )
    users = IterationState(
        user_mapping.selectExpr("number AS target", f"{initial_expr} AS factors")
    )
    items = IterationState(users.rows.limit(0))
    with prepare_half_step("user_id", "item_id") as fit_items, prepare_half_step(
        "item_id", "user_id"
    ) as fit_users:
        for _ in range(passes):
            items.advance(fit_items(users.rows, compute_shared_gram(users.rows)))
            users.advance(fit_users(items.rows, compute_shared_gram(items.rows)))
    return tuple(
        id_mapping.join(state.rows.toDF("number", "factors"), "number").drop("number")
        for id_mapping, state in ((user_mapping, users), (item_mapping, items))
    )
