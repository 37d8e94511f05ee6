"""Random walk probabilities on the co-occurrence matrix, computed without sampling."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.graph.links import at_home, assign_node_numbers, remap_ids
from pairpick.graph.solver import solve_linear_system
from pairpick.operators.cooccurrence import cooccurrence
from pairpick.operators.neighbours import top_k_neighbours
from pairpick.schemas import ITEM_PAIR_KEY
from pairpick.session import task_count_for_rows
from pairpick.sources.scratch import IterationState, materialize


def item_pagerank(
    ratings: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return weighted PageRank as ``item_id, importance``, each within a relative ``tolerance``.

    The adjacency matrix ``W`` is symmetric, so with its row sums ``D`` the ranks are proportional
    to ``D x`` where ``(D - damping W) x = 1``. Solving this takes about a quarter as many passes as
    power iteration. An isolated item receives only its share of the teleport probability.
    """
    matrix = materialize(cooccurrence(ratings))
    nodes = matrix.groupBy(*alias_expressions(node="item_a")).agg(
        *alias_expressions(
            diagonal="nvl(sum(cnt) FILTER (WHERE item_a != item_b), 1)", rhs="1d"
        )
    )
    links = matrix.filter("item_a != item_b").selectExpr(
        "item_a AS source", "item_b AS target", f"-{damping!r}d * cnt AS weight"
    )
    ranks = solve_linear_system(nodes, links, tolerance / 2).selectExpr(
        "node AS item_id", "diagonal * x AS mass"
    )
    total_mass = ranks.selectExpr("sum(mass)").scalar()
    return ranks.select("item_id", (F.col("mass") / total_mass).alias("importance"))


def related_items_by_walk(
    ratings: DataFrame,
    links_per_item: int = 10,
    stop_probability: float = 0.4,
    min_probability: float = 0.02,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return the other items where a walk from each item ends with at least ``min_probability``.

    Before each step the walk ends with ``stop_probability``; otherwise it follows one of the item's
    strongest edges in proportion to its count. Each iteration recomputes an item's distribution as
    a weighted mean of its neighbours'. Averaging never amplifies errors, so small entries can be
    pruned to bound the rows per item while every value stays within ``tolerance``.
    """
    damping = 1 - stop_probability
    num_iterations = max(math.ceil(math.log(tolerance / 2, damping)) - 1, 1)
    prune_threshold = (
        (tolerance - damping ** (num_iterations + 1)) * stop_probability / damping
    )

    top_neighbours = materialize(
        top_k_neighbours(cooccurrence(ratings), links_per_item)
    )
    nodes = top_neighbours.filter("rank = 1").selectExpr("item_b AS node")
    items = assign_node_numbers(
        nodes, top_neighbours.selectExpr("item_b AS source", "item_a AS target"), hops=3
    )
    transition_probability = F.col("cnt") / F.sum("cnt").over(
        Window.partitionBy("item_b")
    )
    links = materialize(
        remap_ids(top_neighbours, items, *ITEM_PAIR_KEY).withColumn(
            "share", transition_probability
        )
    )

    # Shuffle each item's distribution as one short array and explode it only for aggregation.
    # Copies for neighbours in the same partition are adjacent, so they compress well.
    tasks = task_count_for_rows(ratings.sparkSession, links.count() * links_per_item)
    distributions = IterationState(
        items.selectExpr("number AS item_a", "array((number, 1d)) AS ends")
    )
    for _ in range(num_iterations):
        messages = links.join(distributions.rows.hint("merge"), "item_a")
        distributions.advance(
            at_home(messages, "item_b", tasks)
            .selectExpr("home", "item_b", "share", "inline(ends) AS (place, chance)")
            .groupBy("home", "item_b", "place")
            .agg(*alias_expressions(chance=f"{damping!r}d * sum(share * chance)"))
            .groupBy("item_b", "home")
            .agg(
                *alias_expressions(
                    ends=f"collect_list((place, chance)) FILTER (WHERE chance >= {prune_threshold!r}d)"
                )
            )
            .selectExpr(
                "item_b AS item_a",
                f"array_append(ends, (item_b AS place, {stop_probability!r}d AS chance)) AS ends",
            )
        )
    pairs = distributions.rows.selectExpr(
        "item_a AS item_id", "inline(ends) AS (related_item, probability)"
    )
    related_pairs = pairs.filter(
        f"item_id != related_item AND probability >= {min_probability!r}d"
    )
    return remap_ids(
        related_pairs, items.select("number", "node"), "item_id", "related_item"
    )
