"""User and item bias estimation, which separates item quality from rater leniency."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from pairpick.functions.naming import alias_expressions
from pairpick.graph.solver import solve_bipartite
from pairpick.operators.ratings import (
    MAX_RATING,
    MIN_RATING,
    is_rating_in_range,
    materialize_aggregated_ratings,
)
from pairpick.operators.skew import lookup_join
from pairpick.schemas import USER_ITEM_KEY
from pairpick.sources.scratch import materialize


class Biases(NamedTuple):
    """The ``mean`` rating, and tables of ``user_id`` or ``item_id`` with ``n_ratings, bias``."""

    mean: float
    users: DataFrame
    items: DataFrame


def fit_biases(
    ratings: DataFrame, penalty: float = 5.0, tolerance: float = 0.005
) -> Biases:
    """Minimise the squared error of ``mean + user bias + item bias`` plus a ridge ``penalty``.

    ``ratings`` is a materialized table with one rating per user and item. The normal equations are
    diagonally dominant by ``penalty``, so a residual below ``penalty * tolerance`` guarantees that
    every bias is within ``tolerance`` of the exact solution.
    """
    scale_midpoint = (MIN_RATING + MAX_RATING) / 2
    mean = ratings.selectExpr(f"nvl(double(avg(rating)), {scale_midpoint})").first()[0]
    equation_aggs = alias_expressions(
        n_ratings="count(*)",
        diagonal=f"count(*) + {penalty!r}d",
        rhs=f"sum(rating - {mean!r}d)",
    )
    users = materialize(
        ratings.groupBy(*alias_expressions(source="user_id")).agg(*equation_aggs)
    )
    items = ratings.groupBy("item_id").agg(*equation_aggs)
    items = materialize(
        items.selectExpr("*", "monotonically_increasing_id() AS source")
    )
    links = lookup_join(ratings.select(USER_ITEM_KEY), items, ["item_id"], ["user_id"])
    links = materialize(links.selectExpr("source", "user_id AS target"))
    items, users = solve_bipartite(items, users, links, penalty * tolerance)
    users = users.selectExpr("source AS user_id", "n_ratings", "x AS bias")
    return Biases(mean, users, items.selectExpr("item_id", "n_ratings", "x AS bias"))


def rating_biases(ratings: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return ``kind, entity_id, n_ratings, bias`` for each user and item, from in-range ratings."""
    _, users, items = fit_biases(
        materialize_aggregated_ratings(ratings.filter(is_rating_in_range())), penalty
    )
    all_biases = users.selectExpr(
        "'user'", "string(user_id)", "n_ratings", "bias"
    ).union(items.selectExpr("'item'", "string(item_id)", "n_ratings", "bias"))
    return all_biases.toDF("kind", "entity_id", "n_ratings", "bias")
