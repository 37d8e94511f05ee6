"""Distinct count and quantile estimates from mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pairpick.functions.naming import alias_expressions
from pairpick.functions.numbers import is_finite
from pairpick.operators.catalog import with_category
from pairpick.operators.ratings import filter_valid_ratings
from pairpick.sources.scratch import materialize

# 2 ** 13 registers: at most 8 kB per sketch, with a standard error of about 1.2%.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def build_reach_sketches(ratings: DataFrame) -> DataFrame:
    """Return ``item_id, n_rows, raters``, where ``raters`` is a HyperLogLog sketch of user IDs."""
    return (
        filter_valid_ratings(ratings)
        .groupBy("item_id")
        .agg(
            *alias_expressions(
                n_rows="count(*)", raters=f"hll_sketch_agg(user_id, {SKETCH_BITS})"
            )
        )
    )


def estimate_reach(sketches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct raters per item, per category and overall."""
    merge_aggs = alias_expressions(n_rows="sum(n_rows)", raters="hll_union_agg(raters)")
    category_sketches = materialize(
        with_category(sketches, catalog).groupBy("category").agg(*merge_aggs)
    )

    def estimate_level(
        group_kind: str, name_expr: str, group_sketches: DataFrame
    ) -> DataFrame:
        return group_sketches.filter("n_rows > 0").selectExpr(
            f"'{group_kind}' AS group_kind",
            f"{name_expr} AS group_name",
            "n_rows",
            "hll_sketch_estimate(raters) AS n_users",
        )

    return (
        estimate_level("item", "item_id", sketches)
        .union(estimate_level("category", "category", category_sketches))
        .union(estimate_level("all", "'all'", category_sketches.agg(*merge_aggs)))
    )


def score_quantiles(
    scores: DataFrame, catalog: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of the finite scores as ``category, pct, n_scores, score``."""
    fractions = ", ".join(f"{percentile} / 100" for percentile in percentiles)
    quantiles_expr = (
        f"approx_percentile(score, array({fractions}), {QUANTILE_ACCURACY})"
    )
    levels_expr = f"array({', '.join(map(str, percentiles))})"
    return (
        with_category(scores.filter(is_finite("score")), catalog)
        .groupBy("category")
        .agg(
            *alias_expressions(
                n_scores="count(*)", pct=levels_expr, score=quantiles_expr
            )
        )
        .selectExpr("category", "n_scores", "inline(arrays_zip(pct, score))")
        .select("category", "pct", "n_scores", "score")
    )
