"""Bound-based pruning of the co-occurrence matrix and the matrix product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.operators.blocked_product import ScoreTerm
from pairpick.operators.cooccurrence import count_pairs, upper_counts
from pairpick.operators.neighbours import top_k_neighbours
from pairpick.operators.ratings import (
    materialize_aggregated_ratings,
    materialize_rating_counts,
)
from pairpick.operators.scoring import SCORE, score_candidates
from pairpick.operators.selection import select_picks
from pairpick.operators.skew import lookup_join
from pairpick.sources.scratch import materialize

# Prevents floating-point rounding from filtering out a count that equals the threshold.
ROUNDING_ALLOWANCE = 1 - 1e-9


def frequent_pairs(ratings: DataFrame, min_share: float = 1e-4) -> DataFrame:
    """Return the pairs ``item_a < item_b`` with at least ``min_share`` of the total pair count.

    An item's matrix row sum can be derived from history lengths alone, and bounds every cell in the
    row. The row sums add up to twice the total, so at most ``2 / min_share`` items can appear in a
    frequent pair, regardless of data size. Only their pairs are counted, and ``est_cnt`` is exact.
    """
    rating_counts = materialize_rating_counts(ratings)
    user_stats = materialize(
        rating_counts.groupBy("user_id").agg(
            *alias_expressions(rows="sum(times)", most="max(times)")
        )
    )
    item_bounds = materialize(
        lookup_join(rating_counts, user_stats, ["user_id"], ["item_id"])
        .groupBy("item_id")
        .agg(
            *alias_expressions(
                row_sum="sum(double(times) * (rows - times))",
                cell_bound="sum(double(times) * least(rows - times, most))",
            )
        )
    )
    total = item_bounds.selectExpr("nvl(sum(row_sum) / 2, 0)").first()[0]
    threshold = max(total * min_share * ROUNDING_ALLOWANCE, 1.0)
    candidate_items = materialize(
        item_bounds.filter(F.col("cell_bound") >= threshold).select("item_id")
    )
    return (
        upper_counts(
            lookup_join(
                rating_counts, candidate_items, ["item_id"], ["user_id"], "left_semi"
            )
        )
        .filter(f"item_a < item_b AND cnt >= {threshold!r}d")
        .withColumnRenamed("cnt", "est_cnt")
    )


def pruned_try_picks(
    matrix: DataFrame, aggregated_ratings: DataFrame, neighbours: int
) -> DataFrame:
    """Compute try picks from each item's top neighbours, with bounds on the exact scores.

    ``at_least`` is a lower bound for the pick; ``at_most`` is an upper bound for any unrated item.

    A pruned cell lies between 0 and its column's ``cut``, the largest pruned value. If every cell
    equalled its cutoff, all items would score the same, so candidates are ranked by the ``excess``
    of their retained cells over the cutoffs.

    The cutoffs are stored on the diagonal, which only affects rated items. The same product then
    yields each rating's error bound (``doubt``), avoiding a join between ratings and cutoffs.
    """
    top_neighbours = top_k_neighbours(
        matrix, neighbours, with_cut=True, size=matrix.count()
    )
    diagonal_flag_expr = (
        "explode(if(rank = 1 AND cut > 0, array(false, true), array(false))) AS is_own"
    )
    pruned_matrix = materialize(
        top_neighbours.selectExpr("*", diagonal_flag_expr).selectExpr(
            "if(is_own, item_b, item_a) AS item_a", "item_b", "cnt", "cut", "is_own"
        )
    )
    error_bound = ScoreTerm("if(is_own, cut, 0)", "rating")
    score_terms = {
        "excess": ScoreTerm("cnt - cut", "rating"),
        **SCORE,
        "doubt": error_bound,
    }
    return (
        score_candidates(pruned_matrix, aggregated_ratings, best=1, sums=score_terms)
        .groupBy("user_id")
        .agg(
            *alias_expressions(
                pick="min((-excess, item_id, excess, score)) FILTER (WHERE rating IS NULL)",
                loss="sum(least(doubt, 0))",
                gain="sum(greatest(doubt, 0))",
            )
        )
        .selectExpr(
            "user_id",
            "pick.item_id AS try_item",
            "nvl(loss, 0) + pick.score AS at_least",
            "nvl(gain, 0) + greatest(pick.excess, 0) AS at_most",
        )
    )


def approx_try_pick(
    ratings: DataFrame,
    neighbours: int = 20,
    quality: float = 0.9,
    coverage: float = 1.0,
) -> DataFrame:
    """Return ``user_id, try_item``: an unrated item scoring at least ``quality`` times the best.

    The guarantee holds for a ``coverage`` fraction of the users whose best exact score is positive.
    The pruned product resolves each user whose bounds prove it, or prove that no score is positive.
    Unresolved users are scored against the full matrix only if the coverage target is not met.
    """
    aggregated_ratings = materialize_aggregated_ratings(ratings, size=ratings.count())
    matrix = materialize(count_pairs(aggregated_ratings))
    is_resolved = f"at_most <= 0 OR (at_least >= {quality} * at_most) IS TRUE"
    approx_picks = materialize(
        pruned_try_picks(matrix, aggregated_ratings, neighbours).selectExpr(
            "*", f"{is_resolved} AS settled"
        )
    )
    counts = approx_picks.selectExpr(
        "count_if(settled AND at_least > 0)", "count_if(NOT settled)"
    )
    n_guaranteed, n_unresolved = counts.first()
    if n_guaranteed >= coverage * (n_guaranteed + n_unresolved):
        return approx_picks.select("user_id", "try_item")
    # Materialize the few unresolved users separately so they can filter ratings without a shuffle.
    unresolved_users = materialize(approx_picks.filter("NOT settled").select("user_id"))
    unresolved_ratings = materialize(
        lookup_join(
            aggregated_ratings, unresolved_users, ["user_id"], ["item_id"], "left_semi"
        )
    )
    exact_picks = select_picks(
        score_candidates(matrix, unresolved_ratings, best=1), floor=None
    )
    resolved_picks = approx_picks.filter("settled").select("user_id", "try_item")
    return resolved_picks.union(exact_picks.drop("buy_again_item"))
