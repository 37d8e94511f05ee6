"""DataFrame API for the co-occurrence recommender."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.operators.cooccurrence import count_pairs
from pairpick.operators.path_product import measure_paths, path_candidates
from pairpick.operators.ratings import materialize_aggregated_ratings
from pairpick.operators.scoring import score_candidates
from pairpick.operators.selection import DEFAULT_FLOOR, select_picks
from pairpick.operators.skew import lookup_join
from pairpick.sources.scratch import materialize


def own_candidates(
    aggregated_ratings: DataFrame,
    best: int | None = None,
    decimals: int | None = None,
    audience: int | None = None,
) -> DataFrame:
    """Build a matrix from materialized aggregated ratings and score the same users against it."""
    matrix = materialize(count_pairs(aggregated_ratings))
    return score_candidates(
        matrix, aggregated_ratings, best, decimals, audience=audience
    )


def compute_picks(
    matrix: DataFrame,
    aggregated_ratings: DataFrame,
    floor: float | None,
    seed: int | None = None,
) -> DataFrame:
    """Compute try and buy-again picks from a matrix and aggregated ratings, both materialized.

    With a ``seed``, the try pick is chosen pseudo-randomly among all items tied for the top score.
    """
    keep_ties = seed is not None
    candidates = score_candidates(
        matrix, aggregated_ratings, best=1, keep_ties=keep_ties, favourites=True
    )
    return select_picks(candidates, floor, seed)


def recommend(
    ratings: DataFrame,
    floor: float | None = DEFAULT_FLOOR,
    seed: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return ``user_id, try_item, buy_again_item`` for every user with a valid rating.

    Args:
        ratings: ``user_id, item_id, rating`` and optionally ``seq``, where higher is more recent.
        floor: Threshold that a try pick's score and a buy-again pick's rating must exceed.
        seed: Seed for breaking try-pick ties pseudo-randomly instead of by smallest id.
        strict: Fail on a row that lacks either id or a finite rating instead of skipping it.
    """
    aggregated_ratings = materialize_aggregated_ratings(ratings, strict)
    if path_stats := measure_paths(aggregated_ratings):
        return select_picks(
            path_candidates(aggregated_ratings, path_stats, keep_ties=seed is not None),
            floor,
            seed,
        )
    return compute_picks(
        materialize(count_pairs(aggregated_ratings)), aggregated_ratings, floor, seed
    )


def recommend_with_matrix(
    matrix: DataFrame,
    ratings: DataFrame,
    floor: float | None = DEFAULT_FLOOR,
    seed: int | None = None,
) -> DataFrame:
    """Compute picks from a precomputed, materialized matrix, possibly built from other ratings."""
    return compute_picks(matrix, materialize_aggregated_ratings(ratings), floor, seed)


def recommend_distinct_users(
    ratings: DataFrame, floor: float | None = DEFAULT_FLOOR
) -> DataFrame:
    """Compute picks counting each user once per pair, so duplicates don't inflate the matrix."""
    distinct_ratings = materialize_aggregated_ratings(ratings).withColumn(
        "times", F.lit(1)
    )
    return select_picks(own_candidates(distinct_ratings, best=1), floor)


def recommend_available_items(
    ratings: DataFrame, catalog: DataFrame, floor: float | None = DEFAULT_FLOOR
) -> DataFrame:
    """Return picks with their titles, restricted to items the catalog marks as available.

    Ratings of unavailable items still contribute to the scores. Only their own matrix rows are
    filtered out, so they get no score and are therefore never picked.
    """
    aggregated_ratings = materialize_aggregated_ratings(ratings)
    available_items = catalog.filter("available")
    matrix = count_pairs(aggregated_ratings).join(
        available_items.selectExpr("item_id AS item_a"), "item_a", "left_semi"
    )
    picks = compute_picks(materialize(matrix), aggregated_ratings, floor)
    for pick_type in ("try", "buy_again"):
        titles = available_items.selectExpr(
            f"item_id AS {pick_type}_item", f"title AS {pick_type}_title"
        )
        picks = lookup_join(
            materialize(picks), titles, [f"{pick_type}_item"], ["user_id"], "left"
        )
    return picks.select(
        "user_id", "try_item", "try_title", "buy_again_item", "buy_again_title"
    )
