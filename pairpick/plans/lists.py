"""Top-N lists from co-occurrence scores: items per user, users per item and pick explanations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.operators.cooccurrence import count_pairs
from pairpick.operators.ordering import top_k
from pairpick.operators.popularity import get_popular_unrated_items
from pairpick.operators.ratings import materialize_aggregated_ratings
from pairpick.operators.scoring import score_candidates
from pairpick.operators.selection import (
    DEFAULT_FLOOR,
    filter_above_floor,
    select_top_unrated_items,
)
from pairpick.operators.skew import lookup_join
from pairpick.plans.recommend import own_candidates
from pairpick.schemas import ITEM_PAIR_KEY, USER_ITEM_KEY
from pairpick.sources.scratch import materialize


def recommend_top_n(
    ratings: DataFrame, n: int = 10, floor: float | None = DEFAULT_FLOOR
) -> DataFrame:
    """Return each user's top ``n`` unrated items as ``user_id, rank, item_id, score``."""
    return select_top_unrated_items(
        own_candidates(materialize_aggregated_ratings(ratings), best=n), n, floor
    )


def recommend_with_fallback(
    ratings: DataFrame, n: int = 10, floor: float | None = DEFAULT_FLOOR
) -> DataFrame:
    """Return a top-``n`` list for every user in the input as ``user_id, rank, item_id, origin``.

    Model recommendations rank first. Shorter lists are padded with the most popular items the
    user has not rated, so users with no valid ratings get only popular items.
    """
    aggregated_ratings = materialize_aggregated_ratings(ratings)
    top_items = select_top_unrated_items(
        own_candidates(aggregated_ratings, best=n), n, floor
    ).drop("score")
    is_full_expr = f"max(rank) OVER (PARTITION BY user_id) = {n} AS is_full"
    model_recs = materialize(top_items.selectExpr("*", is_full_expr))
    all_users = ratings.select("user_id").dropna().distinct()
    fallback_users = materialize(
        all_users.join(model_recs.filter(f"rank = {n}"), "user_id", "left_anti")
    )

    candidates = (
        model_recs.filter("NOT is_full")
        .selectExpr(*USER_ITEM_KEY, "rank AS place")
        .union(
            get_popular_unrated_items(aggregated_ratings, fallback_users, n).selectExpr(
                *USER_ITEM_KEY, f"{n} + rank"
            )
        )
    )
    deduplicated = (
        candidates.repartition("user_id")
        .groupBy(USER_ITEM_KEY)
        .agg(F.expr("min(place) AS place"))
    )
    padded_recs = top_k(deduplicated, ["user_id"], ["place"], n).selectExpr(
        "user_id", "rank", "item_id", f"if(place <= {n}, 'model', 'popular') AS origin"
    )
    complete_recs = model_recs.filter("is_full").selectExpr(
        "user_id", "rank", "item_id", "'model' AS origin"
    )
    return complete_recs.union(padded_recs)


def item_audience(
    ratings: DataFrame, n: int = 50, floor: float | None = DEFAULT_FLOOR
) -> DataFrame:
    """Return ``item_id, rank, user_id, score`` for each item's top ``n`` users yet to rate it."""
    unrated = own_candidates(
        materialize_aggregated_ratings(ratings), audience=n
    ).filter("rating IS NULL")
    top_users = top_k(
        filter_above_floor(unrated, "score", floor),
        ["item_id"],
        [F.desc("score"), "user_id"],
        n,
    )
    return top_users.select("item_id", "rank", "user_id", "score")


def explain_try_pick(
    ratings: DataFrame, n_reasons: int = 3, floor: float | None = DEFAULT_FLOOR
) -> DataFrame:
    """Return the rated items that contribute most to the score of each user's try pick.

    Only the picked item's partial products are recomputed, with one matrix lookup per rating.
    The matrix is symmetric, so the join only needs its upper triangle.
    """
    aggregated_ratings = materialize_aggregated_ratings(ratings)
    matrix = materialize(count_pairs(aggregated_ratings))
    picks = select_top_unrated_items(
        score_candidates(matrix, aggregated_ratings, best=1), 1, floor
    )
    picks = materialize(picks.selectExpr("user_id", "item_id AS try_item", "score"))
    rated_items = aggregated_ratings.selectExpr(
        "user_id", "item_id AS because_item", "rating"
    )
    item_pairs = materialize(
        lookup_join(rated_items, picks, ["user_id"], ["because_item"])
    ).selectExpr(
        "*",
        "least(try_item, because_item) AS item_a",
        "greatest(try_item, because_item) AS item_b",
    )
    contributions = lookup_join(
        item_pairs, matrix.filter("item_a < item_b"), ITEM_PAIR_KEY, ["user_id"]
    ).selectExpr(
        "user_id", "try_item", "score", "because_item", "cnt * rating AS contribution"
    )
    top_contributions = top_k(
        contributions, ["user_id"], [F.desc("contribution"), "because_item"], n_reasons
    )
    return top_contributions.select(
        "user_id", "rank", "try_item", "score", "because_item", "contribution"
    )
