"""Recommender variants with alternative weighting of the matrix or the ratings.

Scores are floating-point sums whose last digits depend on summation order, so they are rounded
for ranking and returned unrounded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.dates import utc_date
from pairpick.functions.naming import alias_expressions
from pairpick.functions.numbers import rounded
from pairpick.operators.cooccurrence import count_pairs, mirror_upper_triangle
from pairpick.operators.holdout import last_load
from pairpick.operators.neighbours import COSINE, rater_overlaps
from pairpick.operators.ordering import top_k
from pairpick.operators.ratings import materialize_aggregated_ratings, aggregate_ratings
from pairpick.operators.scoring import score_candidates
from pairpick.operators.selection import DEFAULT_FLOOR, filter_above_floor
from pairpick.operators.skew import lookup_join, tiled_join
from pairpick.plans.recommend import own_candidates
from pairpick.schemas import ITEM_PAIR_KEY, USER_ITEM_KEY
from pairpick.sources.scratch import materialize

COSINE_DECIMALS = 9
DECAY_DECIMALS = 6


def _top_n_by_rounded_score(
    candidates: DataFrame, n: int, decimals: int, floor: float | None
) -> DataFrame:
    unrated = candidates.filter("rating IS NULL").withColumn(
        "rounded", rounded("score", decimals)
    )
    top_n = top_k(unrated, ["user_id"], [F.expr("-rounded"), "item_id"], n)
    return filter_above_floor(top_n, "rounded", floor).select(
        "user_id", "rank", "item_id", "score"
    )


def recommend_pruned_cosine(
    ratings: DataFrame,
    neighbours: int = 20,
    n: int = 10,
    floor: float | None = DEFAULT_FLOOR,
) -> DataFrame:
    """Return ``user_id, rank, item_id, score`` using each item's nearest cosine neighbours.

    Cosine similarity normalizes counts for item popularity, and pruning bounds the number of score
    terms per rating.
    """
    aggregated_ratings = materialize_aggregated_ratings(ratings)
    similarities = mirror_upper_triangle(
        rater_overlaps(aggregated_ratings).selectExpr(
            *ITEM_PAIR_KEY, f"{COSINE} AS cosine"
        )
    )
    top_neighbours = top_k(
        similarities,
        ["item_b"],
        [-rounded("cosine", COSINE_DECIMALS), "item_a"],
        neighbours,
    )
    model = materialize(top_neighbours.selectExpr(*ITEM_PAIR_KEY, "cosine AS cnt"))
    candidates = score_candidates(model, aggregated_ratings, n, COSINE_DECIMALS)
    return _top_n_by_rounded_score(candidates, n, COSINE_DECIMALS, floor)


def recommend_time_decay(
    ratings: DataFrame, half_life_days: float = 30, floor: float | None = DEFAULT_FLOOR
) -> DataFrame:
    """Return each user's top unrated item as ``user_id, item_id, score``, with time decay.

    A rating's age is the number of days from the user's latest rating of the item to the latest
    load. The rating date is ``rated_at`` in UTC, falling back to ``load_date``. Decay applies only
    to ratings, not to the co-occurrence matrix.
    """
    dated_ratings = ratings.withColumn(
        "day", F.coalesce(utc_date("rated_at"), "load_date")
    )
    age_sql = f"greatest(datediff(DATE '{last_load(ratings)}', last_day), 0)"
    decayed_ratings = aggregate_ratings(dated_ratings, last_day="max(day)").selectExpr(
        *USER_ITEM_KEY,
        "times",
        f"rating * power(0.5d, {age_sql} / double({half_life_days})) AS rating",
    )
    candidates = own_candidates(materialize(decayed_ratings), 1, DECAY_DECIMALS)
    return _top_n_by_rounded_score(candidates, 1, DECAY_DECIMALS, floor).drop("rank")


def _join_rated_neighbours(
    targets: DataFrame, own: DataFrame, cells: DataFrame
) -> DataFrame:
    """Join each ``user_id, item_a`` to every ``item_b`` with both a user ``rating`` and a ``cnt``.

    Each target is joined to the smaller of its user's history and its item's matrix row, then
    looked up in the other. This limits join fan-out from heavy users and popular items.
    """
    history_sizes = materialize(
        own.groupBy("user_id").agg(*alias_expressions(n_rated="count(*)"))
    )
    matrix_row_sizes = materialize(
        cells.groupBy("item_a").agg(*alias_expressions(n_cells="count(*)"))
    )
    targets_with_sizes = lookup_join(targets, history_sizes, ["user_id"], ["item_a"])
    targets_with_sizes = materialize(
        lookup_join(targets_with_sizes, matrix_row_sizes, ["item_a"], ["user_id"])
    )
    history_matches, matrix_matches = (
        tiled_join(
            targets_with_sizes.filter(predicate).select(targets.columns),
            right_df,
            [join_key],
        )
        for predicate, right_df, join_key in (
            ("n_rated <= n_cells", own, "user_id"),
            ("n_rated > n_cells", cells, "item_a"),
        )
    )
    with_counts = lookup_join(history_matches, cells, ITEM_PAIR_KEY, ["user_id"])
    return with_counts.unionByName(
        lookup_join(matrix_matches, own, ["user_id", "item_b"], ["item_a"])
    )


def predict_ratings(ratings: DataFrame, user_item_pairs: DataFrame) -> DataFrame:
    """Predict a rating for each ``user_id, item_id`` in ``user_item_pairs``. Pairs must be unique.

    ``predicted`` is the mean of the user's other ratings, weighted by each item's co-occurrence
    count with the target item. ``support`` is the number of contributing items; when it is zero,
    ``predicted`` is null.
    """
    aggregated_ratings = materialize_aggregated_ratings(ratings)
    targets = user_item_pairs.select(USER_ITEM_KEY)
    rated_neighbours = _join_rated_neighbours(
        targets.withColumnRenamed("item_id", "item_a"),
        aggregated_ratings.selectExpr("user_id", "item_id AS item_b", "rating"),
        materialize(count_pairs(aggregated_ratings).filter("item_a != item_b")),
    )
    weighted_means = rated_neighbours.groupBy(
        "user_id", F.expr("item_a AS item_id")
    ).agg(
        *alias_expressions(
            support="count(*)",
            predicted="least(greatest(sum(cnt * rating) / sum(cnt), min(rating)), max(rating))",
        )
    )
    return targets.join(weighted_means, USER_ITEM_KEY, "left").fillna({"support": 0})
