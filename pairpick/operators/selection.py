"""Select recommendations from scored items: one new item to try and one to buy again.

* **Try**: the unrated item with the highest score above the ``floor`` threshold.
* **Buy again**: among rated items that have a score, the one with the user's highest rating above
  ``floor``. The score is only a tiebreaker.

Remaining ties are broken by smallest item id or, for the try pick, by an optional seeded hash.
``scores`` has one row per user and item; ``ratings`` contains raw rows. A ``floor`` of ``None``
disables the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpick.functions.hashing import seeded_sort_key
from pairpick.functions.numbers import exceeds
from pairpick.operators.ordering import top_k
from pairpick.operators.ratings import get_latest_ratings, get_rated_pairs
from pairpick.schemas import SCORES_SPEC, USER_ITEM_KEY, validate_schema

DEFAULT_FLOOR = -1.0


def filter_above_floor(
    rows: DataFrame, column: str = "score", floor: float | None = DEFAULT_FLOOR
) -> DataFrame:
    """Keep rows where ``column`` is greater than ``floor``. Null and NaN are always excluded."""
    return rows.filter(exceeds(column, floor))


def _join_user_ratings(scores: DataFrame, ratings: DataFrame, how: str) -> DataFrame:
    validate_schema(scores, SCORES_SPEC, "scores")
    joined = scores.join(get_latest_ratings(ratings), USER_ITEM_KEY, how)
    return joined.select(*USER_ITEM_KEY, "score", "rating")


def label_candidates(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return every user-item pair that is scored, rated or both, with ``score, rating, is_rated``."""
    return _join_user_ratings(scores, ratings, "full").withColumn(
        "is_rated", F.isnotnull("rating")
    )


def get_rated_candidates(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the scored items that the user has rated, with the latest ``rating``."""
    return _join_user_ratings(scores, ratings, "inner")


def get_unrated_candidates(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the scored items that the user has not rated. Zero or negative ratings count as rated."""
    validate_schema(scores, SCORES_SPEC, "scores")
    return scores.join(get_rated_pairs(ratings), USER_ITEM_KEY, "left_anti")


def _try_order(seed: int | None) -> list[Column]:
    tiebreaker = [] if seed is None else [seeded_sort_key(seed, *USER_ITEM_KEY)]
    return [F.expr("-score"), *tiebreaker, F.col("item_id")]


def _buy_again_order() -> list[Column]:
    """Return the buy-again sort keys, negated rather than descending so that NaN scores sort last."""
    return [F.expr("-rating"), F.expr("-score"), F.col("item_id")]


def _is_buy_again_eligible(floor: float | None) -> Column:
    return exceeds("rating", floor) & F.isnotnull("score")


def pick_try(
    scores: DataFrame,
    ratings: DataFrame,
    floor: float | None = DEFAULT_FLOOR,
    seed: int | None = None,
) -> DataFrame:
    """Return ``user_id, item_id, score`` for each user's try pick.

    With a ``seed``, tie-breaking is uniform, independent per user and reproducible.
    """
    eligible = filter_above_floor(
        get_unrated_candidates(scores, ratings), "score", floor
    )
    return top_k(eligible, ["user_id"], _try_order(seed), 1).select(
        *USER_ITEM_KEY, "score"
    )


def pick_buy_again(
    scores: DataFrame, ratings: DataFrame, floor: float | None = DEFAULT_FLOOR
) -> DataFrame:
    """Return ``user_id, item_id, rating, score`` for each user's buy-again pick."""
    eligible = get_rated_candidates(scores, ratings).filter(
        _is_buy_again_eligible(floor)
    )
    top_items = top_k(eligible, ["user_id"], _buy_again_order(), 1)
    return top_items.select(*USER_ITEM_KEY, "rating", "score")


def select_top_unrated_items(
    candidates: DataFrame, n: int, floor: float | None = DEFAULT_FLOOR
) -> DataFrame:
    """Return ``user_id, rank, item_id, score`` for each user's top ``n`` unrated labelled candidates."""
    eligible = filter_above_floor(candidates.filter("rating IS NULL"), "score", floor)
    top_items = top_k(eligible, ["user_id"], _try_order(None), n)
    return top_items.select(
        "user_id", "rank", *candidates.drop("user_id", "rating").columns
    )


def select_picks(
    candidates: DataFrame, floor: float | None = DEFAULT_FLOOR, seed: int | None = None
) -> DataFrame:
    """Compute ``user_id, try_item, buy_again_item`` in a single pass over labelled candidates.

    Returns one row per user. A pick is null if no item is eligible.
    """

    def first_eligible_item(is_eligible: Column, sort_keys: list[Column]) -> Column:
        return F.min(F.when(is_eligible, F.struct(*sort_keys)))["item_id"]

    is_try_eligible = F.isnull("rating") & exceeds("score", floor)
    return candidates.groupBy("user_id").agg(
        first_eligible_item(is_try_eligible, _try_order(seed)).alias("try_item"),
        first_eligible_item(_is_buy_again_eligible(floor), _buy_again_order()).alias(
            "buy_again_item"
        ),
    )


def select_recommendations(
    scores: DataFrame,
    ratings: DataFrame,
    floor: float | None = DEFAULT_FLOOR,
    seed: int | None = None,
) -> DataFrame:
    """Select both picks from precomputed scores for every user with a score or a rating."""
    return select_picks(label_candidates(scores, ratings), floor, seed)
