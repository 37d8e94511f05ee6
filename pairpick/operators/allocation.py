"""Allocate trial offers: at most one new item per user, with a user quota per item."""

from pyspark.sql import DataFrame

from pairpick.operators.ordering import top_k
from pairpick.operators.selection import (
    DEFAULT_FLOOR,
    filter_above_floor,
    get_unrated_candidates,
)
from pairpick.operators.skew import lookup_join
from pairpick.schemas import USER_ITEM_KEY
from pairpick.sources.scratch import IterationState, materialize, scratch_scope

# Sort key that defines the allocation priority of offers.
PRIORITY_EXPR = "struct(-score AS cost, user_id, item_id) AS turn"


def _prune_infeasible_offers(
    offers: DataFrame, key: str, capacity: dict[str, int]
) -> DataFrame:
    """Drop offers whose ``key`` (user or item) is guaranteed to reach capacity before them.

    This is the case when enough higher-priority offers are certain to fit within the capacity of
    their other key.
    """
    (other_key,) = set(USER_ITEM_KEY) - {key}
    prioritized = offers.selectExpr("*", PRIORITY_EXPR)
    within_capacity = top_k(
        prioritized, [other_key], ["turn"], capacity[other_key]
    ).drop("rank")
    at_capacity = top_k(within_capacity, [key], ["turn"], capacity[key]).filter(
        f"rank = {capacity[key]}"
    )
    cutoffs = materialize(at_capacity.selectExpr(key, "turn AS full_at"))
    with_cutoffs = lookup_join(prioritized, cutoffs, [key], [other_key], "left")
    return with_cutoffs.filter("full_at IS NULL OR turn <= full_at").select(
        offers.columns
    )


def allocate_try_picks(
    scores: DataFrame,
    ratings: DataFrame,
    quota: int = 3,
    floor: float | None = DEFAULT_FLOOR,
) -> DataFrame:
    """Return ``user_id, item_id, score`` for each user with an unrated item above the floor.

    The result matches a greedy allocation that visits offers by descending score, then user and
    item id, and accepts an offer if its user has no item yet and its item has fewer than ``quota``
    users. Unassigned users get a null item and score.

    Instead of scanning offers sequentially, each iteration prunes guaranteed rejections in
    parallel, and the offers left at convergence are accepted. The iteration count is the length of
    the longest chain of dependent rejections, which is small unless most users rank the same items
    similarly.
    """
    if quota < 1:
        raise ValueError("the quota must be at least 1")
    eligible = filter_above_floor(
        get_unrated_candidates(scores, ratings), "score", floor
    )
    offers = IterationState(eligible.select(*USER_ITEM_KEY, "score"), size="count(*)")
    users = materialize(offers.rows.select("user_id").distinct())
    capacity = {"item_id": quota, "user_id": 1}
    previous_size = None
    while offers.measures["size"] != previous_size:
        previous_size = offers.measures["size"]
        for key in capacity:
            with scratch_scope(scores.sparkSession):
                offers.advance(_prune_infeasible_offers(offers.rows, key, capacity))
    return users.join(offers.rows, "user_id", "left")
