"""Detect rating rings on sites with open registration, based on rating timestamps.

A ring's accounts give a target item the maximum rating in quick succession. They also co-rate
camouflage items, at the same time or days earlier, which separates rings from benign patterns:
shoppers at a sale share no other items, households are too small, club members rate days apart,
and review panels give no maximum ratings. Accounts are grouped by activity, with no pairwise
comparison.
"""

import datetime
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.operators.ordering import with_previous_value, with_running_total
from pairpick.operators.ratings import MAX_RATING, filter_valid_ratings
from pairpick.operators.skew import lookup_join, tiled_join
from pairpick.schemas import USER_ITEM_KEY
from pairpick.sources.scratch import materialize

BURST_KEYS = ["pushed_item", "started"]
SECONDS_PER_DAY = 86_400
# Camouflage ratings count as coordinated if they fall in the same two-day sliding window.
DAY_WINDOWS_EXPR = (
    f"explode(array(at DIV {SECONDS_PER_DAY}, at DIV {SECONDS_PER_DAY} - 1)) AS span"
)


def _detect_bursts(
    events: DataFrame, gap: datetime.timedelta, min_accounts: int
) -> DataFrame:
    """Find bursts of maximum ratings in which consecutive ratings are at most ``gap`` apart.

    Returns ``BURST_KEYS, ended, size, user_id`` for bursts with at least ``min_accounts`` users.
    """
    order_cols = ["at", "user_id"]
    top_ratings = materialize(events.filter("is_praise").drop("is_praise"))
    lagged = materialize(
        with_previous_value(top_ratings, ["item_id"], order_cols, "at", "previous")
    )
    new_run_flag = F.expr(f"if(at - previous <= {gap.total_seconds()}, 0, 1)")
    runs = materialize(
        with_running_total(lagged, ["item_id"], order_cols, new_run_flag, "run")
    )
    bursts = (
        runs.groupBy("item_id", "run")
        .agg(
            *alias_expressions(
                started="min(at)", ended="max(at)", size="count(DISTINCT user_id)"
            )
        )
        .filter(f"size >= {min_accounts}")
    )
    burst_events = lookup_join(
        runs, materialize(bursts), ["item_id", "run"], ["user_id"]
    )
    members = burst_events.selectExpr(
        "item_id AS pushed_item", "started", "ended", "size", "user_id"
    )
    return members.distinct()


def _find_camouflage_items(member_activity: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``BURST_KEYS, item_id, span, surprise`` for items co-rated by most of a burst's users.

    ``surprise`` is the Poisson log-likelihood ratio of the number of those users. The baseline rate
    is the fraction of all accounts active in that window who rated the item.
    """
    activity = materialize(
        events.selectExpr(*USER_ITEM_KEY, DAY_WINDOWS_EXPR).distinct()
    )
    active_user_counts = activity.groupBy("span").agg(
        *alias_expressions(n_active="count(DISTINCT user_id)")
    )
    rater_counts = activity.groupBy("item_id", "span").agg(
        *alias_expressions(n_raters="count(*)")
    )
    return (
        member_activity.groupBy(*BURST_KEYS, "size", "item_id", "span")
        .count()
        .filter("2 * count > size")
        .join(rater_counts.join(active_user_counts, "span"), ["item_id", "span"])
        .withColumn("expected", F.expr("size * n_raters / n_active"))
        .filter("count > expected")
        .withColumn("surprise", F.expr("count * (ln(count / expected) - 1) + expected"))
        .groupBy(*BURST_KEYS, "item_id")
        .agg(*alias_expressions(best="max(struct(count, surprise, span))"))
        .select(*BURST_KEYS, "item_id", "best.span", "best.surprise")
    )


def detect_covered_bursts(
    ratings: DataFrame,
    min_accounts: int = 5,
    gap: datetime.timedelta = datetime.timedelta(hours=2),
    lookback: datetime.timedelta = datetime.timedelta(days=14),
    false_alarms: float = 0.1,
) -> DataFrame:
    """Return one row per suspected ring and member, for review.

    Rings are keyed by ``pushed_item, started``. Each member rated at least half of the ring's
    ``n_cover`` camouflage items, up to ``lookback`` before the burst; ``n_covered`` is the member's
    count. The threshold on the camouflage items' total ``surprise`` allows about ``false_alarms``
    false positives across all bursts. Ratings without a timestamp are ignored.
    """
    timestamped = filter_valid_ratings(ratings).filter("rated_at IS NOT NULL")
    epoch_expr = "unix_seconds(rated_at) AS at"
    is_top_rating_expr = f"rating = {MAX_RATING} AS is_praise"
    events = materialize(
        timestamped.selectExpr(
            *USER_ITEM_KEY, epoch_expr, is_top_rating_expr
        ).distinct()
    )
    bursts = materialize(_detect_bursts(events, gap, min_accounts))
    member_activity = materialize(
        tiled_join(bursts, events, ["user_id"])
        .filter(
            f"at BETWEEN started - {lookback.total_seconds()} AND ended + {gap.total_seconds()}"
        )
        .filter("item_id != pushed_item")
        .selectExpr(*BURST_KEYS, "size", *USER_ITEM_KEY, DAY_WINDOWS_EXPR)
        .distinct()
    )
    camouflage_items = materialize(_find_camouflage_items(member_activity, events))

    n_tests = max(member_activity.select(*BURST_KEYS, "item_id").distinct().count(), 1)
    suspicious_bursts = (
        camouflage_items.groupBy(BURST_KEYS)
        .agg(*alias_expressions(n_cover="count(*)", surprise="sum(surprise)"))
        .filter(F.col("surprise") >= math.log(n_tests / false_alarms))
    )
    members = materialize(
        member_activity.join(
            camouflage_items, [*BURST_KEYS, "item_id", "span"], "left_semi"
        )
        .groupBy(*BURST_KEYS, "user_id")
        .agg(*alias_expressions(n_covered="count(*)"))
        .join(suspicious_bursts, BURST_KEYS)
        .filter("2 * n_covered >= n_cover")
    )
    ring_sizes = members.groupBy(BURST_KEYS).agg(
        *alias_expressions(n_accounts="count(*)")
    )
    rings = lookup_join(members, materialize(ring_sizes), BURST_KEYS, ["user_id"])
    return rings.withColumn("started", F.timestamp_seconds("started"))
