"""Detect rating rings: accounts that coordinate a push attack to get an item recommended."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairpick.functions.dates import utc_date
from pairpick.functions.naming import alias_expressions
from pairpick.operators.ratings import filter_valid_ratings
from pairpick.operators.skew import lookup_join, tiled_join
from pairpick.schemas import USER_ITEM_KEY
from pairpick.sources.scratch import materialize

LINK_KEYS = ["pushed_item", "anchor"]
RING_KEYS = ["pushed_item", "started"]


def _aggregate_window_activity(ratings: DataFrame, span_days: int) -> DataFrame:
    """Return the maximum rating per user, item and sliding window. ``span`` is the start day."""
    dated_ratings = filter_valid_ratings(ratings).withColumn(
        "day", F.coalesce(utc_date("rated_at"), "load_date")
    )
    windows_expr = (
        f"explode(sequence(unix_date(day) - {span_days - 1}, unix_date(day))) AS span"
    )
    return (
        dated_ratings.selectExpr(*USER_ITEM_KEY, "rating", windows_expr)
        .groupBy(*USER_ITEM_KEY, "span")
        .agg(*alias_expressions(rating="max(rating)"))
    )


def _find_push_events(
    activity: DataFrame, praise: float, min_accounts: int
) -> DataFrame:
    """Pair each high rating with every more popular item (``anchor``) the user rated in the window.

    Items that never reach ``min_accounts`` raters in one window can't be part of a burst, so they
    are filtered out before the self-join.
    """
    active_item_windows = (
        activity.groupBy("item_id", "span").count().filter(f"count >= {min_accounts}")
    )
    rater_counts = activity.groupBy("item_id").agg(
        *alias_expressions(raters="count(DISTINCT user_id)")
    )
    candidate_items = materialize(
        rater_counts.join(active_item_windows, "item_id", "left_semi")
    )
    candidate_activity = materialize(
        lookup_join(activity, candidate_items, ["item_id"], ["user_id"])
    )
    high_ratings = candidate_activity.filter(f"rating >= {praise}").selectExpr(
        "user_id", "span", "item_id AS pushed_item", "raters"
    )
    anchors = candidate_activity.selectExpr(
        "user_id", "span", "item_id AS anchor", "raters AS anchor_raters"
    )
    push_events = tiled_join(high_ratings, anchors, ["user_id", "span"])
    return push_events.filter("anchor_raters > raters").drop("anchor_raters")


def _detect_bursts(
    push_events: DataFrame, traffic: DataFrame, min_accounts: int
) -> DataFrame:
    """Find windows where an item-anchor pair occurs more often than overall traffic predicts.

    ``surprise`` is the Poisson log-likelihood ratio of the observed versus the expected count.
    """
    total_traffic = traffic.selectExpr("sum(traffic)").scalar()
    llr_expr = "accounts * (ln(accounts / expected) - 1) + expected"
    return (
        push_events.groupBy(*LINK_KEYS, "span")
        .agg(*alias_expressions(accounts="count(*)"))
        .withColumn("ever", F.sum("accounts").over(Window.partitionBy(*LINK_KEYS)))
        .filter(f"accounts >= {min_accounts}")
        .join(traffic, "span")
        .withColumn("expected", F.col("ever") * (F.col("traffic") / total_traffic))
        .filter("accounts > expected")
        .selectExpr(*LINK_KEYS, "span", f"{llr_expr} AS surprise")
    )


def detect_rating_rings(
    ratings: DataFrame,
    min_accounts: int = 3,
    false_alarms: float = 0.1,
    praise: float = 4.5,
    span_days: int = 2,
) -> DataFrame:
    """Return one row per suspected ring (keyed by ``pushed_item, started``) and member, for review.

    An item is recommended to a user only through co-occurrence with items that user rated. A ring
    must therefore rate its target highly alongside more popular anchor items, which shows up as
    many accounts rating the same item-anchor pair within ``span_days``. Bursts for the same target
    in overlapping windows are merged into one ring. Accounts are grouped by activity, with no
    pairwise comparison.

    The evidence is ``n_accounts``, their ``rater_share`` among all raters of the item, each
    member's anchor count, and the ``surprise`` of the ring's strongest burst. Organic spikes can
    look similar, so review the rings with the highest ``surprise`` and ``rater_share`` first.

    Every pair is tested in every window, and the probability of reaching a ``surprise`` of ``s`` by
    chance is below ``exp(-s)``. The threshold is Bonferroni-corrected for the number of tests, so
    legitimate traffic of any volume averages fewer than ``false_alarms`` false-positive bursts.
    """
    activity = materialize(_aggregate_window_activity(ratings, span_days))
    traffic = materialize(
        activity.groupBy("span").agg(*alias_expressions(traffic="count(*)"))
    )
    push_events = materialize(_find_push_events(activity, praise, min_accounts))
    n_tests = push_events.select(LINK_KEYS).distinct().count() * traffic.count()
    is_significant = F.col("surprise") >= math.log(max(n_tests, 1) / false_alarms)
    bursts = materialize(
        _detect_bursts(push_events, traffic, min_accounts).filter(is_significant)
    )

    item_window = Window.partitionBy("pushed_item").orderBy("span")
    overlaps_previous = F.col("span") - F.lag("span").over(item_window) < span_days
    campaigns = (
        bursts.select("pushed_item", "span")
        .distinct()
        .withColumn(
            "opening",
            F.when(overlaps_previous, None).otherwise(F.date_from_unix_date("span")),
        )
        .select(
            "pushed_item", "span", F.max("opening").over(item_window).alias("started")
        )
    )
    members = materialize(
        push_events.join(
            bursts.join(campaigns, ["pushed_item", "span"]), [*LINK_KEYS, "span"]
        )
        .groupBy(*RING_KEYS, "raters", "user_id")
        .agg(
            *alias_expressions(
                n_anchors="count(DISTINCT anchor)", surprise="max(surprise)"
            )
        )
    )
    ring_stats = members.groupBy(RING_KEYS).agg(
        *alias_expressions(
            n_accounts="count(*)",
            rater_share="count(*) / max(raters)",
            surprise="max(surprise)",
        )
    )
    return members.select(*RING_KEYS, "user_id", "n_anchors").join(
        materialize(ring_stats), RING_KEYS
    )
