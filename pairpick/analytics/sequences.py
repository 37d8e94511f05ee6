"""Co-occurrence that takes the order and timing of a user's ratings into account."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.operators.cooccurrence import count_pairs, self_join_by_group
from pairpick.operators.ordering import top_k, with_previous_value
from pairpick.operators.ratings import filter_valid_ratings
from pairpick.schemas import ITEM_PAIR_KEY, USER_ITEM_KEY
from pairpick.sources.scratch import materialize

MICROSECONDS_PER_MINUTE = 60_000_000


def cooccurrence_capped_histories(ratings: DataFrame, max_items: int = 20) -> DataFrame:
    """Count distinct users per item pair, using each user's ``max_items`` most recent items."""
    last_seen = (
        filter_valid_ratings(ratings)
        .groupBy(USER_ITEM_KEY)
        .agg(*alias_expressions(seq="max(seq)"))
    )
    recent_items = top_k(last_seen, ["user_id"], [F.desc("seq"), "item_id"], max_items)
    return count_pairs(
        materialize(recent_items.select(USER_ITEM_KEY)).withColumn("times", F.lit(1))
    )


def _filter_timestamped_ratings(ratings: DataFrame) -> DataFrame:
    return filter_valid_ratings(ratings).filter("rated_at IS NOT NULL")


def sessionize_items(ratings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize ratings into distinct ``user_id, session, item_id`` rows.

    Inactivity longer than ``gap_minutes`` starts a new session. Events are grouped into time
    buckets of that length, so a bucket never spans two sessions. Only each user's non-empty buckets
    are sorted, and their number is bounded by the time range regardless of the user's event count.
    """
    gap_micros = gap_minutes * MICROSECONDS_PER_MINUTE
    events = _filter_timestamped_ratings(ratings).selectExpr(
        *USER_ITEM_KEY, "unix_micros(rated_at) AS moment"
    )
    bucketed = materialize(
        events.groupBy(
            *USER_ITEM_KEY,
            *alias_expressions(slot=f"moment - pmod(moment, {gap_micros})"),
        ).agg(*alias_expressions(opened="min(moment)", closed="max(moment)"))
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    sessions = (
        bucketed.groupBy("user_id", "slot")
        .agg(*alias_expressions(opened="min(opened)", closed="max(closed)"))
        .withColumn(
            "after_pause",
            F.col("opened") - F.lag("closed").over(user_window) > gap_micros,
        )
        .select(
            "user_id",
            "slot",
            F.count_if("after_pause").over(user_window).alias("session"),
        )
    )
    sessionized = bucketed.join(sessions, ["user_id", "slot"])
    return sessionized.select("user_id", "session", "item_id").distinct()


def cooccurrence_by_session(ratings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Count the shared sessions and their distinct users for each pair with ``item_a < item_b``."""
    return (
        self_join_by_group(
            materialize(sessionize_items(ratings, gap_minutes)), ["user_id", "session"]
        )
        .filter("item_a < item_b")
        .groupBy(ITEM_PAIR_KEY)
        .agg(
            *alias_expressions(n_sessions="count(*)", n_users="count(DISTINCT user_id)")
        )
    )


def next_item_transitions(ratings: DataFrame) -> DataFrame:
    """Compute next-item transition counts and probabilities, excluding self-transitions."""
    order_cols = ["rated_at", "seq", "item_id"]
    events = materialize(
        _filter_timestamped_ratings(ratings).select("user_id", *order_cols).distinct()
    )
    transitions = materialize(
        with_previous_value(events, ["user_id"], order_cols, "item_id", "from_item")
        .filter("from_item != item_id")
        .groupBy("from_item", *alias_expressions(to_item="item_id"))
        .agg(*alias_expressions(n_moves="count(*)"))
    )
    totals = materialize(
        transitions.groupBy("from_item").agg(*alias_expressions(total="sum(n_moves)"))
    )
    return transitions.join(totals, "from_item").selectExpr(
        "from_item", "to_item", "n_moves", "n_moves / total AS probability"
    )
