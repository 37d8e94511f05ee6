"""Popularity-based recommendations of unrated items, used as a fallback and as a baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.operators.ordering import top_k, with_global_row_number
from pairpick.operators.ratings import count_raters_per_item
from pairpick.operators.skew import get_max_and_total_row_counts, lookup_join
from pairpick.sources.scratch import materialize


def get_popular_unrated_items(pairs: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """Return ``user_id, rank, item_id`` for each user's ``n`` unrated items with the most raters.

    Avoids cross joining ``users`` with the full popularity ranking. Each of a user's first ``n``
    unrated positions is at most ``n`` positions after the top or after one they have rated, so only
    those are considered. The result is exact regardless of how many items the user has rated.

    ``pairs`` must be materialized, with one row per user and item. Ties go to the smallest item id.
    """
    longest_history, _ = get_max_and_total_row_counts(pairs, ["user_id"])
    item_ranks = materialize(
        with_global_row_number(
            count_raters_per_item(pairs), [F.desc("n_users"), "item_id"], "place"
        )
        .filter(f"place <= {longest_history + n}")
        .select("item_id", "place")
    )
    ranked_pairs = lookup_join(pairs, item_ranks, ["item_id"], ["user_id"])
    rated_positions = ranked_pairs.join(users, "user_id").select("user_id", "place")
    unrated_positions = (
        rated_positions.union(users.selectExpr("user_id", "0L AS place"))
        .selectExpr(
            "user_id",
            "place AS origin",
            f"explode(sequence(place, place + {n})) AS place",
        )
        .groupBy("user_id", "place")
        .agg(F.expr("bool_and(place != origin) AS is_free"))
        .filter("is_free")
    )
    top_unrated = materialize(top_k(unrated_positions, ["user_id"], ["place"], n))
    recommendations = lookup_join(top_unrated, item_ranks, ["place"], ["user_id"])
    return recommendations.select("user_id", "rank", "item_id")
