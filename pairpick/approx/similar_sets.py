"""Set similarity joins for items (by raters) and users (by items) without an all-pairs comparison.

Both jobs generate candidates cheaply, then keep only those whose exact Jaccard similarity meets
the threshold. Sets are never collected into a single row.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.hashing import hash_bucket
from pairpick.functions.naming import alias_expressions
from pairpick.functions.vectors import array_expr
from pairpick.operators.cooccurrence import alias_pair_side
from pairpick.operators.ordering import top_k, with_running_total
from pairpick.operators.ratings import get_rated_pairs, count_raters_per_item
from pairpick.operators.skew import lookup_join, tiled_join
from pairpick.sources.scratch import IterationState, materialize, scratch_scope

# Initial target size of a hash bucket of an item's raters, and its growth factor per iteration.
CIRCLE_GROWTH = 16
# Set sizes within this ratio may share a size class. Each size up to 8 has its own class.
SIZE_CLASS_RATIO = 1.14
# Up to this bucket size, comparing all pairs is cheaper than replicating users across size classes.
SMALL_CIRCLE = 64


def _build_sketch_aggregates(member_col: str) -> dict[str, str]:
    """Build aggregates for a set's ``size`` and ``bits``, a 64-bit bitmap of its hashed members."""
    return {
        "size": "count(*)",
        "bits": f"bit_or(shiftleft(1L, pmod(hash({member_col}), 64)))",
    }


def _build_jaccard_bound_filter(
    threshold: float, limit_a: str = "size_a", limit_b: str = "size_b"
) -> str:
    """Build a predicate that checks whether a pair's Jaccard upper bound meets ``threshold``.

    Both limits cap the overlap, and each bit set in only one bitmap implies an unshared member.
    """
    max_overlap = f"least({limit_a}, {limit_b}, (size_a + size_b - bit_count(bits_a ^ bits_b)) DIV 2)"
    return f"{max_overlap} / (size_a + size_b - {max_overlap}) >= {threshold}"


def _size_bucket_expr(size: str, ratio: float = SIZE_CLASS_RATIO) -> str:
    return f"floor(log({ratio!r}d, {size}))"


def exact_jaccard(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``set_a, set_b, jaccard`` for overlapping ``set_a, set_b, size_a, size_b`` candidates.

    ``members`` is a materialized ``set_id, member`` table. The smaller set probes the larger one.
    """
    probes = candidates.selectExpr(
        "set_a",
        "set_b",
        "size_a + size_b AS sizes",
        "if(size_a <= size_b, set_a, set_b) AS set_id",
    )
    return (
        tiled_join(materialize(probes.distinct()), members, ["set_id"])
        .withColumn("set_id", F.expr("if(set_id = set_a, set_b, set_a)"))
        .join(members, ["set_id", "member"], "left_semi")
        .groupBy("set_a", "set_b", "sizes")
        .count()
        .selectExpr("set_a", "set_b", "count / (sizes - count) AS jaccard")
    )


def similar_items(
    ratings: DataFrame, threshold: float = 0.3, recall: float = 0.95
) -> DataFrame:
    """Find pairs ``item_a < item_b`` whose rater sets have ``jaccard`` of at least ``threshold``.

    Uses MinHash LSH: items are candidates if both hashes of any band match. The band count is set
    so that a pair at the threshold is found with probability ``recall``; identical sets are always
    found. Buckets are also split by size class to avoid comparing popular items with rare ones.
    """
    n_bands = math.ceil(math.log(1 - recall) / math.log(1 - min(threshold, 0.99) ** 2))
    pairs = materialize(get_rated_pairs(ratings))
    min_hashes = [f"min(xxhash64({seed}, user_id))" for seed in range(2 * n_bands)]
    band_hashes = array_expr(
        lambda band: f"xxhash64({min_hashes[2 * band]}, {min_hashes[2 * band + 1]})",
        n_bands,
    )
    signatures = pairs.groupBy("item_id").agg(
        *alias_expressions(**_build_sketch_aggregates("user_id"), keys=band_hashes)
    )
    buckets = materialize(
        signatures.withColumn("whole", F.xxhash64("keys"))
    ).selectExpr(
        "item_id AS set_id",
        "size",
        "bits",
        "whole",
        "posexplode(keys) AS (band, bucket)",
    )
    # The larger of two similar sets is in the smaller one's size class, or in the next.
    size_class = _size_bucket_expr("size", SIZE_CLASS_RATIO / threshold)
    smaller = buckets.selectExpr(
        "*", f"explode(array({size_class}, {size_class} + 1)) AS size_class"
    )
    larger = buckets.selectExpr("*", f"{size_class} AS size_class")
    join_keys = ["bucket", "size_class"]
    # Identical signatures collide in every band, so keep only the first band to avoid duplicates.
    candidates = (
        tiled_join(
            alias_pair_side(smaller, "a", join_keys),
            alias_pair_side(larger, "b", join_keys),
            join_keys,
        )
        .filter(
            "(size_a, set_a) < (size_b, set_b) AND (whole_a != whole_b OR band_a = 0)"
        )
        .filter(_build_jaccard_bound_filter(threshold))
    )
    similarities = exact_jaccard(
        candidates, pairs.selectExpr("item_id AS set_id", "user_id AS member")
    )
    return similarities.filter(f"jaccard >= {threshold}").selectExpr(
        "least(set_a, set_b) AS item_a", "greatest(set_a, set_b) AS item_b", "jaccard"
    )


def _select_prefix_items(
    pairs: DataFrame, threshold: float, min_items: int
) -> DataFrame:
    """Select each user's prefix: enough of their rarest items that any match must share one.

    ``rest`` counts the user's items from the current one onward, an upper bound on the overlap.
    """
    user_sketches = pairs.groupBy("user_id").agg(
        *alias_expressions(**_build_sketch_aggregates("item_id"))
    )
    user_sketches, rater_counts = map(
        materialize,
        (user_sketches.filter(f"size >= {min_items}"), count_raters_per_item(pairs)),
    )
    user_items = lookup_join(
        pairs, user_sketches, ["user_id"], ["item_id"], counted_in="size"
    )
    enriched_items = materialize(
        lookup_join(
            user_items, rater_counts, ["item_id"], ["user_id"], counted_in="n_users"
        )
    )
    popularity_order = [F.desc("n_users"), "item_id"]
    ranked_items = with_running_total(
        enriched_items, ["user_id"], popularity_order, F.lit(1), "rest"
    )
    return ranked_items.filter(f"rest / size >= {threshold}").withColumnRenamed(
        "user_id", "set_id"
    )


def _meetings(seekers: DataFrame, others: DataFrame, threshold: float) -> DataFrame:
    """Join users within each hash bucket (``circle``), applying size and positional filters.

    In a large (``crowded``) bucket, each side is replicated to the size classes it could match, and
    both classes are part of the join key. This avoids pairing the many users who share a popular
    item but too little else.
    """
    min_size = f"ceil({threshold} * size)"
    max_size = f"floor(rest + rest / {threshold}) - size"
    min_class, max_class, size_class = (
        f"if(crowded, {_size_bucket_expr(n)}, 0)" for n in (min_size, max_size, "size")
    )
    candidate_classes = f"explode(sequence({min_class}, {max_class}))"
    join_keys = ["item_id", "circle", "seeker_class", "other_class"]
    seekers = seekers.selectExpr(
        "*", f"{size_class} AS seeker_class", f"{candidate_classes} AS other_class"
    )
    others = others.selectExpr(
        "*", f"{candidate_classes} AS seeker_class", f"{size_class} AS other_class"
    )
    joined = tiled_join(
        alias_pair_side(seekers, "a", join_keys),
        alias_pair_side(others, "b", join_keys),
        join_keys,
    )
    max_overlap = "least(rest_a, rest_b)"
    return joined.filter(
        f"{max_overlap} / (size_a + size_b - {max_overlap}) >= {threshold} OR crowded_a"
    )


def _find_candidate_pairs(
    seekers: DataFrame, others: DataFrame, threshold: float
) -> DataFrame:
    joined = _meetings(seekers, others, threshold)
    return joined.filter("set_a != set_b").filter(
        _build_jaccard_bound_filter(threshold, "rest_a", "rest_b")
    )


def similar_users(
    ratings: DataFrame, n: int = 5, threshold: float = 0.5, min_items: int = 3
) -> DataFrame:
    """Return ``user_id, similar_user, jaccard`` with up to ``n`` matches per user.

    Prefix filtering requires a match to share one of the user's rarest items. Each item's raters
    are hashed into small buckets and compared within them. Users with ``n`` matches stop searching,
    so the search ends early for the many raters of popular items. For the remaining users, buckets
    grow until one holds all of the item's raters of a compatible set size, so a user gets fewer
    than ``n`` matches only if no more exist.
    """
    pairs = materialize(get_rated_pairs(ratings))
    members = pairs.selectExpr("user_id AS set_id", "item_id AS member")
    prefix_items = materialize(_select_prefix_items(pairs, threshold, min_items))
    empty_matches = prefix_items.selectExpr(
        "set_id AS set_a", "set_id AS set_b", "0d AS jaccard"
    ).limit(0)
    matches = IterationState(empty_matches)
    pending = IterationState(prefix_items, size="count(*)")
    bucket_size = CIRCLE_GROWTH
    while pending.measures["size"]:
        bucket = hash_bucket(
            ["set_id", "item_id"], F.ceil(F.col("n_users") / bucket_size)
        )
        is_large_bucket = F.expr(f"least(n_users, {bucket_size}) > {SMALL_CIRCLE}")
        probe_rows, index_rows = (
            df.withColumns({"circle": bucket, "crowded": is_large_bucket}).drop(
                "n_users"
            )
            for df in (pending.rows, prefix_items)
        )
        with scratch_scope(ratings.sparkSession):
            similarities = exact_jaccard(
                _find_candidate_pairs(probe_rows, index_rows, threshold), members
            )
            all_matches = similarities.filter(f"jaccard >= {threshold}").union(
                matches.rows.drop("rank")
            )
            matches.advance(
                top_k(
                    all_matches.distinct(), ["set_a"], [F.desc("jaccard"), "set_b"], n
                )
            )
        completed_users = matches.rows.filter(f"rank = {n}").selectExpr(
            "set_a AS set_id"
        )
        pending.advance(
            pending.rows.filter(f"n_users > {bucket_size}").join(
                completed_users, "set_id", "left_anti"
            )
        )
        # Drop items whose raters fit in a single bucket, as they have been fully searched.
        prefix_items = prefix_items.filter(f"n_users > {bucket_size}")
        bucket_size *= CIRCLE_GROWTH
    return matches.rows.selectExpr(
        "set_a AS user_id", "set_b AS similar_user", "jaccard"
    )
