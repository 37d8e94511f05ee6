"""Aggregate raw ratings into one row per user and item, or one list per user.

Ratings are ``user_id, item_id, rating`` with an optional ``seq`` of any sortable type, where
higher values are more recent. When a user rates an item more than once, every row counts towards
co-occurrence, but only the latest row determines the user's rating.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpick.functions.hashing import hash_bucket
from pairpick.functions.naming import alias_expressions
from pairpick.functions.numbers import is_finite
from pairpick.operators import cell_tasks, parcels
from pairpick.operators.ordering import with_running_total
from pairpick.schemas import RATINGS_SPEC, USER_ITEM_KEY, validate_schema
from pairpick.session import task_count_for_rows
from pairpick.sources.scratch import materialize

MIN_RATING = 0.5
MAX_RATING = 5.0
MAX_LIST_ENTRIES = 50_000
STANDARD_COLUMN_TYPES = {
    "user_id": "bigint",
    "item_id": "string",
    "seq": "bigint",
    "rating": "double",
}


class InvalidRatingError(ValueError):
    """Raised in strict mode when a row lacks a user id, an item id or a finite rating."""


def is_valid_rating() -> Column:
    return F.expr("user_id IS NOT NULL AND item_id IS NOT NULL") & is_finite("rating")


def is_rating_in_range() -> Column:
    return F.expr(f"rating BETWEEN {MIN_RATING} AND {MAX_RATING}")


def filter_valid_ratings(ratings: DataFrame, strict: bool = False) -> DataFrame:
    """Keep rows with non-null ids and a finite rating. If ``strict``, raise on any invalid row."""
    validate_schema(ratings, RATINGS_SPEC, "ratings")
    if strict and (invalid_row := ratings.filter(~is_valid_rating()).first()):
        raise InvalidRatingError(f"unusable rating: {invalid_row.asDict()}")
    return ratings.filter(is_valid_rating())


def aggregate_ratings(
    ratings: DataFrame, strict: bool = False, size: int = 0, **extra_aggs: str
) -> DataFrame:
    """Return the rating count (``times``) and latest ``rating`` for each user and item.

    The latest row has the highest ``seq``. On a tie, or without ``seq``, the highest rating is used.
    ``extra_aggs`` are additional SQL aggregates to compute in the same pass.

    Finding the latest row requires two sorts in Spark. If the caller passes the row count of
    ``ratings`` as ``size``, a large table is aggregated in Arrow batches instead.
    """
    num_groups = task_count_for_rows(ratings.sparkSession, size)
    supports_arrow = not extra_aggs and STANDARD_COLUMN_TYPES.items() <= set(
        ratings.dtypes
    )
    if supports_arrow and size and parcels.should_pack_rows(ratings, size, num_groups):
        return _aggregate_ratings_with_arrow(
            filter_valid_ratings(ratings, strict), num_groups
        )
    order_columns = "seq, rating" if "seq" in ratings.columns else "rating"
    aggregates = {
        "times": "count(*)",
        "latest": f"max(struct({order_columns}))",
        **extra_aggs,
    }
    return (
        filter_valid_ratings(ratings, strict)
        .groupBy(USER_ITEM_KEY)
        .agg(*alias_expressions(**aggregates))
        .select(*USER_ITEM_KEY, "times", "latest.*", *extra_aggs)
    )


def _aggregate_ratings_with_arrow(ratings: DataFrame, num_groups: int) -> DataFrame:
    rows = ratings.selectExpr(*USER_ITEM_KEY, "1L AS times", "seq", "rating")
    aggregate = cell_tasks.tally_rows
    batches = parcels.in_parcels(
        rows.withColumn("group", hash_bucket(USER_ITEM_KEY, num_groups)), aggregate
    )
    payload_schema = parcels.get_payload_schema(rows)
    output_schema = rows.schema.toNullable()
    return parcels.map_groups(
        batches,
        num_groups,
        payload_schema,
        lambda group: [aggregate(group)],
        output_schema,
    )


def materialize_aggregated_ratings(
    ratings: DataFrame, strict: bool = False, size: int = 0
) -> DataFrame:
    """Materialize ``user_id, item_id, times, rating`` so that a job scans its raw input only once."""
    return materialize(aggregate_ratings(ratings, strict, size).drop("seq"))


def materialize_rating_counts(ratings: DataFrame) -> DataFrame:
    """Materialize ``user_id, item_id, times`` for jobs that don't need rating values."""
    return materialize(aggregate_ratings(ratings).select(*USER_ITEM_KEY, "times"))


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, item_id`` pairs that have a valid rating."""
    return filter_valid_ratings(ratings).select(USER_ITEM_KEY).distinct()


def get_latest_ratings(ratings: DataFrame, size: int = 0) -> DataFrame:
    """Return the latest rating for each user and item, including ``seq`` if present."""
    value_columns = ["rating", "seq"] if "seq" in ratings.columns else ["rating"]
    return aggregate_ratings(ratings, size=size).select(*USER_ITEM_KEY, *value_columns)


def count_raters_per_item(pairs: DataFrame) -> DataFrame:
    """Return ``item_id, n_users`` from a table with one row per user and item."""
    return pairs.groupBy("item_id").agg(F.expr("count(*) AS n_users"))


def build_user_vectors(
    ratings: DataFrame, max_entries: int = MAX_LIST_ENTRIES
) -> DataFrame:
    """Collect each user's ``(item_id, rating)`` entries into a sorted list, keeping duplicates.

    Returns ``user_id, part, items``. A history longer than ``max_entries`` is split across rows,
    numbered by ``part`` from 0, so that no single task has to hold all of it.
    """
    entries = filter_valid_ratings(ratings).select(*USER_ITEM_KEY, "rating")
    hot_users = entries.groupBy("user_id").count().filter(f"count > {max_entries}")
    if hot_users.isEmpty():
        return _build_unchunked_vectors(entries)
    hot_users = materialize(hot_users)
    regular_entries, hot_entries = (
        entries.join(hot_users, "user_id", how) for how in ("left_anti", "left_semi")
    )
    return _build_unchunked_vectors(regular_entries).union(
        _build_chunked_vectors(hot_entries, max_entries)
    )


def _build_unchunked_vectors(entries: DataFrame) -> DataFrame:
    return entries.groupBy("user_id").agg(
        F.expr("0 AS part"),
        F.expr("sort_array(collect_list(struct(item_id, rating))) AS items"),
    )


def _build_chunked_vectors(entries: DataFrame, size: int) -> DataFrame:
    """Build vectors in chunks, run-length encoding duplicates and splitting runs at chunk boundaries."""
    runs = materialize(
        entries.groupBy(entries.columns).agg(F.expr("count(*) AS copies"))
    )
    runs_with_offsets = with_running_total(
        runs, ["user_id"], ["item_id", "rating"], "copies", "stop"
    )
    chunk_ids_expr = f"sequence((stop - copies) DIV {size}, (stop - 1) DIV {size})"
    run_length_expr = (
        f"least(stop, (part + 1) * {size}) - greatest(stop - copies, part * {size})"
    )
    return (
        runs_with_offsets.selectExpr("*", f"explode({chunk_ids_expr}) AS part")
        .selectExpr(
            "user_id",
            "int(part) AS part",
            f"struct(struct(item_id, rating) AS entry, int({run_length_expr}) AS copies) AS run",
        )
        .groupBy("user_id", "part")
        .agg(F.expr("sort_array(collect_list(run)) AS runs"))
        .selectExpr(
            "user_id",
            "part",
            "flatten(transform(runs, run -> array_repeat(run.entry, run.copies))) AS items",
        )
    )


def explode_user_vectors(vectors: DataFrame) -> DataFrame:
    """Invert :func:`build_user_vectors`, returning one ``user_id, item_id, rating`` row per entry."""
    return vectors.selectExpr("user_id", "inline(items)")
