"""Models that predict user behaviour in the next period from the most recent one.

Both jobs compute features as of one period before the end of their input, train on labels from
that period, and apply the model to features computed as of the end of the input.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.hashing import hash_bucket
from pairpick.functions.naming import alias_expressions
from pairpick.learning.logistic import MAX_EXAMPLES, predicted_chance, train_logistic
from pairpick.operators.blocked_product import ScoreTerm
from pairpick.operators.catalog import with_category
from pairpick.operators.cooccurrence import mirror_upper_triangle, upper_counts
from pairpick.operators.holdout import HOLDOUT_DAYS, split_at
from pairpick.operators.ordering import top_k, with_running_total
from pairpick.operators.ratings import (
    MAX_RATING,
    get_rated_pairs,
    count_raters_per_item,
    aggregate_ratings,
)
from pairpick.operators.scoring import SCORE, score_candidates
from pairpick.operators.selection import filter_above_floor
from pairpick.operators.skew import lookup_join
from pairpick.schemas import USER_ITEM_KEY
from pairpick.session import setting, task_count_for_rows
from pairpick.sources.scratch import materialize, materialize_and_cleanup, scratch_scope

# Makes Spark delete a job's shuffle files when it ends instead of waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BUY_AGAIN_FEATURES = {
    "own_rating": f"least(greatest(rating, 0), {MAX_RATING})",
    "times_rated": "ln(times)",
    "days_since_rated": "ln(1 + idle)",
    "user_items": "ln(user_items)",
    "user_rows": "ln(user_rows)",
    "user_idle_days": "ln(1 + user_idle)",
    "item_repeat_rate": "ln((item_repeaters + 1) / (item_users + 4))",
}

TRY_FEATURES = {
    "score_rank": "ln(score_rank)",
    "shared_raters": "ln(shared_raters / user_items)",
    "popularity": "ln(item_users)",
    "recent_share": "ln((item_recent_users + 1) / (item_users + 4))",
    "category_share": "nvl(category_items, 0) / user_items",
    "user_items": "ln(user_items)",
    "user_idle_days": "ln(1 + user_idle)",
}


def _build_tally_with_recency(
    ratings: DataFrame, as_of_date: datetime.date
) -> DataFrame:
    """Materialize the aggregated ratings, with ``idle`` as the days since each pair's last load."""
    recency_expr = f"datediff(DATE '{as_of_date}', max(load_date))"
    return materialize(aggregate_ratings(ratings, idle=recency_expr).drop("seq"))


def _compute_activity_features(
    rating_stats: DataFrame, days: int
) -> tuple[DataFrame, DataFrame]:
    user_features = rating_stats.groupBy("user_id").agg(
        *alias_expressions(
            user_items="count(*)", user_rows="sum(times)", user_idle="min(idle)"
        )
    )
    item_features = rating_stats.groupBy("item_id").agg(
        *alias_expressions(
            item_users="count(*)",
            item_repeaters="count_if(times > 1)",
            item_recent_users=f"count_if(idle < {days})",
        )
    )
    return user_features, item_features


def _with_activity_features(
    pairs: DataFrame, rating_stats: DataFrame, days: int
) -> DataFrame:
    user_features, item_features = _compute_activity_features(rating_stats, days)
    with_item_features = lookup_join(
        pairs, materialize(item_features), ["item_id"], ["user_id"]
    )
    return with_item_features.join(materialize(user_features), "user_id")


def with_outcome(
    pairs: DataFrame, future_ratings: DataFrame, label_col: str
) -> DataFrame:
    """Add a boolean ``label_col``: whether ``future_ratings`` has a valid row for the pair."""
    positives = get_rated_pairs(future_ratings).withColumn(label_col, F.lit(True))
    return pairs.join(positives, USER_ITEM_KEY, "left").fillna({label_col: False})


def buy_again_chance(
    ratings: DataFrame,
    as_of_date: datetime.date,
    model_path: str,
    days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Predict the probability that a user rates a previously rated item again within ``days`` days.

    Returns ``user_id, item_id, probability``. ``ratings`` holds the rows loaded up to
    ``as_of_date``. The model is saved to ``model_path``.
    """

    def build_features(df: DataFrame, snapshot_date: datetime.date) -> DataFrame:
        rating_stats = _build_tally_with_recency(df, snapshot_date)
        return _with_activity_features(rating_stats, rating_stats, days)

    split = split_at(ratings, as_of_date - datetime.timedelta(days))
    examples = with_outcome(
        build_features(split.training, split.cutoff), split.test, "came_back"
    )
    train_logistic(examples, BUY_AGAIN_FEATURES, "came_back", model_path)
    probability = predicted_chance(ratings.sparkSession, BUY_AGAIN_FEATURES, model_path)
    return build_features(ratings, as_of_date).select(
        *USER_ITEM_KEY, probability.alias("probability")
    )


def _generate_try_candidates(rating_stats: DataFrame) -> DataFrame:
    """Return each user's unrated items that score above the minimum threshold.

    ``shared_raters`` sums, over the user's items, the fraction of their raters who also rated the
    candidate.
    """
    upper_triangle = upper_counts(rating_stats, n_both="count(*)")
    rater_counts = materialize(count_raters_per_item(rating_stats)).toDF(
        "item_b", "n_b"
    )
    matrix = materialize(
        mirror_upper_triangle(upper_triangle).join(rater_counts, "item_b")
    )
    score_terms = {**SCORE, "shared_raters": ScoreTerm("n_both / n_b", "1")}
    unrated = (
        score_candidates(matrix, rating_stats, sums=score_terms)
        .filter("rating IS NULL")
        .drop("rating")
    )
    return filter_above_floor(unrated)


def _build_candidate_features(
    candidates: DataFrame,
    rating_stats: DataFrame,
    catalog: DataFrame,
    days: int,
    future_ratings: DataFrame | None = None,
) -> DataFrame:
    """Add feature inputs to materialized candidates, and a ``tried`` label if ``future_ratings``.

    Candidates are by far the largest input, so they are shuffled only twice: by item, then by their
    user's ``task`` bucket. All other inputs are co-partitioned with them.
    """
    tasks = task_count_for_rows(
        rating_stats.sparkSession, max(candidates.count(), rating_stats.count())
    )
    user_bucket = hash_bucket(["user_id"], tasks)
    user_keys = ["task", "user_id"]

    def partition_by_user(df: DataFrame) -> DataFrame:
        return df.withColumn("task", user_bucket).repartitionById(tasks, "task")

    user_features, item_features = _compute_activity_features(rating_stats, days)
    item_features = materialize(
        with_category(materialize(item_features.drop("item_repeaters")), catalog)
    )
    rated_items = lookup_join(
        rating_stats, item_features, ["item_id"], ["user_id"], counted_in="item_users"
    )
    category_counts = (
        partition_by_user(rated_items)
        .groupBy(*user_keys, "category")
        .agg(*alias_expressions(category_items="count(*)"))
    )
    features = (
        partition_by_user(
            lookup_join(
                candidates, item_features.hint("shuffle_hash"), ["item_id"], ["user_id"]
            )
        )
        .join(partition_by_user(user_features).hint("shuffle_hash"), user_keys, "left")
        .join(category_counts.hint("shuffle_hash"), [*user_keys, "category"], "left")
        .drop("category")
    )
    if future_ratings is not None:
        positives = (
            partition_by_user(get_rated_pairs(future_ratings))
            .withColumn("tried", F.lit(True))
            .hint("shuffle_hash")
        )
        features = features.join(positives, [*user_keys, "item_id"], "left").fillna(
            {"tried": False}
        )
    score_order = [F.desc("score"), "item_id"]
    bucketed_candidates = candidates.withColumn("task", user_bucket)
    return with_running_total(
        features,
        user_keys,
        score_order,
        F.lit(1),
        "score_rank",
        sized_by=bucketed_candidates,
    )


def rerank_try_candidates(
    ratings: DataFrame,
    catalog: DataFrame,
    as_of_date: datetime.date,
    model_path: str,
    n: int = 10,
    days: int = HOLDOUT_DAYS,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return the ``n`` unrated items each user is most likely to rate within ``days`` days.

    All of the user's co-occurrence candidates are scored; their original rank is kept as
    ``score_rank``. ``ratings`` holds the rows loaded up to ``as_of_date``. The model is trained on
    up to roughly ``max_examples`` labelled candidates and saved to ``model_path``.
    """
    spark = ratings.sparkSession

    def train() -> None:
        split = split_at(ratings, as_of_date - datetime.timedelta(days))
        rating_stats = _build_tally_with_recency(split.training, split.cutoff)
        candidates = materialize_and_cleanup(
            spark, lambda: _generate_try_candidates(rating_stats)
        )
        examples = _build_candidate_features(
            candidates, rating_stats, catalog, days, split.test
        ).drop("task")
        train_logistic(
            examples,
            TRY_FEATURES,
            "tried",
            model_path,
            max_examples,
            candidates.count(),
        )

    def rerank() -> DataFrame:
        rating_stats = _build_tally_with_recency(ratings, as_of_date)
        candidates = materialize_and_cleanup(
            spark, lambda: _generate_try_candidates(rating_stats)
        )
        probability = predicted_chance(spark, TRY_FEATURES, model_path)
        scored = _build_candidate_features(
            candidates, rating_stats, catalog, days
        ).withColumn("probability", probability)
        top_candidates = top_k(
            scored, ["task", "user_id"], [F.desc("probability"), "score_rank"], n
        )
        return top_candidates.select(
            "user_id", "rank", "item_id", "probability", "score", "score_rank"
        )

    with setting(spark, SHUFFLE_CLEANUP_CONF, "true"):
        with scratch_scope(spark):
            train()
        return materialize_and_cleanup(spark, rerank)
