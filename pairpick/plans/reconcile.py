"""Reconcile another system's saved scores against recomputed scores before migrating from it."""

from pyspark.sql import DataFrame, SparkSession

from pairpick.operators.ratings import materialize_aggregated_ratings
from pairpick.plans.recommend import own_candidates
from pairpick.schemas import USER_ITEM_KEY
from pairpick.sources.text_readers import (
    STRICT,
    BadLines,
    read_latest_scores,
    read_ratings,
)

TOLERANCE = 1e-9


def find_score_mismatches(
    saved_scores: DataFrame, fresh_scores: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``user_id, item_id, problem, saved_score, fresh_score`` for each score mismatch.

    ``problem`` is ``not_saved``, ``only_saved`` or ``differs``. Two scores differ when their
    absolute difference exceeds ``tolerance * max(1, abs(saved_score), abs(fresh_score))``.
    """
    joined = saved_scores.selectExpr(*USER_ITEM_KEY, "score AS saved_score").join(
        fresh_scores.selectExpr(*USER_ITEM_KEY, "score AS fresh_score"),
        USER_ITEM_KEY,
        "full",
    )
    relative_diff = "abs(saved_score - fresh_score) / greatest(1, abs(saved_score), abs(fresh_score))"
    problem_expr = f"""CASE WHEN saved_score IS NULL THEN 'not_saved'
        WHEN fresh_score IS NULL THEN 'only_saved' WHEN {relative_diff} > {tolerance!r}d THEN 'differs' END"""
    classified = joined.selectExpr(
        *USER_ITEM_KEY, f"{problem_expr} AS problem", "saved_score", "fresh_score"
    )
    return classified.filter("problem IS NOT NULL")


def reconcile_saved_scores(
    spark: SparkSession,
    scores_path: str,
    ratings_path: str,
    bad_lines: BadLines = STRICT,
) -> DataFrame:
    """Recompute scores from rating files as the file pipeline would, and return the mismatches."""
    ratings_df = read_ratings(
        spark, ratings_path, bad_lines.of("ratings"), allow_colons=False
    )
    saved_scores = read_latest_scores(spark, scores_path, bad_lines.of("scores"))
    return find_score_mismatches(
        saved_scores, own_candidates(materialize_aggregated_ratings(ratings_df))
    )
