"""Entry points that run the recommendation jobs on the tables in a data directory.

Jobs that write output save it to the application's scratch directory, then read it back and
return it.
"""

from pyspark.sql import DataFrame, SparkSession

from pairpick.plans import (
    file_run,
    file_stages,
    lists,
    reconcile,
    saved_model,
    weighted,
)
from pairpick.plans import recommend as recommender
from pairpick.schemas import ITEM_PAIR_KEY
from pairpick.sources import text_readers
from pairpick.sources.scratch import save_table, scratch_path
from pairpick.sources.tables import load_table, unpack_text_files
from pairpick.sources.text_formats import parse_matrix_lines
from pairpick.sources.text_readers import SKIP, scratch_quarantine


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend one new item to try and one rated item to buy again for each user."""
    return recommender.recommend(load_table(spark, data_dir, "ratings"))


def recommend_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute picks from distinct-user counts, so duplicate ratings don't inflate the matrix."""
    return recommender.recommend_distinct_users(load_table(spark, data_dir, "ratings"))


def recommend_available_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return picks with their titles, restricted to currently available items."""
    picks = recommender.recommend_available_items(
        load_table(spark, data_dir, "ratings"),
        load_table(spark, data_dir, "item_catalog"),
    )
    return save_table(picks, scratch_path(spark, "picks"))


def recommend_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unrated items per user."""
    return lists.recommend_top_n(load_table(spark, data_dir, "ratings"))


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unrated items per user, padding shorter lists with popular items."""
    return lists.recommend_with_fallback(load_table(spark, data_dir, "ratings"))


def explain_try_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three rated items that contribute most to each user's try pick."""
    return lists.explain_try_pick(load_table(spark, data_dir, "ratings"))


def item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's 50 highest-scoring users who haven't rated it."""
    return lists.item_audience(load_table(spark, data_dir, "ratings"))


def recommend_pruned_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 unrated items per user, using each item's 20 nearest cosine neighbours."""
    return weighted.recommend_pruned_cosine(load_table(spark, data_dir, "ratings"))


def recommend_time_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute try picks from time-decayed ratings with a 30-day half-life."""
    return weighted.recommend_time_decay(load_table(spark, data_dir, "ratings"))


def predict_candidate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's ratings for their candidate items."""
    return weighted.predict_ratings(
        load_table(spark, data_dir, "ratings"),
        load_table(spark, data_dir, "candidate_scores"),
    )


def build_cooccurrence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the histories and the matrix as tables, and return the matrix."""
    ratings = load_table(spark, data_dir, "ratings")
    return saved_model.build_cooccurrence_model(ratings, scratch_path(spark, "model"))


def recommend_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the uploaded rating files against the saved matrix, then write and return the picks."""
    return saved_model.recommend_from_saved_model(
        spark,
        unpack_text_files(spark, data_dir, "matrix_lines"),
        unpack_text_files(spark, data_dir, "rating_lines"),
        scratch_path(spark, "picks"),
        scratch_quarantine(spark),
    )


def _read_pick_lines(spark: SparkSession, path: str) -> DataFrame:
    return text_readers.read_recommendations(spark, path, SKIP).select(
        "user_id", "line"
    )


def recommend_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the uploaded rating files, and return the written pick lines."""
    output_dir = scratch_path(spark, "run")
    file_run.run_files(
        spark, unpack_text_files(spark, data_dir, "rating_lines"), output_dir
    )
    return _read_pick_lines(spark, f"{output_dir}/picks")


def build_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write history files from the uploaded rating files, and return the written entries."""
    ratings_path = unpack_text_files(spark, data_dir, "rating_lines")
    dest = scratch_path(spark, "histories")
    file_stages.build_history_files(
        spark, ratings_path, dest, scratch_quarantine(spark)
    )
    histories = text_readers.read_user_vectors(spark, dest, SKIP)
    histories_with_counts = histories.selectExpr(
        "*", "bigint(size(items)) AS n_entries"
    )
    return histories_with_counts.selectExpr("user_id", "inline(items)", "n_entries")


def build_cooccurrence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write matrix files from the saved history files, and return the written lines."""
    histories_path = unpack_text_files(spark, data_dir, "history_lines")
    dest = scratch_path(spark, "matrix")
    file_stages.build_cooccurrence_files(spark, histories_path, dest)
    return parse_matrix_lines(text_readers.read_lines(spark, dest)).select(
        *ITEM_PAIR_KEY, "line"
    )


def build_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the partial products of the saved matrix and the uploaded ratings."""
    matrix_path = unpack_text_files(spark, data_dir, "matrix_lines")
    ratings_path = unpack_text_files(spark, data_dir, "rating_lines")
    dest = scratch_path(spark, "products")
    file_stages.build_product_files(
        spark, matrix_path, ratings_path, dest, scratch_quarantine(spark)
    )
    return text_readers.read_scores(spark, dest, SKIP)


def build_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write score files from the saved product files, and return the scores."""
    products_path = unpack_text_files(spark, data_dir, "product_lines")
    dest = scratch_path(spark, "scores")
    file_stages.build_score_files(spark, products_path, dest, scratch_quarantine(spark))
    return text_readers.read_scores(spark, dest, SKIP)


def build_recommendation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write picks from the saved scores and uploaded ratings, and return the written lines."""
    scores_path = unpack_text_files(spark, data_dir, "score_lines")
    ratings_path = unpack_text_files(spark, data_dir, "rating_lines")
    dest = scratch_path(spark, "picks")
    file_stages.build_recommendation_files(
        spark, scores_path, ratings_path, dest, scratch_quarantine(spark)
    )
    return _read_pick_lines(spark, dest)


def reconcile_saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the saved scores and those recomputed from the uploaded ratings."""
    scores_path = unpack_text_files(spark, data_dir, "score_lines")
    ratings_path = unpack_text_files(spark, data_dir, "rating_lines")
    return reconcile.reconcile_saved_scores(
        spark, scores_path, ratings_path, scratch_quarantine(spark)
    )
