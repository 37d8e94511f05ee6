"""Spark jobs that run each recommender step on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pairpick.operators import allocation, ordering, ratings, scoring, selection
from pairpick.operators import cooccurrence as pairing
from pairpick.schemas import USER_ITEM_KEY
from pairpick.sources.scratch import materialize
from pairpick.sources.tables import load_table
from pairpick.sources.text_formats import parse_score_lines


def _build_matrix_and_aggregated_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    aggregated_ratings = ratings.materialize_aggregated_ratings(
        load_table(spark, data_dir, "ratings")
    )
    return materialize(pairing.count_pairs(aggregated_ratings)), aggregated_ratings


def _load_scores_and_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "candidate_scores"), load_table(
        spark, data_dir, "ratings"
    )


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted list of items and ratings for each user."""
    return ratings.build_user_vectors(load_table(spark, data_dir, "ratings"))


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate all ordered pairs of rating rows for each user."""
    return pairing.item_pairs(load_table(spark, data_dir, "ratings"))


def cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the item co-occurrence matrix from the ratings."""
    return pairing.cooccurrence(load_table(spark, data_dir, "ratings"))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and item."""
    return ratings.get_latest_ratings(load_table(spark, data_dir, "ratings"))


def partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial products of the ratings and their co-occurrence matrix."""
    return scoring.compute_partial_products(
        *_build_matrix_and_aggregated_ratings(spark, data_dir)
    )


def sum_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the archived partial products per user and item."""
    products = parse_score_lines(load_table(spark, data_dir, "product_lines"))
    return scoring.sum_scores(products.filter("reason IS NULL"))


def score_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, score every item that co-occurs with an item they rated."""
    return scoring.score_items(*_build_matrix_and_aggregated_ratings(spark, data_dir))


def above_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates whose score exceeds the eligibility threshold."""
    return selection.filter_above_floor(load_table(spark, data_dir, "candidate_scores"))


def label_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the candidate scores with the latest ratings."""
    return selection.label_candidates(*_load_scores_and_ratings(spark, data_dir))


def unrated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates that the user has not rated."""
    return selection.get_unrated_candidates(*_load_scores_and_ratings(spark, data_dir))


def rated_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates that the user has rated, with the latest rating."""
    return selection.get_rated_candidates(*_load_scores_and_ratings(spark, data_dir))


def pick_try(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each user's highest-scoring unrated candidate."""
    return selection.pick_try(*_load_scores_and_ratings(spark, data_dir))


def pick_try_seeded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each user's highest-scoring unrated candidate, breaking ties with a seeded hash."""
    return selection.pick_try(*_load_scores_and_ratings(spark, data_dir), seed=42)


def pick_buy_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each user's highest-rated candidate."""
    return selection.pick_buy_again(*_load_scores_and_ratings(spark, data_dir))


def select_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the try and buy-again picks for every user with a candidate or a rating."""
    return selection.select_recommendations(*_load_scores_and_ratings(spark, data_dir))


def allocate_try_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate trial offers by descending score, with at most one per user and three per item."""
    return allocation.allocate_try_picks(
        *_load_scores_and_ratings(spark, data_dir), quota=3
    )


def order_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's row number in numeric and in lexicographic key order."""
    keys_df = load_table(spark, data_dir, "candidate_scores").select(USER_ITEM_KEY)
    for name, as_text in (("numeric_pos", False), ("text_pos", True)):
        keys_df = ordering.with_global_row_number(
            keys_df, ordering.key_order(USER_ITEM_KEY, as_text), name
        )
    return keys_df
