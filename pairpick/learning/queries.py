"""Entry points that run the ML jobs on a data directory and save models to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from pairpick.learning import biases, embeddings, next_period, segments
from pairpick.operators.ratings import (
    is_rating_in_range,
    get_latest_ratings,
    get_rated_pairs,
)
from pairpick.schemas import USER_ITEM_KEY
from pairpick.sources.scratch import save_table, scratch_path
from pairpick.sources.tables import load_table


def learn_rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating bias of each user and item."""
    return biases.rating_biases(load_table(spark, data_dir, "ratings"))


def learn_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save a 32-dimensional, unit-length embedding for each item."""
    vectors = embeddings.item_vectors(load_table(spark, data_dir, "ratings"))
    return save_table(vectors, scratch_path(spark, "vectors"))


def learn_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of eight segments by category preference."""
    return segments.user_segments(
        load_table(spark, data_dir, "ratings"),
        load_table(spark, data_dir, "item_catalog"),
        scratch_path(spark, "centres"),
    )
