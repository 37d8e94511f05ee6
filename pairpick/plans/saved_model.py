"""Build and save the co-occurrence model, and generate recommendations from a saved model."""

from pyspark.sql import DataFrame, SparkSession

from pairpick.operators.cooccurrence import cooccurrence
from pairpick.operators.ratings import build_user_vectors
from pairpick.operators.selection import DEFAULT_FLOOR
from pairpick.plans.recommend import recommend_with_matrix
from pairpick.sources.filesystem import validate_no_path_overlap
from pairpick.sources.scratch import materialize, save_table
from pairpick.sources.text_readers import (
    STRICT,
    BadLines,
    read_cooccurrence,
    read_ratings,
)


def build_cooccurrence_model(ratings: DataFrame, dest: str) -> DataFrame:
    """Overwrite the ``histories`` and ``matrix`` tables under ``dest``, and return the matrix."""
    save_table(build_user_vectors(ratings), f"{dest}/histories")
    return save_table(cooccurrence(ratings), f"{dest}/matrix")


def recommend_from_saved_model(
    spark: SparkSession,
    matrix: str,
    ratings: str,
    dest: str,
    bad_lines: BadLines = STRICT,
    floor: float | None = DEFAULT_FLOOR,
    seed: int | None = None,
) -> DataFrame:
    """Score rating files against matrix files, overwrite the picks at ``dest``, and return them."""
    validate_no_path_overlap(spark, [matrix, ratings], [dest, bad_lines.quarantine])
    matrix_df = materialize(read_cooccurrence(spark, matrix, bad_lines.of("matrix")))
    ratings_df = read_ratings(spark, ratings, bad_lines.of("ratings"))
    return save_table(recommend_with_matrix(matrix_df, ratings_df, floor, seed), dest)
