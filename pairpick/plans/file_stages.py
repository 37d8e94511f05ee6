"""The five file pipeline stages as standalone jobs that read and write text directories.

Each job overwrites ``dest``, and fails before starting if an output path overlaps an input path.
"""

from pyspark.sql import SparkSession

from pairpick.functions.naming import alias_expressions
from pairpick.operators.cooccurrence import count_pairs
from pairpick.operators.ratings import (
    materialize_aggregated_ratings,
    build_user_vectors,
)
from pairpick.operators.scoring import compute_partial_products, sum_scores
from pairpick.operators.selection import DEFAULT_FLOOR, select_recommendations
from pairpick.sources import text_readers, text_writers
from pairpick.sources.filesystem import validate_no_path_overlap
from pairpick.sources.scratch import materialize
from pairpick.sources.text_readers import STRICT, BadLines


def build_history_files(
    spark: SparkSession, ratings: str, dest: str, bad_lines: BadLines = STRICT
) -> None:
    """Group rating lines into one history line per user."""
    validate_no_path_overlap(spark, [ratings], [dest, bad_lines.quarantine])
    ratings_df = text_readers.read_ratings(
        spark, ratings, bad_lines, allow_colons=False
    )
    text_writers.write_user_vectors(build_user_vectors(ratings_df), dest)


def build_cooccurrence_files(spark: SparkSession, histories: str, dest: str) -> None:
    """Count the item pairs within each history line and write the co-occurrence matrix."""
    validate_no_path_overlap(spark, [histories], [dest])
    items = text_readers.read_history_items(spark, histories)
    item_counts = materialize(
        items.groupBy("history", "item_id").agg(*alias_expressions(times="count(*)"))
    )
    text_writers.write_cooccurrence(
        materialize(count_pairs(item_counts, ["history"])), dest
    )


def build_product_files(
    spark: SparkSession,
    matrix: str,
    ratings: str,
    dest: str,
    bad_lines: BadLines = STRICT,
) -> None:
    """Multiply a saved matrix by the ratings and write every partial product, unsorted."""
    validate_no_path_overlap(spark, [matrix, ratings], [dest, bad_lines.quarantine])
    matrix_df = materialize(
        text_readers.read_cooccurrence(spark, matrix, bad_lines.of("matrix"))
    )
    aggregated_ratings = materialize_aggregated_ratings(
        text_readers.read_ratings(spark, ratings, bad_lines.of("ratings"))
    )
    text_writers.write_scores(
        compute_partial_products(matrix_df, aggregated_ratings), dest, ordered=False
    )


def build_score_files(
    spark: SparkSession, products: str, dest: str, bad_lines: BadLines = STRICT
) -> None:
    """Sum the saved partial products and write one score per user and item."""
    validate_no_path_overlap(spark, [products], [dest, bad_lines.quarantine])
    products_df = text_readers.read_scores(spark, products, bad_lines)
    text_writers.write_scores(materialize(sum_scores(products_df)), dest)


def build_recommendation_files(
    spark: SparkSession,
    scores: str,
    ratings: str,
    dest: str,
    bad_lines: BadLines = STRICT,
    floor: float | None = DEFAULT_FLOOR,
    seed: int | None = None,
) -> None:
    """Write try and buy-again picks for every user in the score or rating files."""
    validate_no_path_overlap(spark, [scores, ratings], [dest, bad_lines.quarantine])
    scores_df = text_readers.read_latest_scores(spark, scores, bad_lines.of("scores"))
    ratings_df = text_readers.read_ratings(
        spark, ratings, bad_lines.of("ratings"), allow_colons=False
    )
    picks = materialize(select_recommendations(scores_df, ratings_df, floor, seed))
    text_writers.write_recommendations(picks, dest)
