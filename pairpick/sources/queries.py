"""Ingestion, validation and export jobs for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pairpick.operators.cooccurrence import cooccurrence
from pairpick.operators.ratings import build_user_vectors
from pairpick.operators.selection import select_recommendations
from pairpick.schemas import USER_ITEM_KEY
from pairpick.sources import staging, text_readers, text_writers
from pairpick.sources.scratch import scratch_path
from pairpick.sources.tables import load_table, unpack_text_files
from pairpick.sources.text_readers import SKIP, scratch_quarantine


def _explode_entries_with_position(vectors: DataFrame) -> DataFrame:
    entries = vectors.selectExpr("user_id", "posexplode(items) AS (pos, entry)")
    return entries.selectExpr("user_id", "pos + 1 AS pos", "entry.*")


def _load_exportable_rows(
    spark: SparkSession, data_dir: str, table_name: str, *numeric_cols: str
) -> DataFrame:
    df = load_table(spark, data_dir, table_name)
    return text_writers.filter_exportable_rows(
        df, scratch_path(spark, "quarantine"), numeric_cols
    )


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the uploaded rating files and return the valid records with typed columns."""
    input_dir = unpack_text_files(spark, data_dir, "rating_lines")
    return text_readers.read_ratings(spark, input_dir, scratch_quarantine(spark)).drop(
        "seq"
    )


def stage_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded ratings into a staging table and number the occurrences per user and item."""
    input_dir = unpack_text_files(spark, data_dir, "rating_lines")
    dest = scratch_path(spark, "staged")
    staged = staging.stage_ratings(spark, input_dir, dest, scratch_quarantine(spark))
    return staging.with_occurrence_number(staged).select(
        *USER_ITEM_KEY, "nth", "rating"
    )


def reject_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded lines that are invalid for file-based jobs, with rejection reasons."""
    uploads = load_table(spark, data_dir, "rating_lines")
    return staging.reject_rating_lines(uploads, scratch_path(spark, "quarantine"))


def read_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry in the saved history files with its 1-based position in the line."""
    input_dir = unpack_text_files(spark, data_dir, "history_lines")
    vectors = text_readers.read_user_vectors(
        spark, input_dir, scratch_quarantine(spark)
    )
    return _explode_entries_with_position(vectors)


def read_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read co-occurrence counts from the saved matrix files."""
    input_dir = unpack_text_files(spark, data_dir, "matrix_lines")
    return text_readers.read_cooccurrence(spark, input_dir, scratch_quarantine(spark))


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved score and product files, tagging each record with its ``origin``."""

    def read_with_origin(origin: str, table_name: str) -> DataFrame:
        input_dir = unpack_text_files(spark, data_dir, table_name)
        scores = text_readers.read_scores(spark, input_dir, scratch_quarantine(spark))
        return scores.selectExpr(f"'{origin}' AS origin", "*")

    return read_with_origin("scores", "score_lines").union(
        read_with_origin("products", "product_lines")
    )


def read_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rating, matrix and score files in one scan, detecting the format of each line."""
    table_names = ("rating_lines", "matrix_lines", "score_lines")
    input_dirs = [
        unpack_text_files(spark, data_dir, table_name) for table_name in table_names
    ]
    return text_readers.read_mixed(spark, input_dirs, scratch_quarantine(spark))


def write_user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export user histories from the ratings table as text and return the written entries."""
    dest = scratch_path(spark, "histories")
    ratings = _load_exportable_rows(spark, data_dir, "ratings")
    text_writers.write_user_vectors(build_user_vectors(ratings), dest)
    return _explode_entries_with_position(
        text_readers.read_user_vectors(spark, dest, SKIP)
    )


def write_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ratings table's co-occurrence matrix as text and return the written lines."""
    dest = scratch_path(spark, "matrix")
    text_writers.write_cooccurrence(
        cooccurrence(_load_exportable_rows(spark, data_dir, "ratings")), dest
    )
    return text_readers.read_lines(spark, dest).select("line")


def write_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the candidate scores that can be serialized as text, then read them back."""
    dest = scratch_path(spark, "scores")
    scores = _load_exportable_rows(spark, data_dir, "candidate_scores", "score")
    text_writers.write_scores(scores, dest)
    return text_readers.read_scores(spark, dest, SKIP)


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export recommendations from the candidate scores as text and return the written lines."""
    dest = scratch_path(spark, "picks")
    scores = _load_exportable_rows(spark, data_dir, "candidate_scores")
    recommendations = select_recommendations(
        scores, load_table(spark, data_dir, "ratings")
    )
    text_writers.write_recommendations(recommendations, dest)
    return text_readers.read_recommendations(spark, dest, SKIP).select(
        "user_id", "line"
    )
