"""Job entry points that run the analytics reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pairpick.analytics import bursts, evaluation, quality, rings, sequences, similarity
from pairpick.schemas import ITEM_PAIR_KEY
from pairpick.sources.tables import load_table
from pairpick.sources.text_formats import parse_matrix_lines


def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-occurring items for each item."""
    return similarity.related_items(load_table(spark, data_dir, "ratings"))


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine, Jaccard and lift for every item pair with a user in common."""
    return similarity.item_similarity(load_table(spark, data_dir, "ratings"))


def significant_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that co-occur significantly more often than expected by chance."""
    return similarity.significant_item_pairs(load_table(spark, data_dir, "ratings"))


def item_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating correlation of each item pair over users who rated both."""
    return similarity.item_rating_correlation(load_table(spark, data_dir, "ratings"))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five parts most often ordered together with each part."""
    order_lines = load_table(spark, data_dir, "lineitem")
    return similarity.bought_together(
        order_lines.selectExpr("l_orderkey AS order_id", "l_partkey AS item_id")
    )


def cooccurrence_capped_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the co-occurrence matrix from each user's twenty most recent items."""
    return sequences.cooccurrence_capped_histories(
        load_table(spark, data_dir, "ratings")
    )


def cooccurrence_by_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item pairs rated in the same session."""
    return sequences.cooccurrence_by_session(load_table(spark, data_dir, "ratings"))


def next_item_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutively rated items."""
    return sequences.next_item_transitions(load_table(spark, data_dir, "ratings"))


def profile_rating_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the volume and data quality of each daily load."""
    return quality.profile_rating_loads(load_table(spark, data_dir, "ratings"))


def audit_saved_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of the saved matrix that violate co-occurrence invariants."""
    valid_lines = parse_matrix_lines(
        load_table(spark, data_dir, "matrix_lines")
    ).filter("reason IS NULL")
    return quality.audit_matrix(
        valid_lines.selectExpr(*ITEM_PAIR_KEY, "cnt", "line_no AS seq")
    )


def matrix_inflating_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 users whose repeat ratings inflate the matrix most."""
    return quality.matrix_inflating_users(load_table(spark, data_dir, "ratings"))


def run_size_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs, cells and products that each item contributes to a full run."""
    return quality.run_size_by_item(load_table(spark, data_dir, "ratings"))


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's row, user and repeat-user counts, and its mean and median rating."""
    return quality.item_rating_summary(load_table(spark, data_dir, "ratings"))


def backtest_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the try and buy-again picks and a popularity baseline on the last two weeks."""
    return evaluation.backtest_picks(load_table(spark, data_dir, "ratings"))


def evaluate_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for the top-ten recommendations on the last two weeks."""
    return evaluation.evaluate_top_n(load_table(spark, data_dir, "ratings"))


def tune_neighbour_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model size and try-pick hits for 5, 10, 20 and 50 neighbours per item."""
    return evaluation.tune_neighbour_count(load_table(spark, data_dir, "ratings"))


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalog coverage and Gini index of the try picks for each category."""
    return evaluation.recommendation_coverage(
        load_table(spark, data_dir, "ratings"),
        load_table(spark, data_dir, "item_catalog"),
    )


def detect_rating_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts suspected of coordinating ratings to promote an item, by ring."""
    return rings.detect_rating_rings(load_table(spark, data_dir, "ratings"))


def detect_public_rating_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return public review accounts that promote an item and share camouflage items, by ring."""
    return bursts.detect_covered_bursts(load_table(spark, data_dir, "public_ratings"))
