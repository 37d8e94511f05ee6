"""Entry points that run the approximate jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pairpick.approx import pruning, similar_sets, sketches
from pairpick.sources.scratch import save_table, scratch_path
from pairpick.sources.tables import load_table


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sketch of each item's raters, then estimate item, category and overall reach."""
    item_sketches = sketches.build_reach_sketches(
        load_table(spark, data_dir, "ratings")
    )
    saved_sketches = save_table(item_sketches, scratch_path(spark, "sketches"))
    return sketches.estimate_reach(
        saved_sketches, load_table(spark, data_dir, "item_catalog")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candidate score quantiles per category."""
    return sketches.score_quantiles(
        load_table(spark, data_dir, "candidate_scores"),
        load_table(spark, data_dir, "item_catalog"),
    )


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent item pairs without building the full co-occurrence matrix."""
    return pruning.frequent_pairs(load_table(spark, data_dir, "ratings"))


def approx_try_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a near-optimal try pick for each user from a pruned matrix product."""
    return pruning.approx_try_pick(
        load_table(spark, data_dir, "ratings"), coverage=0.97
    )


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with similar sets of raters."""
    return similar_sets.similar_items(load_table(spark, data_dir, "ratings"))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five users with a similar rating history for each user."""
    return similar_sets.similar_users(load_table(spark, data_dir, "ratings"))
