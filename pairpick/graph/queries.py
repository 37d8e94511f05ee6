"""Entry points that run the graph jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from pairpick.graph import bundles, groups, walks
from pairpick.sources.tables import load_table


def item_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the item co-occurrence graph."""
    return groups.item_components(load_table(spark, data_dir, "ratings"))


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of items that share raters."""
    return groups.item_communities(load_table(spark, data_dir, "ratings"))


def ratings_dense_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings' 5-core: at least five items per user and five users per item."""
    return groups.ratings_dense_core(load_table(spark, data_dir, "ratings"))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank in the co-occurrence graph."""
    return walks.item_pagerank(load_table(spark, data_dir, "ratings"))


def related_items_by_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely endpoints of short random walks from each item."""
    return walks.related_items_by_walk(load_table(spark, data_dir, "ratings"))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets: sets of items that many users rated together."""
    return bundles.frequent_item_sets(load_table(spark, data_dir, "ratings"))
