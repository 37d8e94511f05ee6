"""User segmentation: clusters users by the categories they rate."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairpick.functions.naming import alias_expressions
from pairpick.operators.catalog import with_category
from pairpick.operators.ordering import with_global_row_number
from pairpick.operators.ratings import get_rated_pairs
from pairpick.operators.skew import lookup_join
from pairpick.session import task_count
from pairpick.sources.scratch import materialize, save_table


def _build_user_profiles(
    category_counts: DataFrame, category_index: DataFrame
) -> DataFrame:
    """Return ``user_id, n_items, profile`` for each user.

    ``profile`` lists the index (``place``) and item ``share`` of each category the user rated.
    """
    return (
        lookup_join(category_counts, category_index, ["category"], ["user_id"])
        .groupBy("user_id")
        .agg(
            *alias_expressions(
                n_items="sum(count)", counts="sort_array(collect_list((place, count)))"
            )
        )
        .selectExpr(
            "user_id",
            "n_items",
            "transform(counts, c -> (c.place AS place, c.count / n_items AS share)) AS profile",
        )
    )


def _sparse_vector(size: int) -> Column:
    """Convert ``profile`` to an MLlib sparse vector. JSON is the only way to do so in the JVM."""
    fields = (
        f"'type', 0, 'size', {size}, 'indices', profile.place, 'values', profile.share"
    )
    vector_json = F.expr(f"to_json(named_struct('vector', named_struct({fields})))")
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def user_segments(
    ratings: DataFrame,
    catalog: DataFrame,
    centroids_path: str,
    k: int = 8,
    starts: int = 3,
) -> DataFrame:
    """Return ``user_id, n_items, segment`` from k-means on each user's category distribution.

    Profiles are sparse, so only the ``k`` centroids grow with the number of categories. Identical
    profiles are deduplicated and weighted by count. Of ``starts`` seeded runs, the one with the
    lowest training cost is used. Its centroids are saved to ``centroids_path`` as
    ``segment, category, share``, omitting zero shares.
    """
    spark = ratings.sparkSession
    categorised = with_category(materialize(get_rated_pairs(ratings)), catalog)
    category_counts = materialize(categorised.groupBy("user_id", "category").count())
    if category_counts.isEmpty():
        return category_counts.selectExpr("user_id", "count AS n_items", "0 AS segment")
    numbered_categories = with_global_row_number(
        category_counts.select("category").distinct(), ["category"], "nth"
    )
    category_index = materialize(
        numbered_categories.selectExpr("category", "nth - 1 AS place")
    )
    profiles = materialize(_build_user_profiles(category_counts, category_index))

    features = _sparse_vector(category_index.count())
    # Deterministic partitioning and sorting make the seeded runs independent of input order.
    weighted_profiles = (
        materialize(
            profiles.groupBy("profile").count().withColumn("features", features)
        )
        .repartition(task_count(spark), "profile")
        .sortWithinPartitions("profile")
    )
    k_means = KMeans(k=k, weightCol="count", maxIter=100)
    models = (k_means.setSeed(seed).fit(weighted_profiles) for seed in range(starts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = np.array(best_model.clusterCenters())
    segment_ids, category_ids = centroids.nonzero()
    shares = pa.table(
        {
            "segment": segment_ids,
            "place": category_ids,
            "share": centroids[segment_ids, category_ids],
        }
    )
    centroids_df = spark.createDataFrame(shares).join(category_index, "place")
    save_table(centroids_df.select("segment", "category", "share"), centroids_path)
    predictions = best_model.transform(profiles.withColumn("features", features))
    return predictions.selectExpr("user_id", "n_items", "prediction AS segment")
