"""Item-to-item similarity and association metrics based on shared users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.operators.cooccurrence import (
    count_shared_groups,
    mirror_upper_triangle,
    self_join_by_group,
    upper_counts,
)
from pairpick.operators.neighbours import COSINE, rater_overlaps, top_k_neighbours
from pairpick.operators.ratings import (
    get_rated_pairs,
    materialize_aggregated_ratings,
    materialize_rating_counts,
)
from pairpick.schemas import ITEM_PAIR_KEY
from pairpick.session import setting, task_count_for_rows
from pairpick.sources.scratch import materialize

# Chi-squared critical value for p = 0.001 with one degree of freedom.
SIGNIFICANT_LLR = 10.83
# Smaller magnitudes are floating-point rounding error and are reported as 0.
NEGLIGIBLE = 1e-9


def related_items(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Return each item's top ``n`` co-occurring items and their ``share`` of its co-occurrences."""
    matrix = mirror_upper_triangle(
        materialize(
            upper_counts(materialize_rating_counts(ratings)).filter("item_a != item_b")
        )
    )
    totals = matrix.groupBy("item_b").agg(*alias_expressions(total="sum(cnt)"))
    return (
        top_k_neighbours(matrix, n)
        .join(totals, "item_b")
        .selectExpr(
            "item_b AS item_id",
            "rank",
            "item_a AS related_item",
            "cnt",
            "cnt / total AS share",
        )
    )


def bought_together(order_lines: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` items most often ordered with each item, given ``order_id, item_id`` rows.

    ``confidence`` is the fraction of the item's orders that also contain the related item.
    """
    spark = order_lines.sparkSession
    valid_lines = order_lines.select("order_id", "item_id").dropna()

    def override_shuffle_partitions(n_rows: int):
        return setting(
            spark,
            "spark.sql.shuffle.partitions",
            str(task_count_for_rows(spark, n_rows)),
        )

    with override_shuffle_partitions(valid_lines.count()):
        baskets = materialize(valid_lines.distinct())
        basket_sizes = baskets.groupBy("order_id").count()
        n_pairs = basket_sizes.selectExpr("nvl(sum(count * count), 0)").first()[0]
    with override_shuffle_partitions(n_pairs):
        matrix = mirror_upper_triangle(
            count_shared_groups(baskets, ["order_id"]).withColumnRenamed(
                "n_both", "cnt"
            )
        )
        totals = baskets.groupBy(F.expr("item_id AS item_b")).agg(
            *alias_expressions(total="count(*)")
        )
        return materialize(
            top_k_neighbours(matrix, n)
            .join(totals, "item_b")
            .selectExpr(
                "item_b AS item_id",
                "rank",
                "item_a AS related_item",
                "cnt AS n_orders",
                "cnt / total AS confidence",
            )
        )


def _compute_overlaps_with_user_count(ratings: DataFrame) -> DataFrame:
    pairs = materialize(get_rated_pairs(ratings))
    n_users = pairs.selectExpr("double(count(DISTINCT user_id))").scalar()
    return rater_overlaps(pairs).withColumn("n", n_users)


def item_similarity(ratings: DataFrame) -> DataFrame:
    """Compute cosine, Jaccard and lift over distinct raters for item pairs with a common rater."""
    return _compute_overlaps_with_user_count(ratings).selectExpr(
        *ITEM_PAIR_KEY,
        "n_both",
        f"{COSINE} AS cosine",
        "n_both / (n_a + n_b - n_both) AS jaccard",
        "n_both * n / (double(n_a) * n_b) AS lift",
    )


def significant_item_pairs(
    ratings: DataFrame, min_llr: float = SIGNIFICANT_LLR
) -> DataFrame:
    """Return item pairs that co-occur more often than chance, using a log-likelihood ratio test."""
    contingency_cells = [
        ("n_both", "n_a", "n_b"),
        ("(n_a - n_both)", "n_a", "(n - n_b)"),
        ("(n_b - n_both)", "(n - n_a)", "n_b"),
        ("(n - n_a - n_b + n_both)", "(n - n_a)", "(n - n_b)"),
    ]
    llr_terms = " + ".join(
        f"if({observed} > 0, {observed} * ln({observed} * n / {row_total} / {column_total}), 0)"
        for observed, row_total, column_total in contingency_cells
    )
    return (
        _compute_overlaps_with_user_count(ratings)
        .filter("n_both * n > double(n_a) * n_b")
        .selectExpr(*ITEM_PAIR_KEY, "n_both", f"2 * ({llr_terms}) AS llr")
        .filter(F.col("llr") >= min_llr)
    )


def item_rating_correlation(ratings: DataFrame, min_raters: int = 3) -> DataFrame:
    """Compute each item pair's mean rating difference and Pearson correlation over common raters.

    The correlation is null if their ratings of either item have zero variance.
    """
    pair_stats = (
        self_join_by_group(materialize_aggregated_ratings(ratings).drop("times"))
        .filter("item_a < item_b")
        .groupBy(ITEM_PAIR_KEY)
        .agg(
            *alias_expressions(
                n_both="count(*)",
                mean_diff="avg(rating_a - rating_b)",
                both_vary="min(rating_a) < max(rating_a) AND min(rating_b) < max(rating_b)",
                covariance="covar_pop(rating_a, rating_b)",
                spread="stddev_pop(rating_a) * stddev_pop(rating_b)",
            )
        )
        .filter(F.col("n_both") >= min_raters)
    )
    pearson_expr = "if(both_vary AND spread > 0, least(greatest(covariance / spread, -1), 1), NULL)"
    return pair_stats.withColumn("correlation", F.expr(pearson_expr)).selectExpr(
        *ITEM_PAIR_KEY,
        "n_both",
        *(
            f"if(abs({c}) < {NEGLIGIBLE}, 0, {c}) AS {c}"
            for c in ("mean_diff", "correlation")
        ),
    )
