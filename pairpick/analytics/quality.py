"""Data quality checks on run inputs: daily loads, saved matrices, and user and item skew."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairpick.functions.dates import utc_date
from pairpick.functions.naming import alias_expressions
from pairpick.functions.numbers import is_finite
from pairpick.operators.cooccurrence import count_pairs
from pairpick.operators.ordering import with_running_total
from pairpick.operators.ratings import (
    is_rating_in_range,
    is_valid_rating,
    count_raters_per_item,
    materialize_rating_counts,
    aggregate_ratings,
)
from pairpick.schemas import ITEM_PAIR_KEY
from pairpick.sources.scratch import materialize

MATRIX_CHECKS = {
    "repeated": "n_lines > 1",
    "not_positive": "cnt <= 0",
    "no_mirror": "mirror IS NULL",
    "mirror_differs": "mirror != cnt",
    "no_diagonal": "own_a IS NULL",
    # The Cauchy-Schwarz bound. Decimals hold the product of any two 64-bit counts exactly.
    "too_large": "cast(cnt AS decimal(19)) * cnt > cast(own_a AS decimal(19)) * own_b",
}


def profile_rating_loads(ratings: DataFrame) -> DataFrame:
    """Profile the ratings for each ``load_date``.

    Counts total, duplicate, invalid, out-of-range and late-arriving rows, plus users and new users.
    """
    quality_checks = {
        "n_unusable": ~is_valid_rating(),
        "n_off_scale": is_finite("rating") & ~is_rating_in_range(),
        "n_late": utc_date("rated_at") < F.col("load_date"),
    }
    row_count = F.col("count")
    per_user = (
        ratings.groupBy(ratings.columns)
        .count()
        .groupBy("load_date", "user_id")
        .agg(
            *alias_expressions(n_rows="sum(count)", n_repeated="sum(count - 1)"),
            *(
                F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
    )
    return (
        per_user.withColumn(
            "first_load", F.min("load_date").over(Window.partitionBy("user_id"))
        )
        .groupBy("load_date")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_repeated", *quality_checks)
            ),
            *alias_expressions(
                n_users="count(user_id)",
                n_new_users="count(user_id) FILTER (WHERE load_date = first_load)",
            ),
        )
    )


def audit_matrix(saved_cells: DataFrame) -> DataFrame:
    """Return ``item_a, item_b, problem, cnt`` for cells that violate co-occurrence invariants.

    ``saved_cells`` has one ``item_a, item_b, cnt, seq`` row per saved line. Duplicate cells use the
    count with the highest ``seq``.
    """
    cells = materialize(
        saved_cells.groupBy(ITEM_PAIR_KEY).agg(
            *alias_expressions(cnt="max_by(cnt, seq)", n_lines="count(*)")
        )
    )
    transposed = cells.selectExpr(
        "item_b AS item_a", "item_a AS item_b", "cnt AS mirror"
    )
    diagonal = cells.filter("item_a = item_b").select("item_a", "cnt")
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in MATRIX_CHECKS.items()
    )
    return (
        cells.join(transposed, ITEM_PAIR_KEY, "left")
        .join(diagonal.toDF("item_a", "own_a"), "item_a", "left")
        .join(diagonal.toDF("item_b", "own_b"), "item_b", "left")
        .selectExpr(*ITEM_PAIR_KEY, f"explode(array({checks_sql})) AS problem", "cnt")
        .filter("problem IS NOT NULL")
    )


def matrix_inflating_users(ratings: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` users whose repeat ratings inflate the matrix most (rows^2 - items^2)."""
    by_user = aggregate_ratings(ratings).groupBy("user_id")
    user_stats = materialize(
        by_user.agg(*alias_expressions(n_rows="sum(times)", n_items="count(*)"))
    )
    matrix_total = user_stats.selectExpr("sum(power(n_rows, 2))").scalar()
    order_cols = [F.desc("excess"), "user_id"]
    top_users = (
        user_stats.withColumn(
            "excess", F.expr("(n_rows - n_items) * (n_rows + n_items)")
        )
        .filter("excess > 0")
        .orderBy(order_cols)
        .limit(n)
    )
    return top_users.select(
        F.row_number().over(Window.orderBy(order_cols)).alias("rank"),
        "*",
        (F.pow("n_rows", 2) / matrix_total).alias("matrix_share"),
    )


def run_size_by_item(ratings: DataFrame) -> DataFrame:
    """Count each item's pairs, cells and products in a full run, without computing the products."""
    rating_counts = materialize_rating_counts(ratings)
    item_workloads = materialize(
        count_pairs(rating_counts)
        .groupBy(*alias_expressions(item_id="item_b"))
        .agg(*alias_expressions(n_cells="count(*)", n_pairs="sum(cnt)"))
        .join(count_raters_per_item(rating_counts), "item_id")
        .selectExpr(
            "item_id",
            "n_users",
            "n_cells",
            "n_pairs",
            "n_users * n_cells AS n_products",
        )
    )
    total_products = item_workloads.selectExpr("sum(double(n_products))").scalar()
    return item_workloads.withColumn(
        "product_share", F.col("n_products") / total_products
    )


def item_rating_summary(ratings: DataFrame) -> DataFrame:
    """Return each item's row, user and repeat-user counts, and its mean and exact median rating.

    The median is computed from a rating histogram to avoid collecting all of an item's ratings.
    """
    histogram = materialize(
        aggregate_ratings(ratings, first_seq="min(seq)")
        .groupBy("item_id", "rating")
        .agg(
            *alias_expressions(
                rows="sum(times)",
                users="count(*)",
                repeaters="count_if(first_seq < seq)",
            )
        )
    )
    item_stats = materialize(
        histogram.groupBy("item_id").agg(
            *alias_expressions(
                n_rows="sum(rows)",
                n_users="sum(users)",
                n_repeat_users="sum(repeaters)",
                mean_rating="sum(rating * users) / sum(users)",
            )
        )
    )
    median_bins = materialize(
        with_running_total(histogram, ["item_id"], ["rating"], "users", "up_to")
        .join(item_stats, "item_id")
        .filter("n_users BETWEEN 2 * (up_to - users) AND 2 * up_to")
        .select("item_id", "rating")
    )
    return item_stats.join(
        median_bins.groupBy("item_id").agg(
            *alias_expressions(median_rating="avg(rating)")
        ),
        "item_id",
    )
