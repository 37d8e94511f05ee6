"""Offline evaluation: train on earlier loads and test against the most recent ones.

The model is always built from the full training set, but only evaluation users are scored.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.operators.blocked_product import ScoreTerm
from pairpick.operators.catalog import with_category
from pairpick.operators.cooccurrence import count_pairs
from pairpick.operators.holdout import HOLDOUT_DAYS, hold_out
from pairpick.operators.neighbours import top_k_neighbours
from pairpick.operators.popularity import get_popular_unrated_items
from pairpick.operators.ratings import get_rated_pairs, materialize_aggregated_ratings
from pairpick.operators.scoring import score_candidates
from pairpick.operators.selection import (
    DEFAULT_FLOOR,
    select_top_unrated_items,
    select_picks,
)
from pairpick.plans.recommend import own_candidates
from pairpick.schemas import ITEM_PAIR_KEY, USER_ITEM_KEY
from pairpick.sources.scratch import materialize


def _aggregate_metrics(
    rows: DataFrame, metric_specs: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Compute one row of SQL aggregates per spec in a single pass, even if ``rows`` is empty."""
    structs = (F.struct(*alias_expressions(**spec)) for spec in metric_specs)
    return rows.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))


def _unpivot_picks_with_hits(picks: DataFrame, test_pairs: DataFrame) -> DataFrame:
    """Unpivot the per-strategy pick columns into ``user_id, strategy, item_id, hit`` rows."""
    unpivoted = picks.unpivot("user_id", None, "strategy", "item_id")
    return unpivoted.join(
        test_pairs.withColumn("hit", F.lit(True)), USER_ITEM_KEY, "left"
    )


def _filter_to_users(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    return materialize(
        rows.join(materialize(pairs.select("user_id").distinct()), "user_id")
    )


def backtest_picks(ratings: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Compute hit rates of the try, buy-again and most-popular picks over the last ``days`` days."""
    split = hold_out(ratings, days)
    train_ratings = materialize_aggregated_ratings(split.training)
    test_pairs = materialize(get_rated_pairs(split.test))
    eval_user_ratings = _filter_to_users(train_ratings, test_pairs)
    model_picks = select_picks(
        score_candidates(
            materialize(count_pairs(train_ratings)), eval_user_ratings, best=1
        )
    )
    popular_picks = get_popular_unrated_items(
        train_ratings, materialize(eval_user_ratings.select("user_id").distinct()), 1
    )
    picks = model_picks.join(popular_picks, "user_id", "left").selectExpr(
        "user_id",
        "try_item AS try",
        "buy_again_item AS buy_again",
        "item_id AS popular",
    )

    def build_metric_spec(strategy: str) -> dict[str, str]:
        strategy_filter = f"FILTER (WHERE strategy = '{strategy}')"
        return {
            "strategy": f"'{strategy}'",
            "n_users": f"count(*) {strategy_filter}",
            "n_picks": f"count(item_id) {strategy_filter}",
            "n_hits": f"count(hit) {strategy_filter}",
            "hit_rate": f"try_divide(count(hit) {strategy_filter}, count(*) {strategy_filter})",
        }

    return _aggregate_metrics(
        _unpivot_picks_with_hits(picks, test_pairs),
        [build_metric_spec(strategy) for strategy in picks.columns[1:]],
    )


def tune_neighbour_count(
    ratings: DataFrame,
    k_values: Sequence[int] = (5, 10, 20, 50),
    days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Compare model size and try-pick hits when each item keeps only its top ``k`` neighbours.

    Each smaller model is a subset of the larger ones, so one matrix product scores them all.
    """
    split = hold_out(ratings, days)
    train_ratings = materialize_aggregated_ratings(split.training)
    test_pairs = materialize(get_rated_pairs(split.test))
    neighbours = materialize(
        top_k_neighbours(count_pairs(train_ratings), max(k_values)).select(
            *ITEM_PAIR_KEY, "cnt", "rank"
        )
    )
    cell_counts = neighbours.selectExpr(
        *(f"count_if(rank <= {k})" for k in k_values)
    ).first()
    score_terms, top_pick_exprs = {}, {}
    for k in k_values:
        score_terms[f"score_{k}"] = ScoreTerm(f"if(rank <= {k}, cnt, 0)", "rating")
        score_terms[f"terms_{k}"] = ScoreTerm(f"if(rank <= {k}, 1, 0)", "1")
        is_eligible = f"terms_{k} > 0 AND score_{k} > {DEFAULT_FLOOR}"
        top_pick_exprs[f"top_{k}"] = (
            f"min(if({is_eligible}, struct(-score_{k}, item_id), NULL)).item_id"
        )
    rankings = {f"score_{k}": f"terms_{k}" for k in k_values}
    picks = (
        score_candidates(
            neighbours,
            _filter_to_users(train_ratings, test_pairs),
            best=1,
            sums=score_terms,
            rankings=rankings,
        )
        .filter("rating IS NULL")
        .groupBy("user_id")
        .agg(*alias_expressions(**top_pick_exprs))
    )
    metric_specs = [
        {
            "k": f"{k}",
            "n_cells": f"{n_cells}L",
            "n_picks": f"count(item_id) FILTER (WHERE strategy = 'top_{k}')",
            "n_hits": f"count(hit) FILTER (WHERE strategy = 'top_{k}')",
        }
        for k, n_cells in zip(k_values, cell_counts)
    ]
    return _aggregate_metrics(_unpivot_picks_with_hits(picks, test_pairs), metric_specs)


def compute_ranking_metrics(
    recommendations: DataFrame, relevant_pairs: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute mean precision, recall, NDCG and reciprocal rank at each cutoff ``k``.

    ``recommendations`` has columns ``user_id, rank, item_id``. Every user in ``relevant_pairs`` is
    evaluated, including those with no recommendations.
    """
    idcg_values = accumulate(
        1 / math.log2(rank + 1) for rank in range(1, max(cutoffs) + 1)
    )
    idcg_array = f"array({', '.join(f'{idcg!r}d' for idcg in idcg_values)})"
    user_hits = (
        relevant_pairs.join(
            recommendations.filter(f"rank <= {max(cutoffs)}"), USER_ITEM_KEY, "left"
        )
        .groupBy("user_id")
        .agg(*alias_expressions(n_relevant="count(*)", hit_ranks="collect_list(rank)"))
    )

    def build_metric_spec(k: int) -> dict[str, str]:
        hits = f"filter(hit_ranks, rank -> rank <= {k})"
        dcg = f"reduce({hits}, 0d, (gain, rank) -> gain + 1 / log2(rank + 1))"
        return {
            "k": f"{k}",
            "n_users": "count(*)",
            "mean_precision": f"avg(size({hits}) / {k})",
            "mean_recall": f"avg(size({hits}) / n_relevant)",
            "ndcg": f"avg({dcg} / element_at({idcg_array}, int(least(n_relevant, {k}))))",
            "mrr": f"avg(nvl(1 / array_min({hits}), 0))",
        }

    return _aggregate_metrics(user_hits, [build_metric_spec(k) for k in cutoffs])


def evaluate_top_n(
    ratings: DataFrame, cutoffs: Sequence[int] = (1, 5, 10), days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Evaluate top-N lists against items that known users first rated in the last ``days`` days."""
    split = hold_out(ratings, days)
    train_ratings = materialize_aggregated_ratings(split.training)
    relevant_pairs = _filter_to_users(
        get_rated_pairs(split.test).join(train_ratings, USER_ITEM_KEY, "left_anti"),
        train_ratings,
    )
    eval_user_ratings = _filter_to_users(train_ratings, relevant_pairs)
    candidates = score_candidates(
        materialize(count_pairs(train_ratings)), eval_user_ratings, best=max(cutoffs)
    )
    return compute_ranking_metrics(
        select_top_unrated_items(candidates, max(cutoffs)), relevant_pairs, cutoffs
    )


def recommendation_coverage(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the catalog coverage and Gini index of the try picks for each category.

    Items are grouped by pick count. An item with more picks than ``b`` items and fewer than ``a``
    items adds ``picks * (b - a)`` to the sum of pairwise differences, which avoids a self-join.
    """
    aggregated_ratings = materialize_aggregated_ratings(ratings)
    try_picks = select_top_unrated_items(
        own_candidates(aggregated_ratings, best=1), 1
    ).selectExpr("item_id", "1L AS picks")
    by_item = (
        aggregated_ratings.selectExpr("item_id", "0L AS picks")
        .union(try_picks)
        .groupBy("item_id")
    )
    pick_histogram = (
        with_category(
            materialize(by_item.agg(*alias_expressions(picks="sum(picks)"))), catalog
        )
        .groupBy("category", "picks")
        .agg(*alias_expressions(items="count(*)"))
        .selectExpr(
            "*",
            "sum(items) OVER (PARTITION BY category ORDER BY picks) - items AS below",
            "sum(items) OVER (PARTITION BY category ORDER BY picks DESC) - items AS above",
        )
    )
    pairwise_diff_sum = "sum(double(picks) * items * (below - above))"
    return pick_histogram.groupBy("category").agg(
        *alias_expressions(
            n_items="sum(items)",
            n_picked="sum(if(picks > 0, items, 0))",
            n_picks="sum(picks * items)",
            gini=f"try_divide({pairwise_diff_sum} / sum(items), sum(picks * items))",
        )
    )
