"""Test learned models against the optimum where it is known, and otherwise on held-out ratings."""

import datetime
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from pairpick.learning import queries
from pairpick.learning.biases import rating_biases
from pairpick.learning.embeddings import item_vectors
from pairpick.learning.least_squares import factorize
from pairpick.learning.segments import user_segments
from pairpick.plans.lists import recommend_top_n
from tests import brute_force
from tests.support import make_feed_df, collect_sorted_rows, table, parse_rating_triples


@pytest.fixture(scope="module")
def sample(data_root):
    """Sample ratings in arrival order, with a train/test split two weeks before the last load."""
    data_dir = data_root / "sf0.01"
    records = (
        pq.read_table(data_dir / "ratings.parquet")
        .sort_by([("seq", "ascending")])
        .to_pylist()
    )
    cutoff = max(record["load_date"] for record in records) - datetime.timedelta(14)
    training, test = [], []
    for record in records:
        split_rows = test if record["load_date"] > cutoff else training
        split_rows.append((record["user_id"], record["item_id"], record["rating"]))
    return SimpleNamespace(folder=str(data_dir), training=training, test=test)


def filter_ratings_in_range(rows: list[tuple]) -> list[tuple]:
    return [row for row in brute_force.filter_valid_rows(rows) if 0.5 <= row[2] <= 5]


def triplet_accuracy(rows: list[tuple], embedding_rows: list[tuple]) -> float:
    """Return the fraction of triplets whose anchor item is closer to the positive than the negative.

    Positives share at least two raters with the anchor; negatives share none.
    """
    raters = brute_force.users_by_item(rows)
    assert {item: n_users for item, n_users, _ in embedding_rows} == {
        i: len(u) for i, u in raters.items()
    }
    vectors = np.array([vector for _, _, vector in embedding_rows])
    assert vectors.shape[1] == 32 and np.allclose(
        np.linalg.norm(vectors, axis=1), 1, atol=1e-9
    )
    correct = total = 0
    for (a, _, _), similarities in zip(embedding_rows, vectors @ vectors.T):
        shared_counts = np.array(
            [len(raters[a] & raters[b]) if a != b else 1 for b, _, _ in embedding_rows]
        )
        outcomes = (
            similarities[shared_counts >= 2, None]
            > similarities[None, shared_counts == 0]
        )
        correct = correct + outcomes.sum()
        total = total + outcomes.size
    return correct / total


def test_biases_converge_to_ridge_optimum(shop, shop_rows):
    latest_ratings = brute_force.latest(filter_ratings_in_range(shop_rows))
    entity_pairs = [
        {("user", str(user)), ("item", item)} for user, item in latest_ratings
    ]
    counts = Counter(entity for pair in entity_pairs for entity in pair)
    design_matrix = np.array(
        [[float(entity in pair) for entity in counts] for pair in entity_pairs]
    )
    centred = np.array(list(latest_ratings.values())) - np.mean(
        list(latest_ratings.values())
    )
    normal_matrix = design_matrix.T @ design_matrix + 5 * np.eye(len(counts))
    optimum = np.zeros(len(counts))
    while (
        np.abs(residual := design_matrix.T @ centred - normal_matrix @ optimum).max()
        > 1e-12
    ):
        optimum += residual / normal_matrix.diagonal()

    actual = collect_sorted_rows(rating_biases(shop))
    assert {row[:2]: row[2] for row in actual} == counts
    assert {row[:2]: row[3] for row in actual} == pytest.approx(
        dict(zip(counts, optimum)), abs=0.005
    )


@pytest.mark.parametrize("confidence", [None, 5.0])
def test_factors_are_optimal_and_independent_of_hot_key_splitting(spark, confidence):
    rating_matrix = np.fromfunction(lambda user, item: (user + item) % 3, (60, 8))
    ratings_df = make_feed_df(
        spark,
        [(int(u), f"i{i}", rating_matrix[u, i]) for u, i in np.argwhere(rating_matrix)],
    )

    def fit_factors(split_rows: int) -> list[np.ndarray]:
        factor_dfs = factorize(
            ratings_df, 3, 0.1, passes=2, confidence=confidence, split_rows=split_rows
        )
        return [
            np.array([factors for _, factors in sorted(collect_sorted_rows(df))])
            for df in factor_dfs
        ]

    user_factors, item_factors = fit_factors(split_rows=4)
    assert all(
        map(np.allclose, (user_factors, item_factors), fit_factors(split_rows=10**6))
    )
    is_rated = rating_matrix > 0
    weights, targets = (
        (is_rated, rating_matrix)
        if confidence is None
        else (1 + confidence * rating_matrix, is_rated)
    )
    gradients = (weights * (user_factors @ item_factors.T - targets)) @ item_factors
    assert np.allclose(
        gradients + 0.1 * is_rated.sum(axis=1, keepdims=True) * user_factors, 0
    )


def test_item_vectors_rank_cooccurring_items_above_unrelated_items(
    spark, sample, shop, shop_rows
):
    assert triplet_accuracy(shop_rows, collect_sorted_rows(item_vectors(shop))) >= 0.95
    embedding_rows = collect_sorted_rows(
        queries.learn_item_vectors(spark, sample.folder)
    )
    assert triplet_accuracy(sample.training + sample.test, embedding_rows) >= 0.97


def test_segments_converge_to_stable_clusters(spark, sample):
    catalog = pd.read_parquet(f"{sample.folder}/item_catalog.parquet").set_index(
        "item_id"
    )
    latest_ratings = brute_force.latest(sample.training + sample.test)
    pairs = pd.DataFrame(list(latest_ratings), columns=["user_id", "item_id"])
    categories = pairs.item_id.map(catalog.category).fillna("unknown")
    profiles = pd.crosstab(pairs.user_id, categories, normalize="index")

    actual = (
        queries.learn_user_segments(spark, sample.folder)
        .toPandas()
        .set_index("user_id")
    )
    assert actual.n_items.to_dict() == pairs.user_id.value_counts().to_dict()
    segments = actual.segment[profiles.index].to_numpy()
    centroids = profiles.groupby(segments).mean().to_numpy()
    distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 8 and (distances.argmin(axis=1) == segments).mean() >= 0.98
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (
        distances[np.arange(len(segments)), segments].sum()
        <= 0.6 * total_sum_of_squares
    )


def test_identical_profiles_share_segment_with_fewer_profiles_than_clusters(
    spark, tmp_path
):
    catalog_df = table(
        spark, "item_id string, category string", [("a", "it's"), ("b", None)]
    )
    ratings_df = make_feed_df(
        spark,
        [
            *parse_rating_triples("1,a,1 1,a,2 2,a,1 3,b,1 4,unlisted,1 4,b,1"),
            (5, "a", None),
        ],
    )
    actual = collect_sorted_rows(
        user_segments(ratings_df, catalog_df, str(tmp_path), starts=1)
    )
    assert [row[:2] for row in actual] == [(1, 1), (2, 1), (3, 1), (4, 2)]
    assert actual[0][2] == actual[1][2] != actual[2][2] == actual[3][2]
    assert spark.read.parquet(str(tmp_path)).where("share = 1").count() == 2


def test_segments_support_high_cardinality_categories(spark, tmp_path):
    catalog_df = table(
        spark, "item_id string, category string", [(f"{n}",) * 2 for n in range(2500)]
    )
    rows = [
        (user, f"{item}", 1.0) for user in range(2, 2500) for item in (user, user % 2)
    ]
    actual = collect_sorted_rows(
        user_segments(make_feed_df(spark, rows), catalog_df, str(tmp_path), k=2)
    )
    assert (
        len(actual) == 2498
        and len({(user % 2, segment) for user, _, segment in actual}) == 2
    )
    assert spark.read.parquet(str(tmp_path)).count() == 2500
