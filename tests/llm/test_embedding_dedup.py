import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairpick.llm import embedding_dedup
from pairpick.llm.embedding_dedup import embedding_duplicates, estimate_required_passes
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, components
from tests.support import assert_rows_equal, collect_sorted_rows, table


def embeddings(spark, rows: list[tuple]):
    extra_columns = {
        name: F.lit("extra")
        for name in [*CONFLICTING_COLUMN_NAMES, "scope", "copies", "n_links"]
    }
    schema = "vec_id bigint, embedding array<double>, label int"
    return table(spark, schema, rows).withColumns(extra_columns)


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    normalized = vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
    adjacency = (np.einsum("ad,bd->ab", normalized, normalized) >= 0.98) & (
        labels[:, None] == labels
    )
    roots = components(range(len(normalized)), np.argwhere(adjacency).tolist())
    return [
        (n, int(adjacency[n].sum()) - 1, root, n == root) for n, root in roots.items()
    ]


def rotate_to_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input vector."""

    def normalize(rows):
        return rows / np.sqrt(np.square(rows).sum(axis=1, keepdims=True))

    vectors, orthogonal = normalize(vectors), rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_duplicates_clusters_and_chains_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 60)
    monkeypatch.setattr(embedding_dedup, "HELD_COSINES", 1000)
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(400, 32))
    chain = [base_vectors[:1]]
    for _ in range(30):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.985))
    vectors = np.concatenate(
        [
            base_vectors,
            *chain[1:],
            5 * rotate_to_cosine(rng, base_vectors[1:40], 0.9801),
            rotate_to_cosine(rng, base_vectors[40:80], 0.9799),
            base_vectors[[80] * 1100],
            rotate_to_cosine(rng, base_vectors[[80] * 300], 0.998),
            rotate_to_cosine(rng, base_vectors[[80] * 40], 0.984),
            rotate_to_cosine(rng, base_vectors[[81] * 200], 0.99),
        ]
    )
    vectors = vectors[rng.permutation(len(vectors))]
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    assert_rows_equal(
        embedding_duplicates(embeddings(spark, rows)),
        brute_force_dedup(vectors, labels),
    )


def test_narrow_window_finds_pairs_at_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(5000, 48))
    vectors = np.concatenate(
        [base_vectors, rotate_to_cosine(rng, base_vectors[:500], 0.98001)]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    actual = collect_sorted_rows(
        embedding_duplicates(embeddings(spark, rows), window=4).filter("NOT kept")
    )
    assert len(actual) >= 495 and all(root == n - 5000 for n, _, root, _ in actual)


@pytest.mark.parametrize(
    "n_topic, n_spread", [(3000, 0), (1200, 3000)], ids=["whole", "by run"]
)
def test_finds_pairs_in_dense_clusters(spark, monkeypatch, n_topic, n_spread):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 500)
    monkeypatch.setattr(embedding_dedup, "HELD_COSINES", 50_000)
    rng = np.random.default_rng(3)
    topic_vectors = rotate_to_cosine(rng, np.ones((n_topic, 64)), 0.97)
    cluster = rotate_to_cosine(rng, topic_vectors[[0] * 200], 0.999)
    near_duplicates = rotate_to_cosine(rng, topic_vectors[:300], 0.981)
    vectors = np.concatenate(
        [topic_vectors, cluster, near_duplicates, rng.normal(size=(n_spread, 64))]
    )
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    rows += [
        (len(vectors) + n, vector, 1)
        for n, vector in enumerate(topic_vectors[:50].tolist())
    ]
    expected = brute_force_dedup(
        np.array([row[1] for row in rows]), np.array([row[2] for row in rows])
    )

    actual = collect_sorted_rows(
        embedding_duplicates(embeddings(spark, rows), window=4)
    )
    # At 0.999 recall, one or two of the 300 pairs may be missed, and each miss changes two rows.
    assert len(actual) == len(expected) and len(set(expected) - set(actual)) <= 4


def test_required_passes_increase_with_group_size():
    passes = [
        estimate_required_passes(10**power, 0.98, 64, 0.999) for power in (0, 3, 6, 9)
    ]
    assert passes == sorted(passes) and passes[0] < passes[-1] < 40


def test_invalid_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e308, 1e308], 1),
        (31, [1e-300, 1e-300], 1),
        (31, [1e-300, 1e-300], 1),
    ]
    rows += [(32, [1.1e308, 1e308], 1), (None, [1.0, 1.0], 1)]
    rows += [(40, [0.0, 1.0], 2), (41, [-0.0, 1.0], 2)]
    duplicates = [(30, 2, 30), (31, 2, 30), (32, 2, 30), (40, 1, 40), (41, 1, 40)]
    expected = singletons + [(*row, row[0] == row[2]) for row in duplicates]
    assert_rows_equal(embedding_duplicates(embeddings(spark, rows)), expected)
    assert_rows_equal(embedding_duplicates(embeddings(spark, [])), [])
