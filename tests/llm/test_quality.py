import random
from collections import Counter

import pytest

from pairpick.llm.quality import gumbel_top_k, select_by_quality
from tests.llm.corpus import LABELS_SCHEMA, documents, generate_text
from tests.support import collect_sorted_rows, table

# Transformations that generate low-quality text for the tests.
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:10] for _ in range(12)),
]


def kept_ids(result_df) -> Counter:
    return Counter(
        doc_id for doc_id, *_, is_kept in collect_sorted_rows(result_df) if is_kept
    )


@pytest.mark.parametrize("max_targets", [40, 1000])
def test_quality_filter_generalizes_to_unlabelled_documents(spark, max_targets):
    rng = random.Random(6)
    clean_rows = [(n, generate_text(rng, 150)) for n in range(240)]
    corrupted_rows = [
        (n, TEXT_CORRUPTIONS[n % 3](generate_text(rng, 150))) for n in range(240, 300)
    ]
    labels_df = table(
        spark, LABELS_SCHEMA, [(n, int(n < 240)) for n in range(0, 300, 2)]
    )
    result_df = select_by_quality(
        documents(spark, clean_rows + corrupted_rows),
        labels_df,
        max_targets=max_targets,
    )
    assert kept_ids(result_df) == Counter(range(240))


def test_sampling_is_weighted_and_deterministic(spark):
    weights_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "id % 2 * ln(3) AS log_weight"
    )
    sampled_ids = kept_ids(gumbel_top_k(weights_df, 1000))
    assert (
        sampled_ids == kept_ids(gumbel_top_k(weights_df.repartition(3), 1000))
        and len(sampled_ids) == 1000
    )
    assert sampled_ids != kept_ids(gumbel_top_k(weights_df, 1000, seed=1))
    assert sum(doc_id % 2 for doc_id in sampled_ids) == pytest.approx(745, abs=45)


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 1), (5, None), (None, 1), (77, 1)]]
)
def test_drops_only_null_or_blank_texts_without_negative_labels(spark, labels):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, None),
        (3, " "),
        (None, "b c"),
        (5, "a b c " * 300_000),
    ]
    result_df = select_by_quality(
        documents(spark, rows), table(spark, LABELS_SCHEMA, labels)
    )
    assert sorted(rank for _, _, rank, _ in collect_sorted_rows(result_df)) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert kept_ids(result_df) == Counter([1, 1, None, 5])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            select_by_quality(
                documents(spark, []), table(spark, LABELS_SCHEMA, [(1, 1)])
            )
        )
        == []
    )
