import random
from collections import Counter
from itertools import accumulate

import pytest

from pairpick.llm.mixing import mix_sources
from pairpick.llm.queries import training_mix
from pairpick.llm.words import word_count
from tests.llm.corpus import documents, words
from tests.support import collect_sorted_rows, table


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: int
) -> dict:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if weights[s] * scale > max_epochs * sizes[s]
        }
        if not over_cap:
            return capped | {source: weights[source] * scale for source in uncapped}
        capped |= over_cap
    return capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    sources = rng.choices(
        ["Z", "a", "é", "", "tiny", None], [8, 40, 20, 20, 1, 10], k=1500
    )
    generated = [
        (n, "w\t" * rng.randint(1, 30), None, source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (2000, None, None, "a"),
        (2001, " ", None, "hollow"),
        (None, "no id", None, "a"),
    ]
    return [*generated, generated[0], *edge_cases, (2002, "long " * 3000, None, "Z")]


def test_targets_are_redistributed_and_met_within_one_document(spark, rows):
    sizes, max_doc_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(words(text)))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = reference_budget_allocation(sizes, weights, 1.5 * sizes.total(), 2)

    actual = collect_sorted_rows(training_mix(documents(spark, rows)).usage())
    assert actual == collect_sorted_rows(
        training_mix(documents(spark, rows[::-1], partitions=5)).usage()
    )
    assert len(actual) == len(rows)
    rows_by_id = {row[0]: row for row in rows}
    allocated = Counter()
    for doc_id, size, source_size, target, sampled_size in actual:
        _, text, _, source = rows_by_id[doc_id]
        assert (size, source_size) == (len(words(text)), sizes[source])
        assert target == pytest.approx(targets[source]) and sampled_size in (
            0,
            size,
            2 * size,
        )
        allocated[source] += sampled_size
    assert all(
        abs(allocated[source] - targets[source]) <= max_doc_sizes[source]
        for source in sizes
    )
    assert allocated.total() <= 1.5 * sizes.total()


def test_every_stream_window_has_target_proportions(spark):
    docs_df = documents(spark, [(n, "w w", None, "abc"[n % 3]) for n in range(900)])
    weights_df = table(
        spark, "source string, weight double", [("a", 3.0), ("b", 1.0), ("gone", 9.0)]
    )
    mix = mix_sources(docs_df, weights_df, word_count("text"), budget_share=0.4)
    stream_rows = mix.stream.orderBy("offset").collect()

    assert [row.offset for row in stream_rows] == list(accumulate([2] * 359, initial=0))
    assert [row.doc_id for row in stream_rows] != sorted(
        row.doc_id for row in stream_rows
    )
    for start in range(0, len(stream_rows), 40):
        counts = Counter(row.doc_id % 3 for row in stream_rows[start : start + 40])
        assert abs(counts[0] - 30) <= 1 and counts[2] == 0


def test_empty_input_returns_empty_mix(spark):
    assert collect_sorted_rows(training_mix(documents(spark, [])).usage()) == []
