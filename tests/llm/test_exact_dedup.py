import random
import re
from collections import defaultdict

import pytest

from pairpick.llm import exact_dedup
from pairpick.llm.exact_dedup import exact_duplicates
from pairpick.operators.skew import lookup_join
from tests.llm.corpus import documents
from tests.support import assert_rows_equal


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    results = []
    for ids in groups.values():
        canonical_id = min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        results += [
            (doc_id, canonical_id, len(ids), doc_id == canonical_id is not None)
            for doc_id in ids
        ]
    return results


@pytest.mark.parametrize("first_digit_bytes", [1, 128])
def test_duplicate_groups_match_reference(spark, first_digit_bytes):
    rng = random.Random(3)
    long_text = "é" * 100_000
    texts = ["".join(rng.choices("ab \n ", k=rng.randrange(6))) for _ in range(600)]
    texts += [
        long_text + "a",
        long_text + "a",
        long_text + "b",
        long_text,
        "a" + long_text,
        None,
        "",
        " ",
        "\x00",
        "A",
    ]
    texts += ["x" * length for length in (17, 17, 128, 128, 129, 129, 2176, 2176)]
    texts += ["a third  of the\trows " * 20] * 2500
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (600, "one id, two texts"),
        (None, long_text),
        (None, "?"),
    ]
    assert_rows_equal(
        exact_duplicates(documents(spark, rows), first_digit_bytes),
        reference_dedup(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(exact_duplicates(documents(spark, [])), [])


def test_lookup_join_excludes_suffixes_of_unique_texts(spark, monkeypatch):
    suffix_counts = []

    def lookup_join_spy(df, *args, **kwargs):
        suffix_counts.append(df.filter("length(rest) > 0").count())
        return lookup_join(df, *args, **kwargs)

    monkeypatch.setattr(exact_dedup, "lookup_join", lookup_join_spy)
    rows = [(n, f"{max(n, 1)} {'x' * 300}") for n in range(200)]
    assert_rows_equal(exact_duplicates(documents(spark, rows)), reference_dedup(rows))
    assert suffix_counts == [2, 0]


def test_saturated_filter_false_positives_do_not_affect_groups(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILTER_WORDS", 1)
    rows = [(n, f"{n % 150} {'x' * 300} {n % 4}") for n in range(200)]
    rows += [(200 + n, text) for n, text in rows[:80]]
    assert_rows_equal(exact_duplicates(documents(spark, rows)), reference_dedup(rows))
