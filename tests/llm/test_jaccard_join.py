import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairpick.llm import jaccard_join, shingle_index
from pairpick.llm.components import find_connected_components
from pairpick.llm.jaccard_join import JaccardJoin, near_duplicates
from pairpick.llm.prefix_tree import PrefixTree
from tests.llm.corpus import (
    components,
    documents,
    replace_random_words,
    generate_text,
    words,
)
from tests.support import assert_rows_equal, table

SETS = st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12)


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(text, lower=True)
    starts = range(max(len(tokens) - width + 1, 1) if tokens else 0)
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


@settings(max_examples=500, deadline=None)
@given(SETS, SETS, st.fractions(Fraction(1, 10), 1, max_denominator=10))
def test_prefix_tree_finds_all_similar_sets(indexed, probes, threshold):
    def to_arrays(sets):
        return [np.array(sorted(items)) for items in sets], np.array(
            [len(items) for items in sets]
        )

    tree = PrefixTree(*to_arrays(indexed))
    actual = [
        (set_id, probe_id, overlap)
        for set_id, probe_ids, overlaps in tree.search(*to_arrays(probes), threshold)
        for probe_id, overlap in zip(probe_ids, overlaps)
    ]
    assert sorted(actual) == [
        (set_id, probe_id, len(indexed_set & probe_set))
        for set_id, indexed_set in enumerate(indexed)
        for probe_id, probe_set in enumerate(probes)
        if len(indexed_set & probe_set) >= threshold * len(indexed_set | probe_set)
    ]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(7)
    corpus = [generate_text(rng, rng.randint(1, 200)) for _ in range(60)]
    corpus += [
        replace_random_words(rng, text, rng.randint(0, 5)) for text in corpus[:40]
    ]
    base_text = generate_text(rng, 150)
    prefix = generate_text(rng, 60)
    chain = generate_text(rng, 400).split()
    corpus += [
        replace_random_words(rng, base_text, rng.randint(0, 4)) for _ in range(120)
    ]
    corpus += [f"{prefix} {generate_text(rng, rng.randint(0, 12))}" for _ in range(60)]
    corpus += [" ".join(chain[start : start + 100]) for start in range(0, 300, 5)]
    corpus += [
        " ".join(f"w{n}" for n in range(length)) for length in (8, 9, 11, 12, 14)
    ]
    long_text = generate_text(rng, 60_000)
    corpus += [
        long_text,
        replace_random_words(rng, long_text, 50),
        long_text[:200],
        None,
        "",
        " \n",
        "One",
        "one\t",
        "É",
        "é",
    ]
    rng.shuffle(corpus)
    return {doc_id * 7 - 100: text for doc_id, text in enumerate(corpus)}


@pytest.mark.parametrize(
    ("width", "threshold", "trie_sets", "broadcast_sets"),
    [(3, "0.9", 8, 0), (5, "0.8", 192, 1000)],
)
def test_edges_and_components_match_brute_force(
    spark, monkeypatch, texts, width, threshold, trie_sets, broadcast_sets
):
    monkeypatch.setattr(shingle_index, "BROADCAST_SETS", broadcast_sets)
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = {}
    for a, b in combinations(sorted(shingle_sets), 2):
        if overlap := len(shingle_sets[a] & shingle_sets[b]):
            similarity = Fraction(
                overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            )
            if similarity >= Fraction(threshold):
                edges[a, b] = float(similarity)
    nodes = components(
        shingle_sets, (pair for pair, similarity in edges.items() if similarity == 1)
    )
    roots = components(shingle_sets, edges)

    join = JaccardJoin(
        documents(spark, texts.items()), width, float(threshold), trie_sets
    )
    assert_rows_equal(
        join.components(), [(n, len(shingle_sets[n]), roots[n]) for n in shingle_sets]
    )
    assert_rows_equal(
        join.membership(), [(n, len(shingle_sets[n]), nodes[n]) for n in shingle_sets]
    )
    expected_edges = [
        (a, b, s) for (a, b), s in edges.items() if (nodes[a], nodes[b]) == (a, b)
    ]
    assert_rows_equal(join.links(), expected_edges)


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    row_counts = []
    original_map_groups = jaccard_join.map_groups

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    rng = random.Random(8)
    base_text = generate_text(rng, 300)
    docs_df = documents(
        spark, [(n, replace_random_words(rng, base_text, 1)) for n in range(3000)]
    )
    components_df = JaccardJoin(docs_df, trie_sets=32).components()
    assert_rows_equal(components_df.groupBy("component_id").count(), [(0, 3000)])
    assert sum(row_counts) < 6 * 3000


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "c d e f g h"),
        (None, "a b"),
        (3, "A B"),
    ]
    assert_rows_equal(
        near_duplicates(documents(spark, rows)), [(1, 1, 1), (2, 2, 2), (3, 1, 1)]
    )
    assert_rows_equal(near_duplicates(documents(spark, [])), [])


def test_chain_and_star_graphs_resolve_to_smallest_node(spark):
    chain = random.Random(9).sample(range(1000), 400)
    edges = [*zip(chain, chain[1:]), *((n, n + 1) for n in range(1000, 1300))]
    edges += [(5000, n) for n in range(2000, 2200)]
    edges_df = table(
        spark, "node bigint, parent bigint", [(max(edge), min(edge)) for edge in edges]
    )
    roots = components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        find_connected_components(edges_df),
        [pair for pair in roots.items() if pair[0] != pair[1]],
    )
