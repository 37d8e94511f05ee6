import heapq
import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairpick.llm.sharding import assign_shards, assign_to_least_loaded
from tests.llm.corpus import documents
from tests.support import collect_sorted_rows


def greedy_loads(sizes: list[int], n_shards: int) -> dict[int, int]:
    heap = [(0, shard) for shard in range(n_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return {shard: load for load, shard in heap if load}


def collect_shard_assignments(docs_df, n_shards: int = 4) -> list[tuple]:
    return collect_sorted_rows(
        assign_shards(docs_df, n_shards, F.octet_length("text") + 1, F.col("text"))
    )


@given(
    st.dictionaries(st.integers(0, 900), st.integers(1, 60), max_size=8),
    st.integers(1, 9),
)
def test_batched_assignment_matches_sequential_assignment(histogram, n_shards):
    heap = [(0, shard) for shard in range(n_shards)]
    for size, count in sorted(histogram.items(), reverse=True):
        assert assign_to_least_loaded(heap, size, count).total() == count
    expected = greedy_loads(list(Counter(histogram).elements()), n_shards)
    assert {shard: load for load, shard in heap if load} == expected


def test_sharding_matches_greedy_reference_on_edge_cases_and_any_partitioning(spark):
    rng = random.Random(1)
    texts = [f"{n:03}" + "é" * rng.randrange(20) for n in range(600)]
    texts += ["a third of the rows"] * 1500 + ["long " * 40_000, "", None, None]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    assignments = collect_shard_assignments(documents(spark, rows))
    assert assignments == collect_shard_assignments(
        documents(spark, rows[::-1], partitions=5)
    )
    assert Counter(row[0] for row in assignments) == Counter(row[0] for row in rows)

    text_by_id = dict(rows)
    group_sizes = Counter()
    loads = Counter()
    shards_by_text = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for doc_id, size, shard, slot in assignments:
        text = text_by_id[doc_id]
        assert size == (0 if text is None else len(text.encode()) + 1)
        group_sizes[text or ""] += size
        loads[shard] += size
        shards_by_text[text or ""].add(shard)
        slots_by_shard[shard].append(slot)
    assert loads == greedy_loads(list(group_sizes.values()), 4)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_empty_input_returns_no_assignments(spark):
    assert collect_shard_assignments(documents(spark, [])) == []
