"""Size-balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

Groups are assigned, largest first, to the least-loaded shard. The algorithm is sequential, but
groups of equal size are interchangeable, so the scheduler only needs a histogram of group sizes
to decide how many of each go to each shard. Sizes that sum to T have fewer than sqrt(2T) + 1
distinct values; a single task streams through them, keeping only the heap in memory.
All per-group and per-row work runs in parallel.
"""

import heapq
from collections import Counter
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.llm.tasks import Batches
from pairpick.operators.ordering import with_global_row_number, with_running_total
from pairpick.operators.skew import lookup_join
from pairpick.sources.scratch import materialize


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, count: int
) -> Counter[int]:
    """Assign ``count`` groups of equal ``size`` and return the number assigned to each shard.

    The ``(load, shard)`` heap is updated in place. When groups outnumber shards, a water-filling
    step first bulk-assigns them up to the load that shards would reach if groups were divisible.
    Assigning one group at a time would make the same initial choices.
    """
    assigned: Counter[int] = Counter()
    if size == 0:
        return Counter({heap[0][1]: count})
    if count > len(heap):
        cumulative_loads = accumulate(sorted(load for load, _ in heap))
        target_load = min(
            (size * count + total) // n for n, total in enumerate(cumulative_loads, 1)
        )
        assigned.update(
            {shard: max(target_load - load, 0) // size for load, shard in heap}
        )
        heap[:] = sorted((load + size * assigned[shard], shard) for load, shard in heap)
    for _ in range(count - assigned.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        assigned[shard] += 1
    return +assigned


def _build_shard_schedule(n_shards: int, histogram: Batches) -> Batches:
    """For each group size, yield the assigned shards and the last global group position of each."""
    heap = [(0, shard) for shard in range(n_shards)]
    offset = 0
    for batch in histogram:
        shard_ids, ends = [], []
        for size, count in zip(
            batch["group_size"].to_pylist(), batch["count"].to_pylist()
        ):
            assigned = assign_to_least_loaded(heap, size, count)
            shard_ids.append(list(assigned))
            ends.append(
                [
                    offset + running_total
                    for running_total in accumulate(assigned.values())
                ]
            )
            offset += count
        yield pa.record_batch(
            {"group_size": batch["group_size"], "takers": shard_ids, "ends": ends}
        )


def _assign_groups_to_shards(rows: DataFrame, n_shards: int) -> DataFrame:
    """Return one ``group_key, shard`` assignment per group, given ``group_key, size`` rows."""
    groups = materialize(
        rows.groupBy("group_key").agg(*alias_expressions(group_size="sum(size)"))
    )
    schedule = (
        groups.groupBy("group_size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("group_size"))
        .mapInArrow(
            partial(_build_shard_schedule, n_shards),
            "group_size long, takers array<long>, ends array<long>",
        )
    )
    ordered = with_global_row_number(
        groups, [F.desc("group_size"), "group_key"], "position"
    )
    return lookup_join(
        ordered, materialize(schedule), ["group_size"], ["position"]
    ).selectExpr(
        "group_key", "int(takers[size(filter(ends, last -> last < position))]) AS shard"
    )


def assign_shards(
    docs: DataFrame, n_shards: int, size: Column, group: Column, **extra_columns: Column
) -> DataFrame:
    """Assign each row to a shard, returning ``doc_id, size, shard, slot`` and ``extra_columns``.

    Rows with the same ``group``, compared as strings, get adjacent slots in the same shard. Slots
    are consecutive from 0 within each shard. The largest shard is at most 4/3 of the optimum, and
    the result is independent of input partitioning.

    A null group is treated as an empty string, and a null or negative size as 0. Groups of equal
    size are ordered by their SHA-256, and rows within a group by id, nulls first. Duplicate rows
    each get a slot. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    rows = materialize(
        docs.select(
            "doc_id",
            F.greatest(size.cast("long"), F.lit(0)).alias("size"),
            F.unhex(F.sha2(F.coalesce(group.cast("string"), F.lit("")), 256)).alias(
                "group_key"
            ),
            *(column.alias(name) for name, column in extra_columns.items()),
        )
    )
    sharded = lookup_join(
        rows, _assign_groups_to_shards(rows, n_shards), ["group_key"], ["doc_id"]
    )
    numbered = with_running_total(
        materialize(sharded),
        ["shard"],
        ["group_key", "doc_id"],
        F.lit(1),
        "nth",
        window_rows=0,
    )
    return numbered.selectExpr(
        "doc_id", "size", "shard", "nth - 1 AS slot", *extra_columns
    )
