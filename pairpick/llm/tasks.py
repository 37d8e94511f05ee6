"""Helpers for processing Arrow batches in bounded memory and aggregating results across tasks."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pairpick.llm import ragged
from pairpick.session import task_count

Batches = Iterator[pa.RecordBatch]

# Target chunk size. Intermediate arrays use many times the memory of their input text.
PIECE_BYTES = 1 << 20
BATCH_OVERHEAD_BYTES = 1 << 10
# Vectors are summed in slices of this many elements, each reduced by a single task.
SLICE_NUMBERS = 1 << 11


def select_ids_and_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select ``doc_id, text`` and ``extra_exprs``.

    Null texts become empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    text_expr = "make_valid_utf8(nvl(string(text), '')) AS text"
    return docs.selectExpr("bigint(doc_id) AS doc_id", text_expr, *extra_exprs)


def pieces(
    batches: Batches, chunk_size: int = PIECE_BYTES, column: str = "text"
) -> Batches:
    """Yield chunks of whole rows with about ``chunk_size`` bytes or list elements in ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        starts = ragged.lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[
            :-1
        ]
        for start, stop in pairwise(
            [*ragged.run_starts(starts // chunk_size), len(batch)]
        ):
            yield batch.slice(start, stop - start)
    # Python workers are reused across tasks and would otherwise retain memory the JVM needs.
    pa.default_memory_pool().release_unused()


def group_consecutive_rows(batches: Batches, keys: list[str]) -> Iterator[Batches]:
    """Yield an iterator of batch slices for each run of rows with equal numeric ``keys``."""

    def slice_by_key() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise([*ragged.run_starts(*columns), len(batch)]):
                yield [column[start] for column in columns], batch.slice(
                    start, stop - start
                )

    for _, run in groupby(slice_by_key(), itemgetter(0)):
        yield (batch_slice for _, batch_slice in run)


def _coalesce_batches(batches: Batches) -> Batches:
    """Concatenate small batches to reduce the number of transfers to the JVM."""
    buffer, buffer_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffer_bytes += batch.nbytes + BATCH_OVERHEAD_BYTES
        if buffer_bytes >= PIECE_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def map_groups(
    rows: DataFrame, keys: list[str], work: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``work`` to batches that each hold one complete group. Group sizes must be bounded.

    Unlike ``applyInArrow``, this has low per-group overhead and lets ``work`` combine results
    across groups.
    """

    def process_partition(batches: Batches) -> Batches:
        return _coalesce_batches(
            work(
                pa.concat_batches(list(run))
                for run in group_consecutive_rows(batches, keys)
            )
        )

    partitioned = rows.repartition(
        task_count(rows.sparkSession), *keys
    ).sortWithinPartitions(keys)
    return partitioned.mapInArrow(process_partition, schema)


def sum_over_tasks(
    rows: DataFrame, work: Callable[[Batches], np.ndarray], length: int
) -> np.ndarray:
    """Sum the vectors of ``length`` elements that ``work`` computes for each partition.

    The reduction runs on the executors, so the driver collects only the final sum regardless of
    the number of tasks.
    """
    starts = np.arange(0, length, SLICE_NUMBERS)
    lengths = np.minimum(length - starts, SLICE_NUMBERS)

    def emit_slices(batches: Batches) -> Batches:
        vector = np.asarray(work(batches), np.float64)
        if vector.any():
            yield pa.record_batch(
                {"start": starts, "numbers": ragged.to_binary(vector, lengths)}
            )

    def sum_slices(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            slices = ragged.split(*ragged.from_binary(batch["numbers"], np.float64))
            for start, values in zip(batch["start"].to_pylist(), slices):
                totals[start] = totals.get(start, 0) + values
        for start, values in totals.items():
            yield pa.record_batch({"start": [start], "numbers": [values.tobytes()]})

    schema = "start long, numbers binary"
    total = np.zeros(length)
    sums = (
        rows.mapInArrow(emit_slices, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
    )
    for start, values in sums.collect():
        total[start : start + SLICE_NUMBERS] = np.frombuffer(values)
    return total
