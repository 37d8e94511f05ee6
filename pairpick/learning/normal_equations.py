"""Per-partition aggregation and solving of the normal equations for alternating least squares.

An id's equations are flattened into one row: its weighted Gram matrix, right-hand side and entry
count. Rows are additive, so an id can be split across any number of tasks. This module is shipped
to the executors with each job, so it imports nothing else from the library.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
# Batches of ``target, is_split`` rows, each row paired with its flattened equations.
Equations = Iterator[tuple[pa.RecordBatch, np.ndarray]]


def _matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _append_numbers_column(ids: pa.RecordBatch, rows: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
    return ids.append_column("numbers", pa.ListArray.from_arrays(offsets, rows.ravel()))


def of_entries(batches: Batches) -> Equations:
    """Build an equation row for each entry from its source ``factors``, ``weight`` and ``goal``."""
    for batch in batches:
        factors = _matrix(batch["factors"])
        weighted_factors, rhs = (
            factors * batch[column].to_numpy()[:, None] for column in ("weight", "goal")
        )
        grams = (weighted_factors[:, :, None] * factors[:, None]).reshape(
            len(batch), -1
        )
        yield batch.select(["target", "is_split"]), np.c_[
            grams, rhs, np.ones(len(batch))
        ]


def of_partial_sums(batches: Batches) -> Equations:
    return (
        (batch.select(["target", "is_split"]), _matrix(batch["numbers"]))
        for batch in batches
    )


def _sum_by_target(equations: Equations) -> Equations:
    """Sum consecutive rows with the same target, including across batch boundaries."""
    pending_id, pending_sum = None, None
    for ids, rows in equations:
        is_new_target = pc.not_equal(ids["target"][1:], ids["target"][:-1]).to_numpy(
            zero_copy_only=False
        )
        group_starts = np.flatnonzero(np.append(True, is_new_target))
        ids = ids.take(group_starts)
        sums = np.add.reduceat(rows, group_starts)
        if pending_id is not None and pending_id["target"][0] == ids["target"][0]:
            sums[:1] += pending_sum
        elif pending_id is not None:
            yield pending_id, pending_sum
        yield ids[:-1], sums[:-1]
        pending_id, pending_sum = ids[-1:], sums[-1:]
    if pending_id is not None:
        yield pending_id, pending_sum


def solve_normal_equations(
    equations: Equations, shared_gram: np.ndarray, penalty: float
) -> Batches:
    """Yield ``target, is_split, numbers``: factors for unsplit ids, partial sums for split ids.

    ``shared_gram`` is added to every id's matrix, along with a ridge term of ``penalty`` per entry.
    """
    rank = len(shared_gram)
    for ids, sums in _sum_by_target(equations):
        is_split = ids["is_split"].to_numpy(zero_copy_only=False)
        yield _append_numbers_column(ids.filter(is_split), sums[is_split])
        grams, rhs, counts = np.split(
            sums[~is_split], [rank * rank, rank * rank + rank], axis=1
        )
        ridge = penalty * counts[:, :, None] * np.eye(rank)
        matrices = grams.reshape(-1, rank, rank) + shared_gram + ridge
        factors = np.linalg.solve(matrices, rhs[..., None])
        yield _append_numbers_column(ids.filter(~is_split), factors[..., 0])
