"""Executor-side functions for large matrices: aggregate ratings, count pairs and sum cells.

This module and the two library modules it imports are shipped to the executors with each job.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pairpick.operators.parcel_tasks import serialize_groups
from pairpick.operators.tile_product import (
    _sort_with_indices,
    concat_ranges,
    factorize_sorted,
)

# Number of pairs a task generates per batch.
BATCH_PAIRS = 1_000_000


def _sum_by_slot(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the exact sum of counts for each."""
    sorted_keys, order = _sort_with_indices(keys)
    starts = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))
    return sorted_keys[starts], np.add.reduceat(counts[order], starts)


def tally_rows(rows: pa.Table) -> pa.Table:
    """Deduplicate by user and item, keeping the greatest ``seq, rating`` and summing ``times``."""
    (_, user_codes), (items, item_codes) = factorize_sorted(
        rows["user_id"]
    ), factorize_sorted(rows["item_id"])
    keys, order = _sort_with_indices(user_codes * len(items) + item_codes)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    lengths = np.diff(starts, append=len(keys))
    is_latest = np.ones(len(keys), bool)
    for column in (rows["seq"].is_valid(), rows["seq"].fill_null(0), rows["rating"]):
        values = column.to_numpy()[order]
        group_max = np.maximum.reduceat(
            np.where(is_latest, values, values.min()), starts
        )
        is_latest &= values == np.repeat(group_max, lengths)
    latest_indices = np.flatnonzero(is_latest)
    latest = rows.take(order[latest_indices[np.searchsorted(latest_indices, starts)]])
    times = np.add.reduceat(rows["times"].to_numpy()[order], starts)
    return latest.set_column(rows.column_names.index("times"), "times", pa.array(times))


def count_block(entries: pa.Table) -> Iterator[pa.Table]:
    """Yield parcels of partial co-occurrence counts for a block of complete histories.

    Each entry has ``owner, item_id, times``, the item's partition ``home`` and an ``is_hot`` flag.
    A cell is routed to its column's partition, or to its row's if the column is a hot key.
    """
    items, item_codes = factorize_sorted(entries["item_id"])
    _, owner_codes = factorize_sorted(entries["owner"])
    times = entries["times"].to_numpy()
    partition_ids = np.zeros(len(items), np.int32)
    is_hot = np.zeros(len(items), bool)
    partition_ids[item_codes], is_hot[item_codes] = (
        entries["home"].to_numpy(),
        entries["is_hot"].to_numpy(),
    )

    lengths, (_, owner_order) = np.bincount(owner_codes), _sort_with_indices(
        owner_codes
    )
    offsets = np.cumsum(lengths) - lengths
    other_codes = item_codes[owner_order]
    other_times = times[owner_order]
    # Process entries in item order so that contributions to the same cell are batched together.
    _, item_order = _sort_with_indices(item_codes)
    batch_ids = np.cumsum(lengths[owner_codes[item_order]]) // BATCH_PAIRS
    for batch in np.split(item_order, np.flatnonzero(np.diff(batch_ids)) + 1):
        n_pairs = lengths[owner_codes[batch]]
        other_indices = concat_ranges(offsets[owner_codes[batch]], n_pairs)
        keys, counts = _sum_by_slot(
            np.repeat(item_codes[batch] * len(items), n_pairs)
            + other_codes[other_indices],
            np.repeat(times[batch], n_pairs) * other_times[other_indices],
        )
        b, a = np.divmod(keys, len(items))
        cells = pa.table(
            {"item_a": items.take(a), "item_b": items.take(b), "cnt": counts}
        )
        yield pa.table(
            serialize_groups(cells, partition_ids[np.where(is_hot[b], a, b)])
        )


def sum_cells(cells: pa.Table) -> Iterator[pa.Table]:
    """Sum the counts per cell and yield the non-zero cells in column-major order."""
    (rows, a), (columns, b) = factorize_sorted(cells["item_a"]), factorize_sorted(
        cells["item_b"]
    )
    keys, counts = _sum_by_slot(b * len(rows) + a, cells["cnt"].to_numpy())
    b, a = np.divmod(keys[counts != 0], len(rows))
    yield pa.table(
        {"item_a": rows.take(a), "item_b": columns.take(b), "cnt": counts[counts != 0]}
    )
