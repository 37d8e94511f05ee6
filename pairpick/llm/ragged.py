"""Helpers for ragged arrays, stored as a flat array of values and the length of each list."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each list in double precision."""
    totals = np.zeros(len(lengths))
    nonempty = lengths > 0
    totals[nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][nonempty], dtype=np.float64
    )
    return totals


def split(values: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Split ``values`` into one view per list."""
    offsets = lengths_to_offsets(lengths).tolist()
    return [values[start:stop] for start, stop in zip(offsets, offsets[1:])]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and lengths, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each list into one binary value to avoid per-element serialization in Spark."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_binary(
    packed: pa.Array, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary-encoded lists into values and lengths, treating null lists as empty."""
    packed = packed.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize
