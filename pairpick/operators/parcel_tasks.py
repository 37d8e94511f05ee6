"""Executor-side serialization of rows to and from parcels (per-group Parquet blobs).

This module is shipped to the executors with each job, so it imports nothing else from the library.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

Batches = Iterator[pa.RecordBatch]

PARCEL = pa.schema({"group": pa.int64(), "parcel": pa.binary()})
# Bytes of input a task buffers before flushing them as parcels.
HELD_BYTES = 32 * 1024 * 1024
# Rows per record batch returned to Spark.
BATCH_ROWS = 20_000


def buffer_batches(batches: Batches) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``HELD_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= HELD_BYTES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _parquet_encoding(kind: pa.DataType) -> str:
    if pa.types.is_string(kind):
        return "DELTA_BYTE_ARRAY"
    return "DELTA_LENGTH_BYTE_ARRAY" if pa.types.is_binary(kind) else "PLAIN"


def serialize_groups(rows: pa.Table, group: np.ndarray) -> pa.RecordBatch:
    """Serialize ``rows`` into one parcel per ``group`` value, preserving row order within each."""
    order = np.argsort(
        group.astype(np.min_scalar_type(group.max(initial=0))), kind="stable"
    )
    rows, group = rows.take(order), group[order]
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    encodings = {field.name: _parquet_encoding(field.type) for field in rows.schema}
    parcels = []
    for start, stop in pairwise([*starts.tolist(), len(rows)]):
        sink = pa.BufferOutputStream()
        pq.write_table(
            rows.slice(start, stop - start),
            sink,
            compression="zstd",
            column_encoding=encodings,
            use_dictionary=False,
            write_statistics=False,
            store_schema=False,
        )
        parcels.append(sink.getvalue().to_pybytes())
    return pa.record_batch([group[starts].astype(np.int64), parcels], schema=PARCEL)


def opened(parcels: Iterable[pa.Scalar], schema: pa.Schema) -> pa.Table:
    """Deserialize the parcels and concatenate them into one table."""
    files = (pq.ParquetFile(pa.BufferReader(parcel.as_buffer())) for parcel in parcels)
    tables = [file.read(schema.names, use_threads=False) for file in files]
    if not tables:
        return schema.empty_table()
    return (
        pa.concat_tables(tables, promote_options="default")
        .combine_chunks()
        .cast(schema)
    )


def deserialize_group(received: pa.Table, schema: pa.Schema) -> pa.Table:
    """Return a group's rows, deserializing them if they were shuffled as parcels."""
    return (
        opened(received["parcel"], schema)
        if "parcel" in received.column_names
        else received
    )
