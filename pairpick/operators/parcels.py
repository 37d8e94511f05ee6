"""Group many narrow rows for an Arrow function while minimizing shuffle records and bytes.

A cell or rating is only a few bytes, so shuffling and sorting it costs far more than the arithmetic
on it. Each task therefore serializes its rows for each ``group`` id into a parcel, a small Parquet
table stored in a single binary value, and Spark shuffles the parcels instead.
"""

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairpick.operators import cell_tasks, parcel_tasks, tile_product
from pairpick.operators.parcel_tasks import Batches

cloudpickle.register_pickle_by_value(cell_tasks)
cloudpickle.register_pickle_by_value(parcel_tasks)
cloudpickle.register_pickle_by_value(tile_product)

PARCELS = "group bigint, parcel binary"
# Below this row count, Python worker startup costs outweigh the savings.
MIN_ROWS = 400_000
# Above this group count, parcels hold too few rows to justify the serialization overhead.
MAX_GROUPS = 2_000


def should_pack_rows(rows: DataFrame, n_rows: int, groups: int) -> bool:
    """Return whether packing into parcels is worthwhile. Arrow large strings are not supported."""
    use_large_types = rows.sparkSession.conf.get(
        "spark.sql.execution.arrow.useLargeVarTypes"
    )
    return (
        n_rows >= MIN_ROWS
        and groups <= MAX_GROUPS
        and use_large_types.lower() == "false"
    )


def get_payload_schema(rows: DataFrame) -> pa.Schema:
    """Return the Arrow schema of the parcel payload for ``rows``."""
    return to_arrow_schema(rows.drop("group").schema.toNullable())


def in_parcels(
    rows: DataFrame, combine: Callable[[pa.Table], pa.Table] | None = None
) -> DataFrame:
    """Pack rows by ``group`` into ``group, parcel``, with ``combine`` as a map-side combiner."""

    def pack_batches(batches: Batches) -> Batches:
        for table in parcel_tasks.buffer_batches(batches):
            table = combine(table) if combine else table
            yield parcel_tasks.serialize_groups(
                table.drop_columns("group"), table["group"].to_numpy()
            )

    return rows.mapInArrow(pack_batches, PARCELS)


def map_groups(
    parcels: DataFrame,
    groups: int,
    payload_schema: pa.Schema,
    func: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each group's rows. Group ``n`` becomes partition ``n``."""

    def process_partition(batches: Batches) -> Batches:
        rows = parcel_tasks.opened(
            (p for batch in batches for p in batch["parcel"]), payload_schema
        )
        for result in func(rows) if len(rows) else ():
            yield from result.to_batches(parcel_tasks.BATCH_ROWS)

    return parcels.repartitionById(groups, F.col("group").cast("int")).mapInArrow(
        process_partition, schema
    )


def repartition_and_unpack(
    parcels: DataFrame, groups: int, schema: StructType
) -> DataFrame:
    """Unpack group ``n`` into partition ``n``, deserializing one parcel at a time."""
    payload_schema = to_arrow_schema(schema)

    def unpack_batches(batches: Batches) -> Batches:
        for parcel in (p for batch in batches for p in batch["parcel"]):
            yield from parcel_tasks.opened([parcel], payload_schema).to_batches(
                parcel_tasks.BATCH_ROWS
            )

    return parcels.repartitionById(groups, F.col("group").cast("int")).mapInArrow(
        unpack_batches, schema
    )
