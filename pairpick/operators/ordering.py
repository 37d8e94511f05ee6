"""Ranking, running totals and lag that avoid sorting a very large group in a single task.

A standard window sends an entire group to one task. When a group is too large for that, rows are
range-partitioned, the window runs within each partition, and one summary row per boundary carries
the result into the next partition. Only one row per partition is collected or broadcast.
"""

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairpick.operators import parcels
from pairpick.operators.skew import get_max_and_total_row_counts
from pairpick.session import task_count, task_count_for_rows
from pairpick.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Groups of up to this many rows are never worth range-partitioning.
WINDOW_ROWS = 50_000
# Number of keys sampled per range to choose the partition boundaries of a large sort.
SAMPLES_PER_RANGE = 50


def top_k(df: DataFrame, group: list[str], order: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every map task before the shuffle (for k up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so skewed groups are pruned early.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).filter(f"rank <= {k}")


def key_order(keys: list[str], as_text: bool) -> SortOrder:
    """Return a sort order on native key types, or on colon-joined text (``10:7`` < ``2:7``)."""
    return [F.concat_ws(":", *keys)] if as_text else keys


def order_by_key(df: DataFrame, keys: list[str], as_text: bool = False) -> DataFrame:
    """Sort ``df`` in the total order used by the text sinks."""
    return df.orderBy(*key_order(keys, as_text))


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sort a materialized DataFrame by a non-null ``key``, equivalent to ``df.orderBy(key)``.

    Adjacent string keys share most of their bytes, so a large table is shuffled as sorted,
    delta-encoded parcels. The range partitions are small enough to avoid spilling.
    """
    n_rows = df.count() if dict(df.dtypes)[key] == "string" else 0
    groups = task_count_for_rows(df.sparkSession, n_rows)
    if not parcels.should_pack_rows(df, n_rows, groups):
        return df.orderBy(key)
    sample = df.sample(min(SAMPLES_PER_RANGE * groups / n_rows, 1.0), seed=0)
    sampled_keys = sorted(
        sample.select(F.col(key).cast("binary")).toArrow().column(0).to_pylist()
    )
    bounds = [sampled_keys[len(sampled_keys) * n // groups] for n in range(1, groups)]

    def assign_ranges(table: pa.Table) -> pa.Table:
        table = table.drop_columns("group").sort_by(key)
        key_bytes = table[key].cast(pa.binary())
        split_indices = [
            bisect_left(key_bytes, bound, key=lambda value: value.as_py())
            for bound in bounds
        ]
        group = np.repeat(np.arange(groups), np.diff([0, *split_indices, len(table)]))
        return table.append_column("group", pa.array(group))

    packed = parcels.in_parcels(df.withColumn("group", F.lit(0)), assign_ranges)
    return parcels.repartition_and_unpack(
        packed, groups, df.schema.toNullable()
    ).sortWithinPartitions(key)


def _materialize_range_partitions(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and materialize ``df`` with partition id ``_slice`` and row id ``_place``.

    Both increase along ``order``, and row ids are consecutive within a partition. Materializing
    pins the sampled partition boundaries.
    """
    return materialize(
        df.repartitionByRange(task_count(df.sparkSession), *order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() AS _place",
        )
    )


def with_global_row_number(
    df: DataFrame, order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number across the entire DataFrame, following the total ``order``."""
    partitioned = _materialize_range_partitions(df, order)
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_place"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = pa.Table.from_pylist(
        [
            {"_slice": n, "_shift": start - first_id}
            for (n, first_id, _), start in zip(partition_stats, starts)
        ],
        pa.schema({"_slice": pa.int32(), "_shift": pa.int64()}),
    )
    with_offsets = partitioned.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "_slice"
    )
    return with_offsets.selectExpr(*df.columns, f"_place + _shift AS {output_col}")


def _fits_window(df: DataFrame, group: list[str], window_rows: int) -> bool:
    max_group_rows, total_rows = get_max_and_total_row_counts(df, group)
    return max_group_rows <= max(window_rows, total_rows / task_count(df.sparkSession))


def with_running_total(
    df: DataFrame,
    group: list[str],
    order: SortOrder,
    value_col: Column | str,
    output_col: str,
    window_rows: int = WINDOW_ROWS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row.

    ``value_col`` must not be null. A constant 1 gives the row number within each group.
    If ``df`` is not materialized, pass a materialized ``sized_by`` with the same group sizes.
    """
    cumulative = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if _fits_window(df if sized_by is None else sized_by, group, window_rows):
        return df.withColumn(
            output_col,
            F.sum(value_col).over(cumulative.partitionBy(*group).orderBy(*order)),
        )

    partitioned = _materialize_range_partitions(df, [*group, *order])
    partition_keys = [*group, "_slice"]
    across_partitions = Window.partitionBy(*group).orderBy("_slice")
    preceding_partitions = across_partitions.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(partition_keys)
        .agg(F.sum(value_col).alias("_total"))
        .select(
            *partition_keys,
            F.sum("_total").over(preceding_partitions).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    local_total = F.sum(value_col).over(
        cumulative.partitionBy(*partition_keys).orderBy("_place")
    )
    return partitioned.join(F.broadcast(offsets), partition_keys, "left").select(
        *df.columns, (local_total + F.zeroifnull("_carried")).alias(output_col)
    )


def with_previous_value(
    df: DataFrame,
    group: list[str],
    order: SortOrder,
    value_col: str,
    output_col: str,
    window_rows: int = WINDOW_ROWS,
) -> DataFrame:
    """Add the lag of the non-null ``value_col`` within each group; the first row gets null."""
    if _fits_window(df, group, window_rows):
        return df.withColumn(
            output_col,
            F.lag(value_col).over(Window.partitionBy(*group).orderBy(*order)),
        )

    partitioned = _materialize_range_partitions(df, [*group, *order])
    partition_keys = [*group, "_slice"]
    across_partitions = Window.partitionBy(*group).orderBy("_slice")
    boundary_values = (
        partitioned.groupBy(partition_keys)
        .agg(F.max_by(value_col, "_place").alias("_last"))
        .select(
            *partition_keys, F.lag("_last").over(across_partitions).alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    local_lag = F.lag(value_col).over(
        Window.partitionBy(*partition_keys).orderBy("_place")
    )
    return partitioned.join(
        F.broadcast(boundary_values), partition_keys, "left"
    ).select(*df.columns, F.coalesce(local_lag, "_carried").alias(output_col))
