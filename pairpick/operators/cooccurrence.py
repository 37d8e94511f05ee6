"""Build the item-by-item co-occurrence matrix.

``C(a, b)`` is the sum over users of their row count for ``a`` times their row count for ``b``.
Duplicates are aggregated before pairs are generated, only one triangle is shuffled, and long
histories are split into tiles. The cost therefore depends on the number of distinct items per
user, and no single user overloads a task.

For large inputs, each task counts the pairs for a block of non-skewed users and shuffles its cells
as parcels. The output is then in column-major order, which matches how downstream steps group it.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.hashing import hash_bucket
from pairpick.functions.naming import alias_expressions
from pairpick.operators import cell_tasks, parcels
from pairpick.operators.ratings import materialize_rating_counts, filter_valid_ratings
from pairpick.operators.skew import HotKeys, tiled_join, triangle_join
from pairpick.schemas import ITEM_PAIR_KEY, USER_ITEM_KEY
from pairpick.session import task_count, task_count_for_rows
from pairpick.sources.scratch import materialize

BY_USER = ("user_id",)
# Target number of counts summed per task. A column above a tenth of this is spread over all tasks.
GROUP_COUNTS = 3_000_000
# Approximate number of entries sampled to estimate the task count.
PROBED_ENTRIES = 200_000


def alias_pair_side(
    entries: DataFrame, side: str, group: Sequence[str] = BY_USER
) -> DataFrame:
    """Alias non-group columns for side ``a`` or ``b`` of a pair, e.g. ``item_a``, ``times_a``."""
    value_cols = (name for name in entries.columns if name not in group)
    return entries.selectExpr(
        *group, *(f"{c} AS {c.removesuffix('_id')}_{side}" for c in value_cols)
    )


def self_join_by_group(entries: DataFrame, group: Sequence[str] = BY_USER) -> DataFrame:
    """Self-join ``entries`` on ``group``, including self-pairs. The input must be materialized."""
    return tiled_join(
        alias_pair_side(entries, "a", group),
        alias_pair_side(entries, "b", group),
        [*group],
    )


def _upper_pairs(entries: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each item pair within a group once, with ``item_a <= item_b``.

    Only the item columns are reordered, so the other columns must be used symmetrically.
    """
    sides = (alias_pair_side(entries, side, group) for side in "ab")
    ordered_items = {
        "item_a": F.least(*ITEM_PAIR_KEY),
        "item_b": F.greatest(*ITEM_PAIR_KEY),
    }
    return triangle_join(*sides, [*group], ITEM_PAIR_KEY).withColumns(ordered_items)


def mirror_upper_triangle(triangle: DataFrame) -> DataFrame:
    """Build the full symmetric matrix from its cells with ``item_a <= item_b``."""
    cell = "named_struct('item_a', item_a, 'item_b', item_b)"
    transposed = "named_struct('item_a', item_b, 'item_b', item_a)"
    value_cols = (name for name in triangle.columns if name not in ITEM_PAIR_KEY)
    return triangle.selectExpr(
        f"inline(if(item_a = item_b, array({cell}), array({cell}, {transposed})))",
        *value_cols,
    )


def upper_counts(
    item_counts: DataFrame, group: Sequence[str] = BY_USER, **extra_aggs: str
) -> DataFrame:
    """Compute :func:`count_pairs` for ``item_a <= item_b``, plus any symmetric aggregates."""
    return (
        _upper_pairs(item_counts.select(*group, "item_id", "times"), group)
        .groupBy(ITEM_PAIR_KEY)
        .agg(*alias_expressions(cnt="sum(times_a * times_b)", **extra_aggs))
    )


def count_pairs(item_counts: DataFrame, group: Sequence[str] = BY_USER) -> DataFrame:
    """Compute ``item_a, item_b, cnt`` from materialized counts (``times``) per group and item."""
    dtypes = dict(item_counts.dtypes)
    key_types = [dtypes[name] for name in (*group, "item_id")]
    if key_types == ["bigint", "string"] and dtypes["times"] in ("int", "bigint"):
        entries = item_counts.selectExpr(
            f"{group[0]} AS owner", "item_id", "bigint(times) AS times"
        )
        if parcels.should_pack_rows(entries, n_entries := entries.count(), groups=1):
            groups = _choose_group_count(
                entries, _estimate_pair_count(entries, n_entries)
            )
            if parcels.should_pack_rows(entries, n_entries, groups):
                return _count_in_blocks(entries.dropna(), n_entries, groups)
    return mirror_upper_triangle(upper_counts(item_counts, group))


def sum_cells(cells: DataFrame) -> DataFrame:
    """Sum ``cnt`` per ``item_a, item_b`` and drop cells whose total is zero."""
    return (
        cells.groupBy(ITEM_PAIR_KEY)
        .agg(*alias_expressions(cnt="sum(cnt)"))
        .filter("cnt != 0")
    )


def sum_stored_cells(cells: DataFrame) -> DataFrame:
    """Like :func:`sum_cells`, for materialized, null-free string ids and 64-bit counts."""
    n_cells = cells.count()
    groups = _choose_group_count(cells, n_cells)
    if not parcels.should_pack_rows(cells, n_cells, groups):
        return sum_cells(cells)
    hot_items = HotKeys(
        cells.selectExpr("item_b AS item_id"), ["item_id"], GROUP_COUNTS // 10
    )
    return _sum_packed_cells(_pack_cells(cells, hot_items, groups), groups)


def _estimate_pair_count(entries: DataFrame, n_entries: int) -> float:
    """Estimate the pair count from a sample.

    A pair of distinct entries is sampled with probability equal to the squared sampling fraction.
    """
    fraction = min(max(PROBED_ENTRIES / n_entries, 0.01), 1.0)
    sampled_counts = entries.sample(fraction, seed=0).groupBy("owner").count()
    sampled_pairs = sampled_counts.selectExpr(
        "nvl(sum(double(count) * (count - 1)), 0)"
    ).first()[0]
    return n_entries + sampled_pairs / fraction**2


def _choose_group_count(rows: DataFrame, n_counts: float) -> int:
    return max(task_count(rows.sparkSession), math.ceil(n_counts / GROUP_COUNTS))


def _count_in_blocks(entries: DataFrame, n_entries: int, groups: int) -> DataFrame:
    """Count pairs per block of owners, using a tiled join for long histories, and sum both."""
    hot_items = HotKeys(entries, ["item_id"])
    hot_owners = HotKeys(entries, ["owner"])
    entries, n_blocks = hot_owners.flag(entries, "is_heavy"), task_count_for_rows(
        entries.sparkSession, n_entries
    )
    non_skewed = hot_items.flag(
        entries.filter("NOT is_heavy").drop("is_heavy"), "is_hot"
    ).withColumns(
        {
            "home": hash_bucket(["item_id"], groups),
            "group": hash_bucket(["owner"], n_blocks),
        }
    )
    packed = parcels.in_parcels(non_skewed)
    payload_schema = parcels.get_payload_schema(non_skewed)
    counts = parcels.map_groups(
        packed, n_blocks, payload_schema, cell_tasks.count_block, parcels.PARCELS
    )
    if hot_owners:
        skewed_counts = mirror_upper_triangle(
            upper_counts(entries.filter("is_heavy"), ["owner"])
        )
        counts = counts.union(_pack_cells(skewed_counts, hot_items, groups))
    return _sum_packed_cells(counts, groups)


def _pack_cells(cells: DataFrame, hot_items: HotKeys, groups: int) -> DataFrame:
    flagged = hot_items.flag(cells.withColumn("item_id", F.col("item_b")), "is_hot")
    partition_id = hash_bucket([F.expr("if(is_hot, item_a, item_b)")], groups)
    return parcels.in_parcels(
        flagged.select(*ITEM_PAIR_KEY, "cnt", partition_id.alias("group"))
    )


def _sum_packed_cells(counts: DataFrame, groups: int) -> DataFrame:
    payload_schema = pa.schema(
        {"item_a": pa.string(), "item_b": pa.string(), "cnt": pa.int64()}
    )
    schema = "item_a string, item_b string, cnt bigint"
    return parcels.map_groups(
        counts, groups, payload_schema, cell_tasks.sum_cells, schema
    )


def count_shared_groups(
    members: DataFrame, group: Sequence[str] = BY_USER
) -> DataFrame:
    """Count the groups containing both items, as ``item_a, item_b, n_both``, ``item_a < item_b``.

    ``members`` must be materialized, with one row per group and item.
    """
    return (
        _upper_pairs(members.select(*group, "item_id"), group)
        .filter("item_a < item_b")
        .groupBy(ITEM_PAIR_KEY)
        .agg(*alias_expressions(n_both="count(*)"))
    )


def cooccurrence(ratings: DataFrame) -> DataFrame:
    """Build the symmetric co-occurrence matrix of raw ratings, with its diagonal and no zeros."""
    return count_pairs(materialize_rating_counts(ratings))


def item_pairs(ratings: DataFrame) -> DataFrame:
    """Return ``user_id, item_a, item_b`` for the n^2 ordered pairs of each user's n rating rows.

    These are the pairs underlying the matrix; no job needs them to build it. Each row gets a
    unique id so that exact duplicates are also distributed across tiles.
    """
    rows = filter_valid_ratings(ratings).selectExpr(
        *USER_ITEM_KEY, "monotonically_increasing_id() AS row_id"
    )
    return self_join_by_group(materialize(rows)).select("user_id", *ITEM_PAIR_KEY)
