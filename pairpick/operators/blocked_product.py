"""Blocked product of ratings and a matrix, without broadcasting either or shuffling the terms.

Product terms outnumber ratings by the length of a matrix column, a factor of dozens to thousands.
Users are therefore hashed into blocks and items into stripes, and each task processes one block
and one stripe (a tile). It receives the block's ratings and the stripe's slice of each column rated
in that block. Each slice is sent once, as a single packed row, regardless of its number of raters.
This also avoids hot keys, because a popular item is replicated to every block. A tile's scores are
fully aggregated within its task, so the task can keep only the top ones.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairpick.functions.hashing import hash_bucket
from pairpick.operators import parcel_tasks, parcels, tile_product
from pairpick.operators.product_size import TileGrid
from pairpick.operators.skew import lookup_join
from pairpick.schemas import ITEM_PAIR_KEY, USER_ITEM_KEY
from pairpick.session import task_count
from pairpick.sources.scratch import materialize

cloudpickle.register_pickle_by_value(tile_product)

# Above this many tiles, each task processes several tiles sequentially.
MAX_TASKS = 20_000
# Maximum number of times a single task replicates one packed row.
COPIES_PER_TASK = 1_000


class ScoreTerm(NamedTuple):
    """A product of two SQL expressions: one over the matrix cell and one over the rating."""

    of_cell: str
    of_rating: str


class CandidateFilter(NamedTuple):
    """Specifies which unrated items to keep per user: all, or the top ``best`` by the first sum.

    Sums are compared after rounding to ``decimals`` places, if set. Ties are broken by smallest
    id, unless ``keep_ties`` retains all of them. With ``rankings``, each listed sum is ranked
    separately, over the items for which the sum it maps to is positive.
    ``audience`` limits each item to that many users, those with the highest first sum.
    ``favourites`` limits a user's rated items that have a score to the highest-rated ones.
    """

    best: int | None = None
    decimals: int | None = None
    keep_ties: bool = False
    rankings: Mapping[str, str] | None = None
    audience: int | None = None
    favourites: bool = False


class StripeIndex:
    """Maps each item to the stripes that need its ratings."""

    def __init__(self, cells: DataFrame, grid: TileGrid):
        self._count = grid.stripes
        self._reached = None
        if grid.routed:
            stripes = F.collect_set(self.of("item_a")).alias("reached")
            self._reached = materialize(
                cells.groupBy(F.expr("item_b AS item_id")).agg(stripes)
            )

    def of(self, item_col: str) -> Column:
        return hash_bucket([item_col], self._count)

    def copy(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row to every ``stripe`` that needs its ``item_id``."""
        if self._reached is None:
            return rows.selectExpr(
                "*", f"explode(sequence(0, {self._count - 1})) AS stripe"
            )
        own_stripe = F.array(self.of("item_id"))
        stripe = F.explode(
            F.array_union(F.coalesce("reached", own_stripe), own_stripe)
        ).alias("stripe")
        joined = lookup_join(rows, self._reached, ["item_id"], [salt_col], "left")
        return joined.select(*rows.columns, stripe)


def blocked_scores(
    matrix: DataFrame,
    rated: DataFrame,
    grid: TileGrid,
    sums: Mapping[str, ScoreTerm],
    candidate_filter: CandidateFilter,
) -> DataFrame:
    """Compute ``user_id, item_id``, the ``sums`` as doubles, and ``rating``, tile by tile."""
    sum_names = list(sums)
    options = candidate_filter._asdict()
    item_type = rated.schema["item_id"].dataType.simpleString()
    cells = matrix.selectExpr(
        *(f"cast({name} AS {item_type}) AS {name}" for name in ITEM_PAIR_KEY),
        *(f"double({term.of_cell}) AS {name}" for name, term in sums.items()),
    )
    stripe_index = StripeIndex(cells, grid)
    blocked = rated.withColumn("block", hash_bucket(["user_id"], grid.blocks))

    tile_expr = f"bigint(block) * {grid.stripes} + stripe AS group"
    columns = _copied_to_blocks(
        _pack_matrix_columns(cells, blocked, stripe_index, grid), grid
    ).selectExpr("item_b", "height", "widths", "item_a", *sum_names, tile_expr)
    with_stripe = blocked.withColumn("own_stripe", stripe_index.of("item_id"))
    ratings = stripe_index.copy(with_stripe, "user_id").selectExpr(
        *USER_ITEM_KEY,
        *(f"double({term.of_rating}) AS {name}" for name, term in sums.items()),
        "if(stripe = own_stripe, rating, NULL) AS rating",
        tile_expr,
    )
    rating_schema = parcels.get_payload_schema(ratings)
    column_schema = parcels.get_payload_schema(columns)

    def score_tile(ratings: pa.Table, columns: pa.Table) -> pa.Table:
        ratings = parcel_tasks.deserialize_group(ratings, rating_schema)
        columns = tile_product.decode_columns(
            parcel_tasks.deserialize_group(columns, column_schema), sum_names
        )
        return tile_product.multiply_tile(ratings, columns, sum_names, **options)

    tiles = _group_round_robin(ratings, grid).cogroup(_group_round_robin(columns, grid))
    return tiles.applyInArrow(score_tile, ratings.drop("group").schema.toNullable())


def _pack_matrix_columns(
    cells: DataFrame, blocked: DataFrame, stripe_index: StripeIndex, grid: TileGrid
) -> DataFrame:
    """Pack each rated item's column into one row per stripe, with the ``blocks`` that rated it.

    Packing a task's cells with Arrow is several times faster than ``collect_list`` and a join.
    """
    value_cols = [name for name in cells.columns if name not in ITEM_PAIR_KEY]
    item_type = cells.schema["item_a"].dataType.simpleString()
    binary_fields = ", ".join(
        f"{name} binary" for name in ("widths", "item_a", *value_cols)
    )
    schema = f"item_b {item_type}, stripe int, blocks array<int>, height int, {binary_fields}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    bucket = F.pmod(F.xxhash64("stripe", "item_b"), grid.tiles)
    requests = stripe_index.copy(blocked.select("item_id", "block"), "block")
    keyed_cells = cells.withColumn("stripe", stripe_index.of("item_a")).withColumn(
        "group", bucket
    )
    keyed_requests = requests.withColumnRenamed("item_id", "item_b").withColumn(
        "group", bucket
    )
    cell_schema = parcels.get_payload_schema(keyed_cells)
    request_schema = parcels.get_payload_schema(keyed_requests)
    if grid.tiles > parcels.MAX_GROUPS:
        keyed_requests = keyed_requests.distinct()

    def pack_bucket(cells: pa.Table, requests: pa.Table) -> pa.Table:
        cells = parcel_tasks.deserialize_group(cells, cell_schema)
        requests = tile_product.distinct_rows(
            parcel_tasks.deserialize_group(requests, request_schema)
        )
        columns = tile_product.pack_columns(cells, requests, value_cols)
        return tile_product.encode_columns(columns, value_cols).cast(arrow_schema)

    cogrouped = _group_round_robin(keyed_cells, grid).cogroup(
        _group_round_robin(keyed_requests, grid, tile_product.distinct_rows)
    )
    return cogrouped.applyInArrow(pack_bucket, schema)


def _copied_to_blocks(packed: DataFrame, grid: TileGrid) -> DataFrame:
    """Replicate each packed column to the blocks that need it.

    A popular item's column goes to every block, so with many blocks the work is split across tasks.
    """
    chunk_size = COPIES_PER_TASK
    if grid.blocks > chunk_size:
        chunks_expr = f"transform(sequence(1, size(blocks), {chunk_size}), at -> slice(blocks, at, {chunk_size}))"
        packed = packed.withColumn(
            "blocks", F.explode(F.expr(chunks_expr))
        ).repartition(
            _choose_task_count(packed, grid), "item_b", "stripe", F.get("blocks", 0)
        )
    return packed.selectExpr("*", "explode(blocks) AS block")


def _choose_task_count(rows: DataFrame, grid: TileGrid) -> int:
    return min(grid.tiles, max(task_count(rows.sparkSession), MAX_TASKS))


def _group_round_robin(
    rows: DataFrame,
    grid: TileGrid,
    combine: Callable[[pa.Table], pa.Table] | None = None,
) -> GroupedData:
    """Group by the 64-bit ``group`` column, assigning groups to tasks round-robin.

    Hash partitioning would be uneven with so few groups.
    """
    n_tasks = _choose_task_count(rows, grid)
    if grid.tiles <= parcels.MAX_GROUPS:
        rows = parcels.in_parcels(rows, combine)
    with_task_id = rows.selectExpr("*", f"int(`group` % {n_tasks}) AS task")
    return with_task_id.repartitionById(n_tasks, "task").groupBy("task", "group")
