"""Estimate the size of a matrix product and partition it into tiles that fit in task memory."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions

# Per-task memory budget, applied separately to ratings, matrix cells and scores.
TILE_BYTES = 128 * 1024 * 1024
# Bytes per entry, excluding item id strings, for a packed cell or score, a rating, and a cell in
# a broadcast hash table.
CELL_BYTES = 24
RATING_BYTES = 72
HASHED_CELL_BYTES = 80
# Stripes are sized so that a user with this many ratings fits in one tile.
MIN_USER_RATINGS = 200
USER_SHARE_OF_TILE = MIN_USER_RATINGS * RATING_BYTES / TILE_BYTES
# Approximate cost of looking up the stripes of a rating's column, in copies of that rating.
ROUTING_COPIES = 3
BLOCK_COUNTS = sorted({math.ceil(2 ** (step / 2)) for step in range(56)})


class ColumnBucket(NamedTuple):
    """Histogram bucket of ``number`` matrix columns, with their mean ``raters`` and ``cells``."""

    number: int
    raters: float
    cells: float
    total_bytes: int
    tallest_bytes: int


class ProductSize(NamedTuple):
    columns: list[ColumnBucket]
    broadcast_bytes: int
    ratings: int
    rating_bytes: int
    terms: float


class TileGrid(NamedTuple):
    """A grid of user ``blocks`` by item ``stripes``, with capacity for ``user_ratings`` per user.

    Each rating is replicated to all stripes or, if ``routed``, only to its item's stripe and the
    stripes containing cells of its matrix column.
    """

    blocks: int
    stripes: int
    user_ratings: int
    routed: bool = False

    @property
    def tiles(self) -> int:
        return self.blocks * self.stripes


def estimate_product_size(matrix: DataFrame, rated: DataFrame) -> ProductSize:
    """Estimate both input sizes in one pass, with one row per log2 bucket of raters and cells."""
    cells = matrix.selectExpr(
        "item_b", "1 AS cell", "octet_length(string(item_a)) AS text"
    )
    item_stats = (
        cells.union(rated.selectExpr("item_id", "0", "0"))
        .groupBy("item_b")
        .agg(
            *alias_expressions(
                cells="sum(cell)", text="sum(text)", raters="sum(1 - cell)"
            )
        )
        .selectExpr("*", "octet_length(string(item_b)) AS own_text")
    )
    column_bytes = f"text + cells * {CELL_BYTES}"
    buckets = (
        item_stats.groupBy(
            F.expr("ceil(log2(raters + 1))"), F.expr("ceil(log2(cells + 1))")
        )
        .agg(
            *alias_expressions(
                number="count(*)",
                mean_raters="greatest(avg(raters), 1)",
                mean_cells="avg(cells)",
                total=f"sum({column_bytes})",
                tallest=f"max({column_bytes})",
                broadcast_bytes=f"sum(text + cells * (own_text + {HASHED_CELL_BYTES}))",
                ratings="sum(raters)",
                rating_bytes=f"sum(raters * (own_text + {RATING_BYTES}))",
                terms="sum(double(cells) * raters)",
            )
        )
        .collect()
    )
    total_fields = ("broadcast_bytes", "ratings", "rating_bytes", "terms")
    return ProductSize(
        [
            ColumnBucket(b.number, b.mean_raters, b.mean_cells, b.total, b.tallest)
            for b in buckets
        ],
        **{name: sum(row[name] for row in buckets) for name in total_fields},
    )


def _sort_columns_by_size_desc(size: ProductSize) -> list[ColumnBucket]:
    return sorted(size.columns, key=lambda bucket: -bucket.tallest_bytes)


def _max_column_bytes(size: ProductSize, n_ratings: int) -> int:
    """Return an upper bound on column bytes for a user who rated ``n_ratings`` distinct items."""
    total_bytes = 0
    for bucket in _sort_columns_by_size_desc(size):
        total_bytes += min(n_ratings, bucket.number) * bucket.tallest_bytes
        n_ratings -= min(n_ratings, bucket.number)
    return total_bytes


def _max_user_ratings_per_tile(size: ProductSize, stripes: int) -> int:
    """Return how many of one user's ratings fit in a tile, assuming the largest columns."""
    remaining_bytes, n_ratings = TILE_BYTES, 0
    for bucket in _sort_columns_by_size_desc(size):
        bytes_per_rating = bucket.tallest_bytes / stripes + RATING_BYTES
        if bucket.number * bytes_per_rating > remaining_bytes:
            return n_ratings + int(remaining_bytes / bytes_per_rating)
        remaining_bytes = remaining_bytes - bucket.number * bytes_per_rating
        n_ratings = n_ratings + bucket.number
    return n_ratings + int(remaining_bytes / RATING_BYTES)


def _estimate_routing_cost(size: ProductSize, stripes: int) -> float:
    """Estimate the routing cost per rating, measured in copies of that rating."""
    copies = sum(b.number * b.raters * min(b.cells + 1, stripes) for b in size.columns)
    return copies / max(size.ratings, 1) + ROUTING_COPIES


def choose_grid(size: ProductSize, top_n: int | None, tasks: int) -> TileGrid:
    """Choose the grid that minimizes shuffle bytes while using all tasks and keeping tiles small.

    More blocks increase column replication, up to once per rater. More stripes increase rating
    replication, up to once per cell of the rating's column. A tile also holds its output:
    ``top_n`` scores per user, or all scores if ``top_n`` is None.
    """
    if top_n is None:
        stripe_bytes, score_bytes = size.rating_bytes, sum(
            b.raters * b.total_bytes for b in size.columns
        )
    else:
        stripe_bytes, score_bytes = (
            size.rating_bytes + size.ratings * top_n * CELL_BYTES,
            0,
        )
    user_bytes = _max_column_bytes(size, MIN_USER_RATINGS) / (1 - USER_SHARE_OF_TILE)

    candidates = []
    for blocks in (n for n in BLOCK_COUNTS if stripe_bytes / n <= TILE_BYTES):
        column_bytes = sum(min(b.raters, blocks) * b.total_bytes for b in size.columns)
        block_bytes = max(column_bytes / blocks, score_bytes / blocks, user_bytes)
        stripes = math.ceil(max(block_bytes / TILE_BYTES, tasks / blocks))
        copies = min(stripes, _estimate_routing_cost(size, stripes))
        utilization = blocks * stripes / (math.ceil(blocks * stripes / tasks) * tasks)
        candidates.append(
            (
                (column_bytes + copies * stripe_bytes) / utilization,
                blocks,
                stripes,
                copies,
            )
        )
    _, blocks, stripes, copies = min(candidates)
    return TileGrid(
        blocks,
        stripes,
        _max_user_ratings_per_tile(size, stripes),
        routed=copies < stripes,
    )
