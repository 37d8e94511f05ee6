"""An item's nearest companions, by raw count or by shared raters."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairpick.functions.hashing import hash_bucket
from pairpick.operators import parcels
from pairpick.operators.cooccurrence import count_shared_groups
from pairpick.operators.ordering import top_k
from pairpick.operators.ratings import count_raters_per_item
from pairpick.operators.tile_product import factorize_sorted
from pairpick.schemas import ITEM_PAIR_KEY
from pairpick.session import task_count_for_rows
from pairpick.sources.scratch import materialize

COSINE = "n_both / sqrt(double(n_a) * n_b)"
EXPECTED_CELL_TYPES = {"item_a": "string", "item_b": "string", "cnt": "bigint"}


def top_k_neighbours(
    matrix: DataFrame, k: int, with_cut: bool = False, size: int = 0
) -> DataFrame:
    """For each ``item_b``, the ``k`` other items with the highest ``cnt``, with their ``rank``.

    ``with_cut`` adds the column's ``cut``: the highest count left out, or 0 if none is. If the
    caller knows the ``size`` in cells of a matrix without nulls, a large one is ranked in parcels.
    """
    cells = matrix.filter("item_a != item_b")
    groups = task_count_for_rows(matrix.sparkSession, size)
    if (
        dict(matrix.dtypes) == EXPECTED_CELL_TYPES
        and size
        and parcels.should_pack_rows(matrix, size, groups)
    ):
        ranked = _rank_packed_cells(cells, k, groups)
        return ranked if with_cut else ranked.drop("cut")
    ranked = top_k(
        cells, ["item_b"], [F.desc("cnt"), "item_a"], k + 1 if with_cut else k
    )
    if not with_cut:
        return ranked
    cut = F.max(F.expr(f"if(rank > {k}, cnt, 0)")).over(Window.partitionBy("item_b"))
    return ranked.withColumn("cut", cut).filter(f"rank <= {k}")


def _rank_packed_cells(cells: DataFrame, k: int, groups: int) -> DataFrame:
    """Columns are cut down before the shuffle too, so a tall one never arrives whole."""

    def ranking(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (_, row), (_, column) = factorize_sorted(rows["item_a"]), factorize_sorted(
            rows["item_b"]
        )
        order = np.lexsort((row, ~rows["cnt"].to_numpy(), column))
        column = column[order]
        return (
            order,
            column,
            np.arange(1, len(order) + 1) - np.searchsorted(column, column),
        )

    def contenders(rows: pa.Table) -> pa.Table:
        order, _, rank = ranking(rows)
        return rows.take(order[rank <= k + 1])

    def winners(rows: pa.Table) -> list[pa.Table]:
        order, column, rank = ranking(rows)
        cuts = np.zeros(column[-1] + 1, np.int64)
        kept = rank <= k
        dropped = rank == k + 1
        cuts[column[dropped]] = rows["cnt"].to_numpy()[order[dropped]].clip(min=0)
        ranked = rows.take(order[kept]).append_column(
            "rank", pa.array(rank[kept], pa.int32())
        )
        return [ranked.append_column("cut", pa.array(cuts[column[kept]]))]

    sent = parcels.in_parcels(
        cells.withColumn("group", hash_bucket(["item_b"], groups)), contenders
    )
    schema = cells.selectExpr("*", "0 AS rank", "cnt AS cut").schema.toNullable()
    return parcels.map_groups(
        sent, groups, parcels.get_payload_schema(cells), winners, schema
    )


def rater_overlaps(pairs: DataFrame) -> DataFrame:
    """``item_a < item_b`` with their shared raters ``n_both`` and own raters ``n_a`` and ``n_b``.

    ``pairs`` is a stored table with one row per user and item.
    """
    raters = materialize(count_raters_per_item(pairs))
    return (
        count_shared_groups(pairs)
        .join(raters.toDF("item_a", "n_a"), "item_a")
        .join(raters.toDF("item_b", "n_b"), "item_b")
        .select(*ITEM_PAIR_KEY, "n_both", "n_a", "n_b")
    )
