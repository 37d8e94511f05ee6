"""Partition the comparisons between a group's probes and its members into bounded-size tiles."""

from pyspark.sql import DataFrame

from pairpick.functions.naming import alias_expressions
from pairpick.operators.skew import lookup_join
from pairpick.sources.scratch import materialize

TILE_KEYS = ["group", "tile_row", "tile_column"]


def assign_probe_tiles(members: DataFrame, side_weight: int) -> DataFrame:
    """Assign materialized ``group, node, weight, probes`` rows to tiles.

    The result has ``TILE_KEYS`` plus ``node, probes, indexed``. Each member with ``probes`` set is
    paired with every member of its group, including itself, in exactly one tile. Each side of a
    tile has a total weight of about ``side_weight``. Groups without probes produce no tiles.
    """
    grids = materialize(
        members.groupBy("group")
        .agg(
            *alias_expressions(
                n_members="count(*)",
                n_rows=f"ceil(sum(if(probes, weight, 0)) / {side_weight})",
                n_columns=f"ceil(sum(weight) / {side_weight})",
            )
        )
        .filter("n_rows > 0")
    )
    joined = lookup_join(members, grids, ["group"], ["node"], counted_in="n_members")

    def hash_node(count_column: str) -> str:
        return f"pmod(xxhash64(node), {count_column})"

    def replicate(count_column: str) -> str:
        return f"explode(sequence(0L, {count_column} - 1))"

    probes = joined.filter("probes").selectExpr(
        "group", hash_node("n_rows"), replicate("n_columns"), "node"
    )
    indexed = joined.selectExpr(
        "group", replicate("n_rows"), hash_node("n_columns"), "node"
    )
    tiles = probes.selectExpr("*", "true", "false").union(
        indexed.selectExpr("*", "false", "true")
    )
    return tiles.toDF(*TILE_KEYS, "node", "probes", "indexed")
