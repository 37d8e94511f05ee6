"""Salted joins for skewed keys.

Adaptive query execution (AQE) splits join partitions that are large in bytes, but not if an
adjacent operator reuses the join's partitioning; :func:`lookup_join` salts hot keys in any plan.
AQE also can't predict when a many-to-many join will produce a huge output from a small input, as
with a bestseller or a reseller. Use :func:`tiled_join` for those joins.

These operators first run a separate job to count rows per key, so pass materialized DataFrames.
The counts only affect partitioning, never the join result, so estimates are sufficient.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.session import task_count

# Keys with more rows than this are salted, so a tile (a bucket pair) yields about a million rows.
ROWS_PER_SALT_BUCKET = 1_000
# Using more buckets than the cluster has task slots would only replicate the other side further.
MAX_SALT_BUCKETS = 8_192
# Caps the broadcast list of hot keys. A key left off the list is still fully joined, in a
# single task, and accounts for at most 1 / MAX_HOT_KEYS of the work.
MAX_HOT_KEYS = 50_000
# Rows sampled per bucket when estimating key counts, which is accurate to about 20%.
SAMPLES_PER_SALT_BUCKET = 25

SALT_COLUMNS = ["left_piece", "right_piece"]


def get_max_and_total_row_counts(rows: DataFrame, keys: list[str]) -> tuple[int, int]:
    """Return the exact row count of the largest group and the total across all groups."""
    max_count, total_count = (
        rows.groupBy(keys).count().selectExpr("max(count)", "sum(count)").first()
    )
    return max_count or 0, total_count or 0


def _compute_salt_counts(
    key_counts: DataFrame, keys: list[str], rows_per_bucket: int
) -> DataFrame | None:
    """Convert each hot key's row counts to salt bucket counts. Return None if no key is hot."""
    count_columns = [name for name in key_counts.columns if name not in keys]
    salt_count_exprs = {
        name: f"least(ceil({name} / {rows_per_bucket}), {MAX_SALT_BUCKETS})"
        for name in count_columns
    }
    salt_counts = (
        key_counts.select(*keys, *alias_expressions(**salt_count_exprs))
        .filter(" OR ".join(f"{name} > 1" for name in salt_count_exprs))
        .orderBy(
            F.expr(" * ".join(f"({name} + 1)" for name in salt_count_exprs)).desc()
        )
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    return (
        F.broadcast(key_counts.sparkSession.createDataFrame(salt_counts))
        if salt_counts.num_rows
        else None
    )


def _estimate_salt_counts(
    rows: DataFrame, keys: list[str], piece_rows: int, **count_exprs: str
) -> DataFrame | None:
    """Evaluate ``count_exprs`` on a sample and pass the result to :func:`_compute_salt_counts`."""
    samples_per_bucket = min(SAMPLES_PER_SALT_BUCKET, piece_rows)
    sample_counts = (
        rows.sample(samples_per_bucket / piece_rows, seed=0)
        .groupBy(keys)
        .agg(*alias_expressions(**count_exprs))
    )
    return _compute_salt_counts(sample_counts, keys, samples_per_bucket)


def _is_broadcastable(table: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``table`` is within the session's broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def _hash_salt_expr(columns: list[str], salt_count_column: str) -> str:
    return f"if({salt_count_column} > 1, pmod(xxhash64({', '.join(columns)}), {salt_count_column}), 0)"


def _explode_salts_expr(salt_count_column: str) -> str:
    return f"explode(sequence(0L, greatest({salt_count_column}, 1) - 1))"


class HotKeys:
    """Detects and salts keys with too many rows for one task. Falsy if there are no hot keys.

    If ``counted_in`` is set, ``rows`` must have one row per key, with its row count in that column.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: list[str],
        piece_rows: int = ROWS_PER_SALT_BUCKET,
        counted_in: str | None = None,
    ):
        self._keys = keys
        if counted_in:
            self._hot = _compute_salt_counts(
                rows.select(*keys, *alias_expressions(pieces=counted_in)),
                keys,
                piece_rows,
            )
        else:
            self._hot = _estimate_salt_counts(rows, keys, piece_rows, pieces="count(*)")

    def __bool__(self) -> bool:
        return self._hot is not None

    def split(self, rows: DataFrame, by: list[str]) -> DataFrame:
        """Add the salt column ``piece``: a hash bucket of the ``by`` columns for hot keys, else 0."""
        return self._with_piece(rows, _hash_salt_expr(by, "pieces"))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Add the salt column ``piece``, replicating each hot key's rows once per salt bucket."""
        return self._with_piece(rows, _explode_salts_expr("pieces"))

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column indicating whether the row's key is hot."""
        if not self:
            return rows.withColumn(name, F.lit(False))
        with_salt_counts = rows.join(self._hot, self._keys, "left")
        return with_salt_counts.select(*rows.columns, F.isnotnull("pieces").alias(name))

    def _with_piece(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        if not self:
            return rows.selectExpr("*", "0L AS piece")
        with_salt_counts = rows.join(self._hot, self._keys, "left")
        return with_salt_counts.selectExpr(*rows.columns, f"{salt_expr} AS piece")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_by: list[str],
    how: str = "inner",
    piece_rows: int = ROWS_PER_SALT_BUCKET,
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with few rows per key (inner, left, semi or anti).

    Rows with a hot key are salted on the ``salt_by`` columns, and the matching lookup rows are
    replicated to every salt bucket. Keys are tracked by hash, so they may be wide or null.
    If a lookup column already holds each key's row count, pass it as ``counted_in`` to skip sampling.
    """
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    key_hash = key_hash.alias("route")
    count_source = lookup if counted_in else rows
    hot_keys = HotKeys(
        count_source.select("*", key_hash), ["route"], piece_rows, counted_in
    )
    if not hot_keys:
        return rows.join(lookup, keys, how)
    salted_rows = hot_keys.split(rows.select("*", key_hash), salt_by).drop("route")
    replicated_lookup = hot_keys.copy(lookup.select("*", key_hash)).drop("route")
    return salted_rows.join(replicated_lookup, [*keys, "piece"], how).drop("piece")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    piece_rows: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join ``left`` and ``right`` on ``keys``, distributing hot keys across tasks.

    Hot keys are salted on both sides, and each pair of salt buckets (a tile) is joined
    independently. Every matching pair of rows belongs to exactly one tile.
    """
    tagged_keys = left.selectExpr(*keys, "1 AS on_left").union(
        right.selectExpr(*keys, "0")
    )
    salt_counts = _estimate_salt_counts(
        tagged_keys,
        keys,
        piece_rows,
        left_pieces="sum(on_left)",
        right_pieces="sum(1 - on_left)",
    )

    def add_salt_columns(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt_expr = _hash_salt_expr(rows.columns, f"{side}_pieces")
        explode_expr = _explode_salts_expr(f"{other_side}_pieces")
        return rows.join(salt_counts, keys, "left").selectExpr(
            *rows.columns,
            f"{salt_expr} AS {side}_piece",
            f"{explode_expr} AS {other_side}_piece",
        )

    if salt_counts is None:
        return _sort_merge_join(left, right, keys)
    left = add_salt_columns(left, "left", "right")
    right = add_salt_columns(right, "right", "left")
    return _sort_merge_join(left, right, [*keys, *SALT_COLUMNS]).drop(*SALT_COLUMNS)


def triangle_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    ids: list[str],
    piece_rows: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Self-join a table on ``keys``, returning each pair of ids in one order only.

    ``left`` and ``right`` hold the same rows with different column names, and ``ids`` names the id
    column on each side. Self-pairs are included and null ids never match. Either id of a pair may
    be on the left, so a hot key needs only the tiles on and above the diagonal.
    """
    left_id, right_id = map(F.col, ids)
    salt_counts = _estimate_salt_counts(left, keys, piece_rows, pieces="count(*)")
    if salt_counts is None:
        return _sort_merge_join(left, right, keys).filter(left_id <= right_id)

    def add_salt_columns(rows: DataFrame, *salt_exprs: str) -> DataFrame:
        aliased_exprs = (
            f"{expr} AS {name}" for expr, name in zip(salt_exprs, SALT_COLUMNS)
        )
        return rows.join(salt_counts, keys, "left").selectExpr(
            *rows.columns, *aliased_exprs
        )

    left_salt, right_salt = (_hash_salt_expr([name], "pieces") for name in ids)
    left = add_salt_columns(
        left, left_salt, f"explode(sequence({left_salt}, greatest(pieces, 1) - 1))"
    )
    right = add_salt_columns(right, f"explode(sequence(0L, {right_salt}))", right_salt)
    dedup_condition = (left_id <= right_id) | (left_id > right_id) & F.expr(
        "left_piece < right_piece"
    )
    return (
        _sort_merge_join(left, right, [*keys, *SALT_COLUMNS])
        .filter(dedup_condition)
        .drop(*SALT_COLUMNS)
    )


def _sort_merge_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    left, right = (
        rows.repartition(task_count(rows.sparkSession), *keys) for rows in (left, right)
    )
    return left.join(right.hint("merge"), keys)
