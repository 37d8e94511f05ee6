"""Writers for the text formats. Each overwrites the existing output in its directory.

Ordered output is range-partitioned: every file is sorted, and file name order gives the global
order. Range boundaries are computed by sampling, so materialize the input of an ordered write.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.functions.numbers import is_finite
from pairpick.operators.ordering import sort_by_key
from pairpick.sources.filesystem import validate_overwrite_path
from pairpick.sources.scratch import materialize, save_table
from pairpick.sources.text_formats import is_text_safe_id

# Spark writes and reads a line as a single value, which must be smaller than 2 GiB.
MAX_LINE_BYTES = 2_000_000_000


class HistoryTooLongError(ValueError):
    """Raised when a user's history exceeds the line size limit. Splitting it would lose pairs."""


def filter_exportable_rows(
    rows: DataFrame, quarantine: str, numbers: Sequence[str] = ()
) -> DataFrame:
    """Return rows that can be serialized as text, and overwrite ``quarantine`` with the rest.

    A row is rejected if its ``item_id`` is null, empty or contains a separator or line break, or
    if any column in ``numbers`` is null or not finite.
    """
    is_exportable = F.isnotnull("item_id") & is_text_safe_id(
        F.col("item_id").cast("string")
    )
    for col_name in numbers:
        is_exportable &= is_finite(col_name)
    save_table(rows.filter(~is_exportable), quarantine)
    return rows.filter(is_exportable)


def _format_id(value: Column) -> Column:
    """Format an id as text, failing the write if it would not round-trip."""
    text = value.cast("string")
    error_message = F.format_string("id '%s' cannot be written in a text format", text)
    return F.when(is_text_safe_id(text), text).otherwise(F.raise_error(error_message))


def _format_number(value: Column) -> Column:
    """Format a number as text, failing on null or non-finite values, which the readers reject."""
    number = value.cast("double")
    error_message = F.format_string(
        "number %s cannot be written in a text format", number
    )
    return F.when(F.abs(number) < math.inf, number.cast("string")).otherwise(
        F.raise_error(error_message)
    )


def _format_id_pair(first_col: str, second_col: str) -> Column:
    return F.concat(
        _format_id(F.col(first_col)), F.lit(":"), _format_id(F.col(second_col))
    )


def _write_lines(
    rows: DataFrame, key: Column, value: Column, path: str, ordered: bool
) -> None:
    lines_df = rows.select(key.alias("key"), value.alias("value"))
    if ordered:
        lines_df = sort_by_key(lines_df, "key")
    writer = lines_df.select(F.concat_ws("\t", "key", "value")).write.mode("overwrite")
    writer.text(validate_overwrite_path(rows.sparkSession, path))


def _concat_history_parts(parts_df: DataFrame) -> DataFrame:
    """Concatenate the ``entries`` of materialized parts per user. Most users have one part."""
    multipart_users_df = parts_df.filter("part > 0").select("user_id").distinct()
    if multipart_users_df.isEmpty():
        return parts_df
    multipart_users_df = materialize(multipart_users_df)
    single_part_df, multipart_df = (
        parts_df.join(multipart_users_df, "user_id", how)
        for how in ("left_anti", "left_semi")
    )
    sizes_df = multipart_df.groupBy("user_id").agg(
        *alias_expressions(size="sum(octet_length(entries) + 1)")
    )
    if oversized := sizes_df.filter(f"size > {MAX_LINE_BYTES}").first():
        raise HistoryTooLongError(
            f"the history of user {oversized.user_id} needs a line of {oversized.size} bytes; "
            "save the histories as a table instead"
        )
    sorted_entries = "sort_array(collect_list(struct(part, entries))).entries"
    merged_df = multipart_df.groupBy("user_id").agg(
        *alias_expressions(entries=f"array_join({sorted_entries}, ',')")
    )
    return single_part_df.drop("part").union(merged_df)


def write_user_vectors(vectors_df: DataFrame, path: str, ordered: bool = True) -> None:
    """Write one history line per user, sorted numerically by user id.

    The numbered parts of a long history are formatted in parallel, then concatenated as text. If a
    line exceeds the size limit, nothing is written. Without a ``part`` column, each row is one line.
    """
    formatted_items = F.transform(
        "items",
        lambda e: F.concat_ws(
            ":", _format_id(e["item_id"]), _format_number(e["rating"])
        ),
    )
    entries = F.array_join(formatted_items, ",").alias("entries")
    if "part" in vectors_df.columns:
        lines_df = _concat_history_parts(
            materialize(vectors_df.select("user_id", "part", entries))
        )
    else:
        lines_df = vectors_df.select("user_id", entries)
    _write_lines(lines_df, F.col("user_id"), F.col("entries"), path, ordered)


def write_cooccurrence(matrix: DataFrame, path: str, ordered: bool = True) -> None:
    """Write one line per matrix cell, sorted lexicographically by ``item_a:item_b``."""
    _write_lines(
        matrix, _format_id_pair("item_a", "item_b"), F.col("cnt"), path, ordered
    )


def write_scores(scores: DataFrame, path: str, ordered: bool = True) -> None:
    """Write one line per score or product, sorted lexicographically by ``user:item``."""
    value = _format_number(F.col("score"))
    _write_lines(scores, _format_id_pair("user_id", "item_id"), value, path, ordered)


def write_recommendations(picks: DataFrame, path: str, ordered: bool = True) -> None:
    """Write one line of picks per user, sorted lexicographically by id. Null picks are empty."""
    try_item, buy_again_item = (
        F.when(F.isnull(col_name), "").otherwise(_format_id(F.col(col_name)))
        for col_name in ("try_item", "buy_again_item")
    )
    value = F.concat(F.lit("T:"), try_item, F.lit(", BA:"), buy_again_item)
    _write_lines(picks, _format_id(F.col("user_id")), value, path, ordered)
