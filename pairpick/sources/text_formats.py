"""Parsers for the text formats. Files have no header or quoting; ``->`` denotes a tab.

=================  ==================================
ratings            ``user,item,rating``
histories          ``user->item:rating,item:rating``
matrix             ``item:item->count``
scores, products   ``user:item->value``
picks              ``user->T:item, BA:item``
=================  ==================================

Each parser takes a DataFrame with a ``line`` column and adds the typed fields and a ``reason``
column, which holds the first validation error or null if the line is valid.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpick.functions.numbers import parse_double, is_finite, parse_long

# Delimiters and line patterns for the formats above.
FIELD_SEPARATOR = r"[,\t]"
NOT_IN_IDS = ",\t:\r\n"
HISTORY_ENTRY = r"\A[^:]+:[^:]*\z"
CELL_LINE = r"\A[^,\t:]+:[^,\t:]+[,\t][^,\t]*\z"
# Fast path for score lines in the writers' format: one match checks layout, user and value syntax.
PLAIN_SCORE_LINE = r"\A-?[0-9]++:[^,\t:]++\t-?[0-9]++\.[0-9]++(?:E-?[0-9]++)?\z"
PICKS_LINE = r"\A([^\t]*)\tT:([^,\t:]*), BA:([^,\t:]*)\z"


def is_text_safe_id(text: Column) -> Column:
    """Check that an ID can be serialized as text: non-empty, with no delimiters or line breaks."""
    is_safe = text != ""
    for character in NOT_IN_IDS:
        is_safe &= ~text.contains(character)
    return is_safe


def _with_parsed_fields(lines: DataFrame, **fields: Column) -> DataFrame:
    """Add parsed fields via a generator expression so downstream filters don't re-parse them."""
    record = F.struct(*(value.alias(name) for name, value in fields.items()))
    return lines.select("*", F.inline(F.array(record)))


def _with_rejection_reason(parsed: DataFrame, **rejection_rules: Column) -> DataFrame:
    reason_exprs = [
        F.when(condition, reason) for reason, condition in rejection_rules.items()
    ]
    return parsed.withColumn("reason", F.coalesce(*reason_exprs))


def _extract_cell_fields() -> tuple[Column, Column, Column]:
    """Extract the row ID, column ID and value as strings from a line matching ``CELL_LINE``."""
    tab_delimited = F.replace("line", F.lit(","), F.lit("\t"))
    return (
        F.substring_index("line", ":", 1),
        F.substring_index(F.substring_index(tab_delimited, "\t", 1), ":", -1),
        F.substring_index(tab_delimited, "\t", -1),
    )


def extract_history_fields() -> Column:
    """Extract the non-empty fields that follow the user ID in a history line."""
    return F.filter(
        F.split("line", FIELD_SEPARATOR), lambda field, i: (i > 0) & (field != "")
    )


def parse_rating_lines(lines: DataFrame, allow_colons: bool = True) -> DataFrame:
    """Parse ``user_id``, ``item_id`` and ``rating``. Fields after the third are ignored.

    Item IDs containing colons are valid in tables but not in the other text formats, so jobs that
    write text disable ``allow_colons``.
    """
    parsed = _with_parsed_fields(
        lines.withColumn("fields", F.split("line", FIELD_SEPARATOR, 4)),
        user_id=parse_long(F.get("fields", 0)),
        item_id=F.get("fields", 1),
        rating=parse_double(F.get("fields", 2)),
    )
    rejection_rules = {
        "blank": F.expr("trim(line) = ''"),
        "too_few_fields": F.expr("size(fields) < 3"),
        "bad_user": F.isnull("user_id"),
        "empty_item": F.expr("item_id = ''"),
        "bad_rating": ~is_finite("rating"),
    }
    if not allow_colons:
        rejection_rules["colon_in_item"] = F.expr("contains(item_id, ':')")
    return _with_rejection_reason(parsed, **rejection_rules).drop("fields")


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user_id`` and ``items``. Any malformed entry invalidates the entire line."""

    def parse_entry(field: Column) -> Column:
        rating = parse_double(F.substring_index(field, ":", -1))
        return F.struct(
            F.substring_index(field, ":", 1).alias("item_id"),
            F.when(field.rlike(HISTORY_ENTRY), rating).alias("rating"),
        )

    parsed = _with_parsed_fields(
        lines,
        user_id=parse_long(F.get(F.split("line", FIELD_SEPARATOR, 2), 0)),
        items=F.transform(extract_history_fields(), parse_entry),
    )
    return _with_rejection_reason(
        parsed,
        blank=F.expr("trim(line) = ''"),
        bad_user=F.isnull("user_id"),
        no_entries=F.expr("size(items) = 0"),
        bad_entry=F.expr(
            "exists(items, e -> e.rating IS NULL OR abs(e.rating) = double('inf'))"
        ),
    )


def parse_matrix_lines(lines: DataFrame) -> DataFrame:
    """Parse ``item_a``, ``item_b`` and ``cnt``. Accepts a tab or comma delimiter."""
    row_id, col_id, value = _extract_cell_fields()
    parsed = _with_parsed_fields(
        lines,
        shaped=F.col("line").rlike(CELL_LINE),
        item_a=row_id,
        item_b=col_id,
        cnt=parse_long(value),
    )
    return _with_rejection_reason(
        parsed,
        bad_shape=~F.col("shaped"),
        bad_count=F.isnull("cnt"),
    ).drop("shaped")


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user_id``, ``item_id`` and ``score``. Accepts a tab or comma delimiter."""
    row_id, col_id, value = _extract_cell_fields()
    is_canonical = F.col("plain")
    canonical_value = F.substring_index("line", "\t", -1)
    canonical_col_id = F.substring_index(F.substring_index("line", "\t", 1), ":", -1)
    parsed = _with_parsed_fields(
        _with_parsed_fields(lines, plain=F.col("line").rlike(PLAIN_SCORE_LINE)),
        shaped=is_canonical | F.col("line").rlike(CELL_LINE),
        user_id=F.when(is_canonical, row_id.try_cast("bigint")).otherwise(
            parse_long(row_id)
        ),
        item_id=F.when(is_canonical, canonical_col_id).otherwise(col_id),
        score=F.when(is_canonical, canonical_value.try_cast("double")).otherwise(
            parse_double(value)
        ),
    ).drop("plain")
    return _with_rejection_reason(
        parsed,
        bad_shape=~F.col("shaped"),
        bad_user=F.isnull("user_id"),
        bad_value=~is_finite("score"),
    ).drop("shaped")


def parse_mixed_lines(lines: DataFrame) -> DataFrame:
    """Parse ``kind``, ``row_id``, ``col_id`` and ``value`` from mixed-format lines.

    A line with two or more commas is classified as a ``rating``; any other is a ``matrix`` cell,
    which covers counts, products and scores. IDs are preserved as unmodified strings.
    """
    is_rating = F.expr("size(fields) >= 3")
    row_id, col_id, value = (
        F.when(is_rating, F.get("fields", i)).otherwise(cell_field)
        for i, cell_field in enumerate(_extract_cell_fields())
    )
    parsed = _with_parsed_fields(
        lines.withColumn("fields", F.split("line", ",", 4)),
        shaped=is_rating | F.col("line").rlike(CELL_LINE),
        kind=F.when(is_rating, "rating").otherwise("matrix"),
        row_id=row_id,
        col_id=col_id,
        value=parse_double(value),
    )
    return _with_rejection_reason(
        parsed,
        bad_shape=~F.col("shaped"),
        empty_id=F.expr("row_id = '' OR col_id = ''"),
        bad_value=~is_finite("value"),
    ).drop("fields", "shaped")


def parse_pick_lines(lines: DataFrame) -> DataFrame:
    """Parse ``user_id``, ``try_item`` and ``buy_again_item``. Empty item IDs become null."""
    user_id, try_item, buy_again_item = (
        F.regexp_extract("line", PICKS_LINE, group) for group in (1, 2, 3)
    )
    parsed = _with_parsed_fields(
        lines,
        user_id=parse_long(user_id),
        try_item=F.when(try_item != "", try_item),
        buy_again_item=F.when(buy_again_item != "", buy_again_item),
    )
    return _with_rejection_reason(
        parsed, bad_shape=~F.col("line").rlike(PICKS_LINE), bad_user=F.isnull("user_id")
    )
