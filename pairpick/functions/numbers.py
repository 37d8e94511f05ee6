"""Strict numeric parsing, and null- and NaN-safe comparisons."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid numeric syntax in the text formats. Spark's casts alone would also accept control
# characters, hexadecimal, "5d", "NaN" and "Infinity".
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def parse_long(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer, returning null if it is invalid."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is invalid and infinity on overflow."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_finite(col_name: str) -> Column:
    """Check that the column is not null, NaN or infinite. The result is never null."""
    value = F.col(col_name)
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def exceeds(col_name: str, floor: float | None) -> Column:
    """Check that the column is not null or NaN, and is greater than ``floor`` if one is given.

    Spark orders NaN above every number, so it must be excluded explicitly.
    """
    value = F.col(col_name)
    is_above_floor = value.isNotNull() if floor is None else value > floor
    return is_above_floor & ~F.isnan(value)


def rounded(col_name: str, decimals: int) -> Column:
    """Round the column for comparison. Matches NumPy and is faster than Spark's ``round``."""
    return F.expr(f"rint({col_name} * 1e{decimals}) / 1e{decimals}")
