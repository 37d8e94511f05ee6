"""Helpers for building aliased columns from SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_expressions(**expressions: str) -> list[Column]:
    """Alias each expression by keyword, as in ``df.agg(*alias_expressions(n_rows="count(*)"))``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]
