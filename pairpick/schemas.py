"""Table schemas and schema validation for input DataFrames."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType, NumericType, StringType

RATING_FEED_SCHEMA = "seq bigint, user_id bigint, item_id string, rating double, rated_at timestamp, load_date date"
UPLOADED_LINES_SCHEMA = "line_no bigint, file_name string, line string"
GUEST_BASKETS_SCHEMA = "basket_id bigint, sent_at timestamp, entries array<struct<item_id: string, rating: double>>"

USER_ITEM_KEY = ["user_id", "item_id"]
ITEM_PAIR_KEY = ["item_a", "item_b"]

SchemaSpec = Mapping[str, tuple[type[DataType], ...]]

_ID_TYPES = (IntegralType, StringType)
_NUMERIC_TYPES = (NumericType,)

RATINGS_SPEC: SchemaSpec = {
    "user_id": _ID_TYPES,
    "item_id": _ID_TYPES,
    "rating": _NUMERIC_TYPES,
}
# Ratings persisted across loads have fixed ID types and need ``seq`` to identify the latest record.
STORED_RATINGS_SPEC: SchemaSpec = {
    "user_id": (IntegralType,),
    "item_id": (StringType,),
    "rating": _NUMERIC_TYPES,
    "seq": (IntegralType,),
}
SCORES_SPEC: SchemaSpec = {
    "user_id": _ID_TYPES,
    "item_id": _ID_TYPES,
    "score": _NUMERIC_TYPES,
}
MATRIX_SPEC: SchemaSpec = {
    "item_a": _ID_TYPES,
    "item_b": _ID_TYPES,
    "cnt": _NUMERIC_TYPES,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def validate_schema(df: DataFrame, spec: SchemaSpec, table_name: str) -> None:
    """Raise :class:`SchemaError` listing all violations if ``df`` does not match ``spec``."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for column, allowed_types in spec.items():
        if column not in actual_types:
            errors.append(f"column {column} is missing")
        elif not isinstance(actual_types[column], allowed_types):
            expected = " or ".join(data_type.typeName() for data_type in allowed_types)
            errors.append(
                f"column {column} is {actual_types[column].simpleString()}, not {expected}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
