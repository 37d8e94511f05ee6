"""Helpers for building small test inputs and comparing results."""

import datetime
import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairpick.schemas import RATING_FEED_SCHEMA

START = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def make_feed_rows(rows: list[tuple]) -> list[tuple]:
    """Feed rows from ``(user, item, rating)`` or ``(user, item, rating, days after START)``."""
    feed_rows = []
    for seq, (user, item, rating, *days) in enumerate(rows):
        timestamp = START + datetime.timedelta(*days)
        feed_rows.append((seq, user, item, rating, timestamp, timestamp.date()))
    return feed_rows


def make_feed_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, RATING_FEED_SCHEMA, make_feed_rows(rows))


def parse_rating_triples(text: str) -> list[tuple]:
    """``(user, item, rating)`` from blank-separated ``user,item,rating`` words."""
    fields = (record.split(",") for record in text.split())
    return [(int(user), item, float(rating)) for user, item, rating in fields]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    columns = (result if isinstance(result, pa.Table) else result.toArrow()).columns
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(result: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, non-nested types and rows match DuckDB's result for ``sql``."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), f"{actual_field} != {expected_field}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def run_jobs_concurrently(
    request, spark: SparkSession, data_dir: str, jobs: Mapping[str, Callable]
) -> Iterator[dict[str, Future]]:
    """Submit the jobs given by the selected tests' ``name`` parameter, for use in a module fixture.

    Batch jobs run a few at a time because one small job leaves most cores idle. Streaming jobs run
    sequentially because they share PySpark's callbacks.
    """
    module_tests = (
        test for test in request.session.items if test.module is request.module
    )
    selected_names = {
        test.callspec.params.get("name")
        for test in module_tests
        if hasattr(test, "callspec")
    }
    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)

    def submit_job(name: str) -> Future:
        pool = stream_pool if name.startswith("stream_") else batch_pool
        return pool.submit(lambda: jobs[name](spark, data_dir).toArrow())

    yield {name: submit_job(name) for name in jobs if name in selected_names}
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


def write_lines(directory: Path, lines: list[str], filename: str = "part-0.txt") -> str:
    directory.mkdir(parents=True, exist_ok=True)
    (directory / filename).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(directory)


def read_output_lines(directory: Path) -> list[str]:
    """Read the lines of all part files in a text output directory, in filename order."""
    part_files = sorted(directory.glob("part-*"))
    return [
        line
        for file in part_files
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    ]
