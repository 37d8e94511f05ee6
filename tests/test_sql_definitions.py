"""Compare every job that has a SQL definition against DuckDB on the sample tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from pairpick.cli import named_queries
from tests.support import assert_matches_sql, run_jobs_concurrently


def discover_sql_definitions():
    for name, job in named_queries().items():
        module_name = job.__module__.replace(".queries", ".sql")
        if find_spec(module_name):
            if sql := getattr(import_module(module_name), f"{name.upper()}_SQL", None):
                yield pytest.param(name, sql, id=name)


@pytest.fixture(scope="module")
def results(request, spark, data_root):
    yield from run_jobs_concurrently(
        request, spark, str(data_root / "sf0.001"), named_queries()
    )


@pytest.mark.parametrize(("name", "sql"), list(discover_sql_definitions()))
def test_job_matches_sql_definition(results, data_root, name, sql):
    assert_matches_sql(results[name].result(), sql, str(data_root / "sf0.001"))
