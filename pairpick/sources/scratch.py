"""Intermediate tables stored in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, protects against executor loss and gives the planner
accurate size statistics. Tables are stored in one directory per application, which is deleted when
the application exits.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pairpick.functions.naming import alias_expressions
from pairpick.session import is_local
from pairpick.sources.filesystem import ManagedDirectory, validate_overwrite_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_dirs: dict[str, str] = {}
_scoped_dir: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_application_dir(spark: SparkSession) -> str:
    shared_dir = get_shared_dir(spark)
    cache_key = f"{spark.sparkContext.applicationId} {shared_dir}"
    if cache_key not in _application_dirs:
        app_dir = ManagedDirectory(spark, shared_dir, "pairpick")
        app_dir.remove_at_exit()
        _application_dirs[cache_key] = str(app_dir)
    return _application_dirs[cache_key]


def _get_current_scratch_dir(spark: SparkSession) -> str:
    return _scoped_dir.get() or _get_application_dir(spark)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block on exit.

    Intended for long-running applications. Write results before leaving the block, since they
    depend on those tables.
    """
    scope_dir = ManagedDirectory(spark, _get_current_scratch_dir(spark), "scope")
    token = _scoped_dir.set(str(scope_dir))
    try:
        yield
    finally:
        _scoped_dir.reset(token)
        scope_dir.remove()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path that is valid until the current scope or application ends."""
    return f"{_get_current_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:16]}"


def save_table(
    rows: DataFrame, path: str, replace: bool = True, **options: str
) -> DataFrame:
    """Write ``rows`` as Parquet, overwriting by default, and return the saved table."""
    spark = rows.sparkSession
    if replace:
        rows.write.options(**options).parquet(
            validate_overwrite_path(spark, path), mode="overwrite"
        )
    else:
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Save ``rows`` to scratch storage to avoid recomputation. Accepts Parquet write options."""
    return save_table(
        rows, scratch_path(rows.sparkSession, "table"), replace=False, **options
    )


def materialize_and_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    path = scratch_path(spark, "table")
    with scratch_scope(spark):
        return save_table(build_fn(), path, replace=False)


class IterationState:
    """Checkpointed state table for an iterative job. Only the latest checkpoint is retained."""

    def __init__(self, rows: DataFrame, **measures: str):
        """Save the initial state. ``measures`` are SQL aggregates evaluated after every write."""
        self._aggregates = alias_expressions(**measures)
        self._parent = _get_current_scratch_dir(rows.sparkSession)
        self._folder: ManagedDirectory | None = None
        self.measures: dict[str, Any] = {}
        self.advance(rows)

    def advance(self, rows: DataFrame) -> None:
        """Replace the state with ``rows``, which may be derived from the current state."""
        state_dir = ManagedDirectory(rows.sparkSession, self._parent, "state")
        self.rows = save_table(rows, f"{state_dir}/rows", replace=False)
        if self._aggregates:
            self.measures = self.rows.agg(*self._aggregates).collect()[0].asDict()
        if self._folder:
            self._folder.remove()
        self._folder = state_dir
