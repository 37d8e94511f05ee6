"""Tests that saved models and streams match a full rebuild and tolerate replays and failures."""

import datetime
import math
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from pairpick.schemas import RATING_FEED_SCHEMA, UPLOADED_LINES_SCHEMA
from pairpick.streaming.ingest import LatestRatings, RatingLineIngest
from tests.brute_force import flatten_to_rows
from tests.support import assert_rows_equal, table


def get_input_dirs(df) -> set[str]:
    return {path.rpartition("/")[0] for path in df.inputFiles()}


@contextmanager
def failing(owner, method: str, after_running: bool = False):
    """Patch a method to raise before or after it runs, and assert that the error propagates."""
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after_running:
            original(*args, **kwargs)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, inject_failure)
        with pytest.raises((OSError, StreamingQueryException), match="power cut"):
            yield


def run_stream_with_crash(
    job, input_dir, schema: str, first_batch: list[tuple], second_batch: list[tuple]
):
    """Stream two batches with a crash and restart, and return the job's result.

    The crash occurs after the second batch is committed but before it is checkpointed.
    """

    def run_available_now():
        stream_df = job.spark.readStream.schema(schema).parquet(str(input_dir))
        job.writer(stream_df).trigger(availableNow=True).start().awaitTermination()

    table(job.spark, schema, first_batch).write.parquet(str(input_dir))
    run_available_now()
    table(job.spark, schema, second_batch).write.parquet(str(input_dir), mode="append")
    with failing(job, "apply", after_running=True):
        run_available_now()
    run_available_now()
    return job.result()


def test_ingest_counts_each_line_exactly_once(spark, tmp_path):
    first_batch = [(1, "a.csv", "1,x,2"), (2, "b.csv", "made-up header")]
    second_batch = [(3, "a.csv", "1,x,2"), (4, "a.csv", "01,y:z,.5"), (5, "a.csv", "")]
    job = RatingLineIngest(spark, str(tmp_path / "job"))
    result_df = run_stream_with_crash(
        job, tmp_path / "in", UPLOADED_LINES_SCHEMA, first_batch, second_batch
    )
    assert_rows_equal(result_df, [("a.csv", 3, 1, 1, 4.5), ("b.csv", 0, 1, 0, 0.0)])


def test_handles_late_duplicate_and_corrected_ratings(spark, tmp_path):
    first_batch = [(5, 1, "a", 2.0), (6, 1, "b", 4.0)]
    second_batch = [
        (1, 1, "a", 5.0),
        (5, 1, "a", 3.0),
        (6, 1, "b", 4.0),
        (9, 1, "b", math.nan),
    ]
    job = LatestRatings(spark, str(tmp_path / "job"))
    result_df = run_stream_with_crash(
        job, tmp_path / "in", RATING_FEED_SCHEMA, first_batch, second_batch
    )
    assert_rows_equal(result_df, [(1, "a", 3.0, 5, 2), (1, "b", 4.0, 6, 1)])
