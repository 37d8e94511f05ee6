"""Test that job results are unchanged when matrix columns are shuffled to tiles as binary."""

import pytest

from pairpick.approx.pruning import approx_try_pick
from pairpick.operators import blocked_product, scoring
from pairpick.plans.file_run import run_files
from tests.support import (
    assert_rows_equal,
    make_feed_df,
    read_output_lines,
    parse_rating_triples,
    write_lines,
)

RATINGS = "1,a,5 2,a,3 2,b,4 3,b,2 3,c,1"


@pytest.fixture
def column_types(monkeypatch) -> list[dict[str, str]]:
    """Force the blocked product and record the dtypes of the columns replicated in each run."""
    recorded_dtypes = []
    replicate_to_blocks = blocked_product._copied_to_blocks

    def replicate_to_blocks_spy(packed_df, grid):
        recorded_dtypes.append(dict(packed_df.dtypes))
        return replicate_to_blocks(packed_df, grid)

    monkeypatch.setattr(scoring, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(blocked_product, "_copied_to_blocks", replicate_to_blocks_spy)
    return recorded_dtypes


def test_pruned_picks(spark, column_types):
    picks_df = approx_try_pick(make_feed_df(spark, parse_rating_triples(RATINGS)))
    assert_rows_equal(picks_df, [(1, "b"), (2, "c"), (3, "a")])
    assert [(dtypes["excess"], dtypes["score"]) for dtypes in column_types] == [
        ("binary", "binary")
    ]


def test_file_run(spark, tmp_path, column_types):
    run_files(
        spark, write_lines(tmp_path / "in", RATINGS.split()), str(tmp_path / "out")
    )
    assert read_output_lines(tmp_path / "out" / "scores")[:2] == [
        "1:a\t10.0",
        "1:b\t5.0",
    ]
    assert read_output_lines(tmp_path / "out" / "picks") == [
        "1\tT:b, BA:a",
        "2\tT:c, BA:b",
        "3\tT:a, BA:b",
    ]
    assert [dtypes["score"] for dtypes in column_types] == ["binary"]
