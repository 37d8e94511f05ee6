"""Tests that large text output is sorted via `parcels` into range partitions of bounded size."""

from pairpick import session
from pairpick.operators import parcels
from pairpick.plans.file_run import run_files
from pairpick.sources.text_writers import write_scores
from tests.support import read_output_lines, table, write_lines


def test_output_is_sorted_across_range_partitions(
    spark, tmp_path, parcelled, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 40)
    # Synthetic IDs that sort differently by byte, by UTF-16 code unit and by whole line.
    items = ["a", "a\x01", "a b", "B", "é", "\uffee", "\U0001f600", "10", "9"]
    rows = [(user, item, user / 2) for user in range(-5, 95) for item in items]
    scores_df = table(spark, "user_id bigint, item_id string, score double", rows)
    write_scores(scores_df, str(tmp_path / "scores"))

    expected = sorted((f"{user}:{item}", score) for user, item, score in rows)
    assert read_output_lines(tmp_path / "scores") == [
        f"{key}\t{score}" for key, score in expected
    ]
    line_counts = [
        file.read_bytes().count(b"\n") for file in (tmp_path / "scores").glob("part-*")
    ]
    assert max(line_counts) <= 40 and parcelled == [["key", "value"]]


def test_large_and_small_sort_paths_write_identical_output(
    spark, tmp_path, parcelled, monkeypatch
):
    lines = [
        f"{user},{user * step % 7},{step}.5" for user in range(12) for step in range(4)
    ]
    input_path = write_lines(tmp_path / "in", lines)
    run_files(spark, input_path, str(tmp_path / "large"))
    assert parcelled.count(["key", "value"]) == 3
    monkeypatch.setattr(parcels, "MIN_ROWS", 10**9)
    run_files(spark, input_path, str(tmp_path / "small"))
    for stage in ("histories", "matrix", "scores", "picks"):
        assert read_output_lines(tmp_path / "large" / stage) == read_output_lines(
            tmp_path / "small" / stage
        )
