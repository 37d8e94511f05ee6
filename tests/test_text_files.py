"""Tests for the text formats. All input lines are synthetic, and many are deliberately malformed."""

import math

import pytest
from pyspark.errors import PySparkException

from pairpick.operators.ratings import build_user_vectors, explode_user_vectors
from pairpick.plans.file_stages import build_cooccurrence_files
from pairpick.sources import text_formats, text_readers, text_writers
from pairpick.sources.staging import with_occurrence_number, stage_ratings
from pairpick.sources.text_readers import BadLines, MalformedLineError
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    make_feed_df,
    read_output_lines,
    collect_sorted_rows,
    table,
    parse_rating_triples,
    write_lines,
)

RATING_LINES = {
    "1,101,5.0,extra,fields": (1, "101", 5.0),
    "1\t101\t5": (1, "101", 5.0),
    " +007 \t 0101 , .5 ": (7, " 0101 ", 0.5),
    "-9223372036854775808,a:b,1.0E7": (-(2**63), "a:b", 1e7),
    "1,\U0001f375,4.": (1, "\U0001f375", 4.0),
    "": "blank",
    "   ": "blank",
    "\t": "too_few_fields",
    "1;101;5": "too_few_fields",
    "user,item,rating": "bad_user",
    "7.0,101,5": "bad_user",
    "9223372036854775808,101,5": "bad_user",
    "١,101,5": "bad_user",
    "1\x0b,101,5": "bad_user",
    "1,,5": "empty_item",
    "1,101,": "bad_rating",
    "1,101,NaN": "bad_rating",
    "1,101,1e999": "bad_rating",
    "1,101,5d": "bad_rating",
    "1,101,0x1p2": "bad_rating",
    "1,101,5 ": "bad_rating",
}

HISTORY_LINES = {
    "01\tb:2,,a : 1.5 ,": (
        1,
        [{"item_id": "b", "rating": 2.0}, {"item_id": "a ", "rating": 1.5}],
    ),
    "\ta:1": "bad_user",
    "1\t": "no_entries",
    "1\ta:1,b": "bad_entry",
    "1\ta:1,5": "bad_entry",
    "1\ta:b:1": "bad_entry",
    "1\t:1": "bad_entry",
    "1\ta:-1e999": "bad_entry",
}

MATRIX_LINES = {
    "a: b\t5000000000": ("a", " b", 5_000_000_000),
    "a:b, -3 ": ("a", "b", -3),
    "a:b": "bad_shape",
    "a:b:c\t1": "bad_shape",
    ":b\t1": "bad_shape",
    "a:b\t1,": "bad_shape",
    "a:b\t1.0": "bad_count",
}

SCORE_LINES = {
    "01:a\t1.0E7": (1, "a", 1e7),
    "1:a\t2.01:b\t3.0": "bad_shape",
    "guest:a\t1": "bad_user",
    "1:a\tInfinity": "bad_value",
}

MIXED_LINES = {
    "01,a:b,5.0,note": ("rating", "01", "a:b", 5.0),
    "1\tx,101,5": ("rating", "1\tx", "101", 5.0),
    "1:101\t44.0": ("matrix", "1", "101", 44.0),
    "101:102,3": ("matrix", "101", "102", 3.0),
    "1\t101\t5.0": "bad_shape",
    ",101,5": "empty_id",
    "user,item,rating": "bad_value",
}

PICK_LINES = {
    "10\tT:, BA:107": (10, None, "107"),
    "2\tT: x , BA:": (2, " x ", None),
    "2\tT:1": "bad_shape",
}


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (text_formats.parse_rating_lines, RATING_LINES),
        (text_formats.parse_history_lines, HISTORY_LINES),
        (text_formats.parse_matrix_lines, MATRIX_LINES),
        (text_formats.parse_score_lines, SCORE_LINES),
        (text_formats.parse_mixed_lines, MIXED_LINES),
        (text_formats.parse_pick_lines, PICK_LINES),
    ],
)
def test_parser_returns_fields_or_error_code(spark, parse, cases):
    parsed_rows = collect_sorted_rows(
        parse(table(spark, "line string", [(line,) for line in cases]))
    )
    assert {row[0]: row[-1] or row[1:-1] for row in parsed_rows} == cases


def test_strict_read_reports_malformed_line_and_lenient_read_quarantines_it(
    spark, tmp_path
):
    input_path = write_lines(tmp_path / "in", ["user,item,rating", "1,a,5"])
    with pytest.raises(MalformedLineError, match="bad_user.*'user,item,rating'"):
        text_readers.read_ratings(spark, input_path)

    quarantine_path = str(tmp_path / "quarantine")
    ratings_df = text_readers.read_ratings(spark, input_path, BadLines(quarantine_path))
    assert_rows_equal(ratings_df.drop("seq"), [(1, "a", 5.0)])
    assert_rows_equal(
        spark.read.parquet(quarantine_path).drop("file"),
        [("bad_user", "user,item,rating")],
    )


def test_staging_is_idempotent_and_preserves_order_across_files_and_splits(
    spark, tmp_path
):
    write_lines(tmp_path / "in", [f"1,a,{n}" for n in range(1, 11)], "a.csv")
    input_path = write_lines(
        tmp_path / "in", [f"1,a,{n}" for n in range(11, 301)], "b.csv"
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    try:
        stage_ratings(spark, input_path, str(tmp_path / "staged"))
        staged_df = stage_ratings(spark, input_path, str(tmp_path / "staged"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    numbered_df = with_occurrence_number(staged_df).select("nth", "rating")
    assert_rows_equal(numbered_df, [(n, float(n)) for n in range(1, 301)])


def test_empty_file_reads_as_empty_dataframe(spark, tmp_path):
    write_lines(tmp_path, [], "empty.csv")
    assert_rows_equal(text_readers.read_ratings(spark, str(tmp_path / "empty.csv")), [])


def test_histories_are_sorted_numerically_and_round_trip(spark, tmp_path):
    rows = parse_rating_triples("10,b,2 2,b,1e7 2,a,5 2,a,5")
    text_writers.write_user_vectors(
        build_user_vectors(make_feed_df(spark, rows)), str(tmp_path)
    )
    assert read_output_lines(tmp_path) == ["2\ta:5.0,a:5.0,b:1.0E7", "10\tb:2.0"]
    assert_rows_equal(
        explode_user_vectors(text_readers.read_user_vectors(spark, str(tmp_path))), rows
    )


def test_chunked_history_is_written_as_one_line_and_preserves_all_pairs(
    spark, tmp_path
):
    rows = [(1, f"i{n % 12:02}", 1.0) for n in range(25)] + parse_rating_triples(
        "2,a,1 2,i00,2"
    )
    histories_path = tmp_path / "histories"
    matrix_path = tmp_path / "matrix"
    text_writers.write_user_vectors(
        build_user_vectors(make_feed_df(spark, rows), max_entries=2),
        str(histories_path),
    )
    long_history = ",".join(sorted(f"{item}:1.0" for _, item, _ in rows[:25]))
    assert read_output_lines(histories_path) == [
        f"1\t{long_history}",
        "2\ta:1.0,i00:2.0",
    ]

    build_cooccurrence_files(spark, str(histories_path), str(matrix_path))
    expected = brute_force.flatten_to_rows(brute_force.matrix(rows))
    assert_rows_equal(text_readers.read_cooccurrence(spark, str(matrix_path)), expected)


def test_oversized_history_raises_error_with_user_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_writers, "MAX_LINE_BYTES", 20)
    vectors_df = build_user_vectors(
        make_feed_df(spark, parse_rating_triples("7,a,1 7,b,1 7,c,1 7,d,1 8,a,1")),
        max_entries=2,
    )
    with pytest.raises(text_writers.HistoryTooLongError, match="user 7"):
        text_writers.write_user_vectors(vectors_df, str(tmp_path))
    assert read_output_lines(tmp_path) == []


def test_text_is_parsed_only_once(spark, tmp_path):
    input_path = write_lines(tmp_path / "in", ["header", "1,a,5"])
    ratings_df = text_readers.read_ratings(
        spark, input_path, BadLines(str(tmp_path / "quarantine"))
    )
    write_lines(tmp_path / "in", ["header", "2,b,1"])
    assert_rows_equal(ratings_df.drop("seq"), [(1, "a", 5.0)])


@pytest.mark.parametrize("score", [None, math.nan, -math.inf])
def test_null_or_non_finite_score_is_rejected_or_quarantined(spark, tmp_path, score):
    rows = [(1, "a", score), (1, "b", 2.0)]
    scores_df = table(spark, "user_id int, item_id string, score double", rows)
    with pytest.raises(PySparkException, match="cannot be written"):
        text_writers.write_scores(scores_df, str(tmp_path / "scores"))
    quarantine_path = str(tmp_path / "quarantine")
    assert_rows_equal(
        text_writers.filter_exportable_rows(scores_df, quarantine_path, ["score"]),
        rows[1:],
    )
    assert_rows_equal(spark.read.parquet(quarantine_path), rows[:1])


def test_matrix_and_scores_are_sorted_lexicographically_and_round_trip(spark, tmp_path):
    cells = [("2", "7", 1), ("1", "7", 2**40), ("10", "7", -3)]
    matrix_df = table(spark, "item_a string, item_b string, cnt bigint", cells)
    text_writers.write_cooccurrence(matrix_df, str(tmp_path))
    assert read_output_lines(tmp_path) == ["10:7\t-3", f"1:7\t{2**40}", "2:7\t1"]
    assert_rows_equal(text_readers.read_cooccurrence(spark, str(tmp_path)), cells)

    rows = [(2, "7", 0.1 + 0.2), (1, "7", 44.0), (10, "7", -1e-300)]
    scores_df = table(spark, "user_id bigint, item_id string, score double", rows)
    text_writers.write_scores(scores_df, str(tmp_path))
    assert read_output_lines(tmp_path) == [
        "10:7\t-1.0E-300",
        "1:7\t44.0",
        "2:7\t0.30000000000000004",
    ]
    assert_rows_equal(text_readers.read_scores(spark, str(tmp_path)), rows)


def test_null_picks_are_written_as_empty_fields(spark, tmp_path):
    rows = [(2, 5, None), (10, None, 7)]
    picks_df = table(spark, "user_id int, try_item int, buy_again_item int", rows)
    text_writers.write_recommendations(picks_df, str(tmp_path))
    assert read_output_lines(tmp_path) == ["10\tT:, BA:7", "2\tT:5, BA:"]


@pytest.mark.parametrize("item", ["a:b", "a,b", "a\nb", "", None])
def test_write_rejects_unserializable_id(spark, tmp_path, item):
    scores_df = table(
        spark, "user_id int, item_id string, score double", [(1, item, 1.0)]
    )
    with pytest.raises(PySparkException, match="cannot be written"):
        text_writers.write_scores(scores_df, str(tmp_path))


def test_unserializable_ids_can_be_quarantined_before_export(spark, tmp_path):
    items_df = table(spark, "item_id string", [("a b",), ("a:b",), ("",), (None,)])
    assert_rows_equal(
        text_writers.filter_exportable_rows(items_df, str(tmp_path)), [("a b",)]
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path)), [("a:b",), ("",), (None,)])


def test_sink_does_not_overwrite_unrelated_files(spark, tmp_path):
    scores_df = table(
        spark, "user_id int, item_id string, score double", [(1, "a", 1.0)]
    )
    write_lines(tmp_path, ["keep me"], "notes.txt")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="no job wrote"):
            text_writers.write_scores(scores_df, str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me\n"
