"""Test that the read and write fast paths for score lines follow the formats' validation rules."""

import re

from pyspark.sql import functions as F

from pairpick.sources import text_formats
from tests.support import assert_rows_equal, collect_sorted_rows, table


def test_id_validation_rejects_every_delimiter(spark):
    ids = ["", " ", "7", "é", "\u2028", *(f"a{c}" for c in ",\t:\r\n"), "\na"]
    ids_df = table(spark, "id string", [(text,) for text in ids])
    expected = [(text, bool(re.fullmatch(r"[^,\t:\r\n]+", text))) for text in ids]
    assert_rows_equal(
        ids_df.select("id", text_formats.is_text_safe_id(F.col("id"))), expected
    )


def test_score_line_fast_path_matches_general_parser(spark, monkeypatch):
    # Synthetic test data; many lines are intentionally malformed.
    users = ["1", "-007", "+7", " 7", "9" * 19, "", "x"]
    items = ["a", " ", "", "a:b", "a,b"]
    values = [
        "\t2.5",
        "\t-1.0E-7",
        "\t1.0E999",
        "\t4.",
        "\t5.0d",
        ",2.5",
        "\t2.5\t1.0",
        "\t",
        "",
    ]
    rows = [
        (f"{user}:{item}{value}",)
        for user in users
        for item in items
        for value in values
    ]
    lines_df = table(spark, "line string", rows)
    assert (
        lines_df.filter(F.col("line").rlike(text_formats.PLAIN_SCORE_LINE)).count()
        == 18
    )

    fast_path_rows = collect_sorted_rows(text_formats.parse_score_lines(lines_df))
    monkeypatch.setattr(text_formats, "PLAIN_SCORE_LINE", "(?!)")
    assert (
        collect_sorted_rows(text_formats.parse_score_lines(lines_df)) == fast_path_rows
    )
