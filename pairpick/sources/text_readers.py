"""Read text files into typed DataFrames. A path can be a file, a directory or a glob pattern."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairpick.schemas import ITEM_PAIR_KEY, USER_ITEM_KEY
from pairpick.sources import text_formats
from pairpick.sources.scratch import materialize, save_table, scratch_path

Paths = str | list[str]


class MalformedLineError(ValueError):
    """Raised in strict mode when a line does not match the expected format."""


@dataclass(frozen=True)
class BadLines:
    """Policy for handling malformed lines, which are always excluded from the result.

    ``quarantine`` is the path of a table to overwrite with these lines and their error reasons.
    ``strict`` fails the read instead, before anything is written, and reports one malformed line.
    """

    quarantine: str | None = None
    strict: bool = False

    def of(self, name: str) -> "BadLines":
        """Return the same policy with a separate quarantine table for the named job input."""
        return (
            replace(self, quarantine=f"{self.quarantine}/{name}")
            if self.quarantine
            else self
        )

    def set_aside(self, parsed_df: DataFrame, *columns: str) -> DataFrame:
        """Apply the policy to malformed lines and return ``columns`` of the valid lines.

        The text is parsed once, into a table whose ``fault`` column is null for valid lines.
        """
        error_expr = (
            "if(reason IS NULL, NULL, struct(seq.file AS file, reason, line)) AS fault"
        )
        df = parsed_df.selectExpr(*columns, error_expr)
        if self.strict or self.quarantine:
            df = materialize(df)
        malformed_df = df.filter("fault.reason IS NOT NULL").select("fault.*")
        if self.strict and (bad_row := malformed_df.first()):
            raise MalformedLineError(
                f"{bad_row.reason} in {bad_row.file}: {bad_row.line!r}"
            )
        if self.quarantine:
            save_table(malformed_df, self.quarantine)
        return df.filter("fault.reason IS NULL").drop("fault")


STRICT = BadLines(strict=True)
SKIP = BadLines()


def scratch_quarantine(spark: SparkSession) -> BadLines:
    """Return a policy that quarantines malformed lines in an application-scoped scratch table."""
    return BadLines(scratch_path(spark, "quarantine"))


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read every ``line`` under ``paths``, with a ``seq`` that sorts by file name, then position.

    An increasing id alone would follow Spark's input splits, which are ordered by size.
    """
    return spark.read.text(paths, recursiveFileLookup=True).selectExpr(
        "value AS line",
        """struct(
            _metadata.file_path AS file,
            _metadata.file_block_start AS block,
            monotonically_increasing_id() AS place
        ) AS seq""",
    )


def read_ratings(
    spark: SparkSession,
    paths: Paths,
    bad_lines: BadLines = STRICT,
    allow_colons: bool = True,
) -> DataFrame:
    """Read one ``user_id, item_id, rating, seq`` row per rating line, including duplicates."""
    parsed_df = text_formats.parse_rating_lines(read_lines(spark, paths), allow_colons)
    return bad_lines.set_aside(parsed_df, *USER_ITEM_KEY, "rating", "seq")


def read_user_vectors(
    spark: SparkSession, paths: Paths, bad_lines: BadLines = STRICT
) -> DataFrame:
    """Read one ``user_id, items`` row per history line, preserving the order of its entries."""
    parsed_df = text_formats.parse_history_lines(read_lines(spark, paths))
    return bad_lines.set_aside(parsed_df, "user_id", "items")


def read_history_items(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read one ``history, item_id`` row per item in each history line.

    Pair counting needs neither users nor ratings, so they are not validated, and any items in a
    malformed line still count. ``history`` is a surrogate key that identifies the line.
    """
    return (
        read_lines(spark, paths)
        .select(
            F.col("seq.place").alias("history"),
            F.explode(text_formats.extract_history_fields()),
        )
        .selectExpr("history", "substring_index(col, ':', 1) AS item_id")
        .filter("item_id != ''")
    )


def read_cooccurrence(
    spark: SparkSession, paths: Paths, bad_lines: BadLines = STRICT
) -> DataFrame:
    """Read matrix cells as ``item_a, item_b, cnt``, keeping the last line for each item pair."""
    parsed_df = text_formats.parse_matrix_lines(read_lines(spark, paths))
    cells_df = bad_lines.set_aside(parsed_df, *ITEM_PAIR_KEY, "cnt", "seq")
    return cells_df.groupBy(ITEM_PAIR_KEY).agg(F.expr("max_by(cnt, seq) AS cnt"))


def read_scores(
    spark: SparkSession, paths: Paths, bad_lines: BadLines = STRICT
) -> DataFrame:
    """Read one ``user_id, item_id, score`` row per score or product line, without aggregating."""
    parsed_df = text_formats.parse_score_lines(read_lines(spark, paths))
    return bad_lines.set_aside(parsed_df, *USER_ITEM_KEY, "score")


def read_latest_scores(
    spark: SparkSession, paths: Paths, bad_lines: BadLines = STRICT
) -> DataFrame:
    """Read ``user_id, item_id, score``, keeping the last saved score for each user and item."""
    parsed_df = text_formats.parse_score_lines(read_lines(spark, paths))
    scores_df = bad_lines.set_aside(parsed_df, *USER_ITEM_KEY, "score", "seq")
    return scores_df.groupBy(USER_ITEM_KEY).agg(F.expr("max_by(score, seq) AS score"))


def read_mixed(
    spark: SparkSession, paths: Paths, bad_lines: BadLines = STRICT
) -> DataFrame:
    """Read rating, matrix and score files into one ``kind, row_id, col_id, value`` DataFrame."""
    parsed_df = text_formats.parse_mixed_lines(read_lines(spark, paths))
    return bad_lines.set_aside(parsed_df, "kind", "row_id", "col_id", "value")


def read_recommendations(
    spark: SparkSession, paths: Paths, bad_lines: BadLines = STRICT
) -> DataFrame:
    """Read one ``user_id, try_item, buy_again_item, line`` row per recommendation line."""
    parsed_df = text_formats.parse_pick_lines(read_lines(spark, paths))
    return bad_lines.set_aside(
        parsed_df, "user_id", "try_item", "buy_again_item", "line"
    )
