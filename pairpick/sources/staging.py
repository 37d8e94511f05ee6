"""Validation and staging of uploaded rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairpick.operators.ordering import with_running_total
from pairpick.schemas import USER_ITEM_KEY
from pairpick.sources.filesystem import validate_no_path_overlap
from pairpick.sources.scratch import save_table
from pairpick.sources.text_formats import parse_rating_lines
from pairpick.sources.text_readers import STRICT, BadLines, read_ratings


def stage_ratings(
    spark: SparkSession,
    source: str,
    dest: str,
    bad_lines: BadLines = STRICT,
    allow_colons: bool = True,
) -> DataFrame:
    """Overwrite the table at ``dest`` with the ratings parsed from ``source`` and return it.

    The ``seq`` column preserves input line order, which is used to deduplicate ratings.
    """
    validate_no_path_overlap(spark, [source], [dest, bad_lines.quarantine])
    return save_table(read_ratings(spark, source, bad_lines, allow_colons), dest)


def with_occurrence_number(ratings: DataFrame) -> DataFrame:
    """Add ``nth``, a 1-based row number per user and item, ordered by ``seq``."""
    return with_running_total(ratings, USER_ITEM_KEY, ["seq"], F.lit(1), "nth")


def reject_rating_lines(uploads: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine table with the lines invalid for file-based jobs and return it."""
    rejected_lines = parse_rating_lines(uploads, allow_colons=False).filter(
        "reason IS NOT NULL"
    )
    return save_table(
        rejected_lines.select("line_no", "file_name", "reason", "line"), quarantine_path
    )
