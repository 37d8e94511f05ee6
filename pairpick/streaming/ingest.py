"""Streaming jobs that ingest ratings into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.operators.ratings import filter_valid_ratings
from pairpick.schemas import UPLOADED_LINES_SCHEMA, USER_ITEM_KEY
from pairpick.sources.scratch import materialize
from pairpick.sources.text_formats import parse_rating_lines
from pairpick.sources.versioned import Table, VersionedTables
from pairpick.streaming.job import StreamJob, not_before


class RatingLineIngest(StreamJob):
    """Routes uploaded lines to a typed ``ratings`` table, or to ``quarantine`` if malformed."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.tables = VersionedTables(
            spark,
            root,
            ratings=Table(
                "line_no bigint, file_name string, user_id bigint, item_id string, rating double"
            ),
            quarantine=Table(f"{UPLOADED_LINES_SCHEMA}, reason string"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_rating_lines(stream_df).withColumn(
            "line", F.expr("nvl2(reason, line, NULL)")
        )

    def apply(self, label: str, batch_df: DataFrame) -> None:
        accepted_df = batch_df.filter("reason IS NULL")
        rejected_df = batch_df.filter("reason IS NOT NULL")
        self.tables.commit(
            label, add={"ratings": accepted_df, "quarantine": rejected_df}
        )

    def result(self) -> DataFrame:
        """Return accepted and rejected line counts, distinct users and the rating sum per file."""
        lines_df = self.tables.read("ratings").unionByName(
            self.tables.read("quarantine"), allowMissingColumns=True
        )
        return lines_df.groupBy("file_name").agg(
            *alias_expressions(
                n_accepted="count(rating)",
                n_rejected="count(reason)",
                n_users="count(DISTINCT user_id)",
                rating_sum="nvl(sum(rating), 0)",
            )
        )


def _merge_upserts(upserts: DataFrame) -> DataFrame:
    return (
        upserts.groupBy(USER_ITEM_KEY)
        .agg(
            *alias_expressions(
                latest="max(struct(seq, rating))", n_ratings="sum(n_ratings)"
            )
        )
        .select(*USER_ITEM_KEY, "latest.rating", "latest.seq", "n_ratings")
    )


class LatestRatings(StreamJob):
    """Maintains the latest rating and the number of distinct rating events per user and item.

    The greatest ``(seq, rating)`` is kept regardless of arrival order. The ``seen`` table
    distinguishes new ratings from corrections and duplicate deliveries, which both reuse a ``seq``.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.tables = VersionedTables(
            spark,
            root,
            latest=Table(
                "user_id bigint, item_id string, rating double, seq bigint, n_ratings bigint",
                "user_id",
                _merge_upserts,
            ),
            seen=Table("user_id bigint, item_id string, seq bigint"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_ratings(stream_df).select(*USER_ITEM_KEY, "seq", "rating")

    def apply(self, label: str, batch_df: DataFrame) -> None:
        dedup_key = [*USER_ITEM_KEY, "seq"]
        seen_df = not_before(self.tables.read("seen"), batch_df, "seq")
        ratings_df = materialize(
            batch_df.groupBy(dedup_key)
            .agg(*alias_expressions(rating="max(rating)"))
            .join(seen_df.withColumn("known", F.lit(True)), dedup_key, "left")
            .selectExpr(*dedup_key, "rating", "if(known, 0L, 1L) AS n_ratings")
        )
        self.tables.commit(
            label,
            add={
                "latest": _merge_upserts(ratings_df),
                "seen": ratings_df.filter("n_ratings = 1"),
            },
        )

    def result(self) -> DataFrame:
        return self.tables.read("latest")
