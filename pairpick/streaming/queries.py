"""Run each streaming job as a backfill by replaying a table from the data directory."""

from pyspark.sql import DataFrame, SparkSession

from pairpick.operators.cooccurrence import cooccurrence
from pairpick.schemas import (
    GUEST_BASKETS_SCHEMA,
    RATING_FEED_SCHEMA,
    UPLOADED_LINES_SCHEMA,
)
from pairpick.sources.scratch import save_table, scratch_path
from pairpick.sources.tables import load_table
from pairpick.streaming.ingest import LatestRatings, RatingLineIngest
