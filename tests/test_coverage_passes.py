"""Test that the coverage report scores each user once, regardless of catalog size."""

from pairpick.analytics import evaluation
from pairpick.plans.recommend import own_candidates
from tests.support import assert_rows_equal, make_feed_df, table, parse_rating_triples


def test_scores_are_computed_once_when_catalog_is_not_broadcast(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    scored_row_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            scored_row_count.add(len(batch))
            yield batch

    def own_candidates_spy(*args, **kwargs):
        candidates_df = own_candidates(*args, **kwargs)
        return candidates_df.mapInArrow(count_rows, candidates_df.schema)

    monkeypatch.setattr(evaluation, "own_candidates", own_candidates_spy)
    catalog_df = table(
        session, "item_id string, category string", [("a", "toys"), ("b", "toys")]
    )
    ratings_df = make_feed_df(session, parse_rating_triples("1,a,4 1,b,2 2,a,3"))
    assert_rows_equal(
        evaluation.recommendation_coverage(ratings_df, catalog_df),
        [("toys", 2, 1, 1, 0.5)],
    )
    assert scored_row_count.value == 4
