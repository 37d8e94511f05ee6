"""Tests that a tile retains only the top item of each ranking."""

from pairpick.operators import scoring
from pairpick.operators.blocked_product import ScoreTerm
from tests.support import assert_rows_equal, make_feed_df, table, parse_rating_triples


def test_each_ranking_keeps_top_item_among_its_own_candidates(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(scoring, "task_count", lambda spark: 1)
    cells = [(item, "own", 5 - rank, rank) for rank, item in enumerate("abcd", 1)]
    matrix_df = table(spark, "item_a string, item_b string, cnt long, rank int", cells)
    sums = {
        f"score_{k}": ScoreTerm(f"if(rank <= {k}, cnt, 0)", "rating") for k in (1, 3)
    }
    sums |= {f"terms_{k}": ScoreTerm(f"if(rank <= {k}, 1, 0)", "1") for k in (1, 3)}
    rankings = {f"score_{k}": f"terms_{k}" for k in (1, 3)}
    ratings_df = make_feed_df(spark, parse_rating_triples("1,own,2 2,own,-0.125"))

    scored_df = scoring.score_candidates(
        matrix_df, ratings_df, best=1, sums=sums, rankings=rankings
    )
    unrated_df = scored_df.filter("rating IS NULL").select("user_id", "item_id")
    assert_rows_equal(unrated_df, [(1, "a"), (2, "a"), (2, "c")])
