"""Test that more order-line pairs increase the task count rather than the task size."""

from pairpick import session
from pairpick.analytics import similarity
from pairpick.sources.scratch import materialize
from tests.support import assert_rows_equal, table


def test_task_count_scales_with_pair_count(spark, monkeypatch):
    default_tasks = session.task_count(spark)
    task_counts = []

    def materialize_spy(df):
        task_counts.append(session.task_count(spark))
        return materialize(df)

    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(similarity, "materialize", materialize_spy)
    rows = [(order, item) for order in range(default_tasks) for item in (1, 2)]
    result_df = similarity.bought_together(
        table(spark, "order_id long, item_id long", rows)
    )
    assert_rows_equal(
        result_df, [(1, 1, 2, default_tasks, 1.0), (2, 1, 1, default_tasks, 1.0)]
    )
    assert (
        task_counts == [2 * default_tasks, 4 * default_tasks]
        and session.task_count(spark) == default_tasks
    )
