from pairpick.llm import language_model
from pairpick.llm.tasks import sum_over_tasks


def test_training_partitions_are_capped_at_core_count(spark, monkeypatch):
    session = spark.newSession()
    n_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    session.conf.set("spark.sql.shuffle.partitions", 3 * n_cores)

    def sum_over_tasks_spy(df, *args):
        partition_counts.append(df.rdd.getNumPartitions())
        return sum_over_tasks(df, *args)

    monkeypatch.setattr(language_model, "sum_over_tasks", sum_over_tasks_spy)
    docs_df = session.range(100, numPartitions=2 * n_cores).selectExpr(
        "id AS doc_id", "'a b' AS text"
    )
    assert language_model.train_language_model(docs_df, averagings=1).n_tokens == 300
    assert partition_counts == [n_cores]
