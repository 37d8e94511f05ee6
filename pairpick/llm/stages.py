"""Pipeline stages that apply filtering and mixing results to the documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairpick.llm.mixing import Mix
from pairpick.session import task_count
from pairpick.sources.scratch import materialize


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one ``doc_id, document`` row per id, nesting all columns to avoid name collisions."""
    row_hash = F.xxhash64(
        F.struct(*(name for name in ("text", "source") if name in docs.columns))
    )
    rows = docs.select("doc_id", row_hash.alias("lot"), F.struct("*").alias("document"))
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("lot"))
    return (
        rows.withColumn("turn", row_number)
        .filter("turn = 1")
        .select("doc_id", "document")
    )


def filter_documents(docs: DataFrame, selected_ids: DataFrame) -> DataFrame:
    """Return all columns of the documents whose ``doc_id`` is in ``selected_ids``.

    Rows with a null id cannot match and are dropped. The result is deduplicated by id.
    """
    return (
        _deduplicate_by_id(docs)
        .join(selected_ids, "doc_id", "left_semi")
        .select("document.*")
    )


def apply_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return one row per occurrence of a document in ``mix``, in mix order.

    Each partition covers an equal range of token offsets. The partition id is computed from the
    offset, which avoids a range-partitioning sampling pass over the texts.
    """
    occurrences = materialize(mix.stream.select("doc_id", "offset"))
    n_partitions = task_count(docs.sparkSession)
    tokens_per_partition = (
        occurrences.agg(F.max("offset")).first()[0] or 0
    ) // n_partitions + 1
    return (
        _deduplicate_by_id(docs)
        .join(occurrences, "doc_id")
        .repartitionById(
            n_partitions, F.expr(f"int(offset div {tokens_per_partition})")
        )
        .sortWithinPartitions("offset")
        .select("document.*")
    )
