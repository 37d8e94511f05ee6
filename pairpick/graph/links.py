"""Iterative message passing over the ``source, target, weight`` edges of a graph."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from pairpick.functions.naming import alias_expressions
from pairpick.operators.skew import HotKeys
from pairpick.session import task_count, task_count_for_rows
from pairpick.sources.scratch import (
    IterationState,
    materialize,
    materialize_and_cleanup,
)

# Out-degree above which a node's edges are salted across several partitions.
HUB_LINKS = 20_000
# Degree above which a node does not propagate its label, as it would merge unrelated clusters.
RELAY_LINKS = 500
# monotonically_increasing_id() stores the partition id above this many low-order bits.
ROW_BITS = 33

SendMessages = Callable[[DataFrame], DataFrame]


def remap_ids(rows: DataFrame, id_mapping: DataFrame, *columns: str) -> DataFrame:
    """Replace the values in ``columns`` using a materialized two-column ``id_mapping``.

    Iterative jobs replace string ids with numeric ones, which join, sort and shuffle much faster.
    """
    result = rows
    for column in columns:
        joined = result.join(id_mapping.toDF(column, "translation"), column)
        result = joined.drop(column).withColumnRenamed("translation", column)
    return result.select(rows.columns)


def assign_node_numbers(nodes: DataFrame, links: DataFrame, hops: int = 2) -> DataFrame:
    """Materialize ``nodes`` with a ``number`` per ``node`` that co-locates neighbours.

    Each node is labelled with the minimum hash within ``hops`` hops. Nodes with the same label are
    numbered in one partition, which :func:`at_home` decodes from the number; skewed labels are
    salted. To the extent that the graph is clustered, values are then shuffled about once per node
    instead of once per edge. Labels affect only partitioning. ``links`` is read twice.
    """
    spark = nodes.sparkSession
    hashed_links = links.selectExpr(
        "xxhash64(source) AS source", "xxhash64(target) AS target"
    )

    def build_numbered_nodes() -> DataFrame:
        initial_aggs = alias_expressions(
            n_links="count(*)", label="least(source, min(target))"
        )
        labels = IterationState(
            hashed_links.groupBy("source").agg(*initial_aggs), total="sum(n_links)"
        )
        with sender(hashed_links.toDF("target", "source")) as send:
            for _ in range(hops - 1):
                messages = send(labels.rows.filter(f"n_links <= {RELAY_LINKS}"))
                candidate_labels = labels.rows.union(
                    messages.selectExpr("target", "0L", "label")
                )
                min_label_aggs = alias_expressions(
                    n_links="sum(n_links)", label="min(label)"
                )
                labels.advance(candidate_labels.groupBy("source").agg(*min_label_aggs))
        label_sizes = labels.rows.groupBy("label").agg(
            *alias_expressions(n_links="sum(n_links)")
        )
        hot_labels = HotKeys(label_sizes, ["label"], HUB_LINKS, counted_in="n_links")
        salted_labels = hot_labels.split(labels.rows, by=["source"])
        return (
            nodes.selectExpr("*", "xxhash64(node) AS source")
            .join(salted_labels, "source", "left")
            .selectExpr(*nodes.columns, "nvl(label, source) AS label", "piece")
            .repartition(
                task_count_for_rows(spark, labels.measures["total"] or 0),
                "label",
                "piece",
            )
            .sortWithinPartitions("label", "node")
            .selectExpr(*nodes.columns, "monotonically_increasing_id() AS number")
        )

    return materialize_and_cleanup(spark, build_numbered_nodes)


def at_home(rows: DataFrame, node: str, tasks: int, salt_expr: str = "0") -> DataFrame:
    """Repartition rows by the ``home`` partition that :func:`assign_node_numbers` gave ``node``.

    ``salt_expr`` offsets the partition id, spreading a hub over consecutive partitions.
    """
    partition_expr = (
        f"int(pmod(shiftright({node}, {ROW_BITS}) + {salt_expr}, {tasks})) AS home"
    )
    return rows.selectExpr("*", partition_expr).repartitionById(tasks, "home")


@contextmanager
def sender(
    links: DataFrame, hub_links: int = HUB_LINKS, homes: bool = False
) -> Iterator[SendMessages]:
    """Yield a function that joins a DataFrame of values per ``source`` to the edges.

    The edges are partitioned, sorted and cached once, so each call shuffles only the values. They
    are materialized first, so partitions lost with an executor are recomputed from that table. With
    ``homes``, source ids must come from :func:`assign_node_numbers`, and the edges of neighbouring
    nodes are co-located.
    """
    links = materialize(links)
    spark = links.sparkSession
    tasks = task_count_for_rows(spark, links.count()) if homes else task_count(spark)
    hubs = HotKeys(links, ["source"], hub_links)
    join_keys = ["source", "piece"] if hubs else ["source"]
    salt_expr = "piece" if hubs else "0"
    if hubs:
        links = hubs.split(links, by=["target"])
    if homes:
        links, join_keys = at_home(links, "source", tasks, salt_expr), [
            *join_keys,
            "home",
        ]
    else:
        links = links.repartition(tasks, *join_keys)
    links = links.sortWithinPartitions(join_keys)

    def send(values: DataFrame) -> DataFrame:
        values = hubs.copy(values) if hubs else values
        if not homes:
            return links.join(values, join_keys)
        return links.join(
            at_home(values, "source", tasks, salt_expr).hint("merge"), join_keys
        ).drop("home")

    try:
        links.persist().count()
        yield send
    finally:
        links.unpersist()
