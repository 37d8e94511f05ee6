"""Connected components of a similarity graph, each identified by its smallest node.

Edges are stored as ``node, parent``, where the parent is the smaller id. Each iteration repoints
every edge to its parent's smallest parent, and then runs union-find within each partition. This
refines the large-star and small-star steps of Kiveris et al. (2014). Duplicate clusters are shallow
and converge in two or three iterations; a chain takes logarithmically many. Edges are partitioned
by child, so the root of a large component never becomes a hot key.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairpick.functions.naming import alias_expressions
from pairpick.llm.tasks import Batches
from pairpick.operators.skew import lookup_join
from pairpick.session import task_count
from pairpick.sources.scratch import IterationState, materialize

FOREST_SCHEMA = "node long, parent long"
# Approximate number of edges that union-find keeps in memory at a time.
MAX_EDGES_PER_TASK = 1 << 20

Edges = tuple[np.ndarray, np.ndarray]


def _compress_paths(edges: list[Edges]) -> Edges:
    """Return edges that link each non-root node directly to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    return nodes[children], nodes[parents[children]]


def spanning_forest(
    edge_batches: Iterable[Edges], held_links: float = MAX_EDGES_PER_TASK
) -> Batches:
    """Reduce a task's edges to ``node, parent`` rows with the same connectivity."""
    buffer, count = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        count += len(edges[0])
        if count > held_links:
            buffer = [_compress_paths(buffer)]
            count = len(buffer[0][0])
            if 2 * count > held_links:
                yield pa.record_batch(list(buffer.pop()), ["node", "parent"])
                count = 0
    if count:
        yield pa.record_batch(list(_compress_paths(buffer)), ["node", "parent"])


def _flatten_partition(batches: Batches) -> Batches:
    edges = (
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )
    return spanning_forest(edges, held_links=np.inf)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with several parents, or a parent and children."""
    return (
        edges.selectExpr("node", "parent", "false AS has_children")
        .union(edges.selectExpr("parent", "NULL", "true"))
        .groupBy("node")
        .agg(
            *alias_expressions(
                low="min(parent)",
                high="max(parent)",
                has_children="bool_or(has_children)",
            )
        )
        .filter("low < high OR has_children AND low IS NOT NULL")
        .selectExpr("node AS parent", "low AS grandparent")
    )


def find_connected_components(forest: DataFrame) -> DataFrame:
    """Return ``node, component_id`` for every node except the smallest in each component."""
    edges = IterationState(forest)
    n_partitions = max(
        task_count(forest.sparkSession), edges.rows.count() // MAX_EDGES_PER_TASK
    )
    while (unconverged := materialize(_find_unconverged_nodes(edges.rows))).count():
        reparented = lookup_join(edges.rows, unconverged, ["parent"], ["node"], "left")
        reparented = reparented.selectExpr("node", "nvl(grandparent, parent) AS parent")
        edges.advance(
            reparented.repartition(n_partitions, "node").mapInArrow(
                _flatten_partition, FOREST_SCHEMA
            )
        )
    return edges.rows.distinct().toDF("node", "component_id")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component_id`` to each row, defaulting to its ``node`` for roots and isolated nodes."""
    joined = df.join(components, "node", "left")
    return joined.selectExpr(*df.columns, "nvl(component_id, node) AS component_id")
