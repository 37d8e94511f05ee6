"""Near-duplicate embedding detection with sorted random-projection LSH (after Charikar, 2002).

Each pass sorts the vectors of a label by an LSH key made from the signs of 63 random projections.
Similar vectors tend to share a long key prefix, so each is compared only with a sliding window of
the vectors that follow it. Pairs that meet the exact cosine threshold in any pass are merged into
connected components.

When the vectors of a label cluster around one direction, a bucket of keys with the same prefix can
be much larger than the window. These buckets are also compared in tiles, so a pair that shares the
prefix in any pass ends up in one component regardless of how dense its label is.

A window cannot cover all neighbours of a vector that has thousands, so the edges within each
component are then counted exactly. Vectors within half the threshold angle of their component's
centroid form its core. By the triangle inequality they all match each other, so they only need to
be counted. The rest are compared with the whole component, in tiles. Pairs are never shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.llm import ragged
from pairpick.llm.components import (
    FOREST_SCHEMA,
    Edges,
    find_connected_components,
    spanning_forest,
    with_component,
)
from pairpick.llm.tasks import Batches, map_groups, pieces
from pairpick.llm.tiles import TILE_KEYS, assign_probe_tiles
from pairpick.operators.ordering import with_global_row_number
from pairpick.operators.skew import get_max_and_total_row_counts, lookup_join
from pairpick.sources.scratch import materialize, materialize_and_cleanup

KEY_BITS = 63
WINDOW = 64
MIN_PASSES = 6
# Each pass shuffles the vectors once, so limit how many passes run in one job.
PASSES_PER_JOB = 8
# Sentinel pass index for a bucket that covers an entire label.
WHOLE_LABEL = -1
# Number of windows in each block that a task processes.
BLOCK_WINDOWS = 8
# Approximate limits for each side of a tile: total elements, or vector count for short vectors.
# Tiles are large because a vector is shuffled once for each tile that it belongs to.
TILE_NUMBERS = 1 << 21
TILE_VECTORS = 1 << 13
# Number of a tile's cosine similarities that a task keeps in memory at a time.
HELD_COSINES = 1 << 19
# Prevents rounding error from including a vector that lies just outside a component's core.
CORE_MARGIN = 1e-9

COMPARABLE = """label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> nvl(abs(x) < double('inf'), false))"""


def _bit_collision_probability(threshold: float) -> float:
    """Return the probability that a pair at ``threshold`` agrees on a given LSH key bit."""
    return 1 - math.acos(min(threshold, 0.999)) / math.pi


def estimate_required_passes(
    n_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes needed to reach ``recall`` at ``threshold`` among ``n_vectors``.

    For evenly distributed vectors, a pair falls within one window once it agrees on the first
    log2(n / window) bits, and it agrees on each bit with probability 1 - angle / pi.
    """
    bits = math.log2(max(n_vectors / window, 2))
    recall_per_pass = _bit_collision_probability(threshold) ** bits
    return max(
        MIN_PASSES, math.ceil(math.log(1 - recall) / math.log(1 - recall_per_pass))
    )


def prefix_bits(n_passes: int, threshold: float, recall: float) -> int:
    """Return the longest prefix length that meets ``recall`` at ``threshold`` in ``n_passes``."""
    collision_prob = _bit_collision_probability(threshold)
    return max(
        n
        for n in range(KEY_BITS + 1)
        if (1 - collision_prob**n) ** n_passes <= 1 - recall
    )


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalise vectors of equal dimension into float64 rows, scaling to avoid overflow."""
    matrix = ragged.from_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.square(matrix).sum(axis=1, keepdims=True))


def _split_by_dimension(batches: Batches) -> Batches:
    for batch in pieces(batches, column="embedding"):
        dimensions = batch["embedding"].value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            yield batch.filter(dimensions == dimension)


def _compute_lsh_keys(passes: range, seed: int, batches: Batches) -> Batches:
    for batch in _split_by_dimension(batches):
        vectors = _normalise_vectors(batch["embedding"])
        for pass_id in passes:
            hyperplanes = np.random.default_rng([seed, pass_id]).normal(
                size=(vectors.shape[1], KEY_BITS)
            )
            keys = (vectors @ hyperplanes > 0) @ (1 << np.arange(KEY_BITS))
            columns = [batch["node"], batch["scope"], np.full(len(keys), pass_id), keys]
            yield pa.record_batch(columns, ["node", "scope", "turn", "key"])


def _keys(points: DataFrame, passes: range, seed: int) -> DataFrame:
    return points.select("node", "scope", "embedding").mapInArrow(
        partial(_compute_lsh_keys, passes, seed),
        "node long, scope long, turn long, key long",
    )


def _find_window_edges(
    threshold: float, window: int, blocks: Batches
) -> Iterator[Edges]:
    for block in blocks:
        block = block.sort_by("position")
        starts = ragged.run_starts(block["turn"].to_numpy(), block["scope"].to_numpy())
        for start, stop in pairwise([*starts, len(block)]):
            nodes = block["node"][start:stop].to_numpy()
            vectors = _normalise_vectors(block["embedding"][start:stop])
            for offset in range(0, len(nodes) - 1, window):
                cosines = (
                    vectors[offset : offset + window]
                    @ vectors[offset : offset + 2 * window].T
                )
                left, right = np.nonzero(cosines >= threshold)
                in_window = (left < right) & (right <= left + window)
                yield nodes[offset + left[in_window]], nodes[offset + right[in_window]]


def _link_neighbours(
    points: DataFrame, keys: DataFrame, threshold: float, window: int
) -> DataFrame:
    """Return a spanning forest of the window matches for the passes in the materialized ``keys``.

    Only the keys are sorted. The sorted rows are then split into blocks, and the first window of
    each block is replicated to the previous block, so no pair is lost at a boundary.
    """
    sorted_keys = with_global_row_number(
        keys, ["turn", "scope", "key", "node"], "position"
    )
    block_size = BLOCK_WINDOWS * window
    blocks = f"array_distinct(array(position div {block_size}, (position - {window}) div {block_size}))"
    with_embeddings = sorted_keys.drop("key").join(
        points.select("node", "embedding"), "node"
    )
    return map_groups(
        with_embeddings.selectExpr("*", f"explode({blocks}) AS block"),
        ["block"],
        lambda batches: spanning_forest(_find_window_edges(threshold, window, batches)),
        FOREST_SCHEMA,
    )


def _tile_weight(length_expr: str) -> str:
    return f"greatest({length_expr}, {TILE_NUMBERS // TILE_VECTORS}) AS weight"


def _find_tile_edges(threshold: float, tiles: Batches) -> Iterator[Edges]:
    """Yield edges between distinct components wherever a probe matches an indexed point."""
    for tile in tiles:
        probes = tile.filter(tile["probes"])
        indexed = tile.filter(tile["indexed"])
        if len(probes) and len(indexed):
            probe_vectors = _normalise_vectors(probes["embedding"])
            indexed_vectors = _normalise_vectors(indexed["embedding"])
            probe_components = probes["component_id"].to_numpy()
            indexed_components = indexed["component_id"].to_numpy()
            step = max(HELD_COSINES // len(indexed), 1)
            for offset in range(0, len(probes), step):
                matches = np.flatnonzero(
                    probe_vectors[offset : offset + step] @ indexed_vectors.T
                    >= threshold
                )
                rows, columns = np.divmod(matches, len(indexed))
                cross_component = (
                    probe_components[offset + rows] != indexed_components[columns]
                )
                if cross_component.any():
                    yield probe_components[
                        offset + rows[cross_component]
                    ], indexed_components[columns[cross_component]]


def _find_oversized_buckets(
    points: DataFrame, keys: DataFrame, window: int, bits: int
) -> DataFrame:
    """Materialize ``job, group, node, weight, probes`` rows for buckets larger than the window.

    A bucket holds the keys of one pass and label that share their first ``bits``. Its largest
    component is already connected, so only the other points are probes, which avoids all-pairs
    comparison of a dense cluster. If a label's buckets contain more candidate pairs than the label
    itself, the entire label is treated as one bucket.
    """
    bucket_keys = ["scope", "turn", "prefix"]
    prefixes = keys.withColumn("prefix", F.shiftright("key", KEY_BITS - bits)).select(
        "node", *bucket_keys
    )
    label_buckets = points.selectExpr("node", "scope", f"{WHOLE_LABEL}L", "0L")
    weights = points.selectExpr("node", "component_id", _tile_weight("size(embedding)"))
    members = materialize(prefixes.union(label_buckets).join(weights, "node"))
    buckets = materialize(
        members.groupBy(*bucket_keys, "component_id")
        .agg(*alias_expressions(n="count(*)"))
        .groupBy(bucket_keys)
        .agg(
            *alias_expressions(
                n_members="sum(n)", largest="max(struct(n, component_id))"
            )
        )
        .filter(f"n_members > greatest({window + 1}, largest.n)")
        .withColumn("group", F.monotonically_increasing_id())
    )

    is_whole_label = f"(turn = {WHOLE_LABEL})"
    n_pairs = "double(n_members) * (n_members - largest.n)"
    strategy_exprs = alias_expressions(
        take_whole=f"sum(if({is_whole_label}, -1, 1) * {n_pairs}) >= 0"
    )
    strategies = materialize(buckets.groupBy("scope").agg(*strategy_exprs))
    selected_buckets = lookup_join(buckets, strategies, ["scope"], ["group"]).filter(
        f"take_whole = {is_whole_label}"
    )
    return materialize(
        lookup_join(
            members,
            materialize(selected_buckets),
            bucket_keys,
            ["node"],
            counted_in="n_members",
        ).selectExpr(
            f"greatest(turn, 0) div {PASSES_PER_JOB} AS job",
            "group",
            "node",
            "weight",
            "component_id != largest.component_id AS probes",
        )
    )


def _link_within_buckets(
    points: DataFrame, buckets: DataFrame, threshold: float
) -> DataFrame:
    """Return a spanning forest over the components of ``points`` that match within a bucket."""
    point_data = points.select("node", "component_id", "embedding")
    return map_groups(
        assign_probe_tiles(buckets, TILE_NUMBERS).join(point_data, "node"),
        TILE_KEYS,
        lambda batches: spanning_forest(_find_tile_edges(threshold, batches)),
        FOREST_SCHEMA,
    )


def _union_sequentially(forests: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: materialize(acc).union(df), forests)


def _build_components(
    points: DataFrame, threshold: float, window: int, recall: float, seed: int
) -> DataFrame:
    """Materialize ``node, component_id`` rows from window matches and oversized-bucket matches."""
    n_passes = estimate_required_passes(
        get_max_and_total_row_counts(points, ["scope"])[0], threshold, window, recall
    )
    jobs = [
        range(n_passes)[n : n + PASSES_PER_JOB]
        for n in range(0, n_passes, PASSES_PER_JOB)
    ]
    keys = [materialize(_keys(points, passes, seed)) for passes in jobs]
    window_forests = (
        _link_neighbours(points, job_keys, threshold, window) for job_keys in keys
    )
    components = materialize(
        find_connected_components(_union_sequentially(window_forests))
    )

    clustered = with_component(points, components)
    bits = prefix_bits(n_passes, threshold, recall)
    buckets = _find_oversized_buckets(
        clustered, reduce(DataFrame.union, keys), window, bits
    )
    bucket_forests = (
        _link_within_buckets(clustered, buckets.filter(f"job = {n}"), threshold)
        for n in range(len(jobs))
    )
    missed_edges = materialize(_union_sequentially(bucket_forests))
    if not missed_edges.count():
        return components
    return materialize(find_connected_components(missed_edges.union(components)))


def _mark_cores(points: DataFrame, threshold: float) -> DataFrame:
    """Return ``group, node, copies, length, in_core`` for points in non-singleton components."""
    centroids = materialize(
        points.selectExpr("group", "posexplode(embedding) AS (axis, x)")
        .groupBy("group", "axis")
        .agg(*alias_expressions(x="avg(x)"))
        .groupBy("group")
        .agg(*alias_expressions(centre="sort_array(collect_list(struct(axis, x))).x"))
    )
    core_threshold = math.cos(math.acos(threshold) / 2) + CORE_MARGIN

    def flag_core_points(batches: Batches) -> Batches:
        for batch in _split_by_dimension(batches):
            with np.errstate(invalid="ignore"):
                cosines = (
                    _normalise_vectors(batch["embedding"])
                    * _normalise_vectors(batch["centre"])
                ).sum(axis=1)
            in_core = pa.array(cosines >= core_threshold)
            output = batch.select(["group", "node", "copies", "length"])
            yield output.append_column("in_core", in_core)

    with_length = points.withColumn("length", F.size("embedding"))
    return lookup_join(with_length, centroids, ["group"], ["node"]).mapInArrow(
        flag_core_points,
        "group long, node long, copies long, length int, in_core boolean",
    )


def _count_matches(
    threshold: float, probes: pa.RecordBatch, indexed: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """For each probe and indexed point, count matches on the other side, including duplicates."""
    probe_vectors = _normalise_vectors(probes["embedding"])
    indexed_vectors = _normalise_vectors(indexed["embedding"])
    nodes = probes["node"].to_numpy()
    copies = probes["copies"].to_numpy()
    probe_counts = np.zeros(len(probes), np.int64)
    indexed_counts = np.zeros(len(indexed), np.int64)
    step = max(HELD_COSINES // len(indexed), 1)
    for offset in range(0, len(probes), step):
        rows = slice(offset, offset + step)
        is_match = probe_vectors[rows] @ indexed_vectors.T >= threshold
        is_match |= nodes[rows, None] == indexed["node"].to_numpy()
        probe_counts[rows] = is_match @ indexed["copies"].to_numpy()
        indexed_counts += np.einsum("i,ij->j", copies[rows], is_match)
    return probe_counts, indexed_counts


def _count_matches_in_tiles(threshold: float, tiles: Batches) -> Batches:
    """Count all matches for each probe, and only the matching probes for each core point."""
    for tile in tiles:
        probes = tile.filter(tile["probes"])
        indexed = tile.filter(tile["indexed"])
        if len(probes) and len(indexed):
            probe_counts, indexed_counts = _count_matches(threshold, probes, indexed)
            yield pa.record_batch({"node": probes["node"], "n_close": probe_counts})
            counts_batch = pa.record_batch(
                {"node": indexed["node"], "n_close": indexed_counts}
            )
            yield counts_batch.filter(indexed["in_core"])


def _count_neighbours(
    points: DataFrame, components: DataFrame, threshold: float
) -> DataFrame:
    """Return ``node, n_close``: each point's matches in its component, including its own copies."""
    members = components.union(
        components.select("component_id", "component_id").distinct()
    )
    clustered = materialize(points.join(members.toDF("node", "group"), "node"))
    flagged = materialize(_mark_cores(clustered, threshold))

    core_points = flagged.filter("in_core")
    core_sizes = materialize(
        core_points.groupBy("group").agg(*alias_expressions(n_close="sum(copies)"))
    )
    core_counts = lookup_join(core_points, core_sizes, ["group"], ["node"]).select(
        "node", "n_close"
    )

    tile_inputs = flagged.selectExpr(
        "group", "node", _tile_weight("length"), "NOT in_core AS probes"
    )
    point_data = flagged.drop("group", "length").join(
        clustered.select("node", "embedding"), "node"
    )
    tiles = assign_probe_tiles(tile_inputs, TILE_NUMBERS).join(point_data, "node")
    count_matches = partial(_count_matches_in_tiles, threshold)
    tile_counts = map_groups(tiles, TILE_KEYS, count_matches, "node long, n_close long")
    return (
        core_counts.union(tile_counts)
        .groupBy("node")
        .agg(*alias_expressions(n_close="sum(n_close)"))
    )


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    window: int = WINDOW,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Find near-duplicate vectors among ``vec_id, embedding, label`` rows.

    Returns ``vec_id, n_links, component_id, kept``. The smallest id in each component is kept.

    Vectors with the same label and dimension match if their cosine similarity is at least
    ``threshold``, with no false positives. The number of passes grows with the largest label, so an
    isolated pair exactly at the threshold is found with probability at least ``recall``, regardless
    of how the label's vectors are distributed. Recall is higher for closer pairs and larger
    clusters, and exact duplicates are always found.

    A vector matches nothing if its label is null, or if it is null, empty, all zeros, or contains a
    null or non-finite value. Rows with a null id are dropped, and rows that share an id are
    deduplicated to the greatest vector. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")

    def find_duplicates() -> DataFrame:
        scope = f"if({COMPARABLE}, xxhash64(label, size(embedding)), NULL) AS scope"
        vectors = materialize(
            embeddings.selectExpr("bigint(vec_id) AS vec_id", scope, "embedding")
            .filter("vec_id IS NOT NULL")
            .groupBy("vec_id")
            .agg(*alias_expressions(chosen="max(struct(scope, embedding))"))
            .select("vec_id", "chosen.*")
        )
        points = materialize(
            vectors.filter("scope IS NOT NULL")
            .groupBy("scope", "embedding")
            .agg(*alias_expressions(node="min(vec_id)", copies="count(*)"))
        )
        components = _build_components(points, threshold, window, recall, seed)
        counts = _count_neighbours(points, components, threshold)
        point_results = materialize(
            with_component(points, components).join(counts, "node", "left")
        )
        return lookup_join(
            vectors, point_results, ["scope", "embedding"], ["vec_id"], "left"
        ).selectExpr(
            "vec_id",
            "coalesce(n_close, copies, 1) - 1 AS n_links",
            "nvl(component_id, vec_id) AS component_id",
        )

    result = materialize_and_cleanup(embeddings.sparkSession, find_duplicates)
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
