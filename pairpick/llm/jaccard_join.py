"""Exact Jaccard similarity self-join of word shingle sets using prefix trees.

:mod:`shingle_index` applies a global ordering and groups the sets so that matching sets share a
group. Each group's sets are indexed in a trie and probed against it. A group too large for one task
is split into tiles without dropping any members or matches.

Shingles are compared by a 56-bit hash, so for two sets of a thousand shingles, the probability that
a collision miscounts their overlap by one is about 1e-11.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.functions.naming import alias_expressions
from pairpick.functions.vectors import array_expr
from pairpick.llm import ragged
from pairpick.llm.components import (
    FOREST_SCHEMA,
    find_connected_components,
    spanning_forest,
    with_component,
)
from pairpick.llm.prefix_tree import PrefixTree
from pairpick.llm.shingle_index import (
    IDENTITY,
    describe_sets,
    filter_candidate_sets,
    build_prefix_index,
)
from pairpick.llm.tasks import Batches, select_ids_and_texts, map_groups
from pairpick.llm.tiles import TILE_KEYS, assign_probe_tiles
from pairpick.operators.skew import lookup_join
from pairpick.sources.scratch import materialize, materialize_and_cleanup

# Approximate capacity of one trie: total shingles, or set count for small sets.
TRIE_SHINGLES = 1 << 20
TRIE_SETS = 128
# Multiplier on sets per trie when every trie must be searched, to reduce replication.
TILE_FACTOR = 4
# Number of hub nodes in an oversized group. Hubs are replicated to all of the group's tries.
N_HUBS = 8


class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ASCII letters are lowercased. A text with fewer than ``width`` words is a single shingle. A text
    that is null or has no words has an empty set and matches nothing. The threshold is inclusive.
    Results are keyed by document id, so rows with a null id are dropped, and rows that share an id
    are deduplicated to the one with the largest set. Empty input returns empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        trie_sets: int = TRIE_SETS,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        texts = select_ids_and_texts(docs).filter("doc_id IS NOT NULL")
        self._documents = materialize(describe_sets(texts, width))
        self._nodes = materialize(
            self._documents.filter("n_shingles > 0")
            .groupBy(IDENTITY)
            .agg(*alias_expressions(node="min(doc_id)", copies="count(*)"))
        )
        candidates = materialize(
            filter_candidate_sets(texts, self._nodes, width, self._threshold)
        )
        self._sets = materialize(
            build_prefix_index(texts, candidates, width, self._threshold)
        )
        self._trie_sets = trie_sets
        self._members = materialize(self._group_members())

    def _group_members(self) -> DataFrame:
        """Return ``group, node, n_shingles, n_tries, is_hub`` for groups with more than one set.

        Each group is hashed into ``N_HUBS`` buckets, and the smallest node in each is a hub.
        """
        members = self._sets.selectExpr(
            "explode(groups) AS group", "node", "n_shingles"
        )
        hubs = array_expr(
            lambda n: f"min(if(pmod(hash(node), {N_HUBS}) = {n}, node, NULL))", N_HUBS
        )
        n_tries = f"ceil(sum({_tile_weight_expr(self._trie_sets)}) / {TRIE_SHINGLES})"
        groups = members.groupBy("group").agg(
            *alias_expressions(n_sets="count(*)", n_tries=n_tries, hubs=hubs)
        )
        groups = materialize(groups.filter("n_sets > 1"))
        return lookup_join(
            members, groups, ["group"], ["node"], counted_in="n_sets"
        ).selectExpr(
            *members.columns, "n_tries", "array_contains(hubs, node) IS TRUE AS is_hub"
        )

    def _search(
        self, tiles: DataFrame, process_tiles: Callable, schema: str
    ) -> DataFrame:
        with_sets = tiles.join(self._sets.drop("groups"), "node")
        return map_groups(
            with_sets, TILE_KEYS, partial(process_tiles, self._threshold), schema
        )

    def _probe_tiles(self, members: DataFrame) -> DataFrame:
        weight = F.expr(_tile_weight_expr(TILE_FACTOR * self._trie_sets))
        return assign_probe_tiles(members.withColumn("weight", weight), TRIE_SHINGLES)

    def membership(self) -> DataFrame:
        """Return ``doc_id, n_shingles, node``; ``node`` is the smallest id with the same set."""
        return self._per_document(self._nodes, "node")

    def _per_document(self, nodes: DataFrame, column_name: str) -> DataFrame:
        non_empty_docs = self._documents.filter("n_shingles > 0")
        joined = lookup_join(
            non_empty_docs, nodes, IDENTITY, ["doc_id"], counted_in="copies"
        )
        empty_docs = self._documents.filter("n_shingles = 0").select(
            "doc_id", "n_shingles", "doc_id"
        )
        return joined.select("doc_id", "n_shingles", column_name).union(empty_docs)

    def links(self) -> DataFrame:
        """Return ``node_a, node_b, similarity`` for each matching pair of distinct sets.

        ``node_a`` is the smaller id. A cluster of n near-duplicates produces up to n^2 / 2 pairs;
        :meth:`components` avoids enumerating them.
        """
        tiles = self._probe_tiles(self._members.withColumn("probes", F.lit(True)))
        return self._search(
            tiles, _find_tile_edges, "node_a long, node_b long, similarity double"
        ).distinct()

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id``, labelling components by their smallest id.

        The first pass assigns each set in an oversized group to one of the group's tries. Hubs are
        replicated to every trie, which connects a dense cluster of near-duplicates in linear time.
        Further edges within that cluster are redundant, so the second pass probes only the sets
        outside it against the whole group.
        """
        trie_ids = "if(is_hub, sequence(0L, n_tries - 1), array(pmod(xxhash64(node), n_tries)))"
        assignments = self._members.selectExpr(
            "group", "0L", f"explode({trie_ids})", "node"
        )
        initial_tiles = assignments.toDF(*TILE_KEYS, "node").selectExpr(
            "*", "true AS probes", "true AS indexed"
        )
        forest = materialize(
            self._search(
                initial_tiles, _build_tile_forests, f"{FOREST_SCHEMA}, group long"
            )
        )

        oversized = self._members.filter("n_tries > 1")
        if oversized.count():
            tiles = self._probe_tiles(materialize(_mark_probes(oversized, forest)))
            forest = forest.union(
                self._search(tiles, _build_tile_forests, f"{FOREST_SCHEMA}, group long")
            )
        nodes = with_component(
            self._nodes, find_connected_components(forest.drop("group"))
        )
        return self._per_document(materialize(nodes), "component_id")


def _tile_weight_expr(sets_per_trie: int) -> str:
    return f"greatest(n_shingles, {TRIE_SHINGLES // sets_per_trie})"


def _mark_probes(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Add a ``probes`` flag for members outside their group's largest tree in ``forest``."""
    min_parents = forest.groupBy("group", "node").agg(
        *alias_expressions(parent="min(parent)")
    )
    with_roots = materialize(
        members.join(min_parents, ["group", "node"], "left").selectExpr(
            *members.columns, "nvl(parent, node) AS root"
        )
    )
    largest_trees = (
        with_roots.groupBy("group", "root")
        .count()
        .groupBy("group")
        .agg(*alias_expressions(largest="max_by(root, count)", n_sets="sum(count)"))
    )
    joined = lookup_join(
        with_roots, materialize(largest_trees), ["group"], ["node"], counted_in="n_sets"
    )
    return joined.selectExpr(*members.columns, "root != largest AS probes")


def _find_tile_matches(
    threshold: Fraction, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the indexed nodes, probe nodes and similarities of all matches in a tile."""
    nodes = tile["node"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    sets = ragged.split(*ragged.from_binary(tile["tokens"], np.uint64))
    indexed, probes = (np.flatnonzero(tile[role]) for role in ("indexed", "probes"))
    if len(indexed):
        tree = PrefixTree([sets[n] for n in indexed], sizes[indexed])
        matches = tree.search([sets[n] for n in probes], sizes[probes], threshold)
        for indexed_row, probe_rows, overlaps in matches:
            indexed_row = indexed[indexed_row]
            probe_rows = probes[probe_rows]
            similarities = overlaps / (
                sizes[indexed_row] + sizes[probe_rows] - overlaps
            )
            yield np.full(len(probe_rows), nodes[indexed_row]), nodes[
                probe_rows
            ], similarities


def _build_tile_forests(threshold: Fraction, tiles: Batches) -> Batches:
    """Link each node to the smallest node in its connected component within the tile."""
    for tile in tiles:
        for edges in spanning_forest(
            match[:2] for match in _find_tile_matches(threshold, tile)
        ):
            yield edges.append_column("group", pa.repeat(tile["group"][0], len(edges)))


def _find_tile_edges(threshold: Fraction, tiles: Batches) -> Batches:
    for tile in tiles:
        if matches := list(_find_tile_matches(threshold, tile)):
            left, right, similarities = map(np.concatenate, zip(*matches))
            edges = pa.record_batch(
                {"node_a": left, "node_b": right, "similarity": similarities}
            )
            yield edges.filter(left < right)


def near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Materialize :meth:`JaccardJoin.components` and clean up the join's intermediate tables."""
    return materialize_and_cleanup(
        docs.sparkSession, lambda: JaccardJoin(docs, width, threshold).components()
    )
