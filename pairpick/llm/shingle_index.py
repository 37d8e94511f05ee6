"""Build the globally ordered shingle sets that the Jaccard join indexes in its tries.

Three exact steps each reduce the work for the next:

1. Deduplicate documents with identical sets into a single node.
2. Prune sets with too many unshared shingles to meet the similarity threshold. In a typical
   corpus this removes most sets.
3. Count shingle frequencies in the remaining sets and sort each set by ascending frequency.

Shingles are combined map-side and shuffled as packed arrays, one per hash range. Even a shingle
shared by a third of the corpus therefore costs only one entry per block of documents.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairpick.llm import ragged
from pairpick.llm.tasks import PIECE_BYTES, Batches, map_groups, pieces
from pairpick.llm.words import shingle_sets
from pairpick.session import task_count
from pairpick.sources.scratch import materialize

# Approximate number of shingles a task holds in memory at a time.
BLOCK_SHINGLES = 1 << 19
# Broadcast the ids of up to this many candidate sets. Above this limit, the texts are shuffled.
BROADCAST_SETS = 1_000_000
# Step 2 scans a fraction of the hash range equal to 1 - threshold plus this margin.
SPARE_SHARE = Fraction(1, 5)
# Sentinel owner for a shingle that occurs in multiple sets.
SHARED = 0
# A sortable token has the shingle's frequency level in its top byte and hash bits in the rest.
LEVEL_SHIFT = np.uint64(56)
LEVELS_PER_DOUBLING = 4
# A set is identified by its size and a 128-bit hash, whose first half serves as a compact key.
IDENTITY = ["n_shingles", "fingerprint", "checksum"]


def _fingerprint_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened shingles and the ``IDENTITY`` values of each text's set."""
    shingles, sizes = shingle_sets(texts, width)
    digests = b"".join(map(xxhash.xxh3_128_digest, ragged.split(shingles, sizes)))
    return shingles, sizes, *np.frombuffer(digests, np.int64).reshape(-1, 2).T


def _choose_block_count(rows: DataFrame, n_shingles: float) -> int:
    return max(task_count(rows.sparkSession), int(n_shingles / BLOCK_SHINGLES))


def _pack_by_hash_range(
    hashes: np.ndarray, span: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack ``columns`` into one row per hash range of width ``span``. Hashes must be sorted."""
    buckets = (hashes // np.uint64(min(span, 2**64 - 1))).view(np.int64)
    starts = ragged.run_starts(buckets)
    lengths = np.diff(starts, append=len(hashes))
    packed = {
        name: ragged.to_binary(values, lengths) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[starts], **packed})


def describe_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and the ``IDENTITY`` columns, keeping the largest set for duplicate ids."""

    def hash_sets(batches: Batches) -> Batches:
        for chunk in pieces(batches):
            _, *identity = _fingerprint_shingle_sets(chunk["text"], width)
            yield pa.record_batch([chunk["doc_id"], *identity], ["doc_id", *IDENTITY])

    rows = texts.mapInArrow(
        hash_sets, ", ".join(f"{name} long" for name in ["doc_id", *IDENTITY])
    )
    largest = rows.groupBy("doc_id").agg(F.max(F.struct(IDENTITY)).alias("identity"))
    return largest.select("doc_id", "identity.*")


def _find_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and the owner of each, or ``SHARED`` if it has many."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    is_shared = (shingles[1:] == shingles[:-1]) & (owners[1:] != owners[:-1])
    starts = ragged.run_starts(shingles)
    distinct = shingles[starts]
    resolved_owners = owners[starts]
    resolved_owners[np.searchsorted(distinct, shingles[1:][is_shared])] = SHARED
    return distinct, resolved_owners


def _emit_shingle_owners(
    width: int, highest: int, span: int, batches: Batches
) -> Batches:
    """Yield shingle hashes up to ``highest`` with their owners, packed by hash range.

    Hashes are truncated to 32 bits within a range. A collision only undercounts unshared shingles.
    """
    for chunk in pieces(batches, 4 * PIECE_BYTES):
        shingles, sizes, fingerprints, _ = _fingerprint_shingle_sets(
            chunk["text"], width
        )
        in_range = shingles <= np.uint64(highest)
        distinct, owners = _find_shingle_owners(
            shingles[in_range], fingerprints.repeat(sizes)[in_range]
        )
        yield _pack_by_hash_range(
            distinct, span, shingles=distinct.astype(np.uint32), owners=owners
        )


def _count_unshared_shingles(span: int, buckets: Batches) -> Batches:
    """Count each set's unshared shingles per bucket and pack the counts by fingerprint range."""
    for bucket in buckets:
        shingles, _ = ragged.from_binary(bucket["shingles"], np.uint32)
        _, owners = _find_shingle_owners(
            shingles, ragged.from_binary(bucket["owners"], np.uint64)[0]
        )
        owners, counts = np.unique(owners[owners != SHARED], return_counts=True)
        yield _pack_by_hash_range(
            owners, span, owners=owners, counts=counts.astype(np.uint32)
        )


def _sum_unshared_counts(buckets: Batches) -> Batches:
    for bucket in buckets:
        owners, _ = ragged.from_binary(bucket["owners"], np.int64)
        owners, inverse = np.unique(owners, return_inverse=True)
        totals = np.bincount(
            inverse, ragged.from_binary(bucket["counts"], np.uint32)[0]
        )
        yield pa.record_batch(
            {"fingerprint": owners, "n_private": totals.astype(np.int64)}
        )


def filter_candidate_sets(
    texts: DataFrame, nodes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Drop the ``node, IDENTITY`` rows that provably cannot match any other set.

    A matching set shares at least a ``threshold`` fraction of its shingles. Unshared shingles are
    counted across all documents, but only in the lower part of the hash range. This may undercount
    them, leaving extra candidates in the join, but never overcounts.
    """
    scan_fraction = min(1 - threshold + SPARE_SHARE, 1)
    max_hash = int(scan_fraction * (2**64 - 1))
    n_buckets = _choose_block_count(
        texts, scan_fraction * (nodes.agg(F.sum("n_shingles")).first()[0] or 0)
    )
    shingle_owners = texts.select("text").mapInArrow(
        partial(_emit_shingle_owners, width, max_hash, max_hash // n_buckets + 1),
        "bucket long, shingles binary, owners binary",
    )
    counts = map_groups(
        shingle_owners,
        ["bucket"],
        partial(_count_unshared_shingles, 2**64 // n_buckets + 1),
        "bucket long, owners binary, counts binary",
    )
    unshared = map_groups(
        counts, ["bucket"], _sum_unshared_counts, "fingerprint long, n_private long"
    )
    numerator, denominator = threshold.as_integer_ratio()
    is_candidate = f"{denominator} * (n_shingles - zeroifnull(n_private)) >= {numerator} * n_shingles"
    return (
        nodes.join(unshared, "fingerprint", "left")
        .filter(is_candidate)
        .select(nodes.columns)
    )


def _extract_block_sets(
    block: pa.Table, width: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the rows whose text matches their node's fingerprint, with shingles and set sizes."""
    shingles, sizes, fingerprints, _ = _fingerprint_shingle_sets(
        block["text"].combine_chunks(), width
    )
    is_match = fingerprints == block["fingerprint"].to_numpy()
    return block.filter(is_match), shingles[is_match.repeat(sizes)], sizes[is_match]


def _tally(
    shingles: np.ndarray, counts: np.ndarray | None, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct shingles, their total counts and minimum anchors, and the inverse indices."""
    distinct, inverse = np.unique(shingles, return_inverse=True)
    min_anchors = np.full(len(distinct), np.iinfo(np.uint32).max, np.uint32)
    np.minimum.at(min_anchors, inverse, anchors)
    return distinct, np.bincount(inverse, counts), min_anchors, inverse


def _emit_frequency_requests(width: int, span: int, blocks: Batches) -> Batches:
    for block in blocks:
        rows, shingles, sizes = _extract_block_sets(pa.table(block), width)
        anchors = rows["fingerprint"].to_numpy().astype(np.uint32).repeat(sizes)
        shingles, counts, anchors, _ = _tally(shingles, None, anchors)
        counts = counts.astype(np.uint32)
        requests = _pack_by_hash_range(
            shingles, span, shingles=shingles, counts=counts, anchors=anchors
        )
        yield requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )


def _resolve_frequency_requests(buckets: Batches) -> Batches:
    for bucket in buckets:
        shingles, lengths = ragged.from_binary(bucket["shingles"], np.uint64)
        counts, _ = ragged.from_binary(bucket["counts"], np.uint32)
        anchors, _ = ragged.from_binary(bucket["anchors"], np.uint32)
        _, counts, anchors, inverse = _tally(shingles, counts, anchors)
        levels = (LEVELS_PER_DOUBLING * np.log2(counts)).astype(np.uint8)
        yield (
            bucket.select(["block", "bucket"])
            .append_column("levels", ragged.to_binary(levels[inverse], lengths))
            .append_column("anchors", ragged.to_binary(anchors[inverse], lengths))
        )


def _order_block(
    width: int, threshold: Fraction, block: pa.Table, responses: pa.Table
) -> pa.Table:
    rows, shingles, sizes = _extract_block_sets(block, width)
    _, inverse = np.unique(shingles, return_inverse=True)
    responses = responses.sort_by("bucket")
    levels = ragged.from_binary(responses["levels"].combine_chunks(), np.uint8)[0][
        inverse
    ]
    anchors = ragged.from_binary(responses["anchors"].combine_chunks(), np.uint32)[0][
        inverse
    ]

    owners = ragged.parent_indices(sizes)
    order = np.argsort(owners << 8 | levels, kind="stable")
    levels, anchors = levels[order], anchors[order]
    tokens = levels.astype(np.uint64) << LEVEL_SHIFT | shingles[order] >> np.uint64(8)

    numerator, denominator = threshold.as_integer_ratio()
    suffix_lengths = ragged.lengths_to_offsets(sizes)[1:][owners] - np.arange(
        len(owners)
    )
    is_shared = levels > 0
    in_prefix = is_shared & (denominator * suffix_lengths >= numerator * sizes[owners])
    memberships = np.unique(owners[in_prefix] << 32 | anchors[in_prefix])
    n_shared = np.bincount(owners[is_shared], minlength=len(sizes))
    n_groups = np.bincount(memberships >> 32, minlength=len(sizes))
    columns = {
        "node": rows["node"],
        "n_shingles": sizes,
        "tokens": ragged.to_binary(tokens[is_shared], n_shared),
        "groups": ragged.to_lists(memberships & 0xFFFFFFFF, n_groups),
    }
    return pa.table(columns).filter(n_groups > 0)


def build_prefix_index(
    texts: DataFrame, nodes: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return ``node, n_shingles, tokens, groups`` for the materialized ``nodes``.

    ``tokens`` holds the set's shared shingles, rarest first. Two matching sets have a common token
    in their ``1 - threshold`` prefixes, so they share a group. A token's group key is its anchor,
    one deterministically chosen set that contains it. Tokens of near-duplicates mostly occur in
    the same sets, so a set belongs to a few groups rather than one per token. Sets with no group
    are dropped.
    """
    n_sets, n_shingles = nodes.selectExpr(
        "count(*)", "zeroifnull(sum(n_shingles))"
    ).first()
    n_blocks = _choose_block_count(texts, n_shingles)
    candidates = nodes.select("node", "fingerprint")
    blocks = materialize(
        texts.withColumnRenamed("doc_id", "node")
        .join(
            F.broadcast(candidates) if n_sets <= BROADCAST_SETS else candidates, "node"
        )
        .distinct()
        .selectExpr("*", f"pmod(fingerprint, {n_blocks}) AS block")
    )
    requests = map_groups(
        blocks,
        ["block"],
        partial(_emit_frequency_requests, width, 2**64 // n_blocks + 1),
        "bucket long, shingles binary, counts binary, anchors binary, block long",
    )
    responses = map_groups(
        requests,
        ["bucket"],
        _resolve_frequency_requests,
        "block long, bucket long, levels binary, anchors binary",
    )
    n_partitions = task_count(texts.sparkSession)
    left, right = (
        df.repartition(n_partitions, "block").groupBy("block")
        for df in (blocks, responses)
    )
    return left.cogroup(right).applyInArrow(
        lambda block, block_responses: _order_block(
            width, threshold, block, block_responses
        ),
        "node long, n_shingles long, tokens binary, groups array<long>",
    )
