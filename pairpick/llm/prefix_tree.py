"""A trie of sorted token sets for Jaccard similarity search.

Sets with a common prefix share a path, so the prefix's overlap with a probe is computed only once.
Probes traverse the trie in batches. A subtree is pruned for a probe as soon as too few tokens
remain, in either the probe or the subtree, to reach the similarity threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

from pairpick.llm import ragged

# Probe batches are sized to keep their token membership matrix within this many cells.
TABLE_CELLS = 1 << 25


@dataclass
class Node:
    """A trie node. ``edge`` holds the tokens on the edge from its parent. Sets in its subtree have
    at most ``remaining`` more tokens and a size of at least ``smallest``. ``ending`` holds the
    indices of the sets that terminate at this node.
    """

    edge: np.ndarray
    remaining: int
    smallest: int
    ending: np.ndarray
    children: list["Node"] = field(default_factory=list)


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = first[:length] != second[:length]
    return int(mismatches.argmax()) if mismatches.any() else length


class PrefixTree:
    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        """Index ``sets`` of ascending tokens. ``sizes`` may also count tokens found in no probe."""
        self._sizes = sizes
        lengths = np.array([len(tokens) for tokens in sets])
        self._tokens, ranks = np.unique(np.concatenate(sets), return_inverse=True)
        paths = ragged.split(ranks, lengths)
        order = np.array(
            sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        )
        lcp = np.array(
            [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(order)], int
        )

        roots: list[Node] = []
        stack = [(roots, 0, len(order), 0)]
        while stack:
            siblings, low, high, start = stack.pop()
            set_ids = order[low:high]
            depth = lcp[low : high - 1].min(initial=lengths[set_ids[0]])
            terminal_ids = set_ids[lengths[set_ids] == depth]
            edge = paths[set_ids[0]][start:depth]
            remaining = lengths[set_ids].max() - depth
            siblings.append(Node(edge, remaining, sizes[set_ids].min(), terminal_ids))
            if (low := low + len(terminal_ids)) < high:
                split_points = low + 1 + np.flatnonzero(lcp[low : high - 1] == depth)
                children = siblings[-1].children
                stack += [
                    (children, a, b, depth)
                    for a, b in pairwise([low, *split_points, high])
                ]
        self.root = roots[0]

    def search(
        self, probes: list[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield a set's index, the indices of probes that meet ``threshold``, and overlap sizes."""
        batch_size = max(TABLE_CELLS // max(len(self._tokens), 1), 1)
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_id, matches, overlaps in self._descend(
                probes[batch], sizes[batch], threshold
            ):
                yield set_id, start + matches, overlaps

    def _descend(
        self, probes: list[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        tokens = np.concatenate(probes)
        ranks = np.searchsorted(self._tokens, tokens)
        known = ranks < np.searchsorted(self._tokens, tokens, "right")
        ranks = ranks[known]
        probe_ids = ragged.parent_indices([len(p) for p in probes])[known]
        membership = np.zeros((len(self._tokens), len(probes)), np.uint8)
        membership[ranks, probe_ids] = 1
        keys = probe_ids * len(self._tokens) + ranks
        ends = np.searchsorted(probe_ids, np.arange(len(probes)), "right")
        numerator, denominator = threshold.as_integer_ratio()

        def meets_threshold(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
            return denominator * overlaps >= numerator * (size_sums - overlaps)

        stack = [(self.root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlaps = stack.pop()
            if len(node.edge):
                overlaps = (
                    overlaps + membership[node.edge].sum(axis=0, dtype=np.int32)[active]
                )
                offsets = np.searchsorted(
                    keys, active * len(self._tokens) + node.edge[-1], "right"
                )
                max_overlaps = overlaps + np.minimum(
                    ends[active] - offsets, node.remaining
                )
                is_candidate = meets_threshold(
                    max_overlaps, sizes[active] + node.smallest
                )
                active, overlaps = active[is_candidate], overlaps[is_candidate]
            if len(active):
                for set_id in node.ending:
                    is_match = meets_threshold(
                        overlaps, sizes[active] + self._sizes[set_id]
                    )
                    yield set_id, active[is_match], overlaps[is_match]
                stack += [(child, active, overlaps) for child in node.children]
