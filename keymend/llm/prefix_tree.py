"""Prefix-tree similarity join over a bounded number of ordered sets.

A set is an ascending array of tokens, each representing ``weights[token]`` shingles. Its size also includes the
shingles unique to that set, which are omitted from the array.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

# Probes traverse the tree in batches, sized to fit a token-by-probe matrix with this many cells.
MAX_TABLE_CELLS = 1 << 21


@dataclass(slots=True)
class _Node:
    """A run of tokens shared by all sets in a subtree, with the bounds used to prune that subtree."""

    tokens: np.ndarray
    smallest_size: int
    longest_rest: int
    lowest_set: int
    ending_here: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie of the sets selected by ``members``, which indexes into ``sets`` and ``sizes``."""

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        weights: np.ndarray,
        members: np.ndarray,
    ):
        self._sets = sets
        self._sizes = sizes
        self._weights = weights.astype(np.float64)
        members = np.array(
            sorted(members, key=lambda member: sets[member].astype(">u4").tobytes())
        )
        total_weights = np.array([weights[sets[member]].sum() for member in members])
        prefix_lengths = np.array(
            [_common_prefix_length(sets[a], sets[b]) for a, b in pairwise(members)], int
        )

        self._roots: list[_Node] = []
        stack = [
            (self._roots, 0, *branch)
            for branch in _split_branches(prefix_lengths, 0, len(members), 0)
        ]
        while stack:
            siblings, depth, low, high = stack.pop()
            subtree_members = members[low:high]
            path = sets[members[low]]
            split_depth = prefix_lengths[low : high - 1].min(initial=len(path))
            max_suffix_weight = (
                total_weights[low:high].max() - weights[path[:split_depth]].sum()
            )
            node = _Node(
                path[depth:split_depth],
                sizes[subtree_members].min(),
                max_suffix_weight,
                subtree_members.min(),
            )
            siblings.append(node)
            for start, end in _split_branches(prefix_lengths, low, high, split_depth):
                if len(sets[members[start]]) == split_depth:
                    node.ending_here.append(members[start])
                else:
                    stack.append((node.children, split_depth, start, end))

    def links(
        self, probes: np.ndarray, threshold: Fraction, first_token_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield members with the higher-indexed probes whose Jaccard similarity to them is at least ``threshold``.

        Only pairs whose first common token is set in ``first_token_mask`` are reported.
        """
        batch_size = max(1, MAX_TABLE_CELLS // len(self._weights))
        for start in range(0, len(probes), batch_size):
            yield from self._walk(
                probes[start : start + batch_size], threshold, first_token_mask
            )

    def _walk(
        self, probes: np.ndarray, threshold: Fraction, first_token_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the tree with a batch of probes, computing each prefix overlap once for the whole subtree."""
        probe_weights = np.zeros((len(self._weights), len(probes)))
        for column, probe in enumerate(probes):
            probe_weights[self._sets[probe], column] = self._weights[self._sets[probe]]
        suffix_weights = probe_weights.sum(axis=0) - probe_weights.cumsum(axis=0)
        sizes = self._sizes[probes]
        numerator, denominator = threshold.as_integer_ratio()

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return overlap * denominator >= (size_sum - overlap) * numerator

        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes)))
            for root in self._roots
        ]
        while stack:
            node, active, parent_overlap = stack.pop()
            edge_weights = probe_weights[node.tokens]
            overlap = parent_overlap + edge_weights.sum(axis=0)[active]
            max_overlap = overlap + np.minimum(
                suffix_weights[node.tokens[-1], active], node.longest_rest
            )
            is_candidate = meets_threshold(
                max_overlap, sizes[active] + node.smallest_size
            ) & (probes[active] > node.lowest_set)
            first_hits = np.flatnonzero(
                is_candidate & (parent_overlap == 0) & (overlap > 0)
            )
            if len(first_hits):
                is_candidate[first_hits] = first_token_mask[
                    node.tokens[
                        (edge_weights[:, active[first_hits]] > 0).argmax(axis=0)
                    ]
                ]
            active, overlap = active[is_candidate], overlap[is_candidate]
            if not len(active):
                continue
            for member in node.ending_here:
                is_match = meets_threshold(
                    overlap, sizes[active] + self._sizes[member]
                ) & (probes[active] > member)
                if is_match.any():
                    yield member, probes[active[is_match]]
            stack += [(child, active, overlap) for child in node.children]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    differences = np.flatnonzero(left[:length] != right[:length])
    return differences[0] if len(differences) else length


def _split_branches(
    prefix_lengths: np.ndarray, low: int, high: int, depth: int
) -> Iterator[tuple[int, int]]:
    """Split a range of sorted sets wherever adjacent sets have a common prefix of exactly ``depth`` tokens."""
    split_points = low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == depth)
    return pairwise([low, *split_points.tolist(), high])
