"""Greedy string tiling of one pair of word sequences, with Karp-Rabin matching (Wise, 1993)."""

from bisect import bisect_left
from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from keymend.llm.arrays import lengths_to_offsets
from keymend.llm.words import HASH_BASE

_INVERSE_BASE = pow(HASH_BASE, -1, 1 << 64)


class Tile(NamedTuple):
    """A run of words common to an item and a document, with its start position in each."""

    item_start: int
    doc_start: int
    length: int


class _Sequence:
    """Word hashes with a mask of already tiled words and prefix sums for hashing any window in constant time."""

    def __init__(self, words: np.ndarray, positions: np.ndarray):
        self.words = words
        self.positions = positions
        self.marked = np.zeros(len(words), bool)
        weighted = words.view(np.uint64) * np.cumprod(
            np.full(len(words), HASH_BASE, np.uint64)
        )
        self._running = np.concatenate((np.zeros(1, np.uint64), np.cumsum(weighted)))
        self._unshift = np.cumprod(np.full(len(words), _INVERSE_BASE, np.uint64))

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of the windows whose words are consecutive and unmarked."""
        n_marked = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
        starts = starts[
            self.positions[starts + length - 1] - self.positions[starts] == length - 1
        ]
        return (
            starts,
            (self._running[starts + length] - self._running[starts])
            * self._unshift[starts],
        )

    def is_free(self, start: int, length: int) -> bool:
        # Existing tiles are at least as long as the window, so any overlapping tile covers one of its endpoints.
        return not (self.marked[start] or self.marked[start + length - 1])


def greedy_string_tiling(
    item_words: np.ndarray, doc_words: np.ndarray, positions: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked words, down to a length of ``min_match``.

    Ties are broken by earliest position in the item, then in the document. The document may be passed as
    excerpts: ``positions`` gives the position of each of ``doc_words`` in the full document.
    """
    item = _Sequence(item_words, np.arange(len(item_words)))
    doc = _Sequence(doc_words, positions)

    def has_no_match(length: int) -> bool:
        return not np.isin(
            item.free_windows(length)[1], doc.free_windows(length)[1]
        ).any()

    tiles: list[Tile] = []
    lengths = range(min_match, min(len(item_words), len(doc_words)) + 1)
    while lengths and not has_no_match(min_match):
        longest = lengths[bisect_left(lengths, True, key=has_no_match) - 1]
        tiles += _mark_matches(item, doc, longest)
        lengths = range(min_match, longest)
    return tiles


def _mark_matches(item: _Sequence, doc: _Sequence, length: int) -> list[Tile]:
    """Mark matches of the given length as tiles, skipping any that overlap an existing tile."""
    item_starts, item_hashes = item.free_windows(length)
    doc_starts, doc_hashes = doc.free_windows(length)
    is_shared = np.isin(doc_hashes, item_hashes)
    starts_by_hash: dict[int, deque[int]] = defaultdict(deque)
    for start, window_hash in zip(
        doc_starts[is_shared].tolist(), doc_hashes[is_shared].tolist()
    ):
        starts_by_hash[window_hash].append(start)

    tiles = []
    for start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        if not item.is_free(start, length):
            continue
        window = item.words[start : start + length]
        candidates = starts_by_hash[window_hash]
        while candidates and not doc.is_free(candidates[0], length):
            candidates.popleft()
        for doc_start in candidates:
            if doc.is_free(doc_start, length) and np.array_equal(
                window, doc.words[doc_start : doc_start + length]
            ):
                item.marked[start : start + length] = doc.marked[
                    doc_start : doc_start + length
                ] = True
                tiles.append(Tile(start, int(doc.positions[doc_start]), length))
                break
    return tiles
