"""NumPy helpers for ragged arrays: many short segments, stored as a flat array of values plus offsets."""

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    bits = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits ^= bits >> np.uint64(30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(27)
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment as a float. Empty segments sum to 0."""
    return np.bincount(segment_ids(offsets), values, len(offsets) - 1).astype(
        np.float64
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list column, which must not contain nulls."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten(), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )


class HashIndex:
    """An open-addressing hash table for vectorized lookups in a fixed array of distinct 64-bit hashes."""

    def __init__(self, keys: np.ndarray):
        self.missing = len(keys)
        self._keys = np.append(keys, 0).astype(np.int64)
        self._mask = (1 << (3 * len(keys)).bit_length()) - 1
        self._slots = np.full(self._mask + 1, self.missing, np.int32)
        pending = np.arange(len(keys))
        slots = self._keys[:-1] & self._mask
        while len(pending):
            is_free = self._slots[slots] == self.missing
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) & self._mask

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the keys, or `missing` (the number of keys) if it is not found."""
        indices = self._slots[hashes & self._mask]
        pending = np.flatnonzero(
            (self._keys[indices] != hashes) & (indices != self.missing)
        )
        probe_offset = 0
        while len(pending):
            probe_offset += 1
            indices[pending] = candidates = self._slots[
                (hashes[pending] + probe_offset) & self._mask
            ]
            pending = pending[
                (self._keys[candidates] != hashes[pending])
                & (candidates != self.missing)
            ]
        return indices
