"""Vectorized word splitting and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keymend.llm.arrays import lengths_to_offsets, mix64, concat_ranges

SPACE = ord(" ")
# The multiplier is odd so that it is invertible modulo 2**64.
HASH_BASE = 0x2545F4914F6CDD1D
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Split words on ASCII whitespace only.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
# Split words on every non-alphanumeric ASCII character.
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


class HashedTexts(NamedTuple):
    """The 64-bit word or n-gram hashes of a batch of texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


class WordSpans(NamedTuple):
    """The start and end offsets of each word in the translated bytes of a batch of texts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashed(self) -> HashedTexts:
        """Hash each word in full, in 8-byte chunks."""
        lengths = self.ends - self.starts
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = (
            mix64(chunks[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths
        )

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = (
            chunks[self.starts[word_idx] + offsets]
            & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(tail_chunks) + offsets))
        return HashedTexts(mix64(hashes), self.bounds)


def concat_text_bytes(texts: pa.Array, terminator: str) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 texts, each followed by ``terminator``, and their offsets. Nulls count as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", terminator
    )
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return terminated.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def find_word_spans(texts: pa.Array, translation_table: bytes) -> WordSpans:
    """Find the words in each text; ``translation_table`` is `WHITESPACE_TRANSLATION` or `PUNCTUATION_TRANSLATION`."""
    raw, text_offsets = concat_text_bytes(texts, " ")
    data = np.frombuffer(raw.translate(translation_table) + b" " * 8, np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(data != SPACE, prepend=False)).reshape(-1, 2).T.copy()
    )
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_words(texts: pa.Array, translation_table: bytes) -> HashedTexts:
    return find_word_spans(texts, translation_table).hashed()


def hash_ngrams(
    words: HashedTexts, n: int, *, whole_if_short: bool = False
) -> HashedTexts:
    """Hash the word n-grams of each text, in order.

    A text with fewer than ``n`` words yields no n-grams. With ``whole_if_short``, it instead yields a single n-gram
    of all its words, provided it has at least one.
    """
    n_words = words.counts
    padded_starts = words.bounds[:-1] + (n - 1) * np.arange(len(n_words))
    padded = np.zeros(len(words.hashes) + (n - 1) * (len(n_words) + 1), np.int64)
    padded[concat_ranges(padded_starts, n_words)] = words.hashes
    rolling_hashes = padded[: len(padded) - n + 1].copy()
    for shift in range(1, n):
        rolling_hashes *= HASH_BASE
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(n_words - n + 1, np.minimum(n_words, int(whole_if_short)))
    return HashedTexts(
        mix64(rolling_hashes[concat_ranges(padded_starts, counts)]),
        lengths_to_offsets(counts),
    )


def distinct_per_text(hashed: HashedTexts) -> HashedTexts:
    """Deduplicate the hashes within each text and sort them in ascending order."""
    hashes = hashed.hashes.copy()
    for text_hashes in np.split(hashes, hashed.bounds[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[hashed.bounds] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return HashedTexts(
        hashes[unique_indices], np.searchsorted(unique_indices, hashed.bounds)
    )
