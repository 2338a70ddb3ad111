import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keymend.llm.arrays import HashIndex
from keymend.llm.tasks import block_slices
from keymend.llm.words import (
    PUNCTUATION_TRANSLATION,
    WHITESPACE_TRANSLATION,
    distinct_per_text,
    hash_ngrams,
    hash_words,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\x00",
    "7",
    "-",
    " ",
    "\n",
    " ",
    "abcdefgh",
    "\U0001f4ce",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@pytest.mark.parametrize(
    "alphabet, pattern",
    [
        (WHITESPACE_TRANSLATION, rb"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_TRANSLATION, rb"[0-9a-z\x80-\xFF]+"),
    ],
)
@settings(deadline=None, derandomize=True, database=None)
@given(texts=TEXTS, n=st.integers(1, 4))
def test_ngram_hashes_match_iff_ngrams_are_equal(alphabet, pattern, texts, n):
    words = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    ngrams = [
        [tuple(row[i : i + n]) for i in range(max(len(row) - n + 1, bool(row)))]
        for row in words
    ]

    hashed = hash_ngrams(
        hash_words(pa.array(["cut off", *texts])[1:], alphabet), n, whole_if_short=True
    )

    flat_ngrams = [ngram for row in ngrams for ngram in row]
    assert hashed.counts.tolist() == [len(row) for row in ngrams]
    assert (
        len(set(zip(flat_ngrams, hashed.hashes)))
        == len(set(flat_ngrams))
        == len(set(hashed.hashes))
    )
    assert distinct_per_text(hashed).counts.tolist() == [
        len(set(row)) for row in ngrams
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(keys=st.lists(st.integers(-40, 40).map(lambda n: 16 * n), unique=True))
def test_hash_index_lookup_is_exact_despite_collisions(keys):
    lookup_keys = list(range(-700, 700, 4))
    positions = HashIndex(np.array(keys, np.int64)).find(np.array(lookup_keys))
    assert positions.tolist() == [
        keys.index(key) if key in keys else len(keys) for key in lookup_keys
    ]


def test_block_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["x" * 6, None, "x" * 6, "x" * 100, "", "x"])
    assert block_slices(texts, 10) == [slice(0, 3), slice(3, 4), slice(4, 6)]
