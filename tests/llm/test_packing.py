from collections import Counter
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keymend.llm.bin_completion import best_fit_decreasing, pack_sizes
from keymend.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from keymend.llm.queries import CHAT_TOKENIZER, PACKING_TOKENIZER, packed_pieces
from keymend.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.support import (
    VERY_LONG_TEXT,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import row_multiset

TEXT_FRAGMENTS = [
    "a",
    "It",
    "'s",
    " ",
    "\n",
    "\x1c",
    " ",
    "́",
    "Σ",
    "İ",
    "12",
    "?!",
    "<|endoftext|>",
    "\U0001f4ce",
]


def brute_force_min_bins(sizes, capacity, loads=()):
    """Return the minimum number of bins by trying every assignment of items to bins."""
    if not sizes:
        return len(loads)
    size, *remaining = sizes
    candidates = {
        tuple(sorted((*loads[:n], load + size, *loads[n + 1 :])))
        for n, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(remaining, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for sequence_id, offset, length in sorted(
        packed_df.select("sequence_id", "offset", "length").collect()
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(
    sizes=st.lists(st.integers(1, 20) | st.integers(4, 10), max_size=9),
    capacity=st.integers(20, 23),
)
def test_search_is_optimal_and_no_worse_than_best_fit_when_stopped_early(
    sizes, capacity
):
    n_best_fit_bins = len(
        best_fit_decreasing(np.bincount(np.array(sizes, int), minlength=capacity + 1))
    )
    for max_steps in (0, 12, 10**6):
        bins, is_optimal = pack_sizes(sizes, capacity, max_steps)
        assert sorted(size for items in bins for size in items) == sorted(sizes)
        assert (
            all(sum(items) <= capacity for items in bins)
            and len(bins) <= n_best_fit_bins
        )
    assert is_optimal and len(bins) == brute_force_min_bins(sizes, capacity)


def test_search_finds_perfect_packings_that_best_fit_misses():
    rng, n_missed = np.random.default_rng(6), 0
    for _ in range(30):
        size_pairs = rng.integers(25, 38, (6, 2))
        sizes = np.append(size_pairs, 100 - size_pairs.sum(axis=1))
        n_missed += len(best_fit_decreasing(np.bincount(sizes, minlength=101))) > 6
        assert len(pack_sizes(sizes, 100, 10**6).bins) == 6
    assert n_missed > 20


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, CHAT_TOKENIZER])
def test_encoder_ids_match_reference_tokenizer(name):
    rng = np.random.default_rng(7)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(tokenizer.to_str())
    for _ in range(2):
        texts = [
            "".join(rng.choice(TEXT_FRAGMENTS, rng.integers(15))) for _ in range(2000)
        ]
        ids, bounds = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_query_packs_every_piece_into_minimum_number_of_sequences(spark, data_root):
    docs = pq.read_table(
        data_root / "sf0.01" / "documents.parquet", columns=["doc_id", "text"]
    )
    packed_df = packed_pieces(spark, str(data_root / "sf0.01"))
    expected = [
        (*piece, crc32(ids))
        for *piece, ids in expected_pieces(row_multiset(docs), 2048)
    ]
    assert row_multiset(packed_df.drop("sequence_id", "offset")) == row_multiset(
        expected
    )
    lengths = sequence_lengths(packed_df)
    assert max(lengths) <= 2048 and len(lengths) == ceil(sum(lengths) / 2048)


def test_edge_case_rows_round_trip_across_multiple_groups(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 63),
        (4, "a " * 64),
        (5, VERY_LONG_TEXT[:100_000]),
        *[(None, "same row")] * 300,
    ]
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(PACKING_TOKENIZER),
        capacity=64,
    )

    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), capacity=64, pieces_per_group=200
    )

    assert (
        row_multiset(packed_df.select(*pieces_df.columns))
        == row_multiset(expected_pieces(rows, 64))
        and max(sequence_lengths(packed_df)) == 64
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    )
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == row.token_ids
        )


def test_empty_table_and_oversized_item(spark):
    assert pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER)
        )
    ).isEmpty()
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_sizes([11], 10, 100)
