import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from keymend.llm import decontamination
from keymend.llm.arrays import mix64
from keymend.llm.decontamination import find_benchmark_matches, flag_contamination
from keymend.llm.tiling import greedy_string_tiling
from tests.llm.support import (
    VERY_LONG_TEXT,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import row_multiset

ITEM_SCHEMA = "item_id long, text string"


def brute_force_tiles(item, doc, min_match):
    """Compute a reference tiling by repeatedly scanning all position pairs for the longest unmarked match."""
    item, doc, tiles = list(item), list(doc), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while (
                    i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n]
                ):
                    n += 1
                if n > longest_match[2]:
                    longest_match = (i, j, n)
        i, j, n = longest_match
        if n < min_match:
            return tiles
        tiles.append(longest_match)
        item[i : i + n], doc[j : j + n] = ["marked in the item"] * n, [
            "marked in the document"
        ] * n


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=20),
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 4),
)
def test_tiles_equal_brute_force(item, doc, min_match):
    word_hashes = (mix64(np.array(words, np.int64)) for words in (item, doc))
    assert greedy_string_tiling(
        *word_hashes, np.arange(len(doc)), min_match
    ) == brute_force_tiles(item, doc, min_match)


def test_matches_equal_brute_force_with_boilerplate_and_saturated_filter(
    spark, table, shuffled, monkeypatch
):
    monkeypatch.setattr(decontamination, "FILTER_BITS", 512)
    rng = random.Random(1)
    boilerplate = "which of the following is true".split()
    items = [
        boilerplate + random_words(rng, rng.choice([2, 10, 20])) for _ in range(24)
    ]
    docs = []
    for _ in range(40):
        item = rng.choice(items)
        bounds = [0, *sorted(rng.sample(range(1, len(item)), 3)), len(item)]
        passages = rng.sample(
            [item[start:end] for start, end in zip(bounds, bounds[1:])],
            rng.randint(2, 4),
        )
        docs.append(
            [
                word
                for passage in passages
                for word in passage + random_words(rng, rng.randrange(3))
            ]
        )

    matches_df = find_benchmark_matches(
        create_documents_df(spark, enumerate(map(" ".join, docs))),
        table(ITEM_SCHEMA, *enumerate(map(" ".join, items))),
    )

    tilings = {
        (d, i): brute_force_tiles(item, doc, 4)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    }
    expected = {
        pair: tiles
        for pair, tiles in tilings.items()
        if 2 * sum(n for *_, n in tiles) >= len(items[pair[1]])
    }
    assert len(expected) > 20
    assert {
        (row.doc_id, row.item_id): list(map(tuple, row.tiles))
        for row in matches_df.collect()
    } == expected


def test_edge_case_rows(spark, table):
    words = random_words(random.Random(2), 12)
    item = " ".join(words)
    reordered = " ".join(words[6:] + ["and"] + words[:6]).upper().replace(" ", ", ")
    benchmark_df = table(
        ITEM_SCHEMA,
        (7, item),
        (7, item),
        (9, item),
        (None, "too short"),
        (8, None),
        (6, ""),
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{VERY_LONG_TEXT} {item}"),
        (4, reordered),
        (4, reordered),
        (4, "too short"),
    ]
    rows += [(None, item), (None, " ".join(words[:5]))]

    result_df = flag_contamination(
        create_documents_df(spark, rows), with_conflicting_columns(benchmark_df)
    )

    no_match = (False, 0, None, 0.0, 0)
    one_tile = (True, 2, 7, 1.0, 1)
    two_tiles = (True, 2, 7, 1.0, 2)
    expected = [
        no_match,
        no_match,
        one_tile,
        two_tiles,
        two_tiles,
        no_match,
        one_tile,
        no_match,
    ]
    assert row_multiset(result_df) == row_multiset(
        (doc_id, *values) for (doc_id, _), values in zip(rows, expected)
    )


def test_duplicates_on_both_sides_yield_one_match_per_document(spark, table):
    item = " ".join(random_words(random.Random(5), 12))
    docs_df = create_documents_df(
        spark, ((doc_id, f"it says {item}") for doc_id in range(500))
    )
    matches_df = find_benchmark_matches(
        docs_df,
        table(
            ITEM_SCHEMA, (None, item), *((item_id, item) for item_id in range(3, 2002))
        ),
    )
    assert row_multiset(
        matches_df.select("doc_id", "item_id", "n_items", "coverage")
    ) == row_multiset((n, 3, 2000, 1.0) for n in range(500))


def test_empty_tables(spark, table):
    assert flag_contamination(
        create_documents_df(spark, []), table(ITEM_SCHEMA, (1, "a b c d"))
    ).isEmpty()
    assert (
        not flag_contamination(
            create_documents_df(spark, [(1, "a b c d")]), table(ITEM_SCHEMA)
        )
        .first()
        .contaminated
    )
