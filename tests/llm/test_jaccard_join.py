import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keymend.llm import jaccard_join
from keymend.llm.jaccard_join import find_near_duplicate_groups
from keymend.llm.prefix_tree import PrefixTree
from keymend.llm.queries import near_duplicates
from tests.llm.support import (
    DEFINITIONS,
    VERY_LONG_TEXT,
    create_documents_df,
    random_words,
)
from tests.support import assert_matches_sql, row_multiset


def brute_force(texts, n, threshold):
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in tokenized
    ]
    components, degrees = list(range(len(shingles))), [0] * len(shingles)
    for a, b in combinations(range(len(shingles)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            degrees[a] += 1
            degrees[b] += 1
            merged = components[a], components[b]
            components = [
                min(merged) if component in merged else component
                for component in components
            ]
    return list(zip(range(len(shingles)), map(len, shingles), components, degrees))


def make_overlapping_corpus():
    """Generate a large near-duplicate cluster, exact duplicates, a chain of edits and texts that share a passage."""
    rng = random.Random(11)

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = random_words(
                rng, rng.randrange(2), vocabulary=rng.choice([2, 5000])
            )
        return words

    original = random_words(rng, 70)
    passage = random_words(rng, 30)
    chain = [random_words(rng, 60)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 1))
    texts = (
        [apply_random_edits(original, rng.randrange(4)) for _ in range(150)]
        + [original] * 20
        + chain
    )
    texts += [passage + random_words(rng, rng.randrange(12)) for _ in range(60)]
    texts += [random_words(rng, rng.randrange(14), vocabulary=2) for _ in range(80)]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    rows=st.lists(
        st.tuples(st.sets(st.integers(0, 6), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=12,
    ),
    threshold=st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
    openers=st.sets(st.integers(0, 6)),
)
def test_prefix_tree_finds_exactly_the_similar_pairs_with_allowed_first_shared_token(
    rows, threshold, openers
):
    weights = np.array([1, 3, 1, 2, 1, 5, 1])
    members = np.arange(len(rows))
    token_sets = [np.array(sorted(tokens)) for tokens, _ in rows]
    sizes = np.array(
        [
            weights[tokens].sum() + n_unshared
            for tokens, (_, n_unshared) in zip(token_sets, rows)
        ]
    )

    links = PrefixTree(token_sets, sizes, weights, members).links(
        members, threshold, np.isin(range(7), list(openers))
    )

    def is_expected_pair(a, b):
        shared_tokens = sorted(rows[a][0] & rows[b][0])
        overlap = int(weights[shared_tokens].sum())
        return (
            overlap >= threshold * int(sizes[a] + sizes[b] - overlap)
            and shared_tokens[0] in openers
        )

    actual_pairs = sorted(
        (member, neighbour) for member, neighbours in links for neighbour in neighbours
    )
    assert actual_pairs == [
        pair for pair in combinations(members, 2) if is_expected_pair(*pair)
    ]


@pytest.mark.parametrize(
    "n, threshold, common_from, sets_per_slice",
    [(5, 0.75, 1000, 1024), (3, 0.5, 30, 20)],
)
def test_join_equals_brute_force_regardless_of_partitioning(
    spark, monkeypatch, n, threshold, common_from, sets_per_slice
):
    monkeypatch.setattr(jaccard_join, "COMMON_FROM", common_from)
    monkeypatch.setattr(jaccard_join, "SETS_PER_SLICE", sets_per_slice)
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_BUCKET", 1000)
    texts = make_overlapping_corpus()
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, enumerate(texts)), n, threshold
    )
    assert row_multiset(groups_df) == row_multiset(brute_force(texts, n, threshold))


def test_query_matches_reference_sql(spark, data_root, shuffled):
    data_dir = data_root / "sf0.001"
    assert_matches_sql(
        near_duplicates(spark, str(data_dir)), DEFINITIONS["near_duplicates"], data_dir
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    cases = [
        (1, None, 0, 1, 0),
        (2, " \n", 0, 2, 0),
        (-3, "Two words", 1, -3, 1),
        (4, "two\tWORDS", 1, -3, 1),
        (None, "two words", 1, None, 0),
        (5, "É", 1, 5, 0),
        (6, "é", 1, 6, 0),
        (7, "a b c d e f g", 3, 7, 1),
        (8, "a b c d e f g h", 4, 7, 1),
        (9, "x y a b c d e f g", 5, 9, 0),
        (10, VERY_LONG_TEXT, 239_996, 10, 1),
        (11, VERY_LONG_TEXT + " more", 239_997, 10, 1),
    ]
    rows = [(doc_id, text) for doc_id, text, *_ in cases] + [
        (4, "two\tWORDS"),
        (9, "a smaller text"),
    ]
    assert row_multiset(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    ) == row_multiset((doc_id, *expected) for doc_id, _, *expected in cases)


def test_empty_table(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
