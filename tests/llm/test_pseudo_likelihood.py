import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keymend.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from keymend.llm.queries import language_model_scores
from keymend.llm.window_network import Architecture, Prediction
from keymend.llm.words import WHITESPACE_TRANSLATION, find_word_spans
from tests.llm.support import VERY_LONG_TEXT, create_documents_df
from tests.support import row_multiset

SMALL_ARCHITECTURE = Architecture(
    reach=1, embedding_size=6, hidden_size=15, n_groups=4, group_size=8
)


def generate_phrases(rng, n_phrases):
    """Generate the tokens of synthetic three-word phrases, where the words of each phrase share a numeric suffix."""
    return [
        f"{stem}{suffix}"
        for suffix in rng.choices(range(5), k=n_phrases)
        for stem in ("the", "cat", "runs")
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    docs_df = create_documents_df(
        spark,
        (
            (n, " ".join([*generate_phrases(rng, 400), f"rare{n % 40}"]))
            for n in range(400)
        ),
    )
    return fit_masked_model(
        docs_df.repartition(2),
        SMALL_ARCHITECTURE,
        max_listed_tokens=30,
        n_averagings=2,
        learning_rate=0.05,
    )


def test_probabilities_sum_to_one_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(9)
    parameters = rng.normal(
        0, 0.5, len(SMALL_ARCHITECTURE.initial_parameters(np.zeros(32), seed=0))
    )
    prediction = Prediction(
        SMALL_ARCHITECTURE, parameters, np.tile([3, 32], (32, 1)), np.arange(32)
    )
    assert np.exp(prediction.log_probabilities()).sum() == pytest.approx(1)

    batch = rng.integers(0, 33, (50, 2)), rng.integers(0, 32, 50)

    def compute_loss(delta):
        return (
            -Prediction(SMALL_ARCHITECTURE, parameters + delta, *batch)
            .log_probabilities()
            .mean()
        )

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 2e-5
        for step in 1e-5 * np.eye(len(parameters))
    ]
    assert Prediction(
        SMALL_ARCHITECTURE, parameters, *batch
    ).gradient() == pytest.approx(numerical_gradient, abs=1e-6)


def test_held_out_text_has_much_lower_perplexity_than_permuted_text(spark, model):
    rng = random.Random(10)
    words = generate_phrases(rng, 100)
    docs_df = create_documents_df(
        spark, [(0, " ".join(words)), (1, " ".join(rng.sample(words, len(words))))]
    )
    original_perplexity, permuted_perplexity = (
        row.perplexity
        for row in sorted(score_pseudo_likelihood(docs_df, model).collect())
    )
    # With left context only, each phrase's first word has five options, so perplexity would be at least 5 ** (1 / 3).
    assert original_perplexity < 1.3 and permuted_perplexity > 15


def test_symbol_counts_cover_full_corpus_including_unlisted_tokens(model):
    vocabulary = model.vocabulary.value
    assert (
        vocabulary.symbol_counts.sum() == 400 * 1201
        and len(vocabulary.log_shares) == 15
    )


def test_score_sums_log_probabilities_of_individually_masked_tokens(spark, model):
    texts = ["the1 CAT1 runs2 rare7 unseen", "cat3"]
    scored_rows = sorted(
        score_pseudo_likelihood(
            create_documents_df(spark, enumerate(texts)).coalesce(1), model
        ).collect()
    )
    for text, row in zip(texts, scored_rows):
        symbols, log_shares = model.vocabulary.value.encode(
            find_word_spans(pa.array([text]), WHITESPACE_TRANSLATION)
        )
        padded = np.array(
            [SMALL_ARCHITECTURE.n_symbols, *symbols, SMALL_ARCHITECTURE.n_symbols]
        )
        windows = (
            (padded[None, [n, n + 2]], symbols[[n]]) for n in range(len(symbols))
        )
        predictions = (
            Prediction(SMALL_ARCHITECTURE, model.parameters, *window)
            for window in windows
        )
        expected = (
            sum(prediction.log_probabilities()[0] for prediction in predictions)
            + log_shares.sum()
        )
        # rare7 occurs 10 times in the corpus, too infrequently to be listed in the vocabulary.
        expected += text.count("rare7") * np.log(10)
        assert row.log_likelihood == pytest.approx(expected, abs=1e-3)


def test_unlisted_tokens_are_scored_by_corpus_frequency(spark, either_join):
    # The rare synthetic words share a suffix, so they map to the same symbol.
    counts = Counter(
        {f"common{n}": 50 for n in range(16)} | {"aing": 9, "bing": 3, "cing": 1}
    )
    corpus_df = create_documents_df(spark, [(0, " ".join(counts.elements()))])
    model = fit_masked_model(
        corpus_df, SMALL_ARCHITECTURE, max_listed_tokens=16, n_averagings=1
    )
    rows = [
        (1, "aing"),
        (1, "aing"),
        (2, "bing"),
        (3, "cing"),
        (4, "ding"),
        (5, "cing cing cing"),
    ]
    docs_df = create_documents_df(spark, [*rows, (None, "aing bing aing")]).coalesce(1)
    scored_rows = score_pseudo_likelihood(docs_df, model).collect()
    baseline_by_length = {
        row.n_tokens: row.log_likelihood for row in scored_rows if row.doc_id in (3, 5)
    }
    likelihood_ratios = [
        (
            row.doc_id,
            round(
                float(np.exp(row.log_likelihood - baseline_by_length[row.n_tokens])), 2
            ),
        )
        for row in scored_rows
    ]
    assert Counter(likelihood_ratios) == Counter(
        [(1, 9), (1, 9), (2, 3), (3, 1), (4, 1), (5, 1), (None, 9 * 3 * 9)]
    )


def test_top_2000_tokens_map_to_distinct_symbols(spark):
    text = " ".join(f"word{n}ing" for n in range(2000))
    model = fit_masked_model(create_documents_df(spark, [(0, text)]), n_averagings=1)
    symbols, _ = model.vocabulary.value.encode(
        find_word_spans(pa.array([text]), WHITESPACE_TRANSLATION)
    )
    assert len(set(symbols)) == 2000


def test_edge_case_rows(spark):
    docs_df = create_documents_df(
        spark,
        [(1, None), (2, " "), (3, VERY_LONG_TEXT), (4, "a b"), (4, "a b"), (None, "a")],
    )
    scored_df = score_pseudo_likelihood(
        docs_df, fit_masked_model(docs_df, SMALL_ARCHITECTURE, n_averagings=1)
    )
    assert row_multiset(scored_df.filter("n_tokens = 0")) == row_multiset(
        [(1, 0, 0.0, None), (2, 0, 0.0, None)]
    )
    non_empty_docs_df = scored_df.filter("perplexity BETWEEN 1 AND 1e30").select(
        "doc_id", "n_tokens"
    )
    assert row_multiset(non_empty_docs_df) == row_multiset(
        [(3, 240_000), (4, 2), (4, 2), (None, 1)]
    )


def test_empty_table(spark):
    model = fit_masked_model(
        create_documents_df(spark, []), SMALL_ARCHITECTURE, n_averagings=1
    )
    assert score_pseudo_likelihood(create_documents_df(spark, []), model).isEmpty()
    unseen_row = score_pseudo_likelihood(
        create_documents_df(spark, [(1, "a")]), model
    ).first()
    assert unseen_row.perplexity == pytest.approx(32, rel=1e-4)


def test_query_scores_every_document(spark, data_root):
    assert (
        language_model_scores(spark, str(data_root / "sf0.001"))
        .filter("log_likelihood < 0")
        .count()
        == 200
    )
