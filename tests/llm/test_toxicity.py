import random
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from keymend.llm.kneser_ney import DISCOUNT, Bigrams, fit_class_models
from keymend.llm.queries import toxicity_scores
from keymend.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    VERY_LONG_TEXT,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import row_multiset

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic terms: a nonsense word and a phrase made of harmless words.
INSULT, PHRASE = "zorkle", "w1 w2"


def make_labeled_corpus(n_texts):
    """Yield (text, label) pairs, inserting the toxic word or phrase alternately into every fifth text."""
    rng = random.Random(3)
    for i in range(n_texts):
        words = random_words(rng, 30, vocabulary=60)
        if i % 5 == 0:
            words.insert(rng.randrange(30), INSULT if i % 2 else PHRASE)
        text = " ".join(words)
        yield text, int(i % 5 == 0 or f" {PHRASE} " in f" {text} ")


@pytest.mark.parametrize("max_entries", [10_000, 20])
def test_class_model_probabilities_sum_to_one_even_when_pruned(table, max_entries):
    rows = list(make_labeled_corpus(300))
    models = fit_class_models(table("text string, label int", *rows), max_entries)
    # All out-of-vocabulary words share one token, so the added word is too short to have a stem.
    vocabulary = np.unique(
        Bigrams.of(pa.array([text for text, _ in rows] + ["new"])).word
    )
    for prev_word in [0, *vocabulary[:20]]:
        assert models.probabilities(
            np.full(len(vocabulary), prev_word), vocabulary
        ).sum(axis=0) == pytest.approx(1)


def test_rare_bigrams_use_standard_kneser_ney_on_pooled_counts(table):
    models = fit_class_models(
        table("text string, label int", ("a b", 0), ("a b", 1), ("a c", 0), ("c b", 1)),
        100,
    )
    a, b = Bigrams.of(pa.array(["a b"])).word
    # The classes have 3 + 4 distinct bigrams, of which 1 + 2 end in b. Vocabulary size is 3; b follows a 2 times in 3.
    discounted = (3 - DISCOUNT) / 7
    backoff_weight = 3 * DISCOUNT / 7
    continuation_prob = discounted + backoff_weight * (discounted + backoff_weight / 4)
    bigram_prob = (2 - DISCOUNT) / 3
    assert models.probabilities(np.array([a]), np.array([b])) == pytest.approx(
        bigram_prob + (1 - bigram_prob) * continuation_prob
    )


def test_phrase_shared_by_chance_in_few_toxic_texts_stays_neutral(table):
    corpus = enumerate(make_labeled_corpus(300))
    rows = [
        (f"{text} so far" if i < 25 and label else f"far {text} so", label)
        for i, (text, label) in corpus
    ]
    model = fit_class_models(table("text string, label int", *rows), 10_000)
    so, far = Bigrams.of(pa.array(["so far"])).word
    non_toxic_prob, toxic_prob = model.probabilities(np.array([so]), np.array([far]))[0]
    assert toxic_prob == pytest.approx(non_toxic_prob, rel=0.05)


@pytest.mark.parametrize("stem", ["zork", "zorkl", "worthzo"])
def test_detects_unseen_forms_of_toxic_stems_of_any_length(spark, table, stem):
    # Each word form is unique. The longest stem shares its prefix with a harmless word present in every text.
    rng = random.Random(5)
    forms = (f"{stem}{a}{b}" for a, b in product(ascii_lowercase, repeat=2))

    def make_text(is_toxic):
        words = [
            *random_words(rng, 40, vocabulary=300),
            *["worth"] * 3,
            *islice(forms, 3 * is_toxic),
        ]
        return " ".join(rng.sample(words, len(words)))

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(250)]
    docs = create_documents_df(
        spark, ((doc_id, make_text(label)) for doc_id, label in labels)
    )

    scored = score_toxicity(
        docs, fit_toxicity(docs, table(LABEL_SCHEMA, *labels[:150]))
    )

    assert row_multiset(
        scored.filter("doc_id >= 150").select("doc_id", "predicted")
    ) == row_multiset(labels[150:])


def test_holdout_recall_and_false_positive_rate(spark, data_root):
    data_dir = data_root / "sf0.1"
    scored = toxicity_scores(spark, str(data_dir)).join(
        spark.read.parquet(str(data_dir / "labels.parquet")), "doc_id"
    )
    confusion_matrix = row_multiset(
        scored.filter("held_out AND score BETWEEN 0 AND 1").select("toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.005
    )


def test_edge_case_rows(spark, table):
    texts, labels = zip(*make_labeled_corpus(600))
    train_docs = create_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (900, None), (None, INSULT)]
    )
    train_labels = table(
        LABEL_SCHEMA,
        *enumerate(labels),
        (0, 0),
        (900, 1),
        (901, 1),
        (1, None),
        (None, 1),
    )
    model = fit_toxicity(train_docs, with_conflicting_columns(train_labels))
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, VERY_LONG_TEXT),
        (5, "w2 w1 w7"),
        (6, f"w7 {PHRASE}"),
    ]
    rows += [(7, f"w7 {INSULT.upper()}S!")] * 2 + [(None, f"w7 {INSULT}")]
    docs = create_documents_df(spark, rows)

    scored = score_toxicity(docs, model)

    assert row_multiset(scored.select("doc_id", "predicted")) == row_multiset(
        (doc_id, int(i > 4)) for i, (doc_id, _) in enumerate(rows)
    )
    assert row_multiset(scored.filter("doc_id <= 3").select("score")) == {(0.0,): 3}
    assert row_multiset(drop_toxic(docs, model)) == row_multiset(
        docs.filter("doc_id <= 5")
    )


def test_empty_tables(spark, table):
    model = fit_toxicity(create_documents_df(spark, []), table(LABEL_SCHEMA))
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()
    assert row_multiset(
        score_toxicity(create_documents_df(spark, [(1, INSULT)]), model)
    ) == {(1, 0.0, 0): 1}
