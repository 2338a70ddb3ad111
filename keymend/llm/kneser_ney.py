"""Two interpolated Kneser-Ney bigram models, one per class, with shared backoff counts.

For class c, with the discount D::

    P_c(w | v) = max(count_c(v w) - D, 0) / count_c(v)             + backoff_c(v) * P_c(w)
    P_c(w)     = max(contexts_c(w) - D, 0) / all contexts_c        + backoff_c    * P_shared(w)
    P_shared(w) = max(contexts(w) - D, 0) / all contexts           + backoff      / size of the vocabulary

``contexts_c(w)`` is the continuation count: the number of distinct words that precede ``w`` in class c. A shared
count is the sum over both classes. Each backoff weight is the probability mass freed by discounting and pruning, so
every distribution sums to one.

A word seen twice, both times in class 1, carries almost no signal, but the noise from thousands of such words would
outweigh the few discriminative ones. An n-gram therefore keeps per-class counts only if they differ significantly.
All other n-grams are smoothed by giving both classes the shared count.

Each text is tokenised once with whole words and once per stem length, so that rare forms of a stem pool their
counts. Bigrams are deduplicated within a text, so repetition adds no weight.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnotnull, least, log, when

from keymend.llm.arrays import HashIndex, mix64, segment_ids
from keymend.llm.corpus import collect_most_frequent
from keymend.llm.tasks import Columns, map_texts
from keymend.llm.words import (
    PUNCTUATION_TRANSLATION,
    HASH_BASE,
    HashedTexts,
    WordSpans,
    find_word_spans,
)
from keymend.operators.joins import lookup_join
from keymend.sources.scratch import materialize

DISCOUNT = 0.75
STEM_BYTES = (4, 6)
# G-test critical values for p = 0.05 and p = 1e-6. A sample has up to millions of n-grams, and any that passes by
# chance causes false positives, so each must pass the stricter test once.
ONE_IN_20, ONE_IN_A_MILLION = 3.84, 23.93
# Minimum ratio between an n-gram's relative frequencies in the two classes.
MIN_LIKELIHOOD_RATIO = 3.0

_CLASSES = (0, 1)
_TEXT_START = 0


@dataclass(frozen=True)
class _Table:
    """A lookup table from hashes to per-class values. The last row is the default for missing hashes."""

    index: HashIndex
    values: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, values: np.ndarray, default: np.ndarray | float
    ) -> "_Table":
        return cls(
            HashIndex(keys),
            np.vstack((values, np.broadcast_to(default, len(_CLASSES)))),
        )

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self.values.take(self.index.find(hashes), axis=0)


@dataclass(frozen=True)
class ClassModels:
    """The two per-class bigram models, pruned to a bounded size."""

    discounted_bigrams: _Table
    backoff_weights: _Table
    word_probabilities: _Table

    def probabilities(self, previous: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return ``P_c(word | previous)``, with one column per class."""
        backoff_term = self.backoff_weights[previous] * self.word_probabilities[words]
        return self.discounted_bigrams[_hash_pair(previous, words)] + backoff_term


class Bigrams(NamedTuple):
    """The distinct bigrams of each text in a batch."""

    text: np.ndarray
    previous: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bigrams":
        spans = find_word_spans(texts, PUNCTUATION_TRANSLATION)
        tokenisations = [
            spans.hashed(),
            *(_hash_stems(spans, n_bytes) for n_bytes in STEM_BYTES),
        ]
        text_ids = np.tile(segment_ids(spans.bounds), len(tokenisations))
        previous = np.concatenate([_previous_words(tokens) for tokens in tokenisations])
        words = np.concatenate([tokens.hashes for tokens in tokenisations])
        first_indices = np.flatnonzero(
            _is_first_occurrence(_hash_pair(previous, _hash_pair(text_ids, words)))
        )
        return cls(
            text_ids[first_indices], previous[first_indices], words[first_indices]
        )


def fit_class_models(texts: DataFrame, max_entries: int) -> ClassModels:
    """Count the bigrams of ``text`` by ``label`` (0 or 1) in Spark, each once per text, and estimate the models.

    Only the ``max_entries`` most frequent words, and as many repeated bigrams, are collected to the driver.
    """
    occurrences = map_texts(
        texts,
        _labelled_bigrams,
        "previous long, word long, label int, is_first boolean",
    )
    bigrams = materialize(
        occurrences.groupBy("previous", "word").agg(
            *(
                count_if(col("label") == label).alias(f"texts_{label}")
                for label in _CLASSES
            ),
            *(
                count_if((col("label") == label) & col("is_first")).alias(
                    f"firsts_{label}"
                )
                for label in _CLASSES
            ),
        )
    )
    words = materialize(
        bigrams.groupBy("word").agg(
            *(F.sum(f"firsts_{label}").alias(f"texts_{label}") for label in _CLASSES),
            *(
                count_if(col(f"texts_{label}") > 0).alias(f"contexts_{label}")
                for label in _CLASSES
            ),
        )
    )
    # Require both tests: one long text can inflate a word's context count, and near-duplicates its document count.
    word_doc_counts = _Counts.of(words, "texts")
    context_counts = _Counts.of(words, "contexts")
    words = words.withColumn(
        "word_differs",
        word_doc_counts.differ(ONE_IN_20) & context_counts.differ(ONE_IN_A_MILLION),
    )
    word_probabilities = _estimate_unigram_table(
        words.select("word", *context_counts.smoothed(col("word_differs"))), max_entries
    )

    bigram_doc_counts = _Counts.of(bigrams, "texts")
    is_significant = isnotnull("word_differs") | bigram_doc_counts.differ(
        ONE_IN_A_MILLION
    )
    bigrams = lookup_join(
        bigrams,
        materialize(words.filter("word_differs").select("word", "word_differs")),
        "word",
    )
    smoothed = bigrams.select(
        "previous", "word", *bigram_doc_counts.smoothed(is_significant)
    )
    return ClassModels(
        *_estimate_bigram_tables(smoothed, max_entries), word_probabilities
    )


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * HASH_BASE + second)


def _hash_stems(words: WordSpans, n_bytes: int) -> HashedTexts:
    return words._replace(ends=np.minimum(words.ends, words.starts + n_bytes)).hashed()


def _previous_words(words: HashedTexts) -> np.ndarray:
    """Return the hash of the word before each word, or `_TEXT_START` at the start of a text."""
    shifted = np.append(_TEXT_START, words.hashes)
    shifted[words.bounds] = _TEXT_START
    return shifted[:-1]


def _is_first_occurrence(hashes: np.ndarray) -> np.ndarray:
    """Flag the first occurrence of each hash. Dictionary encoding assigns codes in order of first appearance."""
    codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _labelled_bigrams(block: pa.RecordBatch) -> Columns:
    """Return the `Bigrams` with their labels. ``is_first`` flags the first occurrence of ``word`` in its text."""
    bigrams = Bigrams.of(block["text"])
    is_first = _is_first_occurrence(_hash_pair(bigrams.text, bigrams.word))
    return {
        **bigrams._asdict(),
        "is_first": is_first,
        "label": block["label"].take(bigrams.text),
    }


@dataclass(frozen=True)
class _Counts:
    """The per-class count columns ``<name>_0`` and ``<name>_1``, with each class's share of their total."""

    columns: list[Column]
    shares: list[float]

    @classmethod
    def of(cls, df: DataFrame, name: str) -> "_Counts":
        columns = [col(f"{name}_{label}") for label in _CLASSES]
        totals = [(total or 0) + 1 for total in df.agg(*map(F.sum, columns)).first()]
        return cls(columns, [total / sum(totals) for total in totals])

    @property
    def _scaled(self) -> list[Column]:
        """Each class's count, scaled up to the combined size of both classes."""
        return [count / share for count, share in zip(self.columns, self.shares)]

    def differ(self, critical_value: float) -> Column:
        """Test whether the classes differ by `MIN_LIKELIHOOD_RATIO` and the G statistic reaches ``critical_value``."""
        terms = (
            when(count > 0, 2 * count * log(scaled / sum(self.columns))).otherwise(0.0)
            for count, scaled in zip(self.columns, self._scaled)
        )
        return (sum(terms) >= critical_value) & (
            greatest(*self._scaled) >= MIN_LIKELIHOOD_RATIO * least(*self._scaled)
        )

    def smoothed(self, is_significant: Column) -> list[Column]:
        """Return ``shared``, ``count_0`` and ``count_1``. Class counts equal ``shared`` unless ``is_significant``."""
        shared = sum(self.columns)
        class_counts = (
            when(is_significant, scaled).otherwise(shared) for scaled in self._scaled
        )
        return [
            shared.alias("shared"),
            *(
                count.alias(f"count_{label}")
                for label, count in zip(_CLASSES, class_counts)
            ),
        ]


def _to_matrix(table: pa.Table, column_names: list[str]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in column_names])


def _estimate_unigram_table(words: DataFrame, max_entries: int) -> _Table:
    count_columns = ["count_0", "count_1", "shared"]
    n_words, *totals = words.agg(F.count("*"), *map(F.sum, count_columns)).first()
    top_words = collect_most_frequent(words, "shared", max_entries)
    discounted = np.maximum(_to_matrix(top_words, count_columns) - DISCOUNT, 0) / [
        total or 1 for total in totals
    ]
    backoff = 1 - discounted.sum(axis=0)
    # Reserve one extra vocabulary entry for out-of-vocabulary words.
    uniform = backoff[-1] / (n_words + 1)
    probabilities = discounted[:, :-1] + backoff[:-1] * (discounted[:, -1:] + uniform)
    return _Table.of(
        top_words["word"].to_numpy(), probabilities, backoff[:-1] * uniform
    )


def _estimate_bigram_tables(
    bigrams: DataFrame, max_entries: int
) -> tuple[_Table, _Table]:
    totals = bigrams.groupBy("previous").agg(
        *(F.sum(f"count_{label}").alias(f"total_{label}") for label in _CLASSES)
    )
    repeated = materialize(
        lookup_join(
            materialize(bigrams.filter("shared > 1")), materialize(totals), "previous"
        )
    )
    top_bigrams = collect_most_frequent(repeated, "shared", max_entries)
    discounted = np.maximum(
        _to_matrix(top_bigrams, ["count_0", "count_1"]) - DISCOUNT, 0
    )
    discounted /= np.maximum(_to_matrix(top_bigrams, ["total_0", "total_1"]), 1)
    previous = top_bigrams["previous"].to_numpy()
    contexts, context_indices = np.unique(previous, return_inverse=True)
    backoff = np.ones((len(contexts), len(_CLASSES)))
    np.subtract.at(backoff, context_indices, discounted)
    return _Table.of(
        _hash_pair(previous, top_bigrams["word"].to_numpy()), discounted, 0.0
    ), _Table.of(contexts, backoff, 1.0)
