"""Score documents by masked pseudo-likelihood: the sum of each token's log-probability given its context.

A token is a word with its punctuation, with A-Z lower-cased. The most frequent tokens each have a dedicated symbol
in the `window_network`, and the rest are hashed to shared symbols by suffix, so that::

    P(token | context) = P(symbol | context) * count(token) / count(symbol)

Counting and training both use the whole corpus. Each task trains a replica of the network on its partition, and
Spark periodically averages the replicas' parameters. The counts of the most frequent tokens are broadcast and the
rest are joined, so every token is scored with its own count.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
)

from keymend.llm.arrays import (
    HashIndex,
    segment_ids,
    run_offsets,
    segment_sums,
    to_list_array,
)
from keymend.llm.corpus import select_id_and_text, collect_most_frequent, text_key
from keymend.llm.tasks import Columns, map_partitions, map_texts, iter_text_blocks
from keymend.llm.window_network import Adam, Architecture, Prediction
from keymend.llm.words import WHITESPACE_TRANSLATION, WordSpans, find_word_spans
from keymend.operators.joins import lookup_join
from keymend.sources.scratch import materialize

BATCH_TOKENS = 2048
SUFFIX_BYTES = 3
_COUNTING_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent tokens in descending order of frequency, with per-symbol counts over all tokens.

    The lower half of the symbols is reserved for the top tokens, and the upper half for hashed suffixes.

    Attributes:
        log_shares: the log-probability of each vocabulary token given its symbol.
        symbol_counts: the occurrences of each symbol, including those of out-of-vocabulary (OOV) tokens.
    """

    index: HashIndex
    log_shares: np.ndarray
    symbol_counts: np.ndarray

    def encode(
        self, tokens: WordSpans, vocab_indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and its log-probability given that symbol, using a count of 1 for OOV tokens.

        Pass ``vocab_indices`` if the tokens have already been looked up in ``index``.
        """
        n_dedicated = len(self.symbol_counts) // 2
        if vocab_indices is None:
            vocab_indices = self.index.find(tokens.hashed().hashes)
        rare_indices = np.flatnonzero(
            vocab_indices >= min(n_dedicated, self.index.missing)
        )
        symbols = vocab_indices.copy()
        symbols[rare_indices] = _suffix_symbols(
            tokens, rare_indices, len(self.symbol_counts)
        )
        in_vocab = vocab_indices < self.index.missing
        oov_log_shares = -np.log1p(self.symbol_counts)
        return symbols, np.where(
            in_vocab,
            np.append(self.log_shares, 0)[vocab_indices],
            oov_log_shares[symbols],
        )


@dataclass(frozen=True)
class MaskedModel:
    """A trained network with its broadcast `Vocabulary`.

    Attributes:
        unlisted_counts: ``token`` and count ``n`` for all OOV tokens. Has the lifetime of a materialized table.
    """

    vocabulary: Broadcast
    architecture: Architecture
    parameters: np.ndarray
    unlisted_counts: DataFrame


class _ContextWindows:
    """The context window of each token in a block of texts. Windows never cross text boundaries."""

    def __init__(
        self, block: pa.RecordBatch, vocabulary: Vocabulary, architecture: Architecture
    ):
        tokens = find_word_spans(block["text"], WHITESPACE_TRANSLATION)
        radius = architecture.reach
        self.bounds = tokens.bounds
        self._hashes = tokens.hashed().hashes
        vocab_indices = vocabulary.index.find(self._hashes)
        self._is_unlisted = vocab_indices == vocabulary.index.missing
        self.symbols, self.log_shares = vocabulary.encode(tokens, vocab_indices)
        self._places = np.arange(len(self.symbols)) + radius * (
            1 + segment_ids(tokens.bounds)
        )
        self._padded = np.full(
            len(self.symbols) + radius * len(tokens.bounds),
            architecture.n_symbols,
            np.int32,
        )
        self._padded[self._places] = self.symbols
        self._offsets = np.delete(np.arange(-radius, radius + 1), radius)

    def batches(self, order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield mini-batches of contexts and target symbols in the given token order."""
        for start in range(0, len(order), BATCH_TOKENS):
            indices = order[start : start + BATCH_TOKENS]
            yield self._padded[
                self._offsets[:, None] + self._places[indices]
            ].T, self.symbols[indices]

    def unlisted(self) -> pa.ListArray:
        """Return, for each text, every distinct OOV ``token`` with its count ``n_uses`` in that text."""
        hashes = self._hashes[self._is_unlisted]
        text_ids = segment_ids(self.bounds)[self._is_unlisted]
        hashes = hashes[np.lexsort((hashes, text_ids))]
        runs = np.union1d(run_offsets(hashes), run_offsets(text_ids))
        token_counts = pa.StructArray.from_arrays(
            [hashes[runs[:-1]], np.diff(runs)], ["token", "n_uses"]
        )
        return to_list_array(
            token_counts,
            np.searchsorted(text_ids[runs[:-1]], np.arange(len(self.bounds))),
        )


def fit_masked_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    max_listed_tokens: int = 500_000,
    n_epochs: int = 1,
    n_averagings: int = 4,
    learning_rate: float = 0.02,
) -> MaskedModel:
    """Build the vocabulary and train on every token of every row. Empty input gives a model uniform over symbols.

    Args:
        max_listed_tokens: the maximum size of the broadcast vocabulary. The remaining counts stay in a DataFrame.
        n_averagings: the number of parameter-averaging rounds per epoch. Each round trains on a different shard
            of the documents.
        learning_rate: the initial learning rate, which decays linearly with each round.
    """
    docs = select_id_and_text(docs)
    vocabulary, oov_counts = _count_tokens(
        docs, architecture.n_symbols, max_listed_tokens
    )
    parameters = architecture.initial_parameters(vocabulary.symbol_counts, seed=0)
    model = MaskedModel(
        docs.sparkSession.sparkContext.broadcast(vocabulary),
        architecture,
        parameters,
        oov_counts,
    )
    n_steps = n_epochs * n_averagings
    for step in range(n_steps):
        shard = docs.filter(pmod(text_key(), lit(n_averagings)) == step % n_averagings)
        parameters = _train_and_average(
            shard, model, learning_rate * (1 - step / n_steps), seed=step
        )
        model = replace(model, parameters=parameters)
    return model


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Score every row, including duplicates and rows with a null id.

    Returns:
        ``doc_id``, ``n_tokens``, ``log_likelihood`` (the sum, in nats) and ``perplexity`` (per token; lower is more
        like the corpus). A null or wordless text has no tokens, a sum of 0 and a null perplexity.
    """
    vocabulary = model.vocabulary
    architecture = model.architecture
    parameters = model.parameters

    def score_block(block: pa.RecordBatch) -> Columns:
        windows = _ContextWindows(block, vocabulary.value, architecture)
        batches = windows.batches(np.arange(len(windows.symbols)))
        symbol_log_probs = [
            Prediction(architecture, parameters, *batch).log_probabilities()
            for batch in batches
        ]
        return {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(windows.bounds),
            "subtotal": segment_sums(
                np.concatenate([[], *symbol_log_probs]) + windows.log_shares,
                windows.bounds,
            ),
            "unlisted": windows.unlisted(),
        }

    schema = "doc_id long, n_tokens long, subtotal double, unlisted array<struct<token: long, n_uses: long>>"
    # doc_id may be duplicated or null, so add a surrogate key and materialize to keep it stable.
    rows = materialize(
        map_texts(select_id_and_text(docs), score_block, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    # The subtotal assumes a count of 1 for each OOV token, so only higher counts need a correction.
    oov_tokens = lookup_join(
        rows.select("row", inline("unlisted")),
        model.unlisted_counts.filter("n > 1"),
        "token",
        "inner",
    )
    corrections = oov_tokens.groupBy("row").agg(
        F.sum(col("n_uses") * log("n")).alias("rest")
    )
    total = col("subtotal") + coalesce("rest", lit(0.0))
    scored = rows.join(corrections, "row", "left").select(
        "doc_id", "n_tokens", total.alias("log_likelihood")
    )
    return scored.withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_tokens"))
    )


def _suffix_symbols(
    tokens: WordSpans, indices: np.ndarray, n_symbols: int
) -> np.ndarray:
    ends = tokens.ends[indices]
    suffixes = tokens._replace(
        starts=np.maximum(tokens.starts[indices], ends - SUFFIX_BYTES), ends=ends
    )
    return n_symbols // 2 + suffixes.hashed().hashes % (n_symbols - n_symbols // 2)


def _count_tokens(
    docs: DataFrame, n_symbols: int, max_listed_tokens: int
) -> tuple[Vocabulary, DataFrame]:
    """Return the vocabulary to broadcast and the counts of all OOV tokens."""

    def count_block(block: pa.RecordBatch) -> Columns:
        tokens = find_word_spans(block["text"], WHITESPACE_TRANSLATION)
        encoded = pa.array(tokens.hashed().hashes).dictionary_encode()
        codes = encoded.indices.to_numpy()
        example_indices = np.empty(len(encoded.dictionary), np.int64)
        example_indices[codes] = np.arange(len(codes))
        suffixes = _suffix_symbols(tokens, example_indices, n_symbols)
        return {
            "token": encoded.dictionary,
            "ending": suffixes,
            "n": np.bincount(codes),
        }

    counts = map_texts(
        docs, count_block, "token long, ending long, n long", _COUNTING_BLOCK_BYTES
    )
    counts = materialize(counts.groupBy("token", "ending").agg(F.sum("n").alias("n")))
    top_tokens = collect_most_frequent(counts, "n", max_listed_tokens).sort_by(
        [("n", "descending"), ("token", "ascending")]
    )
    tokens, suffixes, frequencies = (
        top_tokens[name].to_numpy() for name in ("token", "ending", "n")
    )
    # Tokens with tied counts are either all in the vocabulary or all excluded.
    oov_counts = (
        counts.filter(col("n") < int(frequencies[-1])) if len(frequencies) else counts
    )
    oov_by_suffix = oov_counts.groupBy("ending").agg(F.sum("n").alias("n")).toArrow()

    n_oov = np.bincount(
        oov_by_suffix["ending"].to_numpy(), oov_by_suffix["n"].to_numpy(), n_symbols
    )
    symbols = np.where(
        np.arange(len(tokens)) < n_symbols // 2, np.arange(len(tokens)), suffixes
    )
    # Reserve one pseudocount per symbol for unseen tokens.
    totals = np.bincount(symbols, frequencies, n_symbols) + n_oov + 1
    return Vocabulary(
        HashIndex(tokens), np.log(frequencies / totals[symbols]), totals - 1
    ), oov_counts.select("token", "n")


def _train_and_average(
    docs: DataFrame, model: MaskedModel, learning_rate: float, seed: int
) -> np.ndarray:
    """Train a model replica on each partition and average the parameters, weighted by token count."""
    vocabulary = model.vocabulary
    architecture = model.architecture
    initial_parameters = model.parameters

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        optimiser = Adam(initial_parameters, learning_rate)
        rng = np.random.default_rng(seed)
        n_tokens = 0
        for block in iter_text_blocks(batches):
            windows = _ContextWindows(block, vocabulary.value, architecture)
            n_tokens += len(windows.symbols)
            for batch in windows.batches(rng.permutation(len(windows.symbols))):
                optimiser.step(
                    Prediction(architecture, optimiser.parameters, *batch).gradient()
                )
        if n_tokens:
            indices = np.arange(len(initial_parameters))
            yield {
                "place": indices,
                "value": optimiser.parameters,
                "n_tokens": np.full(len(indices), n_tokens),
            }

    replicas = map_partitions(
        docs.select("text"), train_partition, "place int, value float, n_tokens long"
    )
    weighted_mean = F.sum(col("value").cast("double") * col("n_tokens")) / F.sum(
        "n_tokens"
    )
    averaged = replicas.groupBy("place").agg(weighted_mean.alias("value")).toArrow()
    parameters = model.parameters.copy()
    parameters[averaged["place"].to_numpy()] = averaged["value"].to_numpy()
    return parameters
