"""Encode batches of texts into token ids using a public tokenizer file."""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from keymend.llm.arrays import lengths_to_offsets, from_list_array, concat_ranges

TOKEN_ID_DTYPE = np.dtype("<u4")
# Each worker caches the first words it sees, which include the frequent ones.
MAX_CACHED_WORDS = 1_000_000
WORDS_PER_CALL = 1000

# Normalizers that never operate across whitespace boundaries.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# First-stage pre-tokenizers that drop all whitespace.
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a ``tokenizers`` JSON file, so executors can call `encoder_of` without the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Encodes texts without truncation, padding or added special tokens.

    If the tokenizer handles each whitespace-delimited word independently, words are encoded once and cached. This
    produces the same ids and is several times faster.
    """

    def __init__(self, definition: str, markers_as_text: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = markers_as_text
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        self._known_words = pa.array([], pa.string())
        self._known_ids = np.zeros(0, TOKEN_ID_DTYPE)
        self._known_lengths = np.zeros(0, np.int64)
        self.n_ids = self._tokenizer.get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. ``texts`` must not contain nulls."""
        return (
            self._encode_by_word(texts) if self._by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        dict_array = texts.dictionary_encode()
        # Encode one text per call to stay on the task's own core; a batch call would start a thread per core.
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in dict_array.dictionary.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE)
        lengths = np.fromiter(map(len, id_lists), np.int64)
        return _gather_segments(ids, lengths, dict_array.indices.to_numpy())

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = from_list_array(
            pc.ascii_split_whitespace(texts.cast(pa.string()))
        )
        # Put cached words first so they keep their dictionary indices and new words are appended after them.
        dict_array = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        n_cached = len(self._known_words)
        starts = range(n_cached, len(dict_array.dictionary), WORDS_PER_CALL)
        new_encodings = [
            self._encode_words(dict_array.dictionary[start : start + WORDS_PER_CALL])
            for start in starts
        ]
        ids, lengths = map(
            np.concatenate, zip((self._known_ids, self._known_lengths), *new_encodings)
        )
        if n_cached < MAX_CACHED_WORDS:
            self._known_words, self._known_ids, self._known_lengths = (
                dict_array.dictionary,
                ids,
                lengths,
            )
        token_ids, token_offsets = _gather_segments(
            ids, lengths, dict_array.indices[n_cached:].to_numpy()
        )
        return token_ids, token_offsets[word_offsets]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )


def _gather_segments(
    ids: np.ndarray, lengths: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the segments of ``ids`` selected by ``indices`` and return them with their offsets."""
    return ids[
        concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])
    ], lengths_to_offsets(lengths[indices])


@lru_cache(maxsize=1)
def encoder_of(definition: str, markers_as_text: bool = False) -> Encoder:
    """Return the worker's `Encoder`, which is cached across tasks.

    With ``markers_as_text``, special token strings that appear in a text are encoded as ordinary text.
    """
    return Encoder(definition, markers_as_text)


def _supports_per_word_encoding(definition: dict) -> bool:
    def get_steps(stage: str, key: str) -> list[dict]:
        return (
            definition[stage].get(key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    added_token_chars = chain.from_iterable(
        token["content"] for token in definition.get("added_tokens", [])
    )
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(
            step in _WORD_SPLITTERS
            for step in get_steps("pre_tokenizer", "pretokenizers")[:1]
        )
        and all(
            step["type"] == "ByteLevel"
            for step in get_steps("pre_tokenizer", "pretokenizers")[1:]
        )
        and not any(char.isspace() for char in added_token_chars)
    )
