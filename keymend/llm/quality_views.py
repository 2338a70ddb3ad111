"""Feature extraction for the two co-training views of a document: text content, and page metadata and layout."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from keymend.llm.arrays import from_list_array, segment_ids, segment_sums, to_list_array
from keymend.llm.corpus import text_or_empty
from keymend.llm.tasks import Columns, map_texts
from keymend.llm.words import (
    PUNCTUATION_TRANSLATION,
    HashedTexts,
    distinct_per_text,
    hash_ngrams,
    hash_words,
    concat_text_bytes,
)

VIEWS = ("content", "metadata")
WORD_BUCKETS = 64
METADATA_BUCKETS = 32

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    *string.punctuation,
)
# All remaining bytes map to a final catch-all class.
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHARACTER_CLASSES),
    )
    for byte in range(256)
)
_VIEW_DIMENSIONS = {
    "content": WORD_BUCKETS + len(_CHARACTER_CLASSES) + 3,
    "metadata": METADATA_BUCKETS + 7,
}


def build_document_views(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Return each row's ``doc_id``, both `VIEWS` as feature arrays, and a ``key`` hashed from its text and metadata.

    ``content`` holds the relative frequencies of hashed words and character classes, plus repetition features.
    ``metadata`` holds the hashed ``metadata_columns`` (null counts as a value), plus size and layout features.
    """
    tags = array(*(xxhash64(lit(name), docs[name]) for name in metadata_columns)).cast(
        "array<long>"
    )
    rows = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), tags.alias("tags")
    )
    schema = "doc_id long, key long, content array<float>, metadata array<float>"
    return map_texts(
        rows.withColumn("key", xxhash64("text", "tags")), _compute_views, schema
    )


def view_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Return one view of `build_document_views` output as a feature matrix with one row per document."""
    return from_list_array(rows[view])[0].to_numpy().reshape(-1, _VIEW_DIMENSIONS[view])


def _compute_views(block: pa.RecordBatch) -> Columns:
    def as_lists(matrix: np.ndarray) -> pa.Array:
        return to_list_array(
            matrix.astype(np.float32).ravel(),
            np.arange(len(matrix) + 1) * matrix.shape[1],
        )

    content = as_lists(_content_features(block["text"]))
    metadata = as_lists(_metadata_features(block["text"], block["tags"]))
    return {
        "doc_id": block["doc_id"],
        "key": block["key"],
        "content": content,
        "metadata": metadata,
    }


def _histograms(values: np.ndarray, bounds: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return a normalized histogram per sequence, square-root scaled to give rare buckets more weight."""
    n_rows = len(bounds) - 1
    counts = np.bincount(
        segment_ids(bounds) * n_buckets + values % n_buckets,
        minlength=n_rows * n_buckets,
    )
    return np.sqrt(
        counts.reshape(n_rows, n_buckets) / np.maximum(np.diff(bounds), 1)[:, None]
    )


def _distinct_ratio(hashed: HashedTexts) -> np.ndarray:
    return distinct_per_text(hashed).counts / np.maximum(hashed.counts, 1)


def _content_features(texts: pa.Array) -> np.ndarray:
    text_bytes, byte_bounds = concat_text_bytes(texts, " ")
    char_classes = np.frombuffer(text_bytes.translate(_CLASS_OF_BYTE), np.uint8)
    words = hash_words(texts, PUNCTUATION_TRANSLATION)
    return np.column_stack(
        (
            _histograms(words.hashes, words.bounds, WORD_BUCKETS),
            _histograms(char_classes, byte_bounds, len(_CHARACTER_CLASSES) + 1),
            _distinct_ratio(words),
            _distinct_ratio(hash_ngrams(words, 3, whole_if_short=True)),
        )
    )


def _metadata_features(texts: pa.Array, tags: pa.Array) -> np.ndarray:
    tag_hashes, tag_bounds = from_list_array(tags)
    lines, bounds = from_list_array(pc.split_pattern(texts, "\n"))
    n_bytes = pc.binary_length(texts).to_numpy()
    n_lines = np.diff(bounds)
    line_lengths = pc.binary_length(lines).to_numpy()
    ends_with_period = pc.ends_with(lines, ".").to_numpy(zero_copy_only=False)
    n_sentences = pc.count_substring(texts, ". ").to_numpy() + segment_sums(
        ends_with_period, bounds
    )
    return np.column_stack(
        (
            _histograms(tag_hashes.to_numpy(), tag_bounds, METADATA_BUCKETS),
            np.log1p(n_bytes),
            1 / np.sqrt(1 + n_bytes),
            np.log(n_lines),
            segment_sums(np.log1p(line_lengths), bounds) / n_lines,
            segment_sums(ends_with_period, bounds) / n_lines,
            np.log1p(n_bytes / (1 + n_sentences)),
            _distinct_ratio(
                HashedTexts(lines.dictionary_encode().indices.to_numpy(), bounds)
            ),
        )
    )
