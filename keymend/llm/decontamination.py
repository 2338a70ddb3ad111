"""Detect benchmark contamination in documents with greedy string tiling, which is robust to reordered passages.

1. A *seed* is an n-gram of ``min_match`` words; every tile consists of seeds shared by the document and the item.
2. A single scan reduces each document to the words in seeds that pass a bitmap filter of the benchmark's seeds.
3. Those seeds are joined to the items' seeds, keeping the pairs with enough overlap to reach the minimum coverage.
4. Each candidate pair is tiled. Items are deduplicated by text, so duplicates on both sides cause no join explosion.

The filter has a fixed size and no false negatives, so results are complete for a benchmark of any size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    struct,
)

from keymend.llm.arrays import from_list_array, segment_ids, to_list_array
from keymend.llm.corpus import select_id_and_text, text_key, text_or_empty
from keymend.llm.tasks import Columns, map_partitions, map_texts
from keymend.llm.tiling import greedy_string_tiling
from keymend.llm.words import PUNCTUATION_TRANSLATION, hash_ngrams, hash_words
from keymend.operators.joins import lookup_join
from keymend.sources.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5
FILTER_BITS = 1 << 27
# A seed shared by more than this many items is treated as boilerplate, such as a question template.
COMMON_SEED_THRESHOLD = 16

_DOCUMENT_KEYS = ["doc_id", "text_key"]
_MATCHES_SCHEMA = (
    "doc_id long, text_key long, item_id long, n_items long, coverage double, "
    "tiles array<struct<item_start: long, doc_start: long, length: long>>"
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the (document, item) pairs whose tiles cover at least ``min_coverage`` of the item's words.

    Word comparison ignores ASCII punctuation and case. Null or empty texts never match, nor do items with fewer
    than ``min_match`` words. Rows with the same id and text are deduplicated; different texts with the same id, or
    a null id, are matched separately. Items with identical text produce one pair, under their lowest id.
    If either table is empty, the result is empty.

    Args:
        benchmark: the benchmark items, with ``item_id`` and ``text``.
        min_match: the minimum tile length, in words.

    Returns:
        ``doc_id``, ``text_key`` (see `corpus.text_key`), ``item_id``, ``n_items`` (the number of items with that
        text), ``coverage`` and ``tiles``: longest first, each with the 0-based word offsets ``item_start`` and
        ``doc_start``, and a ``length`` in words.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    items = _prepare_benchmark_items(benchmark, min_match)
    seed_filter = docs.sparkSession.sparkContext.broadcast(_build_seed_filter(items))
    excerpts = map_texts(
        select_id_and_text(docs).withColumn("text_key", text_key()),
        partial(
            _extract_candidate_excerpts, seed_filter=seed_filter, min_match=min_match
        ),
        "doc_id long, text_key long, seeds array<long>, doc_words array<long>, positions array<long>",
    )
    excerpts = materialize(
        excerpts.filter(size("seeds") > 0).dropDuplicates(_DOCUMENT_KEYS)
    )

    doc_seeds = excerpts.select(
        *_DOCUMENT_KEYS, explode(array_distinct("seeds")).alias("seed")
    )
    candidates = materialize(
        lookup_join(
            doc_seeds,
            materialize(_select_discriminative_seeds(items, min_match, min_coverage)),
            "seed",
            "inner",
        )
        .groupBy(*_DOCUMENT_KEYS, "item", "n_words", "n_stock_words")
        .agg(F.sum("n_places").alias("n_places"))
        .filter(
            (col("n_stock_words") + min_match * col("n_places")) / col("n_words")
            >= min_coverage
        )
        .select(*_DOCUMENT_KEYS, "item")
    )
    pairs = lookup_join(
        candidates, excerpts.drop("seeds"), _DOCUMENT_KEYS, "inner", null_safe=True
    )
    pairs = lookup_join(
        pairs, items.drop("seeds"), "item", "inner", keys_from=candidates
    )
    tiled = map_partitions(
        pairs, partial(_tile_pairs, min_match=min_match), _MATCHES_SCHEMA
    )
    return tiled.filter(col("coverage") >= min_coverage)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Flag each row of ``docs`` as contaminated or clean, using `find_benchmark_matches`.

    Returns:
        ``doc_id``, ``contaminated``, ``n_items`` and, for the item with the highest coverage (lowest id on ties),
        ``item_id``, ``coverage`` and ``n_tiles``. A clean document has a null ``item_id`` and zero counts and coverage.
    """
    best = F.min(
        struct(
            (-col("coverage")).alias("rank"),
            "item_id",
            "coverage",
            size("tiles").alias("n_tiles"),
        )
    )
    matches = find_benchmark_matches(docs, benchmark, min_match, min_coverage)
    summary = materialize(
        matches.groupBy(*_DOCUMENT_KEYS).agg(
            F.sum("n_items").alias("n_items"), best.alias("best")
        )
    )
    doc_keys = select_id_and_text(docs).select("doc_id", text_key().alias("text_key"))
    return lookup_join(
        materialize(doc_keys), summary, _DOCUMENT_KEYS, null_safe=True
    ).select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("best.coverage", lit(0.0)).alias("coverage"),
        coalesce("best.n_tiles", lit(0)).alias("n_tiles"),
    )


def _prepare_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """Return one row per distinct item text, with a surrogate key and its ordered word and seed hashes."""

    def hash_batch(block: pa.RecordBatch) -> Columns:
        words = hash_words(block["text"], PUNCTUATION_TRANSLATION)
        seeds = hash_ngrams(words, min_match)
        passthrough = {name: block[name] for name in ("item_id", "n_items")}
        return {
            **passthrough,
            "item_words": to_list_array(*words),
            "seeds": to_list_array(*seeds),
        }

    distinct_items = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    texts = distinct_items.groupBy("text").agg(
        F.min("item_id").alias("item_id"), count("*").alias("n_items")
    )
    items = map_texts(
        texts,
        hash_batch,
        "item_id long, n_items long, item_words array<long>, seeds array<long>",
    )
    return materialize(items.withColumn("item", monotonically_increasing_id()))


def _build_seed_filter(items: DataFrame) -> np.ndarray:
    """Build a bitmap of `FILTER_BITS` bits, packed as int64, where each seed sets the bit indexed by its low bits."""
    bits = items.select(explode("seeds").alias("seed")).select(
        col("seed").bitwiseAND(FILTER_BITS - 1).alias("bit")
    )
    cells = bits.groupBy(shiftright("bit", 6).alias("cell")).agg(
        expr("bit_or(shiftleft(1L, bit % 64)) AS bits")
    )
    nonzero_cells = cells.toArrow()
    seed_filter = np.zeros(FILTER_BITS // 64, np.int64)
    seed_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return seed_filter


def _extract_candidate_excerpts(
    block: pa.RecordBatch, seed_filter: Broadcast, min_match: int
) -> Columns:
    """Return each document's seeds that pass the filter, with the words they cover and those words' positions."""
    words = hash_words(block["text"], PUNCTUATION_TRANSLATION)
    seeds = hash_ngrams(words, min_match)
    bits = seeds.hashes & (64 * len(seed_filter.value) - 1)
    hits = np.flatnonzero((seed_filter.value[bits >> 6] >> (bits & 63)) & 1)
    hit_offsets = np.searchsorted(hits, seeds.bounds)
    seed_starts = hits + (words.bounds - seeds.bounds)[segment_ids(hit_offsets)]
    covered = np.unique(seed_starts[:, None] + np.arange(min_match))
    offsets = np.searchsorted(covered, words.bounds)
    return {
        "doc_id": block["doc_id"],
        "text_key": block["text_key"],
        "seeds": to_list_array(seeds.hashes[hits], hit_offsets),
        "doc_words": to_list_array(words.hashes[covered], offsets),
        "positions": to_list_array(
            covered - words.bounds[segment_ids(offsets)], offsets
        ),
    }


def _select_discriminative_seeds(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select the seeds to use as join keys for each item, with their occurrence counts in that item.

    Joining on a common seed would pair all items and documents that contain it. Its words are assumed to match
    instead (``n_stock_words``), except in items that could reach ``min_coverage`` from common seeds alone.
    """
    seeds = items.select(
        "item",
        size("item_words").alias("n_words"),
        posexplode("seeds").alias("place", "seed"),
    )
    seed_flags = seeds.groupBy("seed").agg(
        (count_distinct("item") > COMMON_SEED_THRESHOLD).alias("is_stock")
    )
    seeds = materialize(
        lookup_join(seeds, materialize(seed_flags.filter("is_stock")), "seed")
    )
    word_positions = sequence("place", col("place") + min_match - 1)
    assumed_matches = (
        seeds.filter("is_stock")
        .select("item", "n_words", explode(word_positions).alias("word"))
        .groupBy("item", "n_words")
        .agg(count_distinct("word").alias("n_stock_words"))
        .filter(col("n_stock_words") / col("n_words") < min_coverage)
    )
    return (
        seeds.join(assumed_matches, ["item", "n_words"], "left")
        .filter(isnull("is_stock") | isnull("n_stock_words"))
        .groupBy(
            "seed",
            "item",
            "n_words",
            coalesce("n_stock_words", lit(0)).alias("n_stock_words"),
        )
        .agg(count("*").alias("n_places"))
    )


def _tile_pairs(batches: Iterator[pa.RecordBatch], min_match: int) -> Iterator[Columns]:
    def split_by_row(list_array: pa.Array) -> list[np.ndarray]:
        values, offsets = from_list_array(list_array)
        return np.split(values.to_numpy(), offsets[1:])[:-1]

    for batch in batches:
        pairs = list(
            zip(
                *(
                    split_by_row(batch[name])
                    for name in ("item_words", "doc_words", "positions")
                )
            )
        )
        tilings = [greedy_string_tiling(*pair, min_match) for pair in pairs]
        yield {
            **{name: batch[name] for name in (*_DOCUMENT_KEYS, "item_id", "n_items")},
            "coverage": [
                sum(tile.length for tile in tiles) / len(pair[0])
                for pair, tiles in zip(pairs, tilings)
            ],
            "tiles": tilings,
        }
