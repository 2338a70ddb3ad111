"""An exact Jaccard similarity self-join on word shingles, using prefix trees.

1. **Order.** Compute the document frequency of every shingle. A shingle unique to one document can't overlap and
   only counts towards the set size. Shingles with identical posting lists are merged into one weighted *token*.
   Each document's tokens are sorted by ascending frequency.
2. **Deduplicate.** Documents with equal sizes and tokens have the same links, so they are processed as one *set*.
3. **Partition.** The first shared token of two similar sets lies in a short prefix of both (prefix filtering). Each
   token belongs to one *neighbourhood*, and a set is replicated to the neighbourhoods of its prefix tokens. A large
   neighbourhood is split into cells of bounded size.
4. **Join.** Each cell indexes its sets in a `PrefixTree` and probes it. It returns link counts and a spanning forest
   instead of the pairs, and Spark merges the forests into connected components.

Shingles are compared by 64-bit hashes. Nothing is sampled or capped.
"""

from fractions import Fraction
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from keymend.llm.arrays import (
    HashIndex,
    from_list_array,
    mix64,
    segment_ids,
    run_offsets,
    to_list_array,
)
from keymend.llm.corpus import collect_most_frequent, deduplicate_by_id
from keymend.llm.prefix_tree import PrefixTree
from keymend.llm.tasks import Columns, map_groups, map_texts
from keymend.llm.words import (
    WHITESPACE_TRANSLATION,
    HashedTexts,
    distinct_per_text,
    hash_ngrams,
    hash_words,
)
from keymend.operators.graphs import connected_groups
from keymend.operators.joins import lookup_join
from keymend.sources.scratch import materialize

# Shingles in at least this many documents are counted before the shuffle, and their posting lists are never built.
COMMON_FROM = 1000
# Caps the broadcast list of common shingles. Beyond it, the least frequent are shuffled like any other shingle.
MAX_COMMON_SHINGLES = 1 << 22
POSTINGS_PER_BUCKET = 1_500_000
# A cell joins two slices of a neighbourhood. These are the approximate size limits of a slice.
SETS_PER_SLICE = 1024
TOKENS_PER_SLICE = 500_000

_SHUFFLE_BLOCK_BYTES = 4 << 20
_TOKEN_SCHEMA = "struct<frequency: long, token: long, weight: long>"


class _CommonShingles(NamedTuple):
    index: HashIndex
    frequencies: np.ndarray


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``, and group them.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. A null text or one without words has no shingles and no links. Rows are deduplicated by id,
    keeping the greatest text. A row with a null id has no links and a null component. Empty input returns no rows.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected
        component, including its own) and ``n_links`` (the number of directly linked documents).
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    docs = deduplicate_by_id(docs)
    common = docs.sparkSession.sparkContext.broadcast(
        _find_common_shingles(docs, shingle_words)
    )
    summarise = partial(
        _sizes_and_common_tokens, shingle_words=shingle_words, common=common
    )
    sizes = materialize(
        map_texts(
            docs,
            summarise,
            f"doc_id long, size long, common_tokens array<{_TOKEN_SCHEMA}>",
        )
    )

    members = materialize(
        _ordered_tokens(
            sizes, _shared_tokens(docs, sizes, shingle_words, common), min_jaccard
        )
    )
    set_aggs = [first(name).alias(name) for name in ("size", "n_shared", "tokens")]
    sets = materialize(
        members.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), count("*").alias("n_docs"), *set_aggs
        )
    )
    join_cell = partial(_join_cell, threshold=min_jaccard)
    cell_keys = ["neighbourhood", "tree_slice", "probe_slice"]
    forests = materialize(
        map_groups(
            _assign_cells(sets, min_jaccard),
            cell_keys,
            join_cell,
            "set_id long, root_id long, n_links long",
        )
    )

    linked = lookup_join(
        members.select("doc_id", "digest"),
        _linked_sets(sets, forests, min_jaccard),
        "digest",
        "inner",
    )
    return lookup_join(
        sizes.select("doc_id", "size"), materialize(linked.drop("digest")), "doc_id"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _shingle_sets(block: pa.RecordBatch, shingle_words: int) -> HashedTexts:
    words = hash_words(block["text"], WHITESPACE_TRANSLATION)
    return distinct_per_text(hash_ngrams(words, shingle_words, whole_if_short=True))


def _meets_threshold(part: Column, total: Column, threshold: Fraction) -> Column:
    return part * threshold.denominator >= total * threshold.numerator


def _find_common_shingles(docs: DataFrame, shingle_words: int) -> _CommonShingles:
    """Find hot shingles from their repeats within each block. The list affects the plan, never the result."""

    def count_repeated_shingles(block: pa.RecordBatch) -> Columns:
        shingles, counts = np.unique(
            _shingle_sets(block, shingle_words).hashes, return_counts=True
        )
        return {"shingle": shingles[counts > 2], "frequency": counts[counts > 2]}

    counts = map_texts(
        docs,
        count_repeated_shingles,
        "shingle long, frequency long",
        _SHUFFLE_BLOCK_BYTES,
    )
    totals = counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    top_shingles = collect_most_frequent(
        materialize(totals.filter(col("frequency") >= COMMON_FROM)),
        "frequency",
        MAX_COMMON_SHINGLES,
    )
    return _CommonShingles(
        HashIndex(top_shingles["shingle"].to_numpy()),
        top_shingles["frequency"].to_numpy(),
    )


def _sizes_and_common_tokens(
    block: pa.RecordBatch, shingle_words: int, common: Broadcast
) -> Columns:
    shingles, (index, frequencies) = _shingle_sets(block, shingle_words), common.value
    positions = index.find(shingles.hashes)
    hits = np.flatnonzero(positions != index.missing)
    tokens = pa.StructArray.from_arrays(
        [frequencies[positions[hits]], shingles.hashes[hits], np.ones_like(hits)],
        ["frequency", "token", "weight"],
    )
    common_tokens = to_list_array(tokens, np.searchsorted(hits, shingles.bounds))
    return {
        "doc_id": block["doc_id"],
        "size": shingles.counts,
        "common_tokens": common_tokens,
    }


def _shared_tokens(
    docs: DataFrame, sizes: DataFrame, shingle_words: int, common: Broadcast
) -> DataFrame:
    """Return each document's weighted tokens for the shingles that are neither common nor unique to it.

    Postings are shuffled as one pair of arrays per block and bucket, which is far cheaper than one row per posting.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_postings = sizes.agg(F.sum("size")).first()[0] or 1
    n_buckets = n_partitions * ceil(n_postings / (n_partitions * POSTINGS_PER_BUCKET))

    def bucket_postings(block: pa.RecordBatch) -> Columns:
        shingles = _shingle_sets(block, shingle_words)
        index = common.value.index
        uncommon = np.flatnonzero(index.find(shingles.hashes) == index.missing)
        buckets = (shingles.hashes[uncommon] % n_buckets).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        offsets = run_offsets(buckets[order])
        sorted_indices = uncommon[order]
        return {
            "bucket": buckets[order[offsets[:-1]]],
            "shingles": to_list_array(shingles.hashes[sorted_indices], offsets),
            "doc_ids": to_list_array(
                block["doc_id"].to_numpy()[
                    segment_ids(shingles.bounds)[sorted_indices]
                ],
                offsets,
            ),
        }

    schema = "bucket int, shingles array<long>, doc_ids array<long>"
    postings = map_texts(
        docs.filter(isnotnull("doc_id")), bucket_postings, schema, _SHUFFLE_BLOCK_BYTES
    )
    schema = "doc_id long, frequency long, token long, weight long"
    return map_groups(
        postings.repartitionById(n_partitions, "bucket"),
        ["bucket"],
        _aggregate_bucket_tokens,
        schema,
    )


def _aggregate_bucket_tokens(bucket: pa.Table) -> Columns:
    """Hash each shared shingle's posting list into a token, and count the shingles per document and token."""
    shingles, doc_ids = (
        from_list_array(bucket[name])[0].to_numpy() for name in ("shingles", "doc_ids")
    )
    order = np.argsort(shingles)
    counts = np.diff(run_offsets(shingles[order]))
    doc_ids = doc_ids[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]
    token_ids = np.add.reduceat(mix64(doc_ids), np.cumsum(counts) - counts)
    postings = pa.table(
        {
            "doc_id": doc_ids,
            "frequency": np.repeat(counts, counts),
            "token": np.repeat(token_ids, counts),
        }
    )
    weighted = postings.group_by(postings.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return {
        **{name: weighted[name] for name in postings.column_names},
        "weight": weighted["count_all"],
    }


def _ordered_tokens(
    sizes: DataFrame, shared_tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the documents that share enough shingles to possibly link, with their sorted tokens and a digest."""
    tokens_by_doc = (
        shared_tokens.repartition("doc_id")
        .groupBy("doc_id", "frequency", "token")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("doc_id")
        .agg(collect_list(struct("frequency", "token", "weight")).alias("other_tokens"))
    )
    tokens = coalesce(concat("other_tokens", "common_tokens"), "common_tokens")
    return (
        sizes.filter(isnotnull("doc_id") & (col("size") > 0))
        .join(tokens_by_doc, "doc_id", "left")
        .withColumn(
            "n_shared",
            aggregate(
                tokens["weight"], lit(0).cast("long"), lambda total, n: total + n
            ),
        )
        .filter(_meets_threshold(col("n_shared"), col("size"), threshold))
        .select("doc_id", "size", "n_shared", sort_array(tokens).alias("tokens"))
        .withColumn(
            "digest",
            unhex(
                sha2(concat_ws(" ", "size", col("tokens.token").cast("string")), 256)
            ),
        )
    )


def _prefix_tokens(threshold: Fraction) -> Column:
    """Return a set's prefix: the leading tokens at which enough shingles remain to reach the threshold."""

    def extend_prefix(acc: Column, weight: Column) -> Column:
        in_prefix = _meets_threshold(acc["rest"], col("size"), threshold).cast("int")
        return struct(
            (acc["rest"] - weight).alias("rest"),
            (acc["length"] + in_prefix).alias("length"),
        )

    initial = struct(col("n_shared").alias("rest"), lit(0).alias("length"))
    return F.slice(
        "tokens.token", 1, aggregate("tokens.weight", initial, extend_prefix)["length"]
    )


def _assign_cells(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Replicate each set to every cell that needs it, with its prefix tokens in that neighbourhood (``openers``).

    A token's neighbourhood is the smallest id of any set with that token in its prefix. Near-duplicates have almost
    the same prefix, so they are compared in a few neighbourhoods rather than once per token.
    """
    prefixes = sets.select(
        "set_id",
        size("tokens").alias("n_tokens"),
        explode(_prefix_tokens(threshold)).alias("token"),
    )
    prefixes = materialize(prefixes)
    neighbourhoods = prefixes.groupBy("token").agg(
        F.min("set_id").alias("neighbourhood"), count("*").alias("n_sets")
    )
    assignments = materialize(
        lookup_join(
            prefixes,
            materialize(neighbourhoods.filter("n_sets > 1").drop("n_sets")),
            "token",
            "inner",
        )
        .groupBy("set_id", "n_tokens", "neighbourhood")
        .agg(collect_list("token").alias("openers"))
    )
    n_slices = F.ceil(
        greatest(count("*") / SETS_PER_SLICE, F.sum("n_tokens") / TOKENS_PER_SLICE)
    )
    slice_counts = materialize(
        assignments.groupBy("neighbourhood").agg(n_slices.alias("n_slices"))
    )
    return (
        lookup_join(assignments, slice_counts, "neighbourhood")
        .join(sets, "set_id")
        .withColumn("own_slice", pmod(xxhash64("set_id"), "n_slices"))
        .withColumn("other_slice", explode(sequence(lit(0), col("n_slices") - 1)))
        .select(
            "neighbourhood",
            least("own_slice", "other_slice").alias("tree_slice"),
            greatest("own_slice", "other_slice").alias("probe_slice"),
            *("own_slice", "set_id", "n_docs", "size", "tokens", "openers"),
        )
    )


def _join_cell(cell: pa.Table, threshold: Fraction) -> Columns:
    """Join one cell, returning each linked set's count of linked documents and its smallest reachable set id."""
    cell = cell.sort_by([("own_slice", "ascending"), ("set_id", "ascending")])
    slices, set_ids, n_docs, sizes = (
        cell[name].to_numpy() for name in ("own_slice", "set_id", "n_docs", "size")
    )
    tokens, offsets = from_list_array(cell["tokens"])
    frequencies, token_ids, weights = (column.to_numpy() for column in tokens.flatten())
    token_ids, first_indices, inverse = np.unique(
        token_ids, return_index=True, return_inverse=True
    )
    frequency_order = np.argsort(frequencies[first_indices], kind="stable")
    ranked_sets = np.split(np.argsort(frequency_order)[inverse], offsets[1:-1])
    is_cell_prefix_token = np.isin(
        token_ids[frequency_order], from_list_array(cell["openers"])[0].to_numpy()
    )

    build_rows, probe_rows = (
        np.flatnonzero(slices == cell[name][0].as_py())
        for name in ("tree_slice", "probe_slice")
    )
    roots = set_ids.copy()
    n_links = np.zeros(len(set_ids), np.int64)
    if len(build_rows):
        tree = PrefixTree(
            ranked_sets, sizes, weights[first_indices[frequency_order]], build_rows
        )
        for row, matches in tree.links(probe_rows, threshold, is_cell_prefix_token):
            n_links[row] += n_docs[matches].sum()
            n_links[matches] += n_docs[row]
            roots_to_merge = np.append(roots[matches], roots[row])
            if roots_to_merge.min() != roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    is_linked = n_links > 0
    return {
        "set_id": set_ids[is_linked],
        "root_id": roots[is_linked],
        "n_links": n_links[is_linked],
    }


def _linked_sets(sets: DataFrame, forests: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``digest``, ``component_id`` and the per-document ``n_links`` for sets whose documents have links."""
    components = connected_groups(forests, "set_id", "root_id").toDF(
        "set_id", "component_id"
    )
    external_links = forests.groupBy("set_id").agg(F.sum("n_links").alias("n_outward"))
    # Documents in the same set overlap in exactly that set's tokens.
    has_internal_links = _meets_threshold(
        col("n_shared"), 2 * col("size") - col("n_shared"), threshold
    )
    n_links = coalesce("n_outward", lit(0)) + when(
        has_internal_links, col("n_docs") - 1
    ).otherwise(0)
    return materialize(
        sets.join(external_links, "set_id", "left")
        .join(components, "set_id", "left")
        .select(
            "digest",
            coalesce("component_id", "set_id").alias("component_id"),
            n_links.alias("n_links"),
        )
        .filter("n_links > 0")
    )
