"""Queries that run each operator with its production settings. Each takes ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``.
The ``sql`` folder has equivalent queries for the results, or parts of results, that can be expressed in SQL.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from keymend.llm.chat import render_perspectives, tokenize_with_masks
from keymend.llm.corpus import is_held_out
from keymend.llm.decontamination import flag_contamination
from keymend.llm.digest_index import DigestIndex
from keymend.llm.jaccard_join import find_near_duplicate_groups
from keymend.llm.license_templates import FAMILY_NAMES
from keymend.llm.licenses import scan_licenses
from keymend.llm.packing import tokenize_into_pieces, pack_pieces
from keymend.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from keymend.llm.quality import score_quality
from keymend.llm.tokenizing import resolve_tokenizer_path
from keymend.llm.toxicity import fit_toxicity, score_toxicity
from keymend.llm.url_filter import Rule, filter_urls
from keymend.queries.folder import read_table, create_scratch_output

SQL_FOLDER = Path(__file__).parent / "sql"

INDEX_BATCHES = 3
PACKING_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding those held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, in any order."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document for its text, loading a new digest index in batches."""
    return DigestIndex(spark, create_scratch_output(spark)).add(
        read_table(spark, data_dir, "documents"), INDEX_BATCHES
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, training_labels(spark, data_dir)))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions one of the four license families, and all licenses detected in it."""

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    family_spans = F.filter("spans", lambda span: span["template"] < len(FAMILY_NAMES))
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(family_spans).cast("long").alias("n_base"),
        array_min(family_spans["first_word"]).cast("long").alias("first_word"),
        array_max(family_spans["first_word"]).cast("long").alias("last_word"),
        format_labels(family_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching URL rule and verdict, falling back to the link graph if no rule matches."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its keep flag and its per-view scores."""
    return score_quality(
        read_table(spark, data_dir, "documents"), training_labels(spark, data_dir)
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, as text and tokens, each with a loss mask."""
    rendered = render_perspectives(read_table(spark, data_dir, "conversations"))
    return tokenize_with_masks(rendered, resolve_tokenizer_path(CHAT_TOKENIZER))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER),
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs, fit_masked_model(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and links at a Jaccard threshold of 0.75 over five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
