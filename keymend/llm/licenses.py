"""Detect license text in documents by diagonal voting, using only built-in Spark functions.

Every word n-gram of a document is hashed and joined to the template n-grams. Each hit votes for the *diagonal*
``document position - template position``. An exact copy puts all its votes on one diagonal, and each inserted or
deleted word shifts the remaining votes by one, so neighbouring diagonals are merged into one span. Each span is then
verified by its word-level edit distance from the template. Diagonals are merged at several gap sizes, up to the
largest shift an edit may cause, and the best span is kept, so spurious hits near a copy don't degrade the match.

The texts are scanned once and never shuffled: only the votes and one row per document are.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    decode,
    exists,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    levenshtein,
    lit,
    log2,
    lpad,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from keymend.llm.corpus import select_id_and_text, lower_ascii, text_key
from keymend.llm.license_templates import TEMPLATES, Template

# The templates are broadcast, so their total size is capped; this fits about thirty long licenses in full.
MAX_TEMPLATE_CHARACTERS = 1_000_000
# Verification encodes each distinct word of a template as one character below the surrogate range.
MAX_WORDS_PER_TEMPLATE = 50_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_DOCUMENT_KEYS = ["doc_id", "text_key", "n_words"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Find all template matches in each document, including fuzzy matches for templates that aren't ``exact``.

    Matching ignores ASCII punctuation and case. A null text is treated as empty and has no spans. Rows with the
    same id and text produce one row, with their votes summed; rows that only share an id, or have a null id, are
    scanned separately. Spans of different templates may overlap. Empty input returns no rows.

    Args:
        ngram_size: the number of words per n-gram. A shorter template is a single n-gram.
        min_similarity: the minimum ``1 - edit distance / words`` of a span. It also limits how many words may be
            inserted or deleted at one position, which is always less than the template length.

    Returns:
        ``doc_id``, ``n_words`` and ``spans``, sorted by position. Each span has ``first_word`` and ``last_word``
        (zero-based), ``template`` (its index in ``templates``), ``label``, ``n_votes`` and ``similarity``.
    """
    templates_df, lengths = _build_template_table(docs.sparkSession, templates)
    ngram_lengths = sorted({min(ngram_size, length) for length in lengths})
    votes = _find_ngram_hits(
        docs,
        _build_template_ngrams(templates_df, ngram_size, ngram_lengths, min_similarity),
        ngram_lengths,
    )
    spans = _merge_diagonals(votes).join(broadcast(templates_df), "template", "left")

    span_words = F.slice("onward", 1, col("last_word") - col("first_word") + 1)
    spans = spans.withColumn(
        "similarity",
        when(isnotnull("template"), _edit_similarity(span_words, col("wording"))),
    )
    is_verified = col("similarity") >= when(col("exact"), 1.0).otherwise(min_similarity)
    span = struct(
        "first_word", "last_word", "template", "label", "n_votes", "similarity"
    )
    verified_spans = collect_set(when(is_verified, span)).alias("rivals")
    best_spans = (
        spans.groupBy(*_DOCUMENT_KEYS, "template", "region")
        .agg(verified_spans)
        .withColumn("spans", _suppress_overlapping_spans("rivals"))
    )
    per_document = best_spans.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(flatten(collect_list("spans"))).alias("spans")
    )
    return per_document.drop("text_key")


def _extract_words(text_col: str) -> Column:
    return regexp_extract_all(lower_ascii(text_col), lit(_WORD_PATTERN), 0)


def _ngram_hash(
    words_col: str, position_col: str, ngram_lengths: Sequence[int]
) -> Column:
    """Hash the ``gram_length`` words starting at ``position_col``."""
    hashes = (
        xxhash64(
            *(get(words_col, col(position_col) + offset) for offset in range(length))
        )
        for length in ngram_lengths
    )
    return coalesce(
        *(
            when(col("gram_length") == length, ngram)
            for length, ngram in zip(ngram_lengths, hashes)
        )
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> tuple[DataFrame, list[int]]:
    """Validate the template sizes, and return a DataFrame of tokenised templates along with their word counts."""
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"the templates must hold 1 to {MAX_TEMPLATE_CHARACTERS} characters; scan in several runs"
        )
    rows = (
        struct(*(lit(value).alias(name) for name, value in row._asdict().items()))
        for row in templates
    )
    indexed_df = spark.range(0, 1, 1, 1).select(
        posexplode(array(*rows)).alias("template", "row")
    )
    templates_df = indexed_df.select(
        "template",
        "row.label",
        "row.exact",
        _extract_words("row.text").alias("wording"),
    )
    lengths = [length for (length,) in templates_df.select(size("wording")).collect()]
    if not all(0 < length <= MAX_WORDS_PER_TEMPLATE for length in lengths):
        raise ValueError(f"each template must have 1 to {MAX_WORDS_PER_TEMPLATE} words")
    return templates_df, lengths


def _build_template_ngrams(
    templates_df: DataFrame,
    ngram_size: int,
    ngram_lengths: Sequence[int],
    min_similarity: float,
) -> DataFrame:
    length = size("wording")
    # With n insertions, the similarity is length / (length + n). Deletions cost more, so fewer are allowed.
    max_insertions = ceil(try_divide(length, lit(min_similarity))) - length
    # Two complete copies are at least one template length apart, so a smaller drift never merges them.
    max_drift = when(col("exact"), 0).otherwise(least(max_insertions, length - 1))
    return (
        templates_df.withColumn("gram_length", least(lit(ngram_size), length))
        .withColumn(
            "template_place", explode(sequence(lit(0), length - col("gram_length")))
        )
        .select(
            _ngram_hash("wording", "template_place", ngram_lengths).alias("gram"),
            col("gram_length").alias("template_gram_length"),
            "template",
            "template_place",
            length.alias("template_length"),
            max_drift.alias("drift"),
            get("wording", col("template_place") - 1).alias("word_before"),
        )
    )


def _find_ngram_hits(
    docs: DataFrame, template_ngrams: DataFrame, ngram_lengths: Sequence[int]
) -> DataFrame:
    """Return one row per n-gram hit, keeping unmatched rows at the first position so that no document is dropped.

    A hit that starts a run on its diagonal includes the words from that position onward, for verification.
    """
    tokenised = select_id_and_text(docs).select(
        "doc_id", text_key().alias("text_key"), _extract_words("text").alias("words")
    )
    doc_ngrams = (
        tokenised.select("*", posexplode_outer("words").alias("place", "word"))
        .withColumn("gram_length", explode(lit(list(ngram_lengths))))
        .withColumn("doc_gram", _ngram_hash("words", "place", ngram_lengths))
    )
    # Also check the length: an n-gram truncated by the end of the text hashes the same as a shorter one.
    is_hit = (col("doc_gram") == col("gram")) & (
        col("gram_length") <= col("template_gram_length")
    )
    continues_run = coalesce(
        get("words", col("place") - 1) == col("word_before"), lit(False)
    )
    lookahead_words = F.slice("words", col("place") + 1, 2 * col("template_length"))
    return (
        doc_ngrams.join(broadcast(template_ngrams), is_hit, "left")
        .filter(isnotnull("template") | (coalesce("place", lit(0)) == 0))
        .select(
            "doc_id",
            "text_key",
            size("words").cast("long").alias("n_words"),
            "template",
            "drift",
            (col("place") - col("template_place")).alias("diagonal"),
            col("place").alias("first_word"),
            (col("place") + col("gram_length") - 1).alias("last_word"),
            lit(1).alias("n_votes"),
            when(~continues_run, lookahead_words).alias("onward"),
        )
    )


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    """Count the votes per diagonal, and merge diagonals that are at most the template's ``drift`` apart.

    Merged diagonals form a ``region``, which is also split at gaps larger than 1, 2, 4 and so on to produce
    additional candidate spans.
    """
    span_aggs = (
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.sum("n_votes").alias("n_votes"),
        min_by("onward", "first_word").alias("onward"),
    )
    diagonals = votes.groupBy(*_DOCUMENT_KEYS, "template", "drift", "diagonal").agg(
        *span_aggs
    )
    diagonal_window = Window.partitionBy(*_DOCUMENT_KEYS, "template").orderBy(
        "diagonal"
    )
    gaps = diagonals.withColumn(
        "gap", col("diagonal") - lag("diagonal").over(diagonal_window)
    )
    regions = gaps.withColumn(
        "region", count_if(col("gap") > col("drift")).over(diagonal_window)
    )

    powers = sequence(lit(0), ceil(log2(greatest("drift", lit(1)))))
    band_window = Window.partitionBy(
        *_DOCUMENT_KEYS, "template", "region", "power"
    ).orderBy("diagonal")
    band = count_if(col("gap") > F.pow(2, "power")).over(band_window)
    bands = regions.withColumn("power", explode(powers)).withColumn("band", band)
    return bands.groupBy(*_DOCUMENT_KEYS, "template", "region", "power", "band").agg(
        *span_aggs
    )


def _suppress_overlapping_spans(spans_col: str) -> Column:
    """Greedily select non-overlapping spans by descending similarity, then votes (non-maximum suppression)."""

    def with_sort_key(span: Column) -> Column:
        return struct(
            span["similarity"].alias("similarity"),
            span["n_votes"].alias("n_votes"),
            span.alias("span"),
        )

    def append_if_disjoint(selected: Column, span: Column) -> Column:
        def overlaps(other: Column) -> Column:
            return (other["first_word"] <= span["last_word"]) & (
                span["first_word"] <= other["last_word"]
            )

        return when(exists(selected, overlaps), selected).otherwise(
            array_append(selected, span)
        )

    ranked_spans = sort_array(transform(spans_col, with_sort_key), asc=False)["span"]
    return aggregate(ranked_spans, F.slice(ranked_spans, 1, 0), append_if_disjoint)


def _edit_similarity(span_words: Column, template_words: Column) -> Column:
    """Return one minus the word-level Levenshtein distance, normalised by the length of the longer sequence."""

    def encode_words(words: Column) -> Column:
        # One character per word: its first position in the template, or 0 if it isn't in the template.
        codes = transform(
            words,
            lambda word: lpad(F.hex(array_position(template_words, word)), 4, "0"),
        )
        return decode(unhex(array_join(codes, "")), "UTF-16BE")

    return 1 - levenshtein(
        encode_words(span_words), encode_words(template_words)
    ) / greatest(size(span_words), size(template_words))
