"""Convert multi-speaker conversations into training examples, one from each speaker's perspective.

From a speaker's perspective, their own turns have the assistant role and are trained on. Everyone else is a named user.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    collect_set,
    concat,
    count,
    explode,
    floor,
    isnull,
    length,
    lit,
    nullif,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from keymend.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    to_list_array,
)
from keymend.llm.corpus import text_or_empty
from keymend.llm.tasks import Columns, map_texts
from keymend.llm.tokenizing import encoder_of, broadcast_tokenizer
from keymend.operators.joins import fan_out_join, lookup_join
from keymend.sources.scratch import materialize

# The ChatML markers that delimit a message.
START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"

_TURN_SORT_COLUMNS = ["is_unnumbered", "turn", "speaker", "content"]
_PERSPECTIVE_KEYS = ["conv_id", "perspective"]


def render_perspectives(
    turns: DataFrame, speaker_col: str = "role", turns_per_part: int = 128
) -> DataFrame:
    """Render each conversation in ``turns`` (``conv_id``, ``turn``, ``text`` and ``speaker_col``) once per participant.

    Turns by ``system`` remain system messages and get no perspective, so a system-only conversation produces no
    rows. Long conversations are split into parts of ``turns_per_part`` turns, numbered from 0, to avoid collecting
    them in full. Every participant gets every part, and concatenating their parts in order gives the full conversation.

    A null text is treated as empty, a null or empty speaker as ``unknown``, and a null ``conv_id`` as an ordinary id.
    Null turn numbers sort last. Ties on turn number are broken by speaker and text, and identical rows are
    deduplicated. ChatML markers inside a text are escaped. Empty input produces no rows.

    Returns:
        ``conv_id``, ``part``, ``n_parts``, ``perspective`` (the speaker), ``messages`` (``header``, ``content`` and
        ``trained``), ``text``, ``loss_spans`` (the 0-based ``start`` and ``end`` character offsets in ``text`` of each
        trained content with its end marker) and ``char_offset`` (the total length of this perspective's earlier parts).
    """
    normalized = turns.select(
        "conv_id",
        isnull("turn").alias("is_unnumbered"),
        "turn",
        coalesce(nullif(text_or_empty(speaker_col), lit("")), lit(UNKNOWN)).alias(
            "speaker"
        ),
        regexp_replace(text_or_empty(), r"<\|(im_start|im_end)\|>", "<| $1 |>").alias(
            "content"
        ),
    )
    # The row count only selects the plan: both paths give the same result when the distinct turns fit in one part.
    long_ids = materialize(
        normalized.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .drop("count")
    )
    if long_ids.isEmpty():
        return _render_unchunked(normalized)
    short_df, long_df = (
        lookup_join(normalized, long_ids, "conv_id", how, null_safe=True)
        for how in ("anti", "semi")
    )
    return _render_unchunked(short_df).unionByName(
        _render_chunked(long_df, turns_per_part)
    )


def _render_unchunked(turns: DataFrame) -> DataFrame:
    zero = lit(0).cast("long")
    one = lit(1).cast("long")
    parts = (
        turns.groupBy("conv_id")
        .agg(_collect_sorted_turns())
        .withColumns({"part": zero, "n_parts": one})
    )
    return _render_turns(
        parts.withColumn("perspective", _explode_participants())
    ).withColumn("char_offset", zero)


def _render_chunked(turns: DataFrame, turns_per_part: int) -> DataFrame:
    ranked = _with_prefix_sum(
        turns.distinct(), ["conv_id"], _TURN_SORT_COLUMNS, lit(1), "rank"
    )
    part_index = floor(F.col("rank") / turns_per_part).alias("part")
    parts = materialize(
        ranked.groupBy("conv_id", part_index).agg(_collect_sorted_turns())
    )
    # Wrap the id in a struct to make the join key null-safe.
    parts = parts.withColumn("dialogue", struct("conv_id"))
    part_counts = parts.groupBy("dialogue").agg(count("*").alias("n_parts"))
    participants = parts.select(
        "dialogue", _explode_participants().alias("perspective")
    ).distinct()
    expanded = fan_out_join(
        parts, materialize(participants.join(part_counts, "dialogue")), "dialogue"
    ).drop("dialogue")
    return _with_prefix_sum(
        _render_turns(expanded),
        _PERSPECTIVE_KEYS,
        ["part"],
        length("text"),
        "char_offset",
    )


def _with_prefix_sum(
    df: DataFrame, group_by: list[str], order_by: list[str], value: Column, name: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group, without shuffling a whole group to one task.

    The rows are range-partitioned. Only a partition's first group can start in an earlier partition, so each
    partition needs at most one carry-over sum.
    """

    def prefix_sum(col: Column, keys: list[str], order: list[str]) -> Column:
        return F.sum(col).over(
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    range_keys = [*group_by, "range"]
    totals = partitioned.groupBy(*range_keys).agg(F.sum(value).alias("total"))
    carry_over = totals.select(
        *range_keys, prefix_sum(F.col("total"), group_by, ["range"]).alias("carried")
    )
    joined = lookup_join(
        partitioned,
        materialize(carry_over.dropna(subset="carried")),
        range_keys,
        null_safe=True,
    )
    offset = coalesce("carried", lit(0)) + coalesce(
        prefix_sum(value, range_keys, order_by), lit(0)
    )
    return joined.withColumn(name, offset).drop("range", "carried")


def _collect_sorted_turns() -> Column:
    return sort_array(collect_set(struct(*_TURN_SORT_COLUMNS))).alias("turns")


def _explode_participants() -> Column:
    return explode(array_remove(array_distinct("turns.speaker"), SYSTEM))


def _render_turns(parts: DataFrame) -> DataFrame:
    """Replace ``turns`` with ``messages``, ``text`` and ``loss_spans``, rendered from the row's ``perspective``."""
    messages = parts.withColumn("messages", transform("turns", _turn_to_message)).drop(
        "turns"
    )
    text = array_join(transform("messages", _render_message), "")
    return messages.withColumns({"text": text, "loss_spans": _loss_spans()})


def _turn_to_message(turn: Column) -> Column:
    is_assistant = turn["speaker"] == F.col("perspective")
    user_header = concat(
        lit("user name="), regexp_replace(turn["speaker"], r"[\s<|>]+", "_")
    )
    header = (
        when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise(user_header)
    )
    return struct(
        header.alias("header"),
        turn["content"].alias("content"),
        is_assistant.alias("trained"),
    )


def _render_message(message: Column) -> Column:
    return concat(
        lit(START), message["header"], lit("\n"), message["content"], lit(END + "\n")
    )


def _loss_spans() -> Column:
    def add_message(acc: Column, message: Column) -> Column:
        start = acc["position"] + len(START) + length(message["header"]) + 1
        end = start + length(message["content"]) + len(END)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["trained"], appended).otherwise(acc["spans"])
        return struct((end + 1).alias("position"), spans.alias("spans"))

    no_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        "messages",
        struct(lit(0).alias("position"), no_spans.alias("spans")),
        add_message,
    )["spans"]


def tokenize_with_masks(rendered: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the ``messages`` from `render_perspectives` with ``token_ids`` and a ``loss_mask`` of the same length.

    `START` and `END` get the first two ids after the tokenizer's vocabulary. Headers and contents are encoded
    separately as plain text, so no token crosses a mask boundary and input text can't inject special tokens.
    The parts' tokens concatenate to those of the full conversation; ``token_offset`` counts those in earlier parts.
    """
    tokenize = partial(
        _tokenize, tokenizer=broadcast_tokenizer(rendered.sparkSession, tokenizer_path)
    )
    schema = f"{rendered.drop('messages').schema.toDDL()}, token_ids array<int>, loss_mask array<boolean>"
    single = map_texts(rendered.filter("n_parts = 1"), tokenize, schema)
    single = single.withColumn("token_offset", lit(0).cast("long"))
    if (multipart := rendered.filter("n_parts > 1")).isEmpty():
        return single
    parts = map_texts(multipart, tokenize, schema)
    return single.unionByName(
        _with_prefix_sum(
            parts, _PERSPECTIVE_KEYS, ["part"], size("token_ids"), "token_offset"
        )
    )


def _tokenize(block: pa.RecordBatch, tokenizer: Broadcast) -> Columns:
    encoder = encoder_of(tokenizer.value, markers_as_text=True)
    messages, message_offsets = from_list_array(block["messages"])
    headers, contents, trained = messages.flatten()

    def repeat_per_message(
        ids: np.ndarray | list[int],
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.tile(ids, len(messages)), len(ids) * np.arange(len(messages) + 1)

    start = repeat_per_message([encoder.n_ids])
    end = repeat_per_message([encoder.n_ids + 1])
    newline = repeat_per_message(encoder.encode(pa.array(["\n"]))[0])
    fields = [
        start,
        encoder.encode(headers),
        newline,
        encoder.encode(contents),
        end,
        newline,
    ]
    is_target = np.array([False, False, False, True, True, False])

    lengths = np.column_stack([np.diff(offsets) for _, offsets in fields])
    field_offsets = lengths_to_offsets(lengths.ravel())
    token_ids = np.empty(field_offsets[-1], np.int32)
    for field_index, (ids, _) in enumerate(fields):
        token_ids[
            concat_ranges(
                field_offsets[field_index : -1 : len(fields)], lengths[:, field_index]
            )
        ] = ids
    mask = np.repeat(
        np.outer(trained.to_numpy(zero_copy_only=False), is_target), lengths.ravel()
    )
    offsets = field_offsets[message_offsets * len(fields)]
    passthrough = dict(zip(block.column_names, block.columns))
    return {
        **passthrough,
        "token_ids": to_list_array(token_ids, offsets),
        "loss_mask": to_list_array(mask, offsets),
    }
