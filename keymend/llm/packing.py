"""Pack documents into training sequences, splitting only those longer than one sequence.

`tokenize_into_pieces` tokenizes the documents, `pack_pieces` assigns each piece a sequence and offset, and
`assemble_sequences` concatenates the token ids.
"""

from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from keymend.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from keymend.llm.bin_completion import pack_sizes
from keymend.llm.corpus import select_id_and_text
from keymend.llm.tasks import Columns, map_groups, map_texts
from keymend.llm.tokenizing import TOKEN_ID_DTYPE, encoder_of, broadcast_tokenizer
from keymend.sources.scratch import materialize

SEQUENCE_TOKENS = 2048
_BLOCK_BYTES = 4 << 20


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split the result into pieces of ``capacity`` tokens plus a remainder.

    A null or empty text produces only the EOS token. Rows with duplicate or null ids are tokenized too.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``token_ids``
        (little-endian unsigned 32-bit integers).
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_block(block: pa.RecordBatch) -> Columns:
        ids, bounds = encoder_of(tokenizer.value).encode(block["text"])
        ids = np.insert(ids, bounds[1:], eos_id)
        n_ids = np.diff(bounds) + 1
        n_pieces = -(-n_ids // capacity)
        row = segment_ids(lengths_to_offsets(n_pieces))
        piece = concat_ranges(0, n_pieces)
        lengths = np.minimum(n_ids[row] - piece * capacity, capacity)
        offsets = (lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
            np.int32
        )
        return {
            "doc_id": block["doc_id"].take(row),
            "piece": piece,
            "start": piece * capacity,
            "length": lengths,
            "token_ids": pa.Array.from_buffers(
                pa.binary(), len(row), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            ),
        }

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_texts(select_id_and_text(docs), tokenize_block, schema, _BLOCK_BYTES)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pieces_per_group: int = 16_384,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Pack pieces with a ``length`` of 1 to ``capacity`` into as few sequences as bin completion can find.

    Pieces are hash-partitioned into groups, so each group has roughly the table's length distribution, and each
    group is packed in one task. Duplicate rows are packed separately. Empty input returns no rows.

    Args:
        pieces_per_group: the average group size, which bounds memory use per task.
        steps_per_piece: the search budget. A group that exhausts it keeps the best packing found so far.

    Returns:
        The columns of ``pieces``, followed by ``sequence_id`` and ``offset`` (contiguous from 0), which replace
        any existing columns with those names.
    """
    # Materialize the row ids so that a retried task assigns rows to the same groups.
    row_id = monotonically_increasing_id().alias("number")
    rows = materialize(
        pieces.drop("sequence_id", "offset").select(struct("*").alias("row"), row_id)
    )
    n_groups = max(1, ceil(rows.count() / pieces_per_group))
    bucketed = rows.withColumn(
        "group", pmod(xxhash64("number"), lit(n_groups)).cast("int")
    )
    n_partitions = min(
        n_groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    pack = partial(
        _pack_group,
        capacity=capacity,
        n_groups=n_groups,
        steps_per_piece=steps_per_piece,
    )
    schema = f"{rows.select('row').schema.toDDL()}, sequence_id long, offset long"
    packed = map_groups(
        bucketed.repartitionById(n_partitions, "group"), ["group"], pack, schema
    )
    return packed.select("row.*", "sequence_id", "offset")


def _pack_group(
    group: pa.Table, capacity: int, n_groups: int, steps_per_piece: int
) -> Columns:
    lengths = group.flatten()["row.length"].to_numpy()
    bins = pack_sizes(lengths, capacity, steps_per_piece * len(lengths)).bins
    slot_lengths = np.concatenate(bins)
    slot_bounds = lengths_to_offsets([len(items) for items in bins])
    slot_bins = segment_ids(slot_bounds)
    slot_starts = lengths_to_offsets(slot_lengths)

    slots = np.empty(len(lengths), np.int64)
    slots[np.lexsort((group["number"].to_numpy(), lengths))] = np.argsort(
        slot_lengths, kind="stable"
    )
    return {
        "row": group["row"],
        "sequence_id": slot_bins[slots] * n_groups + group["group"][0].as_py(),
        "offset": slot_starts[slots] - slot_starts[slot_bounds[slot_bins[slots]]],
    }


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output by ``sequence_id`` into ``doc_ids``, ``lengths`` and concatenated ``token_ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    concatenated_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            concatenated_ids.alias("token_ids"),
        )
    )
