"""Look up integer ids in a table that is too large to broadcast, while shuffling few of the input rows.

Most ids are either absent from the table, which a Bloom filter detects, or among a few hot ids, whose lookup values
can be broadcast. Both structures are bounded in size and only route rows: every value comes from a join on the id.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    when,
)

from keymend.arguments import On, normalize_join_keys
from keymend.concurrency import map_concurrently
from keymend.functions.columns import all_quoted, unique_column_name
from keymend.functions.conditions import any_of, is_true, all_not_null
from keymend.functions.hashing import row_hash
from keymend.operators.row_sums import is_byte_comparable
from keymend.sources.scratch import materialize
from keymend.sources.sizes import (
    BYTES_PER_FIELD,
    get_broadcast_threshold,
    fits_broadcast,
    is_estimated_small,
    measure_size_bytes,
)

BITS_PER_ID = 16
# Below this many bits per id, the false positive rate is too high for a Bloom filter to be worth its cost.
MIN_BITS_PER_ID = 4
BITS_SET_PER_ID = 4
WORDS_PER_CELL = 16
# A broadcast table of narrow rows uses about this multiple of its size in memory, so a filter gets the same budget.
FILTER_TO_BROADCAST_LIMIT = 4
# An id is hot if it occurs at least this many times in the sample.
MIN_SAMPLED_USES = 2


@dataclass(frozen=True, eq=False)
class IdBloomFilter:
    """A Bloom filter of integer ids, stored as a broadcastable table with an array of 64-bit ``words`` per ``cell``."""

    cells: DataFrame
    n_cells: int

    @classmethod
    def of(cls, df: DataFrame, id_column: str, n_ids: int) -> Self | None:
        """Build a filter for a column of about ``n_ids`` ids, or return ``None`` if it would be too large to broadcast."""
        max_bits = (
            8 * FILTER_TO_BROADCAST_LIMIT * get_broadcast_threshold(df.sparkSession)
        )
        if n_ids * MIN_BITS_PER_ID > max_bits:
            return None
        n_cells = min(n_ids * BITS_PER_ID, max_bits) // (64 * WORDS_PER_CELL) + 1
        cell_index, word_index, bitmask = _bloom_position(id_column, n_cells)
        words = array(
            *(expr(f"bit_or(IF(word = {i}, bits, 0))") for i in range(WORDS_PER_CELL))
        )
        ids = df.select(cell_index.alias("cell"), id_column).repartition("cell")
        bit_positions = ids.select(
            "cell", word_index.alias("word"), bitmask.alias("bits")
        )
        return cls(
            materialize(bit_positions.groupBy("cell").agg(words.alias("words"))),
            n_cells,
        )

    def flag(self, df: DataFrame, id_column: str, flag: str) -> DataFrame:
        """Add a boolean column ``flag`` that is true for every id in the filter, and for a few false positives."""
        cell_index, word_index, bitmask = _bloom_position(id_column, self.n_cells)
        cell_column = unique_column_name("_cell", df)
        words_column = unique_column_name("_words", df)
        joined = df.join(
            broadcast(self.cells.toDF(cell_column, words_column)),
            cell_index == col(cell_column),
            "left",
        )
        return joined.withColumn(
            flag, is_true(get(words_column, word_index).bitwiseAND(bitmask) == bitmask)
        ).drop(cell_column, words_column)


def prefilter_by_ids(df: DataFrame, id_column: str, ids: DataFrame) -> DataFrame:
    """Keep the rows whose id is in the single-column table ``ids``, plus false positives, without shuffling ``df``."""
    bloom_filter = IdBloomFilter.of(ids, ids.columns[0], ids.count())
    flag = unique_column_name("_may_be_listed", df)
    return (
        df
        if bloom_filter is None
        else bloom_filter.flag(df, id_column, flag).filter(flag).drop(flag)
    )


def flag_possible_matches(
    df: DataFrame, other: DataFrame, on: On, flag: str, *, wildcards: bool = False
) -> DataFrame:
    """Add a boolean column ``flag`` that is false only if the key has no nulls and is definitely not in ``other``.

    Unflagged rows can bypass a shuffle join. Every row is flagged if a Bloom filter isn't worth its cost, or if equal
    keys may hash differently. With ``wildcards``, a null in a key of ``other`` matches any value.
    """
    left_keys, right_keys = map(all_quoted, zip(*normalize_join_keys(on).items()))
    other_keys_df = other.select(*right_keys)
    all_flagged = df.withColumn(flag, lit(True))
    same_types = all(
        a.dataType == b.dataType
        for a, b in zip(df.select(*left_keys).schema, other_keys_df.schema)
    )
    if not same_types or not is_byte_comparable(other_keys_df):
        return all_flagged
    if (
        get_broadcast_threshold(df.sparkSession) <= 0
        or is_estimated_small(df)
        or fits_broadcast(other)
    ):
        return all_flagged
    n_keys, n_null_free = other_keys_df.agg(
        count("*"), count_if(all_not_null(right_keys))
    ).first()
    if wildcards and n_null_free < n_keys:
        return all_flagged
    if (
        bloom_filter := IdBloomFilter.of(
            other_keys_df.select(row_hash(right_keys).alias("hash")), "hash", n_keys
        )
    ) is None:
        return all_flagged
    flagged = bloom_filter.flag(df.withColumn(flag, row_hash(left_keys)), flag, flag)
    return flagged.withColumn(flag, col(flag) | ~all_not_null(left_keys))


def _bloom_position(id_column: str, n_cells: int) -> tuple[Column, Column, Column]:
    """Return an id's cell index, word index and bitmask, each derived from a different part of one hash."""
    id_hash = f"xxhash64(CAST({id_column} AS BIGINT))"
    bitmask = " | ".join(
        f"shiftleft(1L, INT(shiftright({id_hash}, {6 * i}) & 63))"
        for i in range(BITS_SET_PER_ID)
    )
    high_bits = f"shiftrightunsigned({id_hash}, {6 * BITS_SET_PER_ID})"
    return (
        expr(f"({high_bits} DIV {WORDS_PER_CELL}) % {n_cells}"),
        expr(f"INT({high_bits} % {WORDS_PER_CELL})"),
        expr(bitmask),
    )


def look_up_ids(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    bloom_filters: Mapping[str, IdBloomFilter],
    id_sources: Mapping[str, Column],
) -> DataFrame:
    """Left-join each table in ``lookups``, on its first column, to the integer column of ``df`` with the same name.

    The id columns are dropped. Each must be null or equal to its expression in ``id_sources``, so it needn't be
    materialized. ``bloom_filters`` holds a filter of each table's ids. ``df`` is read twice.
    """
    for name in lookups:
        df = bloom_filters[name].flag(df, name, name)
    needs_lookup = any_of(map(col, lookups))
    candidates = materialize(df.filter(needs_lookup), compact=True)
    candidates = candidates.withColumns(
        {name: when(col(name), id_sources[name]) for name in lookups}
    )
    return look_up_by_frequency(candidates, lookups).unionByName(
        df.filter(~needs_lookup).drop(*lookups), allowMissingColumns=True
    )


def look_up_by_frequency(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Like `look_up_ids`, for when most ids have a match. ``df`` is read several times, so materialize it first.

    A row enters the chain of shuffle joins at its first rare id, and skips the chain if it has none. Lookup values for
    hot ids are joined last, so they are never shuffled.
    """
    n_rows = df.count()
    hot_lookups = map_concurrently(
        df.sparkSession,
        lookups,
        lambda name: _build_hot_id_lookup(df, n_rows, lookups[name]),
    )
    join_key = unique_column_name("_listed_id", df)
    is_rare = {name: unique_column_name(f"{name}_is_rare", df) for name in lookups}
    for name, hot_lookup in hot_lookups.items():
        df = df.join(
            broadcast(hot_lookup.select(col(name).alias(join_key))),
            col(name) == col(join_key),
            "left",
        )
        df = df.withColumn(is_rare[name], isnotnull(name) & isnull(join_key)).drop(
            join_key
        )

    shuffled, rare_ids = df.limit(0), []
    for name, lookup_df in lookups.items():
        shuffled = shuffled.unionByName(
            df.filter(col(is_rare[name])), allowMissingColumns=True
        )
        df = df.filter(~col(is_rare[name]))
        # To avoid skew, a row with a hot id in this column is partitioned by one of its earlier rare ids.
        rare_ids.insert(0, when(col(is_rare[name]), col(name)))
        join_condition = (coalesce(*rare_ids) == col(join_key)) & col(is_rare[name])
        shuffled = shuffled.join(
            lookup_df.withColumnRenamed(name, join_key).hint("merge"),
            join_condition,
            "left",
        ).drop(join_key)

    df = shuffled.unionByName(df, allowMissingColumns=True).drop(*is_rare.values())
    for name, hot_lookup in hot_lookups.items():
        hot_columns = {
            column: unique_column_name(f"{column}_known", df)
            for column in hot_lookup.columns[1:]
        }
        df = df.join(
            broadcast(hot_lookup.toDF(join_key, *hot_columns.values())),
            col(name) == col(join_key),
            "left",
        )
        df = df.withColumns(
            {column: coalesce(column, hot_columns[column]) for column in hot_columns}
        )
        df = df.drop(name, join_key, *hot_columns.values())
    return df


def _build_hot_id_lookup(df: DataFrame, n_rows: int, lookup_df: DataFrame) -> DataFrame:
    """Return the hot ids with their lookup values (null if unmatched), capped to fit the broadcast threshold."""
    id_column = lookup_df.columns[0]
    threshold = get_broadcast_threshold(df.sparkSession)
    max_ids = threshold // (BYTES_PER_FIELD * len(lookup_df.columns))
    sample = (
        df.select(id_column)
        .sample(min(1.0, MIN_SAMPLED_USES * max_ids / max(n_rows, 1)), seed=0)
        .dropna()
    )
    count_column = unique_column_name("_n_uses", lookup_df)
    hot_ids = materialize(
        sample.groupBy(id_column)
        .agg(count("*").alias(count_column))
        .filter(col(count_column) >= MIN_SAMPLED_USES)
    )
    hot_values = lookup_df.join(broadcast(hot_ids), id_column, "semi")
    hot_lookup = materialize(hot_ids.join(hot_values.hint("merge"), id_column, "left"))
    min_count = MIN_SAMPLED_USES
    # The sample size bounds the number of ids, but not the size of their lookup values.
    while measure_size_bytes(hot_lookup.drop(count_column)) > threshold:
        min_count *= 4
        hot_lookup = hot_lookup.filter(col(count_column) >= min_count)
    return hot_lookup.drop(count_column)
