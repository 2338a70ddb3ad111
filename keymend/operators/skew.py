"""Profile join key distributions and salt hot keys to spread them across tasks."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    rand,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType

from keymend.functions.columns import quoted
from keymend.sources.scratch import materialize
from keymend.sources.sizes import (
    BYTES_PER_FIELD,
    get_broadcast_threshold,
    get_shuffle_partitions,
)

SAMPLE_FRACTION = 0.01
# Ids are bucketed modulo this prime. The ``cell`` column holds the bucket number.
ID_CELLS = 65_521


class HotKeys:
    """Hot keys with one or more salt counts each, exposed as expressions that can be evaluated on any table.

    Keys that compare equal in a join always get the same salt counts. Hashing alone can't guarantee this because it
    ignores collations, so a collated column is first looked up among the hot values using its own collation.

    Args:
        hot_df: A bounded table with the ``key`` columns, cast to the join's types, and one column per salt count.
    """

    def __init__(self, hot_df: DataFrame, key: Sequence[str]):
        self._known_values = {
            position: _collect_as_array_literal(
                hot_df, name, hot_df.schema[name].dataType
            )
            for position, name in enumerate(key)
            if " collate " in hot_df.schema[name].dataType.simpleString()
        }
        fingerprint = self._fingerprint([col(name) for name in key]).alias(
            "fingerprint"
        )
        self._salts = {
            row.fingerprint: row
            for row in hot_df.select(fingerprint, *hot_df.drop(*key).columns).collect()
        }

    def __bool__(self) -> bool:
        return bool(self._salts)

    def n_salts(self, key: Sequence[Column], count_column: str) -> Column:
        """Return a hot key's salt count from ``count_column``, rounded up to a power of two, or 1 for other keys."""
        by_salt_count = defaultdict(list)
        for fingerprint, row in self._salts.items():
            by_salt_count[1 << (row[count_column] - 1).bit_length()].append(fingerprint)
        fingerprint = self._fingerprint(key)
        return coalesce(
            *(when(fingerprint.isin(keys), n) for n, keys in by_salt_count.items()),
            lit(1),
        )

    def _fingerprint(self, key: Sequence[Column]) -> Column:
        hot_values = self._known_values
        hash_inputs = [
            array_position(hot_values[i], column) if i in hot_values else column
            for i, column in enumerate(key)
        ]
        return xxhash64(*hash_inputs, *map(isnull, key))


def _collect_as_array_literal(
    df: DataFrame, column: str, data_type: DataType
) -> Column:
    return from_json(
        lit(df.agg(to_json(collect_list(column))).first()[0]), ArrayType(data_type)
    )


def add_salt(
    df: DataFrame, n_salts: Column, salt_source: Column, salt_column: str
) -> DataFrame:
    """Assign each row a salt, computed as ``salt_source`` modulo its key's ``n_salts``."""
    return df.withColumn(salt_column, pmod(salt_source, n_salts).cast("int"))


def explode_salts(df: DataFrame, n_salts: Column, salt_column: str) -> DataFrame:
    """Replicate each row once for every salt that `add_salt` can assign to its key."""
    return df.withColumn(salt_column, explode(sequence(lit(0), n_salts - 1)))


@dataclass(frozen=True)
class KeyProfile:
    """Distribution statistics for one join key, computed by `KeyProfiles`.

    Attributes:
        sample: The key columns and their sampled row count ``n``. Affects the plan, never the result.
        id_ranges: For an integer id key, the ``lowest`` and ``highest`` id per bucket (``cell``), over all rows.
        totals: ``n_sampled``, ``n_hottest`` and ``n_cells``.
    """

    sample: DataFrame
    id_ranges: DataFrame | None
    totals: Row

    @property
    def has_few_ids(self) -> bool:
        """Whether most ids have their own bucket and the ranges are small enough to broadcast."""
        max_buckets = min(
            ID_CELLS // 8,
            get_broadcast_threshold(self.sample.sparkSession) // (3 * BYTES_PER_FIELD),
        )
        return self.id_ranges is not None and self.totals.n_cells <= max_buckets

    def within_id_ranges(self, df: DataFrame, id_column: Column) -> DataFrame:
        """Filter ``df`` to the rows whose id may occur as a key, with no false negatives."""
        bucket, min_id, max_id = (
            self.id_ranges[name] for name in ("cell", "lowest", "highest")
        )
        in_range = (pmod(id_column, lit(ID_CELLS)) == bucket) & id_column.between(
            min_id, max_id
        )
        return df.join(broadcast(self.id_ranges), in_range, "semi")

    def share_between(self, min_id: int | None, max_id: int | None) -> float:
        """Estimate the fraction of rows with an id in this range. Return 1 if the sample is empty."""
        n_in_range = (
            self.sample.filter(self.sample[0].between(min_id, max_id))
            .agg(F.sum("n"))
            .first()[0]
        )
        return (
            (n_in_range or 0) / self.totals.n_sampled if self.totals.n_sampled else 1.0
        )

    def hot_keys(self, key_types: Sequence[DataType]) -> HotKeys | None:
        """Return the keys that fill over half an average shuffle partition, with ``n_salts`` scaled by row count."""
        threshold = max(
            1,
            self.totals.n_sampled
            / (2 * get_shuffle_partitions(self.sample.sparkSession)),
        )
        if self.totals.n_hottest <= threshold:
            return None
        key = self.sample.columns[:-1]
        cast_columns = (
            col(name).cast(data_type).alias(name)
            for name, data_type in zip(key, key_types)
        )
        n_salts = ceil(2 * col("n") / threshold).alias("n_salts")
        return HotKeys(
            self.sample.filter(col("n") > threshold).select(*cast_columns, n_salts), key
        )


class KeyProfiles:
    """A `KeyProfile` for each given key of a table, computed lazily in a single pass on first access."""

    def __init__(self, df: DataFrame, *keys: Sequence[str]):
        self._df = df
        self._keys = [tuple(key) for key in keys]

    def __getitem__(self, key: Sequence[str]) -> KeyProfile:
        return self._profiles[tuple(key)]

    def _is_id(self, key: Sequence[str]) -> bool:
        return len(key) == 1 and isinstance(
            self._df.schema[key[0]].dataType, IntegralType
        )

    @cached_property
    def _profiles(self) -> Mapping[tuple[str, ...], KeyProfile]:
        aliases = {
            name: f"part_{i}"
            for i, name in enumerate(
                dict.fromkeys(name for key in self._keys for name in key)
            )
        }
        counts = materialize(self._count(aliases))
        n_sampled = when(col("sampled"), col("n")).otherwise(0)
        aggregates = [F.sum(n_sampled), F.max(n_sampled), size(collect_set("cell"))]
        totals = {
            key_index: stats
            for key_index, *stats in counts.groupBy("number").agg(*aggregates).collect()
        }

        profiles = {}
        for key_index, key in enumerate(self._keys):
            key_counts = counts.filter(col("number") == key_index)
            ranges = key_counts.groupBy("cell").agg(
                F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
            )
            profiles[key] = KeyProfile(
                key_counts.filter("sampled").select(
                    *(aliases[name] for name in key), "n"
                ),
                ranges if self._is_id(key) else None,
                Row("n_sampled", "n_hottest", "n_cells")(
                    *totals.get(key_index, (0, 0, 0))
                ),
            )
        return profiles

    def _count(self, aliases: Mapping[str, str]) -> DataFrame:
        """For each key, count sampled rows by key value and unsampled ids by bucket."""

        def build_key_struct(key_index: int, key: Sequence[str]) -> Column:
            values = (
                when(col("sampled") & (name in key), col(alias)).alias(alias)
                for name, alias in aliases.items()
            )
            key_id = col(aliases[key[0]]) if self._is_id(key) else lit(None)
            return struct(
                lit(key_index).alias("number"), key_id.cast("long").alias("id"), *values
            )

        aliased_columns = (
            col(quoted(name)).alias(alias) for name, alias in aliases.items()
        )
        return (
            self._df.select(
                *aliased_columns, (rand(0) < SAMPLE_FRACTION).alias("sampled")
            )
            .select(
                "sampled",
                inline(
                    array(
                        *(
                            build_key_struct(key_index, key)
                            for key_index, key in enumerate(self._keys)
                        )
                    )
                ),
            )
            .filter(col("sampled") | isnotnull("id"))
            .groupBy(
                "number",
                "sampled",
                pmod("id", lit(ID_CELLS)).alias("cell"),
                *aliases.values(),
            )
            .agg(
                count("*").alias("n"),
                F.min("id").alias("lowest"),
                F.max("id").alias("highest"),
            )
        )
