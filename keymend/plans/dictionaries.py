"""First repair stage: find duplicate classes and strings, then use them to find duplicate values.

The main output is the value map, which is then used to remap every reference to a value.
"""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, when

from keymend.concurrency import run_concurrently
from keymend.errors import AmbiguousMatchError
from keymend.functions.conditions import all_not_null
from keymend.operators.duplicates import (
    duplicate_map,
    lower_case_key,
    find_duplicate_candidates,
)
from keymend.operators.joins import lookup_join
from keymend.operators.membership import flag_in, flag_null_aware_match
from keymend.operators.remap import delete_duplicates, repoint
from keymend.operators.rewrite import Rewrite
from keymend.plans.options import RepairOptions
from keymend.plans.stage import Stage, work_table
from keymend.sources.scratch import materialize
from keymend.sources.sizes import fits_broadcast
from keymend.sources.work_tables import WorkTables
from keymend.store import (
    CLASS_KEY,
    CLASSES,
    STRING_KEY,
    STRINGS,
    VALUE_KEY,
    VALUES,
    Tables,
    string_class_ids,
)

# The key that a value of a duplicate class would have in the original class.
_ORIGINAL_CLASS_JOIN_KEYS = {
    "_before_type_id": "actual_type_id",
    "_payload": "long_value",
}


class DictionaryStage(Stage, ABC):
    """Id maps and rewrites for the three dictionary tables: classes, strings and values."""

    @work_table
    def class_map(self) -> DataFrame:
        """Id map of duplicate classes, matched by name. Null names never match."""
        return duplicate_map(
            self.tables[CLASSES], CLASS_KEY, copies=self.options.copies
        )

    @work_table
    def string_map(self) -> DataFrame:
        """Id map of duplicate strings, matched by text and checksum with nulls treated as equal."""
        candidates = find_duplicate_candidates(self.tables[STRINGS], STRING_KEY)
        return duplicate_map(
            candidates, STRING_KEY, null_keys="group", copies=self.options.copies
        )

    @property
    @abstractmethod
    def value_map(self) -> DataFrame:
        """Flattened id map from each duplicate value to the value it merges into."""

    def classes(self) -> Rewrite:
        """Delete the duplicate classes."""
        return delete_duplicates(Rewrite.of(self.tables[CLASSES]), self.class_map)

    @abstractmethod
    def strings(self) -> Rewrite:
        """Lowercase lookup keys so that the fixed application finds exactly one row per string."""

    @abstractmethod
    def values(self) -> Rewrite:
        """Delete the merged values and remap the rest to the original classes and strings."""


class NewestCopyStage(DictionaryStage):
    """Merges the newest duplicate of each class into the original, leaving intermediate duplicates unchanged."""

    @cached_property
    def _affected_classes(self) -> DataFrame:
        """Classes whose values may change: each newest duplicate, plus the newest string class, duplicate or not."""
        is_string_class = col("java_class_name") == self.options.string_class
        is_duplicate = col("oldest") < col("actual_type_id")
        return (
            self.tables[CLASSES]
            .dropna(subset=CLASS_KEY)
            .groupBy(*CLASS_KEY)
            .agg(F.min("id").alias("oldest"), F.max("id").alias("actual_type_id"))
            .filter(is_duplicate | is_string_class)
            .select(
                "actual_type_id",
                when(is_duplicate, col("oldest")).alias("_before_type_id"),
                is_string_class.alias("_holds_strings"),
            )
        )

    def _affected_values(self) -> DataFrame:
        """Return the values of affected classes, with duplicate string ids remapped to the originals in ``_payload``.

        All other values pass through the repair without a shuffle.
        """
        values = lookup_join(
            self.tables[VALUES], self._affected_classes, "actual_type_id", "inner"
        )
        string_remap = repoint(
            values, {"long_value": self.string_map}, scope=col("_holds_strings")
        )
        payload = string_remap.new("long_value").alias("_payload")
        return string_remap.rows.select(
            *self.tables[VALUES].columns, "_before_type_id", payload
        )

    def _with_unaffected_values(self, *dfs: DataFrame) -> DataFrame:
        rows = lookup_join(
            self.tables[VALUES], self._affected_classes, "actual_type_id", "anti"
        )
        for df in dfs:
            rows = rows.unionByName(df, allowMissingColumns=True)
        return rows

    def repointed_values(self) -> Rewrite:
        """Return only the first step of the values rewrite: remapping the newest string class to original strings."""
        rows = self._with_unaffected_values(self._affected_values())
        assignments = {"long_value": coalesce("_payload", "long_value")}
        return self._with_given_names(
            VALUES, Rewrite(rows, self.tables[VALUES].columns, assignments)
        )

    @work_table
    def key_holders(self) -> DataFrame:
        """Keys that an affected value may collide with: those of the original classes, and any containing a null.

        Each key has its row count as ``_n_holders`` and its minimum id as ``_before_id``.
        """
        original_classes = self._affected_classes.select("_before_type_id")
        values = flag_in(
            self.tables[VALUES],
            original_classes,
            {"actual_type_id": "_before_type_id"},
            "_is_original",
        )
        return (
            values.filter(col("_is_original") | ~all_not_null(VALUE_KEY))
            .groupBy(*VALUE_KEY)
            .agg(F.min("id").alias("_before_id"), count("*").alias("_n_holders"))
        )

    @work_table
    def value_matches(self) -> DataFrame:
        """Affected values, each with the count and minimum id of its matches in the original class, if any."""
        affected, can_broadcast = run_concurrently(
            self.work.spark,
            self._affected_values,
            lambda: fits_broadcast(self.key_holders),
        )
        # A non-broadcast join scans its input twice, so materialize it to avoid recomputing the upstream join.
        rows = affected if can_broadcast else materialize(affected, compact=True)
        return lookup_join(rows, self.key_holders, _ORIGINAL_CLASS_JOIN_KEYS)

    @property
    def ambiguous_values(self) -> DataFrame:
        """Values with multiple matches in the original class."""
        return self.value_matches.filter("_n_holders > 1").selectExpr(
            "id",
            "_before_type_id AS before_type_id",
            "_payload AS long_value",
            "_n_holders AS n_holders",
        )

    @cached_property
    def value_map(self) -> DataFrame:
        """Id map of duplicate-class values that also exist in the original class, with both class ids and the payload."""
        if (
            self.options.strict
            and (example := self.ambiguous_values.first()) is not None
        ):
            raise AmbiguousMatchError(
                f"value {example.id} has {example.n_holders} equals in its original class"
            )
        return self.value_matches.filter(isnotnull("_before_id")).selectExpr(
            "id AS after_id",
            "_before_id AS before_id",
            "actual_type_id",
            "_before_type_id AS before_type_id",
            "_payload AS long_value",
        )

    @work_table
    def unmerged_values(self) -> DataFrame:
        """Unmatched affected values. Those in a duplicate class are ``_movable`` unless a null may hide a collision."""
        unmerged = self.value_matches.filter(isnull("_before_id"))
        flagged = flag_null_aware_match(
            unmerged,
            self.key_holders,
            _ORIGINAL_CLASS_JOIN_KEYS,
            "_in_doubt",
            through_nulls_only=True,
        )
        return flagged.withColumn(
            "_movable", isnotnull("_before_type_id") & ~col("_in_doubt")
        )

    @property
    def value_moves(self) -> DataFrame:
        """Values that move from a duplicate class to the original class and keep their id."""
        return self._unmerged_where(col("_movable"))

    @property
    def stranded_values(self) -> DataFrame:
        """Orphaned values: their class is deleted, but they are neither merged nor moved."""
        return self._unmerged_where(isnotnull("_before_type_id") & ~col("_movable"))

    def _unmerged_where(self, condition: Column) -> DataFrame:
        return self.unmerged_values.filter(condition).selectExpr(
            "id",
            "actual_type_id",
            "_before_type_id AS before_type_id",
            "_payload AS long_value",
        )

    def values(self) -> Rewrite:
        is_merged = isnotnull("_before_id")
        rows = self._with_unaffected_values(
            self.value_matches.filter(is_merged), self.unmerged_values
        )
        assignments = {
            "actual_type_id": when(col("_movable"), col("_before_type_id")).otherwise(
                col("actual_type_id")
            ),
            "long_value": coalesce("_payload", "long_value"),
        }
        return Rewrite(
            rows, self.tables[VALUES].columns, assignments, deleted=is_merged
        )

    def strings(self) -> Rewrite:
        # Leave both keys of a duplicated string unchanged: lowercasing the duplicate's would make lookups return two rows.
        return lower_case_key(
            self.tables[STRINGS], "string_end_lower", self.string_map, "string_value"
        )


class AllCopiesStage(DictionaryStage):
    """Resolves every duplicate class and string to its original, then deduplicates the resulting values."""

    @work_table
    def resolved_values(self) -> DataFrame:
        """All values, with the original class as ``_type_id`` and string ids resolved to originals in ``_payload``."""
        string_classes = string_class_ids(
            self.tables[CLASSES], self.options.string_class
        )
        values = flag_in(
            self.tables[VALUES],
            string_classes,
            {"actual_type_id": "id"},
            "_holds_strings",
        )
        class_map, string_map = run_concurrently(
            self.work.spark, lambda: self.class_map, lambda: self.string_map
        )
        class_remap = repoint(values, {"actual_type_id": class_map})
        string_remap = repoint(
            class_remap.rows, {"long_value": string_map}, scope=col("_holds_strings")
        )
        return string_remap.rows.select(
            *self.tables[VALUES].columns,
            class_remap.new("actual_type_id").alias("_type_id"),
            string_remap.new("long_value").alias("_payload"),
        )

    @work_table
    def value_map(self) -> DataFrame:
        """Id map of values that duplicate an older one once resolved, with the shared ``type_id`` and ``long_value``."""
        resolved = self.resolved_values.selectExpr(
            "id", "_type_id AS type_id", "_payload AS long_value"
        )
        id_map = duplicate_map(resolved, ["type_id", "long_value"], copies="all")
        return id_map.select("after_id", "before_id", "type_id", "long_value")

    def values(self) -> Rewrite:
        assignments = {"actual_type_id": col("_type_id"), "long_value": col("_payload")}
        return delete_duplicates(
            Rewrite(self.resolved_values, self.tables[VALUES].columns, assignments),
            self.value_map,
        )

    def strings(self) -> Rewrite:
        return lower_case_key(
            self.tables[STRINGS],
            "string_end_lower",
            self.string_map,
            {"id": "after_id"},
        )


class ExplicitValueMapStage(DictionaryStage):
    """Merges values using a caller-supplied flattened id map, leaving classes and strings unchanged."""

    def __init__(
        self,
        tables: Tables,
        options: RepairOptions,
        work: WorkTables,
        value_map: DataFrame,
    ):
        super().__init__(tables, options, work)
        self._value_map = value_map

    @property
    def value_map(self) -> DataFrame:
        return self._value_map

    def classes(self) -> Rewrite:
        return Rewrite.of(self.tables[CLASSES])

    def strings(self) -> Rewrite:
        return Rewrite.of(self.tables[STRINGS])

    def values(self) -> Rewrite:
        return delete_duplicates(Rewrite.of(self.tables[VALUES]), self.value_map)
