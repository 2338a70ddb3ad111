"""A lazily built plan for the end-to-end repair."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from keymend.concurrency import map_concurrently
from keymend.errors import IntegrityError
from keymend.functions.conditions import any_of
from keymend.operators import composite
from keymend.operators.duplicates import duplicate_map
from keymend.operators.remap import (
    delete_duplicates,
    propagate_map,
    remap_references,
    repoint,
)
from keymend.operators.rewrite import Rewrite
from keymend.plans.dictionaries import (
    AllCopiesStage,
    DictionaryStage,
    ExplicitValueMapStage,
    NewestCopyStage,
)
from keymend.plans.options import DEFAULT_OPTIONS, RepairOptions
from keymend.plans.stage import Stage, work_table
from keymend.sources.work_tables import WorkTables
from keymend.store import (
    APPS,
    CLASSES,
    COMPONENTS,
    CONTEXTS,
    ENTRIES,
    ENTRY_PAIR,
    LINK_PAIR,
    LINKS,
    STRINGS,
    TABLE_NAMES,
    VALUES,
    Tables,
)


def repoint_links(links: DataFrame, value_map: DataFrame) -> Rewrite:
    """Remap each link's key and value to the original value ids."""
    return repoint(links, dict.fromkeys(LINK_PAIR, value_map))


def repoint_entries(
    entries: DataFrame, app_map: DataFrame, value_map: DataFrame
) -> Rewrite:
    """Remap each audit entry to the original app and user ids."""
    return repoint(entries, {"audit_app_id": app_map, "audit_user_id": value_map})


class RepairPlan(Stage):
    """The id maps for one repair and the rewrites of all seven tables.

    Results are computed on demand, reading only the tables they depend on. Maps shared by multiple
    steps are materialized in ``work`` on first use. The input is never modified.

    The maps are built in this dependency order::

        class_map, string_map  ->  value_map  ->  context_map  ->  contested_contexts
                                              ->  app_map

    An explicit ``value_map`` replaces the first three.
    """

    def __init__(
        self,
        tables: Tables,
        options: RepairOptions = DEFAULT_OPTIONS,
        work: WorkTables | None = None,
        value_map: DataFrame | None = None,
    ):
        super().__init__(
            tables, options, work or WorkTables(tables[STRINGS].sparkSession)
        )
        self.dictionaries: DictionaryStage
        if value_map is None:
            self.dictionaries = (
                AllCopiesStage if options.copies == "all" else NewestCopyStage
            )(tables, options, self.work)
        else:
            self.dictionaries = ExplicitValueMapStage(
                tables, options, self.work, value_map
            )
        self._rewrites: dict[str, Rewrite] = {}

    @property
    def spark(self) -> SparkSession:
        return self.work.spark

    @property
    def plain_dictionaries(self) -> NewestCopyStage:
        """The dictionary stage, for reports on steps that exist only with ``copies="newest"``."""
        if not isinstance(self.dictionaries, NewestCopyStage):
            raise ValueError("this needs a repair with copies='newest'")
        return self.dictionaries

    @property
    def value_map(self) -> DataFrame:
        """The map from each merged value (``after_id``) to its merge target (``before_id``)."""
        return self.dictionaries.value_map.select("after_id", "before_id")

    @work_table
    def context_map(self) -> DataFrame:
        """All contexts, joined with the surviving id for each of their three components."""
        return composite.map_composite_key(
            self.tables[CONTEXTS], COMPONENTS, self.value_map
        )

    @work_table
    def contested_contexts(self) -> DataFrame:
        """The composite keys on which contexts would collide after remapping."""
        return composite.find_conflicting_keys(self.context_map, COMPONENTS)

    @work_table
    def app_map(self) -> DataFrame:
        """The map from each app to delete (``after_id``) to the app that receives its entries (nullable ``before_id``)."""
        apps = self.tables[APPS]
        if self.options.apps == "merge":
            remapped_apps = remap_references(apps, "app_name_id", self.value_map)
            id_map = duplicate_map(remapped_apps, "app_name_id", copies="all")
        else:
            id_map = propagate_map(
                apps, "app_name_id", self.value_map, strict=self.options.strict
            )
        if self.options.apps == "keep_unpaired":
            id_map = id_map.filter(isnotnull("before_id"))
        return id_map.select("after_id", "before_id")

    def rewrite(self, table_name: str) -> Rewrite:
        """Return the rewrite for a table, building it on first use."""
        if table_name not in self._rewrites:
            builders = {
                CLASSES: self.dictionaries.classes,
                STRINGS: self.dictionaries.strings,
                VALUES: self.dictionaries.values,
                CONTEXTS: self._contexts,
                LINKS: self._links,
                APPS: self._apps,
                ENTRIES: self._entries,
            }
            self._rewrites[table_name] = self._with_given_names(
                table_name, builders[table_name]()
            )
        return self._rewrites[table_name]

    def rewrites(self, table_names: Iterable[str] = TABLE_NAMES) -> dict[str, Rewrite]:
        """Call `rewrite` for multiple tables, building independent work tables concurrently."""
        return map_concurrently(self.spark, table_names, self.rewrite)

    def narrow_rewrites(self) -> dict[str, Rewrite]:
        """Return `rewrites` for counting changes; links and entries may omit columns that no repair reads or writes.

        Remapping a large table materializes some of its rows, and Spark can't prune unused columns from those.
        """

        def get_pruned_rewrite(table_name: str) -> Rewrite:
            if table_name in self._rewrites or table_name not in (LINKS, ENTRIES):
                return self.rewrite(table_name)
            if table_name == LINKS:
                return repoint_links(
                    self.tables[LINKS].select(*LINK_PAIR), self.value_map
                )
            return repoint_entries(
                self.tables[ENTRIES].select(*ENTRY_PAIR), self.app_map, self.value_map
            )

        return map_concurrently(self.spark, TABLE_NAMES, get_pruned_rewrite)

    def repaired(
        self, table_names: Iterable[str] = TABLE_NAMES
    ) -> dict[str, DataFrame]:
        """Return the requested tables after the repair, preserving the input schemas."""
        return {
            name: rewrite.result()
            for name, rewrite in self.rewrites(table_names).items()
        }

    def _contexts(self) -> Rewrite:
        if self.options.collisions == "merge":
            return composite.merge_composite_key(self.context_map, COMPONENTS)

        blocked_keys = self.contested_contexts
        if self.options.collisions == "block":
            blocked_keys = composite.filter_full_conflicts(blocked_keys)
        has_bundle = isnotnull("prop1_id")
        contexts = composite.remap_composite_key(
            self.context_map, COMPONENTS, blocked_keys, eligible=has_bundle
        )
        if self.options.on_dangling == "keep":
            return contexts

        is_dangling = any_of(
            isnotnull(composite.survivor(column)) & ~contexts.changed(column)
            for column in COMPONENTS
        )
        if self.options.on_dangling == "cascade":
            return contexts.also_delete(is_dangling)
        if (
            dangling_row := contexts.rows.filter(is_dangling).select("id").first()
        ) is not None:
            raise IntegrityError(
                f"context {dangling_row.id} would be left pointing at a deleted value"
            )
        return contexts

    def _links(self) -> Rewrite:
        return repoint_links(self.tables[LINKS], self.value_map)

    def _apps(self) -> Rewrite:
        column_maps = (
            {} if self.options.apps == "delete" else {"app_name_id": self.value_map}
        )
        return delete_duplicates(repoint(self.tables[APPS], column_maps), self.app_map)

    def _entries(self) -> Rewrite:
        return repoint_entries(self.tables[ENTRIES], self.app_map, self.value_map)
