"""Deduplicate related tables and repair the references between them with Spark."""

from keymend.jobs.any_schema import merge_copies, merge_into
from keymend.jobs.given_map import apply_id_map
from keymend.jobs.reconcile import reconcile
from keymend.jobs.resume import repair_resumably
from keymend.jobs.until_stable import repair_until_stable
from keymend.operators.duplicates import duplicate_map, normalize_key
from keymend.operators.graphs import combine_id_maps, connected_groups, resolve_chains
from keymend.operators.integrity import (
    dangling_references,
    split_history,
    unique_violations,
)
from keymend.operators.membership import keep_in, keep_latest_parent, keep_not_in
from keymend.operators.mutations import (
    delete_matching,
    lookup,
    merge_matched,
    update_by_lookup,
    update_from,
    update_where,
)
from keymend.operators.remap import (
    as_id_map,
    propagate_map,
    remap_references,
    remap_scoped,
    split_collisions,
)
from keymend.plans.options import RepairOptions
from keymend.plans.repair import RepairPlan
from keymend.session import build_session
from keymend.sources.catalog import CatalogSchema
from keymend.sources.parquet import ParquetFolder
from keymend.sources.scratch import scratch_scope

__all__ = [
    "CatalogSchema",
    "ParquetFolder",
    "RepairOptions",
    "RepairPlan",
    "apply_id_map",
    "as_id_map",
    "build_session",
    "combine_id_maps",
    "connected_groups",
    "dangling_references",
    "delete_matching",
    "duplicate_map",
    "keep_in",
    "keep_latest_parent",
    "keep_not_in",
    "lookup",
    "merge_copies",
    "merge_into",
    "merge_matched",
    "normalize_key",
    "propagate_map",
    "reconcile",
    "remap_references",
    "remap_scoped",
    "repair_resumably",
    "repair_until_stable",
    "resolve_chains",
    "scratch_scope",
    "split_collisions",
    "split_history",
    "unique_violations",
    "update_by_lookup",
    "update_from",
    "update_where",
]
