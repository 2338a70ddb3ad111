"""Queries that apply, flatten and extend the id map that administrators maintain manually."""

from pyspark.sql import DataFrame, SparkSession

from keymend.operators import graphs, membership, mutations
from keymend.operators.stacking import union_with_label
from keymend.plans.redirects import get_latest_redirects, filter_valid_redirects
from keymend.queries.folder import open_store, plan_repair, read_table
from keymend.reports.account_merges import suggest_merges
from keymend.store import ENTRIES, LINKS, REDIRECTS, VALUES


def _read_entry_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ENTRIES).select("id", "audit_user_id")


def keep_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to links whose value is the source account of a redirect."""
    links = read_table(spark, data_dir, LINKS)
    redirects = read_table(spark, data_dir, REDIRECTS)
    return membership.keep_in(links, redirects, {"value_prop_id": "from_id"})


def keep_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to entries whose user is NOT IN the redirect sources, and separately the targets, with SQL null semantics."""
    entries = _read_entry_users(spark, data_dir)
    redirects = read_table(spark, data_dir, REDIRECTS)
    unmatched = {
        key: membership.keep_not_in(entries, redirects, {"audit_user_id": key})
        for key in ("from_id", "to_id")
    }
    return union_with_label(unmatched, "list_name")


def scalar_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the redirect for each entry's user, with a match count to identify ambiguous lookups."""
    entries = _read_entry_users(spark, data_dir)
    redirects = read_table(spark, data_dir, REDIRECTS)
    join_keys = {"audit_user_id": "from_id"}
    return mutations.lookup(
        entries, redirects, join_keys, "to_id", "to_id", strict=False, count="n_matches"
    )


def update_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each entry's user id where all matching redirects have the same target."""
    entries = _read_entry_users(spark, data_dir)
    redirects = read_table(spark, data_dir, REDIRECTS)
    join_keys = {"audit_user_id": "from_id"}
    assignments = {"audit_user_id": "to_id"}
    return mutations.update_from(
        entries, redirects, join_keys, assignments, strict=False, outcome="outcome"
    )


def update_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each link's value id where exactly one redirect matches."""
    links = read_table(spark, data_dir, LINKS)
    redirects = read_table(spark, data_dir, REDIRECTS)
    join_keys = {"value_prop_id": "from_id"}
    return mutations.update_by_lookup(
        links,
        redirects,
        join_keys,
        "value_prop_id",
        "to_id",
        strict=False,
        outcome="outcome",
    )


def delete_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the account values that are the source of a valid redirect."""
    values = read_table(spark, data_dir, VALUES)
    redirects = read_table(spark, data_dir, REDIRECTS)
    return mutations.delete_matching(
        values, filter_valid_redirects(redirects), {"id": "from_id"}
    )


def resolve_id_map_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each chain of current redirects to its final target, and flag cycles."""
    return graphs.resolve_chains(
        get_latest_redirects(read_table(spark, data_dir, REDIRECTS)), "from_id", "to_id"
    )


def combine_id_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the value map and redirects, labeling each with its lowest id."""
    value_map = plan_repair(spark, data_dir).value_map
    redirects = read_table(spark, data_dir, REDIRECTS)
    return graphs.combine_id_maps(value_map, redirects, "from_id", "to_id")


def suggest_user_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new redirects based on account name variations learned from the existing ones."""
    return suggest_merges(
        open_store(spark, data_dir), read_table(spark, data_dir, REDIRECTS)
    ).rows
