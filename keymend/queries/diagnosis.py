"""Pre-repair diagnostics: detect corruption, measure its onset and extent, and identify repair risks."""

from pyspark.sql import DataFrame, SparkSession

from keymend.operators import integrity
from keymend.queries.folder import open_store, plan_repair
from keymend.reports import audit, contexts, health, preview, references
from keymend.sources.parquet import read_tables
from keymend.store import ENTRIES, SCHEMAS, STRINGS, VALUES


def validate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of all seven tables, and count their rows, duplicates, nulls and duplicate keys."""
    return health.key_health(read_tables(spark, data_dir, SCHEMAS))


def case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find classes and strings stored with both a lowercase and a mixed-case lookup key."""
    return health.case_variants(open_store(spark, data_dir))


def key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List classes and strings whose lookup key or checksum is missing, incorrect or in the wrong case."""
    return health.key_drift(open_store(spark, data_dir))


def lookup_key_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct strings that collide on both checksum and lowercased lookup key."""
    return health.lookup_key_clashes(open_store(spark, data_dir)[STRINGS])


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dangling ids for each of the store's ten foreign keys."""
    return references.dangling_references(read_tables(spark, data_dir, SCHEMAS))


def entries_without_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """List audit entries that can't be attributed to a user because their user id has no matching value."""
    tables = open_store(spark, data_dir)
    return integrity.dangling_references(
        tables[ENTRIES], "audit_user_id", tables[VALUES]
    )


def estimate_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of duplicate strings and values in a single scan, without shuffling rows."""
    return health.estimate_copies(open_store(spark, data_dir))


def estimate_affected_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user ids per audit app, and how many of them are duplicate values."""
    return audit.affected_users(plan_repair(spark, data_dir))


def hot_copied_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot values, referenced by at least 0.5% of links, and flag those that are duplicates."""
    return audit.hot_values(plan_repair(spark, data_dir))


def fit_fault_id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the string id range that best predicts which strings have a mixed-case key."""
    return health.estimate_fault_id_range(open_store(spark, data_dir)[STRINGS])


def fault_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily volume of audit entries that reference duplicates."""
    return audit.fault_timeline(plan_repair(spark, data_dir))


def split_history_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how audit history is split between each duplicate app and its original."""
    return audit.split_history_apps(plan_repair(spark, data_dir))


def split_history_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries and links that reference each merged value, and those that reference its original."""
    return audit.split_history_values(plan_repair(spark, data_dir))


def repair_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each condition that would make the plain repair skip rows, lose history or not publish."""
    return preview.count_hazards(plan_repair(spark, data_dir))


def unique_violations_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that would violate a unique constraint after each step of the plain repair."""
    return preview.unique_violations_by_step(plan_repair(spark, data_dir))


def context_content_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the contents of colliding contexts to find where dropping the duplicate would lose an update."""
    return contexts.content_conflicts(plan_repair(spark, data_dir))
