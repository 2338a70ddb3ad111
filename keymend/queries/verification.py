"""Post-repair checks that the repair made the expected changes and no others."""

from pyspark.sql import DataFrame, SparkSession

from keymend.operators.diff import rewrite_diff
from keymend.queries.folder import plan_repair
from keymend.reports import audit, contexts, preview, references, values
from keymend.store import LINKS


def link_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links whose row counts differ before and after the plain repair."""
    return rewrite_diff(plan_repair(spark, data_dir).rewrite(LINKS))


def dangling_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per foreign key, the references that the plain repair leaves dangling or sets to null."""
    return references.dangling_after_repair(plan_repair(spark, data_dir))


def reference_meaning_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every value reference resolves to the same content before and after the plain repair."""
    return references.reference_meaning_check(plan_repair(spark, data_dir))


def residual_duplicate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the groups of duplicate values that remain after the plain repair."""
    return values.residual_duplicate_values(plan_repair(spark, data_dir))


def second_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check idempotency by counting the changes from rerunning the plain repair on its own output."""
    return preview.second_run_changes(plan_repair(spark, data_dir))


def inspection_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 50 merged values per duplicated class for manual review."""
    return values.inspection_sample(plan_repair(spark, data_dir))


def audit_log_restored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired audit log with app and user names, flagging the entries that were repointed."""
    return audit.build_repaired_log(plan_repair(spark, data_dir))


def audit_details_restored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every audit entry's properties from the repaired store, as names with text or numeric values."""
    return audit.build_repaired_details(plan_repair(spark, data_dir))


def context_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the patched application can look up each setting or shared link, before and after the repair."""
    return contexts.check_reachability(plan_repair(spark, data_dir))
