"""Queries that run end-to-end jobs and write their output to scratch space."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from keymend.errors import IntegrityError, StoppedError
from keymend.jobs import (
    backup,
    cleanup,
    given_map,
    repair,
    resume,
    runbook,
    until_stable,
)
from keymend.operators.stacking import materialize_report
from keymend.plans.options import RepairOptions
from keymend.plans.redirects import get_latest_redirects
from keymend.queries.folder import (
    open_store,
    plan_repair,
    read_table,
    create_scratch_output,
)
from keymend.reports.health import compute_control_totals
from keymend.sources.parquet import read_tables
from keymend.sources.scratch import scratch_scope
from keymend.store import ENTRIES, LINKS, REDIRECTS, SCHEMAS


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the plain repair on all seven tables, and count the updated and deleted rows per table."""
    with scratch_scope():
        return repair.repair_store(spark, data_dir, create_scratch_output(spark)).report


def repair_store_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the repair with the safest options: merge all duplicates and colliding contexts, preserving history."""
    with scratch_scope():
        destination = create_scratch_output(spark)
        result = repair.repair_store(
            spark, data_dir, destination, RepairOptions.complete()
        )
        if not result.succeeded:
            raise IntegrityError("the complete repair left a unique key broken")
        report = result.report.join(
            compute_control_totals(read_tables(spark, destination, SCHEMAS)),
            "table_name",
        )
        return materialize_report(
            report.select("table_name", "n_in", "n_out", "n_updated", "id_sum")
        )


def repair_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the plain repair with all guards enabled, and count the violations a database would reject at each step."""
    with scratch_scope():
        return repair.repair_with_guards(
            spark, data_dir, create_scratch_output(spark)
        ).report


def apply_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the accounts that administrators redirected: remap all references and delete the source values."""
    redirects = get_latest_redirects(read_table(spark, data_dir, REDIRECTS))
    with scratch_scope():
        return given_map.apply_id_map(
            spark, data_dir, redirects, create_scratch_output(spark), "from_id", "to_id"
        ).report


def repair_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each of the plain repair's twenty steps would produce, update or delete."""
    return repair.dry_run(spark, data_dir)


def repair_runbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up, repair and verify, then report the six checks that determine whether the backup can be archived."""
    with scratch_scope():
        return runbook.run_procedure(
            spark, data_dir, create_scratch_output(spark), create_scratch_output(spark)
        ).report


def repair_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate restarts: stop after saving the work tables and again with two tables left, then resume to completion."""
    with scratch_scope():
        destination = create_scratch_output(spark)
        with suppress(StoppedError):
            resume.repair_resumably(
                spark, data_dir, destination, stop_before=lambda table: True
            )
        with suppress(StoppedError):
            resume.repair_resumably(
                spark,
                data_dir,
                destination,
                stop_before=lambda table: table in (LINKS, ENTRIES),
            )
        return resume.repair_resumably(spark, data_dir, destination).report


def repair_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the plain repair until no duplicate classes remain, and report the final outcome for each value."""
    return until_stable.repair_until_stable(
        spark, data_dir, create_scratch_output(spark)
    ).value_fates


def backup_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up all seven tables, verify each backup against its source, and report the backups' control totals."""
    with scratch_scope():
        return backup.backup_store(spark, data_dir, create_scratch_output(spark)).report


def repair_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every row deletion and column update that the plain repair makes in the five keyed tables."""
    return cleanup.write_change_log(
        plan_repair(spark, data_dir), create_scratch_output(spark)
    )


def purge_string_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete duplicate strings left unreferenced by the plain repair, and list each duplicate with its usage."""
    return cleanup.purge_string_copies(
        plan_repair(spark, data_dir), create_scratch_output(spark)
    )


def rebuild_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the lookup key and checksum of every class and string, and report which were incorrect."""
    return cleanup.rebuild_lookup_keys(
        open_store(spark, data_dir), create_scratch_output(spark)
    )
