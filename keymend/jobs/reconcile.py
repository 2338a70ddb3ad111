"""Reconcile an externally repaired store against the expected result computed from its backup."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from keymend.concurrency import map_concurrently
from keymend.errors import SchemaError
from keymend.functions.columns import all_quoted
from keymend.jobs.common import JobResult, planned_repair, read_store
from keymend.operators.diff import rewrite_occurrences
from keymend.operators.stacking import materialize_report, union_with_label
from keymend.plans.options import DEFAULT_OPTIONS, RepairOptions
from keymend.sources.files import SharedPath
from keymend.sources.parquet import write_with_manifest
from keymend.sources.places import Place
from keymend.sources.scratch import scratch_scope
from keymend.sources.sizes import measure_size_bytes
from keymend.store import TABLE_NAMES


def reconcile(
    spark: SparkSession,
    backup: str | Place,
    actual: str | Place,
    destination: str,
    options: RepairOptions = DEFAULT_OPTIONS,
) -> JobResult:
    """Compare the ``actual`` store, which may be partially repaired, row by row with the repair of ``backup``.

    Neither store is modified. For each table, the distinct missing or surplus rows are written to the new folder
    ``destination``, along with their backup, expected and actual occurrence counts.

    The report contains each table's ``n_expected``, ``n_found``, ``n_missing``, ``n_surplus``, ``n_unrepaired``
    (surplus rows unchanged from the backup) and ``complete`` flag. The job succeeds if all tables are complete.
    """
    folder = SharedPath(spark, destination).require_empty()
    with scratch_scope():
        backup_tables = read_store(spark, backup)
        actual_tables = read_store(spark, actual)
        if mismatched := [
            name
            for name in TABLE_NAMES
            if dict(backup_tables[name].dtypes) != dict(actual_tables[name].dtypes)
        ]:
            raise SchemaError(
                f"the columns of {', '.join(mismatched)} differ from the backup's"
            )
        with planned_repair(backup_tables, options) as plan:

            def find_discrepancies(name: str) -> DataFrame:
                n_bytes = 2 * measure_size_bytes(
                    backup_tables[name]
                ) + measure_size_bytes(actual_tables[name])
                rewrite = plan.rewrite(name)
                return _filter_count_mismatches(
                    rewrite_occurrences(
                        rewrite,
                        "n_backup",
                        "n_expected",
                        n_bytes,
                        n_found=actual_tables[name],
                    )
                )

            written = write_with_manifest(
                map_concurrently(spark, TABLE_NAMES, find_discrepancies), folder
            )
            report = materialize_report(
                union_with_label(
                    {
                        name: _summarize_discrepancies(df, actual_tables[name])
                        for name, df in written.items()
                    }
                )
            )
    return JobResult(report, report.filter("NOT complete").isEmpty())


def _counts(counts_df: DataFrame) -> list[Column]:
    return [col(name) for name in all_quoted(counts_df.columns[-3:])]


def _filter_count_mismatches(counts_df: DataFrame) -> DataFrame:
    _, n_expected, n_found = _counts(counts_df)
    return counts_df.filter(n_expected != n_found)


def _summarize_discrepancies(
    discrepancies: DataFrame, actual_df: DataFrame
) -> DataFrame:
    """Aggregate discrepancy counts. Matching rows only affect the totals, which are derived from the table's row count."""
    n_backup, n_expected, n_found = _counts(discrepancies)
    deltas = {
        "n_missing": n_expected - n_found,
        "n_surplus": n_found - n_expected,
        "n_unrepaired": least(n_backup, n_found) - n_expected,
    }
    metrics = discrepancies.select(
        *(greatest(delta, lit(0)).alias(name) for name, delta in deltas.items())
    )
    metrics = actual_df.agg(count("*").alias("n_found")).unionByName(
        metrics, allowMissingColumns=True
    )
    totals = metrics.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in metrics.columns)
    )
    return totals.selectExpr(
        "n_found + n_missing - n_surplus AS n_expected",
        "*",
        "n_missing + n_surplus = 0 AS complete",
    )
