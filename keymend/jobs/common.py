"""Helpers shared by all repair jobs, independent of the storage backend."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keymend.errors import GuardError, IntegrityError
from keymend.operators.stacking import materialize_report
from keymend.plans.options import RepairOptions
from keymend.plans.repair import RepairPlan
from keymend.reports import guards
from keymend.reports.health import count_unique_violations, compute_control_totals
from keymend.reports.references import dangling_after_repair
from keymend.sources.places import Place, as_place
from keymend.sources.scratch import materialize, materialize_all, scratch_scope
from keymend.sources.work_tables import WorkTables
from keymend.store import CLASSES, CONTEXTS, SCHEMAS, TABLE_NAMES, UNIQUE_KEYS, Tables

log = logging.getLogger(__name__)

DROPPED_CONTEXTS = "dropped_contexts"
GUARD_VIOLATIONS = "guard_offenders"


@dataclass(frozen=True)
class JobResult:
    """A job's summary report and success flag. The report remains valid after the work tables are dropped."""

    report: DataFrame
    succeeded: bool


def read_store(spark: SparkSession, source: str | Place) -> dict[str, DataFrame]:
    """Read the seven store tables. Database snapshots are valid only within the enclosing `scratch_scope`."""
    return as_place(spark, source).snapshot(SCHEMAS)


def validate_destination(spark: SparkSession, destination: str | Place) -> Place:
    """Check that the destination contains none of the tables a repair may write, and return it as a `Place`."""
    target = as_place(spark, destination)
    target.require_free([*TABLE_NAMES, DROPPED_CONTEXTS, GUARD_VIOLATIONS])
    return target


def materialize_plan(
    tables: Tables,
    options: RepairOptions,
    work_tables: WorkTables,
    table_names: Iterable[str] = TABLE_NAMES,
) -> RepairPlan:
    """Plan a repair and materialize the named tables' dependencies, so each needs only one pass over its input."""
    plan = RepairPlan(tables, options, work_tables)
    plan.rewrites(table_names)
    log.info("froze the work tables %s", ", ".join(work_tables.names()))
    log_duplicate_apps(plan)
    return plan


def log_duplicate_apps(plan: RepairPlan) -> None:
    """Log the number of duplicate audit apps, the metric administrators use to identify the corruption."""
    log.info("the app map has %d rows", plan.app_map.count())


@contextmanager
def planned_repair(tables: Tables, options: RepairOptions) -> Iterator[RepairPlan]:
    """Yield the plan from `materialize_plan` and drop its work tables on exit."""
    with scratch_scope(), WorkTables(tables[CLASSES].sparkSession) as work_tables:
        yield materialize_plan(tables, options, work_tables)


def check_guards(plan: RepairPlan, target: Place) -> list[guards.Finding]:
    """Return the enabled guards' findings. If any blocks the repair, write the violations to `GUARD_VIOLATIONS`."""
    if not plan.options.guards:
        return []
    violations = materialize(guards.offenders(plan, plan.options.guards))
    findings = guards.findings(violations, plan.options.guards)
    if reason := _get_stop_reason(findings):
        log.warning(reason)
        target.write({GUARD_VIOLATIONS: violations})
    return findings


def enforce_guards(plan: RepairPlan, target: Place) -> None:
    """Run `check_guards` and raise `GuardError` if a guard blocks the repair."""
    if reason := _get_stop_reason(check_guards(plan, target)):
        raise GuardError(reason)


def _get_stop_reason(findings: list[guards.Finding]) -> str | None:
    reasons = [
        f"the guard {guard} at step {step_no} ({n} found)"
        for guard, step_no, n, is_blocking in findings
        if is_blocking
    ]
    return (
        f"the repair is stopped by {' and '.join(reasons)}; see the table {GUARD_VIOLATIONS}"
        if reasons
        else None
    )


def materialize_keyed_tables(repaired: Tables) -> dict[str, DataFrame]:
    """Return the repaired tables, materializing those with a unique key for reuse by both validation and the write."""
    return {
        **repaired,
        **materialize_all({name: repaired[name] for name in UNIQUE_KEYS}),
    }


def check_before_writing(plan: RepairPlan, repaired: Tables) -> dict[str, int]:
    """Count unique key violations per repaired table. Jobs skip writing their output if there are any.

    If ``check_references`` is enabled, raise `IntegrityError` when the repair would orphan or nullify a reference.
    """
    if plan.options.check_references:
        broken_references = (
            dangling_after_repair(plan)
            .filter("n_target_deleted > 0 OR n_set_null > 0")
            .collect()
        )
        if broken_references:
            names = ", ".join(
                sorted(
                    f"{row.table_name}.{row.column_name}" for row in broken_references
                )
            )
            raise IntegrityError(
                f"the repair would leave references without a target in {names}"
            )
    violations = count_unique_violations(repaired)
    if any(violations.values()):
        log.warning(
            "the repaired tables are withheld, because keys are no longer unique: %s",
            violations,
        )
    return violations


def get_side_tables(plan: RepairPlan) -> dict[str, DataFrame]:
    """Return the side tables to write with the store. Dropped contexts may contain edits, so they are always saved."""
    return (
        {DROPPED_CONTEXTS: plan.rewrite(CONTEXTS).dropped()}
        if plan.options.drops_contexts
        else {}
    )


def build_totals_result(tables: Tables, written: bool) -> JobResult:
    """Build a `JobResult` with control totals for tables that were either read back or left unwritten."""
    return JobResult(
        materialize_report(
            compute_control_totals(tables).withColumn("written", lit(written))
        ),
        written,
    )
