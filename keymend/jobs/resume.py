"""A repair job that can resume after being stopped or killed.

All run state is stored in the destination folder. Published work tables and output tables are reused, and
partially written tables are rewritten. Every table is computed from the unmodified source, so no step can
be applied twice.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from keymend.concurrency import map_concurrently
from keymend.errors import DestinationInUseError, GuardError, StoppedError
from keymend.jobs.common import (
    DROPPED_CONTEXTS,
    GUARD_VIOLATIONS,
    JobResult,
    check_before_writing,
    enforce_guards,
    materialize_plan,
    get_side_tables,
    build_totals_result,
    materialize_keyed_tables,
)
from keymend.plans.options import DEFAULT_OPTIONS, RepairOptions
from keymend.plans.repair import RepairPlan
from keymend.sources.files import RunFolder, SharedPath
from keymend.sources.parquet import (
    ParquetFolder,
    is_complete,
    is_published,
    mark_complete,
    publish,
    read_tables,
    table_path,
)
from keymend.sources.scratch import scratch_scope
from keymend.sources.work_tables import DurableWorkTables
from keymend.store import (
    APPS,
    CLASSES,
    CONTEXTS,
    SCHEMAS,
    TABLE_NAMES,
    UNIQUE_KEYS,
    VALUES,
    Tables,
)

log = logging.getLogger(__name__)

RUN_FILE = "_RUN.json"
CHECK_FILE = "_KEY_CHECK.json"
# Planning these tables persists all work tables. The rest are planned only in the run attempt that writes them.
_PLANNED_FIRST = (CLASSES, VALUES, CONTEXTS, APPS)


def repair_resumably(
    spark: SparkSession,
    source: str,
    destination: str,
    options: RepairOptions = DEFAULT_OPTIONS,
    stop_before: Callable[[str], bool] | None = None,
) -> JobResult:
    """Start or resume the repair of ``source`` into ``destination``. A completed run is left unchanged.

    ``stop_before`` is called with the table name before each write. If it returns true, for example because
    a maintenance window has ended, the job raises `StoppedError`. The report contains the control totals of the
    repaired tables, whether or not they were written.
    """
    folder = SharedPath(spark, destination)
    tables = read_tables(spark, source, SCHEMAS)
    work_tables = DurableWorkTables(
        _init_or_resume_run(folder, SharedPath(spark, source), options)
    )
    if not is_complete(folder):
        if table_path(folder, GUARD_VIOLATIONS).exists():
            raise GuardError(
                f"a guard has stopped the run in {folder}; see the table {GUARD_VIOLATIONS}"
            )
        with scratch_scope():
            is_checked = (folder / CHECK_FILE).exists()
            plan = materialize_plan(
                tables, options, work_tables, () if is_checked else _PLANNED_FIRST
            )
            precomputed = {} if is_checked else _run_checks(plan, folder, work_tables)
            if any((folder / CHECK_FILE).read_json().values()):
                failed_result = build_totals_result(
                    {**plan.repaired(), **precomputed}, written=False
                )
                work_tables.drop()
                return failed_result
            _write_missing_tables(
                plan, precomputed, folder, work_tables.folder, stop_before
            )
        mark_complete(folder, {"options": asdict(options)})
    work_tables.drop()
    return build_totals_result(read_tables(spark, destination, SCHEMAS), written=True)


def _init_or_resume_run(
    folder: SharedPath, source: SharedPath, options: RepairOptions
) -> RunFolder:
    """Initialize a run in an empty folder, or verify that the existing run has the same input and options.

    Returns the run's work folder, which is the only path the run ever deletes.
    """
    run_config = {
        "source": source.qualified(),
        "tables": {
            name: table_path(source, name).fingerprint() for name in TABLE_NAMES
        },
        "options": asdict(options),
    }
    if not (folder / RUN_FILE).exists():
        (folder.require_empty() / RUN_FILE).write_json(
            {"run_id": uuid.uuid4().hex, "run": run_config}
        )
    metadata = (folder / RUN_FILE).read_json()
    if metadata.get("run") != run_config:
        raise DestinationInUseError(
            f"{folder} holds a run with other options, or its source has changed since"
        )
    return RunFolder(folder, uuid.UUID(metadata["run_id"]))


def _run_checks(
    plan: RepairPlan, folder: SharedPath, work_tables: DurableWorkTables
) -> Tables:
    """Run the guards, save the result of the unique key check, and return the checked tables."""
    try:
        enforce_guards(plan, ParquetFolder(plan.spark, str(folder)))
    except GuardError:
        work_tables.drop()
        raise
    repaired = materialize_keyed_tables(plan.repaired(UNIQUE_KEYS))
    (folder / CHECK_FILE).write_json(check_before_writing(plan, repaired))
    return repaired


def _write_missing_tables(
    plan: RepairPlan,
    precomputed: Tables,
    folder: SharedPath,
    staging_folder: SharedPath,
    stop_before: Callable[[str], bool] | None,
) -> None:
    def get_output_table(name: str) -> DataFrame:
        if name in precomputed:
            return precomputed[name]
        return (
            plan.rewrite(name).result()
            if name in TABLE_NAMES
            else get_side_tables(plan)[name]
        )

    def write_table(name: str) -> None:
        if stop_before is not None and stop_before(name):
            raise StoppedError(
                f"stopped before {name}; start the job again to continue"
            )
        publish(get_output_table(name), table_path(folder, name), staging_folder)
        log.info("wrote %s", name)

    table_names = (
        [*TABLE_NAMES, DROPPED_CONTEXTS] if plan.options.drops_contexts else TABLE_NAMES
    )
    map_concurrently(
        folder.spark,
        [name for name in table_names if not is_published(table_path(folder, name))],
        write_table,
    )
