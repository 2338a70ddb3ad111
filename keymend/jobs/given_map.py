"""Apply a user-supplied value id map, such as a mapping of merged accounts, across the store."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, explode, when

from keymend.errors import IntegrityError
from keymend.jobs.common import JobResult, read_store, get_side_tables
from keymend.operators.graphs import resolve_chains
from keymend.operators.id_lookups import prefilter_by_ids
from keymend.operators.membership import flag_in, keep_in
from keymend.operators.remap import as_id_map
from keymend.operators.stacking import (
    materialize_report,
    create_report_df,
    union_with_label,
    union_all,
)
from keymend.plans.options import RepairOptions
from keymend.plans.repair import RepairPlan
from keymend.reports.health import compute_control_totals
from keymend.sources.files import SharedPath
from keymend.sources.parquet import write_with_manifest
from keymend.sources.places import Place
from keymend.sources.scratch import materialize, scratch_scope
from keymend.store import APPS, REFERENCES, TABLE_NAMES, VALUES, Tables

APPLIED_MAP = "applied_map"
REJECTED_MAPPINGS = "set_aside"

_MERGE_COLLISIONS_OPTIONS = RepairOptions(collisions="merge", apps="merge")


def apply_id_map(
    spark: SparkSession,
    source: str | Place,
    pairs: DataFrame,
    destination: str,
    from_column: str = "after_id",
    to_column: str = "before_id",
) -> JobResult:
    """Remap all references to the mapped values, delete those values, and write the store to a new folder.

    ``pairs`` maps each id to one target, and chains are resolved transitively. After remapping, contexts with the same
    triple and apps with the same name are merged into the lowest id. Applying a map is idempotent.

    Three side tables are written: `APPLIED_MAP`, the dropped contexts, and `REJECTED_MAPPINGS`, which lists unresolved
    ids with a ``reason`` of ``circular`` or ``missing_value``. The report contains ``n_in``, ``n_out``,
    ``n_updated`` and ``id_sum`` for each table.
    """
    folder = SharedPath(spark, destination).require_empty()
    with scratch_scope():
        tables = read_store(spark, source)
        value_map, rejected = _resolve_id_map(
            as_id_map(pairs, from_column, to_column), tables[VALUES]
        )
        plan = RepairPlan(tables, _MERGE_COLLISIONS_OPTIONS, value_map=value_map)
        _require_no_reference_to_deleted_rows(plan.repaired(), plan)
        observations = {name: Observation() for name in TABLE_NAMES}
        merged = {
            name: plan.rewrite(name).observed(observations[name]).result()
            for name in TABLE_NAMES
        }
        written = write_with_manifest(
            {
                **merged,
                **get_side_tables(plan),
                APPLIED_MAP: value_map,
                REJECTED_MAPPINGS: rejected,
            },
            folder,
        )
        counts = (
            {"table_name": name, **observation.get}
            for name, observation in observations.items()
        )
        report = create_report_df(
            spark, counts, "table_name string, n_in bigint, n_updated bigint"
        )
        report = report.join(
            compute_control_totals({name: written[name] for name in TABLE_NAMES}),
            "table_name",
        )
        report = report.selectExpr(
            "table_name", "n_in", "n_rows AS n_out", "n_updated", "id_sum"
        )
        return JobResult(materialize_report(report), succeeded=True)


def _resolve_id_map(
    id_map: DataFrame, values: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the flattened mappings that resolve to an existing value, and the rejected mappings with a reason."""
    chains = resolve_chains(id_map, "after_id", "before_id").filter(
        "circular OR n_hops > 0"
    )
    chains = materialize(flag_in(chains, values, {"final_id": "id"}, "arrives"))
    reason = (
        when(col("circular"), "circular").otherwise("missing_value").alias("reason")
    )
    return (
        chains.filter("arrives").select("after_id", col("final_id").alias("before_id")),
        chains.filter("NOT arrives").select("after_id", "final_id", reason),
    )


def _require_no_reference_to_deleted_rows(tables: Tables, plan: RepairPlan) -> None:
    deleted = {VALUES: plan.value_map, APPS: plan.app_map}

    def find_candidate_references(name: str) -> DataFrame:
        ids = union_all(
            tables[table].select(explode(array(*columns)).alias("after_id"))
            for table in TABLE_NAMES
            if (
                columns := [
                    ref.column
                    for ref in REFERENCES
                    if (ref.table, ref.target) == (table, name)
                ]
            )
        )
        return prefilter_by_ids(ids, "after_id", deleted[name].select("after_id"))

    referenced_ids = union_with_label(
        {name: find_candidate_references(name) for name in deleted}, "target"
    )
    if (
        dangling := keep_in(
            union_with_label(deleted, "target"), referenced_ids, ["target", "after_id"]
        ).first()
    ) is not None:
        raise IntegrityError(
            f"row {dangling.after_id} of {dangling.target} would be deleted while it is still referred to"
        )
