"""Repeat the basic repair, which merges one duplicate per class in each pass, until no duplicate classes remain."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from keymend.concurrency import map_concurrently, run_concurrently
from keymend.operators.joins import lookup_join
from keymend.operators.stacking import create_report_df, union_all
from keymend.plans.options import RepairOptions
from keymend.plans.repair import RepairPlan
from keymend.reports.health import count_unique_violations
from keymend.sources.files import SharedPath
from keymend.sources.parquet import mark_complete, read_tables, write_tables
from keymend.sources.scratch import materialize, scratch_scope
from keymend.sources.work_tables import WorkTables
from keymend.store import (
    CLASS_KEY,
    CLASSES,
    SCHEMAS,
    STRING_CLASS,
    TABLE_NAMES,
    VALUES,
    Tables,
)

log = logging.getLogger(__name__)

VALUE_LINEAGE = "value_fates"


@dataclass(frozen=True)
class StableResult:
    """The result of `repair_until_stable`.

    Attributes:
        value_fates: The lineage of each input value: ``final_id``, the 1-based pass that merged it
            (``merged_round``, null if never merged), and the final value's class and payload.
        n_passes: The number of passes, which is the row count of the most duplicated class name minus one.
        violations: The number of unique key violations per table in the final state.
    """

    value_fates: DataFrame
    n_passes: int
    violations: dict[str, int]

    @property
    def usable(self) -> bool:
        return not any(self.violations.values())


def repair_until_stable(
    spark: SparkSession, source: str, destination: str, string_class: str = STRING_CLASS
) -> StableResult:
    """Write the repaired store and value lineage to a new folder, marking it complete only if its keys are unique."""
    output_dir = SharedPath(spark, destination).require_empty()
    tables = read_tables(spark, source, SCHEMAS)
    max_count = (
        tables[CLASSES]
        .dropna(subset=CLASS_KEY)
        .groupBy(*CLASS_KEY)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    n_passes = (max_count or 1) - 1
    with scratch_scope():
        repaired, merges = _run_passes(
            spark, tables, RepairOptions(string_class), n_passes
        )
        written = write_tables(repaired, output_dir)
        lineage = write_tables(
            {VALUE_LINEAGE: _build_value_lineage(written[VALUES], merges)}, output_dir
        )[VALUE_LINEAGE]
    result = StableResult(lineage, n_passes, count_unique_violations(written))
    if result.usable:
        mark_complete(output_dir, {"n_passes": n_passes})
    else:
        log.warning(
            "%s is not usable, because keys are no longer unique: %s",
            output_dir,
            result.violations,
        )
    return result


def _run_passes(
    spark: SparkSession, tables: Tables, options: RepairOptions, n_passes: int
) -> tuple[Tables, DataFrame]:
    """Run every pass on all seven tables, and return the repaired tables and the id map of all merged values.

    Each intermediate pass is materialized and replaces the previous one in scratch space. The caller writes the last.
    """
    merges = [
        create_report_df(
            spark, [], "after_id bigint, before_id bigint, merged_round int"
        )
    ]
    previous_state = WorkTables(spark)
    for pass_number in range(1, n_passes):
        with WorkTables(spark) as work_tables:
            state, value_map = _materialize_pass(
                RepairPlan(tables, options, work_tables)
            )
        previous_state.release()
        tables = {name: state[name] for name in TABLE_NAMES}
        previous_state = state
        merges.append(value_map.withColumn("merged_round", lit(pass_number)))
        log.info("finished pass %d of %d", pass_number, n_passes)
    if n_passes:
        final_plan = RepairPlan(tables, options)
        tables = final_plan.repaired()
        merges.append(final_plan.value_map.withColumn("merged_round", lit(n_passes)))
    return tables, union_all(merges)


def _materialize_pass(plan: RepairPlan) -> tuple[WorkTables, DataFrame]:
    """Materialize a pass's seven tables and value map so that its input and work tables can be released."""
    state = WorkTables(plan.spark)

    def write_table(name: str) -> DataFrame:
        return state.materialize(name, plan.rewrite(name).result())

    _, value_map = run_concurrently(
        plan.spark,
        lambda: map_concurrently(plan.spark, TABLE_NAMES, write_table),
        lambda: materialize(plan.value_map),
    )
    return state, value_map


def _build_value_lineage(final_values: DataFrame, merges: DataFrame) -> DataFrame:
    retained = final_values.selectExpr("id AS final_id", "actual_type_id", "long_value")
    merged = lookup_join(
        merges.toDF("id", "final_id", "merged_round"), retained, "final_id"
    )
    return merged.unionByName(
        retained.withColumn("id", col("final_id")), allowMissingColumns=True
    )
