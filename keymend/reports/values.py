"""Resolve value ids to their class and content, and report on duplicate values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from keymend.operators.duplicates import duplicate_map
from keymend.operators.joins import lookup_join
from keymend.operators.sketches import stratified_sample
from keymend.plans.repair import RepairPlan
from keymend.sources.scratch import materialize_if_large
from keymend.store import CLASSES, STRINGS, VALUES, Tables


def repaired_dictionaries(plan: RepairPlan) -> dict[str, DataFrame]:
    """Return the post-repair dictionaries. Input strings are reused, as their ids, texts and checksums don't change."""
    return {**plan.repaired([CLASSES, VALUES]), STRINGS: plan.tables[STRINGS]}


def describe_values(
    tables: Tables, string_class: str, values: DataFrame | None = None
) -> DataFrame:
    """Return each value's ``id``, ``class_name``, and either its ``text`` (for strings) or its ``number``.

    A field is null if any id needed to resolve it is null or dangling. If given, ``values`` overrides the value table.
    """
    class_names = tables[CLASSES].selectExpr("id", "java_class_name AS class_name")
    is_string = col("class_name") == string_class
    typed = lookup_join(
        tables[VALUES] if values is None else values,
        class_names,
        {"actual_type_id": "id"},
    ).select(
        "id",
        "class_name",
        when(is_string, col("long_value")).alias("string_id"),
        when(~is_string, col("long_value")).alias("number"),
    )
    texts = tables[STRINGS].selectExpr("id", "string_value AS text")
    typed = materialize_if_large(typed)
    strings = lookup_join(
        typed.filter(isnotnull("string_id")), texts, {"string_id": "id"}
    )
    resolved = strings.unionByName(
        typed.filter(isnull("string_id")), allowMissingColumns=True
    )
    return resolved.select("id", "class_name", "text", "number")


def resolve_value_contents(
    tables: Tables, string_class: str, values: DataFrame | None = None
) -> DataFrame:
    """Return ``id``, ``class_name`` and ``content`` (the text, or the number as a string), dropping rows with nulls."""
    content = coalesce("text", col("number").cast("string")).alias("content")
    return (
        describe_values(tables, string_class, values)
        .select("id", "class_name", content)
        .dropna()
    )


def residual_duplicate_values(plan: RepairPlan) -> DataFrame:
    """Find the (class name, content) pairs still duplicated after the repair, using the input's class names."""
    contents = resolve_value_contents(
        plan.tables, plan.options.string_class, plan.rewrite(VALUES).result()
    )
    return duplicate_map(contents, ["class_name", "content"]).selectExpr(
        "before_id AS first_id",
        "after_id AS last_id",
        "class_name AS java_class_name",
        "content",
        "n_rows AS n_values",
    )


def inspection_sample(plan: RepairPlan, size: int = 50) -> DataFrame:
    """Return a deterministic stratified sample of the values the plain repair merges, ``size`` per duplicated class."""
    # Each duplicated class has a single id in the value map, so class names can be joined after sampling.
    sample = stratified_sample(
        plan.plain_dictionaries.value_map, "actual_type_id", "after_id", size
    )
    class_names = plan.tables[CLASSES].select("id", "java_class_name")
    return lookup_join(sample, class_names, {"actual_type_id": "id"}).selectExpr(
        "java_class_name",
        "sample_rank",
        "after_id",
        "before_id",
        "n_in_stratum AS n_in_class",
    )
