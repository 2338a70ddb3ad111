"""Reports on stored settings and shared links: key collisions, reachability and data loss from dropping duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, isnull

from keymend.concurrency import run_concurrently
from keymend.functions.conditions import all_of
from keymend.operators.composite import find_composite_collisions
from keymend.operators.joins import fan_out_join, lookup_columns, lookup_join
from keymend.operators.membership import keep_in
from keymend.plans.repair import RepairPlan, repoint_links
from keymend.reports.values import describe_values, repaired_dictionaries
from keymend.sources.scratch import materialize, materialize_if_large
from keymend.store import (
    CLASS_KEY,
    CLASSES,
    COMPONENTS,
    CONTEXTS,
    LINK_PAIR,
    LINKS,
    STRING_KEY,
    STRINGS,
    VALUES,
    Tables,
)


def check_reachability(plan: RepairPlan) -> DataFrame:
    """Check whether the patched application can look up each context, before and after the repair.

    The application always resolves a class name or text to the oldest matching row, so a context is reachable
    only if every non-null component is a value that references those rows. ``name_space`` is the text of the
    first component in the input.
    """
    tables = plan.tables
    string_class = plan.options.string_class
    oldest_strings = materialize_if_large(
        tables[STRINGS].groupBy(*STRING_KEY).agg(F.min("id").alias("id")).select("id")
    )
    first_components = keep_in(
        tables[VALUES], tables[CONTEXTS], {"id": "value1_prop_id"}
    )
    repaired_components = [f"repaired_{column}" for column in COMPONENTS]

    def build_context_keys() -> DataFrame:
        rewrite = plan.rewrite(CONTEXTS)
        context_keys = rewrite.rows.select(
            "id", *COMPONENTS, *map(rewrite.new, COMPONENTS)
        )
        return materialize(context_keys.toDF("id", *COMPONENTS, *repaired_components))

    contexts, reachable_before, reachable_after, texts = run_concurrently(
        plan.spark,
        build_context_keys,
        lambda: materialize(
            _get_reachable_values(tables, oldest_strings, string_class)
        ),
        lambda: materialize(
            _get_reachable_values(
                repaired_dictionaries(plan), oldest_strings, string_class
            )
        ),
        lambda: materialize(
            describe_values(tables, string_class, first_components).select("id", "text")
        ),
    )
    joined = contexts
    for columns, reachable in (
        (COMPONENTS, reachable_before),
        (repaired_components, reachable_after),
    ):
        joined = lookup_columns(
            joined,
            reachable,
            "id",
            "id",
            {name: f"found_{name}" for name in columns},
            contexts,
        )
    return lookup_join(
        joined, texts, {"value1_prop_id": "id"}, keys_from=contexts
    ).select(
        "id",
        col("text").alias("name_space"),
        all_of(map(_is_null_or_found, COMPONENTS)).alias("reachable_before"),
        all_of(map(_is_null_or_found, repaired_components)).alias("reachable_after"),
    )


def _is_null_or_found(column: str) -> Column:
    return isnull(column) | isnotnull(f"found_{column}")


def _get_reachable_values(
    tables: Tables, oldest_strings: DataFrame, string_class: str
) -> DataFrame:
    oldest_classes = materialize_if_large(
        tables[CLASSES]
        .dropna(subset=CLASS_KEY)
        .groupBy(*CLASS_KEY)
        .agg(F.min("id").alias("id"))
        .select("id", (col("java_class_name") == string_class).alias("is_string"))
    )
    values = lookup_join(
        tables[VALUES], oldest_classes, {"actual_type_id": "id"}, "inner"
    )
    strings = lookup_join(
        values.filter("is_string"), oldest_strings, {"long_value": "id"}, "semi"
    )
    return values.filter(~col("is_string")).union(strings).select("id")


def content_conflicts(plan: RepairPlan) -> DataFrame:
    """Compare the post-repair contents of each pair of colliding contexts.

    A context's content is the set of (key, value) pairs in its bundle. The duplicate is ``safe_to_drop`` if its
    content is a subset of the original's.

    Bundles can be shared and very large, so each distinct pair of bundles is compared only once, by probing
    the larger bundle with the links of the smaller one.
    """
    bundle_cols = ["after_bundle", "before_bundle"]
    # Collision pairs can far outnumber contexts, so they are recomputed on each use instead of materialized.
    collisions = (
        find_composite_collisions(plan.context_map, COMPONENTS)
        .select("id", "holder.id", "prop1_id", "holder.prop1_id")
        .toDF("after_id", "before_id", *bundle_cols)
    )
    bundle_pairs = materialize(collisions.select(*bundle_cols).distinct())
    bundles = bundle_pairs.select(explode(array(*bundle_cols)).alias("root_prop_id"))
    links = materialize_if_large(
        keep_in(
            plan.tables[LINKS].select("root_prop_id", *LINK_PAIR),
            bundles,
            "root_prop_id",
        )
    )
    content = materialize(repoint_links(links, plan.value_map).result().distinct())

    sizes = content.groupBy("root_prop_id").count()
    pair_sizes = lookup_columns(
        bundle_pairs,
        sizes,
        "root_prop_id",
        "count",
        dict(zip(bundle_cols, ["n_after", "n_before"])),
    )
    pair_sizes = materialize(pair_sizes.fillna(0, ["n_after", "n_before"]))
    comparisons = pair_sizes.selectExpr(
        *bundle_cols,
        "IF(n_after <= n_before, after_bundle, before_bundle) AS smaller",
        "IF(n_after <= n_before, before_bundle, after_bundle) AS larger",
    )
    probes = fan_out_join(
        comparisons.dropna().distinct(), content, {"smaller": "root_prop_id"}
    )
    matches = lookup_join(
        probes,
        content.toDF("larger", *LINK_PAIR),
        ["larger", *LINK_PAIR],
        "semi",
        null_safe=True,
    )
    match_counts = materialize(
        matches.groupBy(*bundle_cols).agg(count("*").alias("n_common"))
    )
    pair_stats = materialize(
        lookup_join(pair_sizes, match_counts, bundle_cols).fillna(0, "n_common")
    )
    return lookup_join(collisions, pair_stats, bundle_cols, null_safe=True).selectExpr(
        "after_id",
        "before_id",
        "n_common",
        "n_after - n_common AS n_only_after",
        "n_before - n_common AS n_only_before",
        "n_after = n_common AS safe_to_drop",
    )
