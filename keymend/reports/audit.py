"""Audit log reports: history split across duplicate ids, and denormalized views of the repaired log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, to_date

from keymend.concurrency import run_concurrently
from keymend.functions.conditions import or_zero
from keymend.operators.id_lookups import look_up_by_frequency, prefilter_by_ids
from keymend.operators.integrity import split_history
from keymend.operators.joins import fan_out_join, lookup_join
from keymend.operators.sketches import find_frequent_values
from keymend.plans.repair import RepairPlan, repoint_entries
from keymend.reports.values import describe_values, repaired_dictionaries
from keymend.sources.scratch import materialize, materialize_if_large
from keymend.sources.sizes import get_broadcast_threshold, fits_broadcast
from keymend.store import APPS, ENTRIES, LINK_PAIR, LINKS


def split_history_apps(plan: RepairPlan) -> DataFrame:
    """Return, per duplicated app, the entry counts of the original and the duplicate, and the cutover timestamps."""
    time_aggs = {"earliest": F.min("audit_time"), "latest": F.max("audit_time")}
    return split_history(
        plan.tables[ENTRIES], "audit_app_id", plan.app_map, **time_aggs
    ).selectExpr(
        "after_id",
        "before_id",
        "n_before",
        "n_after",
        "latest_before AS last_before",
        "earliest_after AS first_after",
    )


def split_history_values(plan: RepairPlan) -> DataFrame:
    """Count, per merged value, the references to the original and the duplicate from entry user ids and links."""
    entry_refs = plan.tables[ENTRIES].select("audit_user_id", lit(True))
    link_refs = plan.tables[LINKS].select(explode(array(*LINK_PAIR)), lit(False))
    value_refs = entry_refs.union(link_refs).toDF("value_id", "is_entry")
    count_aggs = {"entries": count_if("is_entry"), "links": count_if(~col("is_entry"))}
    return split_history(value_refs, "value_id", plan.value_map, **count_aggs).select(
        "after_id",
        "before_id",
        *map(
            or_zero, ("entries_before", "entries_after", "links_before", "links_after")
        )
    )


def fault_timeline(plan: RepairPlan) -> DataFrame:
    """Count the distinct entries per day that reference a duplicate user, a duplicate app or either.

    The first day with stale entries marks the start of the fault; earlier backups are unaffected.
    """
    entries = repoint_entries(_deduplicate_entries(plan), plan.app_map, plan.value_map)
    return (
        entries.rows.groupBy(to_date("audit_time").alias("audit_day"))
        .agg(
            count("*").alias("n_entries"),
            count_if(entries.changed("audit_user_id")).alias("n_copy_user"),
            count_if(entries.changed("audit_app_id")).alias("n_copy_app"),
            count_if(entries.updated).alias("n_stale"),
        )
        .withColumn("stale_share", col("n_stale") / col("n_entries"))
    )


def affected_users(plan: RepairPlan) -> DataFrame:
    """Count, per input app id, the entry rows, the distinct user ids and how many of those ids are duplicates.

    The log is pre-aggregated to (app, user) pairs before joining the value map. This keeps the join small,
    avoids skew and gives exact counts at no extra cost, so no sketch is needed.
    """
    app_user_counts = materialize_if_large(
        plan.tables[ENTRIES].groupBy("audit_app_id", "audit_user_id").count()
    )
    return (
        lookup_join(app_user_counts, plan.value_map, {"audit_user_id": "after_id"})
        .groupBy("audit_app_id")
        .agg(
            F.sum("count").alias("n_rows"),
            count("audit_user_id").alias("n_users"),
            count("before_id").alias("n_copied_users"),
        )
    )


def hot_values(plan: RepairPlan, min_fraction: float = 0.005) -> DataFrame:
    """Return the values referenced by at least ``min_fraction`` of the links, with ``before_id`` set for duplicates."""
    hot_keys, value_map = run_concurrently(
        plan.spark,
        lambda: materialize(
            find_frequent_values(plan.tables[LINKS], "value_prop_id", min_fraction)
        ),
        lambda: plan.value_map,
    )
    return lookup_join(
        hot_keys.withColumnRenamed("n_rows", "n_links"),
        value_map,
        {"value_prop_id": "after_id"},
    )


def build_repaired_log(plan: RepairPlan) -> DataFrame:
    """Return the deduplicated entries with their post-repair app and user names and a ``repointed`` flag."""
    texts, apps = run_concurrently(
        plan.spark,
        lambda: materialize(
            _describe_repaired_values(plan).select("id", "text").dropna()
        ),
        lambda: plan.rewrite(APPS).result().select("id", "app_name_id"),
    )
    rewrite = repoint_entries(_deduplicate_entries(plan), plan.app_map, plan.value_map)
    entries, app_names = run_concurrently(
        plan.spark,
        lambda: materialize(rewrite.result(repointed=rewrite.updated)),
        lambda: materialize(
            lookup_join(apps, texts, {"app_name_id": "id"}).selectExpr(
                "id", "text AS app_name"
            )
        ),
    )
    enriched = lookup_join(
        entries, texts.toDF("id", "user_name"), {"audit_user_id": "id"}
    )
    enriched = lookup_join(
        enriched, app_names, {"audit_app_id": "id"}, keys_from=entries
    )
    return enriched.select("id", "audit_time", "app_name", "user_name", "repointed")


def build_repaired_details(plan: RepairPlan) -> DataFrame:
    """Return each entry's distinct properties after the repair, resolved to a name and a text or numeric value."""
    bundles = (
        plan.tables[ENTRIES].selectExpr("id AS entry_id", "audit_values_id").dropna()
    )

    def join_entry_links() -> DataFrame:
        links = (
            plan.rewrite(LINKS)
            .result()
            .select("root_prop_id", "prop_index", *LINK_PAIR)
        )
        return fan_out_join(
            links, bundles, {"root_prop_id": "audit_values_id"}, distinct=True
        ).drop("root_prop_id")

    # Join entries to links before resolving ids, to avoid shuffling a text once per reference.
    values, entry_links = run_concurrently(
        plan.spark,
        lambda: materialize(_describe_repaired_values(plan), compact=True),
        join_entry_links,
    )
    details = _with_value_descriptions(entry_links, values)
    return details.select(
        "entry_id",
        "prop_index",
        "key_text",
        "value_class",
        "value_text",
        "value_number",
    )


def _with_value_descriptions(links: DataFrame, values: DataFrame) -> DataFrame:
    """Enrich the links with their key text and value contents, looked up in the resolved ``values``."""
    names = values.selectExpr("id AS key_prop_id", "text AS key_text")
    contents = values.toDF("value_prop_id", "value_class", "value_text", "value_number")
    if not fits_broadcast(values):
        links = materialize(links, compact=True)
        if get_broadcast_threshold(links.sparkSession) > 0:
            names = prefilter_by_ids(
                names,
                "key_prop_id",
                materialize(links.select("key_prop_id").distinct()),
            )
            return look_up_by_frequency(
                links, {"key_prop_id": names, "value_prop_id": contents}
            )
    return lookup_join(
        lookup_join(links, names, "key_prop_id"),
        contents,
        "value_prop_id",
        keys_from=links,
    )


def _deduplicate_entries(plan: RepairPlan) -> DataFrame:
    """Return one row per entry id. Rows that share an id are exact duplicates, so ``distinct`` is sufficient."""
    return materialize_if_large(
        plan.tables[ENTRIES]
        .select("id", "audit_app_id", "audit_user_id", "audit_time")
        .distinct()
    )


def _describe_repaired_values(plan: RepairPlan) -> DataFrame:
    return describe_values(repaired_dictionaries(plan), plan.options.string_class)
