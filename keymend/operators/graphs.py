"""Flatten id maps in which a target may itself be mapped.

Both algorithms need a number of iterations that is logarithmic in the length of the longest chain. Each iteration
is materialized, so query plans stay small and a lost executor costs at most one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from keymend.operators.joins import lookup_join
from keymend.operators.remap import remap_references
from keymend.operators.stacking import union_all
from keymend.sources.scratch import materialize, materialize_if_large
from keymend.sources.work_tables import WorkTables


def resolve_chains(pairs: DataFrame, source: str, target: str) -> DataFrame:
    """Resolve every chain in an id map to its terminal id. ``source`` values must be unique.

    An id is terminal if it isn't listed as a source, or if its target is null or itself. Uses pointer jumping: each
    iteration replaces every unresolved pointer with its target's pointer, doubling the distance covered.

    Returns:
        ``source``, ``final_id``, ``n_hops`` and ``circular``. An id that is in a cycle or leads into one
        is marked ``circular`` and has null ``final_id`` and ``n_hops``.
    """
    is_terminal = isnull(target) | (col(target) == col(source))
    current_df = materialize(
        pairs.select(
            col(source).alias("id"),
            coalesce(target, source).alias("pointer"),
            when(is_terminal, 0).otherwise(1).cast("long").alias("n_hops"),
            is_terminal.alias("done"),
        )
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        lookup_df = union_all([*resolved_dfs, current_df]).toDF(
            "pointer", "next_pointer", "next_hops", "next_done"
        )
        resolved_dfs.append(current_df.filter("done"))
        current_df = materialize(
            lookup_join(current_df.filter(~col("done")), lookup_df, "pointer").select(
                "id",
                coalesce("next_pointer", "pointer").alias("pointer"),
                (col("n_hops") + coalesce("next_hops", lit(0))).alias("n_hops"),
                coalesce("next_done", lit(True)).alias("done"),
            )
        )
        # If any unresolved id leads to a terminal id, the closest one resolves in the next iteration.
        if current_df.filter("done").isEmpty():
            break
    return union_all([*resolved_dfs, current_df]).select(
        col("id").alias(source),
        when(col("done"), col("pointer")).alias("final_id"),
        when(col("done"), col("n_hops")).alias("n_hops"),
        (~col("done")).alias("circular"),
    )


def connected_groups(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """Return a flat id map from each id to the lowest id in its connected component, treating edges as undirected.

    A component's lowest id has no row of its own. Self-loops and pairs containing a null are ignored.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). A node's neighbors are only ever aggregated to their minimum, so the
    adjacency list of a high-degree node is never collected in a single task.
    """
    work_tables = WorkTables(pairs.sparkSession)
    ordered_pairs = pairs.select(
        greatest(left, right).alias("high"), least(left, right).alias("low")
    )
    edges = work_tables.materialize(
        "edges_0", ordered_pairs.filter(col("high") > col("low")).distinct()
    )
    for iteration in count(1):
        large_star_edges = work_tables.materialize("hooked", _large_star(edges))
        edges = work_tables.materialize(
            f"edges_{iteration}", _small_star(large_star_edges)
        )
        work_tables.release("hooked", f"edges_{iteration - 1}")
        if edges.filter("moved").isEmpty():
            return edges.select(
                col("high").alias("after_id"), col("low").alias("before_id")
            )


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbors to its lowest neighbor."""
    return lookup_join(edges, _lowest_neighbours(edges), {"low": "high"}).select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the lowest of them."""
    is_unchanged = col("low") == col("lowest")
    return (
        lookup_join(edges, _lowest_neighbours(edges), "high")
        .groupBy(when(is_unchanged, col("high")).otherwise(col("low")), "lowest")
        .agg(bool_or(col("moved") | ~is_unchanged))
        .toDF("high", "low", "moved")
    )


def combine_id_maps(
    id_map: DataFrame, pairs: DataFrame, left: str, right: str
) -> DataFrame:
    """Compute the connected components formed by a flat id map and additional id pairs.

    The id map's groups are already known, so it is excluded from the iterative step regardless of its size: the
    pairs are first remapped to their survivor ids, and the component search runs on those pairs only.

    Returns:
        ``id``, ``survivor_id`` (the lowest id in its component) and ``n_members``, for every connected id.
    """
    id_map = id_map.select("after_id", "before_id")
    pairs = pairs.filter(col(left) != col(right)).select(left, right)
    component_map = connected_groups(
        remap_references(pairs, [left, right], id_map), left, right
    )

    other_ids = (
        pairs.select(explode(array(left, right)))
        .union(id_map.select("before_id"))
        .toDF("after_id")
    )
    members = materialize_if_large(
        id_map.unionByName(other_ids, allowMissingColumns=True)
        .groupBy(col("after_id").alias("id"))
        .agg(F.max("before_id").alias("original"))
        .select("id", coalesce("original", "id").alias("group"))
    )
    members = materialize(remap_references(members, "group", component_map))
    groups = members.groupBy("group").agg(
        F.min("id").alias("survivor_id"), F.count("*").alias("n_members")
    )
    return lookup_join(members, groups, "group").drop("group")
