"""Tests for the shuffle and storage costs of repair steps when ID maps are too large to broadcast."""

from random import Random

import pyarrow.parquet as pq
import pytest

from keymend.errors import StoppedError
from keymend.jobs.common import DROPPED_CONTEXTS
from keymend.jobs.resume import repair_resumably
from keymend.operators.duplicates import duplicate_map, normalize_key
from keymend.operators.membership import flag_wildcard_match
from keymend.operators.remap import delete_duplicates
from keymend.operators.rewrite import Rewrite
from keymend.plans.options import RepairOptions
from keymend.plans.repair import RepairPlan
from keymend.reports.preview import second_run_changes
from keymend.sources.catalog import CatalogSchema
from keymend.sources.parquet import read_tables
from keymend.sources.scratch import materialize
from keymend.store import ENTRIES, LINKS, SCHEMAS, STRINGS
from tests.stores import small_store
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    row_multiset,
    collect_id_map,
    read_rows,
    setting,
    stage_costs,
    write_store,
)


def create_range_df(spark, n_rows, *exprs, step=1):
    return spark.range(0, n_rows, step, 2).selectExpr(*exprs)


def get_parquet_codecs(directory):
    footers = (pq.read_metadata(path) for path in directory.rglob("part-*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_row_groups
    }


def store_with_many_links(directory):
    """Write a store with 500 extra duplicate numeric values and 100,000 links to them.

    The links' root IDs are random, so they take 800 KB under any compression codec.
    """
    rng = Random(0)
    duplicate_ids = range(20_000, 20_500)
    store = small_store(
        prop_class=[(22, "java.lang.Long", "java.lang.Long", 0)],
        prop_value=[
            row for n in duplicate_ids for row in [(n - 10_000, 2, 1, n), (n, 22, 1, n)]
        ],
        prop_link=[
            (rng.getrandbits(63), 0, 2, n) for n in duplicate_ids for _ in range(200)
        ],
    )
    return write_store(directory, store)


def test_normalize_key_does_not_shuffle_unique_strings(spark):
    strings_df = create_range_df(
        spark, 40_000, "id", "IF(id = 7, NULL, md5(STRING(id))) AS text", "'Key' AS key"
    )
    duplicates_df = materialize(
        create_range_df(spark, 40_000, "md5(STRING(id)) AS text", step=20)
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "16k"), stage_costs(spark) as metrics:
        normalized_rows = row_multiset(
            normalize_key(strings_df, "key", duplicates_df, "text")
        )
    assert normalized_rows == row_multiset(
        strings_df.selectExpr("id", "text", "IF(id % 20 = 0 OR id = 7, 'Key', 'key')")
    )
    assert 0 < metrics["shuffled_rows"] < 15_000


@pytest.mark.parametrize(
    "text, listed",
    [
        ("STRING(id)", "nullif(STRING(-id), '0')"),
        ("collate('a' || id, 'UTF8_LCASE')", "collate('A' || id, 'UTF8_LCASE')"),
        ("INT(id)", "id"),
    ],
)
def test_normalize_key_exclusions_respect_nulls_collation_and_type_coercion(
    spark, text, listed
):
    strings_df = create_range_df(spark, 2000, f"{text} AS text", "'Key' AS key")
    duplicates_df = create_range_df(spark, 2000, f"{listed} AS text")
    with setting(spark, BROADCAST_THRESHOLD_KEY, "4k"):
        assert row_multiset(
            normalize_key(strings_df, "key", duplicates_df, "text").select("key")
        ) == {("Key",): 2000}


def test_intermediate_duplicates_are_found_without_second_full_shuffle(spark):
    df = create_range_df(
        spark,
        40_000,
        "id",
        "md5(STRING(nullif(IF(id < 1500, id % 500, id), 7))) AS text",
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "8k"), stage_costs(spark) as metrics:
        id_map = collect_id_map(
            duplicate_map(df, "text", null_keys="group", copies="all")
        )
    assert id_map == {n: n % 500 for n in range(500, 1500)}
    assert 0 < metrics["shuffled_rows"] < 50_000


def test_delete_duplicates_does_not_shuffle_non_duplicate_rows(spark):
    df = create_range_df(spark, 40_000, "nullif(id, 20) AS id", "-id AS payload")
    duplicates_df = materialize(
        create_range_df(spark, 40_000, "id AS after_id", step=20)
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "8k"), stage_costs(spark) as metrics:
        remaining_rows = row_multiset(
            delete_duplicates(Rewrite.of(df), duplicates_df).result()
        )
    assert remaining_rows == row_multiset(df.filter("id IS NULL OR id % 20 > 0"))
    assert 0 < metrics["shuffled_rows"] < 15_000


def test_each_run_plans_only_large_tables_it_writes(spark, tmp_path, monkeypatch):
    planned_tables = set()
    original_rewrite = RepairPlan.rewrite
    monkeypatch.setattr(
        RepairPlan,
        "rewrite",
        lambda plan, name: planned_tables.add(name) or original_rewrite(plan, name),
    )
    source = write_store(tmp_path / "in", small_store())
    output = tmp_path / "out"
    options = RepairOptions(on_dangling="cascade")
    with pytest.raises(StoppedError):
        repair_resumably(
            spark,
            source,
            str(output),
            options,
            stop_before=lambda name: name in (LINKS, ENTRIES),
        )
    assert not planned_tables & {LINKS, ENTRIES}

    planned_tables.clear()
    assert repair_resumably(spark, source, str(output), options).succeeded
    assert planned_tables == {LINKS, ENTRIES}
    assert sorted(row[0] for row in read_rows(output, DROPPED_CONTEXTS)) == [71, 73]
    assert get_parquet_codecs(output) == {"ZSTD"}


def test_second_run_does_not_materialize_passthrough_link_columns(spark, tmp_path):
    plan = RepairPlan(read_tables(spark, store_with_many_links(tmp_path), SCHEMAS))
    with stage_costs(spark) as metrics:
        assert (LINKS, 100_003, 0, 0) in row_multiset(second_run_changes(plan))
    assert 0 < metrics["stored_bytes"] < 400_000


def test_catalog_tables_use_same_codec_as_directory_output(spark, tmp_path):
    spark.sql(f"CREATE SCHEMA compressed_store LOCATION '{tmp_path.as_uri()}'")
    CatalogSchema(spark, "compressed_store").commit({"numbers": spark.range(100)})
    assert row_multiset(spark.table("compressed_store.numbers")) == row_multiset(
        spark.range(100)
    )
    assert get_parquet_codecs(tmp_path) == {"ZSTD"}


@pytest.mark.parametrize("limit", ["4k", "32k"])
def test_flag_wildcard_match_shuffles_only_candidate_rows(spark, limit):
    df = create_range_df(
        spark,
        40_000,
        "id",
        "IF(id % 999 = 0, NULL, id) AS a",
        "IF(id = 999, NULL, -id) AS b",
    )
    blocked_df = materialize(
        create_range_df(spark, 40_000, "id AS a", "-id AS b", step=40)
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, limit), stage_costs(spark) as metrics:
        flagged_rows = row_multiset(flag_wildcard_match(df, blocked_df, "blocked"))
    assert flagged_rows == row_multiset(df.selectExpr("*", "id % 40 = 0 OR id = 999"))
    assert 0 < metrics["shuffled_rows"] < 15_000


def test_duplicate_detection_does_not_shuffle_unique_strings(spark):
    string_expr = "sha2(STRING(nullif(id % 39000, 7)), 512) AS string_value"
    strings_df = create_range_df(
        spark, 40_000, "id", string_expr, "IF(id = 39008, 1, NULL) AS string_crc"
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "16k"), stage_costs(spark) as metrics:
        id_map = collect_id_map(
            RepairPlan({STRINGS: strings_df}).dictionaries.string_map
        )
    assert id_map == {39_000 + n: n for n in range(1000) if n != 8}
    assert 0 < metrics["shuffled_bytes"] < 1_500_000
