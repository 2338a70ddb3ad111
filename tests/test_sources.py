from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, raise_error, when

from keymend import scratch_scope
from keymend.concurrency import run_concurrently
from keymend.errors import IncompleteDataError, KeymendError, SchemaError
from keymend.sources.parquet import TableFolder, read_tables
from keymend.sources.scratch import materialize, get_scratch_root
from keymend.sources.versioned import VersionedTable
from keymend.sources.work_tables import WorkTables
from keymend.store import APPS, CLASSES, LINKS, SCHEMAS, VALUES
from tests.stores import small_store
from tests.support import row_multiset, write_store


def first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_read_tables_reports_all_schema_problems_in_one_error(spark, table, tmp_path):
    store = small_store()
    del store[LINKS], store[APPS], store[VALUES]
    source = write_store(tmp_path, store)
    table(
        "id int, actual_type_id long, persisted_type int, extra string"
    ).write.parquet(f"{source}/{VALUES}.parquet")

    with pytest.raises(SchemaError) as exc_info:
        read_tables(spark, source, SCHEMAS)

    assert str(exc_info.value).split("; ") == [
        "column prop_value.id is int, not bigint",
        "column prop_value.long_value is missing",
        "table prop_link is missing",
        "table audit_app is missing",
    ]
    assert TableFolder(spark, source, SCHEMAS)[CLASSES].count() == 3


def test_work_table_is_materialized_read_by_name_and_released(spark):
    work_tables = WorkTables(spark)
    uuid_df = work_tables.materialize(
        "drawn", spark.range(5).select(expr("uuid()").alias("u"))
    )
    path = first_input_file(uuid_df)
    assert row_multiset(work_tables["drawn"]) == row_multiset(
        work_tables.get_or_build("drawn", pytest.fail)
    )
    with pytest.raises(ValueError, match="exists"):
        work_tables.materialize("drawn", uuid_df)

    work_tables.release("drawn")

    assert not path.exists() and work_tables.names() == []


def test_scratch_scope_removes_only_data_materialized_inside_it(spark):
    unscoped_path = first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        scoped_paths = run_concurrently(
            spark,
            lambda: first_input_file(materialize(spark.range(1))),
            lambda: first_input_file(materialize(spark.range(2))),
        )
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
    assert unscoped_path.is_relative_to(
        urlparse(get_scratch_root(spark).qualified()).path
    )


def test_scratch_root_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(KeymendError, match="spark.checkpoint.dir"):
        get_scratch_root(spark)


def test_upserts_replace_by_key_and_are_compacted_into_snapshots(
    spark, table, tmp_path
):
    versioned_table = VersionedTable(spark, str(tmp_path), "k", max_upserts=2)
    with pytest.raises(IncompleteDataError):
        versioned_table.read()

    expected = {}
    for batch in (
        {1: "a", None: "a"},
        {None: "b", 2: "b"},
        {2: None},
        {1: "d", 3: "d"},
        {},
    ):
        versioned_table.upsert(table("k int, v string", *batch.items()))
        expected.update(batch)
        assert row_multiset(versioned_table.read()) == row_multiset(expected.items())

    assert (
        versioned_table.last_version() == 4 and len(versioned_table.superseded()) == 3
    )


def test_pruning_retains_recent_versions_and_versions_from_other_writers(
    spark, tmp_path
):
    VersionedTable(spark, str(tmp_path), "id").replace(spark.range(1))
    versioned_table = VersionedTable(
        spark, str(tmp_path), "id", max_upserts=1, prune=True
    )
    for row_id in range(1, 5):
        versioned_table.upsert(spark.range(row_id, row_id + 1))
    assert sorted(int(path.name[:10]) for path in tmp_path.iterdir()) == [0, 2, 3, 4]
    assert row_multiset(versioned_table.read()) == row_multiset(spark.range(5))


def test_failed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "id")
    versioned_table.replace(spark.range(9))
    with pytest.raises(PySparkException):
        versioned_table.replace(
            versioned_table.read().select(
                when(col("id") < 8, 0).otherwise(raise_error("lost")).alias("id")
            )
        )
    assert row_multiset(versioned_table.read()) == row_multiset(spark.range(9))
    assert [path.name for path in tmp_path.iterdir()] == ["0000000000-snapshot"]
