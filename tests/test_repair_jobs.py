"""Tests for the directory-based repair jobs: output, validation failures, resumption and cleanup."""

import json
import logging
import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from keymend import RepairOptions, repair_resumably, repair_until_stable
from keymend.errors import DestinationInUseError, StoppedError
from keymend.sources.parquet import MANIFEST_FILE
from keymend.store import CLASSES, LINKS, VALUES
from tests import row_by_row
from tests.stores import (
    random_dirty_store,
    small_store,
    store_with_unforeseen_collision,
)
from tests.support import (
    row_multiset,
    store_multisets,
    get_file_mtimes,
    read_store,
    write_store,
)


@pytest.mark.parametrize("job", [repair_resumably])
def test_writes_no_tables_on_unique_key_violation(spark, tmp_path, job):
    result = job(
        spark,
        write_store(tmp_path / "in", store_with_unforeseen_collision()),
        str(tmp_path / "out"),
    )
    assert not result.succeeded
    assert row_multiset(result.report.select("written")) == {(False,): 7}
    assert not list((tmp_path / "out").rglob("*.parquet"))


@pytest.mark.parametrize("job", [repair_resumably, repair_until_stable])
def test_rejects_non_empty_destination(spark, tmp_path, job):
    source = write_store(tmp_path, small_store())
    initial_mtimes = get_file_mtimes(source)
    with pytest.raises(DestinationInUseError):
        job(spark, source, source)
    assert get_file_mtimes(source) == initial_mtimes


def test_stopped_repair_resumes_from_checkpoint(spark, tmp_path):
    source = write_store(tmp_path / "in", small_store())
    output = tmp_path / "out"

    with pytest.raises(StoppedError):
        repair_resumably(spark, source, str(output), stop_before=lambda name: True)
    checkpoint_mtimes = get_file_mtimes(output)
    assert len(list(output.glob("_work*/*/_SUCCESS"))) == 8 and not list(
        output.glob("*.parquet")
    )

    with pytest.raises(StoppedError):
        repair_resumably(
            spark, source, str(output), stop_before=lambda name: name == LINKS
        )
    completed_table_mtimes = get_file_mtimes(output / f"{VALUES}.parquet")
    assert checkpoint_mtimes.items() <= get_file_mtimes(output).items()
    assert (
        len(list(output.glob("*.parquet"))) == 6
        and not (output / MANIFEST_FILE).exists()
    )
    with pytest.raises(DestinationInUseError, match="other options"):
        repair_resumably(spark, source, str(output), RepairOptions(copies="all"))

    first_result = repair_resumably(spark, source, str(output))
    assert store_multisets(read_store(output)) == store_multisets(
        row_by_row.repair(small_store())[0]
    )
    assert get_file_mtimes(output / f"{VALUES}.parquet") == completed_table_mtimes
    assert (output / MANIFEST_FILE).exists() and not list(output.glob("_work*"))

    completed_run_mtimes = get_file_mtimes(output)
    assert row_multiset(
        repair_resumably(spark, source, str(output)).report
    ) == row_multiset(first_result.report)
    assert get_file_mtimes(output) == completed_run_mtimes


def test_new_process_resumes_killed_run_and_drops_only_its_work_tables(spark, tmp_path):
    source = write_store(tmp_path / "in", small_store())
    output = tmp_path / "out"
    with pytest.raises(StoppedError):
        repair_resumably(
            spark, source, str(output), stop_before=lambda name: name != CLASSES
        )
    (output / "_work-of-someone-else").mkdir()
    completed_table_mtimes = get_file_mtimes(output / f"{CLASSES}.parquet")
    # Simulate a partially written table left by a process that crashed while moving it.
    (output / f"{LINKS}.parquet").mkdir()
    (output / f"{LINKS}.parquet" / "torn.parquet").write_bytes(b"PAR1")

    submit_args = "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    subprocess.run(
        [sys.executable, "-m", "keymend", "repair", "--resumable", source, str(output)],
        cwd=tmp_path,
        env={
            **os.environ,
            "PYSPARK_SUBMIT_ARGS": submit_args,
            "PYTHONPATH": str(Path(__file__).parents[1]),
        },
        check=True,
        timeout=600,
    )

    assert store_multisets(read_store(output)) == store_multisets(
        row_by_row.repair(small_store())[0]
    )
    assert get_file_mtimes(output / f"{CLASSES}.parquet") == completed_table_mtimes
    assert [path.name for path in output.glob("_work*")] == ["_work-of-someone-else"]
    assert list(output.glob("_unfinished-*/rows/torn.parquet"))


def test_repair_until_stable_matches_full_rewrite_per_pass(spark, tmp_path):
    store = state = random_dirty_store(7)
    merges, n_passes = {}, 0
    while row_by_row.map_class_copies(state):
        state, value_map = row_by_row.repair(state)
        n_passes += 1
        merges.update(
            {value_id: (final_id, n_passes) for value_id, final_id in value_map.items()}
        )
    final_values = {
        value_id: (class_id, payload)
        for value_id, class_id, _, payload in state[VALUES]
    }
    outcomes = [(row[0], *merges.get(row[0], (row[0], None))) for row in store[VALUES]]

    result = repair_until_stable(
        spark, write_store(tmp_path / "in", store), str(tmp_path / "out")
    )

    assert result.n_passes == n_passes == 3
    assert store_multisets(read_store(tmp_path / "out")) == store_multisets(state)
    assert row_multiset(result.value_fates) == row_multiset(
        (*outcome, *final_values[outcome[1]]) for outcome in outcomes
    )
    assert (
        result.violations[VALUES] > 0
        and not (tmp_path / "out" / MANIFEST_FILE).exists()
    )


def test_store_without_duplicate_classes_needs_no_passes(spark, tmp_path):
    store = {**small_store(), CLASSES: small_store()[CLASSES][1:]}
    result = repair_until_stable(
        spark, write_store(tmp_path / "in", store), str(tmp_path / "out")
    )
    assert result.n_passes == 0 and (tmp_path / "out" / MANIFEST_FILE).exists()
    assert store_multisets(read_store(tmp_path / "out")) == store_multisets(store)


def test_last_pass_is_written_only_to_the_destination(spark, tmp_path, monkeypatch):
    source = write_store(tmp_path / "in", small_store())
    original_write = DataFrameWriter.parquet
    written_paths = []

    def record_write(writer, path, **options):
        if "root_prop_id" in writer._df.columns:
            written_paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    assert repair_until_stable(spark, source, str(tmp_path / "out")).n_passes == 1
    assert len(written_paths) == 1 and written_paths[0].endswith(
        f"/out/{LINKS}.parquet"
    )
