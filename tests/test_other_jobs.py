"""Tests for the output of the smaller jobs. Their reports are checked against SQL in ``test_queries``."""

import pytest

from keymend import merge_copies, merge_into
from keymend.errors import AmbiguousMatchError, IncompleteDataError
from keymend.jobs.cleanup import purge_string_copies, rebuild_lookup_keys
from keymend.jobs.entry_maps import EntryMaps, merge_export
from keymend.queries.folder import open_store, plan_repair
from keymend.sources.versioned import VersionedTable
from keymend.store import CLASSES, ENTRIES, SCHEMAS, STRINGS
from tests import row_by_row
from tests.stores import small_store, word
from tests.support import row_multiset, create_df, read_rows, write_store


def test_duplicate_string_is_purged_unless_referenced_by_value_of_any_class(
    spark, tmp_path
):
    store = small_store(
        prop_string_value=[word(930, "path")], prop_value=[(95, 2, 3, 930)]
    )
    report_df = purge_string_copies(
        plan_repair(spark, write_store(tmp_path / "in", store)), str(tmp_path / "out")
    )
    assert row_multiset(report_df) == row_multiset(
        [(918, 37, 0, True), (930, 65, 1, False)]
    )
    repaired_strings = row_by_row.repair(store)[0][STRINGS]
    assert row_multiset(read_rows(tmp_path / "out", STRINGS)) == row_multiset(
        row for row in repaired_strings if row[0] != 918
    )


def test_rebuild_lookup_keys_is_idempotent(spark, tmp_path):
    store = small_store(prop_class=[(30, None, "Kept", 7), (31, "a.B", None, 1)])
    source = write_store(tmp_path / "in", store)
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")
    changed_df = rebuild_lookup_keys(open_store(spark, source), first_output).filter(
        "changed"
    )
    assert sorted(row.id for row in changed_df.collect()) == [21, 31, 918, 919]
    assert {(30, None, "Kept", 7), word(31, "a.B")} <= set(
        read_rows(first_output, CLASSES)
    )
    assert (
        rebuild_lookup_keys(open_store(spark, first_output), second_output)
        .filter("changed")
        .isEmpty()
    )


def test_overlapping_exports_are_upserted_by_id_with_saved_maps(spark, tmp_path):
    source = write_store(tmp_path / "in", small_store())
    with pytest.raises(IncompleteDataError):
        EntryMaps.load(spark, source)
    EntryMaps.save(plan_repair(spark, source), str(tmp_path / "maps"))
    entry_maps = EntryMaps.load(spark, str(tmp_path / "maps"))
    entries = small_store()[ENTRIES]

    for export_number, rows in [
        (1, entries[:3] * 2),
        (2, entries[2:]),
        (2, entries[2:]),
    ]:
        target_table = merge_export(
            create_df(spark, SCHEMAS[ENTRIES], rows),
            export_number,
            entry_maps,
            str(tmp_path / "log"),
        )

    repaired_entries = row_by_row.repair(small_store())[0][ENTRIES]
    assert row_multiset(target_table.read()) == row_multiset(
        (*row, export_number)
        for row, export_number in zip(repaired_entries, [1, 1, 2, 2], strict=True)
    )


def test_merge_copies_deduplicates_self_referencing_table(table, tmp_path):
    teams = [(1, "a", None), (2, "a", 1), (3, "a", 1), (4, None, 3), (5, None, 9)]
    tables = {
        "team": table("id int, name string, part_of int", *teams),
        "game": table(
            "home int, away int, score string",
            (2, 3, "1:0"),
            (2, 3, "1:0"),
            (None, 4, None),
        ),
    }
    merged_tables = merge_copies(
        tables,
        "team",
        "id",
        "name",
        {"team": "part_of", "game": ["home", "away"]},
        str(tmp_path),
    )
    assert row_multiset(merged_tables["team"]) == row_multiset(
        [(1, "a", None), (4, None, 1), (5, None, 9)]
    )
    assert row_multiset(read_rows(tmp_path, "game")) == row_multiset(
        [(1, 1, "1:0"), (1, 1, "1:0"), (None, 4, None)]
    )


def test_failed_merge_leaves_target_table_readable(spark, table, tmp_path):
    target_table = VersionedTable(spark, str(tmp_path), "id")
    target_table.replace(table("id int, v int", (1, 0), (2, 0)))
    merge_into(target_table, table("id int, v int", (1, 5), (3, 7)), "id", {"v": "v"})
    with pytest.raises(AmbiguousMatchError):
        merge_into(
            target_table, table("id int, v int", (2, 6), (2, 6)), "id", {"v": "v"}
        )
    assert row_multiset(target_table.read()) == row_multiset([(1, 5), (2, 0)])
