from keymend import apply_id_map, reconcile
from keymend.jobs.common import DROPPED_CONTEXTS
from keymend.jobs.given_map import APPLIED_MAP, REJECTED_MAPPINGS
from keymend.store import APPS, CLASSES, CONTEXTS, ENTRIES, LINKS, VALUES
from tests import row_by_row
from tests.stores import NOON, small_store
from tests.support import (
    row_multiset,
    store_multisets,
    get_file_mtimes,
    read_rows,
    read_store,
    write_store,
)


def test_apply_id_map_merges_values_contexts_and_apps_idempotently(
    spark, table, tmp_path
):
    store = small_store(prop_unique_ctx=[(39, 4, 81, 86, 2, 50)])
    chain = [(878, 2), (2, 3)]
    app_name_pairs = [(72, 5)]
    cycle = [(81, 82), (82, 81)]
    id_map = table(
        "after_id long, before_id long",
        *chain,
        *app_name_pairs,
        *cycle,
        (86, 404),
        (90, None),
        (74, 74)
    )
    output_dir = tmp_path / "once"
    rerun_dir = tmp_path / "twice"

    apply_id_map(spark, write_store(tmp_path / "in", store), id_map, str(output_dir))

    assert store_multisets(read_store(output_dir)) == store_multisets(
        {
            **store,
            VALUES: [row for row in store[VALUES] if row[0] not in (878, 2, 72)],
            CONTEXTS: store[CONTEXTS][:-1],
            LINKS: [(49, 0, 3, 82), (685, 0, 3, 914), (685, 1, 913, 920)],
            APPS: [row for row in store[APPS] if row[0] != 2],
            ENTRIES: [(1, 1, 3, NOON, 49), (2, 5, 3, NOON, 685), *store[ENTRIES][2:]],
        }
    )
    assert dict(read_rows(output_dir, APPLIED_MAP)) == {878: 3, 2: 3, 72: 5}
    assert read_rows(output_dir, DROPPED_CONTEXTS) == [(39, 4, 81, 86, 3, 50)]
    expected_rejected = [
        (81, None, "circular"),
        (82, None, "circular"),
        (86, 404, "missing_value"),
    ]
    assert sorted(read_rows(output_dir, REJECTED_MAPPINGS)) == expected_rejected
    assert (
        apply_id_map(spark, str(output_dir), id_map, str(rerun_dir))
        .report.filter("n_updated > 0 OR n_in > n_out")
        .isEmpty()
    )


def test_reconcile_distinguishes_unrepaired_missing_and_unexpected_rows(
    spark, tmp_path
):
    store = small_store()
    expected, _ = row_by_row.repair(store)
    # Simulate unrepaired classes, one missing link and one duplicate entry.
    actual = {**expected, CLASSES: store[CLASSES], LINKS: expected[LINKS][1:]}
    actual[ENTRIES] = expected[ENTRIES] + store[ENTRIES][:1]
    input_paths = write_store(tmp_path / "in" / "backup", store), write_store(
        tmp_path / "in" / "found", actual
    )
    original_mtimes = get_file_mtimes(tmp_path / "in")

    result = reconcile(spark, *input_paths, str(tmp_path / "out"))

    assert not result.succeeded and row_multiset(
        result.report.filter("NOT complete").drop("complete")
    ) == row_multiset(
        [(CLASSES, 2, 3, 0, 1, 1), (LINKS, 3, 2, 1, 0, 0), (ENTRIES, 4, 5, 0, 1, 0)]
    )
    assert read_rows(tmp_path / "out", LINKS) == [(49, 0, 2, 82, 1, 1, 0)]
    assert get_file_mtimes(tmp_path / "in") == original_mtimes
