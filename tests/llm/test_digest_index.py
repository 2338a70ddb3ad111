from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from keymend.errors import DestinationInUseError
from keymend.llm.digest_index import DigestIndex
from keymend.llm.queries import exact_duplicates
from tests.llm.support import DEFINITIONS, VERY_LONG_TEXT, create_documents_df
from tests.support import (
    assert_matches_sql,
    row_multiset,
    get_file_mtimes,
    get_query_plan,
)


def collect_dedup_results(result_df):
    return row_multiset(result_df.select("doc_id", "keep_id", "group_size", "kept"))


def read_stored_digests(index_dir):
    """Return one list of digests per Parquet file in the index."""
    return [
        pq.read_table(path)["text_sha256"].to_pylist()
        for path in index_dir.rglob("*.parquet")
    ]


def test_query_matches_reference_sql(spark, data_root, either_join):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        exact_duplicates(spark, str(data_dir)),
        DEFINITIONS["exact_duplicates"],
        data_dir,
    )


def test_incremental_loads_deduplicate_against_index_and_only_append(spark, tmp_path):
    DigestIndex(spark, str(tmp_path), n_buckets=3).add(
        create_documents_df(spark, ((n, f"text {n}") for n in range(10, 40)))
    )
    initial_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if path.suffix == ".parquet"
    }
    incoming_df = create_documents_df(spark, [(1, "text\t10"), (3, "new"), (2, "new")])

    for _ in range(2):
        result_df = DigestIndex(spark, str(tmp_path)).add(incoming_df)
        assert collect_dedup_results(result_df) == row_multiset(
            [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
        )

    digests_per_file = read_stored_digests(tmp_path)
    assert sum(map(len, digests_per_file)) == 31 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    assert (
        len(initial_mtimes) == 3
        and initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )


def test_batches_append_only_new_digests_and_compact_to_one_file_per_bucket(
    spark, tmp_path
):
    # Consecutive IDs this large are indistinguishable as doubles. The last batch contains only duplicates.
    base_id = 1 << 55
    docs_df = create_documents_df(
        spark, ((base_id + n, f"text {n % 60}") for n in reversed(range(120)))
    )
    expected = row_multiset(
        (base_id + n, base_id + n % 60, 2, n < 60) for n in range(120)
    )
    index = DigestIndex(spark, str(tmp_path / "grown"), n_buckets=2)

    assert collect_dedup_results(index.add(docs_df, n_batches=3)) == expected
    assert len(read_stored_digests(tmp_path / "grown")) == 4

    for n_buckets in (2, 3):
        assert (
            collect_dedup_results(
                index.compact_into(str(tmp_path / str(n_buckets)), n_buckets).add(
                    docs_df
                )
            )
            == expected
        )
        digests_per_file = read_stored_digests(tmp_path / str(n_buckets))
        assert (
            len(digests_per_file) == n_buckets and sum(map(len, digests_per_file)) == 60
        )
        assert all(digests == sorted(digests) for digests in digests_per_file)
    with pytest.raises(DestinationInUseError):
        index.compact_into(str(tmp_path / "grown"))


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), n_buckets=3)
    incoming_df = (
        index.add(create_documents_df(spark, [(1, "a")]))
        .select("text_sha256")
        .repartition(3, "text_sha256")
    )
    with index.as_table() as table_name:
        plan = get_query_plan(index.merge_join(incoming_df, table_name, "anti"))
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange hashpartitioning") == 1
    )


@pytest.mark.parametrize("n_batches", [1, 3])
def test_edge_case_rows(spark, tmp_path, n_batches):
    rows = [
        (1, None),
        (2, ""),
        (3, " \r\n"),
        (4, VERY_LONG_TEXT),
        (5, VERY_LONG_TEXT + "!"),
        (6, "a  b"),
        (6, "a b"),
    ]
    rows += [(6, "A b"), (None, "a\vb"), (None, "a b")]
    docs_df = create_documents_df(spark, rows)
    index = DigestIndex(spark, str(tmp_path))

    result_df = index.add(docs_df, n_batches)

    expected = [
        (1, 2, True),
        (1, 2, False),
        (3, 1, True),
        (4, 1, True),
        (5, 1, True),
        (6, 3, True),
        (6, 3, True),
    ]
    expected += [(6, 1, True), (6, 3, False), (None, 1, True)]
    assert collect_dedup_results(result_df) == row_multiset(
        (doc_id, *values) for (doc_id, _), values in zip(rows, expected)
    )
    assert (
        result_df.filter("doc_id = 3").first().text_sha256 == sha256(b" ").hexdigest()
    )
    deduplicated_df = index.new_documents(docs_df)
    assert deduplicated_df.columns == docs_df.columns and row_multiset(
        deduplicated_df.select("doc_id")
    ) == row_multiset(zip([1, 3, 4, 5, 6, 6, None]))


@pytest.mark.parametrize("n_batches", [1, 3])
def test_accepts_empty_input_and_rejects_non_index_directory(
    spark, tmp_path, n_batches
):
    assert (
        DigestIndex(spark, str(tmp_path / "index"))
        .add(create_documents_df(spark, []), n_batches)
        .isEmpty()
    )
    with pytest.raises(DestinationInUseError):
        DigestIndex(spark, str(tmp_path))
