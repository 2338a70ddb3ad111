"""Test sketches, sampling and ID range fitting against exact results."""

import random
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit

from keymend.operators.ranges import fit_id_range
from keymend.operators.sketches import (
    estimate_key_cardinality,
    find_frequent_values,
    stratified_sample,
)
from keymend.queries import diagnosis
from keymend.store import CLASSES, LINKS, STRINGS, VALUES
from tests import row_by_row
from tests.support import row_multiset, get_query_plan, read_rows, read_store


def count_range_errors(examples, first_id, last_id) -> int:
    return sum(
        label != (first_id is not None and first_id <= example_id <= last_id)
        for example_id, label in examples
    )


def min_range_errors(examples) -> int:
    max_sum = current_sum = 0
    for _, label in sorted(examples):
        current_sum = max(current_sum, 0) + (1 if label else -1)
        max_sum = max(max_sum, current_sum)
    return sum(label for _, label in examples) - max_sum


@pytest.mark.parametrize("seed", range(4))
def test_fitted_range_is_optimal_across_id_magnitudes(table, seed):
    rng = random.Random(seed)
    ids = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 18, 34, 50, 63)
        for _ in range(120)
    }
    ids |= {-(2**63), 2**63 - 1}
    examples = [(example_id, rng.random() < 0.5) for example_id in ids]
    [fit] = fit_id_range(
        table("id long, label boolean", *examples), "id", col("label")
    ).collect()
    assert (
        fit.n_errors
        == count_range_errors(examples, fit.first_id, fit.last_id)
        == min_range_errors(examples)
    )
    assert (fit.n_examples, fit.n_positive) == (
        len(ids),
        sum(label for _, label in examples),
    )


@pytest.mark.parametrize("n", [0, 3])
def test_no_range_is_fitted_without_a_positive_example(spark, n):
    assert row_multiset(fit_id_range(spark.range(n), "id", lit(False))) == {
        (None, None, n, 0, 0): 1
    }


def test_fault_id_range_on_sample_store(spark, data_root):
    examples = [
        (string_id, key != key.lower())
        for string_id, text, key, _ in read_rows(data_root / "sf0.01", STRINGS)
        if text is not None and key is not None and text[-16:] != text[-16:].lower()
    ]
    [fit] = diagnosis.fit_fault_id_range(spark, str(data_root / "sf0.01")).collect()
    assert fit.n_examples == len(examples)
    assert (
        fit.n_errors
        == count_range_errors(examples, fit.first_id, fit.last_id)
        == min_range_errors(examples)
    )


def test_cardinality_estimate_distinguishes_null_positions(table):
    df = table("a long, b long", (1, None), (None, 1), (None, None), (None, None))
    assert row_multiset(estimate_key_cardinality(df, ["a", "b"])) == {(4, 3): 1}
    assert row_multiset(estimate_key_cardinality(df.limit(0), ["a", "b"])) == {
        (0, 0): 1
    }


def test_duplicate_estimates_on_sample_store(spark, data_root):
    store_dir = data_root / "sf0.1"
    class_names = {row[0]: row[1] for row in read_rows(store_dir, CLASSES)}
    value_keys = [
        (class_names.get(class_id), payload)
        for _, class_id, _, payload in read_rows(store_dir, VALUES)
    ]
    string_keys = [(text, crc) for _, text, _, crc in read_rows(store_dir, STRINGS)]
    keys_by_table = {
        STRINGS: string_keys,
        VALUES: [key for key in value_keys if None not in key],
    }
    for name, n_rows, n_keys, n_duplicates in diagnosis.estimate_copies(
        spark, str(store_dir)
    ).collect():
        assert n_rows == len(keys_by_table[name]) == n_keys + n_duplicates
        assert n_keys == pytest.approx(len(set(keys_by_table.pop(name))), rel=0.015)
    assert not keys_by_table


def test_frequent_values_stay_within_error_bounds_on_sketch_overflow(spark):
    skewed_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 1000 BETWEEN 1 AND 4 THEN -2 ELSE id END AS v"
    df = spark.range(0, 400_000, numPartitions=8).selectExpr(skewed_expr)
    [(value, n_rows)] = find_frequent_values(df, "v", 0.01).collect()
    assert value == -1 and n_rows == pytest.approx(4000, abs=1000)
    assert not row_multiset(
        find_frequent_values(
            spark.range(5).selectExpr("nullif(id, id) AS v"), "v", 0.01
        )
    )


def test_hot_values_on_sample_store(spark, data_root):
    store = read_store(data_root / "sf0.001")
    _, value_map = row_by_row.repair(store)
    counts = Counter(link[3] for link in store[LINKS] if link[3] is not None)
    tolerance = 0.0025 * counts.total()
    hot_values = diagnosis.hot_copied_values(
        spark, str(data_root / "sf0.001")
    ).collect()
    assert {value for value, n in counts.items() if n >= 2 * tolerance} <= {
        row.value_prop_id for row in hot_values
    }
    for value, n_links, before_id in hot_values:
        assert counts[value] >= tolerance >= abs(n_links - counts[value])
        assert before_id == value_map.get(value)


def test_stratified_sample_is_deterministic_and_limits_rows_before_shuffle(spark):
    df = spark.range(0, 500, numPartitions=5).selectExpr("id", "id < 2 AS is_rare")
    sample = stratified_sample(df, "is_rare", "id", 3)
    expected_ids = sorted(
        range(2, 500), key=lambda row_id: crc32(str(row_id).encode())
    )[:3]
    assert "Partial" in next(
        line
        for line in reversed(get_query_plan(sample).splitlines())
        if "WindowGroupLimit" in line
    )
    assert row_multiset(sample.filter("NOT is_rare")) == row_multiset(
        (row_id, False, rank, 498) for rank, row_id in enumerate(expected_ids, 1)
    )
    assert sample.filter("is_rare").count() == 2
