from zlib import crc32

import pytest
from pyspark.sql.functions import col, collate

from keymend import dangling_references, split_history, unique_violations
from keymend.functions.text import checksum, is_mixed_case, lookup_key
from keymend.operators.integrity import find_key_drift
from tests.support import row_multiset


def test_lookup_key_counts_code_points_and_checksum_uses_full_string(table):
    texts = [
        "",
        "Ab",
        "\U0001f4ceA\U0001f4ceB\U0001f4ceC",
        "ÉLAN ",
        "İΟΔΟΣ",
        "Note\n" * 5000,
    ]
    derived_df = table("text string", *zip(texts)).select(
        lookup_key("text", 4), checksum("text")
    )
    assert row_multiset(derived_df) == row_multiset(
        (text[-4:].lower(), crc32(text.encode())) for text in texts
    )


def test_is_mixed_case_works_with_case_insensitive_collation(table):
    keys_df = table("k string", ("Ab",), ("ab",), (None,)).select(
        collate("k", "UTF8_LCASE").alias("k")
    )
    assert row_multiset(keys_df.select(is_mixed_case("k"))) == row_multiset(
        [(True,), (False,), (None,)]
    )


def test_find_key_drift_classifies_each_mismatch(table):
    crc = crc32(b"Ab")
    invalid_rows = [("Ab", "Ab", crc), ("Ab", "x", 1), ("Ab", None, None)]
    df = table(
        "t string, k string, c long", ("Ab", "ab", crc), (None, "X", 1), *invalid_rows
    )
    states_df = find_key_drift(df, "t", "k", "c").select("key_state", "crc_state")
    assert row_multiset(states_df) == row_multiset(
        [("case", "ok"), ("wrong", "wrong"), ("missing", "missing")]
    )


def test_unique_violations_ignores_keys_containing_nulls(table):
    df = table(
        "id int, a int, b int",
        (1, 1, 1),
        (2, 1, 1),
        (3, 1, None),
        (4, 1, None),
        (5, 2, 2),
    )
    assert row_multiset(unique_violations(df, ["a", "b"], "id")) == {(1, 1, 2, 1, 2): 1}


def test_dangling_references_skips_nulls_and_out_of_scope_rows(table):
    child_df = table(
        "parent int, is_id boolean",
        (1, True),
        (2, True),
        (2, True),
        (3, False),
        (None, True),
    )
    assert row_multiset(
        dangling_references(
            child_df, "parent", table("id int", (1,)), scope=col("is_id")
        )
    ) == {(2, True): 2}


def test_split_history_counts_references_to_original_and_duplicate(table, either_join):
    fact_df = table("ref int", (1,), (9,), (9,), (None,))
    id_map = table("after_id int, before_id int", (9, 1), (8, 1), (7, None))
    assert row_multiset(split_history(fact_df, "ref", id_map)) == row_multiset(
        [(9, 1, 1, 2), (8, 1, 1, 0), (7, None, 0, 0)]
    )
