"""Query tests on small stores with hand-computed expected results."""

from zlib import crc32

import pytest

from keymend.queries import all_queries
from keymend.store import CLASSES, CONTEXTS, STRING_CLASS, STRINGS, VALUES
from tests.stores import NOON, small_store, word
from tests.support import row_multiset, write_store

QUERIES = all_queries()
PARTLY_COLLIDING_CONTEXTS = [(74, 0, 2, 82, 3, 50), (75, 0, 878, 82, 3, 687)]

# String 918 duplicates 37. Values 87 and 91 reference it from outside the latest string class, and 921 references 37.
STORE = small_store(
    prop_class=[word(3, "a.Path", faulty=True)],
    prop_string_value=[
        (950, None, "NoText", 5),
        (951, "other", "admin", crc32(b"admin")),
    ],
    prop_value=[(87, 1, None, 918), (91, 3, 3, 918), (921, 21, 3, 37)],
    prop_unique_ctx=PARTLY_COLLIDING_CONTEXTS,
    prop_link=[(49, 1, 3, 90)],
)

EXPECTED = {
    "case_variants": [
        (CLASSES, 1, STRING_CLASS, 2, 1, 1),
        (STRINGS, 37, "publicLinks", 2, 1, 1),
    ],
    "lookup_key_clashes": [("admin", crc32(b"admin"), 2, 2, 2, 951)],
    "unique_violations_by_step": [
        *(
            (VALUES, stage, 913, 921, 21, 37, None, 2)
            for stage in ("repointed", "moved")
        ),
        *(
            (CONTEXTS, stage, 74, 75, 2, 82, 3, 2)
            for stage in ("component_1", "component_2", "final")
        ),
    ],
    "fault_timeline": [(NOON.date(), 3, 1, 2, 2, 2 / 3), (None, 1, 0, 1, 1, 1.0)],
    "context_collisions": [(71, 38, 913, 916, 879, 81, 86, 3, 685)],
    "context_collisions_partial": [(71, 81, 86, 3, 3, 2, 38), (75, 2, 82, 3, 1, 2, 74)],
    "context_content_conflicts": [(71, 38, 1, 1, 1, False)],
    "context_reachability": [
        (38, "publicLinks", True, True),
        (71, "publicLinks", False, False),
        (72, "publicLinks", False, True),
        (73, "path", False, False),
        (74, "admin", True, True),
        (75, "admin", False, True),
    ],
    "audit_log_restored": [
        (1, NOON, "app-b", "admin", False),
        (2, NOON, "app-b", "admin", True),
        (3, NOON, "app-a", "NewUser", True),
        (4, None, "app-c", None, True),
    ],
    "audit_details_restored": [
        (1, 0, "admin", STRING_CLASS, "path", None),
        (1, 1, "default", "java.lang.Long", None, 918),
        (2, 0, "admin", STRING_CLASS, "path", None),
        (2, 1, "publicLinks", STRING_CLASS, "NewUser", None),
    ],
    "residual_duplicate_values": [(81, 87, STRING_CLASS, "publicLinks", 2)],
    "normalize_lookup_keys": [
        (name, row_id, {"a.Path": "a.path", "NewUser": "newuser"}.get(key, key))
        for name in (CLASSES, STRINGS)
        for row_id, _, key, _ in STORE[name]
    ],
    "repoint_string_holders": [
        (
            value_id,
            class_id,
            value_type,
            37 if value_id in (87, 91, 913) else payload,
            {87: 81, 921: 913}.get(value_id),
        )
        for value_id, class_id, value_type, payload in STORE[VALUES]
    ],
    "purge_string_copies": [(918, 37, 2, False)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tmp_path, name):
    assert row_multiset(
        QUERIES[name](spark, write_store(tmp_path, STORE))
    ) == row_multiset(EXPECTED[name])


def test_purge_deletes_all_duplicates_after_references_are_remapped(spark, tmp_path):
    values_df = QUERIES["repoint_string_holders"](
        spark, write_store(tmp_path / "in", STORE)
    ).drop("merges_into")
    remapped_path = write_store(
        tmp_path / "repointed", {**STORE, VALUES: list(row_multiset(values_df))}
    )
    assert row_multiset(QUERIES["purge_string_copies"](spark, remapped_path)) == {
        (918, 37, 0, True): 1
    }


def test_repair_hazards_counts_every_hazard_type(spark, tmp_path):
    store = small_store(
        prop_class=[word(5, STRING_CLASS)],
        prop_string_value=[
            word(500, "publicLinks"),
            (950, None, None, 5),
            (951, None, None, 5),
        ],
        prop_value=[(930, 21, 3, None)],
        prop_unique_ctx=[*PARTLY_COLLIDING_CONTEXTS, (76, 0, 913, 90, None, 686)],
        audit_app=[(9, 0, 914, 1, 1), (10, 0, 5, 1, 1)],
        audit_entry=[(5, 9, 2, NOON, None), (6, 9, 2, NOON, None)],
    )
    assert dict(
        QUERIES["repair_hazards"](spark, write_store(tmp_path, store)).collect()
    ) == {
        "middle_class": 1,
        "middle_string": 1,
        "null_text_pair": 1,
        "stranded_value": 1,
        "colliding_context": 1,
        "partial_collision": 1,
        "context_without_bundle": 1,
        "shared_bundle": 2,
        "unpaired_app": 1,
        "orphaned_entry": 2,
        "ambiguous_app_name": 1,
    }
