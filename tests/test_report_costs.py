"""Tests for the shuffle and memory costs of reports when tables are too large to broadcast."""

import re

from keymend.plans.repair import RepairPlan
from keymend.reports.audit import build_repaired_details
from keymend.sources.parquet import read_tables
from keymend.store import SCHEMAS
from tests.stores import NOON, small_store
from tests.support import (
    BROADCAST_THRESHOLD_KEY,
    row_multiset,
    setting,
    stage_costs,
    write_store,
)


def test_frequent_string_is_not_shuffled_once_per_link(spark, tmp_path):
    long_text = "".join(str(n**7 % 9973) for n in range(500))
    store = small_store(
        prop_string_value=[(5000, long_text, "note", 1)],
        prop_value=[(5000, 1, 3, 5000)],
        prop_link=[
            (n, position, 82, 5000)
            for n in range(10_000, 13_000)
            for position in (0, 1, 1)
        ],
        audit_entry=[(n, 2, 2, NOON, n) for n in range(10_000, 13_000)],
    )
    tables = read_tables(spark, write_store(tmp_path, store), SCHEMAS)
    with setting(spark, BROADCAST_THRESHOLD_KEY, "3k"), stage_costs(spark) as metrics:
        details = row_multiset(build_repaired_details(RepairPlan(tables)))
    assert details == row_multiset(build_repaired_details(RepairPlan(tables)))
    assert sum(n for row, n in details.items() if long_text in row) == 6000
    assert 0 < metrics["shuffled_bytes"] < 400_000
