import pytest

from keymend import RepairOptions, RepairPlan
from keymend.errors import AmbiguousMatchError
from keymend.sources.parquet import read_tables
from keymend.store import SCHEMAS
from tests.stores import small_store
from tests.support import write_store

# Value 6 duplicates value 2, app 9 has app 2's name, and context 74 shares its first component and bundle with 72.
STORE_WITH_VIOLATIONS = small_store(
    prop_value=[(6, 1, 3, 2)],
    audit_app=[(9, 0, 72, 1, 39)],
    prop_unique_ctx=[(74, 0, 913, 90, None, 686)],
)


def test_strict_repair_rejects_value_with_multiple_originals(spark, tmp_path):
    tables = read_tables(spark, write_store(tmp_path, STORE_WITH_VIOLATIONS), SCHEMAS)
    with pytest.raises(AmbiguousMatchError, match="value 878 has 2 equals"):
        RepairPlan(tables, RepairOptions(strict=True)).repaired()
