import pytest
from pyspark.errors import PySparkException
from keymend.sources.catalog import CatalogSchema
from keymend.store import SCHEMAS
from tests.support import create_df


@pytest.fixture(autouse=True)
def _schemas(spark, tmp_path):
    for name in ("live", "mended"):
        spark.sql(f"CREATE SCHEMA {name} LOCATION '{tmp_path / name}'")
    yield
    for name in ("live", "mended"):
        spark.sql(f"DROP SCHEMA {name} CASCADE")


def register_tables(spark, store, prefix=""):
    schema = CatalogSchema(spark, "live", prefix)
    schema.commit(
        {name: create_df(spark, SCHEMAS[name], rows) for name, rows in store.items()}
    )
    return schema


def test_failed_commit_rolls_back_tables(spark):
    target = CatalogSchema(spark, "mended")
    with pytest.raises(PySparkException):
        target.commit(
            {
                "fine": spark.range(1),
                "failing": spark.range(1).filter("assert_true(id > 0) IS NULL"),
            }
        )
    assert not spark.catalog.listTables("mended") and not target.is_complete()
