import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from keymend import build_session, scratch_scope
from keymend.operators import skew
from tests.support import BROADCAST_THRESHOLD_KEY, create_df, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # The tests run thousands of tiny jobs, for which the JVM's optimising JIT compiler only adds overhead.
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("keymend tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets, with one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(autouse=True)
def _scratch_per_test():
    with scratch_scope():
        yield


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and row tuples."""
    return lambda schema, *rows: create_df(spark, schema, rows)


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written or collected during the test, including intermediates."""
    plans = []

    def with_plan_capture(action, get_df):
        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().simpleString())
            return action(self, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    for action in ("collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(
            df_class,
            action,
            with_plan_capture(getattr(df_class, action), lambda df: df),
        )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        with_plan_capture(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    return plans


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Simulate large-table joins: disable broadcasts and sample all rows so that every hot key is salted."""
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    with setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("shuffled")
