"""Test helpers for building small tables and collecting results for comparison."""

import json
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keymend.store import REDIRECT_SCHEMA, REDIRECTS, SCHEMAS

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
ALL_SCHEMAS = {**SCHEMAS, REDIRECTS: REDIRECT_SCHEMA}


def create_arrow_table(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def row_multiset(rows) -> Counter:
    """Return a Counter of row tuples from a DataFrame, Arrow table or list."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(map(tuple, rows))


def collect_id_map(id_map) -> dict:
    return dict(id_map.select("after_id", "before_id").collect())


def write_rows(path: Path, name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(ALL_SCHEMAS[name], rows), path)


def write_store(store_dir: Path, store) -> str:
    for name, rows in store.items():
        write_rows(store_dir / f"{name}.parquet", name, rows)
    return str(store_dir)


def read_rows(store_dir, name: str) -> list[tuple]:
    return list(
        row_multiset(pq.read_table(Path(store_dir) / f"{name}.parquet")).elements()
    )


def read_store(store_dir) -> dict[str, list[tuple]]:
    return {name: read_rows(store_dir, name) for name in SCHEMAS}


def store_multisets(store) -> dict[str, Counter]:
    return {name: row_multiset(store[name]) for name in SCHEMAS}


def get_file_mtimes(root_dir) -> dict[Path, int]:
    """Return the modification time of every file under ``root_dir``, to verify that none were modified."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def get_query_plan(df) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        n
        for _, n in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def assert_matches_sql(df, sql: str, data_dir) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert row_multiset(actual) == row_multiset(expected)


@contextmanager
def setting(spark, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


@contextmanager
def stage_costs(spark):
    """Yield a dict populated on exit with the block's ``shuffled_rows``, ``shuffled_bytes`` and ``stored_bytes``."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = {}
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        no_attempt_id = jvm.scala.Option.empty()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", no_attempt_id, log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line)
            for line in Path(log_dir, "events").read_bytes().splitlines()
        ]
    shuffle_metrics = [
        event["Task Metrics"]["Shuffle Write Metrics"]
        for event in events
        if "Task Metrics" in event
    ]
    metrics["shuffled_rows"] = sum(
        task["Shuffle Records Written"] for task in shuffle_metrics
    )
    metrics["shuffled_bytes"] = sum(
        task["Shuffle Bytes Written"] for task in shuffle_metrics
    )
    output_metrics = (
        event["Task Metrics"]["Output Metrics"]
        for event in events
        if "Task Metrics" in event
    )
    metrics["stored_bytes"] = sum(task["Bytes Written"] for task in output_metrics)
