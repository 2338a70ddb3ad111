"""Union DataFrames and build small summary reports."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, create_map, explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union the DataFrames with `union_all`, prepending ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table."""
    return union_with_label(
        {name: df.agg(count("*").alias("n_rows")) for name, df in tables.items()}
    )


def aggregate_counts(df: DataFrame, counts: Mapping[Any, Column]) -> DataFrame:
    """Compute several counts in a single pass, returning one row of ``label`` and ``n`` per count."""
    entries = (
        expr
        for label, n in counts.items()
        for expr in (lit(label), coalesce(n, lit(0)))
    )
    return df.agg(create_map(*entries).alias("counts")).select(
        explode("counts").alias("label", "n")
    )


def create_report_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with no file dependencies from a few summary rows. Fields not in the schema are ignored."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def materialize_report(report: DataFrame) -> DataFrame:
    """Eagerly compute a small, fixed-size report so that it no longer depends on its source tables."""
    return create_report_df(
        report.sparkSession, (row.asDict() for row in report.collect()), report.schema
    )
