"""Helpers for reading a data folder and creating scratch folders for query output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keymend.plans.options import DEFAULT_OPTIONS, RepairOptions
from keymend.plans.repair import RepairPlan
from keymend.sources.files import SharedPath
from keymend.sources.parquet import TableFolder, table_path
from keymend.sources.scratch import create_scratch_folder
from keymend.sources.work_tables import WorkTables
from keymend.store import REDIRECT_SCHEMA, REDIRECTS, SCHEMAS, Tables


def open_store(spark: SparkSession, data_dir: str) -> Tables:
    """Open the store's tables lazily; only those that a query reads need to exist."""
    return TableFolder(spark, data_dir, SCHEMAS)


def plan_repair(
    spark: SparkSession, data_dir: str, options: RepairOptions = DEFAULT_OPTIONS
) -> RepairPlan:
    return RepairPlan(open_store(spark, data_dir), options, WorkTables(spark))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the folder and validate it against its declared schema, if any."""
    schema = {**SCHEMAS, REDIRECTS: REDIRECT_SCHEMA}.get(table_name, StructType())
    return TableFolder(spark, data_dir, {table_name: schema})[table_name]


def get_table_path(spark: SparkSession, data_dir: str, table_name: str) -> SharedPath:
    return table_path(SharedPath(spark, data_dir), table_name)


def create_scratch_output(spark: SparkSession) -> str:
    """Create a scratch output folder. To retain a query's output, call its job with a destination instead."""
    return str(create_scratch_folder(spark, "output"))
