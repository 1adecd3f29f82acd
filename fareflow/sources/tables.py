"""Read the project's tables with declared schemas.

Each table is a Parquet file or folder named after the table inside a data folder. Only
the columns a query selects are read, and filters reach the Parquet scan.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from fareflow import schemas

TABLE_SCHEMAS = {
    "routes": schemas.ROUTES,
    "lookaheads": schemas.LOOKAHEADS,
    "flight_searches": schemas.FLIGHT_SEARCHES,
    "api_responses": schemas.API_RESPONSES,
}


def table_path(data_dir: str, name: str) -> str:
    """Path of a table in a data folder: ``<name>.parquet`` if present, else ``<name>``."""
    file_path = os.path.join(data_dir, f"{name}.parquet")
    if "://" in data_dir or os.path.exists(file_path):
        return file_path
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "routes")


def lookaheads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookaheads")


def flight_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_searches")


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")
