"""Reading the Parquet tables that hold raw sales, feed deliveries and saved filters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from saleslens.session import balance_small_input
from saleslens.sources.schema import RAW_SCHEMA, conform


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw_sales(spark: SparkSession, tables_dir: str, name: str = "housing_sales_raw") -> DataFrame:
    """The raw sale export, bound by column name to the declared 18-column schema.

    A scan that comes in fewer splits than the cluster has cores is spread out first, since
    every row then goes through regular-expression cleaning.
    """
    return balance_small_input(conform(read_table(spark, tables_dir, name), RAW_SCHEMA))


def read_feed_files(spark: SparkSession, tables_dir: str, name: str = "sale_feed_files") -> DataFrame:
    """Delivered CSV files of the sale feed, one row per file."""
    return read_table(spark, tables_dir, name)


def read_report_filters(spark: SparkSession, tables_dir: str, name: str = "report_filters") -> DataFrame:
    """Saved dashboard slicer selections."""
    return read_table(spark, tables_dir, name)
