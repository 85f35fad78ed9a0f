"""Read the landed tables with their fixed schemas.

A table lives at ``<data_dir>/<name>.parquet``, which may be a single Parquet
file or a folder of part files; both read the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_messages")


def vendor_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_quotes")


def rule_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_requests")


def rule_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rule_store")


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist")
