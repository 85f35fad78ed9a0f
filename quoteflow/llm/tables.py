"""Reading the landed tables and saving intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteflow import storage


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back, which cuts its lineage."""
    path = storage.run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
