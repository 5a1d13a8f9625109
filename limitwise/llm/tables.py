"""Reading corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def one_by_one(manifest: DataFrame) -> DataFrame:
    """The rows of a file list, a partition for each, so that every file is read by a task of its own."""
    return manifest.repartition(max(manifest.count(), 1))
