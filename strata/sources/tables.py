"""The platform's raw tables, one Parquet dataset each under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
