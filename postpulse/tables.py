"""Locating and reading the stored tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` (one Parquet dataset) inside folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a stored Parquet table; later selects prune its columns at the scan."""
    return spark.read.parquet(table_path(base, name))
