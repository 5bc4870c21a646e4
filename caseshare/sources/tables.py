"""Locating the input tables in a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Path of a table stored as ``<base>/<name>.parquet`` (a file or a folder of parts)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))
