"""The census estimate file: one row per county, estimate year and age group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseshare.domains import COUNT_COLUMNS
from caseshare.sources.delimited import read_csv_text
from caseshare.sources.typed import select_as

# Declared columns of the typed census table. STATE and COUNTY keep their zero padding.
CENSUS_COLUMNS: list[tuple[str, str]] = [
    ("SUMLEV", "string"),
    ("STATE", "string"),
    ("COUNTY", "string"),
    ("STNAME", "string"),
    ("CTYNAME", "string"),
    ("YEAR", "int"),
    ("AGEGRP", "int"),
] + [(c, "bigint") for c in COUNT_COLUMNS]


def typed_census(raw: DataFrame) -> DataFrame:
    """The estimate file with declared types, columns chosen by name; nulls stay null."""
    return select_as(raw, CENSUS_COLUMNS)


def read_census(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the census estimate file from Parquet or CSV (as text, then cast by name).

    In CSV the race code ``NA`` appears only in header names, so ``NA`` is not treated
    as a null marker there; blank fields are nulls.
    """
    if fmt == "csv":
        raw = read_csv_text(spark, path)
    else:
        raw = spark.read.format(fmt).load(path)
    return typed_census(raw)


def write_typed_census(census: DataFrame, path: str) -> None:
    """Write the typed census table as Parquet, partitioned by estimate year."""
    census.write.mode("errorifexists").partitionBy("YEAR").parquet(path)
