"""Delimited text exports and their typed read-back.

Exports follow the layout analysts exchange: a header line, an unnamed leading column
with row numbers, and values written so that they read back unchanged. Nulls are written
as empty fields rather than ``NA``, because ``NA`` is also a census race code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseshare.domains import COUNT_COLUMNS, PROFILE_SHARE_COLUMNS
from caseshare.operators.ranking import number_rows
from caseshare.sources.typed import select_typed

ROW_NUMBER_HEADER = ""

# Declared columns of an exported county population profile.
PROFILE_COLUMNS: list[tuple[str, str]] = (
    [("FIPS", "int"), ("CTYNAME", "string")] + [(c, "bigint") for c in COUNT_COLUMNS]
    + [(c, "double") for c in PROFILE_SHARE_COLUMNS])


def with_row_numbers(df: DataFrame, order: Sequence[str | Column], name: str = "row_number") -> DataFrame:
    """Rows numbered 1..n in ``order``, the number first; independent of input order."""
    numbered = number_rows(df, order, name).withColumn(name, F.col(name).cast("int"))
    return numbered.select(name, *df.columns)


def write_table(df: DataFrame, path: str, row_number_by: Sequence[str | Column] | None = None,
                row_number_header: str = ROW_NUMBER_HEADER, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as CSV with a header; optionally number rows first, by ``row_number_by``.

    Returns the rows as written (with a ``row_number`` column when numbered). Files are
    written by the executors in parallel, one per partition, each with its header.
    """
    out = df
    if row_number_by:
        out = with_row_numbers(df, row_number_by)
    to_write = out.withColumnRenamed("row_number", row_number_header) if row_number_by else out
    (to_write.write.mode(mode)
     .option("header", True)
     .option("emptyValue", '""')
     .option("encoding", "UTF-8")
     .csv(path))
    return out


def read_csv_text(spark: SparkSession, path: str, null_text: str = "") -> DataFrame:
    """Read a delivered CSV with a header, every column as text with its outer spaces.

    A quote inside a quoted field is doubled, as spreadsheets and public portals write it.
    """
    return spark.read.csv(path, header=True, inferSchema=False, nullValue=null_text, encoding="UTF-8",
                          escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_delimited(spark: SparkSession, path: str, columns: list[tuple[str, str]],
                   names: Sequence[str] | None = None, null_value: str = "") -> DataFrame:
    """Read a CSV with a header into declared ``(name, type)`` columns chosen by name.

    Everything is read as text and cast afterwards: an explicit schema would bind by
    position and inference turns zero-padded codes into numbers. ``names`` renames the
    file's columns by position first, for headers that differ only by case or are empty.
    """
    raw = spark.read.csv(path, header=True, inferSchema=False, nullValue=null_value,
                         encoding="UTF-8", multiLine=False)
    if names is not None:
        raw = raw.toDF(*names)
    return select_typed(raw, columns)


def read_profile(spark: SparkSession, path: str, columns: list[tuple[str, str]] = PROFILE_COLUMNS) -> DataFrame:
    """Read an exported table whose first, unnamed column holds row numbers, dropping it."""
    raw = spark.read.csv(path, header=True, inferSchema=False, encoding="UTF-8")
    first = raw.columns[0]
    if first in ("", "_c0"):
        raw = raw.drop(first)
    return select_typed(raw, columns)
