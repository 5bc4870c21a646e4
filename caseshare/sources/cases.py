"""The case line list: one row per reported case.

Only a few columns drive the analysis; the rest are carried by the typed table so that
other questions can be asked of it. Columns are always chosen by name because public
extracts come with columns in varying order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseshare.sources.delimited import read_csv_text
from caseshare.sources.typed import select_as, select_typed

# Declared columns of the typed case table, in output order.
CASE_COLUMNS: list[tuple[str, str]] = [
    ("case_month", "string"),
    ("res_state", "string"),
    ("state_fips_code", "int"),
    ("res_county", "string"),
    ("county_fips_code", "bigint"),
    ("age_group", "string"),
    ("sex", "string"),
    ("race", "string"),
    ("release_ts", "timestamp"),
]

# The columns every comparison reads from the line list.
ANALYSIS_COLUMNS: list[str] = ["res_state", "county_fips_code", "age_group", "sex", "race"]
ANALYSIS_TYPES: list[tuple[str, str]] = [(n, t) for n, t in CASE_COLUMNS if n in ANALYSIS_COLUMNS]


def typed_cases(raw: DataFrame) -> DataFrame:
    """The line list as the typed case table: declared columns by name, one row per row.

    Text is kept exactly (case, padding, accents) except that an empty string becomes
    null; an integer column with text that is not an integer becomes null.
    """
    return select_typed(raw, CASE_COLUMNS)


def analysis_columns(raw: DataFrame, extra: list[str] = ()) -> DataFrame:
    """The five columns the comparisons read, by name and as stored (plus ``extra``).

    Values are not rewritten, so the eligibility filters are pushed into the scan.
    """
    wanted = ANALYSIS_TYPES + [(n, t) for n, t in CASE_COLUMNS if n in extra and n not in ANALYSIS_COLUMNS]
    return select_as(raw, wanted)


def read_cases(spark: SparkSession, path: str, fmt: str = "parquet", null_text: str = "NA") -> DataFrame:
    """Read a case line list from Parquet or from CSV with a header, typed by name.

    CSV is read as text and cast afterwards: an explicit schema would bind by position,
    and type inference would turn zero-padded codes into numbers. There ``null_text`` and
    blank fields are nulls.
    """
    if fmt == "csv":
        raw = read_csv_text(spark, path, null_text)
    else:
        raw = spark.read.format(fmt).load(path)
    return typed_cases(raw)


def write_typed_cases(cases: DataFrame, path: str) -> None:
    """Write the typed case table as Parquet, one file per task, sorted by case month.

    Readers of few months skip most row groups, and no task writes a file per month.
    """
    cases.sortWithinPartitions("case_month").write.mode("errorifexists").parquet(path)
