"""Selecting columns by name and casting them to declared types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def cast_column(df: DataFrame, name: str, type_name: str, blank_is_null: bool = True) -> Column:
    """Column ``name`` of ``df`` as ``type_name``; values that do not convert become null.

    A missing column becomes a typed null. For text targets an empty string is a null,
    as a delimited file cannot tell the two apart.
    """
    if name not in df.columns:
        return F.lit(None).cast(type_name).alias(name)
    c = F.col(name)
    source_is_text = isinstance(df.schema[name].dataType, StringType)
    if type_name == "string":
        value = c if source_is_text else c.cast("string")
        return (F.nullif(value, F.lit("")) if blank_is_null else value).alias(name)
    if source_is_text:
        c = F.nullif(F.trim(c), F.lit(""))
    return c.try_cast(type_name).alias(name)


def select_typed(df: DataFrame, columns: list[tuple[str, str]], blank_is_null: bool = True) -> DataFrame:
    """Select ``(name, type)`` columns by name in the declared order; extras are dropped."""
    return df.select(*[cast_column(df, n, t, blank_is_null) for n, t in columns])


def schema_of(columns: list[tuple[str, str]]) -> StructType:
    """A StructType of declared ``(name, type)`` columns (needs an active session)."""
    return StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in columns))


def select_as(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``(name, type)`` columns by name, casting only where the stored type differs.

    Values are left exactly as stored, so filters on these columns still reach the
    Parquet scan and skip row groups.
    """
    cols = []
    for name, type_name in columns:
        if name not in df.columns:
            cols.append(F.lit(None).cast(type_name).alias(name))
        elif df.schema[name].dataType.simpleString() == type_name:
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).try_cast(type_name).alias(name))
    return df.select(*cols)
