"""Writing column expressions as Spark SQL text.

A wide expression (a twelve-way CASE, twelve conditional counts) built from
``pyspark.sql.functions`` costs one driver-to-JVM call per function; the same
expression written as SQL text is parsed in one call. Both give Catalyst the same plan.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """A string literal for SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def case_map(column_sql: str, mapping: dict[str, str]) -> str:
    """``CASE <column> WHEN k THEN v ... END``; values outside the mapping give null."""
    whens = " ".join(f"WHEN {literal(k)} THEN {literal(v)}" for k, v in mapping.items())
    return f"CASE {column_sql} {whens} END"
