"""Convert Python values and mappings to Spark SQL expressions."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession


def literal(value: str | int | float | date | None) -> str:
    """Render a value as a SQL literal. Strings are escaped, so they can safely come from input data."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int | float):
        return repr(value)
    # Also escape opening braces to prevent Spark's ${...} variable substitution.
    return "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"


def string_array(values: Iterable[str]) -> str:
    """Build an ARRAY<STRING> expression that keeps its type even when empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def case_when(cases: Mapping[str, str]) -> str:
    """Build a CASE expression that returns the result for the first true condition, or null if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in cases.items()
    )
    return f"CASE {branches} END" if cases else "CAST(NULL AS STRING)"


def recode(column: str, labels: Mapping[str, str]) -> str:
    """Map column values to labels, returning null for unmapped values."""
    return case_when(
        {
            f"{column} = {literal(value)}": literal(label)
            for value, label in labels.items()
        }
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], /, **schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows with the given column names and SQL types."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    columns = ", ".join(
        f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items()
    )
    return spark.sql(
        f"SELECT /*+ COALESCE(1) */ {columns} FROM VALUES {values} AS given({', '.join(schema)})"
    )
