"""Helpers for building small test inputs and comparing results with naive reference implementations."""

import csv
import io
import math
import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fedstar.sources.schemas import RAW_CELLS, SCHEMAS

EARLY_TIMESTAMP = datetime(2025, 1, 6, 10, 59)
LATE_TIMESTAMP = datetime(2026, 1, 5, 2, 30)


def make_arrow_table(
    table_name: str, rows: list[dict], first_row_number: int = 1
) -> pa.Table:
    """Build an Arrow input table. Missing values are null, and raw rows get default lineage unless they override it."""
    if table_name in RAW_CELLS:
        lineage = {
            "source_file": f"{table_name}.xlsx",
            "source_sheet": "Sheet",
            "load_batch_id": "first",
            "load_ts": EARLY_TIMESTAMP,
        }
        rows = [
            {"source_row_number": row_number, **lineage, **row}
            for row_number, row in enumerate(rows, first_row_number)
        ]
    assert all(set(row) <= set(SCHEMAS[table_name].names) for row in rows)
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to `input_dir` as Parquet; omitted tables are written empty."""
    input_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            input_dir / f"{table_name}.parquet",
        )
    return str(input_dir)


def write_csv(
    path: Path, table_name: str, rows: list[dict], line_terminator: str = "\n"
) -> str:
    """Write rows of an input table in the CSV format of incoming source files."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, SCHEMAS[table_name].names, lineterminator=line_terminator
        )
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def make_df(spark, **columns: list) -> DataFrame:
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def run_sql(
    sql: str, input_dir: str, *extra_tables: str
) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `input_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in [*SCHEMAS, *extra_tables]:
            connection.read_parquet(f"{input_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding doubles to 11 significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(value)
    return float(f"{value:.11g}") if isinstance(value, float) else value


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to its column value, or to a tuple if several columns are given. Keys must be unique."""
    rows = df.selectExpr(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_codegen_method_size(df: DataFrame) -> int:
    """Return the size in bytes of the largest method that Spark generates for a plan without shuffles."""
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_output.getvalue()))
    )


def reference_jaro_winkler(a: str, b: str) -> int:
    """Compute the Jaro-Winkler similarity (0-100) directly from its definition."""
    match_window = max(0, max(len(a), len(b)) // 2 - 1)
    matched_indices, matched_chars = set(), []
    for i, char in enumerate(a):
        candidates = range(max(0, i - match_window), min(len(b), i + match_window + 1))
        match_index = next(
            (j for j in candidates if j not in matched_indices and b[j] == char), None
        )
        if match_index is not None:
            matched_indices.add(match_index)
            matched_chars.append(char)
    if not matched_chars:
        return 0
    m = len(matched_chars)
    transpositions = (
        sum(
            char != b[j]
            for char, j in zip(matched_chars, sorted(matched_indices), strict=True)
        )
        // 2
    )
    similarity = (m / len(a) + m / len(b) + (m - transpositions) / m) / 3
    if similarity > 0.7:
        prefix_length = max(
            n for n in range(min(4, len(a), len(b)) + 1) if a[:n] == b[:n]
        )
        similarity += prefix_length * 0.1 * (1 - similarity)
    return math.floor(100 * similarity + 1e-9)


def reference_connected_components(
    members: list[str], edges: list[tuple[str, str]]
) -> dict[str, tuple[str, int]]:
    """Map each member to its connected component's smallest member and member count, computed by merging sets."""
    components = {
        node: {node}
        for node in [*members, *(endpoint for edge in edges for endpoint in edge)]
    }
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    member_components = {
        member: components[member].intersection(members) for member in members
    }
    return {
        member: (min(component), len(component))
        for member, component in member_components.items()
    }
