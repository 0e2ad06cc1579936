"""Aggregation, deduplication and union helpers built on SQL expressions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by `keys` and compute the named SQL aggregates."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to the `order_by` expressions, with nulls sorting first.

    Uses an aggregate rather than a window, so each task shuffles only one row per key, even for hot keys.
    """
    return _select_row_per_key(rows, keys, order_by, "min_by")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key according to the `order_by` expressions. See `first_per_key`."""
    return _select_row_per_key(rows, keys, order_by, "max_by")


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected = aggregate_by(
        rows,
        keys,
        _row=f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order_by)}))",
    )
    return selected.selectExpr(*keys, "_row.*")


def nulls_last(*columns: str) -> list[str]:
    """Return sort expressions that order each column ascending with nulls last."""
    return [expr for column in columns for expr in (f"{column} IS NULL", column)]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def digest(columns: Iterable[str]) -> str:
    """Return a SQL aggregate that computes a checksum of the given columns, independent of row order."""
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return f"coalesce(sum(CAST(xxhash64({hash_args}) AS DECIMAL(28, 0))), 0)"
