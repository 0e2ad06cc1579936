"""Consecutive, globally ordered row numbers without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from fedstar.operators.grouping import aggregate_by
from fedstar.operators.joins import skew_aware_join
from fedstar.sources.scratch import pin

# `monotonically_increasing_id` stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[str | Column], output_col: str, after: int = 0
) -> DataFrame:
    """Prepend `output_col` with consecutive row numbers in the given order, starting at `after + 1`.

    Rows are range-partitioned, sorted and materialised with their position in the partition, so the numbers are
    stable across task retries. Each partition's offset is the row count of the preceding partitions. Rows that
    tie on `order_by` should be identical in all columns.
    """
    position_sql = f"monotonically_increasing_id() & {_POSITION_MASK} AS _position"
    sorted_rows = pin(
        rows.orderBy(*order_by).selectExpr(
            "*", "spark_partition_id() AS _range", position_sql
        )
    )
    row_counts = (
        dict(sorted_rows.groupBy("_range").count().collect())
        if len(sorted_rows.inputFiles()) > 1
        else {}
    )
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))),
        initial=after + 1,
    )
    offset = (
        f"array({', '.join(f'{n}L' for n in offsets)})[_range]"
        if row_counts
        else after + 1
    )
    return sorted_rows.selectExpr(
        f"{offset} + _position AS {output_col}", *rows.columns
    )


def aggregate_with_max_text(
    rows: DataFrame,
    keys: Sequence[str],
    text: str,
    text_source: DataFrame | None = None,
    /,
    **aggregates: str,
) -> DataFrame:
    """Like `aggregate_by`, but also compute the maximum of a low-cardinality `text` column.

    Spark would sort all rows to take the maximum of a string, so the texts are dictionary-encoded in sort order
    and a hash aggregate takes the maximum code. Pass `text_source` to build the dictionary from a smaller
    DataFrame that contains every text.
    """
    distinct_texts = (
        (rows if text_source is None else text_source).select(text).dropna().distinct()
    )
    codes = add_row_numbers(distinct_texts, [text], "_code")
    aggregated = aggregate_by(
        skew_aware_join(rows, codes, [text]), keys, **aggregates, _code="max(_code)"
    )
    return skew_aware_join(aggregated, codes, ["_code"]).drop("_code")
