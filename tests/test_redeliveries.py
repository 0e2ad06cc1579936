"""Tests for the partitions a redelivery reads and the Parquet format it writes. All test data is synthetic."""

from pathlib import Path

import pyarrow.parquet as pq

from fedstar.sources.arrivals import RawTable, read_current_rows, deliver
from tests.support import make_arrow_table, to_multiset

TABLE = "raw_dhis_values"


def lines(spark, *cells: tuple[str, str | None]):
    return spark.createDataFrame(
        make_arrow_table(
            TABLE, [{"source_file": name, "year": year} for name, year in cells]
        )
    )


def test_fully_replaced_partition_is_not_read(spark, tmp_path):
    deliver(str(tmp_path), TABLE, lines(spark, ("a", "old"), ("b", "old")))
    partition_path = (
        RawTable(spark, str(tmp_path), TABLE)
        .register()
        .where("source_file = 'a'")
        .first()
        .path
    )
    for path in Path(tmp_path, partition_path).glob("*.parquet"):
        path.write_bytes(b"made unreadable for the test")
    deliver(str(tmp_path), TABLE, lines(spark, ("a", "new")))
    current_df = read_current_rows(spark, str(tmp_path), TABLE)
    assert to_multiset(current_df.select("source_file", "year")) == to_multiset(
        [("a", "new"), ("b", "old")]
    )


def test_raw_columns_are_filterable_without_dictionary_encoding_or_statistics(
    spark, tmp_path
):
    deliver(
        str(tmp_path),
        TABLE,
        lines(spark, ("a", "2024"), ("a", "2024"), ("a", "2025"), ("a", None)),
    )
    (parquet_path,) = tmp_path.glob("*/rows/**/*.parquet")
    row_group = pq.read_metadata(parquet_path).row_group(0)
    columns = {
        row_group.column(i).path_in_schema: row_group.column(i)
        for i in range(row_group.num_columns)
    }
    assert (
        columns["year"].compression == "ZSTD"
        and not columns["year"].has_dictionary_page
    )
    assert not columns["year"].is_stats_set and columns["load_ts"].is_stats_set
    current_df = read_current_rows(spark, str(tmp_path), TABLE)
    expected = {
        "year = '2024'": 2,
        "year > '2024'": 1,
        "year IS NULL": 1,
        "year IS NOT NULL": 3,
        "source_file = 'a'": 4,
    }
    assert {
        predicate: current_df.where(predicate).count() for predicate in expected
    } == expected
