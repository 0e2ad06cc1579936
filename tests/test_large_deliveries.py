"""Test the partition layout of large deliveries. All test files are synthetic."""

import pytest

from fedstar.sources import arrivals
from fedstar.sources.arrivals import RawTable, deliver
from tests.support import make_arrow_table, to_multiset, get_physical_plan

TABLE = "raw_dhis_values"
REPORT_NAMES = [f"report {n // 20}" for n in range(2000)]


@pytest.fixture
def arrive(spark, tmp_path, monkeypatch):
    """Provide a function that delivers a row per file name in 128-row chunks and returns the table and write plan."""
    plans = {}

    def write_parquet_spy(
        df, path, *args, original_write=arrivals.write_parquet, **kwargs
    ):
        plans[path.rpartition("/")[2]] = get_physical_plan(df)
        original_write(df, path, *args, **kwargs)

    def deliver_rows(file_names: list[str], year: str):
        arrow_table = make_arrow_table(
            TABLE, [{"source_file": name, "year": year} for name in file_names]
        )
        deliver(str(tmp_path), TABLE, spark.createDataFrame(arrow_table))
        return RawTable(spark, str(tmp_path), TABLE), plans["rows"]

    monkeypatch.setattr(arrivals, "_PIECE_ROWS", 128, raising=False)
    monkeypatch.setattr(arrivals, "write_parquet", write_parquet_spy)
    return deliver_rows


def test_rows_clustered_by_source_file_are_not_shuffled(arrive):
    table, plan = arrive(REPORT_NAMES, "old")
    assert "Exchange" not in plan and table.count() == 2000
    files_before = set(table.rows().inputFiles())
    table, _ = arrive(REPORT_NAMES[:400], "new")
    expected = [
        (name, "new" if n < 400 else "old") for n, name in enumerate(REPORT_NAMES)
    ]
    assert (
        to_multiset(table.rows().select("source_file", "year")) == to_multiset(expected)
        and table.count() == 2000
    )
    assert len(files_before - set(table.rows().inputFiles())) < len(files_before) / 3


def test_interleaved_rows_are_repartitioned_by_source_file(arrive):
    table, _ = arrive([f"report {n % 100}" for n in range(2000)], "old")
    assert table.register().count() == 100 and table.count() == 2000


def test_redelivery_does_not_duplicate_rows(arrive):
    for _ in range(2):
        table, _ = arrive(REPORT_NAMES, "same")
    assert to_multiset(table.rows().select("source_file", "delivery")) == to_multiset(
        (name, 2) for name in REPORT_NAMES
    )
