"""Tests for how many times ingestion writes the records of a large delivery. All test data is synthetic."""

import pytest

from fedstar import ingest_csv
from fedstar.sources import arrivals, scratch
from fedstar.sources.arrivals import RawTable
from tests.support import LATE_TIMESTAMP, to_multiset, write_csv

TABLE = "raw_dhis_values"
REPORT_NAMES_BY_FILE = [[f"report {i}"] * 50 for i in range(8)]


@pytest.fixture
def ingest(spark, tmp_path, monkeypatch):
    """Provide a function that ingests one CSV per name list in 16-row chunks and returns (table, data write count)."""
    data_write_flags = []

    def write_parquet_spy(
        df, path, *args, original_write=scratch.write_parquet, **options
    ):
        data_write_flags.append("metric_value" in df.columns)
        original_write(df, path, *args, **options)

    def ingest_files(
        run_id: str, names_by_file: list[list[str]], trailing_line: str = ""
    ):
        (csv_dir := tmp_path / run_id).mkdir()
        lineage = dict(
            source_row_number=1,
            source_sheet="S",
            load_batch_id=run_id,
            load_ts=LATE_TIMESTAMP,
        )
        for i, names in enumerate(names_by_file):
            write_csv(
                csv_dir / f"{i}.csv",
                TABLE,
                [{"source_file": name, **lineage} for name in names],
            )
        with (csv_dir / "0.csv").open("a") as file:
            file.write(trailing_line)
        data_write_flags.clear()
        ingest_csv(spark, str(tmp_path / "in"), {TABLE: str(csv_dir)}, run_id)
        assert not list((tmp_path / "in" / "_drafts").iterdir())
        return RawTable(spark, str(tmp_path / "in"), TABLE), sum(data_write_flags)

    monkeypatch.setattr(arrivals, "_PIECE_ROWS", 16)
    for module in (arrivals, scratch):
        monkeypatch.setattr(module, "write_parquet", write_parquet_spy)
    return ingest_files


def test_valid_records_are_written_once_and_can_be_replaced(ingest):
    table, write_count = ingest("first", REPORT_NAMES_BY_FILE)
    assert write_count == 1 and table.count() == 400
    table, _ = ingest("second", [["report 0"] * 20, ["report 5"] * 30])
    expected = [
        (names[0], "first", 1)
        for names in REPORT_NAMES_BY_FILE
        if names[0] not in ("report 0", "report 5")
    ] * 50
    expected += [("report 0", "second", 2)] * 20 + [("report 5", "second", 2)] * 30
    assert to_multiset(
        table.rows().select("source_file", "load_batch_id", "delivery")
    ) == to_multiset(expected)
    assert table.count() == 350


def test_excludes_all_records_from_file_rejected_after_parsing(ingest):
    table, _ = ingest("first", REPORT_NAMES_BY_FILE, "too,short\n")
    assert to_multiset(table.rows().select("source_file")) == to_multiset(
        (name,) for names in REPORT_NAMES_BY_FILE[1:] for name in names
    )


def test_interleaved_records_are_grouped_by_source_file(ingest):
    table, _ = ingest("first", [[f"report {i % 16}" for i in range(400)]])
    assert table.register().count() == 16 and table.count() == 400
