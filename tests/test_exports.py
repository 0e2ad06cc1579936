"""Test ingestion of spreadsheet CSV exports and the storage layout of deliveries. All test files are synthetic."""

import csv
import gzip
import io
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fedstar import Extracts, cli, ingest_csv
from fedstar.sources.arrivals import RawTable, deliver
from fedstar.sources.schemas import RAW_CELLS
from tests.support import (
    LATE_TIMESTAMP,
    make_arrow_table,
    to_multiset,
    index_by_key,
    get_physical_plan,
    write_csv,
)

TABLE = "raw_dhis_values"
HEADER = list(RAW_CELLS[TABLE])


def write_export(
    path: Path, *records: list, encoding: str = "utf-8", **dialect
) -> None:
    csv.writer(buffer := io.StringIO(), **dialect).writerows(records)
    path.parent.mkdir(parents=True, exist_ok=True)
    content = buffer.getvalue().encode(encoding)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


@pytest.fixture
def ingest(spark, tmp_path):
    """Provide a function that ingests a path and returns (status, error) by file stem, plus the updated table."""

    def ingest_path(path: Path):
        steps = ingest_csv(
            spark,
            str(tmp_path / "in"),
            {TABLE: str(path)},
            "a run",
            loaded_at=LATE_TIMESTAMP,
        ).collect()
        outcomes = {
            Path(step.step_name).stem: (step.status, step.error_message)
            for step in steps
        }
        return outcomes, Extracts(spark, str(tmp_path / "in")).read(TABLE)

    return ingest_path


def test_maps_columns_by_header_and_derives_lineage_from_path(tmp_path, ingest):
    root = tmp_path / "my exports+"
    record = ["2024", ' a, "b"\nc ', "Sél", "NaN"]
    write_export(
        root / "50% off+.xlsx" / "SRH.csv", HEADER, record, [""] * 4, record, HEADER
    )
    write_export(root / "50% off+.xlsx" / "CYP.csv.gz", HEADER[::-1], record[::-1])
    messy_header = [
        "a, note",
        "Year",
        " DATA NAME ",
        "",
        "country_name",
        "Metric_Value",
        "a, note",
    ]
    values = ["x", *record[:2], "y", *record[2:], "z"]
    write_export(
        root / "north" / "b.xlsx" / "SRH.csv",
        messy_header,
        values,
        encoding="utf-8-sig",
        quoting=csv.QUOTE_ALL,
    )
    write_export(root / "CLIENTS.csv", HEADER, record, encoding="utf-8-sig")
    write_export(
        root / "source_file=a%2Fb" / "source_sheet=S" / "part-1.csv",
        HEADER,
        ["2", "", "", ""],
    )
    write_export(
        root / "source_file=a%2Fb" / "source_sheet=S" / "part-0.csv",
        HEADER,
        ["1", "", "", ""],
    )
    lineage = dict(
        source_row_number=7,
        source_file="own",
        source_sheet="S",
        load_batch_id="a run",
        load_ts=LATE_TIMESTAMP,
    )
    write_csv(root / "with lineage.csv", TABLE, [lineage])
    expected = [
        *(
            (n, "50% off+.xlsx", "SRH", *row)
            for n, row in enumerate([record, [None] * 4, record, HEADER], 1)
        ),
        (1, "50% off+.xlsx", "CYP", *record),
        (1, "north/b.xlsx", "SRH", *record),
        (1, "CLIENTS.csv", "CLIENTS", *record),
        *((n, "a/b", "S", str(n), None, None, None) for n in (1, 2)),
        (7, "own", "S", None, None, None, None),
    ]
    for _ in range(2):
        _, stored_df = ingest(root)
        assert to_multiset(stored_df) == to_multiset(
            (*row[:3], "a run", LATE_TIMESTAMP, *row[3:]) for row in expected
        )
    assert to_multiset(ingest(root / "CLIENTS.csv")[1]) == to_multiset(stored_df)


def test_invalid_sheet_blocks_only_its_own_workbook(tmp_path, ingest):
    write_export(tmp_path / "first" / "a" / "SRH.csv", HEADER, ["old", "", "", ""])
    ingest(tmp_path / "first")
    root = tmp_path / "second"
    record = ["new", "", "", ""]
    write_export(root / "a" / "short.csv", HEADER, record, record[:3])
    write_export(root / "a" / "sibling.csv", HEADER, record)
    write_export(root / "b" / "long.csv", ["note", *HEADER], ["", *record, "stray"])
    write_export(root / "c" / "twice.csv", [*HEADER, "YEAR"], [*record, ""])
    write_export(root / "d" / "half.csv", ["source_file", *HEADER], ["d", *record])
    write_export(root / "e" / "headless.csv", record, HEADER)
    write_export(root / "f" / "sound.csv", HEADER, record)
    outcomes, stored_df = ingest(root)
    assert outcomes == {
        "short": ("error", "1 lines are malformed."),
        "sibling": ("skipped", None),
        "long": ("error", "1 lines are malformed."),
        "twice": ("error", "The header repeats year."),
        "half": (
            "error",
            "The header lacks source_row_number, source_sheet, load_batch_id, load_ts.",
        ),
        "headless": ("error", f"The header lacks {', '.join(HEADER)}."),
        "sound": ("success", None),
        "count_stored_rows": ("pass", None),
    }
    assert index_by_key(stored_df, "source_file", "year") == {"a": "old", "f": "new"}


def lines(**year_by_file: str):
    return make_arrow_table(
        TABLE,
        [{"source_file": name, "year": year} for name, year in year_by_file.items()],
    )


def test_read_after_redeliveries_scans_only_current_files_without_join(
    spark, tmp_path, capsys
):
    input_dir = str(tmp_path)
    deliver(input_dir, TABLE, spark.createDataFrame(lines(corrected="0", other="0")))
    for n in range(1, 11):
        deliver(input_dir, TABLE, spark.createDataFrame(lines(corrected=str(n))))
    stored_df = Extracts(spark, input_dir).read(TABLE)
    assert index_by_key(stored_df, "source_file", "year") == {
        "corrected": "10",
        "other": "0",
    }
    assert len(stored_df.inputFiles()) == 2 and "Join" not in get_physical_plan(
        stored_df
    )

    args = cli.parse_args(["superseded", TABLE, "--input", input_dir])
    args.action(spark, args)
    superseded_paths = capsys.readouterr().out.splitlines()
    assert len(superseded_paths) == 10 and all(
        Path(path).is_dir() for path in superseded_paths
    )
    assert not any(
        path in file for path in superseded_paths for file in stored_df.inputFiles()
    )


def test_plain_parquet_file_is_read_until_superseded_by_delivery(spark, tmp_path):
    input_dir = tmp_path / "an input"
    (parquet_dir := input_dir / f"{TABLE}.parquet").mkdir(parents=True)
    pq.write_table(lines(a="0", b="0"), parquet_dir / "mixed 1+.parquet")
    pq.write_table(lines(c="0", d="0"), parquet_dir / "untouched.parquet")

    def assert_table_state(superseded: set[str], **year_by_file: str) -> None:
        table = RawTable(spark, str(input_dir), TABLE)
        assert index_by_key(
            table.rows(), "source_file", "year"
        ) == year_by_file and table.count() == len(year_by_file)
        assert {
            Path(row.path).stem for row in table.superseded().collect()
        } == superseded
        filtered_df = table.rows(
            table.register().where("source_file IN ('a', 'c')").select("source_file")
        )
        assert index_by_key(filtered_df, "source_file", "year") == {
            "a": year_by_file["a"],
            "c": "0",
        }

    assert_table_state(set(), a="0", b="0", c="0", d="0")
    deliver(str(input_dir), TABLE, spark.createDataFrame(lines(a="1")))
    assert_table_state({"mixed 1+"}, a="1", b="0", c="0", d="0")
    assert "Join" not in get_physical_plan(Extracts(spark, str(input_dir)).read(TABLE))
    pq.write_table(lines(a="too late", e="0"), parquet_dir / "landed.parquet")
    assert_table_state({"mixed 1+"}, a="1", b="0", c="0", d="0", e="0")
    deliver(str(input_dir), TABLE, spark.createDataFrame(lines()))
    assert_table_state({"mixed 1+", "landed"}, a="1", b="0", c="0", d="0", e="0")


def test_small_source_files_share_partitions_and_are_replaced_individually(
    spark, tmp_path
):
    input_dir = str(tmp_path)
    year_by_file = {f"report {n}.xlsx": "0" for n in range(400)}
    deliver(input_dir, TABLE, spark.createDataFrame(lines(**year_by_file)))
    files_before = set(RawTable(spark, input_dir, TABLE).rows().inputFiles())
    assert len(files_before) <= 64

    deliver(input_dir, TABLE, spark.createDataFrame(lines(**{"report 7.xlsx": "1"})))
    table = RawTable(spark, input_dir, TABLE)
    expected = dict.fromkeys(year_by_file, ("0", 1)) | {"report 7.xlsx": ("1", 2)}
    assert (
        index_by_key(table.rows(), "source_file", "year", "delivery") == expected
        and table.count() == 400
    )
    assert len(
        files_before - set(table.rows().inputFiles())
    ) == 1 and "Join" not in get_physical_plan(table.rows())
    filtered_df = table.rows(
        table.register().where("source_file = 'report 8.xlsx'").select("source_file")
    )
    assert index_by_key(filtered_df, "source_file", "year") == {"report 8.xlsx": "0"}


def test_glob_characters_in_paths_are_treated_literally(tmp_path, ingest):
    root = tmp_path / "exports"
    names = [
        "plan [ab]",
        "plan a",
        "plan *",
        "plan ?",
        "{x,y}",
        "back\\slash",
        "at 9:30",
    ]
    for name in names:
        write_export(root / name / "SRH.csv", HEADER, [name, "", "", ""])
    write_export(
        root / "[at 9:30]" / "SRH.csv", HEADER[::-1], ["", "", "", "[at 9:30]"]
    )
    assert index_by_key(ingest(root)[1], "source_file", "year") == {
        name: name for name in [*names, "[at 9:30]"]
    }
