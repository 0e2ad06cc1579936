"""Test the physical plan used to ingest many files. All test files are synthetic."""

from fedstar import Extracts, ingest_csv
from fedstar.sources import csv_files
from tests.support import LATE_TIMESTAMP, to_multiset, get_physical_plan, write_csv

TABLE = "raw_dhis_values"


def test_records_with_lineage_columns_avoid_sort_merge_join(
    spark, tmp_path, configured, monkeypatch
):
    (csv_dir := tmp_path / "files").mkdir()
    input_dir, plans = str(tmp_path / "in"), []
    lineage = dict(
        source_row_number=1,
        source_sheet="S",
        load_batch_id="first",
        load_ts=LATE_TIMESTAMP,
    )
    for n in range(200):
        write_csv(csv_dir / f"{n}.csv", TABLE, [{"source_file": str(n), **lineage}])
    with (csv_dir / "0.csv").open("a") as file:
        file.write("too,short\n")

    def deliver_spy(folder, table, df, original_deliver=csv_files.deliver):
        plans.append(get_physical_plan(df))
        original_deliver(folder, table, df)

    configured({"spark.sql.autoBroadcastJoinThreshold": "3k"})
    monkeypatch.setattr(csv_files, "deliver", deliver_spy)
    ingest_csv(spark, input_dir, {TABLE: str(csv_dir)}, "a run")
    assert to_multiset(
        Extracts(spark, input_dir).read(TABLE).select("source_file")
    ) == to_multiset((str(n),) for n in range(1, 200))
    assert "SortMergeJoin" not in plans[0]
