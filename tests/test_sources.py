from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from fedstar import Extracts, TableStore, cli
from fedstar.plans.budget_checks import compute_control_totals
from fedstar.sources import scratch
from fedstar.sources.csv_files import ingest_csv
from tests.support import LATE_TIMESTAMP, to_multiset, index_by_key, make_df, write_csv


@pytest.fixture
def store(spark, tmp_path):
    return TableStore.open(spark, str(tmp_path / "a store"))


@pytest.fixture
def ingest(spark, tmp_path):
    """Return a function that ingests rows as a single CSV file and reads back the updated table."""

    def ingest_rows(table: str, rows: list[dict], line_terminator: str = "\n"):
        input_dir = str(tmp_path / "an input")
        ingest_csv(
            spark,
            input_dir,
            {table: write_csv(tmp_path / "in.csv", table, rows, line_terminator)},
            "a run",
        )
        return Extracts(spark, input_dir).read(table)

    return ingest_rows


def make_expense_lines(source_file: str, *projects: str) -> list[dict]:
    loaded_at = "2026-01-05 02:30:00.000001"
    lineage = {
        "source_file": source_file,
        "source_sheet": "S",
        "load_batch_id": "b",
        "load_ts": loaded_at,
    }
    return [
        {**lineage, "source_row_number": i, "project_name": name}
        for i, name in enumerate(projects)
    ]


def test_writes_are_not_visible_until_committed(spark, store):
    first_snapshot = store.commit(store.replace("t", make_df(spark, n=[1])))
    pending = [
        first_snapshot.append("t", make_df(spark, n=[2])),
        first_snapshot.replace("u", make_df(spark, n=[3])),
    ]
    before_commit = TableStore.open(spark, store.root)
    assert (
        to_multiset(before_commit.read("t")) == to_multiset([(1,)])
        and before_commit.get("u") is None
    )

    first_snapshot.commit(*pending)
    after_commit = TableStore.open(spark, store.root)
    assert to_multiset(after_commit.read("t")) == to_multiset(
        [(1,), (2,)]
    ) and to_multiset(after_commit.read("u")) == to_multiset([(3,)])
    assert to_multiset(first_snapshot.read("t")) == to_multiset([(1,)])


def test_commit_rejects_stale_version(store):
    store.commit()
    with pytest.raises(RuntimeError, match="Another job"):
        store.commit()


def test_append_rejects_schema_mismatch(spark, store):
    store = store.commit(store.replace("t", make_df(spark, n=[1])))
    with pytest.raises(ValueError, match="holds struct<n:bigint>"):
        store.append("t", make_df(spark, n=["one"]))


def test_upsert_replaces_rows_without_rewriting_any_file(spark, store):
    store = store.commit(
        store.replace(
            "t", make_df(spark, key=["a", None, "b"], n=[1, 2, 3]).coalesce(1)
        )
    )
    store = store.commit(store.append("t", make_df(spark, key=["c"], n=[4])))
    original_files = set(store.read("t").inputFiles())

    store = store.commit(
        store.upsert("t", make_df(spark, key=["a", None, "d"], n=[5, 6, 7]), ["key"])
    )
    assert index_by_key(store.read("t"), "key", "n") == {
        "a": 5,
        None: 6,
        "b": 3,
        "c": 4,
        "d": 7,
    }
    assert original_files < set(store.read("t").inputFiles())


def test_small_upserts_limit_write_amplification_and_directory_count(spark, store):
    def get_bytes_on_disk() -> int:
        return sum(
            path.stat().st_size for path in Path(store.root, "t").rglob("*.parquet")
        )

    store = store.commit(
        store.replace("t", spark.range(400_000).selectExpr("id", "xxhash64(id) AS n"))
    )
    initial_bytes = get_bytes_on_disk()
    for batch in range(20):
        batch_df = spark.range(batch % 7, 400_000, 4000, 1).selectExpr(
            "id", f"{batch}L AS n"
        )
        store = store.commit(store.upsert("t", batch_df, ["id"]))
        assert len(store.tables["t"].paths) <= 6
    assert get_bytes_on_disk() - initial_bytes < initial_bytes / 20
    update_counts_df = store.read("t").where("n != xxhash64(id)").groupBy("n").count()
    assert index_by_key(update_counts_df, "n", "count") == dict.fromkeys(
        range(13, 20), 100
    )
    assert store.read("t").count() == 400_000


def test_partitioned_table_preserves_column_order_even_when_empty(spark, store):
    df = make_df(spark, date_key=[-1, 20241231], n=[1, 2])
    store = store.commit(
        store.replace("t", df, "date_key"),
        store.replace("none", df.limit(0), "date_key"),
    )
    assert to_multiset(store.read("t")) == to_multiset(df)
    assert store.read("none").dtypes == df.dtypes and store.read("none").isEmpty()


def test_csv_ingestion_preserves_field_values(ingest):
    # Synthetic values that cover CSV parsing edge cases.
    values = [
        " pad ",
        'a "quote", a comma',
        '"',
        "two\nlines",
        "cr\r\nlf\r",
        "tab\t",
        "back\\",
        '\\"',
        "NaN",
        "é𝄞",
        "#",
    ]
    rows = make_expense_lines("f", *values, "", "null", 'nul\0"', "x" * 50_000)
    loaded_at = datetime(2026, 1, 5, 2, 30, 0, 1)
    assert index_by_key(
        ingest("raw_budget_expense", rows),
        "source_row_number",
        "project_name",
        "load_ts",
    ) == {
        row["source_row_number"]: (row["project_name"] or None, loaded_at)
        for row in rows
    }


def test_delivery_replaces_only_its_source_files_and_is_idempotent(ingest):
    table = "raw_budget_expense"
    initial_rows = make_expense_lines("a", "old", "older") + make_expense_lines(
        "A", "kept", "kept"
    )
    ingest(table, initial_rows)
    for _ in range(2):
        loaded_df = ingest(table, make_expense_lines("a", "new"), "\r\n").select(
            "source_file", "project_name", "actual_amount"
        )
    assert to_multiset(loaded_df) == to_multiset(
        [("a", "new", None), ("A", "kept", None), ("A", "kept", None)]
    )


def test_control_totals_count_all_rows_per_file(small_load):
    totals_df = compute_control_totals(
        small_load.extracts.read("raw_budget_focus_area")
    )
    assert index_by_key(totals_df, "source_file", "row_count", "actual_amount") == {
        "raw_budget_focus_area.xlsx": (9, 76),
        "zz_addendum.xlsx": (2, 30),
    }


def test_reference_lists_are_typed_and_fully_overwritten(ingest):
    old_rows = [{"list_name": "region", "entry_key": "OLD"}]
    flags = {"All": True, "Pill": False, "Other": None}
    new_rows = [
        {"list_name": "method", "entry_key": key, "is_total_rollup": flag}
        for key, flag in flags.items()
    ]
    ingest("ref_lists", old_rows)
    assert (
        index_by_key(ingest("ref_lists", new_rows), "entry_key", "is_total_rollup")
        == flags
    )


def test_decisions_are_upserted_and_can_be_deactivated(ingest):
    table = "resolution_decisions"
    for flags in ({"d1": True, "d2": True}, {"d2": False, "d3": True}):
        decisions = [
            {"decision_id": decision_id, "is_active": flag}
            for decision_id, flag in flags.items()
        ]
        stored_df = ingest(table, decisions)
    assert index_by_key(stored_df, "decision_id", "is_active") == {
        "d1": True,
        "d2": False,
        "d3": True,
    }


def test_reference_lists_are_unchanged_if_any_file_is_invalid(spark, ingest, tmp_path):
    ingest("ref_lists", [{"list_name": "region", "entry_key": "OLD"}])
    (csv_dir := tmp_path / "lists").mkdir()
    write_csv(
        csv_dir / "regions.csv",
        "ref_lists",
        [{"list_name": "region", "entry_key": "NEW"}],
    )
    write_csv(
        csv_dir / "methods.csv",
        "ref_lists",
        [{"list_name": "method", "entry_key": "Pill", "is_srh": "perhaps"}],
    )
    args = cli.parse_args(
        ["ingest", "ref_lists", str(csv_dir), "--input", str(tmp_path / "an input")]
    )
    with pytest.raises(SystemExit, match="1 files were refused"):
        args.action(spark, args)
    assert [
        row.entry_key for row in Extracts(spark, args.input).read("ref_lists").collect()
    ] == ["OLD"]


def test_cutoff_excludes_later_rows_and_undated_decisions(spark, small_dir):
    cutoff_extracts = Extracts(spark, small_dir, before=LATE_TIMESTAMP)
    all_extracts = Extracts(spark, small_dir)
    excluded_df = all_extracts.read("resolution_decisions").subtract(
        cutoff_extracts.read("resolution_decisions")
    )
    assert {row.decision_id for row in excluded_df.collect()} == {
        "d4",
        "d5",
        "d7",
        "d8",
    }
    assert cutoff_extracts.read("raw_humanitarian_er").count() == 15


def test_only_optional_tables_may_be_missing(spark, tmp_path):
    assert Extracts(spark, str(tmp_path)).read("resolution_decisions").collect() == []
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Extracts(spark, str(tmp_path)).read("raw_total_income")


def test_pin_writes_to_checkpoint_dir(spark):
    files = scratch.pin(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_discard_scratch_preserves_files_from_other_processes(spark, monkeypatch):
    other_process_df = scratch.pin(spark.range(3))
    monkeypatch.setattr(scratch, "_OWN_FOLDERS", {})
    scratch.pin(spark.range(3))
    scratch_dir = Path(scratch.new_scratch_path(spark)).parent
    assert scratch_dir.exists()
    scratch.discard_scratch(spark)
    assert not scratch_dir.exists()
    assert other_process_df.count() == 3


def test_discard_scratch_is_noop_without_scratch_dir(monkeypatch):
    monkeypatch.setattr(scratch, "_OWN_FOLDERS", {})
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    scratch.discard_scratch(SimpleNamespace(sparkContext=sc, conf={}))


def test_temporary_pins_are_deleted_on_context_exit(spark):
    with scratch.temporary_pins(spark) as materialise:
        temp_df = materialise(spark.range(3))
        files = [Path(path.removeprefix("file://")) for path in temp_df.inputFiles()]
        retained_df = scratch.pin(temp_df)
        assert all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert retained_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=sc, conf={}))


def test_many_small_files_are_listed_and_read_in_few_tasks(spark, tmp_path):
    table = "raw_budget_expense"
    sc = spark.sparkContext
    num_files = 300 + 20 * sc.defaultParallelism
    for i in range(num_files):
        (csv_dir := tmp_path / "files" / str(i)).mkdir(parents=True)
        write_csv(
            csv_dir / "lines.csv", table, make_expense_lines("plan", f"project {i}")
        )
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        ingest_csv(
            spark, str(tmp_path / "input"), {table: str(tmp_path / "files")}, "a run"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("small files")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(
            stage.numCompletedTasks
            for stage in filter(None, map(tracker.getStageInfo, stage_ids))
        )
        < num_files
    )
    assert Extracts(spark, str(tmp_path / "input")).read(table).count() == num_files
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
