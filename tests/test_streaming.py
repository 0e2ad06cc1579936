"""Streaming jobs must match the batch result regardless of arrival order, micro-batch boundaries and restarts."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fedstar import TableStore, cli
from fedstar.operators.grouping import aggregate_by
from fedstar.queries.loads import create_initial_load
from fedstar.queries.sql import build_statement
from fedstar.sources.arrivals import deliver, read_input_stream
from fedstar.streaming import registry, screening, totals
from fedstar.streaming.feeds import run_available_now
from tests.small_federation import TABLES
from tests.support import (
    LATE_TIMESTAMP,
    make_arrow_table,
    to_multiset,
    index_by_key,
    run_sql,
    write_csv,
    write_inputs,
)


@pytest.fixture
def trickle(spark, tmp_path, monkeypatch):
    """Stream a table to a job in three files, newest rows first, simulating a crash just after the second commit.

    Returns snapshots of the store after the first file and after the last.
    """

    def run(table, job):
        arrow_table = make_arrow_table(table, TABLES[table])
        input_dir = tmp_path / f"{table}.parquet"
        output_dir = str(tmp_path / "output")
        input_dir.mkdir()

        def write_and_process_file(part: int) -> TableStore:
            pq.write_table(
                arrow_table.take(list(range(part, len(arrow_table), 3))[::-1]),
                input_dir / f"{part}.parquet",
            )
            run_available_now(
                job(
                    read_input_stream(spark, str(tmp_path), table, files_per_batch=1),
                    output_dir,
                )
            )
            return TableStore.open(spark, output_dir)

        def commit_then_fail(store, *args, commit=TableStore.commit, **kwargs):
            commit(store, *args, **kwargs)
            raise OSError("stopped before the batch was noted as done")

        initial_store = write_and_process_file(1)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(TableStore, "commit", commit_then_fail)
            write_and_process_file(2)
        return initial_store, write_and_process_file(0)

    return run


def expected(query_name: str, input_dir: str):
    return to_multiset(run_sql(build_statement(query_name), input_dir)[1])


def test_budget_totals(trickle, small_dir):
    _, store = trickle("raw_budget_expense", totals.budget_totals)
    assert to_multiset(totals.read_budget_totals(store)) == expected(
        "stream_budget_totals", small_dir
    )


def test_load_activity(trickle, small_dir):
    _, store = trickle("raw_dhis_values", totals.load_activity)
    assert to_multiset(totals.read_load_activity(store)) == expected(
        "stream_load_activity", small_dir
    )


def test_each_response_is_routed_exactly_once(trickle, small_dir, small_load):
    def job(input_stream, output_dir):
        return screening.response_screening(
            input_stream, small_load.identities, output_dir
        )

    _, store = trickle("raw_humanitarian_er", job)
    assert to_multiset(screening.summarise_screening_outcomes(store)) == expected(
        "stream_response_screening", small_dir
    )
    assert (
        index_by_key(
            store.read(screening.QUARANTINE_TABLE), "source_row_number", "grant_usd"
        )[6]
        == " 10 "
    )


def test_registry_preserves_ids_and_keeps_latest_record(trickle):
    stores = trickle("raw_membership_details", registry.organisation_registry)
    initial_df, final_df = map(registry.registered_organisations, stores)
    uin_by_code = index_by_key(final_df, "entity_code_num", "ma_uin")
    assert (
        index_by_key(initial_df, "entity_code_num", "ma_uin").items()
        < uin_by_code.items()
    )
    assert sorted(uin_by_code.values()) == [f"MA-000{n}" for n in range(1, 7)]
    assert index_by_key(
        final_df, "entity_code_num", "affiliate_name", "reporting_year", "records_seen"
    ) == {
        "99": ("Velmora Family League", 2024, 3),
        "100": ("Young Voices", 2025, 2),
        "007": (None, 2024, 1),
        "12": ("Care", 2024, 1),
        "55": ("Aruvan Care Circle", 2024, 1),
        "1": ("Newcomers", 2025, 1),
    }


def test_cli_stream_processes_single_file_exactly_once(spark, small_dir, tmp_path):
    args = cli.parse_args(
        [
            "stream",
            "organisation_registry",
            "--input",
            small_dir,
            "--output",
            str(tmp_path),
        ]
    )
    for _ in range(2):
        args.action(spark, args)
    registered_df = registry.registered_organisations(
        TableStore.open(spark, str(tmp_path))
    )
    assert registered_df.selectExpr("sum(records_seen)").first()[0] == 9


def test_batch_and_streaming_results_match_after_ingest(spark, tmp_path):
    table = "raw_budget_expense"
    input_dir = write_inputs(tmp_path / "in", **TABLES)
    output_dir = str(tmp_path / "live")

    def run_cli(*argv: str) -> None:
        args = cli.parse_args([*argv, "--input", input_dir])
        args.action(spark, args)

    def write_late_file(**budgets: int) -> str:
        base_row = {
            "source_file": "late",
            "source_sheet": "S",
            "load_batch_id": "b",
            "load_ts": LATE_TIMESTAMP,
            "entity_code": "99",
        }
        rows = [
            base_row
            | {
                "source_row_number": n,
                "expense_category": category,
                "budget_amount": amount,
            }
            for n, (category, amount) in enumerate(budgets.items())
        ]
        return write_csv(tmp_path / "late.csv", table, rows)

    for budgets in ({"Wages": 1000, "Fuel": 7}, {"Wages": 100}, {"Wages": 100}):
        run_cli("ingest", table, write_late_file(**budgets))
        run_cli(
            "stream", "budget_totals", "--output", output_dir, "--files-per-batch", "1"
        )
    decision = dict(
        decision_id="new",
        decision_type="COUNTRY",
        raw_key="Zzzz",
        resolved_value="XBR",
        is_active=True,
    )
    run_cli(
        "ingest",
        "resolution_decisions",
        write_csv(tmp_path / "ruling.csv", "resolution_decisions", [decision]),
    )

    load = create_initial_load(spark, input_dir)
    aggregations = {"budget": "sum(budget_amount)", "lines": "sum(src_line_count)"}
    streamed_df = aggregate_by(
        totals.read_budget_totals(TableStore.open(spark, output_dir)),
        ["expense_category"],
        **aggregations,
    )
    expected_rows = [
        ("Commodities", 58, 3),
        ("commodities", 31, 1),
        ("Wages", Decimal("101.01"), 2),
        (None, 100, 2),
    ]
    batch_df = aggregate_by(
        load.fact_rows("fact_budget_expense"), ["expense_category_name"], **aggregations
    )
    assert (
        to_multiset(streamed_df) == to_multiset(batch_df) == to_multiset(expected_rows)
    )
    countries = index_by_key(
        load.identities.countries(), "normalized_key", "iso_alpha3"
    )
    assert (countries["ZZZZ"], countries["DISPUTED"]) == ("XBR", "XBK")


def test_small_file_compaction_preserves_corrections(spark, tmp_path):
    table = "raw_membership_details"
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "live")
    for source_file, code in [
        ("a", 1),
        ("b", 2),
        ("a", 3),
        ("c", 2),
        ("b", None),
        ("d", 4),
        ("a", 3),
    ]:
        arrow_table = make_arrow_table(
            table, [{"source_file": source_file, "entity_code": code and f"X ({code})"}]
        )
        deliver(input_dir, table, spark.createDataFrame(arrow_table).coalesce(1))
    run_available_now(
        registry.organisation_registry(
            read_input_stream(spark, input_dir, table, files_per_batch=1), output_dir
        )
    )
    store = TableStore.open(spark, output_dir)
    assert all(len(stored_table.paths) < 7 for stored_table in store.tables.values())
    assert index_by_key(
        registry.registered_organisations(store),
        "entity_code_num",
        "ma_uin",
        "records_seen",
    ) == {
        "1": ("MA-0001", 0),
        "2": ("MA-0002", 1),
        "3": ("MA-0003", 1),
        "4": ("MA-0004", 1),
    }
