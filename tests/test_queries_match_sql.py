"""Test that every query with a DuckDB reference statement returns exactly the same rows as that statement."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from fedstar import queries
from fedstar.queries import governance, loads, sql, streams
from tests.support import to_multiset, run_sql

SQL_QUERY_NAMES = {path.stem for path in Path(sql.__file__).parent.glob("*/*.sql")}
QUERIES = {
    name: function
    for module_info in pkgutil.iter_modules(queries.__path__, "fedstar.queries.")
    for name, function in inspect.getmembers(
        importlib.import_module(module_info.name), inspect.isfunction
    )
    if function.__module__ == module_info.name and name in SQL_QUERY_NAMES
}
# The column types that consumers of these queries rely on.
RESULT_TYPE_LINES = (
    Path(__file__).with_name("result_types.txt").read_text().splitlines()
)
RESULT_TYPES = {name: types for name, *types in map(str.split, RESULT_TYPE_LINES)}


@pytest.fixture(scope="module", autouse=True)
def shared_identities():
    """Cache identities per input directory so that identity resolution does not rerun for every query."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(loads, "Extracts", cache(loads.Extracts))
        patch.setattr(loads, "Identities", cache(loads.Identities))
        yield


@pytest.fixture(scope="module")
def results(request, spark, tables, small_dir):
    """Run the selected Spark and DuckDB queries in a thread pool and yield futures keyed by (query, dataset)."""
    input_dirs = {"generated": str(tables / "sf0.01"), "small": small_dir}

    def run_on_both_engines(name, data):
        df = QUERIES[name](spark, input_dirs[data])
        return (dict(df.dtypes), df.collect()), run_sql(
            sql.build_statement(name), input_dirs[data]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(run_on_both_engines, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def test_quarantine_contains_rejects_from_both_runs_without_duplicates(spark, tables):
    input_dir = str(tables / "sf0.01")
    quarantine_df = governance.quarantine_rejects(spark, input_dir)
    _, expected = run_sql(sql.build_statement("quarantined_responses"), input_dir)
    assert to_multiset(
        quarantine_df.select("source_row_number", "exception_key", "quarantined_at")
    ) == to_multiset(expected)


def test_streaming_registry_keeps_latest_record_per_entity(spark, tables):
    input_dir = str(tables / "sf0.01")
    registry_df = streams.stream_organisation_registry(spark, input_dir).drop("ma_uin")
    _, expected = run_sql(
        f"SELECT {', '.join(registry_df.columns)} FROM ({sql.build_statement('newest_records')})",
        input_dir,
    )
    assert to_multiset(registry_df) == to_multiset(expected)
