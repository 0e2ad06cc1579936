"""Test that a build shares input scans and writes the same rows as computing each table independently."""

import pytest

from fedstar import Extracts, Identities
from fedstar.operators.joins import load_salt_factors
from fedstar.plans import dimensions
from fedstar.sources import scratch, store
from tests.support import LATE_TIMESTAMP, to_multiset


def make_edge_case_lines(breakdown_column: str) -> list[dict]:
    # Synthetic edge cases: a duplicate row, blank cells, an invalid year and a null source file.
    base_row = {
        "source_row_number": 900,
        "entity_code": "ODD (9)",
        "year": "2024",
        "project_name": "Odd",
        breakdown_column: "Rare",
    }
    blank_values = {
        "entity_code": " ",
        "year": "n/a",
        "project_name": "",
        breakdown_column: " ",
    }
    overrides = [
        {"source_file": "z.xlsx"},
        {"source_file": None},
        {"load_ts": LATE_TIMESTAMP, breakdown_column: None},
        blank_values,
    ]
    return [base_row, base_row, *(base_row | override for override in overrides)]


def count_input_scans(source_df, written_dfs) -> int:
    input_files = set(source_df.inputFiles())
    return sum(
        not input_files.isdisjoint(written_df.inputFiles())
        for written_df in written_dfs
    )


@pytest.mark.parametrize(
    "names", [[], [None], ["a", "b", "a", None, "", "A", "x" * 300]]
)
def test_materialise_partitioned_preserves_all_rows(spark, names):
    df = spark.createDataFrame(list(enumerate(names)), "id INT, name STRING")
    expected = [
        (n, name if name in ("a", "b") else None) for n, name in enumerate(names)
    ]
    assert to_multiset(
        scratch.materialise_partitioned(df, "name", ["a", "b"])
    ) == to_multiset(expected)


def test_salt_factors_are_independent_per_join_key(spark):
    counts = [
        ("a", 1, 300, 1000),
        ("a", 1, 500, 1000),
        ("b", 2, 200, 1000),
        ("b", None, 400, 1000),
    ]
    hot_keys_df = spark.createDataFrame(
        counts, "name STRING, value BIGINT, value_rows BIGINT, group_rows BIGINT"
    )
    get_salt_factor = load_salt_factors(hot_keys_df, ["name"])
    keys_df = spark.createDataFrame([(1,), (2,), (None,)], "key BIGINT")
    salt_factors_df = keys_df.select(
        "key", get_salt_factor("a")(["key"]), get_salt_factor("b")(["key"])
    )
    assert (
        to_multiset(salt_factors_df)
        == to_multiset([(1, 5, 1), (2, 1, 2), (None, 1, 4)])
        and get_salt_factor("c")(["key"]) is None
    )
