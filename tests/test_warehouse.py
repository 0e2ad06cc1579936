"""Tests for the persisted warehouse across an initial load, a failed run, its restart and a rerun."""

import json
import re
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from fedstar import Extracts, Settings
from fedstar.concurrency import run_concurrently
from fedstar.plans import exceptions, stewardship
from fedstar.plans.dimensions import get_dimension
from fedstar.plans.facts import FACTS
from fedstar.plans.load import frequent_members
from fedstar.plans.reports.index import REPORTS
from fedstar.queries.loads import (
    EARLIER_RUN,
    LATEST_RUN,
    create_initial_load,
    run_two_loads,
)
from fedstar.sources import scratch, store
from tests.small_federation import LISTS, MEMBERSHIP, make_rows
from tests.support import (
    EARLY_TIMESTAMP,
    LATE_TIMESTAMP,
    to_multiset,
    get_physical_plan,
    write_inputs,
)


def find_unnamed_organisations(load):
    unnamed_df = load.identities.plans().where("affiliate_name IS NULL")
    return exceptions.findings(
        unnamed_df,
        "custom",
        "'XX-01'",
        "entity_code_num",
        "'no name'",
        "WARN",
        "CONFIRMED",
        "''",
    )


def failing_rule(load):
    raise OSError("the disk is full")


def contents(warehouse, table_names) -> dict:
    multisets = run_concurrently(
        warehouse.spark,
        *(lambda name=name: to_multiset(warehouse.table(name)) for name in table_names)
    )
    return dict(zip(table_names, multisets, strict=True))


def test_response_row_numbers_do_not_collide_across_workbooks(spark, tmp_path):
    responses = make_rows(
        "source_file source_row_number load_ts region grant_usd male_clinical_services",
        ("a.xlsx", 1, EARLY_TIMESTAMP, "STH"),
        ("a.xlsx", 2, EARLY_TIMESTAMP, "NTH", "10", "1"),
        ("b.xlsx", 1, LATE_TIMESTAMP, "STH"),
        ("b.xlsx", 2, LATE_TIMESTAMP, "NTH", "20", "2"),
        country="Velmora",
    )
    input_dir = write_inputs(
        tmp_path,
        ref_lists=LISTS,
        raw_membership_details=MEMBERSHIP,
        raw_humanitarian_er=responses,
    )
    settings = Settings(one_response_register=False)
    tables = [
        "quarantine_rows",
        "rejected_responses",
        *(name for name in FACTS if "response" in name),
    ]
    _, table_store = run_two_loads(
        spark, input_dir, lambda load: load.save(*tables), settings=settings
    )
    lineage_df = stewardship.trace_responses(
        Extracts(spark, input_dir).read("raw_humanitarian_er"),
        table_store.read,
        settings,
    )
    assert to_multiset(lineage_df.drop("source_sheet", "service_total")) == to_multiset(
        [
            ("a.xlsx", 1, False, "RG-02", None, None, EARLIER_RUN.at),
            ("a.xlsx", 2, True, None, 10, 1, None),
            ("b.xlsx", 1, False, "RG-02", None, None, LATEST_RUN.at),
            ("b.xlsx", 2, True, None, 20, 2, None),
        ]
    )


def test_hot_keys_for_all_dimension_joins_are_detected_in_one_pass(
    small_load, configured, monkeypatch
):
    attributes = {
        link.table: {link.table: get_dimension(link.table).key}
        for link in FACTS["fact_budget_expense"].links
    }
    dataframe_cls = type(small_load.tables(*attributes)[0])
    plans = []
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(
        dataframe_cls,
        "first",
        lambda df: plans.append(get_physical_plan(df)) or df.head(),
    )
    assert (
        get_physical_plan(
            small_load.fact_rows("fact_budget_expense", attributes)
        ).count("SortMergeJoin")
        >= 3
    )
    # The other two passes are over the file names and their codes.
    assert sorted(plan.count("partial_approx_top_k") for plan in plans) == [1, 1, 3]


def test_budget_facts_use_hash_aggregation_without_sorting(small_load):
    plans = "".join(
        get_physical_plan(small_load.table(name))
        for name in ("fact_budget_focus_area", "fact_budget_expense")
    )
    assert "HashAggregate" in plans and "Sort" not in plans


def test_reconciliation_scans_each_extract_once(
    spark, small_dir, monkeypatch, configured
):
    configured({"spark.sql.maxMetadataStringLength": "2000"})
    load = create_initial_load(spark, small_dir)
    plans = []
    load.screened_responses()

    def record_plan_and_write(df, *args, write=scratch.write_parquet):
        plans.append(get_physical_plan(df))
        write(df, *args)

    monkeypatch.setattr(scratch, "write_parquet", record_plan_and_write)
    plans.append(get_physical_plan(REPORTS["reconcile_by_file"](load)))
    extracts = {fact.sheet for fact in FACTS.values()}
    assert Counter(re.findall(r"(raw_\w+)\.parquet", "".join(plans))) == Counter(
        sheet.table for sheet in extracts
    )


def test_frequent_members_are_counted_without_exploding_fact_rows(spark):
    key_exprs = "7L AS ma_key", "id AS project_key", "id % 2 AS expense_category_key"
    frequent_df = frequent_members(
        {
            "fact_budget_expense": spark.range(600).selectExpr(
                "20241231L AS date_key", *key_exprs
            )
        }
    )
    expected = [
        ("dim_organisation", 7, 600),
        ("dim_expense_category", 0, 300),
        ("dim_expense_category", 1, 300),
    ]
    assert (
        "Generate"
        not in get_physical_plan(frequent_df).partition("partial_approx_top_k")[2]
    )
    assert to_multiset(frequent_df) == to_multiset(
        ("fact_budget_expense", 20241231, *member, 600) for member in expected
    )
