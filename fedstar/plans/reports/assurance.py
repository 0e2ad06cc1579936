"""Data assurance reports: row-count reconciliation, control totals, data freshness and period coverage."""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from fedstar.concurrency import run_concurrently
from fedstar.functions.dates import (
    hours_between,
    date_key_to_date,
    date_key_to_year,
    timestamp_or_now,
)
from fedstar.functions.literals import literal, create_literal_df, recode
from fedstar.functions.measures import money_sum
from fedstar.operators.grouping import aggregate_by, union_all
from fedstar.plans import staging
from fedstar.plans.facts import FACTS
from fedstar.plans.star import StarSchema

# The subject area of each fact that is loaded directly from an extract.
SUBJECT_AREAS = {
    "fact_budget_focus_area": "Budget - Focus Area",
    "fact_budget_expense": "Budget - Expense",
    "fact_income": "MA Income",
    "fact_health_service": "DHIS - SRH Service",
    "fact_cyp": "DHIS - CYP",
    "fact_client_profile": "DHIS - Clients Totals",
    "fact_response": "Humanitarian - Response",
    "fact_training": "Humanitarian - Training",
}

# Every fact has exactly one of these measures, which is summed for its control total.
_PRIMARY_MEASURES = (
    "actual_amount",
    "local_income",
    "service_count",
    "cyp_value",
    "total_clients",
    "grant_usd",
    "people_trained",
)

# Layer labels for the freshness report.
RAW_LAYERS = {
    staging.MEMBERSHIP: "RAW - Membership Details",
    staging.BUDGET_FOCUS_AREA: "RAW - Budget Focus Area",
    staging.BUDGET_EXPENSE: "RAW - Budget Expense",
    staging.INCOME: "RAW - Total Income",
    staging.HEALTH_SERVICES: "RAW - DHIS SRH Service",
    staging.CYP: "RAW - DHIS CYP",
    staging.CLIENT_TOTALS: "RAW - DHIS Clients Totals",
    staging.RESPONSES: "RAW - Humanitarian ER",
    staging.TRAINING: "RAW - Humanitarian Training",
}
FACT_LAYERS = {
    "fact_budget_focus_area": "EDW - Budget Focus Area",
    "fact_budget_expense": "EDW - Budget Expense",
    "fact_income": "EDW - MA Income",
    "fact_health_service": "EDW - DHIS Service",
    "fact_cyp": "EDW - DHIS CYP",
    "fact_client_profile": "EDW - Client Profile",
    "fact_response": "EDW - Humanitarian Response",
    "fact_training": "EDW - Humanitarian Training",
}


def _is_aggregated_fact(fact: str) -> bool:
    return "src_line_count" in FACTS[fact].values


def _profile(star: StarSchema, labels: Mapping[staging.Sheet, str]) -> DataFrame:
    """Return the profile rows of the given extracts, with a `label` column added."""
    labels_by_model = {sheet.model_name: label for sheet, label in labels.items()}
    profile_df = star.table("extract_profile").where(
        f"model_name IN ({', '.join(map(literal, labels_by_model))})"
    )
    return profile_df.selectExpr(
        f"{recode('model_name', labels_by_model)} AS label", "*"
    )


def _load_fact_rows(star: StarSchema, facts: Collection[str]) -> dict[str, DataFrame]:
    return dict(
        zip(
            facts,
            run_concurrently(
                star.spark, *(partial(star.fact_rows, fact) for fact in facts)
            ),
            strict=True,
        )
    )


def _build_reconciliation_entries(
    star: StarSchema, facts: Collection[str]
) -> list[DataFrame]:
    """Return partial counts of raw, loaded and rejected rows per subject area and file, for later aggregation."""
    entry_dfs = run_concurrently(
        star.spark, *(partial(star.ledger, fact) for fact in facts)
    )
    return [
        df.selectExpr(f"{literal(SUBJECT_AREAS[fact])} AS subject_area", "*")
        for fact, df in zip(facts, entry_dfs, strict=True)
    ]


def _reconcile_entries(entry_dfs: list[DataFrame], group_keys: list[str]) -> DataFrame:
    totals_df = aggregate_by(
        union_all(entry_dfs),
        group_keys,
        raw_rows="sum(raw_rows)",
        loaded_rows="sum(loaded_rows)",
        source_lines_represented="sum(src_line_count)",
        rejected_rows="coalesce(sum(rejected_rows), 0)",
        row_gap="sum(raw_rows) - coalesce(sum(loaded_rows), 0)",
    )
    pivoted_subject_area = literal(SUBJECT_AREAS["fact_client_profile"])
    return totals_df.selectExpr(
        "*",
        f"""CASE WHEN row_gap = 0 THEN 'BALANCED'
                 WHEN source_lines_represented = raw_rows THEN 'EXPLAINED: G1 aggregation'
                 WHEN row_gap = rejected_rows THEN 'EXPLAINED: REJECT quarantine'
                 WHEN subject_area = {pivoted_subject_area} AND try_mod(raw_rows, loaded_rows) = 0
                     THEN concat('EXPLAINED: pivot (', raw_rows DIV loaded_rows, ' metrics per row)')
                 ELSE 'REVIEW REQUIRED' END AS variance_explained""",
    )


def reconcile_summary(star: StarSchema) -> DataFrame:
    """Compare raw and loaded row counts per subject area, noting whether aggregation or quarantine explains any gap."""
    facts = [fact for fact in SUBJECT_AREAS if fact != "fact_client_profile"]
    zero_counts_df = create_literal_df(
        star.spark,
        [
            (SUBJECT_AREAS[fact], 0, 0, 0 if _is_aggregated_fact(fact) else None)
            for fact in facts
        ],
        subject_area="STRING",
        raw_rows="BIGINT",
        loaded_rows="BIGINT",
        src_line_count="BIGINT",
    )
    return _reconcile_entries(
        [*_build_reconciliation_entries(star, facts), zero_counts_df], ["subject_area"]
    )


def reconcile_by_file(star: StarSchema) -> DataFrame:
    """Reconcile row counts per source file.

    A fact row aggregated from multiple files is attributed to the file whose name sorts last.
    """
    return _reconcile_entries(
        _build_reconciliation_entries(star, SUBJECT_AREAS),
        ["subject_area", "source_file"],
    )


def fact_control_totals(star: StarSchema) -> DataFrame:
    """Return the row count, load timestamp and control totals per fact and date key, for change detection."""

    def select_control_columns(name: str) -> DataFrame:
        fact_df = star.table(name)
        (primary_measure,) = set(_PRIMARY_MEASURES).intersection(fact_df.columns)
        project_key_expr = "project_key" if "project_key" in fact_df.columns else "NULL"
        return fact_df.selectExpr(
            f"{literal(name)} AS table_name",
            "date_key",
            "load_ts",
            f"CAST({project_key_expr} AS DECIMAL(38, 0)) AS project_key",
            f"CAST(coalesce({primary_measure}, 0) AS DECIMAL(38, 2)) AS measure",
        )

    return aggregate_by(
        union_all(map(select_control_columns, FACTS)),
        ["table_name", "date_key"],
        row_count="count(*)",
        load_ts="max(load_ts)",
        project_key_total="sum(project_key)",
        measure_total=money_sum("measure"),
    )


def data_freshness(star: StarSchema, now: datetime | None = None) -> DataFrame:
    """Return the last load time, row count and age in hours of each extract and fact, as of `now` or query time."""
    zero_counts = [
        (layer, 0) for layer in [*RAW_LAYERS.values(), *FACT_LAYERS.values()]
    ]
    loads_df = union_all(
        [
            _profile(star, RAW_LAYERS).selectExpr(
                "label AS layer", "row_count", "load_ts"
            ),
            *(
                fact_df.selectExpr(
                    f"{literal(FACT_LAYERS[fact])} AS layer",
                    "1L AS row_count",
                    "load_ts",
                )
                for fact, fact_df in _load_fact_rows(star, FACT_LAYERS).items()
            ),
            create_literal_df(
                star.spark, zero_counts, layer="STRING", row_count="BIGINT"
            ),
        ]
    )
    layers_df = aggregate_by(
        loads_df, ["layer"], last_synced="max(load_ts)", row_count="sum(row_count)"
    )
    return layers_df.selectExpr(
        "*",
        f"{hours_between('last_synced', timestamp_or_now(now))} AS hours_since_sync",
    )


def data_as_of(star: StarSchema) -> DataFrame:
    """Return the latest period covered by each subject area. Finance years are shown as entered, even if invalid."""
    subject_areas = SUBJECT_AREAS | {"fact_client_profile": "DHIS - Client Profile"}
    finance_facts = ("fact_budget_focus_area", "fact_budget_expense", "fact_income")
    periods_df = union_all(
        fact_df.selectExpr(
            f"{literal(subject_areas[fact])} AS subject_area",
            f"max({'reporting_year' if fact in finance_facts else date_key_to_year('date_key')}) AS latest_year",
            *(
                [f"{date_key_to_date('max(end_date_key)')} AS latest_actual_date"]
                if fact == "fact_response"
                else []
            ),
        )
        for fact, fact_df in _load_fact_rows(star, subject_areas).items()
    )
    return periods_df.selectExpr(
        "*", "max(latest_year) OVER () AS overall_latest_year_any_source"
    )
