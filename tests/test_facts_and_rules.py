"""Test fact tables, data quality rules and run logs on the small federation dataset against hand-computed results."""

from datetime import datetime
from decimal import Decimal

import pytest

from fedstar import Extracts, Identities, Load, Settings
from fedstar.plans.reports import assurance, humanitarian
from fedstar.queries.loads import LATEST_RUN
from tests.support import to_multiset, index_by_key


@pytest.fixture(scope="module")
def findings(small_load):
    rows = small_load.findings().collect()
    return lambda code: sorted(
        ((row.subject, row.detail) for row in rows if row.exception_type == code),
        key=str,
    )


def test_rows_with_same_grain_key_are_summed_and_flagged(small_load, findings):
    aggregated_df = small_load.table("fact_budget_focus_area").where(
        "src_line_count > 1"
    )
    columns = (
        "budget_amount",
        "src_line_count",
        "has_negative_amount",
        "has_null_amount",
        "source_file",
    )
    assert index_by_key(aggregated_df, "entity_code_num", *columns) == {
        "99": (80, 3, True, True, "raw_budget_focus_area.xlsx"),
        "100": (42, 2, False, True, "zz_addendum.xlsx"),
    }
    assert ("99/2024/Youth corners", "src_line_count=3") in findings("FN-02")
    assert [subject for subject, _ in findings("FN-03")] == [
        "100/2024/School CSE",
        "404/2024/Youth corners",
    ]


def test_income_joins_to_organisation_on_entity_number_only(small_load):
    assert index_by_key(
        small_load.table("fact_income"), "source_row_number", "ma_key", "date_key"
    ) == {
        1: (8, 20241231),
        2: (8, 20241231),
        3: (4, 20241231),
        4: (2, 20241231),
        5: (-1, 20241231),
        6: (-1, -1),
        7: (-1, -1),
    }


def test_health_rows_require_value_and_exact_name_match(small_load):
    services_df = small_load.table("fact_health_service")
    assert sorted(index_by_key(services_df, "source_row_number", "service_count")) == [
        1,
        2,
        3,
        4,
        5,
        9,
        10,
        12,
    ]


def test_client_reports_pivot_to_max_value_per_country_spelling(small_load):
    profiles_df = small_load.table("fact_client_profile")
    assert to_multiset(
        profiles_df.select(
            "reporting_year", "country_name", "total_clients", "sdp_count"
        )
    ) == to_multiset(
        [
            (2024, "Velmora", 7, 10),
            (2025, "Velmora", None, 9),
            (2025, "VELMORA", None, 3),
            (2023, "Disputed", None, 4),
        ]
    )


def test_region_rule_rejects_only_mismatched_rows_and_takes_precedence(small_load):
    assert index_by_key(
        small_load.table("rejected_responses"),
        "response_key",
        "reject_rule",
        "reject_cause",
    ) == {
        3: ("RG-02", "Velmora"),
        6: ("MA-02", "WANDER"),
        7: ("RG-02", "Brannik"),
        15: ("MA-02", "LOCAL"),
        16: ("MA-02", "LOCAL"),
    }


def test_implausible_responses_are_flagged_but_still_loaded(small_load, findings):
    assert findings("HU-03") == [
        ("response_key=1", "actual_people_reached=13 > est_people_affected_alert=10")
    ]
    assert findings("HU-04") == [("response_key=1", "start=2024-03-05 end=2024-03-04")]
    assert findings("HU-05") == [
        ("response_key=8", "country_iso3=NULL resolved_ma_key=FEDSEC"),
        ("response_key=9", "country_iso3=NULL resolved_ma_key=NULL"),
    ]
    assert index_by_key(
        humanitarian.response_duration(small_load),
        "response_key",
        "response_duration_days",
    ) == {1: -1, 2: 0}


def test_blocking_rules_are_configurable(spark, small_dir):
    load = Load(
        Identities(
            Extracts(spark, small_dir), Settings(blocking_rules=("HU-04", "MA-02"))
        ),
        LATEST_RUN,
    )
    assert index_by_key(
        load.table("quarantine_rows"), "source_row_number", "exception_key"
    ) == {
        1: "response_key=1",
        6: "WANDER",
        7: "WANDER",
        15: "LOCAL",
        16: "LOCAL",
    }


def test_subcategory_in_two_categories_does_not_duplicate_responses(small_load):
    disaster_keys = index_by_key(
        small_load.table("fact_response"), "response_key", "disaster_key"
    )
    assert disaster_keys == {1: 1, 2: 1} | dict.fromkeys(
        [4, 5, 8, 9, 10, 11, 12, 13, 14], 2
    )


def test_unpivot_keeps_zeros_and_drops_blanks_and_unmapped_columns(small_load):
    services_df = small_load.table("fact_response_service").where("response_key = 1")
    genders_df = small_load.table("fact_response_gender").where("response_key = 1")
    assert index_by_key(services_df, "service_type_key", "service_count") == {
        2: 0,
        3: 0,
        4: 4,
    }
    assert index_by_key(
        genders_df, "gender_key", "service_mode_key", "service_count"
    ) == {1: (1, 1), 2: (1, 3), 3: (2, 0)}


def test_reported_total_check_has_inclusive_tolerance_of_one(findings):
    detail_by_subject = dict(findings("DH-02"))
    assert "XVE/2023" not in detail_by_subject
    assert detail_by_subject["XVE/2024"] == "total=100.00 vs sum(methods)=98.99"
    assert detail_by_subject[None] == "total=0.00 vs sum(methods)=8.00"


def test_reconciliation_reports_cause_of_each_variance(small_load):
    files_df = assurance.reconcile_by_file(small_load).where(
        "source_file NOT IN ('zz_addendum.xlsx', 'NTHW_health.xlsx')"
    )
    statuses = index_by_key(files_df, "subject_area", "variance_explained")
    assert statuses["DHIS - Clients Totals"] == "EXPLAINED: pivot (2 metrics per row)"
    assert statuses["Humanitarian - Response"] == "EXPLAINED: REJECT quarantine"
    assert statuses["DHIS - SRH Service"] == "REVIEW REQUIRED"
    assert statuses["MA Income"] == "BALANCED"


def test_freshness_counts_hour_boundaries(small_load):
    hours_by_layer = index_by_key(
        assurance.data_freshness(small_load, datetime(2025, 1, 6, 11, 1)),
        "layer",
        "hours_since_sync",
    )
    assert hours_by_layer["RAW - Total Income"] == 1


def test_invalid_scope_deactivates_access_grant(small_load):
    grants = index_by_key(
        small_load.table("user_access"),
        "access_key",
        "geography_key",
        "ma_key",
        "is_active",
    )
    assert grants == {
        1: (None, None, True),
        2: (None, None, True),
        3: (2, None, True),
        4: (2, 2, True),
        5: (None, None, False),
        6: (None, None, False),
    }


def test_amounts_are_exact_to_two_decimal_places(small_load):
    budget_df = small_load.table("fact_budget_focus_area").where(
        "entity_code_num = '007'"
    )
    assert index_by_key(budget_df, "focus_area_key", "budget_amount") == {
        -1: Decimal("10.01")
    }
