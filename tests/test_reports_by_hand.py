"""Check reports for a synthetic federation of two organisations against manually calculated results."""

from datetime import date

import pytest

from fedstar import measure
from fedstar.plans.facts import CLIENT_METRICS
from fedstar.plans.reports import finance, humanitarian
from fedstar.plans.reports.index import REPORTS
from fedstar.queries import finance as finance_queries
from fedstar.queries.loads import create_initial_load
from tests.small_federation import LISTS, make_rows
from tests.support import to_multiset, index_by_key, write_inputs

_BUDGET_COLUMNS_TEMPLATE = "entity_code project_name {} budget_amount actual_amount"
_CLIENTS = {
    "Velmora": dict(
        zip(CLIENT_METRICS, (20, 50, 150, 100, 200, 100, 400, 7), strict=True)
    ),
    "Brannik": {
        "total_clients": 100,
        "clients_10_24": 80,
        "srh_sr_total": 100,
        "srh_sr_0_24": 90,
    },
}
_ALPHA_CONFLICT_DEFAULTS = {
    "member_association": "AAA",
    "country": "Velmora",
    "year": "2024",
    "funding": "Rapid",
}
_ALPHA_CONFLICT_DEFAULTS |= {
    "disasters_category": "Human-caused",
    "sub_category": "Conflict",
    "start_date": "2024-03-01",
}
# Summing ten of these would overflow. Their rows fall outside the date dimension and must never be aggregated.
_LARGE_NUMBER = "9" * 18

TABLES = {
    "ref_lists": LISTS,
    "raw_membership_details": make_rows(
        "entity_code region country_of_operation affiliate_name",
        ("AAA (1)", "NTH", "Velmora", "Alpha"),
        ("BBB (2)", "STH", "Brannik", "Beta"),
    ),
    "raw_budget_focus_area": make_rows(
        _BUDGET_COLUMNS_TEMPLATE.format("focus_area"),
        ("AAA (1)", "Clinics", "Youth", "100", "50"),
        ("AAA (1)", "Radio", "Voice", "100", "100"),
        ("BBB (2)", "Vans", "Youth", "50", "10"),
        ("BBB (2)", "Vans", "Youth", None, None),
        year="2024",
    ),
    "raw_budget_expense": make_rows(
        _BUDGET_COLUMNS_TEMPLATE.format("expense_category"),
        ("AAA (1)", "Clinics", "Commodities", "101", "50"),
        ("AAA (1)", "Radio", "Wages", "99", "98"),
        ("BBB (2)", "Boats", "Wages", "50", "2"),
        year="2024",
    ),
    "raw_total_income": make_rows(
        "entity_code federation_income international_income local_income",
        ("AAA (1)", "10", "30", "60"),
        ("BBB (2)", "300", None, "100"),
        year="2024",
    ),
    "raw_dhis_values": make_rows(
        "source_sheet country_name data_name metric_value",
        ("SRH", "Velmora", "Birth spacing", "30"),
        ("SRH", "Velmora", "All visits", "30"),
        ("SRH", "Brannik", "Birth spacing", "5"),
        *(
            ("CLIENTS", country, CLIENT_METRICS[key], str(n))
            for country, counts in _CLIENTS.items()
            for key, n in counts.items()
        ),
        year="2024",
    ),
    "raw_humanitarian_er": [
        *make_rows(
            "end_date grant_usd proposed_people_reach actual_people_reached people_affected_alert"
            " est_people_affected_alert fp_services sgbv_specialised_services male_clinical_services"
            " female_clinical_services cyps unintended_pregnancies_averted maternal_deaths_averted"
            " deliveries_conducted clean_delivery_kits dignity_hygiene_kits trainings_conducted",
            (
                "2024-03-11",
                "100",
                "40",
                "30",
                "700",
                "300",
                "10",
                "4",
                "1",
                "3",
                "1",
                "2",
                "3",
                "4",
                "5",
                "6",
                "7",
            ),
            (None, "200", "60", "20", None, "200", None, "1", None, "6"),
            **_ALPHA_CONFLICT_DEFAULTS,
        ),
        *make_rows(
            "member_association country year funding disasters_category sub_category start_date end_date grant_usd"
            " actual_people_reached nonbinary_awareness_session",
            (
                "BBB",
                "Brannik",
                "2025",
                "Core",
                "Natural",
                "Flood",
                "2025-01-05",
                "2025-02-01",
                "90",
                "0",
                "2",
            ),
            *[
                (
                    "BBB",
                    "Brannik",
                    "1999",
                    "Core",
                    "Natural",
                    "Flood",
                    None,
                    None,
                    "1",
                    _LARGE_NUMBER,
                    _LARGE_NUMBER,
                )
            ]
            * 10,
        ),
    ],
    "raw_humanitarian_training": make_rows(
        "year training_topic country member_association training_number people_trend",
        ("2024", "Safe care", "Velmora", "AAA", "2", "30"),
        ("2024", "Safe care", "Brannik", "BBB", "1", "5"),
        ("2024", "Peer support", "Velmora", "AAA", "9", "99"),
        *[("1999", "Safe care", "Velmora", "AAA", _LARGE_NUMBER, _LARGE_NUMBER)] * 10,
        funding="Core",
    ),
}

NORTH = (2024, "North", "Velmora")
SOUTH = (2024, "South", "Brannik")
ALPHA = ("XVE", "MA-0001", "Alpha")
BETA = ("XBR", "MA-0002", "Beta")


def make_rollup_rows(
    year: int, hierarchy: dict[str, str], *metric_values
) -> list[tuple]:
    """Return one rollup row per level of a hierarchy branch, each with the same metric values."""
    names = list(hierarchy.values())
    return [
        (year, level, *names[:n], *[None] * (len(names) - n), *metric_values)
        for n, level in enumerate(hierarchy, 1)
    ]


VELMORA = {"REGION": "North", "COUNTRY": "Velmora"}
BRANNIK = {"REGION": "South", "COUNTRY": "Brannik"}
DOWN_TO_ALPHA = VELMORA | {"ORGANISATION": "MA-0001"}
DOWN_TO_BETA = BRANNIK | {"ORGANISATION": "MA-0002"}
RESPONSES_2024 = (300, 50, 100, 500, 0.5, 6.0, 1, 2, 3, 4, 5, 6, 2)
RESPONSES_2025 = (90, 0, *[None] * 10, 1)

EXPECTED_UNORDERED = {
    "humanitarian_kpis": [
        (
            *NORTH,
            *ALPHA,
            "Human-caused",
            "Conflict",
            True,
            "Rapid",
            300,
            100,
            50,
            500,
            *range(1, 8),
            2,
            0.5,
            6.0,
            0.1,
        ),
        (
            2025,
            *SOUTH[1:],
            *BETA,
            "Natural",
            "Flood",
            False,
            "Core",
            90,
            None,
            0,
            *[None] * 8,
            1,
            None,
            None,
            None,
        ),
    ],
    "response_metrics": [
        (2024, "GLOBAL", None, None, *RESPONSES_2024),
        (2025, "GLOBAL", None, None, *RESPONSES_2025),
        *make_rollup_rows(2024, VELMORA, *RESPONSES_2024),
        *make_rollup_rows(2025, BRANNIK, *RESPONSES_2025),
    ],
    "client_reach": [
        (*NORTH, *ALPHA, 200, 150, 20, 50, 100, 400, 100, 7, 0.75, 0.5, 0.25),
        (*SOUTH, *BETA, 100, None, None, 80, None, 100, 90, None, None, None, 0.8),
    ],
    "gender_equity": [
        (*NORTH, "Clinical Service", 9, 1, 0, 0.9),
        (2025, *SOUTH[1:], "Awareness Session", 0, 0, 2, 0.0),
    ],
    "displacement_reach": [(*NORTH, "Conflict", 50, 700)],
    "displacement_reach_by_region": [(2024, "North", "Conflict", 50)],
    "safeguarding_services": [(*NORTH, 5)],
    "safeguarding_training": [(*NORTH, 2, 30), (*SOUTH, 1, 5)],
    "training_metrics": [
        (2024, "North", "Safe care", "Core", None, 2, 30),
        (2024, "South", "Safe care", "Core", None, 1, 5),
        (2024, "North", "Peer support", "Core", None, 9, 99),
    ],
    "routine_vs_humanitarian_services": [
        (2024, 1, "Brannik", "Birth spacing", 5, None, 0.0),
        (2024, 2, "Velmora", "Birth spacing", 30, 10, 0.25),
        (2024, 2, "Velmora", "Spacing advice", None, 10, 1.0),
        (2024, 2, "Velmora", "Survivors' care", None, 5, 1.0),
    ],
    "budget_drilldown": [
        ("FOCUS_AREA", 2024, "GLOBAL", None, None, None, 250, 160, -90, 0.64),
        *(
            ("FOCUS_AREA", *row)
            for row in make_rollup_rows(2024, DOWN_TO_ALPHA, 200, 150, -50, 0.75)
        ),
        *(
            ("FOCUS_AREA", *row)
            for row in make_rollup_rows(2024, DOWN_TO_BETA, 50, 10, -40, 0.2)
        ),
        ("EXPENSE", 2024, "GLOBAL", None, None, None, 250, 150, -100, 0.6),
        *(
            ("EXPENSE", *row)
            for row in make_rollup_rows(2024, DOWN_TO_ALPHA, 200, 148, -52, 0.74)
        ),
        *(
            ("EXPENSE", *row)
            for row in make_rollup_rows(2024, DOWN_TO_BETA, 50, 2, -48, 0.04)
        ),
    ],
    "income_drilldown": [
        (2024, "GLOBAL", None, None, None, 310, 30, 160, 500, 0.32, 0.62),
        *make_rollup_rows(2024, DOWN_TO_ALPHA, 10, 30, 60, 100, 0.6, 0.1),
        *make_rollup_rows(2024, DOWN_TO_BETA, 300, None, 100, 400, 0.25, 0.75),
    ],
}

EXPECTED_ORDERED = {
    "youth_engagement": [
        (*SOUTH, 90, 100, 0.9, 20, 80),
        (*NORTH, 100, 400, 0.25, 150, 50),
    ],
    "safeguarding_effort": [(2024, "North", 5, 2, 30), (2024, "South", None, 1, 5)],
    "cost_per_person_by_funding": [
        (2024, "Rapid", 300, 50, 6.0),
        (2025, "Core", 90, 0, None),
    ],
    "services_by_gender": [
        (2024, "Female", "Clinical Service", 9),
        (2024, "Male", "Clinical Service", 1),
        (2025, "Non-Binary", "Awareness Session", 2),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("by hand"), **TABLES)


@pytest.fixture(scope="module")
def load(spark, folder):
    return create_initial_load(spark, folder)


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_report_returns_expected_rows(load, name):
    assert to_multiset(REPORTS[name](load)) == to_multiset(EXPECTED_UNORDERED[name])


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_report_returns_expected_rows_in_order(load, name):
    assert REPORTS[name](load).collect() == EXPECTED_ORDERED[name]


def test_budget_utilisation_is_ranked_ascending(load):
    ranked_rows = finance.lowest_budget_utilisation(load, 2024, 10).collect()
    assert ranked_rows == [
        (1, "MA-0002", "Beta", 50, 10, 0.2),
        (2, "MA-0001", "Alpha", 200, 150, 0.75),
    ]


def test_budget_split_check_tolerates_one_unit_difference(spark, folder):
    assert to_multiset(
        finance_queries.budget_split_check(spark, folder)
    ) == to_multiset(
        [
            ("1", 2024, "Radio", 100, 99, 100, 98, "MISMATCH"),
            ("2", 2024, "Vans", 50, None, 10, None, "ONLY_FOCUS_AREA"),
            ("2", 2024, "Boats", None, 50, None, 2, "ONLY_EXPENSE"),
        ]
    )


def test_budget_rows_without_amounts_are_reported_as_gaps(spark, folder):
    assert to_multiset(finance_queries.budget_data_gaps(spark, folder)) == to_multiset(
        [
            ("FOCUS_AREA", 2024, "North", 2, 0, 0.0, 0),
            ("FOCUS_AREA", 2024, "South", 2, 1, 0.5, 1),
            ("EXPENSE", 2024, "North", 2, 0, 0.0, 0),
            ("EXPENSE", 2024, "South", 1, 0, 0.0, 0),
        ]
    )


def test_calendar_counts_started_ended_and_reported_responses(load):
    calendar_df = humanitarian.response_calendar(
        *load.tables("dim_date", "fact_response")
    )
    counts_by_date = index_by_key(
        calendar_df,
        "date_key",
        "responses_started",
        "responses_ended",
        "responses_reported",
    )
    assert len(counts_by_date) == 4018
    assert {
        date_key: counts for date_key, counts in counts_by_date.items() if any(counts)
    } == {
        20240301: (2, 0, 0),
        20240311: (0, 1, 0),
        20241231: (0, 0, 2),
        20250105: (1, 0, 0),
        20250201: (0, 1, 0),
        20251231: (0, 0, 1),
    }


def test_data_as_of_reports_latest_year_per_subject_area(load):
    freshness_df = REPORTS["data_as_of"](load)
    assert to_multiset(freshness_df.drop("subject_area")) == to_multiset(
        [*[(2024, None, 2025)] * 6, (None, None, 2025), (2025, date(2025, 2, 1), 2025)]
    )
    assert (
        index_by_key(freshness_df, "subject_area", "latest_year")[
            "Humanitarian - Response"
        ]
        == 2025
    )


def test_annual_metrics_can_be_queried_by_date(load):
    grants_df = measure(
        load,
        ["total_grant_usd"],
        ["full_date"],
        {"full_date": lambda day: day > date(2025, 6, 30)},
    )
    assert grants_df.collect() == [(date(2025, 12, 31), 90)]
