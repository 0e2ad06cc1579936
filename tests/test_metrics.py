from decimal import Decimal

import pytest

from fedstar import measure
from fedstar.plans.facts import FACTS
from fedstar.plans.reports import finance, health
from fedstar.plans.reports.catalogue import METRICS
from fedstar.plans.reports.metrics import get_metrics_for_fact
from tests.support import to_multiset, index_by_key


def test_every_metric_belongs_to_one_fact():
    assert sorted(
        name for fact in FACTS for name in get_metrics_for_fact(fact)
    ) == sorted(METRICS)
    assert len(METRICS) == 44


@pytest.mark.parametrize(
    ("where", "services"),
    [
        ({}, 39),
        ({"service_type_name": ["All visits", "Birth spacing"]}, 34),
        ({"service_type_name": "All visits"}, 30),
        ({"is_total_rollup": None}, 1000),
        ({"region_code": "UNKNOWN"}, 2),
        ({"region_code": ["NTH", "NTHW"], "service_group": "SRH"}, 37),
        ({"calendar_year": lambda year: year < 2025}, None),
    ],
)
def test_rollup_totals_are_not_double_counted_with_detail_rows(
    small_load, where, services
):
    assert (
        measure(small_load, ["services_delivered"], where=where).first()[0] == services
    )


def test_service_point_count_uses_latest_year_per_group(small_load):
    service_points_df = measure(
        small_load, ["service_delivery_points"], levels={"COUNTRY": "iso_alpha3"}
    )
    assert to_multiset(service_points_df) == to_multiset(
        [("GLOBAL", None, 12), ("COUNTRY", "XVE", 12), ("COUNTRY", "XBK", 4)]
    )


@pytest.mark.parametrize(
    ("role", "budget"),
    [
        ("Board", Decimal("141.01")),
        ("North desk", 122),
        ("Typo desk", None),
        ("", None),
    ],
)
def test_row_level_security_counts_each_granted_row_once(small_load, role, budget):
    assert measure(small_load, ["total_budget"], role=role).first()[0] == budget


def test_budget_variance_has_null_ratio_for_zero_budget_and_excludes_out_of_range_years(
    small_load,
):
    variance_df = finance.budget_variance(small_load).where("ma_uin = 'MA-0008'")
    assert index_by_key(
        variance_df,
        "focus_area_name",
        "calendar_year",
        "variance_amount",
        "utilisation_ratio",
    ) == {
        "Youth corners": (2024, -20, 0.75),
        "Policy advocacy": (2024, 5, None),
    }


def test_year_without_reports_does_not_mark_methods_as_dropped(small_load):
    changes_df = health.method_availability_change(small_load)
    assert index_by_key(changes_df, "method_name", "iso_alpha3", "availability") == {
        "Pill": ("XVE", "DROPPED"),
        "Implant": ("XVE", "ADDED"),
    }


def test_rankings_are_sorted(small_load):
    assert [
        row.self_sufficiency_ratio
        for row in finance.self_sufficiency_ranking(small_load).collect()
    ] == [
        0.7,
        -0.5,
        None,
        None,
    ]
    assert [
        row.execution_rate
        for row in finance.commodity_execution_ranking(small_load).collect()
    ] == [-0.125, 0.6]
    assert [
        row.services_delivered
        for row in health.services_by_region(small_load, 2025).collect()
    ] == [37, 2]


@pytest.mark.parametrize(
    ("metrics", "by", "message"),
    [
        (["total_budget", "total_budget_by_category"], [], "exactly one fact"),
        (["budget"], [], "Unknown metric 'budget'"),
        (
            ["total_income"],
            ["funding_name"],
            "fact_income has no attribute 'funding_name'",
        ),
    ],
)
def test_invalid_requests_raise_descriptive_errors(small_load, metrics, by, message):
    with pytest.raises(ValueError, match=message):
        measure(small_load, metrics, by)
