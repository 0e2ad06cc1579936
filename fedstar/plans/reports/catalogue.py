"""Metric definitions and the attributes available for grouping and filtering them."""

from collections.abc import Callable
from dataclasses import dataclass

from fedstar.functions.dates import date_key_to_year
from fedstar.functions.measures import money_sum, ratio
from fedstar.plans.facts import BUDGET_SUMS, INCOME_AMOUNTS


@dataclass(frozen=True)
class Total:
    """An aggregate over a single fact table.

    `merge` is a SQL template that combines partial aggregates, with `{}` as their placeholder.
    `across_years` replaces it when combining years for a semi-additive (point-in-time) measure.
    """

    fact: str
    aggregate: str
    merge: str = "sum({})"
    across_years: str | None = None


@dataclass(frozen=True)
class DerivedMetric:
    """A formula over two named totals, applied after aggregation to avoid averaging ratios."""

    formula: Callable[[str, str], str]
    first: str
    second: str


def difference(first: str, second: str) -> str:
    """Return a SQL expression that subtracts `second` from `first`."""
    return f"{first} - {second}"


def latest_year(fact: str) -> Total:
    """Return an aggregate for the latest year in which each group has rows in the fact table."""
    return Total(fact, f"max({date_key_to_year('date_key')})", merge="max({})")


METRICS: dict[str, Total | DerivedMetric] = {
    # Budgets, split by focus area or by expense category.
    "total_budget": Total("fact_budget_focus_area", BUDGET_SUMS["budget_amount"]),
    "total_actual": Total("fact_budget_focus_area", BUDGET_SUMS["actual_amount"]),
    "budget_variance": DerivedMetric(difference, "total_actual", "total_budget"),
    "budget_utilisation_rate": DerivedMetric(ratio, "total_actual", "total_budget"),
    "total_budget_by_category": Total(
        "fact_budget_expense", BUDGET_SUMS["budget_amount"]
    ),
    "total_actual_by_category": Total(
        "fact_budget_expense", BUDGET_SUMS["actual_amount"]
    ),
    "category_variance": DerivedMetric(
        difference, "total_actual_by_category", "total_budget_by_category"
    ),
    "category_utilisation_rate": DerivedMetric(
        ratio, "total_actual_by_category", "total_budget_by_category"
    ),
    # Income.
    "total_federation_income": Total("fact_income", money_sum("federation_income")),
    "total_international_income": Total(
        "fact_income", money_sum("international_income")
    ),
    "total_local_income": Total("fact_income", money_sum("local_income")),
    "total_income": Total(
        "fact_income",
        money_sum(" + ".join(f"coalesce({name}, 0)" for name in INCOME_AMOUNTS)),
    ),
    "self_sufficiency_ratio": DerivedMetric(
        ratio, "total_local_income", "total_income"
    ),
    "federation_dependency_ratio": DerivedMetric(
        ratio, "total_federation_income", "total_income"
    ),
    # Routine health reports.
    "services_delivered": Total("fact_health_service", money_sum("service_count")),
    "cyp_achieved": Total("fact_cyp", money_sum("cyp_value")),
    "total_clients_reached": Total("fact_client_profile", money_sum("total_clients")),
    "female_clients": Total("fact_client_profile", money_sum("female_clients")),
    "adolescent_clients": Total("fact_client_profile", money_sum("clients_10_19")),
    "youth_clients": Total("fact_client_profile", money_sum("clients_10_24")),
    "poor_vulnerable_clients": Total(
        "fact_client_profile", money_sum("poor_vulnerable_clients")
    ),
    "youth_srh_services": Total("fact_client_profile", money_sum("srh_sr_0_24")),
    "total_srh_services": Total("fact_client_profile", money_sum("srh_sr_total")),
    "youth_service_share": DerivedMetric(
        ratio, "youth_srh_services", "total_srh_services"
    ),
    "female_client_share": DerivedMetric(
        ratio, "female_clients", "total_clients_reached"
    ),
    "poor_vulnerable_share": DerivedMetric(
        ratio, "poor_vulnerable_clients", "total_clients_reached"
    ),
    "service_delivery_points": Total(
        "fact_client_profile",
        money_sum("sdp_count"),
        across_years="max_by({}, calendar_year)",
    ),
    # Emergency responses.
    "total_grant_usd": Total("fact_response", money_sum("grant_usd")),
    "people_reached": Total("fact_response", "sum(actual_people_reached)"),
    "people_targeted": Total("fact_response", "sum(proposed_people_reach)"),
    "people_affected": Total("fact_response", "sum(est_people_affected_alert)"),
    "reach_achievement_rate": DerivedMetric(ratio, "people_reached", "people_targeted"),
    "cost_per_person_reached": DerivedMetric(
        ratio, "total_grant_usd", "people_reached"
    ),
    "humanitarian_cyps": Total("fact_response", money_sum("cyps")),
    "pregnancies_averted": Total(
        "fact_response", "sum(unintended_pregnancies_averted)"
    ),
    "maternal_deaths_averted": Total("fact_response", "sum(maternal_deaths_averted)"),
    "deliveries_conducted": Total("fact_response", "sum(deliveries_conducted)"),
    "clean_delivery_kits": Total("fact_response", "sum(clean_delivery_kits)"),
    "dignity_kits": Total("fact_response", "sum(dignity_hygiene_kits)"),
    "response_count": Total("fact_response", "count(*)"),
    "humanitarian_services_delivered": Total(
        "fact_response_service", "sum(service_count)"
    ),
    "services_by_gender": Total("fact_response_gender", "sum(service_count)"),
    # Trainings.
    "trainings_delivered": Total("fact_training", "sum(training_count)"),
    "total_people_trained": Total("fact_training", "sum(people_trained)"),
}


def _build_column_mapping(*columns: str, **aliases: str) -> dict[str, str]:
    return {name: name for name in columns} | aliases


# Dimension table -> {attribute: column}. If two of a fact's dimensions define an attribute, the first takes precedence,
# so `region_name` comes from the fact's country dimension if it has one, otherwise from the organisation's home region.
ATTRIBUTES = {
    "dim_country": _build_column_mapping(
        "country_key",
        "iso_alpha3",
        "country_name_display",
        "region_code",
        "region_name",
        country_match_status="match_status",
        country_region_code="region_code",
        country_region_name="region_name",
    ),
    "dim_organisation": _build_column_mapping(
        "ma_uin",
        "affiliate_name",
        "display_name",
        "ma_acronym",
        "org_type",
        "has_business_plan",
        "home_country_iso3",
        "home_country_name",
        "region_code",
        "region_name",
        home_region_code="region_code",
        home_region_name="region_name",
    ),
    "dim_project": _build_column_mapping("project_name"),
    "dim_focus_area": _build_column_mapping(
        "focus_area_name", "strategic_priority_name", "is_advocacy", "is_youth_related"
    ),
    "dim_expense_category": _build_column_mapping(
        "expense_category_name", "is_commodity"
    ),
    "dim_service_type": _build_column_mapping(
        "service_type_name", "service_group", "is_srh", "is_sgbv", "is_total_rollup"
    ),
    "dim_contraceptive_method": _build_column_mapping(
        "method_name", "method_category", "is_total_rollup"
    ),
    "dim_disaster": _build_column_mapping(
        "disaster_category", "disaster_sub_category", "displacement_context"
    ),
    "dim_funding": _build_column_mapping("funding_name"),
    "dim_gender": _build_column_mapping("gender"),
    "dim_service_mode": _build_column_mapping("service_mode"),
    "dim_training_topic": _build_column_mapping(
        "training_topic_name", "is_safeguarding", "is_youth_related"
    ),
}

# Attributes stored directly on a fact table. Every fact also has `calendar_year` and `full_date`.
FACT_ATTRIBUTES = {"fact_training": ("conducted_by",)}

# A request that uses any of these attributes already separates source rollup rows from detail rows.
ROLLUP_SEPARATORS = frozenset({"is_total_rollup", "service_type_name", "method_name"})
