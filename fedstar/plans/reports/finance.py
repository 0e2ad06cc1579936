"""Budget and income reports. Geographic attributes refer to each organisation's home country."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedstar.concurrency import run_concurrently
from fedstar.operators.grouping import aggregate_by, union_all
from fedstar.operators.joins import broadcast_if_small
from fedstar.plans.access import apply_role_grants
from fedstar.plans.reports.catalogue import METRICS
from fedstar.plans.reports.metrics import (
    YEAR,
    measure,
    get_metrics_for_fact,
    identity_mapping,
)
from fedstar.plans.star import StarSchema, TotalsRequest

_ORGANISATION_YEAR = (YEAR, "region_name", "ma_uin", "affiliate_name")
_HOME_LEVELS = {
    "REGION": "region_name",
    "COUNTRY": "home_country_name",
    "ORGANISATION": "ma_uin",
}

# Budget, actual, variance and utilisation metrics per split. Both splits break down the same budget.
_SPLIT_METRICS = {
    "FOCUS_AREA": (
        "total_budget",
        "total_actual",
        "budget_variance",
        "budget_utilisation_rate",
    ),
    "EXPENSE": (
        "total_budget_by_category",
        "total_actual_by_category",
        "category_variance",
        "category_utilisation_rate",
    ),
}
_VARIANCE_COLUMNS = (
    "budget_amount",
    "actual_amount",
    "variance_amount",
    "utilisation_ratio",
)


def _get_split_metrics(split: str, columns: Sequence[str]) -> dict[str, str]:
    return dict(zip(columns, _SPLIT_METRICS[split], strict=True))


def budget_variance(star: StarSchema) -> DataFrame:
    """Compare budget with actual spending by year, organisation and focus area."""
    focus_area_cols = (
        "focus_area_name",
        "strategic_priority_name",
        "is_advocacy",
        "is_youth_related",
    )
    return measure(
        star,
        _get_split_metrics("FOCUS_AREA", _VARIANCE_COLUMNS),
        [*_ORGANISATION_YEAR, *focus_area_cols],
    )


def budget_variance_by_category(star: StarSchema) -> DataFrame:
    """Compare budget with actual spending by year, organisation and expense category."""
    category_cols = ("expense_category_name", "is_commodity")
    return measure(
        star,
        _get_split_metrics("EXPENSE", _VARIANCE_COLUMNS),
        [*_ORGANISATION_YEAR, *category_cols],
    )


def budget_drilldown(star: StarSchema) -> DataFrame:
    """Return yearly budget metrics at every level from global to organisation, separately for each split."""

    def build_split_report(split: str) -> DataFrame:
        split_df = measure(
            star,
            _get_split_metrics(split, _SPLIT_METRICS["FOCUS_AREA"]),
            [YEAR],
            levels=_HOME_LEVELS,
        )
        return split_df.selectExpr(f"'{split}' AS budget_split", "*")

    return union_all(
        run_concurrently(
            star.spark,
            *(partial(build_split_report, split) for split in _SPLIT_METRICS),
        )
    )


def _measure_commodities(
    star: StarSchema, by: Sequence[str], rate_col: str
) -> DataFrame:
    metrics = {
        "commodity_budget": "total_budget_by_category",
        "commodity_actual": "total_actual_by_category",
        rate_col: "category_utilisation_rate",
    }
    return measure(star, metrics, by, {"is_commodity": True})


def commodity_execution(star: StarSchema) -> DataFrame:
    """Return commodity budget utilisation by year, region and affiliate name. Low rates suggest supply problems."""
    return _measure_commodities(
        star, [YEAR, "region_name", "affiliate_name"], "execution_ratio"
    )


def commodity_execution_ranking(star: StarSchema) -> DataFrame:
    """Return the execution rate of positive commodity budgets by year and affiliate name, lowest first."""
    rates_df = _measure_commodities(star, [YEAR, "affiliate_name"], "execution_rate")
    return rates_df.where("commodity_budget > 0").orderBy(
        "execution_rate", YEAR, "affiliate_name"
    )


def youth_budget_utilisation(
    star: StarSchema, country: str, years: Sequence[int]
) -> DataFrame:
    """Return youth budget utilisation for one country's organisations in the given years."""
    return measure(
        star,
        ["total_budget", "total_actual", "budget_utilisation_rate"],
        [YEAR, "affiliate_name", "focus_area_name"],
        {"home_country_name": country, YEAR: years, "is_youth_related": True},
    ).orderBy(YEAR, "focus_area_name", "affiliate_name")


def lowest_budget_utilisation(star: StarSchema, year: int, limit: int) -> DataFrame:
    """Return the `limit` organisations with the lowest utilisation of a positive budget in the given year."""
    rates_df = measure(
        star,
        {
            **identity_mapping("total_budget", "total_actual"),
            "utilisation_rate": "budget_utilisation_rate",
        },
        ["ma_uin", "affiliate_name"],
        {YEAR: year},
    )
    lowest_df = (
        rates_df.where("total_budget > 0")
        .orderBy("utilisation_rate", "ma_uin")
        .limit(limit)
    )
    return lowest_df.selectExpr(
        "row_number() OVER (ORDER BY utilisation_rate, ma_uin) AS underspend_rank", "*"
    )


def role_scoped_budget(star: StarSchema) -> DataFrame:
    """Return the organisations visible to each role with their all-time budget totals, including undated rows."""
    agg_exprs = {
        name: METRICS[name].aggregate for name in ("total_budget", "total_actual")
    }
    partial_totals_df = star.totals(
        TotalsRequest(
            "fact_budget_focus_area",
            agg_exprs,
            [],
            {"dim_organisation": identity_mapping("ma_key")},
        )
    )
    totals_df = aggregate_by(
        partial_totals_df, ["ma_key"], **{name: f"sum({name})" for name in agg_exprs}
    )
    organisations_df = star.table("dim_organisation").join(
        broadcast_if_small(totals_df), "ma_key", "left"
    )
    return apply_role_grants(
        organisations_df, star.table("role_grants"), "region_code"
    ).selectExpr("role_name", "ma_uin", "display_name", "region_code", *agg_exprs)


def organisation_income(star: StarSchema) -> DataFrame:
    """Return each organisation's yearly income by source, with self-sufficiency and dependency ratios."""
    metrics = {
        "federation_income": "total_federation_income",
        "international_income": "total_international_income",
        "local_income": "total_local_income",
        **identity_mapping(
            "total_income", "self_sufficiency_ratio", "federation_dependency_ratio"
        ),
    }
    return measure(star, metrics, [*_ORGANISATION_YEAR, "has_business_plan"])


def income_drilldown(star: StarSchema) -> DataFrame:
    """Return yearly income metrics at every level from global to organisation."""
    return measure(
        star, get_metrics_for_fact("fact_income"), [YEAR], levels=_HOME_LEVELS
    )


def self_sufficiency_ranking(star: StarSchema) -> DataFrame:
    """Return the share of income raised locally by year and affiliate name, highest first."""
    metrics = {
        "local_income": "total_local_income",
        **identity_mapping("total_income", "self_sufficiency_ratio"),
    }
    shares_df = measure(star, metrics, [YEAR, "affiliate_name"])
    return shares_df.orderBy(
        F.desc_nulls_last("self_sufficiency_ratio"), YEAR, "affiliate_name"
    )
