"""Emergency response and training reports. Geographic attributes refer to where the activity took place."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedstar.concurrency import run_concurrently
from fedstar.config import UNKNOWN_KEY
from fedstar.functions.dates import date_key_to_date, date_key_to_year
from fedstar.functions.measures import ratio
from fedstar.operators.grouping import aggregate_by, union_all
from fedstar.plans.reports.catalogue import DerivedMetric, Total
from fedstar.plans.reports.groups import (
    COUNTRY_LEVELS,
    COUNTRY_YEAR,
    PROVIDER_YEAR,
    SERVICE_TYPE,
)
from fedstar.plans.reports.metrics import (
    YEAR,
    measure,
    get_metrics_for_fact,
    identity_mapping,
)
from fedstar.plans.star import StarSchema

_DISPLACEMENT_FILTER = {"displacement_context": True}


def humanitarian_kpis(star: StarSchema) -> DataFrame:
    """Return grants, reach, outcomes and unit cost by year, country, organisation, disaster and funding stream."""
    metrics = {
        "grant_usd": "total_grant_usd",
        "proposed_people_reach": "people_targeted",
        "actual_people_reached": "people_reached",
        "est_people_affected": "people_affected",
        "cyps": "humanitarian_cyps",
        "unintended_pregnancies_averted": "pregnancies_averted",
        **identity_mapping(
            "maternal_deaths_averted", "deliveries_conducted", "clean_delivery_kits"
        ),
        "dignity_hygiene_kits": "dignity_kits",
        "trainings_conducted": Total("fact_response", "sum(trainings_conducted)"),
        **identity_mapping(
            "response_count", "reach_achievement_rate", "cost_per_person_reached"
        ),
        "coverage_of_affected": DerivedMetric(
            ratio, "people_reached", "people_affected"
        ),
    }
    disaster_cols = (
        "disaster_category",
        "disaster_sub_category",
        "displacement_context",
    )
    return measure(star, metrics, [*PROVIDER_YEAR, *disaster_cols, "funding_name"])


def response_metrics(star: StarSchema) -> DataFrame:
    """Return yearly response metrics at global, region and country level."""
    return measure(
        star, get_metrics_for_fact("fact_response"), [YEAR], levels=COUNTRY_LEVELS
    )


def cost_per_person_by_funding(star: StarSchema) -> DataFrame:
    """Return the cost per person reached by year and funding stream, lowest first."""
    metrics = {
        "grant_usd": "total_grant_usd",
        **identity_mapping("people_reached"),
        "cost_per_person": "cost_per_person_reached",
    }
    return measure(star, metrics, [YEAR, "funding_name"]).orderBy(
        YEAR, F.asc_nulls_last("cost_per_person")
    )


def displacement_reach(star: StarSchema) -> DataFrame:
    """Return people reached and people affected (the alert's estimate) in conflict and displacement settings."""
    metrics = {
        "people_reached_displacement": "people_reached",
        "people_affected": Total("fact_response", "sum(people_affected_alert)"),
    }
    return measure(
        star, metrics, [*COUNTRY_YEAR, "disaster_sub_category"], _DISPLACEMENT_FILTER
    )


def displacement_reach_by_region(star: StarSchema) -> DataFrame:
    """Return people reached in conflict and displacement settings by year, region and sub-category, highest first."""
    group_cols = [YEAR, "region_name", "disaster_sub_category"]
    return measure(star, ["people_reached"], group_cols, _DISPLACEMENT_FILTER).orderBy(
        F.desc("people_reached"), *group_cols
    )


def response_duration(star: StarSchema) -> DataFrame:
    """Return the duration in days (possibly negative) of each accepted response whose dates are all in the calendar."""
    dim_attributes = {
        "dim_country": identity_mapping("region_name", "country_name_display"),
        "dim_disaster": identity_mapping("disaster_sub_category"),
    }
    # The stack() generator blocks predicate pushdown, which would re-parse every date several times.
    date_keys_expr = (
        "stack(1, date_key, start_date_key, end_date_key) AS (reported, began, ended)"
    )
    responses_df = star.fact_rows("fact_response", dim_attributes).selectExpr(
        "*", date_keys_expr
    )
    return responses_df.where(
        f"least(reported, began, ended) != {UNKNOWN_KEY}"
    ).selectExpr(
        "response_key",
        f"{date_key_to_year('reported')} AS {YEAR}",
        *dim_attributes["dim_country"],
        *dim_attributes["dim_disaster"],
        f"{date_key_to_date('began')} AS start_date",
        f"{date_key_to_date('ended')} AS end_date",
        "datediff(end_date, start_date) AS response_duration_days",
    )


def response_calendar(dim_date: DataFrame, fact_response: DataFrame) -> DataFrame:
    """Count the accepted responses started, ended and reported on each calendar day."""
    date_roles = {
        "responses_started": "start_date_key",
        "responses_ended": "end_date_key",
        "responses_reported": "date_key",
    }
    dates_df = fact_response.selectExpr(
        f"posexplode(array({', '.join(date_roles.values())})) AS (role, date_key)"
    )
    counts_df = aggregate_by(
        dates_df,
        ["date_key"],
        **{name: f"count_if(role = {i})" for i, name in enumerate(date_roles)},
    )
    return dim_date.join(counts_df, "date_key", "left").fillna(0, list(date_roles))


def humanitarian_service_delivery(star: StarSchema) -> DataFrame:
    """Aggregate humanitarian services by year, country, organisation, disaster, funding stream and service type."""
    return measure(
        star,
        {"services_delivered": "humanitarian_services_delivered"},
        [
            *PROVIDER_YEAR,
            "disaster_sub_category",
            "displacement_context",
            "funding_name",
            *SERVICE_TYPE,
        ],
    )


def _side_by_side(
    star: StarSchema, by: Sequence[str], *report_builders: Callable[[], DataFrame]
) -> DataFrame:
    """Combine same-grain reports from different fact tables, keeping groups present in any report."""
    union_df = union_all(run_concurrently(star.spark, *report_builders))
    return aggregate_by(
        union_df,
        by,
        **{name: f"sum({name})" for name in union_df.columns if name not in by},
    )


def routine_vs_humanitarian_services(star: StarSchema) -> DataFrame:
    """Compare routine and humanitarian service volumes by year, country and service type."""
    group_cols = [YEAR, "country_key", "country_name_display", "service_type_name"]
    detail_filter = {"is_total_rollup": False}
    combined_df = _side_by_side(
        star,
        group_cols,
        lambda: measure(
            star, {"routine_services": "services_delivered"}, group_cols, detail_filter
        ),
        lambda: measure(
            star,
            {"humanitarian_services": "humanitarian_services_delivered"},
            group_cols,
            detail_filter,
        ),
    )
    humanitarian_expr = "coalesce(humanitarian_services, 0)"
    share_expr = ratio(
        humanitarian_expr, f"coalesce(routine_services, 0) + {humanitarian_expr}"
    )
    return combined_df.selectExpr("*", f"{share_expr} AS humanitarian_share")


def services_by_gender(star: StarSchema) -> DataFrame:
    """Return federation-wide humanitarian services by year, gender and service mode, highest first."""
    group_cols = [YEAR, "gender", "service_mode"]
    return measure(star, {"services": "services_by_gender"}, group_cols).orderBy(
        YEAR, F.desc("services"), *group_cols[1:]
    )


def gender_equity(star: StarSchema) -> DataFrame:
    """Pivot humanitarian services by gender for each year, country and service mode, and add the female share."""
    genders = {
        "female_services": "Female",
        "male_services": "Male",
        "nonbinary_services": "Non-Binary",
    }
    group_cols = [*COUNTRY_YEAR, "service_mode"]
    agg_exprs = {
        column: f"sum(IF(gender = '{gender}', services, 0))"
        for column, gender in genders.items()
    }
    services_df = measure(
        star, {"services": "services_by_gender"}, [*group_cols, "gender"]
    )
    return aggregate_by(
        services_df,
        group_cols,
        **agg_exprs,
        female_share=ratio(agg_exprs["female_services"], "sum(services)"),
    )


def safeguarding_services(
    star: StarSchema, by: Sequence[str] = COUNTRY_YEAR
) -> DataFrame:
    """Aggregate humanitarian services for survivors of gender-based violence."""
    metrics = {"sgbv_services": "humanitarian_services_delivered"}
    return measure(star, metrics, by, {"is_sgbv": True}, keep_rollups=True)


def safeguarding_training(
    star: StarSchema, by: Sequence[str] = COUNTRY_YEAR
) -> DataFrame:
    """Count safeguarding trainings and their attendees."""
    metrics = {
        "safeguarding_trainings": "trainings_delivered",
        "people_trained_safeguarding": "total_people_trained",
    }
    return measure(star, metrics, by, {"is_safeguarding": True})


def safeguarding_effort(star: StarSchema) -> DataFrame:
    """Combine safeguarding service and training metrics by year and region."""
    group_cols = (YEAR, "region_name")
    combined_df = _side_by_side(
        star,
        group_cols,
        lambda: safeguarding_services(star, group_cols),
        lambda: safeguarding_training(star, group_cols),
    )
    return combined_df.orderBy(YEAR, F.desc("sgbv_services"), "region_name")


def training_metrics(star: StarSchema) -> DataFrame:
    """Count trainings and people trained by year, region, topic, funding stream and trainer."""
    group_cols = [
        YEAR,
        "region_name",
        "training_topic_name",
        "funding_name",
        "conducted_by",
    ]
    return measure(star, ["trainings_delivered", "total_people_trained"], group_cols)
