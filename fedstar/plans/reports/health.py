"""Reports on routine health services, contraceptive protection and clients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedstar.functions.measures import ratio
from fedstar.operators.grouping import aggregate_by
from fedstar.plans.reports.catalogue import (
    DerivedMetric,
    Total,
    difference,
    latest_year,
)
from fedstar.plans.reports.groups import (
    COUNTRY_LEVELS,
    COUNTRY_YEAR,
    PROVIDER_YEAR,
    SERVICE_TYPE,
)
from fedstar.plans.reports.metrics import YEAR, measure, identity_mapping
from fedstar.plans.star import StarSchema


def service_delivery(star: StarSchema) -> DataFrame:
    """Aggregate services by year, country, organisation and type, keeping source rollups as separate, flagged rows."""
    return measure(star, ["services_delivered"], [*PROVIDER_YEAR, *SERVICE_TYPE])


def services_by_region(star: StarSchema, year: int) -> DataFrame:
    """Return services delivered per region in the given year, highest first, excluding source rollups."""
    return measure(star, ["services_delivered"], ["region_name"], {YEAR: year}).orderBy(
        F.desc("services_delivered")
    )


def cyp_achievement(star: StarSchema) -> DataFrame:
    """Aggregate couple-years of protection by year, country, organisation and method, flagging source rollups."""
    return measure(
        star,
        ["cyp_achieved"],
        [*PROVIDER_YEAR, "method_name", "method_category", "is_total_rollup"],
    )


def cyp_by_method_category(star: StarSchema) -> DataFrame:
    """Return couple-years of protection by year and method category, highest first, excluding source rollups."""
    cyp_df = measure(star, ["cyp_achieved"], [YEAR, "method_category"])
    return cyp_df.orderBy(YEAR, F.desc("cyp_achieved"), "method_category")


def method_availability_change(star: StarSchema) -> DataFrame:
    """Classify each country's methods as dropped, added or continued year over year. A drop may indicate a stock-out.

    Consecutive years are compared only if the country reported in both, so missing data is not treated as a drop.
    """
    cyp_df = measure(
        star,
        {"cyp": "cyp_achieved"},
        ["iso_alpha3", YEAR, "method_name"],
        {"is_total_rollup": False},
    )
    stacked_df = cyp_df.where("iso_alpha3 IS NOT NULL").selectExpr(
        "iso_alpha3",
        "method_name",
        f"stack(2, {YEAR} + 1, cyp, NULL, {YEAR}, NULL, cyp) AS (compared_year, earlier, later)",
    )
    year_pairs_df = aggregate_by(
        stacked_df,
        ["iso_alpha3", "compared_year", "method_name"],
        earlier="max(earlier)",
        later="max(later)",
    )
    # Each window partition has one row per listed method.
    window_sql = "OVER (PARTITION BY iso_alpha3, compared_year)"
    flagged_df = year_pairs_df.selectExpr(
        "*", f"count(earlier) {window_sql} * count(later) {window_sql} > 0 AS reported"
    )
    return flagged_df.where("reported AND (earlier > 0 OR later > 0)").selectExpr(
        "iso_alpha3",
        f"compared_year AS {YEAR}",
        "method_name",
        "coalesce(earlier, 0) AS previous_cyp",
        "coalesce(later, 0) AS current_cyp",
        "IF(later > 0, IF(earlier > 0, 'CONTINUED', 'ADDED'), 'DROPPED') AS availability",
    )


def client_reach(star: StarSchema) -> DataFrame:
    """Return client counts, female, poor and youth shares, and service points by year, country and organisation."""
    metrics = {
        "total_clients": "total_clients_reached",
        "female_clients": "female_clients",
        "adolescent_clients_10_19": "adolescent_clients",
        "youth_clients_10_24": "youth_clients",
        "poor_vulnerable_clients": "poor_vulnerable_clients",
        "srh_services_total": "total_srh_services",
        "srh_services_youth": "youth_srh_services",
        "sdp_count_semi_additive": Total(
            "fact_client_profile", "max(sdp_count)", merge="max({})"
        ),
        **identity_mapping("female_client_share", "poor_vulnerable_share"),
        "youth_client_share": DerivedMetric(
            ratio, "youth_clients", "total_clients_reached"
        ),
    }
    return measure(star, metrics, PROVIDER_YEAR)


def client_metrics(star: StarSchema) -> DataFrame:
    """Aggregate client metrics across all years by region and country. Service points use the latest year only."""
    metrics = {
        **identity_mapping(
            "total_clients_reached",
            "female_clients",
            "adolescent_clients",
            "youth_clients",
        ),
        **identity_mapping(
            "poor_vulnerable_clients", "youth_srh_services", "total_srh_services"
        ),
        "latest_year": latest_year("fact_client_profile"),
        **identity_mapping(
            "service_delivery_points",
            "youth_service_share",
            "female_client_share",
            "poor_vulnerable_share",
        ),
    }
    return measure(star, metrics, levels=COUNTRY_LEVELS)


def youth_engagement(star: StarSchema) -> DataFrame:
    """Return the youth share of services, highest first, with youth and estimated adult client counts."""
    metrics = {
        "youth_services": "youth_srh_services",
        "total_services": "total_srh_services",
        "youth_service_pct": "youth_service_share",
        "adult_clients_est": DerivedMetric(
            difference, "total_clients_reached", "youth_clients"
        ),
        "youth_clients": "youth_clients",
    }
    return measure(star, metrics, COUNTRY_YEAR).orderBy(
        F.desc_nulls_last("youth_service_pct"), *COUNTRY_YEAR
    )


def youth_service_share_by_country(star: StarSchema) -> DataFrame:
    """Return the share of services delivered to people under 25 by country and year, highest first."""
    shares_df = measure(
        star,
        ["youth_srh_services", "total_srh_services", "youth_service_share"],
        ["country_name_display", YEAR],
    )
    return shares_df.orderBy(
        F.desc_nulls_last("youth_service_share"), "country_name_display", YEAR
    )
