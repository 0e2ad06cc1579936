"""Reports on routine health services, couple-years of protection (CYP) and clients."""

from pyspark.sql import DataFrame, SparkSession

from fedstar.plans.reports import health
from fedstar.queries.loads import create_initial_load


def service_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service counts per year, country, organisation and service type."""
    return health.service_delivery(create_initial_load(spark, data_dir))


def services_by_region(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Return service counts per region for the given year."""
    return health.services_by_region(create_initial_load(spark, data_dir), year)


def cyp_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CYP per year, country, organisation and method."""
    return health.cyp_achievement(create_initial_load(spark, data_dir))


def cyp_by_method_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CYP per year and method category."""
    return health.cyp_by_method_category(create_initial_load(spark, data_dir))


def method_availability_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the methods each country dropped, added or retained year over year."""
    return health.method_availability_change(create_initial_load(spark, data_dir))


def client_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client counts per year and country, with the shares of female, poor and young clients."""
    return health.client_reach(create_initial_load(spark, data_dir))


def client_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client metrics across all years at global, region and country level."""
    return health.client_metrics(create_initial_load(spark, data_dir))


def youth_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the youth share of services and compare youth with adult client counts."""
    return health.youth_engagement(create_initial_load(spark, data_dir))


def youth_service_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank country-years by the share of services delivered to people under 25."""
    return health.youth_service_share_by_country(create_initial_load(spark, data_dir))
