"""Reports on emergency responses and trainings."""

from pyspark.sql import DataFrame, SparkSession

from fedstar.plans.reports import humanitarian
from fedstar.queries.loads import create_initial_load


def humanitarian_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grants, reach, outcomes and unit cost per year, country, organisation, disaster and funding stream."""
    return humanitarian.humanitarian_kpis(create_initial_load(spark, data_dir))


def response_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response metrics per year at global, region and country level."""
    return humanitarian.response_metrics(create_initial_load(spark, data_dir))


def cost_per_person_by_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost per person reached, by year and funding stream."""
    return humanitarian.cost_per_person_by_funding(create_initial_load(spark, data_dir))


def displacement_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of people reached and affected in conflict and displacement settings, per year and country."""
    return humanitarian.displacement_reach(create_initial_load(spark, data_dir))


def displacement_reach_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of people reached in conflict and displacement settings, per year and region."""
    return humanitarian.displacement_reach_by_region(
        create_initial_load(spark, data_dir)
    )


def response_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration in days of each accepted response that has dates."""
    return humanitarian.response_duration(create_initial_load(spark, data_dir))


def humanitarian_service_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return humanitarian service counts by conformed service type."""
    return humanitarian.humanitarian_service_delivery(
        create_initial_load(spark, data_dir)
    )


def routine_vs_humanitarian_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare routine and humanitarian service volumes."""
    return humanitarian.routine_vs_humanitarian_services(
        create_initial_load(spark, data_dir)
    )


def services_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return humanitarian service counts per year, gender and service mode."""
    return humanitarian.services_by_gender(create_initial_load(spark, data_dir))


def gender_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the female share of humanitarian services per year, country and service mode."""
    return humanitarian.gender_equity(create_initial_load(spark, data_dir))


def safeguarding_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of services for survivors of gender-based violence, per year and country."""
    return humanitarian.safeguarding_services(create_initial_load(spark, data_dir))


def safeguarding_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of safeguarding trainings and people trained, per year and country."""
    return humanitarian.safeguarding_training(create_initial_load(spark, data_dir))


def safeguarding_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare safeguarding services and training per year and region."""
    return humanitarian.safeguarding_effort(create_initial_load(spark, data_dir))


def training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of trainings and people trained per year, region, topic, funding stream and trainer."""
    return humanitarian.training_metrics(create_initial_load(spark, data_dir))
