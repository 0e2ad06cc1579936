"""Queries that write a fact table in an initial load and read it back without the load timestamp."""

from pyspark.sql import DataFrame, SparkSession

from fedstar.queries.loads import write_and_read_table


def _fact(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return write_and_read_table(spark, data_dir, table_name).drop("load_ts")


def fact_budget_focus_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return budget and actual amounts per organisation, year, project and focus area."""
    return _fact(spark, data_dir, "fact_budget_focus_area")


def fact_budget_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return budget and actual amounts per organisation, year, project and expense category."""
    return _fact(spark, data_dir, "fact_budget_expense")


def fact_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three income amounts of each source row."""
    return _fact(spark, data_dir, "fact_income")


def fact_health_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routine service counts, attributed to a country and its organisation."""
    return _fact(spark, data_dir, "fact_health_service")


def fact_cyp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return couple-years of protection (CYP) by method, attributed to a country and its organisation."""
    return _fact(spark, data_dir, "fact_cyp")


def fact_client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight client measures per year and country spelling."""
    return _fact(spark, data_dir, "fact_client_profile")


def fact_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted emergency responses with their three date keys."""
    return _fact(spark, data_dir, "fact_response")


def fact_response_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service counts for accepted responses by conformed service type."""
    return _fact(spark, data_dir, "fact_response_service")


def fact_response_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service counts for accepted responses by gender and service mode."""
    return _fact(spark, data_dir, "fact_response_gender")


def fact_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per source training record."""
    return _fact(spark, data_dir, "fact_training")
