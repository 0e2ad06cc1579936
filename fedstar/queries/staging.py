"""Staging queries that clean and cast the raw extracts. Invalid values become null, and no rows are dropped."""

from pyspark.sql import DataFrame, SparkSession

from fedstar.plans import staging
from fedstar.queries.loads import create_initial_load
from fedstar.sources.extracts import Extracts


def stage_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage yearly membership records, splitting each entity code into acronym and number."""
    return staging.MEMBERSHIP.staged(Extracts(spark, data_dir))


def stage_budget_focus_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage budget lines by project and focus area."""
    return staging.BUDGET_FOCUS_AREA.staged(Extracts(spark, data_dir))


def stage_budget_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage budget lines by project and expense category."""
    return staging.BUDGET_EXPENSE.staged(Extracts(spark, data_dir))


def stage_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage income per organisation and year."""
    return staging.INCOME.staged(Extracts(spark, data_dir))


def stage_health_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the service, protection and client sheets of the health feed."""
    return staging.stage(
        "raw_dhis_values", Extracts(spark, data_dir).read("raw_dhis_values")
    )


def stage_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage emergency responses with all forty business columns."""
    return staging.RESPONSES.staged(Extracts(spark, data_dir))


def stage_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage training records."""
    return staging.TRAINING.staged(Extracts(spark, data_dir))


def not_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations for each of the fourteen not-null checks."""
    return staging.not_null_report(
        create_initial_load(spark, data_dir).table("extract_profile")
    )
