"""Budget and income reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fedstar.plans import budget_checks
from fedstar.plans.reports import finance
from fedstar.queries.loads import create_initial_load
from fedstar.sources.extracts import Extracts


def budget_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare budget with actual spending per year, organisation and focus area."""
    return finance.budget_variance(create_initial_load(spark, data_dir))


def budget_variance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare budget with actual spending per year, organisation and expense category."""
    return finance.budget_variance_by_category(create_initial_load(spark, data_dir))


def budget_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the metrics of both budget breakdowns at every level from organisation to global."""
    return finance.budget_drilldown(create_initial_load(spark, data_dir))


def commodity_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commodity budget utilisation."""
    return finance.commodity_execution(create_initial_load(spark, data_dir))


def commodity_execution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organisation-years by commodity budget utilisation, lowest first."""
    return finance.commodity_execution_ranking(create_initial_load(spark, data_dir))


def youth_budget_utilisation(
    spark: SparkSession,
    data_dir: str,
    country: str = "Velmora",
    years: Sequence[int] = (2024, 2025),
) -> DataFrame:
    """Return youth budget utilisation for one country's organisations."""
    return finance.youth_budget_utilisation(
        create_initial_load(spark, data_dir), country, years
    )


def lowest_budget_utilisation(
    spark: SparkSession, data_dir: str, year: int = 2024, count: int = 10
) -> DataFrame:
    """Return the organisations with the lowest budget utilisation in the given year."""
    return finance.lowest_budget_utilisation(
        create_initial_load(spark, data_dir), year, count
    )


def role_scoped_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisations each role can access, with their budget totals."""
    return finance.role_scoped_budget(create_initial_load(spark, data_dir))


def organisation_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's annual income by source."""
    return finance.organisation_income(create_initial_load(spark, data_dir))


def income_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up income metrics at every level from organisation to global."""
    return finance.income_drilldown(create_initial_load(spark, data_dir))


def self_sufficiency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank organisation-years by the share of income raised locally."""
    return finance.self_sufficiency_ranking(create_initial_load(spark, data_dir))


def budget_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects that do not reconcile between the two budget sheets."""
    return budget_checks.budget_split_check(Extracts(spark, data_dir))


def budget_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise budget lines with missing amounts per region and year."""
    load = create_initial_load(spark, data_dir)
    return budget_checks.budget_data_gaps(load.extracts, load.table("dim_organisation"))


def approx_project_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of projects and organisations per focus area."""
    return budget_checks.approx_project_counts(Extracts(spark, data_dir))


def approx_utilisation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of project budget utilisation per year and focus area."""
    return budget_checks.approx_utilisation_quantiles(Extracts(spark, data_dir))
