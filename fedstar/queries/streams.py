"""Queries that run a streaming job until all available input is processed, then return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from fedstar.queries.loads import identities
from fedstar.sources.arrivals import read_input_stream
from fedstar.sources.scratch import new_scratch_path
from fedstar.sources.store import TableStore
from fedstar.streaming import registry, screening, totals
from fedstar.streaming.feeds import run_available_now


def stream_budget_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running budget totals per organisation, year and expense category."""
    output_dir = new_scratch_path(spark)
    run_available_now(
        totals.budget_totals(
            read_input_stream(spark, data_dir, "raw_budget_expense"), output_dir
        )
    )
    return totals.read_budget_totals(TableStore.open(spark, output_dir))


def stream_load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the health feed's rows, invalid values and late reports per load date."""
    output_dir = new_scratch_path(spark)
    run_available_now(
        totals.load_activity(
            read_input_stream(spark, data_dir, "raw_dhis_values"), output_dir
        )
    )
    return totals.read_load_activity(TableStore.open(spark, output_dir))


def stream_response_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and quarantined responses per load batch."""
    output_dir = new_scratch_path(spark)
    responses = read_input_stream(spark, data_dir, "raw_humanitarian_er")
    run_available_now(
        screening.response_screening(responses, identities(spark, data_dir), output_dir)
    )
    return screening.summarise_screening_outcomes(TableStore.open(spark, output_dir))


def stream_organisation_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's permanent ID and latest membership record."""
    output_dir = new_scratch_path(spark)
    run_available_now(
        registry.organisation_registry(
            read_input_stream(spark, data_dir, "raw_membership_details"), output_dir
        )
    )
    return registry.registered_organisations(TableStore.open(spark, output_dir))
