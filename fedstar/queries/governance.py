"""Data-quality findings, stewardship queues, reconciliation and run status."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fedstar.plans import exceptions, runs, stewardship, tracing
from fedstar.plans.reports import assurance
from fedstar.queries.loads import (
    REPORT_TIME,
    build_store_after_two_loads,
    create_initial_load,
    identities,
    run_two_loads,
)
from fedstar.sources.extracts import Extracts

_HISTORY_TABLES = ("dim_country", "dim_organisation", "load_exceptions")


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every emergency response with its country and organisation, classified as accepted or rejected."""
    screened_df = create_initial_load(spark, data_dir).screened_responses()
    return screened_df.selectExpr(
        "response_key",
        "iso_alpha3 AS country_iso3",
        "country_name_display",
        "observed_region_code",
        "canonical_region_code",
        "resolved_ma_key",
        "reject_rule",
        "IF(reject_rule IS NULL, 'CONFIRMED', 'REJECT') AS severity",
        "review_note",
    )


def identity_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings for unresolved countries, regions and locations, region conflicts and multi-country acronyms."""
    load = create_initial_load(spark, data_dir)
    return exceptions.identity_exceptions(load.identities, load.locations())


def budget_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings for negative or missing amounts at the grain of the budget facts."""
    return create_initial_load(spark, data_dir).budget_findings()


def response_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule violation for each emergency response."""
    return exceptions.response_exceptions(
        create_initial_load(spark, data_dir).screened_responses()
    )


def health_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings for countries with no organisation and CYP totals that do not reconcile."""
    load = create_initial_load(spark, data_dir)
    return exceptions.health_exceptions(load, load.identities)


def all_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data-quality findings from a single run."""
    return create_initial_load(spark, data_dir).findings()


def exception_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finding history after two runs, with first-seen and last-seen timestamps."""
    store = build_store_after_two_loads(spark, data_dir, *_HISTORY_TABLES)
    return store.read("load_exceptions")


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings still open after two runs, with their age."""
    return stewardship.review_queue(exception_history(spark, data_dir))


def conflict_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open finding with its required decision type, quarantined row count and any current decision."""
    store = build_store_after_two_loads(
        spark, data_dir, *_HISTORY_TABLES, "quarantine_rows", "current_decisions"
    )
    return stewardship.conflict_queue(
        *map(store.read, ["load_exceptions", "quarantine_rows", "current_decisions"])
    )


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table after two runs, with one snapshot per response rejected in either run."""
    store = build_store_after_two_loads(spark, data_dir, "quarantine_rows")
    return store.read("quarantine_rows")


def steward_release_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected responses the second run released, and the UIN each was loaded under."""
    tables = (
        "dim_country",
        "dim_organisation",
        "quarantine_rows",
        "rejected_responses",
        "fact_response",
    )
    previous_store, current_store = run_two_loads(
        spark, data_dir, lambda load: load.save(*tables)
    )
    return stewardship.get_release_outcomes(
        previous_store.read("rejected_responses"),
        *map(
            current_store.read,
            ["rejected_responses", "fact_response", "dim_organisation"],
        )
    )


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and loaded row counts per subject area, flagging whether each difference has a known cause."""
    return assurance.reconcile_summary(create_initial_load(spark, data_dir))


def reconcile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and loaded row counts per source file."""
    return assurance.reconcile_by_file(create_initial_load(spark, data_dir))


def trace_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each raw fact row: whether it is included in reports, any exclusion reason and whether it is a duplicate."""
    return tracing.trace_rows(identities(spark, data_dir))


def data_freshness(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the latest load time, size and age of each extract and fact table."""
    return assurance.data_freshness(create_initial_load(spark, data_dir), now)


def data_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest period covered by each subject area."""
    return assurance.data_as_of(create_initial_load(spark, data_dir))


def build_run_status(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return each logged warehouse build with its duration, outcome and age."""
    return runs.build_run_status(Extracts(spark, data_dir).read("run_steps"), now)


def ingestion_run_status(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return each logged ingestion run with its files, outcome, first error and age."""
    return runs.ingestion_run_status(Extracts(spark, data_dir).read("run_steps"), now)
