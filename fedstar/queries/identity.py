"""Entity resolution of free text to countries, regions and organisations, and candidate matches for data stewards."""

from pyspark.sql import DataFrame, SparkSession

from fedstar.concurrency import run_concurrently
from fedstar.plans import staging
from fedstar.plans.identity import decisions, duplicates
from fedstar.plans.identity.countries import find_country_candidates
from fedstar.queries.loads import create_initial_load, identities, write_and_read_table
from fedstar.sources.extracts import Extracts


def current_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current steward decision for each country spelling or acronym."""
    return decisions.current_decisions(
        Extracts(spark, data_dir).read("resolution_decisions")
    )


def fuzzy_country_candidates(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the closest reference countries for each spelling not resolved by a decision, override or name match."""
    resolver = identities(spark, data_dir)
    return find_country_candidates(
        *run_concurrently(spark, resolver.places, resolver.decisions),
        resolver.extracts.lists(),
        count
    )


def resolve_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored country lookup: every spelling with its country code and match method."""
    return write_and_read_table(spark, data_dir, "country_lookup")


def resolve_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source's region codes to the reference list of regions."""
    return identities(spark, data_dir).regions()


def assign_country_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored country-region bridge: each country's canonical region and whether each source agrees."""
    return write_and_read_table(spark, data_dir, "bridge_country_region").drop(
        "country_key"
    )


def plan_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record and home country of each organisation that files a business plan."""
    return identities(spark, data_dir).plans()


def link_acronyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each acronym in the field reports to a business plan by exact or fuzzy match."""
    return (
        identities(spark, data_dir)
        .aliases()
        .drop("is_decided", "decided_home", "is_rejected")
    )


def resolve_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored organisation lookup: one identity per organisation across all sources, accepted or rejected."""
    return write_and_read_table(spark, data_dir, "organisation_lookup")


def country_to_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisation that each country's health reports are attributed to, and the number of candidates."""
    return identities(spark, data_dir).credited_organisations()


def match_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reference location with the organisation matched by name, if any."""
    return create_initial_load(spark, data_dir).locations()


def duplicate_organisation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entity numbers that share an acronym or contact address and may be duplicate organisations."""
    return duplicates.cluster_organisations(
        staging.MEMBERSHIP.staged(Extracts(spark, data_dir))
    )


def unresolved_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unresolved country spellings by string similarity."""
    resolver = identities(spark, data_dir)
    return duplicates.cluster_unresolved_spellings(
        resolver.countries(), resolver.settings
    )


def approx_acronym_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all fuzzy matches between unrecognised acronyms and plan acronyms without an all-pairs comparison."""
    resolver = identities(spark, data_dir)
    return duplicates.find_acronym_candidates(
        *run_concurrently(spark, resolver.acronyms, resolver.records), resolver.settings
    )
