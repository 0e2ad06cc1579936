"""Queries that write and read back dimension and bridge tables, after an initial or an incremental load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fedstar.concurrency import run_concurrently
from fedstar.functions.literals import literal
from fedstar.operators.grouping import union_all
from fedstar.plans import dimensions
from fedstar.plans.identity.resolution import Identities
from fedstar.plans.reports import federation, humanitarian
from fedstar.queries.loads import (
    EARLIER_RUN,
    build_store_after_two_loads,
    create_initial_load,
    run_two_loads,
    write_and_read_table,
)


def _union_dimension_members(
    spark: SparkSession,
    data_dir: str,
    dimension_specs: Sequence[dimensions.Dimension],
    column_renames: dict[str, str],
) -> DataFrame:
    """Write the dimensions and union their members, using common column names for keys and names."""
    store = create_initial_load(spark, data_dir).save(
        *(dimension.table for dimension in dimension_specs)
    )
    return union_all(
        store.read(dimension.table)
        .withColumnsRenamed(
            {
                dimension.key: "member_key",
                dimension.natural_key[0]: "member_name",
                **column_renames,
            }
        )
        .selectExpr(f"{literal(dimension.table)} AS dimension_name", "*")
        for dimension in dimension_specs
    )


def reference_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the six static reference dimensions."""
    description_renames = dict.fromkeys(
        ["region_name", "service_group", "method_category"], "description"
    )
    return _union_dimension_members(
        spark, data_dir, dimensions.CLOSED_DIMENSIONS, description_renames
    )


def observed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus areas, expense categories, disasters and funding streams found in the data."""
    dimension_specs = [
        dimensions.FOCUS_AREA,
        dimensions.EXPENSE_CATEGORY,
        dimensions.DISASTER,
        dimensions.FUNDING,
    ]
    parent_renames = dict.fromkeys(
        ["strategic_priority_name", "disaster_category"], "parent_name"
    )
    return _union_dimension_members(spark, data_dir, dimension_specs, parent_renames)


def dim_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every project name, with consecutive surrogate keys assigned in name order."""
    return write_and_read_table(spark, data_dir, "dim_project")


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries and placeholders for unresolved spellings, with their regions."""
    return write_and_read_table(spark, data_dir, "dim_country").drop("first_loaded_at")


def dim_country_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country dimension after two runs, with the run that inserted each row."""
    _, store = run_two_loads(
        spark,
        data_dir,
        lambda load: load.save("dim_country"),
        needs=[Identities.canonical_regions],
    )
    first_run_expr = (
        f"IF(first_loaded_at = {literal(EARLIER_RUN.at)}, 1, 2) AS first_run"
    )
    return store.read("dim_country").selectExpr(
        "* EXCEPT (first_loaded_at)", first_run_expr
    )


def dim_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted organisations with their surrogate key, permanent identifier (UIN), home country and region."""
    organisations_df = write_and_read_table(spark, data_dir, "dim_organisation")
    return organisations_df.drop(
        "display_name", "scd_valid_from", "scd_valid_to", "scd_is_current"
    )


def dim_organisation_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisation dimension after two runs. New members get the next IDs; existing IDs are unchanged."""
    store = build_store_after_two_loads(
        spark, data_dir, "dim_country", "dim_organisation"
    )
    return store.read("dim_organisation").selectExpr(
        "ma_key",
        "resolved_ma_key",
        "ma_uin",
        "org_type",
        "entity_code_num",
        "ma_acronym",
        "affiliate_name",
        "home_country_key",
        "has_business_plan",
        "source_systems",
        "match_method",
        "scd_valid_from",
        "scd_valid_to",
        "scd_is_current",
    )


def source_map_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organisation-to-source bridge after two runs, with each mapping's first-seen date."""
    store = build_store_after_two_loads(
        spark, data_dir, "dim_country", "dim_organisation", "bridge_source_map"
    )
    return store.read("bridge_source_map")


def uin_traceability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's identifier in each source system."""
    return federation.uin_traceability(create_initial_load(spark, data_dir))


def dim_service_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one headquarters service point per association, with coordinates where a location matches."""
    return write_and_read_table(spark, data_dir, "dim_service_point")


def response_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored date dimension with the responses started, ended or reported on each day."""
    load = create_initial_load(spark, data_dir)
    store, responses_df = run_concurrently(
        spark, lambda: load.save("dim_date"), lambda: load.fact_rows("fact_response")
    )
    return humanitarian.response_calendar(store.read("dim_date"), responses_df)


def user_access_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user access grants with scopes resolved to keys. Grants with an unmatched scope are deactivated."""
    return write_and_read_table(spark, data_dir, "user_access")
