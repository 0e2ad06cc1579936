"""Resolve regions against a reference list that sources cannot extend, and assign one region per country."""

from pyspark.sql import DataFrame

from fedstar.config import Settings
from fedstar.functions.literals import string_array
from fedstar.operators.grouping import first_per_key, aggregate_by
from fedstar.operators.joins import skew_aware_join, lookup
from fedstar.sources.extracts import ReferenceLists

ASSIGNMENT_GRAIN = (
    "iso_alpha3",
    "observed_source",
    "observed_region_code",
    "country_name_display",
)


def _with_region_name(df: DataFrame, lists: ReferenceLists) -> DataFrame:
    names_df = lists.table("region").selectExpr(
        "entry_key AS canonical_region_code", "region_name AS canonical_region_name"
    )
    return lookup(df, names_df, ["canonical_region_code"])


def resolve_regions(occurrences_df: DataFrame, lists: ReferenceLists) -> DataFrame:
    """Map each source's region codes to regions in the reference list.

    Health files whose names have no region code prefix are reported as a single row with a null code.
    """
    source_codes_df = occurrences_df.where(
        "raw_region_code IS NOT NULL OR source_system = 'DHIS'"
    ).selectExpr(
        "source_system", "raw_region_code", "region_code AS canonical_region_code"
    )
    return _with_region_name(source_codes_df.distinct(), lists).selectExpr(
        "source_system",
        "raw_region_code",
        "canonical_region_code",
        "canonical_region_name",
        """CASE WHEN canonical_region_code IS NULL THEN 'NONE'
                WHEN canonical_region_code = raw_region_code THEN 'EXACT'
                ELSE 'NORMALIZED_STRIP_O' END AS match_method""",
        "IF(canonical_region_code IS NULL, 'NEEDS_REVIEW', 'CONFIRMED') AS match_status",
    )


def _get_region_observations(
    occurrences_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    observations_df = occurrences_df.where("region_code IS NOT NULL").selectExpr(
        "normalized_key",
        "source_system AS observed_source",
        "region_code AS observed_region_code",
        "row_count",
    )
    resolved_countries_df = countries_df.where("iso_alpha3 IS NOT NULL").selectExpr(
        "normalized_key", "iso_alpha3", "country_name_display"
    )
    return lookup(observations_df, resolved_countries_df, ["normalized_key"], "inner")


def canonical_regions(
    occurrences_df: DataFrame, countries_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return each country's canonical region: the most frequent one in its highest-precedence source."""
    counts_df = aggregate_by(
        _get_region_observations(occurrences_df, countries_df),
        ASSIGNMENT_GRAIN[:3],
        row_count="sum(row_count)",
    )
    source_rank_expr = f"array_position(array_append({string_array(settings.source_precedence)}, observed_source), observed_source)"
    return first_per_key(
        counts_df,
        ["iso_alpha3"],
        [source_rank_expr, "-row_count", "observed_region_code"],
    ).selectExpr(
        "iso_alpha3",
        "observed_region_code AS canonical_region_code",
        "observed_source AS canonical_source",
    )


def region_assignments(
    occurrences_df: DataFrame,
    countries_df: DataFrame,
    canonical_df: DataFrame,
    lists: ReferenceLists,
) -> DataFrame:
    """Return each source's country-to-region assignments, flagging conflicts with the canonical region."""
    observations_df = (
        _get_region_observations(occurrences_df, countries_df)
        .selectExpr(*ASSIGNMENT_GRAIN)
        .distinct()
    )
    joined_df = _with_region_name(
        skew_aware_join(observations_df, canonical_df, ["iso_alpha3"]), lists
    )
    is_conflicting = "observed_region_code != canonical_region_code"
    note_expr = """concat(observed_source, ' places this country in ', observed_region_code, ', but ',
                     canonical_source, ' decides for ', canonical_region_code, '.')"""
    return joined_df.selectExpr(
        *ASSIGNMENT_GRAIN,
        "canonical_region_code",
        "canonical_region_name",
        "canonical_source",
        f"{is_conflicting} AS is_conflicting",
        f"IF({is_conflicting}, 'NEEDS_REVIEW', 'CONFIRMED') AS assignment_status",
        f"IF({is_conflicting}, 'REJECT', 'CONFIRMED') AS severity",
        f"IF({is_conflicting}, {note_expr}, NULL) AS review_note",
    )
