"""Match a manually maintained list of map locations to organisations by name."""

from pyspark.sql import DataFrame

from fedstar.concurrency import run_concurrently
from fedstar.functions.cells import clean
from fedstar.operators.containment import find_containment_pairs
from fedstar.operators.grouping import first_per_key, nulls_last
from fedstar.operators.joins import skew_aware_join, broadcast_if_small
from fedstar.sources.scratch import pin

_LOCATION_COLUMNS = (
    "latitude",
    "longitude",
    "country_reference",
    "sample_location_city",
)


def match_locations(
    locations_df: DataFrame, dim_organisation_df: DataFrame
) -> DataFrame:
    """Match each distinct name to an association by substring in either direction, choosing the lowest `ma_key`."""
    cleaned_df = locations_df.selectExpr(
        f"{clean('ma_name_reference')} AS ma_name_reference", *_LOCATION_COLUMNS
    )
    cleaned_df = cleaned_df.where("ma_name_reference IS NOT NULL").selectExpr(
        "*", "lower(ma_name_reference) AS place"
    )
    associations_df = dim_organisation_df.where(
        "org_type = 'Member Association' AND affiliate_name IS NOT NULL"
    )
    associations_df = associations_df.selectExpr(
        "lower(affiliate_name) AS name", "ma_key", "ma_uin", "affiliate_name"
    )
    unique_names_df, unique_locations_df = run_concurrently(
        locations_df.sparkSession,
        lambda: pin(first_per_key(associations_df, ["name"], ["ma_key"])),
        lambda: pin(
            first_per_key(
                cleaned_df, ["ma_name_reference"], nulls_last(*_LOCATION_COLUMNS)
            )
        ),
    )
    pairs_df = find_containment_pairs(
        unique_locations_df.select("place").distinct(), unique_names_df.select("name")
    )
    matches_df = first_per_key(
        skew_aware_join(pairs_df, unique_names_df, ["name"], "inner"),
        ["place"],
        ["ma_key"],
    )
    return unique_locations_df.join(
        broadcast_if_small(matches_df), "place", "left"
    ).selectExpr(
        "ma_name_reference",
        "country_reference",
        "sample_location_city",
        "latitude",
        "longitude",
        "ma_key",
        "ma_uin",
        "affiliate_name AS matched_affiliate_name",
        "IF(ma_key IS NULL, 'NEEDS_REVIEW', 'MATCHED') AS match_status",
    )
