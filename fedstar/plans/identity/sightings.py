"""Collect the distinct country, region and organisation values that occur in the sources.

All matching runs on these small results, so its cost scales with the number of spellings rather than rows.
Values are cleaned after grouping, once per spelling, so the results may contain duplicate rows.
"""

from pyspark.sql import DataFrame

from fedstar.config import Settings
from fedstar.functions.cells import clean, match_key
from fedstar.functions.literals import literal
from fedstar.operators.grouping import aggregate_by, union_all
from fedstar.operators.joins import lookup
from fedstar.sources.extracts import Extracts

_FIELD_REPORT_TABLES = {
    "HUMANITARIAN": "raw_humanitarian_er",
    "TRAINING": "raw_humanitarian_training",
}


def count_place_occurrences(extracts: Extracts, settings: Settings) -> DataFrame:
    """Count rows by source, country spelling and region in a single pass over four tables.

    `source_tag` is `source_system` with the sheet name appended for the health feed. That feed has no region column,
    so its file name prefix is used instead. Only a prefix up to the length of the longest region code can match, so
    files sharing that prefix are counted together and the result does not grow with the number of files.
    """
    max_code_length = (
        extracts.lists().table("region").selectExpr("max(length(entry_key))").first()[0]
        or 0
    )
    file_prefix_expr = f"left(source_file, {max_code_length})"

    def read_occurrences(
        tag_expr: str, table: str, country_col: str, region_expr: str = "region"
    ) -> DataFrame:
        return extracts.read(table).selectExpr(
            f"{tag_expr} AS source_tag",
            f"{country_col} AS country",
            f"{region_expr} AS region",
        )

    occurrences_df = union_all(
        [
            read_occurrences("'BP'", "raw_membership_details", "country_of_operation"),
            *(
                read_occurrences(literal(system), table, "country")
                for system, table in _FIELD_REPORT_TABLES.items()
            ),
            read_occurrences(
                "'DHIS_' || source_sheet",
                "raw_dhis_values",
                "country_name",
                file_prefix_expr,
            ),
        ]
    )
    return _with_listed_region(
        aggregate_by(occurrences_df, occurrences_df.columns, row_count="count(*)"),
        extracts,
        settings,
    ).selectExpr(
        "substring_index(source_tag, '_', 1) AS source_system",
        "source_tag",
        f"{clean('country')} AS spelling",
        f"{match_key('country')} AS normalized_key",
        f"IF(source_system = 'DHIS', region_code, {match_key('region')}) AS raw_region_code",
        "region_code",
        "row_count",
    )


def _with_listed_region(
    counts_df: DataFrame, extracts: Extracts, settings: Settings
) -> DataFrame:
    """Add `region_code`, the first candidate for each raw region value that is in the reference list.

    Codes are tried as is, then with trailing suffix letters stripped. File names use the longest matching prefix.
    """
    code_expr = match_key("region")
    candidates_expr = f"""IF(startswith(source_tag, 'DHIS_'),
                      transform(sequence(length(upper(region)), 0), n -> left(upper(region), n)),
                      array({code_expr}, trim(TRAILING {literal(settings.region_suffix)} FROM {code_expr})))"""
    reference_df = (
        extracts.lists().table("region").selectExpr("entry_key AS reading", "entry_key")
    )
    candidates_df = lookup(
        counts_df.selectExpr("*", f"posexplode({candidates_expr}) AS (rank, reading)"),
        reference_df,
        ["reading"],
    )
    return aggregate_by(
        candidates_df,
        counts_df.columns,
        region_code="min_by(entry_key, IF(entry_key IS NULL, NULL, rank))",
    )


def get_acronym_occurrences(extracts: Extracts) -> DataFrame:
    """Return the combinations of acronym and country spelling found in the response and training extracts."""
    occurrences_df = union_all(
        extracts.read(table).selectExpr(
            f"{literal(system)} AS source_system", "member_association", "country"
        )
        for system, table in _FIELD_REPORT_TABLES.items()
    )
    return occurrences_df.distinct().selectExpr(
        "source_system",
        f"{match_key('member_association')} AS ma_acronym",
        f"{match_key('country')} AS normalized_key",
    )
