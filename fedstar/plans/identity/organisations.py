"""Resolve each organisation to a single identity across business plans and field reports.

Business plans identify an organisation by its entity number. Field reports provide only an acronym, which is
matched to a plan where possible and otherwise treated as a separate organisation.
"""

from pyspark.sql import DataFrame

from fedstar.config import Settings
from fedstar.functions.cells import match_key
from fedstar.functions.literals import literal, create_literal_df
from fedstar.operators.fuzzy import find_similar_pairs
from fedstar.operators.grouping import (
    first_per_key,
    last_per_key,
    aggregate_by,
    union_all,
)
from fedstar.operators.joins import broadcast_if_small, lookup
from fedstar.plans.identity.decisions import HOME_DECISION

# Sort order for membership records. The last record per organisation is the current one.
RECORD_ORDER = (
    "reporting_year",
    "load_ts",
    "source_file",
    "source_sheet",
    "source_row_number",
)

_PLAN_COLUMNS = (
    "entity_code_num",
    "ma_acronym",
    "affiliate_name",
    "organisation_name_en",
    "primary_contact",
    "contact_email",
    "reporting_year",
)


def get_latest_records(membership_df: DataFrame) -> DataFrame:
    """Return the latest membership record per entity number. Nulls are not filled from older records."""
    columns = dict.fromkeys([*_PLAN_COLUMNS, "country_of_operation", *RECORD_ORDER])
    records_df = membership_df.where("entity_code_num IS NOT NULL").selectExpr(*columns)
    latest_df = last_per_key(records_df, ["entity_code_num"], RECORD_ORDER)
    return latest_df.selectExpr(
        *_PLAN_COLUMNS, f"{match_key('country_of_operation')} AS normalized_key"
    )


def plan_organisations(records_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Add the home country code to the current membership records."""
    home_countries_df = countries_df.selectExpr(
        "normalized_key", "iso_alpha3 AS home_country_iso3"
    )
    return lookup(records_df, home_countries_df, ["normalized_key"]).drop(
        "normalized_key"
    )


def country_to_organisation(plans_df: DataFrame) -> DataFrame:
    """Attribute each country's health reports to its organisation with the lexicographically lowest entity number."""
    return aggregate_by(
        plans_df.where("home_country_iso3 IS NOT NULL"),
        ["home_country_iso3"],
        resolved_ma_key="min(entity_code_num)",
        organisation_count="count(*)",
        is_ambiguous="count(*) > 1",
    )


def _filter_field_acronyms(occurrences_df: DataFrame, settings: Settings) -> DataFrame:
    return occurrences_df.where(
        f"ma_acronym != {literal(settings.secretariat_acronym)}"
    )


def find_similar_acronyms(
    occurrences_df: DataFrame,
    records_df: DataFrame,
    settings: Settings,
    is_exact: bool = True,
) -> DataFrame:
    """Find similar plan acronyms for each field acronym with no exact match. May return duplicate pairs.

    A plan acronym shared by several organisations is compared once and returned with their lowest
    entity number as `first_entity`.
    """
    field_df = _filter_field_acronyms(occurrences_df, settings).selectExpr("ma_acronym")
    plans_df = records_df.where("ma_acronym IS NOT NULL").selectExpr(
        "ma_acronym", "entity_code_num"
    )
    acronyms_df = aggregate_by(
        union_all([field_df, plans_df]),
        ["ma_acronym"],
        first_entity="min(entity_code_num)",
    )
    return find_similar_pairs(
        acronyms_df.where("first_entity IS NULL").drop("first_entity"),
        acronyms_df.where("first_entity IS NOT NULL").toDF(
            "plan_acronym", "first_entity"
        ),
        "ma_acronym",
        "plan_acronym",
        settings.match_threshold,
        is_exact,
    )


def find_best_acronym_matches(
    occurrences_df: DataFrame,
    records_df: DataFrame,
    decisions_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return the best plan match (`link`) and steward decision (`ruling`) per acronym, including unused acronyms.

    Match precedence is exact acronym, then entity number, then the most similar acronym.
    """

    def build_candidates(
        df: DataFrame,
        acronym_col: str,
        tier: int,
        entity_col: str,
        score_expr: str = "CAST(NULL AS INT)",
    ) -> DataFrame:
        link_expr = (
            f"struct({tier} AS tier, -{score_expr} AS distance, {entity_col} AS entity)"
        )
        return df.selectExpr(f"{acronym_col} AS ma_acronym", f"{link_expr} AS link")

    home_decisions_df = decisions_df.where(f"decision_type = '{HOME_DECISION}'")
    candidates_df = union_all(
        [
            build_candidates(
                records_df.where("ma_acronym IS NOT NULL"),
                "ma_acronym",
                1,
                "entity_code_num",
            ),
            build_candidates(records_df, "entity_code_num", 2, "entity_code_num"),
            build_candidates(
                find_similar_acronyms(occurrences_df, records_df, settings),
                "ma_acronym",
                3,
                "first_entity",
                "score",
            ),
            home_decisions_df.selectExpr(
                "normalized_key AS ma_acronym",
                "struct(resolved_value AS home) AS ruling",
            ),
        ]
    )
    return aggregate_by(
        candidates_df, ["ma_acronym"], link="min(link)", ruling="min(ruling)"
    )


def link_acronyms(
    occurrences_df: DataFrame,
    matches_df: DataFrame,
    countries_df: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return one row per field acronym with its resolved organisation, sources, countries and match result.

    An unmatched acronym that occurs in several countries may refer to different organisations, so it is
    flagged `is_rejected` until a steward assigns its home country.
    """
    codes_df = countries_df.selectExpr("normalized_key", "iso_alpha3")
    combined_df = union_all(
        [
            lookup(
                _filter_field_acronyms(occurrences_df, settings),
                codes_df,
                ["normalized_key"],
            ),
            matches_df,
        ]
    )
    acronyms_df = aggregate_by(
        combined_df,
        ["ma_acronym"],
        link="min(link)",
        ruling="min(ruling)",
        sources="sort_array(collect_set(source_system))",
        codes="sort_array(collect_set(iso_alpha3))",
    )
    return acronyms_df.where("size(sources) > 0").selectExpr(
        "ma_acronym",
        "coalesce(link.entity, ma_acronym) AS resolved_ma_key",
        "CASE WHEN link IS NULL THEN 'NONE' WHEN link.tier = 3 THEN 'FUZZY' ELSE 'DETERMINISTIC' END AS match_method",
        "-link.distance AS match_confidence",
        "array_join(sources, ',') AS source_systems",
        "CAST(size(codes) AS BIGINT) AS country_count",
        "IF(size(codes) > 0, array_join(codes, ', '), NULL) AS countries_seen",
        "ruling IS NOT NULL AS is_decided",
        "ruling.home AS decided_home",
        "link IS NULL AND ruling IS NULL AND size(codes) > 1 AS is_rejected",
    )


def resolve_organisations(
    plans_df: DataFrame, aliases_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per organisation: those with a business plan, those with only an acronym, and the secretariat."""
    organisations_df = union_all(
        [
            _build_plan_organisations(plans_df, aliases_df),
            _build_field_only_organisations(aliases_df),
            _build_secretariat_row(plans_df, settings),
        ]
    )
    return organisations_df.selectExpr(
        "resolved_ma_key",
        "entity_code_num",
        "ma_acronym",
        "affiliate_name",
        "organisation_name_en",
        "home_country_iso3",
        "coalesce(org_type, 'Member Association') AS org_type",
        "entity_code_num IS NOT NULL AS has_business_plan",
        "source_systems",
        "match_method",
        "match_confidence",
        "IF(is_rejected, 'NEEDS_REVIEW', 'CONFIRMED') AS match_status",
        "IF(is_rejected, 'REJECT', 'CONFIRMED') AS severity",
        """IF(is_rejected, 'Seen in ' || home_country_iso3 || '; a steward must name its home country.', NULL)
           AS review_note""",
    )


def _build_plan_organisations(plans_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    records_df = plans_df.selectExpr(
        "entity_code_num AS resolved_ma_key",
        "struct(*) AS record",
        "'BP' AS source_systems",
    )
    fuzzy_only = "every(match_method = 'FUZZY')"
    merged_df = aggregate_by(
        union_all([records_df, aliases_df.where("match_method != 'NONE'")]),
        ["resolved_ma_key"],
        record="max(record)",
        source_systems="array_join(sort_array(array_distinct(flatten(collect_set(split(source_systems, ','))))), ',')",
        match_method=f"IF({fuzzy_only}, 'FUZZY', 'DETERMINISTIC')",
        match_confidence=f"IF({fuzzy_only}, max(match_confidence), NULL)",
    )
    return merged_df.selectExpr("* EXCEPT (record)", "record.*")


def _build_field_only_organisations(aliases_df: DataFrame) -> DataFrame:
    return aliases_df.where("match_method = 'NONE'").selectExpr(
        "resolved_ma_key",
        "ma_acronym",
        "coalesce(decided_home, countries_seen) AS home_country_iso3",
        "source_systems",
        "IF(is_decided, 'HUMAN_DECISION', 'NONE') AS match_method",
        "is_rejected",
    )


def _build_secretariat_row(df: DataFrame, settings: Settings) -> DataFrame:
    row = {
        "resolved_ma_key": settings.secretariat_acronym,
        "ma_acronym": settings.secretariat_acronym,
        "affiliate_name": settings.secretariat_name,
        "org_type": "Secretariat",
        "source_systems": "TRAINING",
        "match_method": "MANUAL",
    }
    return create_literal_df(
        df.sparkSession, [row.values()], **dict.fromkeys(row, "STRING")
    )


def get_source_keys(organisations_df: DataFrame, aliases_df: DataFrame) -> DataFrame:
    """Return each accepted organisation's natural key per source system, preferring exactly matched acronyms."""
    source_expr = "explode(split(source_systems, ',')) AS source_system"
    join_keys = ["resolved_ma_key", "source_system"]
    source_aliases_df = aliases_df.selectExpr(
        "resolved_ma_key",
        source_expr,
        "ma_acronym AS alias",
        "match_method AS linked_by",
    )
    preferred_aliases_df = first_per_key(
        source_aliases_df, join_keys, ["linked_by != 'DETERMINISTIC'", "alias"]
    )
    accepted_df = organisations_df.where("severity != 'REJECT'").selectExpr(
        "*", source_expr
    )
    return accepted_df.join(
        broadcast_if_small(preferred_aliases_df), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "coalesce(alias, resolved_ma_key) AS source_natural_key",
        "match_method",
        "match_confidence",
        "match_status",
    )
