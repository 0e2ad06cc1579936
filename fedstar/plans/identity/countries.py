"""Resolve country spellings to ISO alpha-3 codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fedstar.config import Settings
from fedstar.functions.cells import clean, match_key
from fedstar.operators.fuzzy import repartition_for_scoring, add_closest_entries
from fedstar.operators.grouping import aggregate_by, union_all
from fedstar.operators.joins import lookup
from fedstar.plans.identity.decisions import COUNTRY_DECISION
from fedstar.sources.extracts import ReferenceLists


def _resolve_exact_matches(
    occurrences_df: DataFrame, decisions_df: DataFrame, lists: ReferenceLists
) -> DataFrame:
    """Return each distinct spelling with its match (`answer`) from a decision, override or reference name, if any.

    Spellings and candidate matches are combined in a single aggregation, where the lowest tier takes precedence.
    """

    def build_candidates(
        df, tier, method, key_expr, code_expr, display_expr="CAST(NULL AS STRING)"
    ):
        fields = f"{tier} AS tier, entry_key, '{method}' AS method, {code_expr} AS code, {display_expr} AS display"
        return df.selectExpr(
            f"{key_expr} AS normalized_key", f"struct({fields}) AS answer"
        )

    manual_df = decisions_df.where(f"decision_type = '{COUNTRY_DECISION}'").selectExpr(
        "*", "decision_id AS entry_key"
    )
    names_df = lists.table("country").selectExpr(
        "entry_key",
        "explode(array(country_name_iso_official, country_name_common)) AS name",
    )
    overrides_df = lists.table("override")
    combined_df = union_all(
        [
            occurrences_df.where("normalized_key IS NOT NULL").selectExpr(
                "normalized_key", "spelling", "source_tag"
            ),
            build_candidates(
                manual_df, 1, "HUMAN_DECISION", "normalized_key", "resolved_value"
            ),
            build_candidates(
                overrides_df,
                2,
                "OVERRIDE",
                match_key("entry_key"),
                "iso_alpha3",
                "country_name_display",
            ),
            build_candidates(names_df, 3, "EXACT", match_key("name"), "entry_key"),
        ]
    )
    spellings_df = aggregate_by(
        combined_df,
        ["normalized_key"],
        raw_country_string="min(spelling)",
        source_systems="array_join(sort_array(collect_set(source_tag)), ',')",
        answer="min(answer)",
    )
    return repartition_for_scoring(
        spellings_df.where("raw_country_string IS NOT NULL"), "normalized_key"
    )


def _with_closest_countries(
    spellings_df: DataFrame, lists: ReferenceLists, top_n: int
) -> DataFrame:
    """Add the `closest` countries for each unmatched spelling, scored against official and common names."""
    name_expr = f"explode(array({clean('country_name_iso_official')}, {clean('country_name_common')})) AS name"
    names_df = (
        lists.table("country").selectExpr("entry_key AS entry", name_expr).dropna()
    )
    return add_closest_entries(
        spellings_df, "IF(answer IS NULL, normalized_key, NULL)", names_df, top_n
    )


def resolve_countries(
    occurrences_df: DataFrame,
    decisions_df: DataFrame,
    lists: ReferenceLists,
    settings: Settings,
) -> DataFrame:
    """Return one row per spelling, resolved to a code by steward decision, override, exact name or fuzzy match.

    Methods apply in that order, so valid but similar names, such as those of two neighbouring countries, are
    never fuzzy matched. Unmatched spellings keep a null code and are flagged for review.
    """
    meets_threshold = f"closest.score >= {settings.match_threshold}"
    matched_df = (
        _with_closest_countries(
            _resolve_exact_matches(occurrences_df, decisions_df, lists), lists, 1
        )
        .withColumn("closest", F.get("closest", 0))
        .selectExpr(
            "*",
            f"IF({meets_threshold}, closest.entry, answer.code) AS iso_alpha3",
            f"coalesce(answer.method, IF({meets_threshold}, 'FUZZY', 'NONE')) AS match_method",
        )
    )
    reference_df = lists.table("country").selectExpr(
        "entry_key AS iso_alpha3",
        "coalesce(country_name_common, country_name_iso_official) AS listed_name",
    )
    return lookup(matched_df, reference_df, ["iso_alpha3"]).selectExpr(
        "normalized_key",
        "raw_country_string",
        "source_systems",
        "iso_alpha3",
        "coalesce(answer.display, listed_name, raw_country_string) AS country_name_display",
        "match_method",
        "closest.score AS match_confidence",
        "IF(match_method = 'NONE', 'NEEDS_REVIEW', 'CONFIRMED') AS match_status",
    )


def find_country_candidates(
    occurrences_df: DataFrame,
    decisions_df: DataFrame,
    lists: ReferenceLists,
    top_n: int,
) -> DataFrame:
    """Return the `top_n` closest countries for each spelling that needs fuzzy matching, with no score threshold."""
    return (
        _with_closest_countries(
            _resolve_exact_matches(occurrences_df, decisions_df, lists), lists, top_n
        )
        .selectExpr("normalized_key", "posexplode(closest)")
        .selectExpr(
            "normalized_key",
            "pos + 1 AS candidate_rank",
            "col.entry AS iso_alpha3",
            "col.score",
        )
    )
