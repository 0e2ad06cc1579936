"""Resolve the organisation and location of emergency responses and validate them before loading."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fedstar.concurrency import run_concurrently
from fedstar.config import Settings
from fedstar.functions.cells import match_key
from fedstar.functions.literals import case_when, literal
from fedstar.operators.joins import skew_aware_join, compute_salt_factors
from fedstar.plans.identity.resolution import Identities

RESPONSE_SUBJECT = "'response_key=' || response_key"

_IDENTITY_COLUMNS = (
    "resolved_ma_key",
    "is_rejected",
    "iso_alpha3",
    "country_name_display",
    "canonical_region_code",
    "observed_region_code",
)


@dataclass(frozen=True)
class Rule:
    """A validation rule for a classified response. The fields after `note` are SQL expressions over its columns.

    Attributes:
        code: The rule's identifier in findings and in `Settings.blocking_rules`.
        note: The message shown to the data steward.
        broken: Whether the response violates the rule.
        reported: Whether the violation is reported as a separate finding.
        detail: The finding's detail message.
        cause: The root cause to investigate, used to group quarantined rows.
    """

    code: str
    note: str
    broken: str
    reported: str
    detail: str
    cause: str


def _identity_rule(code: str, description: str, broken: str, cause: str) -> Rule:
    """Build a rule that reports only the responses it rejects, since the identity issue already has its own finding."""
    note = f"{code}: {description}"
    return Rule(
        code, note, broken, f"reject_rule = {literal(code)}", literal(note), cause
    )


def _value_rule(code: str, description: str, broken: str, detail: str) -> Rule:
    return Rule(
        code, f"{code}: {description}", broken, broken, detail, RESPONSE_SUBJECT
    )


RULES = (
    _identity_rule(
        "RG-02",
        "region conflict for this country/source",
        broken="observed_region_code != canonical_region_code",
        cause="country_name_display",
    ),
    _identity_rule(
        "MA-02",
        "member association flagged multi-country",
        broken="is_rejected",
        cause="resolved_ma_key",
    ),
    _value_rule(
        "HU-03",
        "more people reached than were affected",
        broken="actual_people_reached > est_people_affected_alert",
        detail="""concat('actual_people_reached=', actual_people_reached,
                         ' > est_people_affected_alert=', est_people_affected_alert)""",
    ),
    _value_rule(
        "HU-04",
        "the response ends before it starts",
        broken="end_date < start_date",
        detail="concat('start=', start_date, ' end=', end_date)",
    ),
    _value_rule(
        "HU-05",
        "the country or the organisation is unknown",
        broken="iso_alpha3 IS NULL OR resolved_ma_key IS NULL",
        detail="""concat('country_iso3=', coalesce(iso_alpha3, 'NULL'),
                         ' resolved_ma_key=', coalesce(resolved_ma_key, 'NULL'))""",
    ),
)


def _get_rules(codes: tuple[str, ...]) -> list[Rule]:
    rules_by_code = {rule.code: rule for rule in RULES}
    if unknown := set(codes) - set(rules_by_code):
        raise ValueError(
            f"Only {', '.join(rules_by_code)} can block a response, not {', '.join(sorted(unknown))}."
        )
    return [rules_by_code[code] for code in codes]


def response_key(settings: Settings) -> str:
    """Return SQL for a response key that is stable across runs: the row number, or the file, sheet and row number."""
    if settings.one_response_register:
        return "source_row_number"
    return "to_json(array(source_file, source_sheet, string(source_row_number)))"


def classify_responses(staged_df: DataFrame, identities: Identities) -> DataFrame:
    """Add resolved identities and `reject_rule` (null if accepted) to every staged response.

    A region conflict rejects only the row with the wrong region, not the country's other responses.
    """
    return with_verdicts(with_identities(staged_df, identities), identities.settings)


def with_identities(responses_df: DataFrame, identities: Identities) -> DataFrame:
    """Add the resolved organisation, country and observed region to raw or staged responses."""
    organisations_df, countries_df = run_concurrently(
        identities.spark, identities.acronym_organisations, identities.spelling_places
    )
    join_keys = {
        "field_acronym": match_key("member_association"),
        "normalized_key": match_key("country"),
        "region_as_typed": match_key("region"),
        "region_stripped": f"trim(TRAILING {literal(identities.settings.region_suffix)} FROM {match_key('region')})",
    }
    regions_df = identities.listed_regions()
    lookup_dfs = (
        organisations_df,
        countries_df,
        regions_df.toDF("region_as_typed", "exact"),
        regions_df.toDF("region_stripped", "near"),
    )
    df = responses_df.selectExpr(
        "*", *(f"{sql} AS {key}" for key, sql in join_keys.items())
    )
    for key, lookup_df, salt_factor in zip(
        join_keys,
        lookup_dfs,
        compute_salt_factors(df, ([key] for key in join_keys)),
        strict=True,
    ):
        df = skew_aware_join(df, lookup_df, [key], fan_out=salt_factor)
    return df.selectExpr("*", "coalesce(exact, near) AS observed_region_code").drop(
        *join_keys, "exact", "near"
    )


def with_verdicts(resolved_df: DataFrame, settings: Settings) -> DataFrame:
    """Add the response key and the first violated blocking rule to staged responses with resolved identities."""
    blocking_rules = _get_rules(settings.blocking_rules)
    keyed_df = resolved_df.selectExpr(
        f"{response_key(settings)} AS response_key",
        f"* EXCEPT ({', '.join(_IDENTITY_COLUMNS)})",
        "sub_category AS disaster_sub_category",
        "disasters_category AS disaster_category",
        "funding AS funding_name",
        *_IDENTITY_COLUMNS,
    )
    return keyed_df.selectExpr(
        "*",
        f"{case_when({rule.broken: literal(rule.code) for rule in blocking_rules})} AS reject_rule",
        f"{case_when({rule.broken: literal(rule.note) for rule in blocking_rules})} AS review_note",
        f"{case_when({rule.broken: rule.cause for rule in blocking_rules})} AS reject_cause",
    )


def rejected_responses(classified_df: DataFrame) -> DataFrame:
    """Return the key, source file, rule and cause of each rejected response."""
    return classified_df.where("reject_rule IS NOT NULL").selectExpr(
        "response_key", "source_file", "reject_rule", "reject_cause"
    )
