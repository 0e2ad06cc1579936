"""Data quality rules. All rules produce findings with the same schema, and none of them fails a run.

    CO-05   A country spelling matches no country.
    RG-02   A source assigns a country to the wrong region.
    RG-03   A region code matches no region.
    MA-02   An acronym with no business plan is used in multiple countries.
    GIS-01  A map location matches no organisation.
    FN-02   A budget line has a negative amount.
    FN-03   A budget line has a null amount, which is loaded as 0.
    HU-03   A response reached more people than were affected.
    HU-04   A response's end date is before its start date.
    HU-05   A response's country or organisation is unknown.
    DH-01   Health services are reported for a country with no linked organisation.
    DH-02   A reported couple-years of protection (CYP) total differs from the sum of its methods.

The history identifies a finding by its source, code, subject and detail, so the text of these fields
must not change.
"""

from pyspark.sql import DataFrame

from fedstar.functions.literals import literal
from fedstar.functions.measures import money_sum
from fedstar.operators.grouping import aggregate_by, union_all
from fedstar.operators.joins import lookup
from fedstar.plans import facts
from fedstar.plans.identity.resolution import Identities
from fedstar.plans.responses import RESPONSE_SUBJECT, RULES

FINDING_COLUMNS = (
    "exception_source",
    "exception_type",
    "subject",
    "detail",
    "severity",
    "status",
    "review_note",
)

# Maximum allowed difference between a reported CYP total and the sum of its methods.
CYP_TOLERANCE = 1


def findings(
    df: DataFrame,
    source: str,
    code: str,
    subject: str,
    detail: str,
    severity: str,
    status: str,
    note: str,
) -> DataFrame:
    """Build one finding per row. `code`, `subject`, `detail` and `note` are SQL; the other strings are literals."""
    exprs = (
        literal(source),
        code,
        subject,
        detail,
        literal(severity),
        literal(status),
        note,
    )
    return df.selectExpr(
        *(
            f"{expr} AS {name}"
            for name, expr in zip(FINDING_COLUMNS, exprs, strict=True)
        )
    )


def identity_exceptions(identities: Identities, locations: DataFrame) -> DataFrame:
    """Flag unmatched countries, regions and locations, and identity conflicts, for data steward review."""

    def build_review_findings(df, source, code, subject, detail, severity, note):
        return findings(
            df, source, literal(code), subject, detail, severity, "NEEDS_REVIEW", note
        )

    return union_all(
        [
            build_review_findings(
                identities.countries().where("match_method = 'NONE'"),
                source="int_country_resolved",
                code="CO-05",
                subject="raw_country_string",
                detail="'match_method=NONE, confidence=' || match_confidence",
                severity="WARN",
                note="'No country is close to this spelling. Record a decision or add an override.'",
            ),
            build_review_findings(
                identities.regions().where("match_method = 'NONE'"),
                source="int_region_resolved",
                code="RG-03",
                subject="raw_region_code",
                detail="'source_system=' || source_system",
                severity="WARN",
                note="'This is not a listed region. Correct it in the source.'",
            ),
            build_review_findings(
                identities.region_assignments().where("is_conflicting"),
                source="int_country_region_assignment",
                code="RG-02",
                subject="country_name_display",
                detail="""concat('observed=', observed_source, ':', observed_region_code,
                                 ' vs canonical=', canonical_region_code, ' (from ', canonical_source, ')')""",
                severity="REJECT",
                note="review_note",
            ),
            build_review_findings(
                identities.aliases().where("is_rejected"),
                source="int_ma_uin_resolved",
                code="MA-02",
                subject="resolved_ma_key",
                detail="'org_type=Member Association'",
                severity="REJECT",
                note="'Seen in ' || countries_seen || '. Its responses are held until a home country is named.'",
            ),
            build_review_findings(
                locations.where("ma_key IS NULL"),
                source="int_ma_location_matched",
                code="GIS-01",
                subject="ma_name_reference",
                detail="'country_reference=' || country_reference",
                severity="WARN",
                note="'No association has a name like this, so the point is not on the map.'",
            ),
        ]
    )


def budget_exceptions(focus_totals: DataFrame, expense_totals: DataFrame) -> DataFrame:
    """Return one warning per budget fact row with a negative or null amount. Negative amounts take precedence."""
    splits = (
        (focus_totals, "focus_area_name", "int_budget_focus_area_dedup"),
        (expense_totals, "expense_category_name", "int_budget_expense_dedup"),
    )
    return union_all(
        findings(
            totals.where("has_negative_amount OR has_null_amount"),
            source=source,
            code="IF(has_negative_amount, 'FN-02', 'FN-03')",
            subject=f"concat(entity_code_num, '/', reporting_year, '/', {split_col})",
            detail="'src_line_count=' || src_line_count",
            severity="WARN",
            status="CONFIRMED",
            note="IF(has_negative_amount, 'A negative amount lowers this total.', 'A blank amount counts as 0.')",
        )
        for totals, split_col, source in splits
    )


def response_exceptions(classified_responses: DataFrame) -> DataFrame:
    """Return one finding per response and violated rule, in a single pass over the responses."""
    stack_args = ", ".join(
        f"{literal(rule.code)}, {rule.reported}, {rule.detail}, {literal(rule.note)}"
        for rule in RULES
    )
    rule_results = classified_responses.selectExpr(
        "response_key",
        f"stack({len(RULES)}, {stack_args}) AS (code, is_broken, detail, note)",
    )
    return findings(
        rule_results.where("is_broken"),
        source="int_humanitarian_response",
        code="code",
        subject=RESPONSE_SUBJECT,
        detail="detail",
        severity="REJECT",
        status="CONFIRMED",
        note="note",
    )


def health_exceptions(sources: facts.FactSources, identities: Identities) -> DataFrame:
    """Flag countries that report services but have no organisation, and CYP totals that do not reconcile."""
    country_keys = facts.health_services(sources).select("normalized_key").distinct()
    unmatched_keys = lookup(
        country_keys,
        identities.spelling_organisations(),
        ["normalized_key"],
        "left_anti",
    )
    by_spelling = aggregate_by(
        facts.protection_years(sources),
        ["normalized_key", "reporting_year"],
        supplied=money_sum("IF(is_total_rollup, cyp_value, 0)"),
        added_up=money_sum("IF(NOT is_total_rollup, cyp_value, 0)"),
    )
    by_country = aggregate_by(
        lookup(by_spelling, identities.spelling_codes(), ["normalized_key"]),
        ["iso_alpha3", "reporting_year"],
        supplied=money_sum("supplied"),
        added_up=money_sum("added_up"),
    )
    return findings(
        lookup(unmatched_keys, identities.spelling_codes(), ["normalized_key"])
        .select("iso_alpha3")
        .distinct(),
        source="int_dhis_service_conformed",
        code="'DH-01'",
        subject="iso_alpha3",
        detail="'no BP-linked MA for this country'",
        severity="WARN",
        status="CONFIRMED",
        note="'These services count for the country, under the Unknown organisation.'",
    ).union(
        findings(
            by_country.where(f"abs(supplied - added_up) > {CYP_TOLERANCE}"),
            source="int_dhis_cyp_conformed",
            code="'DH-02'",
            subject="concat(iso_alpha3, '/', reporting_year)",
            detail="concat('total=', supplied, ' vs sum(methods)=', added_up)",
            severity="WARN",
            status="CONFIRMED",
            note="'Both figures are loaded. Reports add up the methods.'",
        )
    )
