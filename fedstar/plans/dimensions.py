"""Dimension and bridge tables. Surrogate keys are consecutive from 1; unresolved values map to Unknown (-1)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fedstar.config import (
    DEFAULT_SETTINGS,
    UNKNOWN_CODE,
    UNKNOWN_KEY,
    UNKNOWN_NAME,
    Run,
    Settings,
)
from fedstar.functions.dates import to_date_key
from fedstar.functions.literals import literal, create_literal_df, string_array
from fedstar.operators.grouping import first_per_key, aggregate_by, union_all
from fedstar.operators.joins import (
    SaltFactor,
    skew_aware_join,
    broadcast_if_small,
    lookup,
    materialise_if_large,
)
from fedstar.operators.numbering import add_row_numbers
from fedstar.plans import staging
from fedstar.plans.identity.regions import ASSIGNMENT_GRAIN
from fedstar.sources.extracts import Extracts

OPEN_END_DATE = date(9999, 12, 31)

# The disaster sub-categories that count as displacement settings.
DISPLACEMENT_SETTINGS = ("Conflict", "Displacement/Migration", "Protracted")


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension definition: table name, surrogate key, natural key and Unknown member values."""

    table: str
    key: str
    natural_key: tuple[str, ...]
    unknown: Mapping[str, object]

    def with_unknown(self, members: DataFrame) -> DataFrame:
        """Append the Unknown member, with nulls in any unspecified columns."""
        unknown_values = {self.key: UNKNOWN_KEY, **self.unknown}
        unknown_row = [unknown_values.get(name) for name in members.columns]
        return members.union(
            create_literal_df(
                members.sparkSession, [unknown_row], **dict(members.dtypes)
            )
        )

    def known(self, members: DataFrame) -> DataFrame:
        """Filter out the Unknown member by key, since a real member may have the same name."""
        return members.where(f"{self.key} != {UNKNOWN_KEY}")

    def index(
        self, members: DataFrame, columns: Mapping[str, str], on: Sequence[str]
    ) -> DataFrame:
        """Build the lookup table that `attach` uses for these columns, materialising it if large."""
        fields = ", ".join(f"{column} AS {alias}" for alias, column in columns.items())
        known_members = self.known(members).where(f"{on[0]} IS NOT NULL")
        return materialise_if_large(
            known_members.selectExpr(_match(on), f"struct({fields}) AS _member")
        )

    def attach(
        self,
        df: DataFrame,
        members: DataFrame,
        columns: Mapping[str, str] | None = None,
        on: Sequence[str] | None = None,
        salt_factor: SaltFactor | None = None,
        lookup_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add dimension columns to `df`, falling back to the Unknown member. No rows are dropped or duplicated.

        `columns` maps output names to dimension columns and defaults to the surrogate key. `on` lists the join
        keys and defaults to the natural key; all but the first are compared null-safely. Pass the result of
        `index` as `lookup_df` to reuse it across joins.
        """
        on, columns = on or self.natural_key, columns or {self.key: self.key}
        lookup_df = self.index(members, columns, on) if lookup_df is None else lookup_df
        joined = skew_aware_join(
            df.selectExpr("*", _match(on)), lookup_df, ["_match"], fan_out=salt_factor
        )
        unknown_values = {self.key: UNKNOWN_KEY, **self.unknown}
        return joined.selectExpr(
            *(name for name in df.columns if name not in columns),
            *(
                f"IF(_member IS NULL, {literal(unknown_values.get(column))}, _member.{alias}) AS {alias}"
                for alias, column in columns.items()
            ),
        )

    def restrict(
        self,
        df: DataFrame,
        members: DataFrame,
        condition: Column,
        on: Sequence[str],
        salt_factor: SaltFactor,
    ) -> DataFrame:
        """Filter `df` to rows whose dimension member, matched as in `attach`, satisfies `condition`."""
        predicate = F.coalesce(condition, F.lit(False))
        known_members = self.known(members).where(f"{on[0]} IS NOT NULL")
        if self.with_unknown(members.limit(0)).where(predicate).isEmpty():
            filter_members = known_members.where(predicate)
            join_type = "left_semi"
        else:
            filter_members = known_members.where(~predicate)
            join_type = "left_anti"
        keyed = df.selectExpr("*", _match(on))
        return lookup(
            keyed,
            filter_members.selectExpr(_match(on)),
            ["_match"],
            join_type,
            salt_factor,
        ).drop("_match")


def _match(on: Sequence[str]) -> str:
    return f"struct({', '.join(on)}) AS _match" if len(on) > 1 else f"{on[0]} AS _match"


def _define_dimension(table: str, key: str, *natural_key: str) -> Dimension:
    return Dimension(table, key, natural_key, dict.fromkeys(natural_key, UNKNOWN_NAME))


SERVICE_TYPE = _define_dimension(
    "dim_service_type", "service_type_key", "service_type_name"
)
METHOD = _define_dimension("dim_contraceptive_method", "method_key", "method_name")
TRAINING_TOPIC = _define_dimension(
    "dim_training_topic", "training_topic_key", "training_topic_name"
)
GENDER = _define_dimension("dim_gender", "gender_key", "gender")
SERVICE_MODE = _define_dimension("dim_service_mode", "service_mode_key", "service_mode")
FOCUS_AREA = _define_dimension("dim_focus_area", "focus_area_key", "focus_area_name")
EXPENSE_CATEGORY = _define_dimension(
    "dim_expense_category", "expense_category_key", "expense_category_name"
)
DISASTER = _define_dimension(
    "dim_disaster", "disaster_key", "disaster_sub_category", "disaster_category"
)
FUNDING = _define_dimension("dim_funding", "funding_key", "funding_name")
PROJECT = _define_dimension("dim_project", "project_key", "project_name")

_UNKNOWN_REGION = {"region_code": UNKNOWN_CODE, "region_name": UNKNOWN_NAME}
_NO_MATCH = {"match_method": "NONE", "match_status": "CONFIRMED"}

GEOGRAPHY = Dimension(
    "dim_geography", "geography_key", ("region_code",), _UNKNOWN_REGION
)
COUNTRY = Dimension(
    "dim_country",
    "country_key",
    ("iso_alpha3",),
    {
        "business_key": UNKNOWN_CODE,
        "country_name_display": UNKNOWN_NAME,
        "geography_key": UNKNOWN_KEY,
        **_UNKNOWN_REGION,
        **_NO_MATCH,
    },
)

CLOSED_DIMENSIONS = (
    GEOGRAPHY,
    SERVICE_TYPE,
    METHOD,
    TRAINING_TOPIC,
    GENDER,
    SERVICE_MODE,
)
OBSERVED_DIMENSIONS = (FOCUS_AREA, EXPENSE_CATEGORY, DISASTER, FUNDING, PROJECT)


def get_organisation_dimension(settings: Settings) -> Dimension:
    """Return the organisation dimension, using the configured prefix for the Unknown member's UIN."""
    unknown_values = {
        "resolved_ma_key": str(UNKNOWN_KEY),
        "ma_uin": settings.uin_prefix + UNKNOWN_CODE,
        "org_type": "Unknown",
        "affiliate_name": UNKNOWN_NAME,
        "display_name": UNKNOWN_NAME,
        "has_business_plan": False,
        "home_country_key": UNKNOWN_KEY,
        "home_country_name": UNKNOWN_NAME,
    }
    return Dimension(
        "dim_organisation",
        "ma_key",
        ("resolved_ma_key",),
        unknown_values | _UNKNOWN_REGION | _NO_MATCH,
    )


def get_dimension(table: str, settings: Settings = DEFAULT_SETTINGS) -> Dimension:
    """Look up a dimension definition by table name."""
    dimensions = (
        *CLOSED_DIMENSIONS,
        *OBSERVED_DIMENSIONS,
        COUNTRY,
        get_organisation_dimension(settings),
    )
    return {dimension.table: dimension for dimension in dimensions}[table]


def permanent_number_sql(number_expr: str, settings: Settings) -> str:
    """Return SQL for an organisation's permanent UIN: the prefix plus a number zero-padded to four digits."""
    return f"{literal(settings.uin_prefix)} || format_string('%04d', {number_expr})"


def _numbered(dimension: Dimension, members: DataFrame, *order_by) -> DataFrame:
    """Assign surrogate keys to a dimension of any size and append the Unknown member."""
    name_col = dimension.natural_key[0]
    return dimension.with_unknown(
        add_row_numbers(
            members.where(f"{name_col} IS NOT NULL"),
            [*order_by, name_col],
            dimension.key,
        )
    )


def dim_geography(extracts: Extracts) -> DataFrame:
    """Build the geography dimension from the region list."""
    regions = extracts.lists().table("region")
    return _numbered(
        GEOGRAPHY, regions.selectExpr("entry_key AS region_code", "region_name")
    )


def dim_service_type(extracts: Extracts) -> DataFrame:
    """Build the service type dimension shared by routine and humanitarian reporting."""
    attributes = (
        "service_group",
        "source_domain",
        "is_srh",
        "is_sgbv",
        "is_total_rollup",
    )
    services = extracts.lists().table("service_type")
    return _numbered(
        SERVICE_TYPE, services.selectExpr("entry_key AS service_type_name", *attributes)
    )


def dim_contraceptive_method(extracts: Extracts) -> DataFrame:
    """Build the contraceptive method dimension."""
    methods = extracts.lists().table("method")
    return _numbered(
        METHOD,
        methods.selectExpr(
            "entry_key AS method_name", "method_category", "is_total_rollup"
        ),
    )


def dim_training_topic(extracts: Extracts) -> DataFrame:
    """Build the standardised training topic dimension. A flag is true if set on any of a topic's spellings."""
    topics = (
        extracts.lists()
        .table("topic")
        .withColumnRenamed("training_topic_name_std", "training_topic_name")
    )
    members = aggregate_by(
        topics.where("training_topic_name IS NOT NULL"),
        ["training_topic_name"],
        is_safeguarding="max(is_safeguarding)",
        is_youth_related="max(is_youth_related)",
    )
    return _numbered(TRAINING_TOPIC, members)


def _build_static_dimension(
    spark: SparkSession, dimension: Dimension, *names: str
) -> DataFrame:
    schema = {dimension.key: "BIGINT", dimension.natural_key[0]: "STRING"}
    return create_literal_df(
        spark, [*enumerate(names, 1), (UNKNOWN_KEY, UNKNOWN_NAME)], **schema
    )


def dim_gender(spark: SparkSession) -> DataFrame:
    """Build the gender dimension used to break down response service counts."""
    return _build_static_dimension(spark, GENDER, "Male", "Female", "Non-Binary")


def dim_service_mode(spark: SparkSession) -> DataFrame:
    """Build the service delivery mode dimension."""
    return _build_static_dimension(
        spark, SERVICE_MODE, "Clinical Service", "Awareness Session"
    )


def dim_focus_area(read_staged: staging.StagedReader) -> DataFrame:
    """Build the focus area dimension from budget lines, taking the maximum priority name if there are several."""
    focus_areas = (
        read_staged(staging.BUDGET_FOCUS_AREA)
        .select("focus_area", "strategic_priority")
        .distinct()
    )
    members = aggregate_by(
        focus_areas.withColumnRenamed("focus_area", "focus_area_name"),
        ["focus_area_name"],
        strategic_priority_name="max(strategic_priority)",
        is_advocacy="contains(lower(focus_area_name), 'advocacy')",
        is_youth_related="contains(lower(focus_area_name), 'cse') OR contains(lower(focus_area_name), 'youth')",
    )
    return _numbered(FOCUS_AREA, members)


def dim_expense_category(read_staged: staging.StagedReader) -> DataFrame:
    """Build the expense category dimension from budget lines."""
    names = (
        read_staged(staging.BUDGET_EXPENSE)
        .select("expense_category")
        .distinct()
        .toDF("expense_category_name")
    )
    return _numbered(
        EXPENSE_CATEGORY,
        names.selectExpr("*", "expense_category_name = 'Commodities' AS is_commodity"),
    )


def dim_disaster(read_staged: staging.StagedReader) -> DataFrame:
    """Build the disaster dimension from distinct category and sub-category pairs, including rejected responses."""
    pairs = (
        read_staged(staging.RESPONSES)
        .select("sub_category", "disasters_category")
        .distinct()
    )
    members = pairs.toDF(*DISASTER.natural_key).selectExpr(
        "*",
        f"array_contains({string_array(DISPLACEMENT_SETTINGS)}, disaster_sub_category) AS displacement_context",
    )
    return _numbered(DISASTER, members, F.asc_nulls_last("disaster_category"))


def dim_funding(read_staged: staging.StagedReader) -> DataFrame:
    """Build the funding stream dimension from response and training records."""
    names = union_all(
        read_staged(sheet).select("funding")
        for sheet in (staging.RESPONSES, staging.TRAINING)
    )
    return _numbered(FUNDING, names.distinct().toDF("funding_name"))


def dim_project(read_staged: staging.StagedReader) -> DataFrame:
    """Build the project dimension from both budget sheets, with one row per name across all organisations."""
    sheets = (staging.BUDGET_FOCUS_AREA, staging.BUDGET_EXPENSE)
    return _numbered(
        PROJECT,
        union_all(
            read_staged(sheet).select("project_name") for sheet in sheets
        ).distinct(),
    )


def dim_date(spark: SparkSession, settings: Settings) -> DataFrame:
    """Build one row per day of the configured years. With no Unknown member, undated facts drop out of reports."""
    start_date = literal(date(settings.first_year, 1, 1))
    end_date = literal(date(settings.last_year, 12, 31))
    return spark.sql(
        f"SELECT explode(sequence({start_date}, {end_date})) AS full_date"
    ).selectExpr(
        f"{to_date_key('full_date', settings)} AS date_key",
        "full_date",
        "year(full_date) AS calendar_year",
        "quarter(full_date) AS calendar_quarter",
        "'Q' || quarter(full_date) AS quarter_name",
        "month(full_date) AS month_number",
        "monthname(full_date) AS month_name",
        "month(full_date) = 12 AND day(full_date) = 31 AS is_year_end",
        "year(full_date) AS reporting_year",
    )


def _get_max_values(existing: DataFrame | None, *exprs: str) -> list[int]:
    """Return the maximum of each expression over the existing rows, or 0 if no value is positive."""
    if existing is None:
        return [0] * len(exprs)
    return list(
        existing.selectExpr(*(f"greatest(max({expr}), 0)" for expr in exprs)).first()
    )


def _exclude_existing_rows(
    incoming: DataFrame, existing: DataFrame | None, key: str, *join_keys: str
) -> DataFrame:
    if existing is None:
        return incoming
    existing_keys = existing.where(f"{key} != {UNKNOWN_KEY}").selectExpr(*join_keys)
    return incoming.join(
        broadcast_if_small(existing_keys), existing_keys.columns, "left_anti"
    )


def get_new_members(
    dimension: Dimension, incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return incoming members that do not exist yet, renumbered in key order after the highest existing key."""
    join_key = f"struct({', '.join(dimension.natural_key)}) AS _identity"
    new_members = _exclude_existing_rows(
        dimension.known(incoming).selectExpr(join_key, "*"),
        existing,
        dimension.key,
        join_key,
    )
    with_order = new_members.withColumnRenamed(dimension.key, "_order")
    return add_row_numbers(
        with_order, ["_order"], dimension.key, *_get_max_values(existing, dimension.key)
    ).select(*existing.columns)


def upsert_members(
    dimension: Dimension, incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Upsert members by natural key, preserving existing surrogate keys and members absent from `incoming`."""
    (natural_key,) = dimension.natural_key
    existing_keys = dimension.known(existing).select(natural_key, dimension.key)
    updated = (
        dimension.known(incoming)
        .drop(dimension.key)
        .join(broadcast_if_small(existing_keys), natural_key)
    )
    unchanged = existing.join(broadcast_if_small(updated), dimension.key, "left_anti")
    return union_all(
        [unchanged, updated, get_new_members(dimension, incoming, existing)]
    ).select(*existing.columns)


def build_new_countries(
    countries: DataFrame,
    canonical_regions: DataFrame,
    geography: DataFrame,
    existing: DataFrame | None,
    run: Run,
) -> DataFrame:
    """Build country dimension rows for new ISO codes, plus placeholders for new unresolved spellings.

    Each code takes its name from its most reliably matched spelling. Existing rows are never updated, so
    facts loaded by earlier runs keep their meaning.
    """
    spellings = countries.selectExpr(
        "coalesce(iso_alpha3, normalized_key) AS business_key",
        "iso_alpha3 IS NULL AS is_placeholder",
        "*",
    )
    match_priority = "CASE match_method WHEN 'OVERRIDE' THEN 1 WHEN 'EXACT' THEN 2 WHEN 'FUZZY' THEN 3 ELSE 4 END"
    key_cols = ["business_key", "is_placeholder"]
    members = first_per_key(
        spellings, key_cols, [match_priority, "-match_confidence", "normalized_key"]
    )
    members = _exclude_existing_rows(
        members,
        existing,
        COUNTRY.key,
        "business_key",
        "iso_alpha3 IS NULL AS is_placeholder",
    )
    regions = canonical_regions.selectExpr(
        "iso_alpha3 AS business_key",
        "false AS is_placeholder",
        "canonical_region_code AS region_code",
    )
    members = members.join(broadcast_if_small(regions), key_cols, "left")
    members = GEOGRAPHY.attach(
        members, geography, {name: name for name in geography.columns}
    )
    numbered = add_row_numbers(
        members, key_cols, COUNTRY.key, *_get_max_values(existing, COUNTRY.key)
    ).selectExpr(
        "country_key",
        "business_key",
        "iso_alpha3",
        "country_name_display",
        *geography.columns,
        "match_method",
        "match_confidence",
        "match_status",
        "source_systems",
    )
    new_members = COUNTRY.with_unknown(numbered) if existing is None else numbered
    return new_members.selectExpr("*", f"{literal(run.at)} AS first_loaded_at")


def register_organisations(
    organisations: DataFrame, existing: DataFrame | None, settings: Settings
) -> DataFrame:
    """Return new, non-rejected organisations with the next surrogate keys and permanent UINs assigned.

    The secretariat always has UIN 0. It is registered in the first run, where it receives a surrogate key
    without advancing the UIN sequence.
    """
    accepted = organisations.where("severity != 'REJECT'").drop(
        "severity", "review_note"
    )
    new_organisations = _exclude_existing_rows(
        accepted, existing, "ma_key", "resolved_ma_key"
    )
    existing_uin_expr = (
        f"try_cast(substr(ma_uin, {len(settings.uin_prefix) + 1}) AS BIGINT)"
    )
    max_key, max_uin = _get_max_values(existing, "ma_key", existing_uin_expr)
    secretariat = literal(settings.secretariat_acronym)
    uin_offset = (
        f"IF(resolved_ma_key > {secretariat}, 1, 0)"
        if existing is None
        else max_key - max_uin
    )
    uin_expr = f"IF(resolved_ma_key = {secretariat}, 0, ma_key - {uin_offset})"
    numbered = add_row_numbers(
        new_organisations, ["resolved_ma_key"], "ma_key", max_key
    )
    return numbered.selectExpr(
        "*", f"{permanent_number_sql(uin_expr, settings)} AS ma_uin"
    )


def build_new_organisations(
    registered: DataFrame,
    dim_country: DataFrame,
    is_first_run: bool,
    run: Run,
    settings: Settings,
) -> DataFrame:
    """Build dimension rows for newly registered organisations, enriched with home country and region."""
    home_country_cols = {
        "home_country_key": "country_key",
        "home_country_iso3": "iso_alpha3",
        "home_country_name": "country_name_display",
        "region_code": "region_code",
        "region_name": "region_name",
    }
    with_country = COUNTRY.attach(
        registered.withColumnRenamed("home_country_iso3", "iso_alpha3"),
        dim_country,
        home_country_cols,
    )
    new_members = with_country.selectExpr(
        "ma_key",
        "resolved_ma_key",
        "ma_uin",
        "org_type",
        "entity_code_num",
        "ma_acronym",
        "affiliate_name",
        "organisation_name_en",
        "has_business_plan",
        "source_systems",
        "match_method",
        "match_confidence",
        "match_status",
        *home_country_cols,
        "coalesce(affiliate_name, ma_acronym, ma_uin) AS display_name",
    )
    return (
        get_organisation_dimension(settings).with_unknown(new_members)
        if is_first_run
        else new_members
    ).selectExpr(
        "*",
        f"{literal(run.at.date())} AS scd_valid_from",
        f"{literal(OPEN_END_DATE)} AS scd_valid_to",
        "true AS scd_is_current",
    )


def build_new_source_links(
    source_keys: DataFrame,
    dim_organisation: DataFrame,
    existing: DataFrame | None,
    run: Run,
) -> DataFrame:
    """Build a source bridge row for each new pair of organisation and source system."""
    organisation_keys = dim_organisation.where(f"ma_key != {UNKNOWN_KEY}").selectExpr(
        "resolved_ma_key", "ma_key"
    )
    incoming = source_keys.join(
        broadcast_if_small(organisation_keys), "resolved_ma_key"
    )
    return _exclude_existing_rows(
        incoming, existing, "ma_key", "ma_key", "source_system"
    ).selectExpr(
        "ma_key",
        "source_system",
        "source_natural_key",
        "match_method",
        "match_confidence",
        "match_status",
        f"{literal(run.at.date())} AS valid_from",
        f"{literal(OPEN_END_DATE)} AS valid_to",
    )


def bridge_country_region(assignments: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Build the country-region bridge by adding a surrogate key and country key to each region assignment."""
    return COUNTRY.attach(
        add_row_numbers(assignments, ASSIGNMENT_GRAIN, "assignment_key"), dim_country
    )


def dim_service_point(dim_organisation: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the map's service points: one headquarters per association, at its first matched location if any."""
    matched = locations.where("ma_key IS NOT NULL").selectExpr(
        "ma_key", "ma_name_reference", "latitude", "longitude"
    )
    hq_locations = first_per_key(matched, ["ma_key"], ["ma_name_reference"])
    # Organisation keys are consecutive, so renumbering only needs to close the gap left by the secretariat.
    secretariat_key = (
        dim_organisation.where("org_type = 'Secretariat'").select("ma_key").scalar()
    )
    associations = dim_organisation.where("org_type != 'Secretariat'").withColumn(
        "secretariat_key", secretariat_key
    )
    is_known = f"ma_key != {UNKNOWN_KEY}"
    return associations.join(
        broadcast_if_small(hq_locations), "ma_key", "left"
    ).selectExpr(
        "ma_key - IF(ma_key > secretariat_key, 1, 0) AS service_point_key",
        f"coalesce(affiliate_name, ma_uin) || IF({is_known}, ' (HQ)', '') AS service_point_name",
        f"IF({is_known}, 'MA HQ', NULL) AS service_point_type",
        "latitude",
        "longitude",
        "IF(latitude IS NULL, 'PLACEHOLDER', 'SYNTHETIC_ILLUSTRATIVE') AS coordinate_source",
        f"{is_known} AS is_active",
        "ma_key",
        "ma_uin",
        "affiliate_name",
        "home_country_key AS country_key",
        "home_country_name AS country_name",
        "region_code",
        "region_name",
    )
