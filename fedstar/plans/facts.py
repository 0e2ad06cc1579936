"""Definitions of the ten fact tables: how staged rows are conformed to each grain and joined to dimensions."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from fedstar.config import Settings
from fedstar.functions.dates import to_date_key
from fedstar.functions.literals import literal, create_literal_df
from fedstar.functions.measures import money_sum
from fedstar.operators.grouping import digest, aggregate_by, union_all
from fedstar.operators.joins import lookup
from fedstar.operators.numbering import aggregate_with_max_text
from fedstar.plans import dimensions, staging
from fedstar.plans.identity.resolution import Identities
from fedstar.sources.extracts import ReferenceLists, Extracts
from fedstar.sources.schemas import GENDER_COLUMNS, SERVICE_COLUMNS

# Maps each pivoted output column to its metric label in the client sheet.
CLIENT_METRICS = {
    "clients_10_19": "Estimated clients aged 10-19",
    "clients_10_24": "Estimated clients aged 10-24",
    "female_clients": "Estimated female clients",
    "poor_vulnerable_clients": "Estimated poor and/or vulnerable clients",
    "total_clients": "Estimated total clients",
    "srh_sr_0_24": "SRH S+R 0 - 24",
    "srh_sr_total": "SRH S+R Total",
    "sdp_count": "SDP - Number of SDPs per type",
}

INCOME_AMOUNTS = ("federation_income", "international_income", "local_income")

RESPONSE_MEASURES = (
    "grant_usd",
    "proposed_people_reach",
    "actual_people_reached",
    "people_affected_alert",
    "est_people_affected_alert",
    "deliveries_conducted",
    "clean_delivery_kits",
    "dignity_hygiene_kits",
    "cyps",
    "unintended_pregnancies_averted",
    "maternal_deaths_averted",
    "trainings_conducted",
)

# Budget sum expressions, with null amounts treated as 0.
BUDGET_SUMS = {
    amount_col: money_sum(f"coalesce({amount_col}, 0)")
    for amount_col in ("budget_amount", "actual_amount")
}

_BUDGET_GRAIN = ("project_name", "entity_code_num", "reporting_year")
_CLIENT_GRAIN = ("reporting_year", "country_name")
_AMOUNT_QUALITY_FLAGS = {
    "has_negative_amount": "bool_or(least(budget_amount, actual_amount, 0) < 0)",
    "has_null_amount": "bool_or(budget_amount IS NULL OR actual_amount IS NULL)",
}


class FactSources(Protocol):
    """Inputs required to build the fact tables."""

    extracts: Extracts
    settings: Settings

    def staged(self, sheet: staging.Sheet) -> DataFrame:
        """Return the staged rows of an extract."""

    def screened_responses(self) -> DataFrame:
        """Return all responses with their resolved identities and validation results."""


def aggregate_budget_lines(
    budget_df: DataFrame, breakdown_col: str, files_df: DataFrame | None = None
) -> DataFrame:
    """Sum budget lines by organisation, year, project and `breakdown_col`, flagging negative and null amounts.

    Passing `files_df` avoids an extra scan. It must contain every `source_file` in `budget_df`.
    """
    measures = BUDGET_SUMS | {"src_line_count": "count(*)"} | _AMOUNT_QUALITY_FLAGS
    return aggregate_with_max_text(
        budget_df, [*_BUDGET_GRAIN, breakdown_col], "source_file", files_df, **measures
    )


def _flag_loadable_lines(
    health_df: DataFrame, reference_df: DataFrame, value_col: str
) -> DataFrame:
    """Flag health rows as `is_loaded` if the value is non-null and the name is in `reference_df`'s first column."""
    metrics_df = health_df.selectExpr(
        "source_file",
        "source_row_number",
        "reporting_year",
        "upper(country_name) AS normalized_key",
        f"data_name AS {reference_df.columns[0]}",
        f"metric_value AS {value_col}",
    )
    joined_df = lookup(
        metrics_df,
        reference_df.selectExpr("*", "true AS is_listed"),
        reference_df.columns[:1],
    )
    return joined_df.selectExpr(
        "*", f"is_listed AND {value_col} IS NOT NULL AS is_loaded"
    )


def get_routine_service_types(lists: ReferenceLists) -> DataFrame:
    """Return the valid service types for the health feed."""
    return (
        lists.table("service_type")
        .where("source_domain = 'DHIS'")
        .selectExpr("entry_key AS service_type_name")
    )


def _get_service_lines(sources: FactSources) -> DataFrame:
    service_types_df = get_routine_service_types(sources.extracts.lists())
    return _flag_loadable_lines(
        sources.staged(staging.HEALTH_SERVICES), service_types_df, "service_count"
    )


def _get_cyp_lines(sources: FactSources) -> DataFrame:
    methods_df = (
        sources.extracts.lists()
        .table("method")
        .selectExpr("entry_key AS method_name", "is_total_rollup")
    )
    return _flag_loadable_lines(sources.staged(staging.CYP), methods_df, "cyp_value")


def _get_response_lines(sources: FactSources) -> DataFrame:
    return sources.screened_responses().selectExpr(
        "*", "reject_rule IS NULL AS is_loaded"
    )


def health_services(sources: FactSources) -> DataFrame:
    """Return routine service counts with a known service type. Source totals are kept under their own type."""
    return _get_service_lines(sources).where("is_loaded")


def protection_years(sources: FactSources) -> DataFrame:
    """Return couple-years of protection (CYP) rows with a known method. Source totals are kept and flagged."""
    return _get_cyp_lines(sources).where("is_loaded")


def client_profiles(sources: FactSources) -> DataFrame:
    """Pivot the client sheet to one row per year and country spelling, taking the maximum of duplicate metrics."""
    pivot_exprs = {
        column: f"max(IF(data_name = {literal(label)}, metric_value, NULL))"
        for column, label in CLIENT_METRICS.items()
    }
    # Pivot per file first, so max(source_file) only has to sort the few pre-aggregated rows.
    per_file_df = aggregate_by(
        sources.staged(staging.CLIENT_TOTALS),
        [*_CLIENT_GRAIN, "source_file"],
        **pivot_exprs,
    )
    max_exprs = {column: f"max({column})" for column in ("source_file", *pivot_exprs)}
    return aggregate_by(
        per_file_df, _CLIENT_GRAIN, normalized_key="upper(country_name)", **max_exprs
    )


def accepted_responses(sources: FactSources) -> DataFrame:
    """Return the responses that pass all blocking validation rules, keeping any keys already assigned."""
    screened_df = _get_response_lines(sources)
    return screened_df.where("is_loaded").selectExpr(
        *(column for column in screened_df.columns if column.endswith("_key")),
        *(
            f"{to_date_key(date_col, sources.settings)} AS {date_col}_key"
            for date_col in ("start_date", "end_date")
        ),
        "reporting_year",
        "iso_alpha3",
        "disaster_sub_category",
        "disaster_category",
        "funding_name",
        "source_file",
        *RESPONSE_MEASURES,
        *SERVICE_COLUMNS,
        *GENDER_COLUMNS,
    )


def _unpivot(
    responses: DataFrame, labels_by_col: dict[str, tuple[str, ...]], *label_cols: str
) -> DataFrame:
    """Unpivot count columns into rows of labels and `service_count`, dropping null counts."""
    stack_args = ", ".join(
        ", ".join([*map(literal, labels), column])
        for column, labels in labels_by_col.items()
    )
    stack_expr = f"stack({len(labels_by_col)}, {stack_args}) AS ({', '.join(label_cols)}, service_count)"
    return responses.selectExpr("*", stack_expr).where("service_count IS NOT NULL")


def split_by_service(responses: DataFrame, lists: ReferenceLists) -> DataFrame:
    """Unpivot responses by conformed service type. Columns with no mapped service type produce no rows."""
    crosswalk_df = lists.table("service_type").selectExpr(
        "conforms_to_humanitarian", "entry_key AS service_type_name"
    )
    counts_df = _unpivot(
        responses,
        {column: (column,) for column in SERVICE_COLUMNS},
        "conforms_to_humanitarian",
    )
    return lookup(
        counts_df, crosswalk_df.dropna(), ["conforms_to_humanitarian"], "inner"
    )


def unpivot_by_gender(responses: DataFrame) -> DataFrame:
    """Unpivot responses by gender and service mode."""
    return _unpivot(responses, GENDER_COLUMNS, "gender", "service_mode")


def trainings(sources: FactSources) -> DataFrame:
    """Return all training rows with their join keys. None are rejected; unresolved values get the Unknown key."""
    return sources.staged(staging.TRAINING).selectExpr(
        "*",
        "upper(country) AS normalized_key",
        "upper(member_association) AS field_acronym",
        "training_topic AS training_topic_name",
        "funding AS funding_name",
    )


@dataclass(frozen=True)
class DimensionLink:
    """Describes how fact rows join to a dimension.

    `columns` are the join keys. They match the dimension's columns of the same name, unless `via` provides a
    mapping table from them to the dimension's natural key.
    """

    table: str
    columns: tuple[str, ...]
    via: Callable[[Identities], DataFrame] | None = None


def _link_by_natural_key(dimension: dimensions.Dimension) -> DimensionLink:
    return DimensionLink(dimension.table, dimension.natural_key)


_PLAN_ORGANISATION_LINK = DimensionLink("dim_organisation", ("entity_code_num",))
_COUNTRY_SPELLING_LINK = DimensionLink(
    "dim_country", ("normalized_key",), Identities.spelling_codes
)
_HEALTH_LINKS = (
    DimensionLink(
        "dim_organisation", ("normalized_key",), Identities.spelling_organisations
    ),
    _COUNTRY_SPELLING_LINK,
)
_RESPONSE_LINKS = (
    DimensionLink("dim_organisation", ("resolved_ma_key",)),
    _link_by_natural_key(dimensions.COUNTRY),
    _link_by_natural_key(dimensions.DISASTER),
)


@dataclass(frozen=True)
class FactSpec:
    """Specification for building a fact table.

    Attributes:
        sheet: The source extract.
        rows: Returns the conformed rows, including `reporting_year` and the join keys of every link.
        keys: Identifying columns and dimension keys of the stored table.
        values: Remaining columns of the stored table, excluding the load timestamp.
        links: Dimension lookups applied to the conformed rows.
        judged: Returns every source row with an `is_loaded` flag. None if all rows are loaded.
        grain: Staged columns that group source rows into one fact row. None are needed if rows are not aggregated.
        collapse: Aggregates rows to the table's grain, given their files. Reports aggregate further, so they skip it.
        split: Expands each row into several. Runs after `links`, so those lookups happen once per input row.
        split_links: Dimension lookups that apply only after the split.
    """

    sheet: staging.Sheet
    rows: Callable[[FactSources], DataFrame]
    keys: tuple[str, ...]
    values: tuple[str, ...]
    links: tuple[DimensionLink, ...]
    judged: Callable[[FactSources], DataFrame] | None = None
    grain: tuple[str, ...] = ()
    collapse: Callable[[DataFrame, DataFrame], DataFrame] = lambda df, _: df
    split: Callable[[DataFrame, ReferenceLists], DataFrame] | None = None
    split_links: tuple[DimensionLink, ...] = ()

    @property
    def all_links(self) -> tuple[DimensionLink, ...]:
        """All dimension links of the fact. Excludes the date dimension, whose keys are computed."""
        return self.links + self.split_links


def _define_budget_fact(
    sheet: staging.Sheet, source_col: str, breakdown_dim: dimensions.Dimension
) -> FactSpec:
    (breakdown_col,) = breakdown_dim.natural_key
    return FactSpec(
        sheet,
        rows=lambda sources: sources.staged(sheet).withColumnRenamed(
            source_col, breakdown_col
        ),
        keys=(
            "entity_code_num",
            "reporting_year",
            "date_key",
            "ma_key",
            "project_key",
            breakdown_dim.key,
        ),
        values=(*BUDGET_SUMS, "src_line_count", "source_file", *_AMOUNT_QUALITY_FLAGS),
        links=(
            _PLAN_ORGANISATION_LINK,
            _link_by_natural_key(dimensions.PROJECT),
            _link_by_natural_key(breakdown_dim),
        ),
        grain=(*_BUDGET_GRAIN, source_col),
        collapse=lambda budget_df, files_df: aggregate_budget_lines(
            budget_df, breakdown_col, files_df
        ),
    )


_SOURCE_ROW_KEY = ("source_file", "source_sheet", "source_row_number")
_HEALTH_KEYS = ("date_key", "country_key", "ma_key")
_RESPONSE_KEYS = ("ma_key", "country_key", "disaster_key")

FACTS = {
    "fact_budget_focus_area": _define_budget_fact(
        staging.BUDGET_FOCUS_AREA, "focus_area", dimensions.FOCUS_AREA
    ),
    "fact_budget_expense": _define_budget_fact(
        staging.BUDGET_EXPENSE, "expense_category", dimensions.EXPENSE_CATEGORY
    ),
    "fact_income": FactSpec(
        staging.INCOME,
        rows=lambda sources: sources.staged(staging.INCOME),
        keys=(*_SOURCE_ROW_KEY, "date_key", "ma_key"),
        values=("reporting_year", *INCOME_AMOUNTS),
        links=(_PLAN_ORGANISATION_LINK,),
    ),
    "fact_health_service": FactSpec(
        staging.HEALTH_SERVICES,
        judged=_get_service_lines,
        rows=health_services,
        keys=("source_file", "source_row_number", *_HEALTH_KEYS, "service_type_key"),
        values=("service_count",),
        links=(*_HEALTH_LINKS, _link_by_natural_key(dimensions.SERVICE_TYPE)),
    ),
    "fact_cyp": FactSpec(
        staging.CYP,
        judged=_get_cyp_lines,
        rows=protection_years,
        keys=("source_file", "source_row_number", *_HEALTH_KEYS, "method_key"),
        values=("cyp_value",),
        links=(*_HEALTH_LINKS, _link_by_natural_key(dimensions.METHOD)),
    ),
    "fact_client_profile": FactSpec(
        staging.CLIENT_TOTALS,
        grain=_CLIENT_GRAIN,
        rows=client_profiles,
        keys=(*_CLIENT_GRAIN, *_HEALTH_KEYS),
        values=(*CLIENT_METRICS, "source_file"),
        links=_HEALTH_LINKS,
    ),
    "fact_response": FactSpec(
        staging.RESPONSES,
        judged=_get_response_lines,
        rows=accepted_responses,
        keys=(
            "response_key",
            "date_key",
            "start_date_key",
            "end_date_key",
            *_RESPONSE_KEYS,
            "funding_key",
        ),
        values=(*RESPONSE_MEASURES, "source_file"),
        links=(*_RESPONSE_LINKS, _link_by_natural_key(dimensions.FUNDING)),
    ),
    "fact_response_service": FactSpec(
        staging.RESPONSES,
        rows=accepted_responses,
        keys=(
            "response_key",
            "service_type_key",
            "date_key",
            *_RESPONSE_KEYS,
            "funding_key",
        ),
        values=("service_count",),
        links=(*_RESPONSE_LINKS, _link_by_natural_key(dimensions.FUNDING)),
        split=split_by_service,
        split_links=(_link_by_natural_key(dimensions.SERVICE_TYPE),),
    ),
    "fact_response_gender": FactSpec(
        staging.RESPONSES,
        rows=accepted_responses,
        keys=(
            "response_key",
            "gender_key",
            "service_mode_key",
            "date_key",
            *_RESPONSE_KEYS,
        ),
        values=("service_count",),
        links=_RESPONSE_LINKS,
        split=lambda responses, _: unpivot_by_gender(responses),
        split_links=(
            _link_by_natural_key(dimensions.GENDER),
            _link_by_natural_key(dimensions.SERVICE_MODE),
        ),
    ),
    "fact_training": FactSpec(
        staging.TRAINING,
        rows=trainings,
        keys=(
            *_SOURCE_ROW_KEY,
            "date_key",
            "ma_key",
            "country_key",
            "training_topic_key",
            "funding_key",
        ),
        values=("conducted_by", "training_count", "people_trained"),
        links=(
            DimensionLink(
                "dim_organisation", ("field_acronym",), Identities.acronym_organisations
            ),
            _COUNTRY_SPELLING_LINK,
            _link_by_natural_key(dimensions.TRAINING_TOPIC),
            _link_by_natural_key(dimensions.FUNDING),
        ),
    ),
}

# Maps each raw table to the `lookup_digests` entries covering all other inputs that its fact rows depend on.
LOOKUPS_BY_TABLE = {
    **dict.fromkeys(
        ("raw_budget_focus_area", "raw_budget_expense", "raw_total_income"),
        ("settings", "entities"),
    ),
    "raw_dhis_values": ("settings", "lists", "spellings", "credits"),
    "raw_humanitarian_er": ("settings", "lists", "spellings", "regions", "acronyms"),
    "raw_humanitarian_training": ("settings", "lists", "spellings", "acronyms"),
}


def lookup_digests(identities: Identities, dim_organisation_df: DataFrame) -> DataFrame:
    """Compute a `digest` per `lookup`. While these are unchanged, the same source rows yield the same fact rows."""
    lookups = {
        "settings": create_literal_df(
            identities.spark, [(repr(identities.settings),)], fields="STRING"
        ),
        "lists": identities.extracts.read("ref_lists"),
        "entities": dim_organisation_df.select("entity_code_num", "ma_key").dropna(),
        "spellings": identities.spelling_codes(),
        "credits": identities.credited_organisations().select(
            "home_country_iso3", "resolved_ma_key"
        ),
        "regions": identities.canonical_regions(),
        "acronyms": identities.acronym_organisations(),
    }
    entry_dfs = (
        df.selectExpr(f"'{name}' AS lookup", "to_json(struct(*)) AS entry")
        for name, df in lookups.items()
    )
    return aggregate_by(union_all(entry_dfs), ["lookup"], digest=digest(["entry"]))
