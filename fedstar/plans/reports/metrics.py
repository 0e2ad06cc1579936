"""Aggregate the metrics of a single fact table by any of its attributes."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fedstar.config import UNKNOWN_KEY
from fedstar.functions.dates import date_key_to_date, date_key_to_year
from fedstar.functions.literals import literal, string_array
from fedstar.operators.grouping import aggregate_by
from fedstar.plans.access import apply_role_grants
from fedstar.plans.facts import FACTS
from fedstar.plans.reports.catalogue import (
    ATTRIBUTES,
    METRICS,
    FACT_ATTRIBUTES,
    ROLLUP_SEPARATORS,
    DerivedMetric,
    Total,
)
from fedstar.plans.star import StarSchema, TotalsRequest

YEAR = "calendar_year"
# Annual figures are dated 31 December.
_DATE_ATTRIBUTES = {
    YEAR: date_key_to_year("date_key"),
    "full_date": date_key_to_date("date_key"),
}

Metric = str | Total | DerivedMetric
Condition = str | int | bool | date | None | Collection | Callable[[Column], Column]


class BadRequest(ValueError):
    """Raised when a request references unknown or incompatible metrics or attributes."""


def measure(
    star: StarSchema,
    metrics: Sequence[str] | Mapping[str, Metric],
    by: Sequence[str] = (),
    where: Mapping[str, Condition] | None = None,
    levels: Mapping[str, str] | None = None,
    role: str | None = None,
    keep_rollups: bool = False,
) -> DataFrame:
    """Compute metrics per group, excluding fact rows dated outside the calendar.

    All metrics must come from one fact table, which prevents double counting across the two budget splits.
    Source rollup rows are excluded unless the grouping or filters separate them from detail rows.

    Args:
        star: The warehouse or load to read.
        metrics: Catalogue metric names, or a mapping from output column to metric.
        by: Attributes to group by.
        where: Filters keyed by attribute: a value, a collection of values, or a function from column to predicate.
        levels: A hierarchy as {level name: attribute}, from the top down. The result then has a `level`
            column, and rows for GLOBAL and each level; attributes below a row's level are null.
        role: Include only organisations whose home region is granted to this role.
        keep_rollups: Aggregate source rollup rows like any other row.
    """
    metrics = metrics if isinstance(metrics, Mapping) else identity_mapping(*metrics)
    where, levels = dict(where or {}), levels or {}
    total_aliases: dict[Total, str] = {}
    metric_exprs = [
        f"{_build_metric_sql(metric, total_aliases)} AS {name}"
        for name, metric in metrics.items()
    ]
    fact = _require_single_fact(total_aliases)
    group_cols = [*by, *levels.values()]
    if "is_total_rollup" in attributes_of(fact) and not (
        keep_rollups or _separates_rollups(by, where)
    ):
        where["is_total_rollup"] = False

    partial_df = _compute_partial_totals(
        star,
        fact,
        total_aliases,
        group_cols if role is None else [*group_cols, "home_region_code"],
        where,
    )
    if role is not None:
        grants_df = star.table("role_grants").where(f"role_name = {literal(role)}")
        partial_df = apply_role_grants(partial_df, grants_df, "home_region_code")
    key_cols = [*by, "level", *levels.values()] if levels else group_cols
    if YEAR in by or not any(total.across_years for total in total_aliases):
        return _merge_partial_totals(partial_df, by, levels, total_aliases).selectExpr(
            *key_cols, *metric_exprs
        )
    cross_year_exprs = {
        name: (total.across_years or total.merge).format(name)
        for total, name in total_aliases.items()
    }
    return aggregate_by(
        _merge_partial_totals(partial_df, [*by, YEAR], levels, total_aliases),
        key_cols,
        **cross_year_exprs,
    ).selectExpr(*key_cols, *metric_exprs)


def identity_mapping(*names: str) -> dict[str, str]:
    """Map each metric or column name to itself, for combining with aliased entries."""
    return {name: name for name in names}


def get_fact_for_metrics(metrics: Sequence[str]) -> str:
    """Return the single fact table that the given metrics belong to."""
    total_aliases: dict[Total, str] = {}
    for metric in metrics:
        _build_metric_sql(metric, total_aliases)
    return _require_single_fact(total_aliases)


def attributes_of(fact: str) -> dict[str, str | None]:
    """Map each attribute of a fact to its dimension table, or to None if it comes from the fact table itself."""
    linked_tables = {link.table for link in FACTS[fact].all_links}
    attribute_tables = dict.fromkeys(
        [*_DATE_ATTRIBUTES, *FACT_ATTRIBUTES.get(fact, ())]
    )
    for table in filter(linked_tables.__contains__, ATTRIBUTES):
        attribute_tables = dict.fromkeys(ATTRIBUTES[table], table) | attribute_tables
    return attribute_tables


def get_metrics_for_fact(fact: str) -> list[str]:
    """Return a fact table's metric names in catalogue order."""
    return [
        name
        for name, metric in METRICS.items()
        if (METRICS[metric.first] if isinstance(metric, DerivedMetric) else metric).fact
        == fact
    ]


def _build_metric_sql(metric: Metric, total_aliases: dict[Total, str]) -> str:
    """Build a metric's SQL expression over merged totals, registering each required total in `total_aliases`."""
    if isinstance(metric, Total):
        return total_aliases.setdefault(metric, f"_total_{len(total_aliases)}")
    if isinstance(metric, DerivedMetric):
        return metric.formula(
            _build_metric_sql(metric.first, total_aliases),
            _build_metric_sql(metric.second, total_aliases),
        )
    if metric not in METRICS:
        raise BadRequest(
            f"Unknown metric {metric!r}. Choose from: {', '.join(METRICS)}."
        )
    return _build_metric_sql(METRICS[metric], total_aliases)


def _require_single_fact(totals: Collection[Total]) -> str:
    facts = sorted({total.fact for total in totals})
    if len(facts) != 1:
        raise BadRequest(
            f"A request needs metrics of exactly one fact, not of {facts}."
        )
    return facts[0]


def _separates_rollups(by: Sequence[str], where: Mapping[str, Condition]) -> bool:
    """Return whether a request filters on the rollup flag or cannot mix rollup and detail rows in one group."""

    def is_single_value(condition: Condition) -> bool:
        return isinstance(condition, str) or (
            isinstance(condition, Collection) and len(condition) == 1
        )

    constrained_cols = [
        name
        for name, condition in where.items()
        if name == "is_total_rollup" or is_single_value(condition)
    ]
    return not ROLLUP_SEPARATORS.isdisjoint([*by, *constrained_cols])


def _compute_partial_totals(
    star: StarSchema,
    fact: str,
    total_aliases: Mapping[Total, str],
    group_cols: Sequence[str],
    where: Mapping[str, Condition],
) -> DataFrame:
    """Pre-aggregate filtered fact rows by date key and dimension members, and attach the grouping attributes."""
    attribute_tables = attributes_of(fact)
    requested_attributes = dict.fromkeys([*group_cols, *where])
    if unknown := [
        name for name in requested_attributes if name not in attribute_tables
    ]:
        raise BadRequest(
            f"{fact} has no attribute {unknown[0]!r}. Choose from: {', '.join(sorted(attribute_tables))}."
        )
    fact_cols, dim_attributes = ["date_key"], {}
    for name in dict.fromkeys(group_cols):
        if table := attribute_tables[name]:
            dim_attributes.setdefault(table, {})[name] = ATTRIBUTES[table][name]
        elif name not in _DATE_ATTRIBUTES:
            fact_cols.append(name)
    fact_filter = F.col("date_key") != UNKNOWN_KEY
    dim_filters = {}
    for name, condition in where.items():
        if table := attribute_tables[name]:
            dim_filters[table] = _build_predicate(
                condition, F.col(ATTRIBUTES[table][name])
            ) & dim_filters.get(table, True)
        else:
            fact_filter &= _build_predicate(
                condition, F.expr(_DATE_ATTRIBUTES.get(name, name))
            )
    agg_exprs = {name: total.aggregate for total, name in total_aliases.items()}
    partial_df = star.totals(
        TotalsRequest(
            fact, agg_exprs, fact_cols, dim_attributes, fact_filter, dim_filters
        )
    )
    return partial_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in _DATE_ATTRIBUTES.items())
    )


def _build_predicate(condition: Condition, column: Column) -> Column:
    if callable(condition):
        return condition(column)
    if isinstance(condition, Collection) and not isinstance(condition, str):
        return column.isin(list(condition))
    return column.eqNullSafe(condition)


def _merge_partial_totals(
    partial_df: DataFrame,
    by: Sequence[str],
    levels: Mapping[str, str],
    total_aliases: Mapping[Total, str],
) -> DataFrame:
    agg_exprs = {
        name: total.merge.format(name) for total, name in total_aliases.items()
    }
    if not levels:
        return aggregate_by(partial_df, by, **agg_exprs)
    hierarchy = list(levels.values())
    agg_exprs["level"] = (
        f"{string_array([*reversed(levels), 'GLOBAL'])}[bit_count(grouping_id())]"
    )
    grouping_sets = [[*by, *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)]
    return partial_df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
