"""Run analysts' saved metric requests and return the results as one long-format table."""

from collections.abc import Sequence
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fedstar.concurrency import run_concurrently
from fedstar.functions.literals import literal, create_literal_df, string_array
from fedstar.operators.grouping import union_all
from fedstar.plans.reports.catalogue import ROLLUP_SEPARATORS, Total
from fedstar.plans.reports.metrics import (
    YEAR,
    BadRequest,
    attributes_of,
    get_fact_for_metrics,
    measure,
    identity_mapping,
)
from fedstar.plans.star import StarSchema
from fedstar.sources.scratch import Materialiser, create_empty_df, pin, temporary_pins

_UNALIASED_ATTRIBUTES = """
    full_date ma_uin ma_acronym org_type has_business_plan home_country_name home_region_code home_region_name
    project_name focus_area_name is_advocacy is_youth_related expense_category_name is_commodity
    disaster_sub_category disaster_category displacement_context funding_name
    service_type_name service_group is_srh is_sgbv method_name method_category
    training_topic_name is_safeguarding gender service_mode conducted_by
"""

# Maps the attribute names allowed in a request to their catalogue names.
ATTRIBUTE_ALIASES = identity_mapping(*_UNALIASED_ATTRIBUTES.split()) | {
    "reporting_year": YEAR,
    "affiliate_name": "display_name",
    "country_name": "country_name_display",
    "iso_code": "iso_alpha3",
    "country_data_quality_status": "country_match_status",
    "region_code": "country_region_code",
    "region_name": "country_region_name",
    "strategic_priority": "strategic_priority_name",
    "is_rollup_total": "is_total_rollup",
}

_RESULT_SCHEMA = (
    "request_id bigint, group_by array<string>, group_values array<string>,"
    " metric_name string, metric_value double, refusal string"
)
_REQUEST_BATCH_SIZE = 32


class _TextInCondition(frozenset):
    """A null-safe IN predicate that matches an attribute, cast to string, against these values."""

    def __call__(self, attribute: Column) -> Column:
        return F.when(attribute.isNull(), None in self).otherwise(
            attribute.cast("string").isin(list(self - {None}))
        )


def run_metric_requests(star: StarSchema, requests_df: DataFrame) -> DataFrame:
    """Return one row per request, group and metric. An invalid request yields one row with the error in `refusal`.

    Each request has a `request_id`, plus the `metrics`, `group_by`, `filters` and `role_name` passed to `answer`.

    Each request gets its own query plan so that its filters are pushed down to the scan. Requests in a batch run as
    separate concurrent jobs: in a single job, Spark would re-plan all of them whenever any stage completed.
    """
    result_dfs = [create_empty_df(star.spark, _RESULT_SCHEMA)]
    for batch in batched(requests_df.toLocalIterator(), _REQUEST_BATCH_SIZE):
        with temporary_pins(star.spark) as hold:
            batch_dfs = run_concurrently(
                star.spark,
                *(
                    partial(_run_metric_request, star, request, hold)
                    for request in batch
                ),
            )
            result_dfs.append(pin(union_all(batch_dfs)))
    return union_all(result_dfs)


def _run_metric_request(
    star: StarSchema, request: Row, hold: Materialiser
) -> DataFrame:
    try:
        result_df = hold(
            answer(
                star,
                request.metrics,
                request.group_by,
                request.filters,
                request.role_name,
            )
        )
    except BadRequest as error:
        result_df = create_literal_df(star.spark, [(str(error),)], refusal="STRING")
    return result_df.selectExpr(
        f"bigint({literal(request.request_id)}) AS request_id", "*"
    )


def answer(
    star: StarSchema,
    metrics: Sequence[str] | None,
    group_by: Sequence[str] | None = None,
    filters: Sequence[tuple[str, str | None]] | None = None,
    role_name: str | None = None,
) -> DataFrame:
    """Compute a request's `metric_value` per `metric_name` and non-empty group. Raise `BadRequest` if it is invalid.

    Attributes use the names in `ATTRIBUTE_ALIASES` and are cast to string for filtering and for `group_values`. Each
    filter is an (attribute, value) pair. Values for the same attribute are combined with OR, and null matches null.
    Source rollups are included only if the grouping separates them from detail rows, regardless of the filters. A null
    role is unrestricted, null lists are treated as empty, and repeated names are deduplicated.
    """
    metrics, group_aliases = (
        list(dict.fromkeys(names or ())) for names in (metrics, group_by)
    )
    fact = get_fact_for_metrics(metrics)
    group_cols = list(map(_resolve_attribute_alias, group_aliases))
    allowed_values = {}
    for attribute, value in filter(None, filters or ()):
        allowed_values.setdefault(_resolve_attribute_alias(attribute), set()).add(value)
    if "is_total_rollup" in attributes_of(fact) and ROLLUP_SEPARATORS.isdisjoint(
        group_cols
    ):
        allowed_values["is_total_rollup"] = allowed_values.get(
            "is_total_rollup", {"false"}
        ) & {"false"}
    where = {
        attribute: _TextInCondition(values)
        for attribute, values in allowed_values.items()
    }
    metrics_df = measure(
        star,
        identity_mapping(*metrics) | {"counted_rows": Total(fact, "count(*)")},
        group_cols,
        where,
        role=role_name,
    )
    wide_df = metrics_df.where("counted_rows > 0").selectExpr(
        f"{string_array(group_aliases)} AS group_by",
        f"CAST(array({', '.join(f'string({name})' for name in group_cols)}) AS ARRAY<STRING>) AS group_values",
        *(f"double({name}) AS {name}" for name in metrics),
    )
    return wide_df.unpivot(
        ["group_by", "group_values"], metrics, "metric_name", "metric_value"
    )


def _resolve_attribute_alias(attribute: str | None) -> str:
    if attribute not in ATTRIBUTE_ALIASES:
        raise BadRequest(
            f"Unknown attribute {attribute!r}. Choose from: {', '.join(sorted(ATTRIBUTE_ALIASES))}."
        )
    return ATTRIBUTE_ALIASES[attribute]
