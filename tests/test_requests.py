import pytest

from fedstar import cli
from fedstar.plans.facts import FACTS
from fedstar.plans.reports.catalogue import ATTRIBUTES
from fedstar.plans.reports.metrics import attributes_of
from fedstar.plans.reports.requests import ATTRIBUTE_ALIASES, run_metric_requests
from fedstar.queries.federation import ad_hoc_metrics, saved_metric_requests
from fedstar.queries.loads import create_initial_load
from fedstar.queries.sql import build_statement
from fedstar.sources import scratch
from tests.small_federation import TABLES
from tests.support import get_physical_plan, write_inputs

REQUEST_SCHEMA = (
    "request_id bigint, metrics array<string>, group_by array<string>,"
    " filters array<struct<attribute: string, value: string>>, role_name string"
)
SERVICES = "services_delivered"
BUDGET = "total_budget"
TOTAL = ("service_type_name", "All visits")
DETAIL = ("service_type_name", "Birth spacing")

# Each case is ((metrics, group_by, filters, role), expected values keyed by metric and group values).
VALID_REQUEST_CASES = {
    "null lists": (([SERVICES], None, None, None), {(SERVICES,): 39}),
    "a total beside a detail": (
        ([SERVICES], [], [TOTAL, DETAIL], None),
        {(SERVICES,): 34},
    ),
    "a total that no group keeps apart": (
        ([SERVICES], [], [TOTAL, ("is_rollup_total", "true")], None),
        {},
    ),
    "a total by name, asked twice": (
        ([SERVICES] * 2, [TOTAL[0]], [TOTAL, None, TOTAL], None),
        {(SERVICES, "All visits"): 30},
    ),
    "a null value": (
        ([SERVICES], ["is_rollup_total"], [("is_rollup_total", None)], None),
        {(SERVICES, None): 1000},
    ),
    "junk among the years": (
        (
            [BUDGET],
            ["full_date", "full_date"],
            [("reporting_year", "2024"), ("reporting_year", "FY'24")],
            None,
        ),
        {(BUDGET, "2024-12-31"): 132.01},
    ),
    "junk for a flag": (
        ([BUDGET], ["reporting_year"], [("is_advocacy", "maybe")], None),
        {},
    ),
    "a regional role": (([BUDGET], [], [], "North desk"), {(BUDGET,): 122}),
    "a role without a grant": (([BUDGET], [], [], "Visitor"), {}),
}
INVALID_REQUEST_CASES = {
    "no metric": ((None, [], [], None), "exactly one fact"),
    "two facts": (([BUDGET, SERVICES], [], [], None), "exactly one fact"),
    "a null metric": (([BUDGET, None], [], [], None), "Unknown metric None"),
    "the region of a fact without a country": (
        ([BUDGET], ["region_name"], [], None),
        "has no attribute",
    ),
    "a name that only the catalogue has": (
        ([BUDGET], ["calendar_year"], [], None),
        "Unknown attribute",
    ),
    "an unrelated filter": (
        ([SERVICES], [], [("gender", "Female")], None),
        "has no attribute 'gender'",
    ),
}


@pytest.fixture(scope="module")
def answers(spark, small_dir, tmp_path_factory) -> dict[str, list]:
    """Run all requests as one batch through the CLI and return the result rows keyed by case."""
    base_dir = tmp_path_factory.mktemp("requests")
    cases = VALID_REQUEST_CASES | INVALID_REQUEST_CASES
    table_names = (
        "fact_health_service",
        "fact_budget_focus_area",
        *ATTRIBUTES,
        "role_grants",
    )
    store = create_initial_load(spark, small_dir).save(*table_names)
    requests = [(i, *request) for i, (request, _) in enumerate(cases.values())]
    spark.createDataFrame(requests, REQUEST_SCHEMA).write.parquet(f"{base_dir}/asked")
    args = cli.parse_args(
        [
            "answer",
            f"{base_dir}/asked",
            "--warehouse",
            store.root,
            "--save",
            f"{base_dir}/answered",
        ]
    )
    args.action(spark, args)
    rows = spark.read.parquet(f"{base_dir}/answered").collect()
    return {
        case: [row for row in rows if row.request_id == i]
        for i, case in enumerate(cases)
    }


@pytest.mark.parametrize("case", VALID_REQUEST_CASES)
def test_valid_request_returns_expected_metrics(answers, case):
    actual = [
        ((row.metric_name, *row.group_values), row.metric_value)
        for row in answers[case]
    ]
    assert actual == list(VALID_REQUEST_CASES[case][1].items())


@pytest.mark.parametrize("case", INVALID_REQUEST_CASES)
def test_invalid_request_is_rejected_without_failing_batch(answers, case):
    (row,) = answers[case]
    assert INVALID_REQUEST_CASES[case][1] in row.refusal and row.metric_value is None


def test_empty_request_batch_returns_no_rows(spark, small_load):
    assert (
        run_metric_requests(
            small_load, spark.createDataFrame([], REQUEST_SCHEMA)
        ).collect()
        == []
    )


def test_all_aliases_resolve_to_catalogue_attributes():
    assert set(ATTRIBUTE_ALIASES.values()) <= set().union(*map(attributes_of, FACTS))


@pytest.fixture(scope="module")
def generated_answers(spark, tables):
    return ad_hoc_metrics(spark, str(tables / "sf0.001"))


@pytest.fixture
def pinned_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame with a `metric_value` column materialised during the test."""
    plans = []

    def write_parquet_spy(df, *args, original_write=scratch.write_parquet):
        plans.extend([get_physical_plan(df)] if "metric_value" in df.columns else [])
        original_write(df, *args)

    monkeypatch.setattr(scratch, "write_parquet", write_parquet_spy)
    return plans


def test_saved_requests_avoid_key_count_subqueries_with_broadcast_disabled(
    spark, tmp_path, configured, pinned_plans
):
    input_dir = write_inputs(tmp_path, **TABLES)
    request = (1, [BUDGET], [], [], "North desk")
    spark.createDataFrame([request], REQUEST_SCHEMA).write.parquet(
        f"{input_dir}/metric_requests.parquet"
    )
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert [
        row.metric_value for row in saved_metric_requests(spark, input_dir).collect()
    ] == [122]
    assert "SortMergeJoin" in pinned_plans[0] and "Subquery" not in "".join(
        pinned_plans
    )
