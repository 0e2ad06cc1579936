"""Test approximate aggregates against exact results, and ML models against held-out data."""

import math

import numpy as np
import pytest

from fedstar.queries import learning
from fedstar.queries.sql import build_statement
from tests.support import to_multiset, index_by_key, run_sql, write_inputs


@pytest.fixture(params=["generated", "small"])
def folder(request, tables, small_dir):
    return small_dir if request.param == "small" else str(tables / "sf0.01")


def select(
    columns: str, query_name: str, input_dir: str, clauses: str = ""
) -> list[tuple]:
    return run_sql(
        f"SELECT {columns} FROM ({build_statement(query_name)}) {clauses}", input_dir
    )[1]


def test_predicted_reach_beats_median_baseline_on_holdout(spark, tables):
    input_dir = str(tables / "sf0.01")
    train_filter = "reporting_year <= 2024 AND actual_people_reached > 0"
    baseline_sql = f"median(actual_people_reached) FILTER ({train_filter}), count(*) - count(*) FILTER ({train_filter})"
    [(median, holdout_count)] = select(baseline_sql, "stage_responses", input_dir)
    rows = learning.predict_response_reach(spark, input_dir).collect()
    log_reach = np.log(
        [row[2:] for row in rows if (row.actual_people_reached or 0) > 0]
    )
    assert len(rows) == holdout_count
    assert (
        np.abs(log_reach[:, 1] - log_reach[:, 0]).mean()
        <= 0.6 * np.abs(math.log(median) - log_reach[:, 0]).mean()
    )


def test_reach_predictions_have_no_target_leakage(spark, tmp_path):
    def make_response(year, proposed, reached=None, **fields):
        return {
            "year": year,
            "proposed_people_reach": proposed,
            "actual_people_reached": reached,
            **fields,
        }

    train_rows = [make_response("2023", str(n), str(2 * n)) for n in range(10, 400)]
    edge_cases = [
        {},
        make_response(
            None,
            "9" * 18,
            grant_usd="-5",
            start_date="2024-02-02",
            end_date="2020-01-01",
        ),
    ]

    def get_predictions(reported: str) -> dict:
        holdout_row = make_response("2025", "100", reported, fp_services=reported)
        input_dir = write_inputs(
            tmp_path / reported,
            raw_humanitarian_er=[holdout_row, *edge_cases, *train_rows],
        )
        return index_by_key(
            learning.predict_response_reach(spark, input_dir),
            "response_key",
            "predicted_reach",
        )

    predictions = get_predictions("7")
    assert predictions == get_predictions("70000")
    assert predictions[1] == pytest.approx(200, rel=0.1)
    assert len(predictions) == 3 and all(
        0 < value < math.inf for value in predictions.values()
    )


def test_focus_area_suggestions_meet_accuracy_threshold_on_new_projects(spark, tables):
    rows = learning.suggest_focus_area(spark, str(tables / "sf0.01")).collect()
    is_correct = [
        row.suggested_focus_area == row.main_focus_area
        for row in rows
        if row.main_focus_area
    ]
    assert all(row.suggested_focus_area for row in rows)
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.55


def test_suggestions_use_known_tokens_and_fall_back_to_majority_class(spark, tmp_path):
    def make_row(project, area, year="2023", budget="1"):
        return {
            "project_name": project,
            "focus_area": area,
            "year": year,
            "budget_amount": budget,
        }

    train_rows = [make_row(f"{n} clinic", "Care") for n in range(9)] + [
        make_row(f"{n} radio", "Voice") for n in range(10, 16)
    ]
    new_rows = [
        make_row("New RADIO", "B", "2025"),
        make_row("New RADIO", "A", "2025"),
        make_row("New RADIO", None, "2025", "9"),
    ]
    input_dir = write_inputs(
        tmp_path,
        raw_budget_focus_area=[
            *train_rows,
            *new_rows,
            make_row("%", None),
            make_row(" ", "Care"),
        ],
    )
    assert to_multiset(learning.suggest_focus_area(spark, input_dir)) == to_multiset(
        [("New RADIO", "A", "Voice"), ("%", None, "Care")]
    )
    assert {
        row.suggested_focus_area
        for row in learning.suggest_focus_area(spark, input_dir, 2000).collect()
    } == {None}


def test_peer_groups_explain_most_income_mix_variance(spark, tables):
    groups_pdf = (
        learning.income_peer_groups(spark, str(tables / "sf0.01"))
        .drop("entity_code_num")
        .toPandas()
    )
    shares_pdf = groups_pdf.drop(columns="peer_group")
    within_cluster_sse = (
        ((shares_pdf - groups_pdf.groupby("peer_group").transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert set(groups_pdf.peer_group) == {1, 2, 3, 4}
    assert (
        within_cluster_sse
        <= 0.3 * ((shares_pdf - shares_pdf.mean()) ** 2).to_numpy().sum()
    )


def test_peer_groups_exclude_negative_and_empty_incomes(spark, small_dir):
    groups_df = learning.income_peer_groups(spark, small_dir)
    assert index_by_key(groups_df, "entity_code_num", "local_share") == {
        "99": 0.7,
        "100": 0.0,
        "777": 1 / 3,
    }


@pytest.mark.parametrize(
    "local_incomes", [[1], [1, 9], [1, 5, 90], [1] * 6, [1, 1, 9, 9, 9]]
)
def test_peer_groups_handle_few_or_duplicate_income_mixes(
    spark, tmp_path, local_incomes
):
    records = [
        {
            "entity_code": f"A ({n})",
            "federation_income": "1",
            "local_income": str(income),
        }
        for n, income in enumerate(local_incomes)
    ]
    rows = learning.income_peer_groups(
        spark, write_inputs(tmp_path, raw_total_income=records)
    ).collect()
    assert len(rows) == len(records)
    assert {row.peer_group for row in rows} == set(
        range(1, len(set(local_incomes)) + 1)
    )
    assert len({(row.local_share, row.peer_group) for row in rows}) == len(
        set(local_incomes)
    )


def test_models_handle_empty_training_data(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path, raw_humanitarian_er=[{"proposed_people_reach": "50"}, {}]
    )
    predictions = index_by_key(
        learning.predict_response_reach(spark, input_dir),
        "response_key",
        "predicted_reach",
    )
    assert predictions == pytest.approx({1: 50, 2: 1})
    assert learning.income_peer_groups(spark, input_dir).isEmpty()
