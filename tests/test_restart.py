"""Test that a restarted build reuses tables completed by the failed attempt only if nothing has changed."""

from dataclasses import replace
from pathlib import Path

import pytest

from fedstar import Extracts, Identities, Load, Settings, TableStore
from fedstar.plans import staging
from fedstar.queries.loads import LATEST_RUN
from fedstar.sources.arrivals import deliver
from fedstar.sources.scratch import describe_materialised, resolve_hadoop_path
from tests.support import LATE_TIMESTAMP, make_arrow_table, to_multiset, write_inputs


class DiskFullStore(TableStore):
    def replace(self, name, df, partition_by=None):
        if name == "dim_project":
            raise OSError("the disk is full")
        return super().replace(name, df, partition_by)


@pytest.mark.parametrize(
    "change", ["nothing", "file", "delivery", "run", "last_year", "before", "commit"]
)
def test_completed_tables_are_reused_only_if_nothing_changed(spark, tmp_path, change):
    input_dir = write_inputs(tmp_path / "in")
    output_dir = str(tmp_path / "out")

    def run_attempt(run=LATEST_RUN, before=None, **settings):
        identities = Identities(
            Extracts(spark, input_dir, before), Settings(**settings)
        )
        load = Load(identities, run, TableStore.open(spark, output_dir))
        load.resume()
        return load.store.commit(
            drafts=load.drafts(load.attempt(["dim_gender"]))
        ).drafts.tables

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("fedstar.plans.load._RULES", {})
        first_tables = run_attempt()
        if change == "file":
            write_inputs(Path(input_dir), raw_total_income=[{"year": "2024"}])
        if change == "delivery":
            deliver(
                input_dir,
                "ref_lists",
                spark.createDataFrame(
                    make_arrow_table("ref_lists", [{"list_name": "region"}])
                ),
            )
        if change == "commit":
            TableStore.open(spark, output_dir).commit()
        overrides = {
            "run": replace(LATEST_RUN, at=LATE_TIMESTAMP),
            "last_year": 2031,
            "before": LATE_TIMESTAMP,
        }
        second_tables = run_attempt(
            **{name: value for name, value in overrides.items() if name == change}
        )
    assert (second_tables == first_tables) == (change == "nothing")


def test_skipped_fact_is_not_prepared(spark, small_load, tmp_path, monkeypatch):
    load = Load(small_load.identities, LATEST_RUN, DiskFullStore(spark, str(tmp_path)))
    prepared_facts = []
    monkeypatch.setattr(load, "fact_rows", lambda name, _: prepared_facts.append(name))
    assert [
        step.status for step in load.attempt(["dim_project", "fact_budget_expense"])
    ] == ["error", "skipped"]
    assert not prepared_facts


@pytest.mark.parametrize("change", ["nothing", "input", "scratch"])
def test_staged_rows_are_reused_only_if_complete_and_up_to_date(
    spark, tmp_path, monkeypatch, change
):
    # Synthetic input: a duplicated row and an empty row.
    rows = [
        {"source_row_number": 1, "year": "2024", "expense_category": "Travel"}
    ] * 2 + [{}]
    input_dir = write_inputs(tmp_path / "in", raw_budget_expense=rows)
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr("fedstar.plans.load._RULES", {})
    monkeypatch.setattr(
        "fedstar.sources.scratch.shared_folder", lambda _: str(tmp_path / "shared 100%")
    )
    monkeypatch.setattr(Load, "_is_whole_build", lambda _: True)

    def run_attempt():
        load = Load(
            Identities(Extracts(spark, input_dir)),
            LATEST_RUN,
            TableStore.open(spark, output_dir),
        )
        load.resume()
        staged_df = load.staged(staging.BUDGET_EXPENSE)
        counted_df = load.tallied(staging.BUDGET_EXPENSE)
        load.store.commit(drafts=load.drafts([]))
        assert to_multiset(staged_df.drop("delivery")) == to_multiset(
            staging.BUDGET_EXPENSE.staged(load.extracts)
        )
        return (
            describe_materialised(staged_df)["files"]
            + describe_materialised(counted_df)["files"]
        )

    first_files = run_attempt()
    if change == "input":
        write_inputs(Path(input_dir), raw_budget_expense=rows[1:])
    if change == "scratch":
        fs, scratch_path = resolve_hadoop_path(spark, first_files[0])
        fs.delete(scratch_path, False)
    assert (run_attempt() == first_files) == (change == "nothing")
