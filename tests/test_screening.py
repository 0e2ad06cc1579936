"""Tests for response screening when the lookup tables are too large to broadcast."""

from fedstar.plans import staging
from fedstar.plans.responses import classify_responses
from fedstar.plans.stewardship import screen_responses
from tests.support import to_multiset, get_physical_plan


def test_joins_shuffle_one_copy_of_each_response(small_load, configured):
    raw_df = staging.RESPONSES.raw(small_load.extracts)
    identities = small_load.identities
    expected = to_multiset(
        classify_responses(staging.stage(staging.RESPONSES.table, raw_df), identities)
    )
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "500",
        }
    )
    screened_df = screen_responses(raw_df, identities)
    join_plan = get_physical_plan(screened_df).partition("SortMergeJoin")[2]
    assert (
        join_plan
        and "delivered#" not in join_plan
        and "reporting_year#" not in join_plan
    )
    assert to_multiset(screened_df.drop("delivered")) == expected
    rejected_rows = to_multiset(
        screened_df.where("reject_rule IS NOT NULL").select("delivered.*")
    )
    assert rejected_rows and rejected_rows <= to_multiset(raw_df)
