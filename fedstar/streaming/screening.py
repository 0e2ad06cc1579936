"""Routing of incoming emergency responses to the accepted or quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fedstar.concurrency import run_concurrently
from fedstar.functions.cells import to_amount
from fedstar.functions.measures import money_sum
from fedstar.operators.grouping import aggregate_by
from fedstar.plans.identity.resolution import Identities
from fedstar.plans.stewardship import screen_responses
from fedstar.sources.arrivals import filter_latest_delivery
from fedstar.sources.store import StoredTable, TableStore
from fedstar.streaming.feeds import ORIGIN_COLUMNS, create_store_writer

ACCEPTED_TABLE = "accepted_responses"
QUARANTINE_TABLE = "quarantined_responses"

_INTERMEDIATE_COLUMNS = (
    "delivered",
    "is_rejected",
    "reject_rule",
    "review_note",
    "reject_cause",
)


def response_screening(
    raw_responses: DataFrame, identities: Identities, folder: str
) -> DataStreamWriter:
    """Store each response once: typed with resolved identities if accepted, otherwise raw with its rejection rule.

    Identities are resolved before the stream starts and are not refreshed while it runs.
    """
    spark = identities.spark
    run_concurrently(
        spark, identities.acronym_organisations, identities.spelling_places
    )

    def route_batch(store: TableStore, batch_df: DataFrame) -> list[StoredTable]:
        screened_df = screen_responses(batch_df, identities)
        accepted_df = screened_df.where("reject_rule IS NULL").drop(
            *_INTERMEDIATE_COLUMNS
        )
        rejected_df = screened_df.where("reject_rule IS NOT NULL").selectExpr(
            "delivered.*", "reject_rule"
        )
        return run_concurrently(
            spark,
            lambda: store.append(ACCEPTED_TABLE, accepted_df),
            lambda: store.append(QUARANTINE_TABLE, rejected_df),
        )

    return create_store_writer(raw_responses, folder, route_batch)


def summarise_screening_outcomes(store: TableStore) -> DataFrame:
    """Count responses and sum grants per load batch and outcome across both tables. A corrected file counts once."""
    accepted_df = store.read(ACCEPTED_TABLE).selectExpr(
        *ORIGIN_COLUMNS, "load_batch_id", "'ACCEPTED' AS outcome", "grant_usd"
    )
    rejected_df = store.read(QUARANTINE_TABLE).selectExpr(
        *ORIGIN_COLUMNS, "load_batch_id", "reject_rule", to_amount("grant_usd")
    )
    return aggregate_by(
        filter_latest_delivery(accepted_df.union(rejected_df)),
        ["load_batch_id", "outcome"],
        response_count="count(*)",
        grant_usd=money_sum("grant_usd"),
    )
