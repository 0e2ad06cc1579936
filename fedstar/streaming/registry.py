"""Streaming registration of organisations from their membership records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fedstar.config import DEFAULT_SETTINGS, Settings
from fedstar.operators.grouping import aggregate_by
from fedstar.operators.joins import broadcast_if_small
from fedstar.operators.numbering import add_row_numbers
from fedstar.plans import staging
from fedstar.plans.dimensions import permanent_number_sql
from fedstar.plans.identity.organisations import RECORD_ORDER
from fedstar.sources.arrivals import filter_latest_delivery
from fedstar.sources.scratch import temporary_pins
from fedstar.sources.store import StoredTable, TableStore
from fedstar.streaming.feeds import ORIGIN_COLUMNS, create_store_writer

NUMBERS_TABLE = "organisation_numbers"
RECORDS_TABLE = "organisation_records"

_MERGE_AGGREGATES = {"record": "max(record)", "records_seen": "sum(records_seen)"}


def organisation_registry(
    feed: DataFrame, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> DataStreamWriter:
    """Assign a permanent number to each entity when it first appears, and maintain its latest record.

    The stored record includes the ordering columns, so a late-arriving record for an earlier year
    never replaces a newer one.
    """

    def get_latest_records(df: DataFrame) -> DataFrame:
        return aggregate_by(
            df, ["entity_code_num", *ORIGIN_COLUMNS], **_MERGE_AGGREGATES
        )

    def register_batch(store: TableStore, batch_df: DataFrame) -> list[StoredTable]:
        with temporary_pins(store.spark) as materialise:
            incoming_df = materialise(get_latest_records(batch_df))
            return [
                store.append(
                    NUMBERS_TABLE,
                    _assign_permanent_numbers(
                        incoming_df, store.get(NUMBERS_TABLE), settings
                    ),
                ),
                store.append(
                    RECORDS_TABLE,
                    incoming_df,
                    fold=lambda df: get_latest_records(filter_latest_delivery(df)),
                ),
            ]

    record_expr = (
        f"struct({', '.join(RECORD_ORDER)}, ma_acronym, affiliate_name) AS record"
    )
    staged_df = staging.stage("raw_membership_details", feed)
    return create_store_writer(
        staged_df.selectExpr(
            "entity_code_num", *ORIGIN_COLUMNS, record_expr, "1L AS records_seen"
        ),
        folder,
        register_batch,
    )


def _assign_permanent_numbers(
    incoming_df: DataFrame, numbers_df: DataFrame | None, settings: Settings
) -> DataFrame:
    """Assign the next available permanent numbers to new entities. Only the stored table's key column is read."""
    entities_df = incoming_df.select("entity_code_num").dropna().distinct()
    if numbers_df is not None:
        existing_df = numbers_df.join(
            broadcast_if_small(entities_df), "entity_code_num", "left_semi"
        )
        entities_df = entities_df.join(existing_df, "entity_code_num", "left_anti")
    numbered_df = add_row_numbers(
        entities_df,
        ["entity_code_num"],
        "turn",
        0 if numbers_df is None else numbers_df.count(),
    )
    return numbered_df.selectExpr(
        "entity_code_num", f"{permanent_number_sql('turn', settings)} AS ma_uin"
    )


def registered_organisations(store: TableStore) -> DataFrame:
    """Return each organisation's current acronym, name and year. Its number remains even if its records are retracted."""
    records_df = aggregate_by(
        filter_latest_delivery(store.read(RECORDS_TABLE)),
        ["entity_code_num"],
        **_MERGE_AGGREGATES,
    )
    registry_df = store.read(NUMBERS_TABLE).join(records_df, "entity_code_num", "left")
    return registry_df.selectExpr(
        "entity_code_num",
        "ma_uin",
        "record.ma_acronym",
        "record.affiliate_name",
        "record.reporting_year",
        "coalesce(records_seen, 0) AS records_seen",
    )
