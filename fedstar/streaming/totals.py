"""Running aggregates. Late data is never dropped, because a file for any past period may still arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fedstar.operators.grouping import aggregate_by
from fedstar.plans import staging
from fedstar.plans.facts import BUDGET_SUMS
from fedstar.sources.arrivals import filter_latest_delivery
from fedstar.sources.store import StoredTable, TableStore
from fedstar.streaming.feeds import ORIGIN_COLUMNS, create_store_writer

BUDGET_TOTALS_TABLE = "budget_totals"
LOAD_ACTIVITY = "load_activity"

# A report is late when it is loaded at least this many calendar years after the year it covers.
LATE_AFTER_YEARS = 2

_BUDGET_SPLIT_COLUMNS = {
    "raw_budget_expense": "expense_category",
    "raw_budget_focus_area": "focus_area",
}
_BUDGET_MERGE_AGGREGATES = BUDGET_SUMS | {
    "src_line_count": "sum(src_line_count)",
    "last_load_ts": "max(last_load_ts)",
}
_ACTIVITY_KEYS = ("window_start", "source_sheet")


def budget_totals(
    feed: DataFrame, folder: str, table: str = "raw_budget_expense"
) -> DataStreamWriter:
    """Maintain running totals per organisation, year and expense category (or focus area) as budget lines arrive.

    These groups grow with the data and never expire, so the stored table is their only state. It holds partial
    aggregates per source file, which lets a correction retract that file's contribution.
    """
    group_keys = [
        "entity_code_num",
        "reporting_year",
        _BUDGET_SPLIT_COLUMNS[table],
        *ORIGIN_COLUMNS,
    ]
    staged_df = staging.stage(table, feed)
    lines_df = staged_df.selectExpr(
        *group_keys, *BUDGET_SUMS, "1L AS src_line_count", "load_ts AS last_load_ts"
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return aggregate_by(df, group_keys, **_BUDGET_MERGE_AGGREGATES)

    def append_totals(store: TableStore, batch_df: DataFrame) -> list[StoredTable]:
        return [
            store.append(
                BUDGET_TOTALS_TABLE,
                aggregate_totals(batch_df),
                fold=lambda df: aggregate_totals(filter_latest_delivery(df)),
            )
        ]

    return create_store_writer(lines_df, folder, append_totals)


def read_budget_totals(store: TableStore) -> DataFrame:
    """Read the current totals written by `budget_totals`. A group whose lines were all retracted has no row."""
    partials_df = filter_latest_delivery(store.read(BUDGET_TOTALS_TABLE)).drop(
        *ORIGIN_COLUMNS
    )
    return aggregate_by(
        partials_df,
        [name for name in partials_df.columns if name not in _BUDGET_MERGE_AGGREGATES],
        **_BUDGET_MERGE_AGGREGATES,
    )


def load_activity(feed: DataFrame, folder: str) -> DataStreamWriter:
    """Count the health feed's rows, unusable values and late reports per sheet and load date.

    The windows have no watermark. Their state is only one row per day, sheet and delivered file.
    """
    daily_counts_df = (
        staging.stage("raw_dhis_values", feed)
        .groupBy(F.window("load_ts", "1 day"), "source_sheet", *ORIGIN_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("metric_value")).alias("unusable_values"),
            F.count_if(
                F.year("load_ts") - F.col("reporting_year") >= LATE_AFTER_YEARS
            ).alias("late_rows"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )

    def upsert_counts(store: TableStore, updates_df: DataFrame) -> list[StoredTable]:
        return [
            store.upsert(LOAD_ACTIVITY, updates_df, [*_ACTIVITY_KEYS, *ORIGIN_COLUMNS])
        ]

    return create_store_writer(daily_counts_df, folder, upsert_counts).outputMode(
        "update"
    )


def read_load_activity(store: TableStore) -> DataFrame:
    """Read the current counts written by `load_activity`."""
    aggregates = {
        name: f"sum({name})" for name in ("row_count", "unusable_values", "late_rows")
    }
    return aggregate_by(
        filter_latest_delivery(store.read(LOAD_ACTIVITY)), _ACTIVITY_KEYS, **aggregates
    )
