"""Queries that build the warehouse end to end and summarise the stored output."""

from pyspark.sql import DataFrame, SparkSession

from fedstar.functions.literals import literal, create_literal_df
from fedstar.functions.measures import money_sum
from fedstar.plans.load import MODEL_TABLES, Load, get_load_mode
from fedstar.plans.reports.index import KPI_MEASURES
from fedstar.plans.warehouse import Warehouse, build, build_from, connect
from fedstar.queries.loads import LATEST_RUN, run_two_loads
from fedstar.sources.scratch import new_scratch_path, write_parquet
from fedstar.sources.store import TableStore


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and its governance tables in one full load and return their row counts."""
    return build(spark, data_dir, new_scratch_path(spark), LATEST_RUN).row_counts()


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse as of the earlier run, then refresh it in place with everything that arrived since."""
    initial, refreshed = map(
        Warehouse, run_two_loads(spark, data_dir, lambda load: build_from(load).store)
    )
    load_modes = [(name, get_load_mode(name)) for name in MODEL_TABLES]
    return (
        create_literal_df(spark, load_modes, table_name="STRING", load_mode="STRING")
        .join(
            initial.row_counts().withColumnRenamed("row_count", "rows_after_run1"),
            "table_name",
        )
        .join(
            refreshed.row_counts().withColumnRenamed("row_count", "rows_after_run2"),
            "table_name",
        )
    )


def reopen_published_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each KPI view's yearly totals from a separate session, after the initial build and after a refresh."""
    result_paths: list[str] = []

    def build_and_query_views(load: Load) -> TableStore:
        store = build_from(load).store
        result_paths.append(new_scratch_path(spark))
        view_queries = (
            f"""SELECT {len(result_paths)} AS run, {literal(view)} AS view_name, calendar_year, count(*) AS row_count,
                       {money_sum(f"coalesce(CAST({measure} AS DECIMAL(38, 2)), 0)")} AS measure_total
                FROM {view} GROUP BY calendar_year"""
            for view, measure in KPI_MEASURES.items()
        )
        write_parquet(
            connect(spark, store.root).sql(" UNION ALL ".join(view_queries)),
            result_paths[-1],
        )
        return store

    run_two_loads(spark, data_dir, build_and_query_views)
    return spark.read.parquet(*result_paths)
