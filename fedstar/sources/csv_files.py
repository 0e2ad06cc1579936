"""Ingest CSV deliveries into the input tables and log the status of each file."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedstar.concurrency import run_concurrently
from fedstar.config import Run, utc_now
from fedstar.functions.literals import literal, create_literal_df
from fedstar.operators.grouping import aggregate_by, union_all
from fedstar.operators.joins import broadcast_if_small, lookup
from fedstar.session import defaults
from fedstar.sources.arrivals import REPLACEMENT_KEYS, deliver, open_input_table
from fedstar.sources.exports import (
    count_blocks,
    inspect_files,
    read_records,
    with_lineage,
)
from fedstar.sources.schemas import SCHEMAS
from fedstar.sources.scratch import pin, temporary_pins
from fedstar.sources.store import TableStore

# The input folder's ingestion log table: the `run_steps` columns plus a `row_count` per step.
INGESTION_STEPS = "ingestion_steps"
# The final step of a table's ingestion, which records its resulting row count.
TABLE_COUNT_STEP = "count_stored_rows"


def ingest_csv(
    spark: SparkSession,
    folder: str,
    paths: Mapping[str, str],
    run_id: str,
    multiline: bool | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Ingest the CSV files under each table's path into an input folder and return the logged steps.

    Columns are matched by name, and extra columns are ignored. A raw table's file either has all five lineage
    columns or is a plain export, whose rows are numbered and tagged with `run_id` and `loaded_at` (default: now).
    See `exports` for how the source file and sheet are derived from its path.

    A file with an invalid header or a malformed line is rejected entirely, while other files still load. However,
    files that are replaced together load atomically: a rejected file causes the rest of its workbook, or of the
    curated lists, to be skipped.
    `multiline` sets whether values may contain line breaks; by default this is detected per file.
    """
    run = Run(run_id, loaded_at or utc_now())

    def ingest_with_logging(
        table: str, path: str
    ) -> tuple[DataFrame, Exception | None]:
        started_at, failure = utc_now(), None
        try:
            statuses = _ingest_table(spark, folder, table, path, run, multiline)
        except Exception as error:
            statuses, failure = (
                _build_status_row(spark, path, "error", str(error), None),
                error,
            )
        run_metadata = dict(
            run_id=run_id,
            run_kind="INGEST",
            started_at=started_at,
            completed_at=utc_now(),
            target_name=table,
        )
        log_rows = statuses.selectExpr(
            "*",
            *(f"{literal(value)} AS {name}" for name, value in run_metadata.items()),
        )
        return log_rows.select(*SCHEMAS["run_steps"].names, "row_count"), failure

    with defaults(spark, _get_small_file_conf(spark)):
        results = run_concurrently(
            spark,
            *(
                partial(ingest_with_logging, *table_and_path)
                for table_and_path in paths.items()
            ),
        )
    steps = union_all(steps for steps, _ in results)
    log_store = TableStore.open(spark, folder)
    log_store.commit(log_store.append(INGESTION_STEPS, steps))
    for _, failure in results:
        if failure:
            raise failure
    return steps


def _get_small_file_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that scale the task count with data size rather than file count.

    By default, Spark lists each folder in its own task and adds a 4 MB open cost per file.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "256k",
    }


def _ingest_table(
    spark: SparkSession,
    folder: str,
    table: str,
    path: str,
    run: Run,
    multiline: bool | None,
) -> DataFrame:
    with temporary_pins(spark) as materialise:
        files = inspect_files(spark, path, table)
        files = materialise(
            files
            if multiline is None
            else files.withColumn("is_multiline", F.lit(multiline))
        )
        parsed_records = read_records(files.where("fault IS NULL"), path, table)
        with open_input_table(spark, folder, table).staged(parsed_records) as (
            records,
            commit_delivery,
        ):
            blocks = materialise(count_blocks(records))
            files = pin(_validate_files(files, blocks, table))
            needs_rewrite_expr = (
                "bool_or(row_count > 0 AND (is_export OR status != 'success'))"
            )
            has_accepted_files, needs_rewrite = files.selectExpr(
                "bool_or(status = 'success')", needs_rewrite_expr
            ).first()
            if has_accepted_files and needs_rewrite:
                deliver(
                    folder, table, _get_accepted_records(records, files, blocks, run)
                )
            elif has_accepted_files:
                commit_delivery()
    count_step = _build_status_row(
        spark,
        TABLE_COUNT_STEP,
        "pass",
        None,
        open_input_table(spark, folder, table).count(),
    )
    return count_step.union(files.select("_file", "status", "fault", "row_count"))


def _get_accepted_records(
    records: DataFrame, files: DataFrame, blocks: DataFrame, run: Run
) -> DataFrame:
    """Return the records from accepted files, with lineage columns."""
    accepted_files = files.where("status = 'success'").drop("row_count")
    # Anti-join on the files rejected after parsing: unlike accepted files, they are usually few enough to broadcast.
    rejected_files = files.where("status != 'success' AND row_count > 0").select(
        "_file"
    )
    accepted_records = lookup(records, rejected_files, ["_file"], "left_anti")
    return with_lineage(
        accepted_records, blocks.join(broadcast_if_small(accepted_files), "_file"), run
    )


def _validate_files(files: DataFrame, blocks: DataFrame, table: str) -> DataFrame:
    """Add each file's `row_count` and `status`, and report malformed records in `fault`."""
    counts = aggregate_by(
        blocks, ["_file"], row_count="sum(row_count)", malformed="sum(malformed)"
    )
    fault_expr = (
        "coalesce(fault, IF(malformed > 0, malformed || ' lines are malformed.', NULL))"
    )
    files_with_counts = files.join(
        broadcast_if_small(counts), "_file", "left"
    ).withColumn("fault", F.expr(fault_expr))
    atomic_group_key = (
        "coalesce(source_file, _file)" if table in REPLACEMENT_KEYS else "is_export"
    )
    status_expr = f"IF(fault IS NULL, IF(count(fault) OVER (PARTITION BY {atomic_group_key}) = 0, 'success', 'skipped'), 'error')"
    return files_with_counts.fillna(0, "row_count").selectExpr(
        "*", f"{status_expr} AS status"
    )


def _build_status_row(spark: SparkSession, *values: str | int | None) -> DataFrame:
    column_types = {
        "step_name": "STRING",
        "status": "STRING",
        "error_message": "STRING",
        "row_count": "BIGINT",
    }
    return create_literal_df(spark, [values], **column_types)
