"""Command-line interface. See `python -m fedstar <command> --help` for usage."""

import argparse
import logging
import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fedstar.config import DEFAULT_SETTINGS, Run, Settings, utc_now
from fedstar.functions.literals import literal
from fedstar.plans.corrections import apply_corrections
from fedstar.plans.identity.resolution import Identities
from fedstar.plans.reports.index import REPORTS
from fedstar.plans.reports.metrics import measure
from fedstar.plans.reports.requests import run_metric_requests
from fedstar.plans.tracing import TRACED_TABLES, trace_rows
from fedstar.plans.warehouse import Warehouse, build, connect
from fedstar.session import get_session
from fedstar.sources.arrivals import RawTable, read_input_stream
from fedstar.sources.csv_files import ingest_csv
from fedstar.sources.extracts import Extracts
from fedstar.sources.schemas import RAW_CELLS, SCHEMAS
from fedstar.sources.scratch import discard_scratch
from fedstar.streaming import registry, screening, totals
from fedstar.streaming.feeds import run_available_now

# Raw source table for each streaming job.
_FEED_TABLES = {
    "budget_totals": "raw_budget_expense",
    "focus_area_totals": "raw_budget_focus_area",
    "load_activity": "raw_dhis_values",
    "response_screening": "raw_humanitarian_er",
    "organisation_registry": "raw_membership_details",
}


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    steps_df = ingest_csv(
        spark, args.input, {args.table: args.csv}, args.run_id, loaded_at=args.at
    )
    errors_df = steps_df.where("status = 'error'").select("step_name", "error_message")
    if error_count := errors_df.count():
        errors_df.show(truncate=False)
        raise SystemExit(f"{error_count} files were refused.")


def _run_build(spark: SparkSession, args: argparse.Namespace) -> None:
    run = Run(args.run_id, args.at or utc_now())
    counts_df = build(
        spark, args.input, args.warehouse, run, args.settings, args.before
    ).row_counts()
    counts_df.orderBy("table_name").show(100, truncate=False)


def _run_correct(spark: SparkSession, args: argparse.Namespace) -> None:
    run = Run(args.run_id, args.at or utc_now())
    totals_df = apply_corrections(
        spark, args.input, args.warehouse, run, args.settings
    ).view("fact_control_totals")
    totals_df.where(f"load_ts = {literal(run.at)}").orderBy(
        "table_name", "date_key"
    ).show(200, truncate=False)


def _run_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for row in RawTable(spark, args.input, args.table).superseded().toLocalIterator():
        print(f"{args.input}/{row.path}")


def _run_trace(spark: SparkSession, args: argparse.Namespace) -> None:
    _save_or_show(
        trace_rows(Identities(Extracts(spark, args.input), args.settings), args.tables),
        args,
    )


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _save_or_show(connect(spark, args.warehouse).sql(args.query), args)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    _save_or_show(Warehouse.open(spark, args.warehouse).view(args.name), args)


def _run_measure(spark: SparkSession, args: argparse.Namespace) -> None:
    filters: dict[str, list[str]] = {}
    for condition in args.where:
        attribute, _, value = condition.partition("=")
        filters.setdefault(attribute, []).append(value)
    _save_or_show(
        measure(
            Warehouse.open(spark, args.warehouse),
            args.metrics,
            args.by,
            filters,
            role=args.role,
        ),
        args,
    )


def _run_answer(spark: SparkSession, args: argparse.Namespace) -> None:
    _save_or_show(
        run_metric_requests(
            Warehouse.open(spark, args.warehouse), spark.read.parquet(args.requests)
        ),
        args,
    )


def _save_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream_df = read_input_stream(
        spark, args.input, _FEED_TABLES[args.job], args.files_per_batch
    )
    match args.job:
        case "budget_totals" | "focus_area_totals":
            writer = totals.budget_totals(
                stream_df, args.output, _FEED_TABLES[args.job]
            )
        case "load_activity":
            writer = totals.load_activity(stream_df, args.output)
        case "response_screening":
            identities = Identities(Extracts(spark, args.input), args.settings)
            writer = screening.response_screening(stream_df, identities, args.output)
        case _:
            writer = registry.organisation_registry(
                stream_df, args.output, args.settings
            )
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, storing the selected subcommand's handler in `action`."""
    parser = argparse.ArgumentParser(
        "fedstar", description="Build and query a federation's warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, summary, *parents):
        cmd = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        cmd.set_defaults(action=handler)
        return cmd

    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--save", help="write all rows to this new Parquet folder instead of printing"
    )
    output_opts.add_argument(
        "--rows", type=int, default=50, help="number of rows to print"
    )

    query_opts = argparse.ArgumentParser(add_help=False, parents=[output_opts])
    query_opts.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )

    load_opts = argparse.ArgumentParser(add_help=False)
    load_opts.add_argument("--input", required=True, help="folder of the input tables")
    load_opts.add_argument(
        "--settings",
        type=Settings.from_toml,
        default=DEFAULT_SETTINGS,
        help="TOML file of rules",
    )

    run_opts = argparse.ArgumentParser(add_help=False)
    run_opts.add_argument(
        "--run-id",
        default=uuid.uuid4().hex,
        help="name of the run (default: a random one)",
    )
    run_opts.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="time of the run (default: now, in UTC)",
    )

    cmd = add_command(
        "ingest",
        _run_ingest,
        "Load CSV files, with or without lineage, into an input table.",
        run_opts,
    )
    cmd.add_argument("table", choices=SCHEMAS)
    cmd.add_argument("csv", help="a CSV file, or a folder of them")
    cmd.add_argument("--input", required=True, help="folder of the input tables")

    cmd = add_command(
        "superseded",
        _run_superseded,
        "List the replaced copies of a raw table's files, for clearing.",
    )
    cmd.add_argument("table", choices=RAW_CELLS)
    cmd.add_argument("--input", required=True, help="folder of the input tables")

    cmd = add_command(
        "build",
        _run_build,
        "Build the warehouse, or refresh it if it exists.",
        load_opts,
        run_opts,
    )
    cmd.add_argument("--warehouse", required=True, help="folder of the warehouse")
    cmd.add_argument(
        "--before",
        type=datetime.fromisoformat,
        help="ignore what arrived from this time on",
    )

    cmd = add_command(
        "correct",
        _run_correct,
        "Apply new deliveries to just the years they touch.",
        load_opts,
        run_opts,
    )
    cmd.add_argument("--warehouse", required=True, help="folder of the warehouse")

    cmd = add_command(
        "trace",
        _run_trace,
        "Say what becomes of every raw line.",
        load_opts,
        output_opts,
    )
    cmd.add_argument(
        "--tables", nargs="+", choices=TRACED_TABLES, default=TRACED_TABLES
    )

    cmd = add_command(
        "sql",
        _run_sql,
        "Run a query over the warehouse's tables and views.",
        query_opts,
    )
    cmd.add_argument("query")

    cmd = add_command(
        "report", _run_report, "Show a report or a stored table.", query_opts
    )
    cmd.add_argument("name", help=f"a table, or one of: {', '.join(REPORTS)}")

    cmd = add_command(
        "measure",
        _run_measure,
        "Compute metrics of one fact by any of its attributes.",
        query_opts,
    )
    cmd.add_argument("metrics", nargs="+")
    cmd.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    cmd.add_argument(
        "--where",
        nargs="+",
        default=[],
        metavar="ATTRIBUTE=VALUE",
        help="values to allow",
    )
    cmd.add_argument(
        "--role", help="count only the organisations that this role may see"
    )

    cmd = add_command(
        "answer",
        _run_answer,
        "Answer a table of saved requests for metrics.",
        query_opts,
    )
    cmd.add_argument("requests", help="Parquet file or folder of the requests")

    cmd = add_command(
        "stream", _run_stream, "Bring a streaming job's tables up to date.", load_opts
    )
    cmd.add_argument("job", choices=_FEED_TABLES)
    cmd.add_argument(
        "--output", required=True, help="folder of the job's tables and progress"
    )
    cmd.add_argument("--files-per-batch", type=int)
    cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '10 minutes' or so",
    )
    return parser.parse_args(argv)


def main() -> None:
    """Run one command in its own Spark application."""
    args = parse_args()
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = get_session()
    try:
        args.action(spark, args)
    finally:
        discard_scratch(spark)
        spark.stop()
