"""Federation-wide reports and ad hoc metric queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fedstar.plans.facts import FACTS
from fedstar.plans.reports import federation
from fedstar.plans.reports.catalogue import ATTRIBUTES
from fedstar.plans.reports.metrics import Condition, measure
from fedstar.plans.reports.requests import run_metric_requests
from fedstar.plans.warehouse import Warehouse
from fedstar.queries.loads import create_initial_load


def count_organisations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organisations by UIN per home region, home country and type."""
    return federation.count_organisations(create_initial_load(spark, data_dir))


def federation_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every metric in the catalogue per year."""
    return federation.federation_scorecard(create_initial_load(spark, data_dir))


def custom_metrics(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = ("services_delivered",),
    by: Sequence[str] = ("calendar_year", "region_name", "service_group"),
    where: Mapping[str, Condition] | None = None,
    role: str | None = None,
) -> DataFrame:
    """Compute one fact table's metrics by any of its attributes, without double-counting source totals. See `measure`."""
    return measure(create_initial_load(spark, data_dir), metrics, by, where, role=role)


def ad_hoc_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the `metric_requests` in `data_dir`, omitting rejected requests."""
    return (
        saved_metric_requests(spark, data_dir)
        .where("refusal IS NULL")
        .drop("group_by", "refusal")
    )


def saved_metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result or rejection reason for each of the `metric_requests` in `data_dir`, loading facts only once."""
    warehouse = Warehouse(
        create_initial_load(spark, data_dir).save(
            *FACTS, *ATTRIBUTES, "role_grants", "frequent_members"
        )
    )
    return run_metric_requests(
        warehouse, spark.read.parquet(f"{data_dir}/metric_requests.parquet")
    )
