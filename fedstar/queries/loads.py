"""Helpers that set up and run the loads behind the predefined queries."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fedstar.concurrency import run_concurrently
from fedstar.config import DEFAULT_SETTINGS, Run, Settings
from fedstar.plans.identity.resolution import Identities
from fedstar.plans.load import Load
from fedstar.sources.extracts import Extracts
from fedstar.sources.scratch import new_scratch_path
from fedstar.sources.store import TableStore

EARLIER_RUN = Run("run-1", datetime(2025, 7, 1))
LATEST_RUN = Run("run-2", datetime(2026, 7, 1))
REPORT_TIME = datetime(2026, 7, 1, 9, 30)


def create_empty_store(spark: SparkSession) -> TableStore:
    """Create an empty table store in a new shared scratch folder."""
    return TableStore(spark, new_scratch_path(spark))


def identities(
    spark: SparkSession,
    data_dir: str,
    before: datetime | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> Identities:
    """Set up identity resolution for the extracts in `data_dir`."""
    return Identities(Extracts(spark, data_dir, before), settings)


def create_initial_load(spark: SparkSession, data_dir: str) -> Load:
    """Create a full load into an empty store."""
    return Load(identities(spark, data_dir), LATEST_RUN, create_empty_store(spark))


def write_and_read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Write one table in an initial load and read it back."""
    return create_initial_load(spark, data_dir).save(name).read(name)


def run_two_loads(
    spark: SparkSession,
    data_dir: str,
    commit: Callable[[Load], TableStore],
    needs: Sequence[Callable[[Identities], DataFrame]] = (
        Identities.canonical_regions,
        Identities.aliases,
    ),
    settings: Settings = DEFAULT_SETTINGS,
) -> tuple[TableStore, TableStore]:
    """Run an initial load and a refresh, and return the store snapshot after each.

    The initial load sees only data that arrived before its run time. Identity resolution does not depend on
    stored state, so the refresh's dependencies (`needs`) are resolved while the initial load is still writing.
    """
    initial_load = Load(
        identities(spark, data_dir, EARLIER_RUN.at, settings),
        EARLIER_RUN,
        create_empty_store(spark),
    )
    latest_identities = identities(spark, data_dir, settings=settings)
    initial_store, *_ = run_concurrently(
        spark,
        partial(commit, initial_load),
        *(partial(resolve, latest_identities) for resolve in needs)
    )
    return initial_store, commit(
        Load(latest_identities, LATEST_RUN, TableStore.open(spark, initial_store.root))
    )


def build_store_after_two_loads(
    spark: SparkSession, data_dir: str, *names: str
) -> TableStore:
    """Return the final store from `run_two_loads`, writing only the named tables in each load."""
    return run_two_loads(spark, data_dir, lambda load: load.save(*names))[1]
