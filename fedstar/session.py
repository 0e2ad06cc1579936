"""Spark session configuration and the folder shared by the driver and executors.

Any classic session also works. Spark Connect is not supported, because table sizes are read from the JVM.
"""

import functools
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build compiles several hundred distinct stages, far more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# The JVM does not JIT-compile methods over 8,000 bytes, so fall back from whole-stage codegen above that size.
CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Aggregate pushdown answers simple counts from Parquet footers, but requires the DataSource V2 reader.
AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("fedstar").config(
        map=SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local mode falls back to a temporary folder."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_folder()


@functools.cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="fedstar-")
