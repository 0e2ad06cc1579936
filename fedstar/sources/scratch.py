"""Intermediate results, stored in the shared folder configured by `spark.checkpoint.dir`."""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fedstar.session import defaults, shared_folder

Materialiser = Callable[[DataFrame], DataFrame]

# Maps each shared folder to this process's scratch subfolder.
_OWN_FOLDERS: dict[str, str] = {}
_LOCK = threading.Lock()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{_get_process_folder(spark)}/{uuid.uuid4().hex}"


def _get_process_folder(spark: SparkSession) -> str:
    with _LOCK:
        shared_root = shared_folder(spark)
        return _OWN_FOLDERS.setdefault(
            shared_root, f"{shared_root}/fedstar-{uuid.uuid4().hex}"
        )


def pin(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it also allows
    column pruning and gives downstream joins accurate size statistics.
    """
    return _materialise_at(new_scratch_path(rows.sparkSession), rows)


def materialise_partitioned(
    rows: DataFrame, column: str, values: Sequence[str]
) -> DataFrame:
    """Materialise like `pin`, partitioned by a few `values` of `column` to allow partition pruning.

    Any other value becomes null, so a task can keep one file open per partition and avoid sorting its rows.
    """
    labelled_df = rows.withColumn(
        column, F.when(F.col(column).isin(*values), F.col(column))
    )
    # Spark falls back to sorting on reaching this limit, so set it one above the partition count (values plus null).
    with defaults(
        rows.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(len(values) + 2)},
    ):
        return _materialise_at(new_scratch_path(rows.sparkSession), labelled_df, column)


def describe_materialised(materialised_df: DataFrame) -> dict:
    """Return the schema and files of a `pin` result as JSON-serialisable metadata for `read_materialised`."""
    return {
        "schema": materialised_df.schema.jsonValue(),
        "files": [unquote(uri) for uri in materialised_df.inputFiles()],
    }


def read_materialised(spark: SparkSession, described: dict) -> DataFrame | None:
    """Read the result of an earlier `pin`, or return None if any of its files is missing."""
    try:
        return spark.read.schema(StructType.fromJson(described["schema"])).parquet(
            *described["files"]
        )
    except AnalysisException:
        return None


@contextmanager
def temporary_pins(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function like `pin` that writes to a dedicated temporary folder, which is deleted on exit."""
    with temporary_folder(spark, _get_process_folder(spark)) as folder:
        yield lambda rows: _materialise_at(f"{folder}/{uuid.uuid4().hex}", rows)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique, unused path under `parent` and delete anything left there on exit."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


def _materialise_at(
    path: str, rows: DataFrame, partition_by: str | None = None
) -> DataFrame:
    write_parquet(rows, path, partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_rows: int | None = None,
    encoding: Mapping[str, str] | None = None,
) -> None:
    """Write Parquet to a new folder. The path is only shared after success, so no `_SUCCESS` marker is needed."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    if file_rows:
        writer = writer.option("maxRecordsPerFile", file_rows)
    writer.options(**encoding or {}).parquet(path, partitionBy=partition_by)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, in the form Spark reports for the files under it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def discard_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch subfolders, if any. DataFrames materialised there can no longer be read."""
    with _LOCK:
        while _OWN_FOLDERS:
            fs, hadoop_path = resolve_hadoop_path(spark, _OWN_FOLDERS.popitem()[1])
            fs.delete(hadoop_path, True)
