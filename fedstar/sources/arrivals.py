"""Storage for input tables and their deliveries, read by both batch and streaming jobs.

The base table is `<table>.parquet`, a file or a folder. Each delivery adds an immutable folder,
`<table>.delivery-<number>`, committed by an atomic rename. For each source file, decision or logged run, only rows
from the latest delivery are current, so a correction writes its own rows and rewrites at most the affected partitions.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from fedstar.concurrency import once
from fedstar.functions.literals import literal
from fedstar.operators.grouping import aggregate_by, union_all
from fedstar.operators.joins import lookup
from fedstar.sources.schemas import RAW_CELLS, SCHEMAS
from fedstar.sources.scratch import (
    resolve_hadoop_path,
    create_empty_df,
    pin,
    temporary_folder,
    temporary_pins,
    write_parquet,
)

# A delivery replaces all rows with a matching key. Curated lists are omitted because they are fully overwritten.
REPLACEMENT_KEYS = dict.fromkeys(RAW_CELLS, "source_file") | {
    "resolution_decisions": "decision_id",
    "run_steps": "run_id",
}

_MANIFEST_SCHEMA = "source_file string, delivery bigint, path string, row_count bigint"
# Source files are hashed into this many groups. Large groups are split by Spark's advisory partition size.
_FILE_GROUPS = 64
# Maximum rows per Parquet file when rows are already clustered by source file and need no shuffle. A power of two.
_PIECE_ROWS = 1 << 18
# Rows are considered clustered if source files are split at most this many times on average.
_MAX_FILE_SPLITS = 4
_RAW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
}
_IS_REPLACED = "delivery < coalesce(_latest, 0)"


class InputTable:
    """A snapshot of an input table with all deliveries so far applied."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self._schema = StructType([*SCHEMAS[name], StructField("delivery", LongType())])
        self._plain = f"{name}.parquet"
        fs, pattern = resolve_hadoop_path(spark, f"{folder}/{name}.delivery-*")
        statuses = fs.globStatus(pattern)
        self.deliveries = (
            int(statuses[len(statuses) - 1].getPath().getName().rpartition("-")[2])
            if statuses
            else 0
        )

    def exists(self) -> bool:
        """Return whether the base table or any delivery exists."""
        return self.deliveries > 0 or self._has_plain()

    def rows(self) -> DataFrame:
        """Return the current rows with their `delivery` number (0 for the base table)."""
        delivery_paths = [
            f"{self._delivery(n)}/rows" for n in range(1, self.deliveries + 1)
        ]
        if not delivery_paths or self.name not in REPLACEMENT_KEYS:
            return self._read(delivery_paths[-1:] or [self._plain])
        all_rows = self._read([self._plain] * self._has_plain() + delivery_paths)
        return filter_latest_delivery(
            all_rows, REPLACEMENT_KEYS[self.name], among=self._read(delivery_paths)
        )

    def count(self) -> int:
        """Return the current row count."""
        return self.rows().count() if self.exists() else 0

    def feed(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream all rows, including superseded ones, with their `delivery` number."""
        reader = self.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(
            f"{self.folder}/{self.name}.{{parquet,delivery-*/rows}}"
        ).fillna(0, "delivery")

    def deliver(self, rows: DataFrame) -> None:
        """Commit `rows` as the next delivery."""
        with self._next_delivery() as staging_dir:
            write_parquet(self._numbered(rows), f"{staging_dir}/rows")

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator[tuple[DataFrame, Callable[[], None]]]:
        """Temporarily materialise rows for validation. They must have the declared types but may have extra columns.

        Yields the staged rows and a callback that commits them all as a delivery. The staged rows cannot be read
        after the commit.
        """
        with temporary_pins(self.spark) as materialise:
            staged_rows = materialise(rows)
            yield staged_rows, partial(self.deliver, staged_rows)

    def _numbered(self, rows: DataFrame) -> DataFrame:
        typed_rows = rows.select(*SCHEMAS[self.name].names).to(SCHEMAS[self.name])
        return typed_rows.selectExpr("*", f"{self.deliveries + 1}L AS delivery")

    @contextmanager
    def _next_delivery(self) -> Iterator[str]:
        fs, staging_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/_drafts/{uuid.uuid4().hex}"
        )
        _, final_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/{self._delivery(self.deliveries + 1)}"
        )
        yield staging_path.toString()
        if fs.exists(final_path) or not fs.rename(staging_path, final_path):
            raise RuntimeError(
                f"Another job made delivery {self.deliveries + 1} of {self.name} first."
            )

    def _delivery(self, number: int) -> str:
        return f"{self.name}.delivery-{number:09}"

    def _has_plain(self) -> bool:
        fs, base_path = resolve_hadoop_path(self.spark, f"{self.folder}/{self._plain}")
        return fs.exists(base_path)

    def _read(self, paths: Iterable[str], *extra_exprs: str) -> DataFrame:
        full_paths = [f"{self.folder}/{path}" for path in sorted(paths)]
        reader = self.spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        rows = (
            reader.parquet(*full_paths)
            if full_paths
            else create_empty_df(self.spark, self._schema)
        )
        return rows.selectExpr(
            *SCHEMAS[self.name].names, "coalesce(delivery, 0) AS delivery", *extra_exprs
        )


class RawTable(InputTable):
    """A raw table whose deliveries pack any number of source files into partitions of bounded size.

    Each delivery includes a manifest (`register`) that maps every source file to the partitions holding its current
    version. Reads scan only those partitions, so they need no join to deduplicate. A partition or base table file
    stays in use until a delivery replaces some of its rows; only then are its remaining rows rewritten (copy-on-write).
    """

    def rows(self, source_files: DataFrame | None = None) -> DataFrame:
        """Return the current rows with their `delivery` number, optionally filtered to `source_files`."""
        if source_files is not None:
            rows = self._read(
                _collect_paths(
                    lookup(self.register(), source_files, ["source_file"], "left_semi")
                )
            )
            return lookup(rows, source_files, ["source_file"], "left_semi").select(
                *rows.columns
            )
        if not self.deliveries:
            return self._read([self._plain])
        rows = self._read(
            path for path, is_current in self._registered().items() if is_current
        )
        if untracked_paths := self._landed():
            delivered_entries = self._stored_register().where("delivery > 0")
            return rows.unionByName(
                lookup(
                    self._read(untracked_paths),
                    delivered_entries,
                    ["source_file"],
                    "left_anti",
                )
            )
        return rows

    def count(self) -> int:
        """Return the current row count from the manifest."""
        return self.register().selectExpr("coalesce(sum(row_count), 0)").first()[0]

    def register(self) -> DataFrame:
        """Return the manifest: each `source_file` with its latest `delivery` and its `row_count` per `path`."""
        entries = self._entries().where("source_file IS NOT NULL")
        return (
            filter_latest_delivery(entries)
            if self.deliveries and self._landed()
            else entries
        )

    def superseded(self) -> DataFrame:
        """Return the `path`, relative to the input folder, of each partition or base table file no longer read."""
        manifest_paths = [
            f"{self.folder}/{self._delivery(n)}/register"
            for n in range(1, self.deliveries + 1)
        ]
        all_entries = (
            self.spark.read.schema(_MANIFEST_SCHEMA).parquet(*manifest_paths)
            if manifest_paths
            else self._stored_register()
        )
        return all_entries.select("path").subtract(
            self._stored_register().where("source_file IS NOT NULL").select("path")
        )

    def deliver(self, rows: DataFrame) -> None:
        """Commit `rows` as the next delivery, replacing every source file that appears in them."""
        with self._next_delivery() as staging_dir:
            self._write_register(
                self._laid_out(self._numbered(rows), staging_dir, "rows"), staging_dir
            )

    @contextmanager
    def staged(self, rows: DataFrame) -> Iterator[tuple[DataFrame, Callable[[], None]]]:
        """See `InputTable.staged`. Rows already clustered by source file are committed without a rewrite."""

        def commit_delivery() -> None:
            with self._next_delivery() as staging_dir:
                new_entries = self._entered(staged_rows, "rows")
                if _counts_show_file_clustering(new_entries, "path"):
                    _move_folder(self.spark, temp_dir, f"{staging_dir}/rows")
                else:
                    new_entries = self._entered(
                        _write_by_file_group(
                            self._numbered(staged_rows), f"{staging_dir}/rows"
                        ),
                        "rows",
                    )
                self._write_register(new_entries, staging_dir)

        with temporary_folder(self.spark, f"{self.folder}/_drafts") as temp_dir:
            staged_rows = _write_without_shuffle(
                rows.selectExpr("*", f"{self.deliveries + 1}L AS delivery"), temp_dir
            )
            yield staged_rows.select(*rows.columns), commit_delivery

    def _write_register(self, new_entries: DataFrame, staging_dir: str) -> None:
        """Write the updated manifest, rewriting any current rows from partitions that this delivery makes stale."""
        existing_entries = self._entries()
        manifest_parts = [new_entries, existing_entries]
        delivered_entries = union_all(manifest_parts).where("delivery > 0")
        status_aggs = {
            "is_stale": f"bool_or({_IS_REPLACED})",
            "has_survivors": f"NOT bool_and({_IS_REPLACED})",
        }
        stale_partitions = pin(
            aggregate_by(
                _with_latest_delivery(
                    existing_entries, "source_file", delivered_entries
                ),
                ["path"],
                **status_aggs,
            ).where("is_stale")
        )
        if collected_partitions := stale_partitions.collect():
            stale_paths = stale_partitions.select("path")
            # Keep a tombstone (null source_file) for each stale base table file so it is not mistaken for a new one.
            tombstones = stale_paths.where(f"startswith(path, {literal(self._plain)})")
            manifest_parts = [
                new_entries,
                lookup(existing_entries, stale_paths, ["path"], "left_anti"),
                tombstones,
            ]
        if rewrite_paths := [
            partition.path
            for partition in collected_partitions
            if partition.has_survivors
        ]:
            manifest_parts.append(
                self._laid_out(
                    filter_latest_delivery(
                        self._read(rewrite_paths), among=delivered_entries
                    ),
                    staging_dir,
                    "carried",
                )
            )
        write_parquet(
            union_all(manifest_parts).hint("rebalance"), f"{staging_dir}/register"
        )

    def _laid_out(self, rows: DataFrame, staging_dir: str, subdir: str) -> DataFrame:
        """Write rows clustered by source file and return their manifest entries."""
        write = (
            _write_without_shuffle
            if _is_clustered_by_file(rows)
            else _write_by_file_group
        )
        return self._entered(write(rows, f"{staging_dir}/{subdir}"), subdir)

    def _entered(self, written_rows: DataFrame, subdir: str) -> DataFrame:
        path_expr = f"{literal(f'{self._delivery(self.deliveries + 1)}/{subdir}/')} || _partition AS path"
        return pin(
            _build_manifest_entries(
                written_rows.selectExpr("source_file", "delivery", path_expr)
            )
        )

    @once
    def _stored_register(self) -> DataFrame:
        if not self.deliveries:
            return create_empty_df(self.spark, _MANIFEST_SCHEMA)
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/{self._delivery(self.deliveries)}/register"
        )

    @once
    def _registered(self) -> dict[str, bool]:
        """Map each manifest path to whether it is current. Scan planning needs these paths on the driver anyway."""
        path_statuses = aggregate_by(
            self._stored_register(),
            ["path"],
            is_current="bool_or(source_file IS NOT NULL)",
        )
        return dict(path_statuses.collect()) if self.deliveries else {}

    @once
    def _landed(self) -> set[str]:
        """Return the base table files not yet tracked in the manifest."""
        file_uris = self._read([self._plain]).inputFiles() if self._has_plain() else []
        paths = (
            self._plain + unquote(uri.rpartition(f"/{self._plain}")[2])
            for uri in file_uris
        )
        return set(paths) - set(self._registered())

    @once
    def _entries(self) -> DataFrame:
        if not self._landed():
            return self._stored_register()
        suffix_expr = f"substring_index(uri, {literal(f'/{self._plain}')}, -1)"
        path_expr = f"{literal(self._plain)} || url_decode(replace({suffix_expr}, '+', '%2B')) AS path"
        untracked_entries = _build_manifest_entries(
            self._read(self._landed(), "_metadata.file_path AS path")
        ).withColumnRenamed("path", "uri")
        return self._stored_register().union(
            pin(
                untracked_entries.selectExpr(
                    "source_file", "delivery", path_expr, "row_count"
                )
            )
        )


def _is_clustered_by_file(rows: DataFrame) -> bool:
    """Return whether the rows fill more than one output file and are already clustered by source file."""
    chunked_rows = rows.selectExpr(
        "source_file", f"monotonically_increasing_id() DIV {_PIECE_ROWS} AS piece"
    )
    return _counts_show_file_clustering(
        aggregate_by(chunked_rows, chunked_rows.columns, row_count="count(*)"), "piece"
    )


def _counts_show_file_clustering(row_counts: DataFrame, chunk_column: str) -> bool:
    """Run the `_is_clustered_by_file` check on a precomputed `row_count` per source file and chunk."""
    within_split_limit = f"count(*) <= {_MAX_FILE_SPLITS} * (approx_count_distinct(source_file) + approx_count_distinct({chunk_column}))"
    return bool(
        row_counts.selectExpr(
            f"sum(row_count) > {_PIECE_ROWS} AND {within_split_limit}"
        ).first()[0]
    )


def write_raw(
    rows: DataFrame,
    folder: str,
    partition_by: str | None = None,
    file_rows: int | None = None,
) -> None:
    """Write raw rows to a new folder with Parquet options tuned for untyped text.

    Zstandard compresses this text better and faster than dictionary encoding. Values are cleaned before they are
    compared, so their min/max statistics would never enable data skipping.
    """
    columns_without_stats = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name != "source_sheet"
    ]
    write_options = _RAW_WRITE_OPTIONS | {
        f"parquet.column.statistics.enabled#{name}": "false"
        for name in columns_without_stats
    }
    write_parquet(rows, folder, partition_by, file_rows, write_options)


def _write_without_shuffle(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows without a shuffle or sort, and read them back with a `_partition` column."""
    write_raw(rows, folder, file_rows=_PIECE_ROWS)
    written_rows = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return written_rows.selectExpr("*", "_metadata.file_name AS _partition")


def _write_by_file_group(rows: DataFrame, folder: str) -> DataFrame:
    """Write rows hash-partitioned by source file, splitting large groups, and read them back with `_partition`."""
    rebalanced_rows = rows.selectExpr(
        "*", f"crc32(source_file) % {_FILE_GROUPS} AS _group"
    ).hint("rebalance", "_group")
    partitioned_rows = rebalanced_rows.selectExpr(
        *rows.columns, "concat(_group, '-', spark_partition_id()) AS source"
    )
    write_raw(partitioned_rows, folder, "source")
    written_rows = rows.sparkSession.read.schema(partitioned_rows.schema).parquet(
        folder
    )
    return written_rows.selectExpr("*", "'source=' || source AS _partition")


def _move_folder(spark: SparkSession, folder: str, to: str) -> None:
    (fs, source), (_, target) = resolve_hadoop_path(spark, folder), resolve_hadoop_path(
        spark, to
    )
    if not (fs.mkdirs(target.getParent()) and fs.rename(source, target)):
        raise OSError(f"Could not move {folder} to {to}.")


def _build_manifest_entries(rows: DataFrame) -> DataFrame:
    return aggregate_by(rows, ["source_file", "delivery", "path"], row_count="count(*)")


def _collect_paths(entries: DataFrame) -> list[str]:
    return [entry.path for entry in entries.select("path").distinct().collect()]


def open_input_table(spark: SparkSession, folder: str, name: str) -> InputTable:
    """Open the named table as a `RawTable` if it is raw, otherwise as an `InputTable`."""
    return (RawTable if name in RAW_CELLS else InputTable)(spark, folder, name)


def deliver(folder: str, table: str, rows: DataFrame) -> None:
    """Commit a delivery to an input table. Idempotent: repeating it leaves the table's current data unchanged."""
    open_input_table(rows.sparkSession, folder, table).deliver(rows)


def read_current_rows(
    spark: SparkSession, folder: str, table: str, missing_ok: bool = False
) -> DataFrame:
    """Read an input table's current rows with its declared schema."""
    input_table = open_input_table(spark, folder, table)
    return (
        create_empty_df(spark, SCHEMAS[table])
        if missing_ok and not input_table.exists()
        else input_table.rows().drop("delivery")
    )


def read_input_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream every row written to an input table, with its `delivery` number (0 for the base table)."""
    return open_input_table(spark, folder, table).feed(files_per_batch)


def filter_latest_delivery(
    rows: DataFrame, key: str = "source_file", among: DataFrame | None = None
) -> DataFrame:
    """Drop rows superseded by a later `delivery` of the same key in `among`, which defaults to `rows`."""
    with_latest = _with_latest_delivery(rows, key, rows if among is None else among)
    return with_latest.where(f"NOT {_IS_REPLACED}").select(*rows.columns)


def _with_latest_delivery(rows: DataFrame, key: str, among: DataFrame) -> DataFrame:
    return lookup(rows, aggregate_by(among, [key], _latest="max(delivery)"), [key])
