"""Parquet tables with atomic multi-table commits.

Rows are always written to a new folder. A commit then publishes one small JSON manifest that lists the paths
of every table. A job that fails before committing leaves the last commit readable, and nothing is ever overwritten
or deleted. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fedstar.operators.joins import broadcast_if_small
from fedstar.sources.scratch import resolve_hadoop_path, create_empty_df, write_parquet

Compactor = Callable[[DataFrame], DataFrame]

_MAX_UNCOMPACTED_FOLDERS = 4


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and data folders, oldest first. With `keys`, newer rows replace older rows with the same key."""

    name: str
    schema: dict
    paths: list[str]
    keys: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class UncommittedTables:
    """Complete tables that a failed job wrote but could not publish, with a digest of the `work` they belong to.

    `pins` holds metadata, by name, for intermediate results the job left in scratch space. These may no longer exist.
    """

    work: str
    tables: list[StoredTable]
    pins: dict[str, dict] = field(default_factory=dict)


@dataclass(frozen=True)
class TableStore:
    """A snapshot of a folder of tables at one committed version.

    `replace`, `append` and `upsert` write rows and return table metadata; readers see the change once that
    is passed to `commit`. `batch_id` is the last micro-batch that a stream committed here. `drafts` are hidden from
    readers and dropped by the next commit, so they are always based on the tables of their own version.
    """

    spark: SparkSession
    root: str
    version: int = 0
    batch_id: int = -1
    tables: dict[str, StoredTable] = field(default_factory=dict)
    drafts: UncommittedTables | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "TableStore":
        """Open the latest version under `root`, or return an empty store if there are no commits."""
        fs, pattern = resolve_hadoop_path(spark, f"{root}/_commits/*.json")
        manifest_files = fs.globStatus(pattern)
        if not manifest_files:
            return cls(spark, root)
        stream = fs.open(manifest_files[len(manifest_files) - 1].getPath())
        try:
            manifest = json.loads(stream.readAllBytes())
        finally:
            stream.close()
        tables = {table["name"]: StoredTable(**table) for table in manifest["tables"]}
        if drafts := manifest.get("drafts"):
            drafts = UncommittedTables(
                **drafts
                | {"tables": [StoredTable(**table) for table in drafts["tables"]]}
            )
        return cls(
            spark, root, manifest["version"], manifest["batch_id"], tables, drafts
        )

    def read(self, name: str) -> DataFrame:
        """Read a committed table."""
        if name not in self.tables:
            raise KeyError(f"No table {name!r} has been committed under {self.root}.")
        return self.scan(self.tables[name])

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it has never been committed."""
        return self.read(name) if name in self.tables else None

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> StoredTable:
        """Replace the table's contents with `rows`. A partitioned table can only be replaced, whole or by partition."""
        # Use a partition-style folder name so that Spark reads partitions from several writes as one table.
        folder = f"write=w{uuid.uuid4().hex}"
        write_parquet(rows, f"{self.root}/{name}/{folder}", partition_by)
        paths = [folder]
        if partition_by:
            fs, pattern = resolve_hadoop_path(
                self.spark, f"{self.root}/{name}/{folder}/{partition_by}=*"
            )
            paths = [
                f"{folder}/{status.getPath().getName()}"
                for status in fs.globStatus(pattern)
            ]
        return StoredTable(name, rows.schema.toNullable().jsonValue(), paths)

    def replace_partitions(
        self, name: str, rows: DataFrame, column: str, values: Collection[int]
    ) -> StoredTable:
        """Replace the partitions in `values` with the matching rows. A partition left without rows is dropped."""
        written = self.replace(
            name, rows.where(rows[column].isin(list(values))), column
        )
        retained_paths = [
            path
            for path in self.tables[name].paths
            if int(path.rpartition("=")[2]) not in values
        ]
        return StoredTable(name, written.schema, retained_paths + written.paths)

    def append(
        self, name: str, rows: DataFrame, fold: Compactor = _identity
    ) -> StoredTable:
        """Append rows to the table. `fold` can reduce the rows of the newest folders during compaction."""
        return self._add(name, rows, [], fold)

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> StoredTable:
        """Upsert rows, replacing stored rows that have the same key. Key comparison is null-safe."""
        return self._add(name, rows, list(keys), _identity)

    def _add(
        self, name: str, rows: DataFrame, keys: list[str], fold: Compactor
    ) -> StoredTable:
        """Write only the new rows, then compact the newest folders unless the preceding one is over twice their size.

        This size-tiered compaction keeps both the folder count and the number of rewrites per row logarithmic.
        """
        self._check_columns(name, rows)
        written = self.replace(name, rows)
        retained_paths = list(self.tables[name].paths) if name in self.tables else []
        merged_paths = written.paths
        if len(retained_paths) >= _MAX_UNCOMPACTED_FOLDERS:
            merged_bytes = self._bytes(name, merged_paths[0])
            while (
                retained_paths
                and (previous_bytes := self._bytes(name, retained_paths[-1]))
                <= 2 * merged_bytes
            ):
                merged_paths = [retained_paths.pop(), *merged_paths]
                merged_bytes = merged_bytes + previous_bytes
        if len(merged_paths) > 1:
            merged_paths = self.replace(
                name,
                fold(self.scan(StoredTable(name, written.schema, merged_paths, keys))),
            ).paths
        return StoredTable(name, written.schema, retained_paths + merged_paths, keys)

    def commit(
        self,
        *changed: StoredTable,
        batch_id: int | None = None,
        drafts: UncommittedTables | None = None,
    ) -> "TableStore":
        """Publish the changed tables atomically and return the new version."""
        tables = self.tables | {table.name: table for table in changed}
        version = self.version + 1
        batch_id = self.batch_id if batch_id is None else batch_id
        manifest = {
            "version": version,
            "batch_id": batch_id,
            "tables": list(map(asdict, tables.values())),
        }
        if drafts:
            manifest["drafts"] = asdict(drafts)
        fs, temp_path = resolve_hadoop_path(
            self.spark, f"{self.root}/_commits/{uuid.uuid4().hex}.draft"
        )
        _, final_path = resolve_hadoop_path(
            self.spark, f"{self.root}/_commits/{version:012}.json"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise RuntimeError(
                f"Another job committed version {version} of {self.root} first."
            )
        return TableStore(self.spark, self.root, version, batch_id, tables, drafts)

    def scan(self, table: StoredTable) -> DataFrame:
        """Read a table that has been written, whether or not it has been committed."""
        schema = StructType.fromJson(table.schema)

        def read_folders(*folders: str) -> DataFrame:
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.root}/{table.name}"
            )
            paths = (f"{self.root}/{table.name}/{folder}" for folder in folders)
            return reader.parquet(*paths).selectExpr(*schema.names)

        if not table.keys:
            return (
                read_folders(*table.paths)
                if table.paths
                else create_empty_df(self.spark, schema)
            )
        key_expr = f"struct({', '.join(table.keys)}) AS _key"
        df = read_folders(table.paths[-1])
        for n, folder in enumerate(table.paths[:-1], 1):
            newer_keys_df = broadcast_if_small(
                read_folders(*table.paths[n:]).selectExpr(key_expr)
            )
            df = df.union(
                read_folders(folder)
                .selectExpr(key_expr, "*")
                .join(newer_keys_df, "_key", "left_anti")
                .drop("_key")
            )
        return df

    def _bytes(self, name: str, folder: str) -> int:
        fs, path = resolve_hadoop_path(self.spark, f"{self.root}/{name}/{folder}")
        return fs.getContentSummary(path).getLength()

    def _check_columns(self, name: str, rows: DataFrame) -> None:
        if name in self.tables:
            stored_schema = StructType.fromJson(self.tables[name].schema).simpleString()
            if stored_schema != rows.schema.simpleString():
                raise ValueError(
                    f"{name} holds {stored_schema}, not {rows.schema.simpleString()}."
                )
