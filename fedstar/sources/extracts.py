"""Read raw extracts, curated reference lists and auxiliary tables from the input folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fedstar.concurrency import once
from fedstar.functions.literals import literal
from fedstar.operators.grouping import digest
from fedstar.sources.arrivals import InputTable, open_input_table
from fedstar.sources.csv_files import INGESTION_STEPS
from fedstar.sources.schemas import RAW_CELLS, SCHEMAS
from fedstar.sources.scratch import resolve_hadoop_path, create_empty_df
from fedstar.sources.store import TableStore

# Read as empty when missing, since no decisions or run logs exist before the first run.
_AUXILIARY_TABLES = ("resolution_decisions", "run_steps")
_ARRIVAL_COLUMN = dict.fromkeys(RAW_CELLS, "load_ts") | {
    "resolution_decisions": "decided_at"
}


class ReferenceLists:
    """Controlled vocabularies: country, override, region, service_type, method and topic. Each may be any size."""

    def __init__(self, lists: DataFrame):
        self._lists = lists

    def table(self, name: str) -> DataFrame:
        """Return the entries of the named reference list."""
        return self._lists.where(f"list_name = {literal(name)}")


class Extracts:
    """The input tables in a folder, optionally limited to rows that arrived before a cutoff time. See `arrivals`."""

    def __init__(
        self, spark: SparkSession, folder: str, before: datetime | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.before = before

    @once
    def table(self, name: str) -> InputTable:
        """Return a snapshot of an input table, taken on first access. Later deliveries do not affect it."""
        return open_input_table(self.spark, self.folder, name)

    @once
    def read(self, table: str) -> DataFrame:
        """Read an input table with its declared schema."""
        if table in _AUXILIARY_TABLES and not self.table(table).exists():
            return create_empty_df(self.spark, SCHEMAS[table])
        return self.arrived(table).drop("delivery")

    @once
    def arrived(self, table: str) -> DataFrame:
        """Read an input table with each row's `delivery` number."""
        rows = self.table(table).rows()
        if self.before and table in _ARRIVAL_COLUMN:
            return rows.where(f"{_ARRIVAL_COLUMN[table]} < {literal(self.before)}")
        return rows

    @once
    def lists(self) -> ReferenceLists:
        """Return the curated reference lists."""
        return ReferenceLists(self.read("ref_lists"))

    def edition(self) -> str:
        """Return a fingerprint of the inputs from file paths, sizes and modification times, without reading data."""
        # Deliveries are immutable, so the delivery number and manifest are enough to identify their rows.
        pattern = (
            f"{self.folder}/{{{','.join(SCHEMAS)}}}.{{parquet,delivery-*/register}}"
        )
        fs, glob_path = resolve_hadoop_path(self.spark, pattern)
        if not fs.globStatus(glob_path):
            return ""
        delivery_counts = [self.table(name).deliveries for name in SCHEMAS]
        file_listing = self.spark.read.load(
            pattern, "binaryFile", recursiveFileLookup=True
        )
        metadata_digest = file_listing.selectExpr(
            digest(["path", "length", "modificationTime"])
        ).first()[0]
        return repr(
            (
                self.before,
                delivery_counts,
                metadata_digest,
                TableStore.open(self.spark, self.folder).version,
            )
        )

    def ingestion_steps(self) -> DataFrame:
        """Return this folder's ingestion log, or an empty DataFrame if nothing has been ingested."""
        ingestion_log = TableStore.open(self.spark, self.folder).get(INGESTION_STEPS)
        if ingestion_log is None:
            return create_empty_df(self.spark, SCHEMAS["run_steps"]).selectExpr(
                "*", "0L AS row_count"
            )
        return ingestion_log
