"""Exactly-once writes for the micro-batches of an input table.

The jobs consume the stream from `sources.arrivals.read_input_stream`. Each batch adds only its own rows, tagged with
source file and delivery. Readers filter out rows superseded by a later delivery, and the store periodically compacts
small writes, so results do not depend on arrival order or batch boundaries.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fedstar.sources.store import StoredTable, TableStore

ORIGIN_COLUMNS = ("source_file", "delivery")


def create_store_writer(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[TableStore, DataFrame], Iterable[StoredTable]],
) -> DataStreamWriter:
    """Create a stream writer that commits the tables returned by `process_batch` to the store under `folder`.

    Each commit records the batch id, making writes idempotent. If the job stops before Spark marks the batch
    as complete, the replay finds that id and changes nothing.
    """
    last_committed: list[TableStore] = []

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = (
            last_committed.pop()
            if last_committed
            else TableStore.open(batch_df.sparkSession, folder)
        )
        if batch_id > store.batch_id:
            last_committed.append(
                store.commit(*process_batch(store, batch_df), batch_id=batch_id)
            )
        else:
            # A stateful query saves its state only when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.option(
        "checkpointLocation", f"{folder}/_progress"
    ).foreachBatch(commit_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Use `writer.start()` to keep running instead."""
    writer.trigger(availableNow=True).start().awaitTermination()
