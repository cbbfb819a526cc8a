"""Run streaming queries, committing each micro-batch to the table store as one step."""

import threading
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tellerline.scale.scratch import pin, temporary_pins
from tellerline.session import overridden
from tellerline.sources.books import Books, Step

# Streaming state retains every id seen, so use RocksDB to avoid having to fit it on the heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Streams starting concurrently would restore each other's config overrides and leave them set.
_start_lock = threading.Lock()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on an integer ``key``, within and across micro-batches.

    Streaming deduplication shuffles all rows with the same key to one task. Deduplicating each
    Arrow batch first prevents a heavily duplicated key from causing skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch[key].to_numpy(zero_copy_only=False), return_index=True
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def run_stream(
    store: Books,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[Step, DataFrame], None],
    poll_seconds: int | None = None,
    output_mode: str = "append",
    on_poll: Callable[[], None] | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch until input runs out, or indefinitely if polling.

    Spark replays a batch if it stopped before checkpointing it as complete. The batch id is
    committed with the batch's writes, so a replay is detected and skipped. While polling,
    ``on_poll`` is called between batches, whether or not files arrive.
    """
    checkpoint = store.stream_folder(name)
    write_lock = threading.Lock()

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with write_lock, temporary_pins():
            # Materialize even a skipped batch, or the streaming state would miss its rows.
            materialized = pin(batch)
            if batch_id < store.mark(checkpoint, default=0):
                return
            # Re-read in the main session: a stateful stream's session disables AQE skew handling.
            batch_df = store.spark.read.schema(batch.schema).parquet(materialized.path)

            def process_and_record_batch(step: Step) -> None:
                process_batch(step, batch_df)
                step.mark(checkpoint, batch_id + 1)

            store.run(name, process_and_record_batch)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    with _start_lock, overridden(store.spark, _ROCKSDB_SETTINGS):
        query = writer.start()
    try:
        while poll_seconds and on_poll and not query.awaitTermination(poll_seconds):
            with write_lock:
                on_poll()
        query.awaitTermination()
    finally:
        query.stop()
