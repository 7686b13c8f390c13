"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from docfill.schemas import SCHEMAS
from docfill.session import session_defaults, stream_settings
from docfill.sinks.store import Store
from docfill.workspace import scratch_scope

FILES_PER_BATCH = 10_000


def read_table_stream(
    spark: SparkSession, name: str, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the named table from Parquet files arriving in ``path`` or its subdirectories."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .parquet(path)
    )


def start(
    writer: DataStreamWriter, store: Store, name: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query using the checkpoint named ``name`` in ``store``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If it is None, the query processes
    all available files and stops. State is kept on disk unless the session overrides this.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    checkpoint_path = store.path(f"checkpoints/{name}")
    with session_defaults(store.spark, stream_settings(store.spark)):
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )


def start_merging(
    stream: DataFrame,
    merge_batch: Callable[[DataFrame, int], None],
    store: Store,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``merge_batch`` with each batch's new or updated rows and its id.

    The last batch is reprocessed after a failure, so ``merge_batch`` must be idempotent.
    """

    def merge_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            merge_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(merge_with_cleanup)
    return start(writer, store, name, every)
