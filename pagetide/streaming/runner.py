"""Helpers to start streaming queries and write their micro-batches exactly once."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetide.runtime.scratch import Snapshot, scratch_scope
from pagetide.runtime.session import default_settings, partition_defaults

# Use RocksDB because deduplicating arbitrarily late data makes the state outgrow memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Default partition count for tables that a stream reads and updates by key.
STATE_TABLE_PARTS = 32
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Checkpoint:
    """Checkpoint location, trigger and state retention settings for a streaming query.

    Attributes:
        path: a directory on shared storage. A query restarted with it resumes where it stopped.
        interval: the trigger interval, such as '1 minute'. If unset, the query processes all
            available input and terminates.
        remember: how long ids are retained for deduplication, such as '7 days'; indefinitely by
            default. The limit cannot be added or removed once the query has run.
    """

    path: str
    interval: str | None = None
    remember: str | None = None

    def __truediv__(self, name: str) -> "Checkpoint":
        return replace(self, path=f"{self.path}/{name}")


def write_files(
    df: DataFrame, path: str, checkpoint: Checkpoint, file_format: str = "parquet"
) -> StreamingQuery:
    """Append a stream to a directory using Spark's file sink."""
    return _start(
        df, df.writeStream.format(file_format).option("path", path), checkpoint
    )


def write_batches(
    df: DataFrame,
    write_fn: Callable[[DataFrame, str], object],
    checkpoint: Checkpoint,
    output_mode: str = "append",
    *,
    snapshot: bool = True,
) -> StreamingQuery:
    """Call ``write_fn(batch_df, tag)`` for each micro-batch.

    The tag is an idempotency key: stable on replay and unique across batches and queries. Tables
    skip any load whose tag they have already committed.

    With ``snapshot``, each batch is materialized first, so ``write_fn`` may read it repeatedly or
    not at all. Disable it only for stateless queries: Spark saves state as the batch is computed.
    """

    def write_tagged_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        tag = f"{query_id}-{batch_id}"
        with scratch_scope():
            if not snapshot:
                write_fn(batch_df, tag)
            elif (materialized := Snapshot(batch_df)).count:
                write_fn(materialized.rows, tag)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(write_tagged_batch)
    return _start(df, writer, checkpoint)


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _start(
    df: DataFrame, writer: DataStreamWriter, checkpoint: Checkpoint
) -> StreamingQuery:
    if checkpoint.interval:
        writer = writer.trigger(processingTime=checkpoint.interval)
    else:
        writer = writer.trigger(availableNow=True)
    # A query copies the session config at startup, so these settings are only needed until then.
    spark = df.sparkSession
    with _START_LOCK, default_settings(
        spark, STATE_SETTINGS | partition_defaults(spark)
    ):
        return writer.option("checkpointLocation", checkpoint.path).start()
