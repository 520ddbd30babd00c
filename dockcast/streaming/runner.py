"""Helpers for starting streaming queries that write to tables through ``foreachBatch``."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from dockcast.operators.merging import union_tables
from dockcast.runtime import temporary_defaults
from dockcast.sources.tables import Table

# Keep aggregation state on executor disk in RocksDB with changelog checkpointing, unless the session
# overrides these settings. Spark's default state store keeps all state on the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def start(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(rows, label)`` for each batch. The label is stable across retries."""
    spark = stream_df.sparkSession

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint directory, so a stream with a new checkpoint is not mistaken for a retry.
        batch_handler(
            rows,
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}",
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with temporary_defaults(spark, STATE_STORE_DEFAULTS):
        return writer.start(checkpointLocation=checkpoint_dir)


def start_multi_stream(
    streams: Sequence[DataFrame],
    batch_handler: Callable[..., None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start`, for several streams that share one checkpoint.

    ``batch_handler`` receives one DataFrame per stream, in order, followed by the label.
    """
    stream_names = [f"stream_{index}" for index in range(len(streams))]

    def split_batch(batch_df: DataFrame, label: str) -> None:
        batch_handler(
            *[
                batch_df.filter(col(name).isNotNull()).select(f"{name}.*")
                for name in stream_names
            ],
            label,
        )

    tagged_streams = [
        stream.select(struct("*").alias(name))
        for stream, name in zip(streams, stream_names)
    ]
    return start(union_tables(*tagged_streams), split_batch, checkpoint_dir, interval)


def start_upserts(
    aggregated_df: DataFrame,
    table_path: str,
    keys: Sequence[str],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Materialize a streaming aggregation as a table by upserting the rows that each batch updates."""

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        target_table = Table(batch_df.sparkSession, table_path)
        if target_table.has(label):
            # The rows are already committed, but Spark only saves a batch's state when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            target_table.upsert(batch_df, keys, label)

    return start(aggregated_df, upsert_batch, checkpoint_dir, interval)
