"""Streaming file sources that read a landing folder or replay a stored table from the beginning."""

from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from dockcast.sources.commits import RECORDS
from dockcast.sources.files import Folder
from dockcast.sources.tables import Source


def read_stream(
    spark: SparkSession, source: Source, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, oldest first. A DataFrame source is returned unchanged.

    The folder may be a table that other jobs append to and compact. However, a file stream reads every appended file,
    so rows from a write that failed just before writing its commit record would be delivered twice.
    """
    if isinstance(source, DataFrame):
        return source
    return spark.readStream.load(
        source,
        "parquet",
        schema,
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
    )


def read_commit_stream(
    spark: SparkSession, root: str, tables: Sequence[str] = ("",)
) -> DataFrame:
    """Return a stream that advances whenever a write to any of the ``tables`` under ``root`` commits."""
    commit_folders = ",".join(f"{table}/{RECORDS}".lstrip("/") for table in tables)
    return spark.readStream.text(f"{root}/{{{commit_folders}}}")


class TableReplay:
    """Replay a stored table as a ``stream`` in its original order, to backfill a streaming job's state.

    The rows are copied to ``folder`` as ``batches``, range-partitioned on ``order_by``. Each batch has at most one file
    per core, so batch size stays constant as the table grows. A batch becomes visible to the stream once published.
    """

    def __init__(
        self, df: DataFrame, order_by: Sequence[str], folder: str, min_batches: int = 3
    ):
        spark = df.sparkSession
        self._waiting = Folder(spark, f"{folder}/waiting")
        self._landing = Folder(spark, f"{folder}/landing")
        num_partitions = max(1, df.rdd.getNumPartitions())
        files_per_batch = min(num_partitions, spark.sparkContext.defaultParallelism)
        partitioned_df = df.repartitionByRange(
            max(num_partitions, min_batches * files_per_batch), *order_by
        )
        batched_df = partitioned_df.withColumn(
            "replay_batch", floor(spark_partition_id() / files_per_batch)
        )
        batched_df.write.partitionBy("replay_batch").parquet(self._waiting.path)
        batch_names = [
            name for name in self._waiting.names() if name.startswith("replay_batch=")
        ]
        self.batches = sorted(batch_names, key=lambda name: int(name.partition("=")[2]))
        if not self.batches:
            # Write one empty batch so that the job still creates its tables.
            df.write.parquet(self._landing.path)
        self._landing.create()
        self.stream = spark.readStream.load(
            self._landing.path, "parquet", df.schema, recursiveFileLookup=True
        )

    def publish(self, batch: str) -> None:
        self._waiting.move(batch, self._landing)


def run_replays(
    start_job: Callable[..., StreamingQuery], *replays: TableReplay
) -> None:
    """Run a streaming job over the replays, publishing one batch per table at a time.

    Each batch is published only after the previous one is processed, so order never depends on file modification times.
    ``start_job`` takes the streams and an ``interval``.
    """
    query = start_job(*[replay.stream for replay in replays], interval="0 seconds")
    try:
        for batches in list(zip_longest(*[replay.batches for replay in replays])) or [
            ()
        ]:
            for replay, batch in zip(replays, batches):
                if batch:
                    replay.publish(batch)
            # Wait twice: the first call may return after a file listing that started before the batch was published.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
