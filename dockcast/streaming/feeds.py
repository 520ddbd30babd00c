"""Streaming ingestion of the station and weather feeds.

Readings may arrive arbitrarily late, so no watermark could bound Spark's built-in deduplication state.
Each batch is instead deduplicated against the target table, reading only the day partitions that the batch touches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockcast.plans.ingest import add_forecasts, add_readings
from dockcast.runtime import repartition_small_scan
from dockcast.schemas import STATION_POLLS_SCHEMA, WEATHER_POLLS_SCHEMA
from dockcast.sources.feeds import parse_station_feed, parse_weather_feed
from dockcast.sources.streams import read_stream
from dockcast.sources.tables import Source, Table
from dockcast.streaming.runner import cached, start


def stream_station_feed(
    spark: SparkSession,
    polls: Source,
    table: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse incoming station feed polls and append the deduplicated readings."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(parse_station_feed(repartition_small_scan(batch_df))) as parsed_df:
            add_readings(Table(batch_df.sparkSession, table), parsed_df, label)

    return start(
        read_stream(spark, polls, STATION_POLLS_SCHEMA),
        process_batch,
        progress,
        interval,
    )


def stream_weather_feed(
    spark: SparkSession,
    answers: Source,
    table: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse incoming weather responses and append the first forecast received for each station and time."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(parse_weather_feed(repartition_small_scan(batch_df))) as parsed_df:
            add_forecasts(Table(batch_df.sparkSession, table), parsed_df, label)

    return start(
        read_stream(spark, answers, WEATHER_POLLS_SCHEMA),
        process_batch,
        progress,
        interval,
    )
