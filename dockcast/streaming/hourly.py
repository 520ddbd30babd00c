"""Hourly and live status tables, updated incrementally as readings arrive.

The hourly jobs do not use Spark's state store. Each batch appends its hourly partial aggregates to a day-partitioned
table, merges the partials for the affected hours, and upserts only those hours. Arbitrarily late readings are therefore
included, at the cost of scanning only their own day partition.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockcast.operators import hour_sums
from dockcast.operators.merging import union_tables
from dockcast.operators.readings import get_latest_readings
from dockcast.schemas import (
    STATION_GROUP_KEYS,
    STATION_TIME_KEYS,
    STATUS_READINGS_SCHEMA,
    WEATHER_READINGS_SCHEMA,
)
from dockcast.sources.streams import read_stream
from dockcast.sources.tables import Source, Table
from dockcast.streaming.runner import start, start_upserts
from dockcast.streaming.totals import RunningTotals


def create_hourly_totals(spark: SparkSession, progress: str) -> RunningTotals:
    return RunningTotals(
        spark,
        f"{progress}/hour_sums",
        STATION_TIME_KEYS,
        hour_sums.merged,
        by_day="timestamp",
    )


def stream_hourly_status(
    spark: SparkSession,
    readings: Source,
    table: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly means per station. A reading updates its hour no matter how late it arrives."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        updated_df = create_hourly_totals(batch_df.sparkSession, progress).add(
            batch_df, label
        )
        Table(batch_df.sparkSession, table).upsert(
            hour_sums.to_hourly_status(updated_df),
            STATION_TIME_KEYS,
            label,
            by_day="timestamp",
        )

    partials_df = hour_sums.partials_from_readings(
        read_stream(spark, readings, STATUS_READINGS_SCHEMA)
    )
    return start(partials_df, process_batch, f"{progress}/stream", interval)


def stream_combine(
    spark: SparkSession,
    readings: Source,
    weather: Source,
    table: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the combined hourly table from the readings and weather streams.

    Whichever side of an hour arrives first is retained in the partial aggregates indefinitely, until the other side
    arrives. If an hour has several weather records, the one with the lowest id is kept.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        updated_df = create_hourly_totals(batch_df.sparkSession, progress).add(
            batch_df, label
        )
        Table(batch_df.sparkSession, table).upsert(
            hour_sums.to_combined_hours(updated_df),
            STATION_TIME_KEYS,
            label,
            by_day="timestamp",
        )

    status_partials_df = hour_sums.partials_from_readings(
        read_stream(spark, readings, STATUS_READINGS_SCHEMA)
    )
    weather_partials_df = hour_sums.partials_from_weather(
        read_stream(spark, weather, WEATHER_READINGS_SCHEMA)
    )
    return start(
        union_tables(status_partials_df, weather_partials_df),
        process_batch,
        f"{progress}/stream",
        interval,
    )


def stream_live_status(
    spark: SparkSession,
    readings: Source,
    table: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of each station's latest reading, regardless of arrival order."""
    columns = [
        "station",
        "reading_id",
        "last_update",
        "available_bike_stands",
        "available_bikes",
        "status",
    ]
    latest_df = get_latest_readings(
        read_stream(spark, readings, STATUS_READINGS_SCHEMA).select(*columns)
    )
    return start_upserts(latest_df, table, STATION_GROUP_KEYS, progress, interval)
