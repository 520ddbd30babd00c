"""Hourly means emitted once, when a per-station watermark passes the end of the hour.

Spark's watermark is global across keys and only advances between batches, so one station with a fast clock would close
every station's hours and results would depend on batch boundaries. This module instead derives a watermark per station
from hourly aggregates, and keeps each station's few open hours in a state table.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, try_divide, when
from pyspark.sql.streaming import StreamingQuery

from dockcast.functions.numeric import present
from dockcast.functions.times import SECONDS_PER_HOUR, floor_hour, from_epoch_ms
from dockcast.operators.merging import union_tables
from dockcast.runtime import broadcast_if_small
from dockcast.schemas import STATION_TIME_KEYS, STATUS_MEASURES, STATUS_READINGS_SCHEMA
from dockcast.sources.streams import read_stream
from dockcast.sources.tables import Source, Table
from dockcast.streaming.runner import start

# The aggregate function that merges each partial aggregate column.
_MERGE_AGGREGATES = {"n_readings": F.sum, "newest": F.max} | {
    f"{measure}_{stat}": agg_fn
    for measure in STATUS_MEASURES
    for stat, agg_fn in (
        ("sum", F.sum),
        ("count", F.sum),
        ("min", F.min),
        ("max", F.max),
    )
}


def _to_partial_aggregates(readings: DataFrame) -> DataFrame:
    """Convert each reading to a single-reading partial aggregate for its hour."""
    partial_cols = {"n_readings": lit(1), "newest": col("last_update")}
    for measure in STATUS_MEASURES:
        partial_cols |= {
            f"{measure}_{stat}": present(measure) for stat in ("sum", "min", "max")
        }
        partial_cols[f"{measure}_count"] = present(measure).isNotNull().cast("int")
    partials_df = readings.withColumns(
        {"timestamp": floor_hour(from_epoch_ms("last_update")), **partial_cols}
    )
    return partials_df.filter(col("timestamp").isNotNull()).select(
        *STATION_TIME_KEYS, "reading_id", *_MERGE_AGGREGATES
    )


def _latest_closed_hour(event_time_ms: Column, delay_hours: float) -> Column:
    """Return the start of the latest hour closed by a reading at ``event_time_ms``."""
    return floor_hour(
        from_epoch_ms(
            event_time_ms - round((delay_hours + 1) * SECONDS_PER_HOUR * 1000)
        )
    )


def _find_hours_with_late_readings(
    partials_df: DataFrame, delay_hours: float
) -> DataFrame:
    """Return the hours that received a reading after closing, with the closing reading's id in ``closed_by``."""
    closed_hour = _latest_closed_hour(col("newest"), delay_hours).alias("timestamp")
    events_df = union_tables(
        partials_df.select(*STATION_TIME_KEYS, "reading_id"),
        partials_df.select("station", closed_hour, col("reading_id").alias("closer")),
    )
    hourly_df = events_df.groupBy(*STATION_TIME_KEYS).agg(
        F.max("reading_id").alias("last_id"), F.min("closer").alias("closer")
    )
    latest_first_window = Window.partitionBy("station").orderBy(desc("timestamp"))
    cutoffs_df = hourly_df.withColumn(
        "closed_by", F.min("closer").over(latest_first_window)
    )
    return cutoffs_df.filter(col("last_id") > col("closed_by")).select(
        *STATION_TIME_KEYS, "closed_by"
    )


def update_open_hours(
    open_hours_df: DataFrame | None, readings: DataFrame, delay_hours: float
) -> DataFrame:
    """Merge a batch of readings into the open hours. The ``closed`` column flags the hours that this batch closes."""
    incoming_df = _to_partial_aggregates(readings)
    # The minimum id orders open hours before all readings, so late data for hours closed by earlier batches is dropped.
    partials_df = (
        incoming_df
        if open_hours_df is None
        else union_tables(
            open_hours_df.withColumn("reading_id", lit(-(2**63))), incoming_df
        )
    )
    cutoffs_df = broadcast_if_small(
        _find_hours_with_late_readings(partials_df, delay_hours)
    )
    is_on_time = col("closed_by").isNull() | (col("reading_id") < col("closed_by"))
    on_time_df = partials_df.join(cutoffs_df, list(STATION_TIME_KEYS), "left").filter(
        is_on_time
    )
    hourly_df = on_time_df.groupBy(*STATION_TIME_KEYS).agg(
        *[agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()]
    )
    max_event_time = F.max("newest").over(Window.partitionBy("station"))
    return hourly_df.withColumn(
        "closed", col("timestamp") <= _latest_closed_hour(max_event_time, delay_hours)
    )


def _compute_hourly_means(hourly_df: DataFrame) -> DataFrame:
    mean_cols = [
        when(col(f"{measure}_min") == col(f"{measure}_max"), col(f"{measure}_min"))
        .otherwise(try_divide(f"{measure}_sum", f"{measure}_count"))
        .alias(measure)
        for measure in STATUS_MEASURES
    ]
    return hourly_df.select(*STATION_TIME_KEYS, *mean_cols, "n_readings")


def stream_closed_hours(
    spark: SparkSession,
    readings: Source,
    table: str,
    progress: str,
    interval: str | None = None,
    delay_hours: float = 2.0,
) -> StreamingQuery:
    """Append each hour's means once its station reports a reading at least ``delay_hours`` after the hour ends."""
    if delay_hours < 0:
        raise ValueError("the delay cannot be negative")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        state_table = Table(batch_df.sparkSession, f"{progress}/hours")
        open_hours_df = (
            state_table.read().filter(~col("closed")).drop("closed")
            if state_table.exists()
            else None
        )
        hourly_df = state_table.replace(
            update_open_hours(open_hours_df, batch_df, delay_hours), label
        )
        Table(batch_df.sparkSession, table).append(
            _compute_hourly_means(hourly_df.filter("closed")), label
        )

    return start(
        read_stream(spark, readings, STATUS_READINGS_SCHEMA),
        process_batch,
        f"{progress}/stream",
        interval,
    )
