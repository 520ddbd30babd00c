"""Deduplication of raw readings: the first to arrive is kept, and stored readings are never updated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, count, lit, min_by, pmod

from dockcast.functions.times import SECONDS_PER_DAY
from dockcast.operators.columns import nan_to_null
from dockcast.operators.merging import (
    keep_first,
    keep_last,
    prune_to_incoming_ranges,
    filter_new_rows,
)
from dockcast.schemas import (
    STATION_GROUP_KEYS,
    POSITION_COLUMNS,
    STATION_TIME_KEYS,
    WEATHER_MEASURES,
)

READING_FIELDS = (
    "last_update",
    "bike_stands",
    "available_bike_stands",
    "available_bikes",
    "status",
    *POSITION_COLUMNS,
)

_DEDUP_KEYS = ("station", "second")


def _with_epoch_second(readings_df: DataFrame) -> DataFrame:
    """Drop rows with null keys and add ``second``, which is ``last_update`` truncated to the second."""
    valid_df = readings_df.filter(
        col("station").isNotNull() & col("last_update").isNotNull()
    )
    return valid_df.withColumn(
        "second", col("last_update") - pmod("last_update", lit(1000))
    )


def dedupe_readings(readings_df: DataFrame) -> DataFrame:
    """Keep the first stored reading per station and second, with the number of occurrences in ``copies``."""
    keyed_df = _with_epoch_second(
        readings_df.select("reading_id", "station", *READING_FIELDS)
    )
    deduped_df = keep_first(
        keyed_df, _DEDUP_KEYS, ["reading_id"], count("*").alias("copies")
    )
    return nan_to_null(deduped_df.drop("second"))


def dedupe_feed_readings(
    elements_df: DataFrame,
    arrival_columns: Sequence[str] = ("poll_id", "element"),
    fields: Sequence[str] = READING_FIELDS,
) -> DataFrame:
    """Keep the first parsed feed element per station and second, with its ``fields`` and ``arrival_columns``."""
    keyed_df = _with_epoch_second(
        elements_df.select(*STATION_TIME_KEYS, *fields, *arrival_columns)
    )
    return keep_first(keyed_df, _DEDUP_KEYS, arrival_columns).drop("second")


def prune_to_reading_days(stored_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Filter stored readings to the UTC days present in ``readings_df``, using predicate pushdown."""
    return prune_to_incoming_ranges(
        stored_df, readings_df, "last_update", SECONDS_PER_DAY * 1000
    )


def filter_new_readings(readings_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the readings whose (station, second) key is not already stored."""
    return filter_new_rows(
        _with_epoch_second(readings_df), _with_epoch_second(stored_df), _DEDUP_KEYS
    ).drop("second")


def dedupe_weather_entries(
    entries_df: DataFrame, time_column: str = "timestamp"
) -> DataFrame:
    """Keep the first parsed weather entry per station and ``time_column`` as is, even if its measures are null."""
    valid_df = entries_df.filter(col(time_column).isNotNull())
    forecasts_df = valid_df.select(
        "station",
        col(time_column).alias("timestamp"),
        "fetch_id",
        "element",
        *WEATHER_MEASURES
    )
    return keep_first(forecasts_df, STATION_TIME_KEYS, ["fetch_id", "element"])


def station_positions(readings_df: DataFrame) -> DataFrame:
    """Return each station's first stored coordinates, which are used for its weather requests."""
    # Numeric columns, unlike a whole-row struct, use hash aggregation, which avoids sorting the largest table.
    first_values = [
        min_by(column, "reading_id").alias(column)
        for column in ("reading_id", *POSITION_COLUMNS)
    ]
    return nan_to_null(readings_df.groupBy("station").agg(*first_values))


def get_latest_readings(readings_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each station's latest reading, breaking ties by the first stored. Supports streaming DataFrames."""
    valid_df = readings_df.filter(col("last_update").isNotNull())
    return keep_last(
        valid_df,
        STATION_GROUP_KEYS,
        ["last_update", bitwise_not("reading_id")],
        *extra_aggs
    )
