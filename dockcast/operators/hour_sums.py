"""Partial aggregates per station and hour that can be merged across batches, and the hourly tables derived from them.

Each hour stores a sum and count per measure, plus the min and max so that the mean of identical values stays exact.
It may also hold its first weather reading and a ``settled`` flag, which marks it as already stored and immutable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnull, lit

from dockcast.functions.numeric import present
from dockcast.functions.times import floor_hour, from_epoch_ms, parse_time
from dockcast.schemas import STATION_TIME_KEYS, STATUS_MEASURES, WEATHER_MEASURES

_MERGE_EXPRS = (
    {
        "n_readings": "sum(n_readings)",
        "weather_id": "min(weather_id)",
        "settled": "bool_or(settled)",
    }
    | {measure: f"min_by({measure}, weather_id)" for measure in WEATHER_MEASURES}
    | {
        f"{measure}_{stat}": f"{merge_func}({measure}_{stat})"
        for measure in STATUS_MEASURES
        for stat, merge_func in (
            ("sum", "sum"),
            ("count", "sum"),
            ("min", "min"),
            ("max", "max"),
        )
    }
)


def partials_from_readings(
    readings: DataFrame, measures: Sequence[str] = STATUS_MEASURES
) -> DataFrame:
    """Convert each reading with a non-null timestamp to a single-reading partial aggregate for its hour."""
    partial_exprs = {
        "timestamp": floor_hour(from_epoch_ms("last_update")),
        "n_readings": lit(1),
    }
    for measure in measures:
        partial_exprs |= {
            f"{measure}_{stat}": present(measure) for stat in ("sum", "min", "max")
        }
        partial_exprs[f"{measure}_count"] = present(measure).isNotNull().cast("int")
    return (
        readings.withColumns(partial_exprs)
        .select("station", *partial_exprs)
        .filter(col("timestamp").isNotNull())
    )


def partials_from_weather(readings: DataFrame) -> DataFrame:
    """Convert each raw weather row timestamped exactly on the hour to a partial aggregate for that hour."""
    # Wrapping in explode blocks predicate pushdown, which would parse the timestamp again in the filter.
    parsed_timestamp = explode(array(parse_time("timestamp"))).alias("timestamp")
    parsed_df = readings.select(
        "station",
        parsed_timestamp,
        "weather_id",
        *[present(name).alias(name) for name in WEATHER_MEASURES],
    )
    return parsed_df.filter(col("timestamp") == floor_hour("timestamp"))


def partials_from_settled_hours(hours: DataFrame) -> DataFrame:
    return hours.select(*STATION_TIME_KEYS, lit(True).alias("settled"))


def merged(figures: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per station and hour. Merging is associative, so it can be incremental."""
    agg_exprs = [
        expr(f"{_MERGE_EXPRS[name]} AS {name}")
        for name in figures.columns
        if name not in STATION_TIME_KEYS
    ]
    return figures.groupBy(*STATION_TIME_KEYS).agg(*agg_exprs)


def _mean_exprs(hours: DataFrame) -> list[Column]:
    mean_template = (
        "if({0}_min = {0}_max, {0}_min, try_divide({0}_sum, {0}_count)) AS {0}"
    )
    return [
        expr(mean_template.format(measure))
        for measure in STATUS_MEASURES
        if f"{measure}_sum" in hours.columns
    ]


def to_hourly_status(hours: DataFrame) -> DataFrame:
    """Build the hourly status table from merged reading aggregates."""
    return hours.select(*STATION_TIME_KEYS, *_mean_exprs(hours), "n_readings")


def to_combined_hours(hours: DataFrame) -> DataFrame:
    """Build the combined table from merged aggregates that have both readings and weather and are not settled."""
    complete_df = hours.dropna(subset=["n_readings", "weather_id"])
    unsettled_df = (
        complete_df.filter(isnull("settled"))
        if "settled" in hours.columns
        else complete_df
    )
    return unsettled_df.select(
        *STATION_TIME_KEYS, *_mean_exprs(hours), *WEATHER_MEASURES
    )
