"""Batch versions of the service's lookups, each processing a whole table of requests.

Each lookup first aggregates the data to one row per station and broadcasts the result if it is small enough.
This avoids the skew of shuffling all requests for a popular station to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    size,
    timestamp_seconds,
    transform,
    trim,
    try_element_at,
    unix_seconds,
    when,
)

from dockcast.config import ForecasterConfig
from dockcast.functions.numeric import all_present
from dockcast.functions.text import normalize_station_name, parse_number, zero_fill
from dockcast.functions.times import (
    SECOND_FORMAT,
    SECONDS_PER_HOUR,
    floor_hour,
    horizon_hours,
    parse_time,
)
from dockcast.operators.columns import nan_to_null
from dockcast.operators.forecasting import (
    NO_MODEL,
    OK,
    SHORT_HISTORY,
    forecast,
    forecast_windows,
    rounded_outputs,
)
from dockcast.operators.groups import salt_keys
from dockcast.operators.merging import keep_first
from dockcast.operators.readings import get_latest_readings
from dockcast.operators.windows import last_rows, latest_windows
from dockcast.runtime import broadcast_if_small, checkpoint, repartition_by_group
from dockcast.schemas import STATION_GROUP_KEYS, MEASURES, STATION_TIME_KEYS

# Field order of each row in a forecast request.
REQUEST_ROW_FIELDS = ("timestamp", *MEASURES)
# Number of requests for one model that a task scores as a single batch.
REQUESTS_PER_SHARD = 10_000


def get_route_requests(requests_df: DataFrame, route: str, *columns: str) -> DataFrame:
    """Select ``request_id`` and ``columns`` for one route, deduplicating redelivered requests."""
    return (
        requests_df.filter(col("route") == route)
        .select("request_id", *columns)
        .distinct()
    )


def lookup_live_status(requests_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Return the requested station's latest counts, matching case-insensitively. Ties go to the first stored station."""
    count_columns = ["available_bike_stands", "available_bikes"]
    first_reading_id = F.min("reading_id").alias("first_stored")
    latest_df = get_latest_readings(
        readings_df.select("station", "reading_id", "last_update", *count_columns),
        first_reading_id,
    )
    stations_df = keep_first(
        latest_df.withColumn("lookup", lower("station")), ["lookup"], ["first_stored"]
    )
    live_requests_df = get_route_requests(requests_df, "live", "location").withColumn(
        "lookup", lower("location")
    )
    found = col("station").isNotNull().alias("found")
    timestamp = col("last_update").alias("timestamp")
    joined_df = live_requests_df.join(broadcast_if_small(stations_df), "lookup", "left")
    return joined_df.select("request_id", found, "station", *count_columns, timestamp)


def lookup_station_history(
    requests_df: DataFrame, hourly_df: DataFrame, length: int = 12
) -> DataFrame:
    """Return the requested station's latest rows, oldest first, or a single row at position 0 if it has none."""
    histories_df = broadcast_if_small(
        last_rows(
            nan_to_null(hourly_df.select(*STATION_TIME_KEYS, *MEASURES)),
            STATION_GROUP_KEYS,
            length,
        )
    )
    joined_df = get_route_requests(requests_df, "history", "location").join(
        histories_df, col("location") == col("station"), "left"
    )
    exploded_df = joined_df.select("request_id", posexplode_outer("history"))
    position = coalesce(col("pos") + 1, lit(0))
    found = col("pos").isNotNull()
    return exploded_df.select(
        "request_id", position.alias("position"), found.alias("found"), "col.*"
    )


def coerce_rows(requests_df: DataFrame) -> DataFrame:
    """Parse the positional string rows of forecast requests into typed columns. Rows with invalid values are kept."""
    exploded_df = get_route_requests(requests_df, "predict", "data").select(
        "request_id", posexplode("data")
    )
    well_formed = array_size("col").eqNullSafe(len(REQUEST_ROW_FIELDS))
    raw_timestamp, *raw_measures = [
        get("col", i) for i in range(len(REQUEST_ROW_FIELDS))
    ]
    values = [
        parse_time(trim(raw_timestamp), [SECOND_FORMAT]),
        *map(zero_fill, raw_measures),
    ]
    return exploded_df.select(
        "request_id",
        (col("pos") + 1).alias("position"),
        well_formed.alias("well_formed"),
        *[
            when(well_formed, value).alias(name)
            for name, value in zip(REQUEST_ROW_FIELDS, values)
        ],
    )


def score_forecast_requests(
    requests_df: DataFrame,
    models_df: DataFrame,
    config: ForecasterConfig = ForecasterConfig(),
) -> DataFrame:
    """Return each forecast request's ``status``, unrounded ``outputs`` and the ``features`` of its last row.

    Rows are used in the order they were sent, regardless of their timestamps.
    """

    def parse_features(row: Column) -> Column:
        values = array(
            *[
                parse_number(row[REQUEST_ROW_FIELDS.index(feature)])
                for feature in config.features
            ]
        )
        return when(size(row) == len(REQUEST_ROW_FIELDS), values)

    has_valid_length = array_size("data").eqNullSafe(config.look_back)
    parsed_df = checkpoint(
        get_route_requests(
            requests_df, "predict", "requested_at", "location", "data"
        ).select(
            "request_id",
            "requested_at",
            "location",
            coalesce(normalize_station_name("location"), lit("")).alias("model_name"),
            has_valid_length.alias("right_length"),
            when(has_valid_length, transform("data", parse_features)).alias("x"),
        )
    )
    has_location = col("location").isNotNull()
    is_valid = has_location & all_present(flatten("x"))
    windows_df = parsed_df.withColumns(
        {"newest_row": try_element_at("x", lit(-1)), "x": when(is_valid, col("x"))}
    )
    group_keys = ["model_name", "shard"]
    sharded_df = repartition_by_group(
        salt_keys(windows_df, ["model_name"], ["request_id"], REQUESTS_PER_SHARD),
        group_keys,
    )
    status = (
        when(~has_location | ~col("has_model"), NO_MODEL)
        .when(~col("right_length"), "wrong_length")
        .when(col("outputs").isNull(), "bad_data")
        .otherwise(OK)
    )
    return forecast(sharded_df, models_df, group_keys, config).select(
        "request_id",
        when(has_location, col("model_name")).alias("model_name"),
        status.alias("status"),
        "outputs",
        map_from_arrays(lit(list(config.features)), "newest_row").alias("features"),
        "requested_at",
        "location",
        "model_version",
    )


def to_prediction_log_rows(responses_df: DataFrame) -> DataFrame:
    """Explode forecast responses into one prediction log row per step. Actual values are null, as they are not yet known.

    A step's ``target_hour`` is relative to the hour of the request, regardless of the timestamps in its rows.
    """
    steps_df = responses_df.select(
        "*", posexplode("outputs").alias("ahead", "predicted_value")
    )
    step = col("ahead") + 1
    return steps_df.select(
        "model_name",
        "model_version",
        "features",
        "predicted_value",
        lit(None).cast("double").alias("actual_value"),
        "request_id",
        step.alias("step"),
        "location",
        timestamp_seconds(
            unix_seconds(floor_hour("requested_at")) + step * SECONDS_PER_HOUR
        ).alias("target_hour"),
    )


def _with_display_names(directory_df: DataFrame) -> DataFrame:
    display_name = when(col("name") != "", col("name")).otherwise(col("location"))
    return directory_df.withColumns(
        {
            "display_name": display_name,
            "lookup_name": normalize_station_name(display_name),
        }
    )


def resolve_points(requests_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Resolve each map request to the first directory entry with exactly the requested coordinates."""
    join_keys = ["latitude", "longitude"]
    entry_columns = ["entry_id", "display_name", "lookup_name"]
    markers_df = keep_first(
        nan_to_null(
            _with_display_names(directory_df).select(*join_keys, *entry_columns)
        ),
        join_keys,
        ["entry_id"],
    )
    joined_df = get_route_requests(requests_df, "map", *join_keys).join(
        broadcast_if_small(markers_df), join_keys, "left"
    )
    return joined_df.select(
        "request_id", col("entry_id").isNotNull().alias("found"), *entry_columns
    )


def build_forecast_board(
    directory_df: DataFrame,
    hourly_df: DataFrame,
    readings_df: DataFrame,
    models_df: DataFrame,
    current_hour: int,
    config: ForecasterConfig = ForecasterConfig(),
) -> DataFrame:
    """Build the map data for each directory entry: display name, currently available bikes and hourly forecast."""
    forecasts_df = forecast_windows(
        latest_windows(hourly_df, STATION_GROUP_KEYS, config), models_df, config
    )
    latest_df = get_latest_readings(
        readings_df.select("station", "reading_id", "last_update", "available_bikes")
    )
    stations_df = keep_first(
        forecasts_df.join(latest_df, "station", "left"), ["model_name"], ["station"]
    )
    status = (
        when(col("station").isNull(), "no_station")
        .when(~col("has_history"), SHORT_HISTORY)
        .when(~col("has_model"), NO_MODEL)
        .otherwise(OK)
    )
    return (
        _with_display_names(directory_df)
        .join(stations_df, col("lookup_name") == col("model_name"), "left")
        .select(
            "entry_id",
            "display_name",
            "station",
            status.alias("status"),
            coalesce("available_bikes", lit(0)).alias("available_bikes"),
            rounded_outputs().alias("predictions"),
            horizon_hours(lit(current_hour), config.horizon).alias("hours"),
        )
    )


def match_folded_names(
    readings_df: DataFrame, directory_df: DataFrame, models_df: DataFrame
) -> DataFrame:
    """Match feed stations to directory entries and forecasters by normalized name, counting the stations per name."""
    stations_df = (
        readings_df.select("station")
        .distinct()
        .withColumn("folded", normalize_station_name("station"))
    )
    name_counts_df = stations_df.groupBy("folded").agg(count("*").alias("n_sharing"))
    entries_df = directory_df.groupBy(
        normalize_station_name("location").alias("folded")
    ).agg(F.min("entry_id").alias("entry_id"))
    model_names_df = models_df.select(
        col("name").alias("folded"), lit(True).alias("has_sequence_model")
    )
    matched_df = (
        stations_df.join(name_counts_df, "folded")
        .join(entries_df, "folded", "left")
        .join(model_names_df, "folded", "left")
    )
    return matched_df.fillna(False, "has_sequence_model").select(
        "station", "folded", "n_sharing", "entry_id", "has_sequence_model"
    )
