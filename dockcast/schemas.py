"""Column groups and schemas shared across the library."""

# Values for the operators' ``keys`` parameter: one series per station, or all stations pooled into a single series.
STATION_GROUP_KEYS = ("station",)
POOLED_GROUP_KEYS = ()

STATION_TIME_KEYS = ("station", "timestamp")
POOLED_SORT_KEYS = ("timestamp", "station")

POSITION_COLUMNS = ("position_lat", "position_lng")
STATUS_MEASURES = (*POSITION_COLUMNS, "available_bike_stands", "available_bikes")
WEATHER_MEASURES = (
    "temperature",
    "humidity",
    "dew_point",
    "apparent_temperature",
    "precipitation",
)
MEASURES = (*STATUS_MEASURES, *WEATHER_MEASURES)

# Registry name of the model trained on the pooled data of all stations.
POOLED_MODEL_NAME = "merged_model"
# Dataset name used in reports for the pooled data of all stations.
POOLED_DATASET_NAME = "merged_dataset"

# Model registry stages. A version stays in stage "None" until it is promoted or archived.
STAGE_CANDIDATE = "None"
STAGE_PRODUCTION = "Production"
STAGE_ARCHIVED = "Archived"

REGRESSOR_WEIGHT_COLUMNS = ("means", "scales", "w1", "b1", "w2", "b2")


def _double_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column} double" for column in columns)


STATION_POLLS_SCHEMA = (
    "poll_id bigint, polled_at timestamp, city string, http_status int, payload string"
)
WEATHER_POLLS_SCHEMA = (
    "fetch_id bigint, call_id bigint, fetched_at timestamp, station string, latitude double, "
    "longitude double, http_status int, payload string"
)
STATUS_READINGS_SCHEMA = (
    "reading_id bigint, station string, bike_stands bigint, available_bike_stands bigint, "
    f"available_bikes bigint, status string, last_update bigint, {_double_columns_ddl(POSITION_COLUMNS)}, timestamp string"
)
WEATHER_READINGS_SCHEMA = f"weather_id bigint, station string, timestamp string, {_double_columns_ddl(WEATHER_MEASURES)}"
STATION_FILE_SCHEMA = f"timestamp timestamp, {_double_columns_ddl(MEASURES)}"
STATION_HOURS_SCHEMA = f"station string, {STATION_FILE_SCHEMA}"
MODEL_VERSIONS_SCHEMA = (
    "name string, version bigint, stage string, run_id string, means array<double>, scales array<double>, "
    "w1 array<array<double>>, b1 array<double>, w2 array<double>, b2 double"
)
SEQUENCE_MODELS_SCHEMA = "name string, weights array<array<double>>, loss array<double>, val_loss array<double>"
PREDICTION_LOG_SCHEMA = (
    "prediction_id bigint, timestamp timestamp, model_name string, model_version bigint, "
    "features map<string, double>, predicted_value double, actual_value double"
)
API_REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp, route string, location string, latitude double, "
    "longitude double, data array<array<string>>"
)
STATION_DIRECTORY_SCHEMA = (
    "entry_id bigint, location string, latitude double, longitude double, name string"
)
SUITE_RULES_SCHEMA = (
    "rule_id bigint, suite string, expectation_type string, column_name string, min_value double, "
    "max_value double"
)

SERVICE_TABLE_SCHEMAS = {
    "station_polls": STATION_POLLS_SCHEMA,
    "weather_polls": WEATHER_POLLS_SCHEMA,
    "status_readings": STATUS_READINGS_SCHEMA,
    "weather_readings": WEATHER_READINGS_SCHEMA,
    "station_hours": STATION_HOURS_SCHEMA,
    "baseline_hours": STATION_HOURS_SCHEMA,
    "model_versions": MODEL_VERSIONS_SCHEMA,
    "sequence_models": SEQUENCE_MODELS_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
    "api_requests": API_REQUESTS_SCHEMA,
    "station_directory": STATION_DIRECTORY_SCHEMA,
    "suite_rules": SUITE_RULES_SCHEMA,
}
