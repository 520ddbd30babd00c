"""Queries that bootstrap each streaming job by replaying stored tables in micro-batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockcast.operators.readings import READING_FIELDS
from dockcast.queries import create_working_copies
from dockcast.runtime import broadcast_if_small, run_concurrently, new_scratch_path
from dockcast.schemas import POOLED_SORT_KEYS, STATION_TIME_KEYS, WEATHER_MEASURES
from dockcast.sources.prediction_log import read_predictions
from dockcast.sources.streams import TableReplay, run_replays
from dockcast.sources.tables import Table, load
from dockcast.streaming import closed_hours, feeds, hourly, models, monitoring, service

_ARRIVAL_ORDER = {
    "station_polls": ["poll_id"],
    "weather_polls": ["fetch_id"],
    "status_readings": ["reading_id"],
    "weather_readings": ["weather_id"],
    "station_hours": POOLED_SORT_KEYS,
    "api_requests": ["request_id"],
    "prediction_log": ["prediction_id"],
}


def _replay_and_read_table(
    spark: SparkSession, data_dir: str, job, table_names: list[str], *paths: str
) -> DataFrame:
    """Replay the named tables through a streaming job and return its output table, forwarding ``paths`` to the job."""
    sink = Table(spark, new_scratch_path(spark))
    checkpoint_dir = new_scratch_path(spark)
    replay_factories = [
        partial(
            TableReplay,
            load(spark, data_dir, n),
            _ARRIVAL_ORDER[n],
            new_scratch_path(spark),
        )
        for n in table_names
    ]
    replays = run_concurrently(spark, *replay_factories)
    run_replays(
        lambda *streams, interval: job(
            spark, *streams, *paths, sink.path, checkpoint_dir, interval
        ),
        *replays,
    )
    return sink.read()


def stream_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the station polls as a stream and return the raw status table."""
    readings = _replay_and_read_table(
        spark, data_dir, feeds.stream_station_feed, ["station_polls"]
    )
    return readings.select(*STATION_TIME_KEYS, *READING_FIELDS)


def stream_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather API responses as a stream and return the weather table."""
    weather = _replay_and_read_table(
        spark, data_dir, feeds.stream_weather_feed, ["weather_polls"]
    )
    return weather.select(*STATION_TIME_KEYS, "fetch_id", *WEATHER_MEASURES)


def stream_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means, updating them as late readings arrive."""
    return _replay_and_read_table(
        spark, data_dir, hourly.stream_hourly_status, ["status_readings"]
    )


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly means, emitting each once when its window closes."""
    return _replay_and_read_table(
        spark, data_dir, closed_hours.stream_closed_hours, ["status_readings"]
    )


def stream_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the status and weather streams into the combined hourly table."""
    return _replay_and_read_table(
        spark, data_dir, hourly.stream_combine, ["status_readings", "weather_readings"]
    )


def stream_live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each station."""
    return _replay_and_read_table(
        spark, data_dir, hourly.stream_live_status, ["status_readings"]
    )


def stream_score_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly rows as they arrive and return the prediction log."""
    predictions = _replay_and_read_table(
        spark,
        data_dir,
        models.stream_scores,
        ["station_hours"],
        f"{data_dir}/model_versions.parquet",
    )
    return predictions.select(
        "station",
        col("observed_at").alias("timestamp"),
        "model_version",
        "predicted_value",
        "actual_value",
    )


def stream_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve forecast requests as they arrive and return the prediction log."""
    paths = f"{data_dir}/sequence_models.parquet", new_scratch_path(spark)
    predictions = _replay_and_read_table(
        spark, data_dir, models.stream_forecast_requests, ["api_requests"], *paths
    )
    return predictions.select("request_id", "step", "model_name", "predicted_value")


def stream_rolling_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rolling forecast for each station from its latest 12 rows."""
    models_path = f"{data_dir}/sequence_models.parquet"
    return _replay_and_read_table(
        spark, data_dir, models.stream_rolling_forecasts, ["station_hours"], models_path
    )


def stream_monitor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running error metrics for each model."""
    return _replay_and_read_table(
        spark, data_dir, monitoring.stream_model_errors, ["prediction_log"]
    )


def stream_label_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each served prediction with its final label from the readings and its model's running error metrics."""
    log_path = new_scratch_path(spark)
    input_tables = ["api_requests", "status_readings"]
    paths = f"{data_dir}/sequence_models.parquet", new_scratch_path(spark), log_path
    errors = _replay_and_read_table(
        spark, data_dir, monitoring.stream_label_forecasts, input_tables, *paths
    )
    metrics = errors.select(
        "model_name",
        col("n_labelled").alias("model_labelled"),
        col("mse").alias("model_mse"),
    )
    prediction_columns = [
        "request_id",
        "step",
        "model_name",
        "predicted_value",
        "target_hour",
        "station",
        "actual_value",
    ]
    labelled = read_predictions(spark, log_path).join(
        broadcast_if_small(metrics), "model_name"
    )
    return labelled.select(*prediction_columns, "model_labelled", "model_mse")


def stream_feeds_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into working copies of the stored tables and return each station's latest hour and forecast."""
    tables_by_path = {
        new_scratch_path(spark): name
        for name in ("status_readings", "weather_readings", "station_hours")
    }
    create_working_copies(spark, data_dir, tables_by_path)
    paths = (
        f"{data_dir}/sequence_models.parquet",
        *tables_by_path,
        new_scratch_path(spark),
    )
    return _replay_and_read_table(
        spark,
        data_dir,
        service.stream_feeds_to_forecasts,
        ["station_polls", "weather_polls"],
        *paths,
    )
