"""Queries that build the API responses and the station map data."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import serving
from dockcast.plans import forecasts
from dockcast.queries import RUN_ID
from dockcast.runtime import new_scratch_path
from dockcast.sources.tables import load


def _load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in table_names]


def serve_live_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stand and bike availability for each live-status request."""
    return serving.lookup_live_status(
        *_load_tables(spark, data_dir, "api_requests", "status_readings")
    )


def serve_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station's latest 12 hourly status and weather rows for each history request."""
    return serving.lookup_station_history(
        *_load_tables(spark, data_dir, "api_requests", "station_hours")
    )


def serve_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven rounded predictions, or a rejection reason, for each forecast request."""
    requests, models = _load_tables(spark, data_dir, "api_requests", "sequence_models")
    return forecasts.serve_forecasts(
        spark, requests, models, new_scratch_path(spark), RUN_ID
    )


def coerce_request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the string rows of each forecast request into typed columns."""
    return serving.coerce_rows(load(spark, data_dir, "api_requests"))


def resolve_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the station directory entry at the coordinates of each map request."""
    return serving.resolve_points(
        *_load_tables(spark, data_dir, "api_requests", "station_directory")
    )


def station_forecast_board(
    spark: SparkSession, data_dir: str, current_hour: int = 20
) -> DataFrame:
    """Return the name, current bike availability and forecast for each station on the map."""
    tables = _load_tables(
        spark,
        data_dir,
        "station_directory",
        "station_hours",
        "status_readings",
        "sequence_models",
    )
    return serving.build_forecast_board(*tables, current_hour)


def match_folded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the feed's normalized station names against the station directory and the sequence models."""
    return serving.match_folded_names(
        *_load_tables(
            spark, data_dir, "status_readings", "station_directory", "sequence_models"
        )
    )
