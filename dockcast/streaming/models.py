"""Streaming scoring and forecasting. Models are reloaded for every batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming import StreamingQuery

from dockcast.config import ForecasterConfig, RegressorConfig
from dockcast.operators.columns import select_features
from dockcast.operators.forecasting import forecast_windows, rounded_outputs
from dockcast.operators.merging import (
    prune_to_incoming_ranges,
    union_keep_stored,
    filter_new_rows,
)
from dockcast.operators.scoring import score
from dockcast.operators.serving import score_forecast_requests, to_prediction_log_rows
from dockcast.operators.windows import history_windows, last_rows
from dockcast.schemas import (
    API_REQUESTS_SCHEMA,
    STATION_GROUP_KEYS,
    STATION_HOURS_SCHEMA,
    STATION_TIME_KEYS,
)
from dockcast.sources.prediction_log import log_predictions, scored_predictions
from dockcast.sources.streams import read_stream
from dockcast.sources.tables import Source, Table, read_table
from dockcast.streaming.runner import start

# Request ids within this distance are grouped into one range filter when looking up stored responses.
_ID_RANGE = 10_000_000


def stream_scores(
    spark: SparkSession,
    hours: Source,
    registry: str,
    log: str,
    progress: str,
    interval: str | None = None,
    config: RegressorConfig = RegressorConfig(),
) -> StreamingQuery:
    """Score incoming hourly rows with each station's current production model, and log the predictions."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        scored_df = score(
            batch_df,
            read_table(batch_df.sparkSession, registry),
            STATION_GROUP_KEYS,
            config,
        )
        log_predictions(
            Table(batch_df.sparkSession, log),
            scored_predictions(scored_df, config.features),
            label,
        )

    return start(
        read_stream(spark, hours, STATION_HOURS_SCHEMA),
        process_batch,
        progress,
        interval,
    )


def serve_batch(
    requests: DataFrame,
    models: str,
    answered: Table,
    log: Table,
    label: str,
    config: ForecasterConfig,
) -> None:
    """Serve the forecast requests that have no stored response, and log the predictions."""
    if not answered.has(label):
        if answered.exists():
            existing_df = prune_to_incoming_ranges(
                answered.read(), requests, "request_id", _ID_RANGE
            )
            requests = filter_new_rows(requests, existing_df, ["request_id"])
        answered.append(
            score_forecast_requests(requests, read_table(log.spark, models), config),
            label,
        )
    log_predictions(log, to_prediction_log_rows(answered.read(label)), label)


def stream_forecast_requests(
    spark: SparkSession,
    requests: Source,
    models: str,
    answers: str,
    log: str,
    progress: str,
    interval: str | None = None,
    config: ForecasterConfig = ForecasterConfig(),
) -> StreamingQuery:
    """Serve each incoming forecast request once, and log the predictions.

    The ``answers`` table records every request with its status. For a rejected request, the status is the reason.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        serve_batch(
            batch_df,
            models,
            Table(batch_df.sparkSession, answers),
            Table(batch_df.sparkSession, log),
            label,
            config,
        )

    return start(
        read_stream(spark, requests, API_REQUESTS_SCHEMA),
        process_batch,
        progress,
        interval,
    )


def stream_rolling_forecasts(
    spark: SparkSession,
    hours: Source,
    models: str,
    table: str,
    progress: str,
    interval: str | None = None,
    config: ForecasterConfig = ForecasterConfig(),
) -> StreamingQuery:
    """Maintain each station's latest look-back window and its forecast, regardless of arrival order."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        history_table = Table(batch_df.sparkSession, f"{progress}/histories")
        forecast_table = Table(batch_df.sparkSession, table)
        features_df = select_features(
            batch_df, config.features, keep=STATION_TIME_KEYS
        ).dropDuplicates(list(STATION_TIME_KEYS))
        if history_table.exists():
            existing_df = history_table.read().join(
                batch_df.select("station").distinct(), "station", "left_semi"
            )
            features_df = union_keep_stored(
                existing_df.select("station", inline("history")),
                features_df,
                STATION_TIME_KEYS,
            ).drop("origin")
        updated_df = history_table.upsert(
            last_rows(features_df, STATION_GROUP_KEYS, config.look_back),
            STATION_GROUP_KEYS,
            label,
        )
        forecasts_df = forecast_windows(
            history_windows(updated_df, config),
            read_table(batch_df.sparkSession, models),
            config,
        )
        forecasts_df = forecasts_df.filter(col("outputs").isNotNull()).withColumn(
            "predictions", rounded_outputs()
        )
        forecast_table.upsert(
            forecasts_df.select(
                "station", "first_timestamp", "last_timestamp", "predictions"
            ),
            STATION_GROUP_KEYS,
            label,
        )

    return start(
        read_stream(spark, hours, STATION_HOURS_SCHEMA),
        process_batch,
        f"{progress}/stream",
        interval,
    )
