"""The live service as a single streaming job, from the station and weather feeds to each station's current forecast.

Each batch updates the raw tables, hourly aggregates, station histories, combined table and forecasts.
Every write uses the batch label as an idempotency key and depends only on earlier writes, so a batch interrupted
between any two writes resumes where it stopped.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockcast.config import ForecasterConfig
from dockcast.operators import hour_sums
from dockcast.operators.columns import nan_to_null
from dockcast.operators.histories import update_histories, compute_current_forecasts
from dockcast.operators.merging import union_tables, filter_new_rows
from dockcast.plans.ingest import store_answers, store_polls
from dockcast.runtime import checkpoint, run_concurrently
from dockcast.schemas import (
    STATION_GROUP_KEYS,
    STATION_POLLS_SCHEMA,
    STATION_TIME_KEYS,
    WEATHER_POLLS_SCHEMA,
)
from dockcast.sources.streams import read_stream
from dockcast.sources.tables import Source, Table, read_incremental, read_table
from dockcast.streaming.hourly import create_hourly_totals
from dockcast.streaming.runner import start_multi_stream
from dockcast.streaming.totals import RunningTotals


def _update_hourly_totals(
    totals: RunningTotals, status: str, weather: str, combined: Table, label: str
) -> DataFrame:
    """Aggregate unprocessed raw rows (all rows on the first run) and return the combined hours they update."""
    (readings_df, status_version), (weather_df, weather_version) = (
        read_incremental(combined.spark, raw_path, totals.table.consumed())
        for raw_path in (status, weather)
    )
    partial_dfs = [
        hour_sums.partials_from_readings(readings_df),
        hour_sums.partials_from_weather(weather_df),
    ]
    if combined.exists() and not totals.table.exists():
        partial_dfs.append(hour_sums.partials_from_settled_hours(combined.read()))
    return checkpoint(
        hour_sums.to_combined_hours(
            totals.add(
                union_tables(*partial_dfs), label, status_version | weather_version
            )
        )
    )


def _update_histories(
    history_table: Table,
    combined: Table,
    hourly_df: DataFrame,
    look_back: int,
    label: str,
) -> DataFrame:
    """Apply updated hours to the station histories.

    Must run before ``hourly_df`` is upserted into ``combined``, which is used to identify the new hours.
    """
    if history_table.has(label):
        return history_table.read(label)
    if history_table.exists():
        existing_df = history_table.read()
        new_hours_df = filter_new_rows(
            hourly_df, combined.read_near(hourly_df, "timestamp"), STATION_TIME_KEYS
        )
    else:
        hourly_df = (
            union_tables(nan_to_null(combined.read()), hourly_df)
            if combined.exists()
            else hourly_df
        )
        existing_df, new_hours_df = None, hourly_df
    return history_table.upsert(
        update_histories(existing_df, hourly_df, new_hours_df, look_back),
        STATION_GROUP_KEYS,
        label,
    )


def stream_feeds_to_forecasts(
    spark: SparkSession,
    polls: Source,
    answers: Source,
    models: str,
    status: str,
    weather: str,
    combined: str,
    rejected: str,
    forecasts: str,
    progress: str,
    interval: str | None = None,
    config: ForecasterConfig = ForecasterConfig(),
) -> StreamingQuery:
    """Run the live service: ingest both feeds, maintain the combined table, and forecast for updated stations.

    Existing rows in the raw ``status`` and ``weather`` tables are processed like new ones: a late reading updates its
    hour, and late weather completes one. Hours already in ``combined`` when the job first starts are never updated.
    Failed and malformed input is recorded in the ``polls`` and ``answers`` dead-letter tables under ``rejected``.
    """

    def process_batch(polls_df: DataFrame, responses_df: DataFrame, label: str) -> None:
        session = polls_df.sparkSession
        open_table = partial(Table, session)
        run_concurrently(
            session,
            partial(
                store_polls,
                open_table(status),
                polls_df,
                open_table(f"{rejected}/polls", "json").append,
                label,
            ),
            partial(
                store_answers,
                open_table(weather),
                responses_df,
                open_table(f"{rejected}/answers", "json").append,
                label,
            ),
        )
        hourly_df = _update_hourly_totals(
            create_hourly_totals(session, progress),
            status,
            weather,
            open_table(combined),
            label,
        )
        histories_df = _update_histories(
            open_table(f"{progress}/histories"),
            open_table(combined),
            hourly_df,
            config.look_back,
            label,
        )

        def upsert_forecasts() -> None:
            forecasts_df = compute_current_forecasts(
                histories_df, read_table(session, models), config
            )
            open_table(forecasts).upsert(forecasts_df, STATION_GROUP_KEYS, label)

        run_concurrently(
            session,
            partial(
                open_table(combined).upsert,
                hourly_df,
                STATION_TIME_KEYS,
                label,
                "timestamp",
            ),
            upsert_forecasts,
        )

    streams = [
        read_stream(spark, polls, STATION_POLLS_SCHEMA),
        read_stream(spark, answers, WEATHER_POLLS_SCHEMA),
    ]
    return start_multi_stream(streams, process_batch, f"{progress}/stream", interval)
