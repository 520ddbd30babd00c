"""Running error metrics for logged predictions, and ground-truth labelling of served forecasts as readings arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dockcast.config import ForecasterConfig
from dockcast.functions.text import normalize_station_name
from dockcast.operators import error_sums, hour_sums
from dockcast.operators.forecast_labels import (
    build_label_events,
    filter_served_forecasts,
    with_resolved_station,
)
from dockcast.operators.merging import union_tables
from dockcast.runtime import checkpoint, run_concurrently, hint_join_by_size
from dockcast.schemas import (
    API_REQUESTS_SCHEMA,
    STATION_GROUP_KEYS,
    PREDICTION_LOG_SCHEMA,
    STATUS_READINGS_SCHEMA,
)
from dockcast.sources.prediction_log import LABELS, labels_of, log_labels, read_labelled
from dockcast.sources.streams import read_commit_stream, read_stream
from dockcast.sources.tables import Source, Table, Versions, read_incremental
from dockcast.streaming.hourly import create_hourly_totals
from dockcast.streaming.models import serve_batch
from dockcast.streaming.runner import start, start_multi_stream
from dockcast.streaming.totals import RunningTotals

_MODEL_KEYS = ["model_name"]
_MODEL_HOUR_KEYS = ["model_name", "target_hour"]


class _RunningErrorMetrics:
    """Maintains a table of per-model error metrics and the partial aggregates they are computed from."""

    def __init__(self, spark: SparkSession, table: str, progress: str):
        self._table = Table(spark, table)
        self._sums = RunningTotals(
            spark, f"{progress}/error_sums", _MODEL_KEYS, error_sums.merged
        )

    def add(
        self, partials_df: DataFrame, label: str, consumed: Versions = None
    ) -> None:
        self._table.upsert(
            error_sums.errors(self._sums.add(partials_df, label, consumed)),
            _MODEL_KEYS,
            label,
        )

    def catch_up(self, log: Table, label: str) -> None:
        """Update the metrics from unprocessed commits to the prediction log and its labels table."""
        sources = [
            (labels_of(log), error_sums.of_label_events),
            (log, error_sums.of_predictions),
        ]
        partial_dfs = []
        consumed = self._sums.table.consumed()
        # Read labels first, so that a label is never counted before its prediction.
        for table, to_partials in sources:
            if table.exists():
                new_rows_df, version = read_incremental(log.spark, table.path, consumed)
                partial_dfs.append(to_partials(new_rows_df))
                consumed = consumed | version
        self.add(union_tables(*partial_dfs), label, consumed)


def stream_model_errors(
    spark: SparkSession,
    log: Source,
    table: str,
    progress: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain running error metrics per model as predictions are logged and labelled.

    If ``log`` is a dockcast table, the job follows its commits, so compaction output and files left by failed writes
    are never counted. Any other log is read as a file stream.
    """

    def process_commits(batch_df: DataFrame, label: str) -> None:
        _RunningErrorMetrics(batch_df.sparkSession, table, progress).catch_up(
            Table(batch_df.sparkSession, log), label
        )

    def process_partials(batch_df: DataFrame, label: str) -> None:
        _RunningErrorMetrics(batch_df.sparkSession, table, progress).add(
            batch_df, label
        )

    if isinstance(log, str) and Table(spark, log).exists():
        return start(
            read_commit_stream(spark, log, ["", LABELS]),
            process_commits,
            f"{progress}/stream",
            interval,
        )
    partials_df = error_sums.of_predictions(
        read_stream(spark, log, PREDICTION_LOG_SCHEMA)
    )
    return start(partials_df, process_partials, f"{progress}/stream", interval)


def _find_affected_forecasts(
    log: Table, hourly_table: Table, new_stations_df: DataFrame, label: str
) -> DataFrame:
    """Return the logged forecasts whose ground-truth label may have changed in this batch.

    These match the batch's forecasts or readings on model and hour, so only those day partitions are read. Only a newly
    seen station requires a full scan, because earlier requests may now resolve to it.
    """
    model_name_col = normalize_station_name("station").alias("model_name")
    observed_keys_df = hourly_table.read(label).select(
        model_name_col, col("timestamp").alias("target_hour")
    )
    affected_keys_df = hint_join_by_size(
        union_tables(log.read(label).select(*_MODEL_HOUR_KEYS), observed_keys_df)
    )
    new_station_keys_df = (
        None
        if new_stations_df.isEmpty()
        else hint_join_by_size(new_stations_df.select(model_name_col))
    )
    affected_days = {*log.days(label), *hourly_table.days(label)}

    def read_affected_rows(table: Table) -> DataFrame:
        affected_df = table.read_days(affected_days).join(
            affected_keys_df, _MODEL_HOUR_KEYS, "left_semi"
        )
        if new_station_keys_df is None:
            return affected_df
        backfill_df = filter_served_forecasts(table.read()).join(
            new_station_keys_df, _MODEL_KEYS, "left_semi"
        )
        return union_tables(
            affected_df.join(new_station_keys_df, _MODEL_KEYS, "left_anti"), backfill_df
        )

    return read_labelled(log, read_affected_rows)


def stream_label_forecasts(
    spark: SparkSession,
    requests: Source,
    readings: Source,
    models: str,
    answers: str,
    log: str,
    errors: str,
    progress: str,
    interval: str | None = None,
    config: ForecasterConfig = ForecasterConfig(),
) -> StreamingQuery:
    """Serve and log forecasts, label them as readings arrive, and maintain running error metrics per model.

    Requests and readings may arrive in any order. Each prediction is logged once. Its ground-truth label is the
    station's running mean for the target hour. Each change to that mean emits a new label event, which corrects the
    metrics in ``errors``. The ``answers`` table records every request with its status.
    """

    def process_batch(
        requests_df: DataFrame, readings_df: DataFrame, label: str
    ) -> None:
        session = requests_df.sparkSession
        log_table = Table(session, log)
        station_table = Table(session, f"{progress}/stations")
        hourly_totals = create_hourly_totals(session, progress)
        *_, new_stations_df = run_concurrently(
            session,
            partial(
                serve_batch,
                requests_df,
                models,
                Table(session, answers),
                log_table,
                label,
                config,
            ),
            partial(
                hourly_totals.store,
                hour_sums.partials_from_readings(readings_df, [config.target]),
                label,
            ),
            partial(
                station_table.append_new,
                readings_df.select("station").distinct(),
                STATION_GROUP_KEYS,
                label,
            ),
        )
        if not labels_of(log_table).has(label):
            forecasts_df = _find_affected_forecasts(
                log_table, hourly_totals.table, new_stations_df, label
            )
            forecasts_df = checkpoint(
                with_resolved_station(forecasts_df, station_table.read())
            )
            hourly_means_df = hour_sums.to_hourly_status(
                hourly_totals.of(forecasts_df.select("meant", "target_hour"))
            )
            log_labels(
                log_table,
                build_label_events(forecasts_df, hourly_means_df, config.target),
                label,
            )
        _RunningErrorMetrics(session, errors, progress).catch_up(log_table, label)

    readings_stream = read_stream(spark, readings, STATUS_READINGS_SCHEMA).select(
        "station", "last_update", config.target
    )
    streams = [
        read_stream(spark, requests, API_REQUESTS_SCHEMA).filter(
            col("route") == "predict"
        ),
        readings_stream,
    ]
    return start_multi_stream(streams, process_batch, f"{progress}/stream", interval)
