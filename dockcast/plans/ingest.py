"""Jobs that ingest the station and weather feeds into the raw tables."""

from collections.abc import Callable
from datetime import UTC, date, datetime, time, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit
from pyspark.sql.types import StructType

from dockcast.functions.times import utc_day
from dockcast.operators.merging import keep_first, union_tables, filter_new_rows
from dockcast.operators.readings import (
    READING_FIELDS,
    dedupe_feed_readings,
    dedupe_weather_entries,
    station_positions,
    filter_new_readings,
)
from dockcast.operators.resample import hourly_status
from dockcast.runtime import checkpoint, run_concurrently, repartition_small_scan
from dockcast.schemas import (
    POSITION_COLUMNS,
    STATION_TIME_KEYS,
    STATUS_MEASURES,
    WEATHER_MEASURES,
)
from dockcast.sources.feeds import parse_station_feed, parse_weather_feed
from dockcast.sources.fetch import (
    Provider,
    fetch_payloads,
    make_http_provider,
    build_weather_query,
)
from dockcast.sources.open_schema import flatten_all_fields, with_undeclared_fields
from dockcast.sources.tables import Source, Table, read_table

# Callback that writes rejected inputs under a label: a table's ``replace`` or ``append``.
ReportFn = Callable[[DataFrame, str | None], DataFrame]

_PROGRESS_LABEL_PREFIX = "through/"


def _select_parse_errors(parsed: DataFrame, *columns: str) -> DataFrame:
    return (
        parsed.filter(col("problem").isNotNull()).select(*columns, "problem").distinct()
    )


def _get_new_readings(
    table: Table, elements: DataFrame, fields: tuple[str, ...] = READING_FIELDS
) -> DataFrame:
    readings = dedupe_feed_readings(elements, fields=fields)
    return (
        filter_new_readings(readings, table.read_near(elements, "last_update"))
        if table.exists()
        else readings
    )


def _append_readings(table: Table, readings: DataFrame, label: str | None) -> DataFrame:
    sorted_df = readings.orderBy("poll_id", "element").drop("poll_id", "element")
    return table.append_numbered(sorted_df, "reading_id", label, by_day="last_update")


def add_readings(
    table: Table, elements: DataFrame, label: str | None = None
) -> DataFrame:
    """Deduplicate parsed feed elements, keeping the first of each reading, and append those not yet stored."""
    return _append_readings(table, _get_new_readings(table, elements), label)


def add_forecasts(
    table: Table, entries: DataFrame, label: str | None = None
) -> DataFrame:
    """Append the first parsed weather entry for each station and ``timestamp`` that is not yet stored."""
    forecasts = dedupe_weather_entries(entries)
    if table.exists():
        forecasts = filter_new_rows(
            forecasts, table.read_near(entries, "timestamp"), STATION_TIME_KEYS
        )
    sorted_df = forecasts.orderBy("fetch_id", "element").drop("element")
    return table.append_numbered(sorted_df, "weather_id", label, by_day="timestamp")


def store_polls(
    table: Table, polls: DataFrame, report: ReportFn, label: str | None
) -> DataFrame:
    """Parse station feed polls once, append the new readings, and pass rejected polls to ``report``."""
    parsed = parse_station_feed(repartition_small_scan(polls), keep_failed=True)
    parsed = checkpoint(
        parsed.select(
            "poll_id", "element", "problem", *STATION_TIME_KEYS, *READING_FIELDS
        )
    )
    errors = _select_parse_errors(parsed, "poll_id")
    return run_concurrently(
        table.spark,
        partial(add_readings, table, parsed, label),
        partial(report, errors, label),
    )[0]


def store_answers(
    table: Table, answers: DataFrame, report: ReportFn, label: str | None
) -> DataFrame:
    """Parse weather responses once, append the new forecasts, and pass rejected responses to ``report``.

    Timestamps are stored as the original strings.
    """
    parsed = parse_weather_feed(repartition_small_scan(answers), keep_failed=True)
    raw_timestamp = col("time_text").alias("timestamp")
    parsed = checkpoint(
        parsed.select(
            "fetch_id",
            "element",
            "problem",
            "station",
            raw_timestamp,
            *WEATHER_MEASURES,
        )
    )
    errors = _select_parse_errors(parsed, "fetch_id", "station")
    return run_concurrently(
        table.spark,
        partial(add_forecasts, table, parsed, label),
        partial(report, errors, label),
    )[0]


def ingest_station_feed(
    spark: SparkSession,
    polls: Source,
    table: str,
    rejected: str,
    run_id: str | None = None,
) -> DataFrame:
    """Append the new readings from station feed polls to the raw status table.

    Existing readings are never updated. Polls that failed or cannot be parsed are listed in ``rejected``.
    """
    return store_polls(
        Table(spark, table),
        read_table(spark, polls),
        Table(spark, rejected, "json").replace,
        run_id,
    )


def ingest_complete_feed(
    spark: SparkSession,
    polls: Source,
    table: str,
    rejected: str,
    run_id: str | None = None,
) -> DataFrame:
    """Like ingest-station-feed, but store every field of each reading, including undeclared ones, as typed columns."""
    target_table = Table(spark, table)
    fields = (*READING_FIELDS, "number", "address")
    polls_df = repartition_small_scan(read_table(spark, polls))
    parsed = parse_station_feed(polls_df, keep_failed=True)
    parsed = checkpoint(
        parsed.select("poll_id", "element", "problem", *STATION_TIME_KEYS, *fields)
    )
    Table(spark, rejected, "json").replace(
        _select_parse_errors(parsed, "poll_id"), run_id
    )
    schema = target_table.read().schema if target_table.exists() else StructType()
    full_readings = with_undeclared_fields(
        _get_new_readings(target_table, parsed, fields), polls_df, schema
    )
    return _append_readings(target_table, full_readings, run_id)


def ingest_weather_feed(
    spark: SparkSession,
    answers: Source,
    table: str,
    rejected: str,
    run_id: str | None = None,
) -> DataFrame:
    """Append new forecasts from weather responses to the raw weather table, keeping the first per station and time.

    Timestamps are stored as the original strings. Failed and empty responses are listed in ``rejected``.
    """
    report = Table(spark, rejected, "json").replace
    return store_answers(
        Table(spark, table), read_table(spark, answers), report, run_id
    )


def ingest_evolving_feed(spark: SparkSession, polls: Source, table: str) -> DataFrame:
    """Append every element of the polls not yet ingested, evolving the schema to have a column per feed field."""
    target_table = Table(spark, table)
    polls_df = (
        read_table(spark, polls)
        .select("poll_id", "http_status", "payload")
        .dropDuplicates(["poll_id"])
    )
    if target_table.exists():
        target_table.append(
            flatten_all_fields(
                filter_new_rows(polls_df, target_table.read(), ["poll_id"]),
                target_table.read().schema,
            )
        )
    else:
        target_table.append(flatten_all_fields(polls_df))
    return target_table.read()


def _build_requests_from_positions(positions: DataFrame) -> DataFrame:
    latitude, longitude = (col(column) for column in POSITION_COLUMNS)
    return positions.select(
        "station",
        latitude.alias("latitude"),
        longitude.alias("longitude"),
        build_weather_query(*POSITION_COLUMNS).alias("query"),
    )


def build_weather_requests(readings: DataFrame) -> DataFrame:
    """Build a request for today's weather for each station whose first stored reading has a position."""
    return _build_requests_from_positions(
        station_positions(readings).dropna(subset=list(POSITION_COLUMNS))
    )


def fetch_weather(
    spark: SparkSession,
    readings: Source,
    provider: str | Provider,
    answers: str,
    tries: int = 3,
    timeout: float = 10.0,
    delay: float = 2.0,
    max_concurrent: int = 8,
) -> DataFrame:
    """Fetch every station's weather from a provider, given by its URL, and append the responses to a table."""
    provider_fn = (
        make_http_provider(provider) if isinstance(provider, str) else provider
    )
    fetched = fetch_payloads(
        build_weather_requests(read_table(spark, readings)),
        provider_fn,
        tries,
        timeout,
        delay,
        max_concurrent,
    )
    return Table(spark, answers).append_numbered(
        fetched.withColumn("fetched_at", current_timestamp()), "fetch_id"
    )


def _get_pending_days(dated_polls: DataFrame, progress_table: Table) -> list[date]:
    """Return the ``stored_on`` dates after the last day committed to ``progress_table``."""
    watermark = next(
        (
            label.removeprefix(_PROGRESS_LABEL_PREFIX)
            for label in progress_table.labels()
            if label.startswith(_PROGRESS_LABEL_PREFIX)
        ),
        None,
    )
    pending_polls = (
        dated_polls.filter(col("stored_on") > date.fromisoformat(watermark))
        if watermark
        else dated_polls
    )
    days = sorted(
        row.stored_on for row in pending_polls.select("stored_on").distinct().collect()
    )
    # If the first run has no polls, return a placeholder date so that the tables are still created.
    return days if days or watermark else [date(1970, 1, 1)]


def collect_feeds(
    spark: SparkSession,
    polls: Source,
    provider: str | Provider,
    status: str,
    weather: str,
    output: str,
    details: Source | None = None,
    tries: int = 3,
    timeout: float = 10.0,
    delay: float = 2.0,
    max_concurrent: int = 8,
) -> DataFrame:
    """For each pending day, ingest new station readings, then fetch and ingest every known station's weather.

    Writes under ``output``: ``answers`` (all responses, including failed requests), each day's rejected polls and
    responses, and ``runs`` (the request and the appended row counts per day and station). A restart resumes after
    the last day in ``runs`` and never refetches stored responses. ``details`` may supply additional request columns
    that the provider needs, joined on ``day`` and ``station``.
    """
    provider_fn = (
        make_http_provider(provider) if isinstance(provider, str) else provider
    )
    status_table = Table(spark, status)
    responses_table = Table(spark, f"{output}/answers")
    runs_table = Table(spark, f"{output}/runs")
    dated_polls = read_table(spark, polls).withColumn("stored_on", utc_day("polled_at"))
    known_positions = (
        [station_positions(status_table.read())] if status_table.exists() else []
    )

    def count_by_station(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("station").agg(count("*").alias(count_column))

    for day in _get_pending_days(dated_polls, runs_table):
        label = f"{_PROGRESS_LABEL_PREFIX}{day}"
        day_start = datetime.combine(day, time(), UTC)
        daily_polls = dated_polls.filter(
            (col("polled_at") >= day_start)
            & (col("polled_at") < day_start + timedelta(days=1))
        )
        new_readings = ingest_station_feed(
            spark, daily_polls, status, f"{output}/rejected_polls/{day}", label
        )
        known_positions = [
            checkpoint(station_positions(union_tables(*known_positions, new_readings)))
        ]
        if not responses_table.has(label):
            requests = _build_requests_from_positions(known_positions[0]).withColumn(
                "day", lit(day)
            )
            detail_columns = (
                []
                if details is None
                else read_table(spark, details).drop("day", "station").columns
            )
            enriched_requests = (
                requests.join(read_table(spark, details), ["day", "station"], "left")
                if detail_columns
                else requests
            )
            fetched = fetch_payloads(
                enriched_requests, provider_fn, tries, timeout, delay, max_concurrent
            )
            responses_table.append_numbered(
                fetched.drop(*detail_columns), "fetch_id", label
            )
        responses = responses_table.read(label)
        new_weather = ingest_weather_feed(
            spark, responses, weather, f"{output}/rejected_answers/{day}", label
        )
        run_summary = responses.join(
            count_by_station(new_readings, "readings_added"), "station", "left"
        )
        run_summary = run_summary.join(
            count_by_station(new_weather, "weather_added"), "station", "left"
        )
        count_columns = ["readings_added", "weather_added"]
        request_columns = [
            "day",
            "station",
            "latitude",
            "longitude",
            "attempts",
            "succeeded",
        ]
        runs_table.append(
            run_summary.select(*request_columns, *count_columns).fillna(
                0, count_columns
            ),
            label,
        )
    return runs_table.read()


def _backfill_days(
    polls: DataFrame, raw: Table, hourly: Table, first_day: date, last_day: date
) -> None:
    """Backfill the daily runs from ``first_day`` through ``last_day`` in one pass.

    A daily run never updates an existing hour, so each hour uses only the readings of the first day that had any.
    """
    label = f"{_PROGRESS_LABEL_PREFIX}{last_day}"
    in_date_range = col("stored_on").between(first_day, last_day)
    elements = parse_station_feed(repartition_small_scan(polls.filter(in_date_range)))
    readings = dedupe_feed_readings(elements, ["stored_on", "poll_id", "element"])
    if raw.exists():
        readings = checkpoint(readings)
        readings = filter_new_readings(readings, raw.read_near(readings, "last_update"))
    raw.append(readings, label, by_day="last_update")
    hours_by_day = hourly_status(
        raw.read().filter(in_date_range), ["station", "stored_on"]
    )
    hours = keep_first(hours_by_day, STATION_TIME_KEYS, ["stored_on"])
    hourly.append_new(
        hours.select(*STATION_TIME_KEYS, "stored_on", "n_readings", *STATUS_MEASURES),
        STATION_TIME_KEYS,
        label,
    )


def backfill_hourly_status(
    spark: SparkSession, polls: Source, raw: str, hourly: str, days_per_commit: int = 7
) -> DataFrame:
    """Backfill the daily ingestion and hourly resampling runs, resuming after the last committed day."""
    hourly_table = Table(spark, hourly)
    dated_polls = read_table(spark, polls).withColumn("stored_on", utc_day("polled_at"))
    for batch in batched(_get_pending_days(dated_polls, hourly_table), days_per_commit):
        _backfill_days(
            dated_polls, Table(spark, raw), hourly_table, batch[0], batch[-1]
        )
    return hourly_table.read()
