"""Queries that parse and ingest the station and weather feeds."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import readings
from dockcast.operators.readings import READING_FIELDS
from dockcast.plans import ingest
from dockcast.queries import working_copy
from dockcast.runtime import repartition_small_scan, new_scratch_path
from dockcast.schemas import STATION_TIME_KEYS, WEATHER_MEASURES
from dockcast.sources import feeds
from dockcast.sources.open_schema import summarize_field_usage, unpivot_field_values
from dockcast.sources.tables import load


def parse_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct, valid poll into one typed row per station."""
    polls = load(spark, data_dir, "station_polls").select(
        "poll_id", "http_status", "payload"
    )
    parsed = feeds.parse_station_feed(polls.dropDuplicates(["poll_id"]))
    return parsed.select(
        "poll_id",
        "element",
        "station",
        "number",
        "address",
        *READING_FIELDS,
        "updated_at",
        "timestamp",
    )


def parse_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid weather response into one row per timestamp."""
    parsed = feeds.parse_weather_feed(
        repartition_small_scan(load(spark, data_dir, "weather_polls"))
    )
    return parsed.select(
        "fetch_id", "element", "station", "time_text", "timestamp", *WEATHER_MEASURES
    )


def ingest_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that ingesting the polls appends to the raw status table."""
    polls = load(spark, data_dir, "station_polls")
    table_path = working_copy(spark, data_dir, "status_readings")
    added = ingest.ingest_station_feed(
        spark, polls, table_path, rejected=new_scratch_path(spark)
    )
    return added.select(*STATION_TIME_KEYS, *READING_FIELDS)


def ingest_complete_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the polls with a typed column for every field and return the new readings, unpivoted by field."""
    polls = load(spark, data_dir, "station_polls")
    table_path = working_copy(spark, data_dir, "status_readings")
    return unpivot_field_values(
        ingest.ingest_complete_feed(
            spark, polls, table_path, rejected=new_scratch_path(spark)
        )
    )


def ingest_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts that ingesting the weather responses appends to the raw weather table."""
    responses = load(spark, data_dir, "weather_polls")
    table_path = working_copy(spark, data_dir, "weather_readings")
    added = ingest.ingest_weather_feed(
        spark, responses, table_path, rejected=new_scratch_path(spark)
    )
    return added.select(*STATION_TIME_KEYS, *WEATHER_MEASURES)


def ingest_evolving_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the fields that become columns when the station feed is ingested with schema evolution."""
    polls = load(spark, data_dir, "station_polls")
    return summarize_field_usage(
        ingest.ingest_evolving_feed(spark, polls, new_scratch_path(spark))
    )


def backfill_daily_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly status table from the polls, matching the result of daily runs."""
    scratch_dir = new_scratch_path(spark)
    return ingest.backfill_hourly_status(
        spark,
        load(spark, data_dir, "station_polls"),
        f"{scratch_dir}/raw",
        f"{scratch_dir}/hourly",
    )


def dedupe_status_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw status table, keeping the first reading per station and second."""
    return readings.dedupe_readings(load(spark, data_dir, "status_readings"))


def station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's coordinates from its first stored reading."""
    return readings.station_positions(load(spark, data_dir, "status_readings"))


def weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request that the next weather poll will send for each station."""
    return ingest.build_weather_requests(load(spark, data_dir, "status_readings"))
