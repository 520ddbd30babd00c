"""Jobs that build the combined hourly table and the datasets derived from it."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dockcast.operators.columns import nan_to_null
from dockcast.operators.merging import compute_key_coverage, union_tables
from dockcast.operators.readings import dedupe_feed_readings, dedupe_weather_entries
from dockcast.operators.resample import combine, hourly_status, weather_means
from dockcast.operators.splits import approx_time_split, ordered_split, time_split
from dockcast.plans import get_group_keys
from dockcast.runtime import checkpoint, run_concurrently, repartition_small_scan
from dockcast.schemas import STATION_GROUP_KEYS, STATION_HOURS_SCHEMA, STATION_TIME_KEYS
from dockcast.sources.csv_files import CsvReadResult
from dockcast.sources.feeds import parse_station_feed, parse_weather_feed
from dockcast.sources.station_csv import (
    read_station_files,
    read_station_folders,
    write_station_folders,
)
from dockcast.sources.tables import (
    Source,
    Table,
    list_day_partitions,
    read_if_present,
    read_incremental,
    read_table,
)

logger = logging.getLogger(__name__)


def _should_skip(df: DataFrame) -> bool:
    if is_empty := df.isEmpty():
        logger.warning("the input has no rows, so nothing is written")
    return is_empty


def _extend_hourly(
    table: Table,
    raw: Source,
    resample: Callable[[DataFrame], DataFrame],
    label: str | None,
) -> None:
    """Resample the unprocessed raw rows and append the new hours.

    An hour that is not stored yet has no previously processed rows, so its mean covers all of its readings.
    """
    new_rows, consumed = read_incremental(table.spark, raw, table.consumed())
    table.append_new(resample(new_rows), STATION_TIME_KEYS, label, consumed)


def _read_new_hours(
    target: Table, status: Table, weather: Table
) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    (new_status, status_offsets), (new_weather, weather_offsets) = (
        read_incremental(target.spark, hourly_table.path, target.consumed())
        for hourly_table in (status, weather)
    )
    return new_status, new_weather, status_offsets | weather_offsets


def _extend_combined(
    table: Table, status: Table, weather: Table, label: str | None
) -> DataFrame:
    """Join the day partitions where either input has new hours, so late-arriving weather still matches older status."""
    *increments, consumed = _read_new_hours(table, status, weather)
    affected_days = list_day_partitions(union_tables(*increments), "timestamp")
    hours = combine(status.read_days(affected_days), weather.read_days(affected_days))
    return table.append_new(hours, STATION_TIME_KEYS, label, consumed)


def _extend_stations(
    table: Table, status: Table, weather: Table, label: str | None
) -> DataFrame:
    """Update the flags that record whether each station has ever had status data and weather data."""
    *increments, consumed = _read_new_hours(table, status, weather)
    dfs_by_flag = dict(zip(("has_status", "has_weather"), increments))
    if table.exists():
        dfs_by_flag = {
            flag: union_tables(df, table.read().filter(flag))
            for flag, df in dfs_by_flag.items()
        }
    return table.replace(
        compute_key_coverage(dfs_by_flag, "station"), label, consumed=consumed
    )


def preprocess(
    spark: SparkSession,
    status: Source,
    weather: Source,
    output: str,
    run_id: str | None = None,
) -> DataFrame:
    """Resample raw status and weather, join them, and append the new hours to the combined table.

    Maintains ``hourly_status``, ``hourly_weather`` and ``combined`` under ``output``; existing rows are never
    overwritten. Stations without any weather are listed in ``skipped_stations``. Returns the appended hours.
    Raw tables are read incrementally since the last run, and stored tables only for the affected day partitions.
    """
    hourly_tables = [
        Table(spark, f"{output}/{name}") for name in ("hourly_status", "hourly_weather")
    ]
    run_concurrently(
        spark,
        partial(_extend_hourly, hourly_tables[0], status, hourly_status, run_id),
        partial(_extend_hourly, hourly_tables[1], weather, weather_means, run_id),
    )

    def report_skipped() -> None:
        stations = _extend_stations(
            Table(spark, f"{output}/stations"), *hourly_tables, run_id
        )
        skipped = stations.filter(~col("has_weather")).select(
            "station", lit("no_weather").alias("reason")
        )
        Table(spark, f"{output}/skipped_stations", "json").replace(skipped, run_id)

    combined_table = Table(spark, f"{output}/combined")
    return run_concurrently(
        spark,
        partial(_extend_combined, combined_table, *hourly_tables, run_id),
        report_skipped,
    )[0]


def prepare_dataset(
    polls: DataFrame, weather_responses: DataFrame, ratio: float = 0.1
) -> DataFrame:
    """Build combined hourly rows with a ``split`` column directly from both feeds' payloads, without stored state."""
    status = hourly_status(
        dedupe_feed_readings(parse_station_feed(repartition_small_scan(polls)))
    )
    weather = dedupe_weather_entries(
        parse_weather_feed(repartition_small_scan(weather_responses))
    )
    return time_split(checkpoint(combine(status, weather)), STATION_GROUP_KEYS, ratio)


def snapshot(
    spark: SparkSession,
    hours: Source,
    output: str,
    names: tuple[str, ...] = ("baseline", "current"),
    run_id: str | None = None,
) -> DataFrame:
    """Write independent snapshots of a table under ``output``, overwriting existing snapshots of the same names."""
    df = nan_to_null(read_table(spark, hours))

    def write_snapshot(name: str) -> DataFrame:
        return (
            Table(spark, f"{output}/{name}")
            .replace(df, run_id)
            .select(lit(name).alias("snapshot"), "*")
        )

    return union_tables(
        *run_concurrently(spark, *[partial(write_snapshot, name) for name in names])
    )


def copy_table(
    spark: SparkSession, source: Source, table: str, run_id: str | None = None
) -> DataFrame:
    """Create or overwrite a table with a copy of ``source``, such as a registry stored as plain Parquet."""
    return Table(spark, table).replace(read_table(spark, source), run_id)


def compact_table(spark: SparkSession, table: str) -> DataFrame:
    """Compact a table's many small writes into one partition per day, and log the superseded folders."""
    target_table = Table(spark, table)
    target_table.compact()
    for folder in target_table.superseded():
        logger.info("no longer read: %s", folder)
    return target_table.read()


def report_unreadable_input(
    read_result: CsvReadResult, skipped_path: str, damaged_path: str
) -> None:
    """Write reports of skipped files and malformed records, each only if it has rows or already exists."""
    spark = read_result.rows.sparkSession

    def write_report(errors: DataFrame, table: Table, description: str) -> None:
        errors = checkpoint(errors)
        if count := errors.count():
            logger.warning("%d %s; see %s", count, description, table.path)
        if count or table.exists():
            table.replace(errors)

    run_concurrently(
        spark,
        partial(
            write_report,
            read_result.skipped,
            Table(spark, skipped_path, "json"),
            "files were skipped",
        ),
        partial(
            write_report,
            read_result.damaged,
            Table(spark, damaged_path, "json"),
            "records are damaged",
        ),
    )


def merge_station_files(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Merge a folder of ``<station>.csv`` files into one CSV dataset. The write is skipped if there are no rows.

    Empty files and those without a timestamp column are listed in the table ``<output>_skipped``, and records that
    could only be partially parsed in ``<output>_damaged``.
    """
    read_result = read_station_files(spark, folder)
    report_unreadable_input(read_result, f"{output}_skipped", f"{output}_damaged")
    df = nan_to_null(read_result.rows.drop("file_name", "record"))
    return (
        df
        if _should_skip(df)
        else Table(spark, output, "csv").replace(df).fillna("", "station")
    )


def export_station_csv(spark: SparkSession, hours: Source, folder: str) -> DataFrame:
    """Write time-ordered CSV per station, overwriting only the files of the stations in the input."""
    write_station_folders(read_table(spark, hours), folder)
    return read_station_folders(spark, folder)


def _read_hours_or_empty(spark: SparkSession, hours: Source) -> DataFrame:
    df = read_if_present(spark, hours)
    return (
        spark.createDataFrame([], STATION_HOURS_SCHEMA).limit(0) if df is None else df
    )


def split_dataset(
    spark: SparkSession,
    hours: Source,
    output: str,
    pooled: bool = False,
    ratio: float = 0.1,
    min_test: int = 1,
    oldest: bool = False,
    skip_empty: bool = True,
    run_id: str | None = None,
) -> DataFrame:
    """Split by time into train and test datasets, stored in time order. A missing or empty input is skipped.

    The two datasets are the partitions ``split=train`` and ``split=test`` of one table, so they are written
    in one pass and replaced together.
    """
    df = _read_hours_or_empty(spark, hours)
    keys = get_group_keys(pooled)
    sorted_df = ordered_split(df, keys, ratio, min_test, oldest).sortWithinPartitions(
        "split", *keys, "position"
    )
    if skip_empty and _should_skip(df):
        return sorted_df
    return Table(spark, output).replace(sorted_df, run_id, partition_by=["split"])


def split_dataset_approx(
    spark: SparkSession, hours: Source, output: str, ratio: float = 0.1
) -> DataFrame:
    """Split all stations at an approximate cutoff hour, without a sort or shuffle."""
    df = _read_hours_or_empty(spark, hours)
    split_df = approx_time_split(df, ratio)
    return (
        split_df
        if _should_skip(df)
        else Table(spark, output).replace(split_df, partition_by=["split"])
    )
