"""Queries for the hourly tables, the combined table, and its snapshots and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dockcast.operators import merging, resample
from dockcast.operators.columns import nan_to_null
from dockcast.plans import datasets
from dockcast.queries import COPIED, working_copy
from dockcast.runtime import new_scratch_path
from dockcast.schemas import STAGE_PRODUCTION, STATION_TIME_KEYS
from dockcast.sources.tables import Table, load


def hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample raw station readings to hourly means."""
    return resample.hourly_status(load(spark, data_dir, "status_readings"))


def weather_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw weather timestamps and average the readings per station and timestamp."""
    return resample.weather_means(load(spark, data_dir, "weather_readings"))


def combine_status_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bike and stand availability with weather by station and hour."""
    return resample.combine(
        hourly_status(spark, data_dir), weather_means(spark, data_dir)
    )


def preprocess_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined table after preprocessing the raw readings; ``added`` flags the new hours."""
    scratch_dir = new_scratch_path(spark)
    combined_table = Table(
        spark, working_copy(spark, data_dir, "station_hours", f"{scratch_dir}/combined")
    )
    status = load(spark, data_dir, "status_readings")
    weather = load(spark, data_dir, "weather_readings")
    added = datasets.preprocess(spark, status, weather, scratch_dir)
    existing = nan_to_null(combined_table.read(COPIED))
    return merging.union_tables(
        existing.withColumn("added", lit(False)), added.withColumn("added", lit(True))
    )


def union_keep_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the baseline with the current hours that are missing from it."""
    existing = load(spark, data_dir, "baseline_hours")
    incoming = load(spark, data_dir, "station_hours")
    return nan_to_null(merging.union_keep_stored(existing, incoming, STATION_TIME_KEYS))


def audit_stored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored hourly rows against their raw readings."""
    return resample.audit_hours(
        load(spark, data_dir, "station_hours"), load(spark, data_dir, "status_readings")
    )


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables contain each station and which pipeline steps will skip it as a result."""
    production_models = load(spark, data_dir, "model_versions").filter(
        col("stage") == STAGE_PRODUCTION
    )
    tables = {
        "has_status": load(spark, data_dir, "status_readings"),
        "has_weather": load(spark, data_dir, "weather_readings"),
        "has_current": load(spark, data_dir, "station_hours"),
        "has_baseline": load(spark, data_dir, "baseline_hours"),
        "has_model": production_models.select(col("name").alias("station")),
    }
    has_status, has_weather, has_current, has_baseline, has_model = map(col, tables)
    skip_flags = {
        "skipped_by_join": has_status & ~has_weather,
        "skipped_by_gate": has_baseline & ~has_current,
        "skipped_by_scoring": has_current & ~has_model,
    }
    return (
        merging.compute_key_coverage(tables, "station")
        .filter(has_status | has_weather | has_current | has_baseline)
        .withColumns(skip_flags)
    )


def snapshot_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return baseline and current snapshots of the combined table."""
    return datasets.snapshot(
        spark, load(spark, data_dir, "station_hours"), new_scratch_path(spark)
    )


def export_station_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the combined table as CSV per station and read it back with line numbers."""
    return datasets.export_station_csv(
        spark, load(spark, data_dir, "station_hours"), new_scratch_path(spark)
    )
