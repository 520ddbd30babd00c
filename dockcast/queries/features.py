"""Queries for train/test splits, cross-validation folds, sequence windows and feature scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockcast.config import RegressorConfig
from dockcast.functions.numeric import present
from dockcast.operators import scaling, splits, windows
from dockcast.operators.columns import nan_to_null
from dockcast.plans import datasets, models
from dockcast.runtime import new_scratch_path
from dockcast.schemas import STATION_GROUP_KEYS, POOLED_GROUP_KEYS, STATION_TIME_KEYS
from dockcast.sources.tables import load


def _load_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "station_hours")


def split_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a train/test split with the latest 10% of each station's rows as the test set."""
    dataset = datasets.split_dataset(
        spark, _load_hours(spark, data_dir), new_scratch_path(spark)
    )
    return dataset.select(*STATION_TIME_KEYS, "position", "split")


def split_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a train/test split with the latest 10% of all rows as the test set."""
    dataset = datasets.split_dataset(
        spark, _load_hours(spark, data_dir), new_scratch_path(spark), pooled=True
    )
    return dataset.select(*STATION_TIME_KEYS, "position", "split")


def split_oldest_as_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a train/test split with the oldest 10% of each station's rows as the test set."""
    dataset = datasets.split_dataset(
        spark, _load_hours(spark, data_dir), new_scratch_path(spark), oldest=True
    )
    return dataset.select(*STATION_TIME_KEYS, "split")


def approx_split_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a train/test split at an approximate cutoff hour."""
    dataset = datasets.split_dataset_approx(
        spark, _load_hours(spark, data_dir), new_scratch_path(spark)
    )
    return dataset.select(*STATION_TIME_KEYS, "cutoff", "split")


def _run_holdout_split(
    spark: SparkSession, data_dir: str, keys: tuple[str, ...]
) -> DataFrame:
    train, _ = splits.train_test_split(_load_hours(spark, data_dir), keys)
    return splits.holdout_split(train, keys).select(
        *STATION_TIME_KEYS, "subset", "n_holdout"
    )


def holdout_split_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's training rows with a reproducible random 20% marked as holdout."""
    return _run_holdout_split(spark, data_dir, STATION_GROUP_KEYS)


def holdout_split_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled training rows with a reproducible random 20% marked as holdout."""
    return _run_holdout_split(spark, data_dir, POOLED_GROUP_KEYS)


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a per-station and a pooled cross-validation fold."""
    with_pooled_fold = splits.assign_folds(
        _load_hours(spark, data_dir), POOLED_GROUP_KEYS, name="pooled_fold"
    )
    with_folds = splits.assign_folds(
        with_pooled_fold, STATION_GROUP_KEYS, name="station_fold"
    )
    return with_folds.select(*STATION_TIME_KEYS, "station_fold", "pooled_fold")


def require_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time series that have enough history for a forecaster."""
    return windows.require_history(
        nan_to_null(_load_hours(spark, data_dir)), STATION_GROUP_KEYS
    )


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sliding-window samples of 12 input rows and 7 targets, marking the latest samples as validation."""
    samples = splits.mark_validation(
        windows.sequence_windows(_load_hours(spark, data_dir), STATION_GROUP_KEYS)
    )
    return samples.select(*STATION_TIME_KEYS, "x", "y", "subset")


def latest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model input window for each station with at least 12 rows."""
    return windows.latest_windows(
        _load_hours(spark, data_dir), STATION_GROUP_KEYS
    ).filter(col("x").isNotNull())


def impute_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features with the means of each station's training rows."""
    config = RegressorConfig()
    dataset = splits.time_split(_load_hours(spark, data_dir), STATION_GROUP_KEYS)
    scaling_stats = scaling.learn_scaling(
        splits.filter_split(dataset, splits.TRAIN), STATION_GROUP_KEYS, config.features
    )
    imputed = scaling.impute(
        dataset, scaling_stats, STATION_GROUP_KEYS, config.features
    )
    target = present(config.target).alias(config.target)
    return imputed.select(
        *STATION_TIME_KEYS, "split", *config.features, target, "n_filled"
    )


def standardize_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize features with the statistics of each station's training rows."""
    dataset = splits.time_split(_load_hours(spark, data_dir), STATION_GROUP_KEYS)
    return models.standardize_features(spark, dataset, new_scratch_path(spark))


def standardize_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize features with the statistics of the pooled training rows."""
    dataset = splits.time_split(_load_hours(spark, data_dir), POOLED_GROUP_KEYS)
    return models.standardize_features(
        spark, dataset, new_scratch_path(spark), pooled=True
    )
