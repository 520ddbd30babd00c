"""Queries that train, promote and score the bike availability regressors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockcast.operators import registry, regressors, scoring
from dockcast.operators.splits import TRAIN, filter_split, time_split, train_test_split
from dockcast.plans import get_group_keys, models
from dockcast.queries import RUN_ID, working_copy
from dockcast.runtime import run_concurrently, new_scratch_path
from dockcast.schemas import (
    STATION_GROUP_KEYS,
    POOLED_GROUP_KEYS,
    REGRESSOR_WEIGHT_COLUMNS,
)
from dockcast.sources.tables import load


def _load_train_rows(
    spark: SparkSession, data_dir: str, group_keys: tuple[str, ...]
) -> DataFrame:
    return train_test_split(load(spark, data_dir, "station_hours"), group_keys)[0]


def _load_test_rows(
    spark: SparkSession, data_dir: str, group_keys: tuple[str, ...]
) -> DataFrame:
    return train_test_split(load(spark, data_dir, "station_hours"), group_keys)[1]


def _fit_models(
    spark: SparkSession, data_dir: str, group_keys: tuple[str, ...]
) -> DataFrame:
    dataset = time_split(load(spark, data_dir, "station_hours"), group_keys)
    fitted_models = regressors.fit_regressors(filter_split(dataset, TRAIN), group_keys)
    return scoring.with_split_errors(fitted_models, dataset, group_keys)


def fit_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regressor per station with fixed hyperparameters and report train and test error."""
    return _fit_models(spark, data_dir, STATION_GROUP_KEYS).withColumnRenamed(
        "name", "station"
    )


def fit_pooled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one regressor across all stations with fixed hyperparameters and report train and test error."""
    return _fit_models(spark, data_dir, POOLED_GROUP_KEYS)


def grid_search_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validation scores for the four hyperparameter combinations, per station."""
    train_df = _load_train_rows(spark, data_dir, STATION_GROUP_KEYS)
    return regressors.grid_search(train_df, STATION_GROUP_KEYS).withColumnRenamed(
        "name", "station"
    )


def _train_models(spark: SparkSession, data_dir: str, pooled: bool) -> DataFrame:
    work_dir = new_scratch_path(spark)
    train_df = _load_train_rows(spark, data_dir, get_group_keys(pooled))
    registry_path = working_copy(spark, data_dir, "model_versions")
    trained = models.train_models(
        spark,
        train_df,
        registry_path,
        f"{work_dir}/runs",
        f"{work_dir}/trained",
        RUN_ID,
        pooled,
    )
    summary_columns = [
        "name",
        "version",
        "n_fit",
        "n_holdout",
        "hidden",
        "learning_rate",
        "train_r2",
        "holdout_r2",
    ]
    return trained.select(*summary_columns, *REGRESSOR_WEIGHT_COLUMNS)


def train_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and register one regressor per station, and return the registered versions."""
    return _train_models(spark, data_dir, pooled=False)


def train_pooled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune and register one regressor across all stations, and return the registered version."""
    return _train_models(spark, data_dir, pooled=True)


def list_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each model in each stage."""
    versions = load(spark, data_dir, "model_versions")
    return registry.get_latest_versions(
        versions.select("name", "stage", "version", "run_id")
    )


def _run_promotion(spark: SparkSession, data_dir: str, pooled: bool) -> DataFrame:
    test_df = _load_test_rows(spark, data_dir, get_group_keys(pooled))
    registry_path = working_copy(spark, data_dir, "model_versions")
    return models.promote_models(
        spark, test_df, registry_path, new_scratch_path(spark), RUN_ID, pooled
    )


def promote_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each station's latest candidate against its production model and return the promotion decisions."""
    return _run_promotion(spark, data_dir, pooled=False)


def promote_pooled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest pooled candidate against the pooled production model and return the promotion decision."""
    return _run_promotion(spark, data_dir, pooled=True)


def promote_latest_unchecked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the latest candidates without evaluation and return each version's stage, with and without archiving."""

    def promote_and_get_stages(stage_column: str, archive: bool) -> DataFrame:
        promoted = models.promote_unchecked(
            spark, working_copy(spark, data_dir, "model_versions"), archive
        )
        return promoted.select("name", "version", col("stage").alias(stage_column))

    without_archiving, with_archiving = run_concurrently(
        spark,
        lambda: promote_and_get_stages("stage_keeping", False),
        lambda: promote_and_get_stages("stage_archiving", True),
    )
    old_stages = load(spark, data_dir, "model_versions").select(
        "name", "version", col("stage").alias("old_stage")
    )
    return old_stages.join(without_archiving, ["name", "version"]).join(
        with_archiving, ["name", "version"]
    )


def drain_model_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote or reject every candidate that can be evaluated and return each version's final stage."""
    test_dfs = [
        _load_test_rows(spark, data_dir, keys)
        for keys in (STATION_GROUP_KEYS, POOLED_GROUP_KEYS)
    ]
    return models.drain_registry(
        spark, *test_dfs, working_copy(spark, data_dir, "model_versions")
    )


def _run_prediction(spark: SparkSession, data_dir: str, pooled: bool) -> DataFrame:
    test_df = _load_test_rows(spark, data_dir, get_group_keys(pooled))
    log_path = working_copy(spark, data_dir, "prediction_log")
    versions = load(spark, data_dir, "model_versions")
    predictions = models.predict(
        spark, test_df, versions, log_path, new_scratch_path(spark), RUN_ID, pooled
    )
    observed_at = col("observed_at").alias("timestamp")
    return predictions.select(
        "station",
        observed_at,
        "model_name",
        "model_version",
        "predicted_value",
        "actual_value",
    )


def predict_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station's test set with its production model and return the logged predictions."""
    return _run_prediction(spark, data_dir, pooled=False)


def predict_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the pooled test set with the pooled production model and return the logged predictions."""
    return _run_prediction(spark, data_dir, pooled=True)


def compare_station_and_pooled_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test error of each station's own model with that of the pooled model."""
    return scoring.compare_with_pooled(
        _load_test_rows(spark, data_dir, STATION_GROUP_KEYS),
        load(spark, data_dir, "model_versions"),
    )
