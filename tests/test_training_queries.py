"""Tests for the training queries, covering model metadata and accuracy on held-out data."""

import math
from statistics import median

import numpy as np
import pytest

from dockcast.config import RegressorConfig
from dockcast.queries import models
from tests import brute_force as plain
from tests.compare import collect_records


@pytest.fixture(scope="module")
def hours(data_dir):
    return plain.table(data_dir, "station_hours")


@pytest.fixture(scope="module")
def splits(hours):
    """Return the labelled train and test rows for each station and for the pooled model."""
    series = plain.group_by_station(hours) | {"merged_model": hours}
    return {
        name: [plain.labelled(subset) for subset in plain.split(rows)]
        for name, rows in series.items()
    }


def extract_targets(rows):
    return np.array([row["available_bikes"] for row in rows])


def relative_mse(model, train, test):
    """Return the test MSE divided by the MSE of a baseline that predicts the training mean."""
    return np.mean(plain.errors(model, test) ** 2) / np.mean(
        (extract_targets(test) - extract_targets(train).mean()) ** 2
    )


def median_relative_mse(fitted_models, splits):
    eligible_names = [
        name
        for name, model in fitted_models.items()
        if model["n_fit"] >= 150 and np.ptp(extract_targets(splits[name][0]))
    ]
    return median(
        relative_mse(fitted_models[name], *splits[name]) for name in eligible_names
    )


def assert_valid_fit(model, train, test):
    assert (
        model["n_fit"] == len(train)
        and len(model["w1"]) == 32
        and plain.is_regressor_loadable(model)
    )
    for feature, mean, scale in zip(plain.FEATURES, model["means"], model["scales"]):
        values = plain.values(train, feature)
        assert mean == pytest.approx(np.mean(values) if values else 0)
        assert scale == pytest.approx(
            np.std(values + [mean] * (len(train) - len(values)))
            if len(set(values)) > 1
            else 1
        )
    assert model["train_mse"] == pytest.approx(np.mean(plain.errors(model, train) ** 2))
    assert model["test_mse"] == pytest.approx(
        np.mean(plain.errors(model, test) ** 2) if test else None
    )


def assert_valid_tuned_model(model, train, registry):
    assert (model["n_holdout"], model["n_fit"]) == (
        math.ceil(len(train) / 5),
        len(train) - math.ceil(len(train) / 5),
    )
    assert model["version"] == 1 + max(
        (row["version"] for row in registry if row["name"] == model["name"]), default=0
    )
    assert (model["hidden"], model["learning_rate"]) in RegressorConfig().grid
    assert len(model["w1"]) == model["hidden"] and plain.is_regressor_loadable(model)


def test_fit_station_models(spark, data_dir, splits):
    fitted_models = {
        row["station"]: row
        for row in collect_records(models.fit_station_models(spark, data_dir))
    }
    assert set(fitted_models) == {
        name for name, (train, _) in splits.items() if train
    } - {"merged_model"}
    for station, model in fitted_models.items():
        assert_valid_fit(model, *splits[station])
    assert median_relative_mse(fitted_models, splits) < 0.2


def test_fit_pooled_model(spark, data_dir, splits):
    (model,), (train, test) = (
        collect_records(models.fit_pooled_model(spark, data_dir)),
        splits["merged_model"],
    )
    assert_valid_fit(model, train, test)
    assert (
        model["train_mse"] < 0.9 * extract_targets(train).var()
        and relative_mse(model, train, test) < 0.9
    )


def test_grid_search_by_station(spark, data_dir, splits):
    rows = collect_records(models.grid_search_by_station(spark, data_dir))
    best_scores = []
    stations = {name for name, (train, _) in splits.items() if len(train) >= 6} - {
        "merged_model"
    }
    assert len(rows) == 4 * len(stations)
    for station in stations:
        results = {
            (row["hidden"], row["learning_rate"]): row
            for row in rows
            if row["station"] == station
        }
        ordered_results = [results[params] for params in RegressorConfig().grid]
        best_result = max(ordered_results, key=lambda row: row["mean_r2"])
        for row in ordered_results:
            assert (row["n_rows"], len(row["fold_r2"]), row["best"]) == (
                len(splits[station][0]),
                3,
                row is best_result,
            )
            assert row["mean_r2"] == pytest.approx(np.mean(row["fold_r2"]))
        best_scores += [best_result["mean_r2"]] * (best_result["n_rows"] >= 200)
    assert median(best_scores) > 0.8


def test_train_station_models(spark, data_dir, splits):
    trained_models = {
        row["name"]: row
        for row in collect_records(models.train_station_models(spark, data_dir))
    }
    assert set(trained_models) == {
        name for name, (train, _) in splits.items() if len(train) >= 4
    } - {"merged_model"}
    registry = plain.table(data_dir, "model_versions")
    for name, model in trained_models.items():
        assert_valid_tuned_model(model, splits[name][0], registry)
    assert median_relative_mse(trained_models, splits) < 0.2


def test_train_pooled_model(spark, data_dir, splits):
    (model,), (train, test) = (
        collect_records(models.train_pooled_model(spark, data_dir)),
        splits["merged_model"],
    )
    assert_valid_tuned_model(model, train, plain.table(data_dir, "model_versions"))
    assert (
        model["train_r2"] > 0.2
        and model["holdout_r2"] > 0.2
        and relative_mse(model, train, test) < 0.9
    )
