"""Configuration for the models and drift tests."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

from dockcast.schemas import POSITION_COLUMNS, WEATHER_MEASURES


class Config:
    """Base class for configs that can be loaded from a JSON object. Missing fields keep their defaults."""

    @classmethod
    def from_file(cls, path: str) -> Self:
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))


@dataclass(frozen=True)
class RegressorConfig(Config):
    """Configuration for the single-hidden-layer network that predicts available bikes for the same hour."""

    features: Sequence[str] = (
        "available_bike_stands",
        *POSITION_COLUMNS,
        *WEATHER_MEASURES,
    )
    target: str = "available_bikes"
    # Hyperparameter grid of (hidden units, learning rate). Ties go to the earliest entry.
    grid: Sequence[tuple[int, float]] = (
        (32, 0.001),
        (32, 0.01),
        (16, 0.001),
        (16, 0.01),
    )
    folds: int = 3
    epochs: int = 500
    refit_epochs: int = 1000
    holdout_ratio: float = 0.2
    seed: int = 42
    # Approximate rows per shuffle block. Each block is sampled evenly across the station's whole series.
    block_rows: int = 20_000
    # Rows per training replica of the pooled model. Does not affect per-station models.
    replica_rows: int = 20_000
    # Rows a task processes at a time, across all models. Does not affect the trained models.
    shard_rows: int = 80_000


@dataclass(frozen=True)
class ForecasterConfig(Config):
    """Configuration for the recurrent network that forecasts available stands for the coming hours."""

    features: Sequence[str] = (*POSITION_COLUMNS, *WEATHER_MEASURES)
    target: str = "available_bike_stands"
    look_back: int = 12
    horizon: int = 7
    epochs: int = 10
    learning_rate: float = 0.001
    batch_size: int = 32
    validation_ratio: float = 0.2
    seed: int = 42
    # Batches per shuffle block. Each block is sampled evenly across the whole series.
    block_batches: int = 64
    # Maximum samples per station that a task holds in memory. Does not affect the trained model.
    shard_rows: int = 50_000


@dataclass(frozen=True)
class DriftConfig(Config):
    """Thresholds for column-level and dataset-level drift detection."""

    # Baselines up to this size use a significance test; larger ones use a distance metric.
    small_sample: int = 1000
    p_threshold: float = 0.05
    distance_threshold: float = 0.1
    dataset_share: float = 0.5
