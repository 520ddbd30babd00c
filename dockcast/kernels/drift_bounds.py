"""Bounds on the KS and Wasserstein distances between two samples, from counts and means per *cell* (histogram bin).

Both CDFs are known exactly at the upper edge of each cell, as is the area under each within the cell. The area
between them is uncertain only in cells where they might cross.
"""

from typing import NamedTuple

import numpy as np

# Tolerances for floating-point error: one scaled by the distance, the other by the largest absolute value.
_RELATIVE_SLACK, _ABSOLUTE_SLACK = 1e-6, 1e-12


class ColumnHistory(NamedTuple):
    """Summary statistics for one column of one series, per non-empty (cell, day). Cells are numbered in value order."""

    cell: np.ndarray
    day: np.ndarray
    n: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def spreads_until(self, days: np.ndarray) -> np.ndarray:
        """Return the standard deviation of all values up to and including each of ``days``."""
        mask = self.day <= days[:, None]
        n = self.n.astype(float)
        total = mask @ n
        mean = np.where(mask, self.mean, 0) @ n / total
        return np.sqrt(
            np.where(mask, self.variance + (self.mean - mean[:, None]) ** 2, 0)
            @ n
            / total
        )


class DriftBounds(NamedTuple):
    """Distance bounds per pair of samples. ``n_distinct`` is a lower bound, exact for ``constant`` samples."""

    n_baseline: np.ndarray
    n_current: np.ndarray
    n_distinct: np.ndarray
    constant: np.ndarray
    least_ks: np.ndarray
    most_ks: np.ndarray
    least_wasserstein: np.ndarray
    most_wasserstein: np.ndarray


def between(
    history: ColumnHistory, base_days: np.ndarray, days: np.ndarray, min_std: float
) -> DriftBounds:
    """Bound the drift between the values up to ``base_days[i]`` and up to ``days[i]``. Baselines must be non-empty."""
    in_range = history.day <= days.max()
    history = ColumnHistory(*[field[in_range] for field in history])
    (cells, cell_idx), cutoffs = np.unique(
        history.cell, return_inverse=True
    ), np.union1d(base_days, days)
    mins = np.full(len(cells), np.inf)
    maxs = np.full(len(cells), -np.inf)
    np.minimum.at(mins, cell_idx, history.least)
    np.maximum.at(maxs, cell_idx, history.most)

    def sum_per_cell(weights: np.ndarray) -> list[np.ndarray]:
        flat_idx = np.searchsorted(cutoffs, history.day) * len(cells) + cell_idx
        totals = (
            np.bincount(flat_idx, weights, len(cutoffs) * len(cells))
            .reshape(len(cutoffs), -1)
            .cumsum(axis=0)
        )
        return [
            totals[np.searchsorted(cutoffs, end_days)] for end_days in (base_days, days)
        ]

    base, curr = sum_per_cell(history.n)
    n = base.sum(axis=1, keepdims=True)
    m = curr.sum(axis=1, keepdims=True)
    # Baseline CDF minus current CDF at the upper edge of each cell, scaled by n * m.
    cdf_diff = base.cumsum(axis=1) * m - curr.cumsum(axis=1) * n
    wide = maxs > mins
    width = (maxs - mins)[maxs > mins]
    min_diff = cdf_diff[:, wide] - base[:, wide] * m
    max_diff = cdf_diff[:, wide] + curr[:, wide] * n
    min_ks = np.abs(cdf_diff).max(axis=1)
    max_ks = np.maximum(min_ks, np.maximum(max_diff, -min_diff).max(axis=1, initial=0))

    base_area, curr_area = (
        sums[:, wide]
        for sums in sum_per_cell(history.n * (maxs[cell_idx] - history.mean))
    )
    signed_area = (min_diff + curr[:, wide] * n) * width + base_area * m - curr_area * n
    area = np.abs(signed_area).sum(axis=1) + np.abs(cdf_diff[:, :-1]) @ (
        mins[1:] - maxs[:-1]
    )
    max_error = 2 * np.maximum(np.minimum(max_diff, -min_diff), 0) @ width

    unique_base_days, base_idx = np.unique(base_days, return_inverse=True)
    std = np.maximum(history.spreads_until(unique_base_days), min_std)[base_idx]
    n_pairs = (n * m).ravel()
    tolerance = _ABSOLUTE_SLACK * max(abs(mins[0]), abs(maxs[-1]))
    min_score = (area / n_pairs - tolerance) / std * (1 - _RELATIVE_SLACK)
    max_score = ((area + max_error) / n_pairs + tolerance) / std * (1 + _RELATIVE_SLACK)
    is_finite = np.isfinite(max_score + std)
    n_nonempty = (curr > 0).sum(axis=1)
    return DriftBounds(
        n.ravel().astype(np.int64),
        m.ravel().astype(np.int64),
        n_nonempty,
        (n_nonempty == 1) & ~curr[:, wide].any(axis=1),
        min_ks / n_pairs,
        max_ks / n_pairs,
        np.where(is_finite, min_score, 0),
        np.where(is_finite, max_score, np.inf),
    )
