"""Brute-force reference implementations of the library's logic over lists of rows, written from the definitions."""

import math
import re
import statistics
from bisect import bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq

from dockcast.config import ForecasterConfig, RegressorConfig
from dockcast.schemas import MEASURES, REGRESSOR_WEIGHT_COLUMNS

FEATURES = RegressorConfig().features
INPUTS = ForecasterConfig().features


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def known(value) -> bool:
    return value is not None and value == value


def strip_diacritics(name: str) -> str:
    return name.translate(str.maketrans("ščžŠČŽ", "sczSCZ"))


def sort_by_time(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["timestamp"], row["station"]))


def group_by_station(rows: list[dict]) -> dict[str, list[dict]]:
    groups = defaultdict(list)
    for row in sort_by_time(rows):
        groups[row["station"]].append(row)
    return dict(groups)


def split(rows: list[dict], min_test: int = 1) -> tuple[list[dict], list[dict]]:
    n_train = len(rows) - max(min_test, len(rows) // 10)
    return sort_by_time(rows)[:n_train], sort_by_time(rows)[n_train:]


def labelled(rows: list[dict]) -> list[dict]:
    return [row for row in rows if known(row["available_bikes"])]


def values(rows: list[dict], column: str) -> list[float]:
    return sorted(row[column] for row in rows if known(row.get(column)))


def exact_ks_p_value(scaled_statistic: int, n: int, m: int) -> float:
    """Compute the exact KS p-value by counting lattice paths with ``|i * m - j * n| < scaled_statistic`` throughout."""
    paths = [1] + [0] * m
    for i in range(n + 1):
        low = max((i * m - scaled_statistic) // n + 1, 0)
        high = min((i * m + scaled_statistic - 1) // n, m)
        paths = ([0] * low + list(accumulate(paths[low : high + 1])) + [0] * (m + 1))[
            : m + 1
        ]
    return float(1 - Fraction(paths[m], math.comb(n + m, n)))


def _zero_if_negligible(p: float) -> float:
    return 0.0 if p < 1e-9 else p


def ks(old: list[float], new: list[float]) -> tuple[float, float]:
    n, m = len(old), len(new)
    scaled_statistic = max(
        abs(bisect_right(old, value) * m - bisect_right(new, value) * n)
        for value in {*old, *new}
    )
    if max(n, m) <= 10_000:
        return scaled_statistic / (n * m), _zero_if_negligible(
            exact_ks_p_value(scaled_statistic, n, m)
        )
    z = scaled_statistic / math.sqrt(n * m * (n + m))
    cdf = z and math.sqrt(2 * math.pi) / z * sum(
        math.exp(-((k * math.pi / z) ** 2) / 8) for k in range(1, 999, 2)
    )
    return scaled_statistic / (n * m), _zero_if_negligible(1 - cdf)


def wasserstein_score(old: list[float], new: list[float]) -> float:
    area = sum(
        abs(bisect_right(old, low) / len(old) - bisect_right(new, low) / len(new))
        * (high - low)
        for low, high in pairwise(sorted({*old, *new}))
    )
    return area / max(statistics.pstdev(old), 0.001)


def jensen_shannon(old: list[float], new: list[float]) -> float:
    p, q = (
        {value: count / len(sample) for value, count in Counter(sample).items()}
        for sample in (old, new)
    )
    terms = [
        prob * math.log(2 * prob / (p.get(v, 0) + q.get(v, 0)))
        for pmf in (p, q)
        for v, prob in pmf.items()
    ]
    return math.sqrt(max(sum(terms) / 2, 0))


def chi_square(old: list[float], new: list[float]) -> tuple[float | None, float]:
    if set(new) - set(old):
        return None, 0.0
    expected = {
        value: count * len(new) / len(old) for value, count in Counter(old).items()
    }
    x = sum(
        (new.count(value) - count) ** 2 / count for value, count in expected.items()
    )
    p_value_by_dof = {
        2: math.exp(-x / 2),
        3: math.erfc(math.sqrt(x / 2)) + math.sqrt(2 * x / math.pi) * math.exp(-x / 2),
        4: math.exp(-x / 2) * (1 + x / 2),
    }
    return x, _zero_if_negligible(p_value_by_dof[len(expected) - 1])


def z_test(old: list[float], new: list[float]) -> tuple[float, float]:
    max_value = max(old + new)
    pooled_proportion = (old + new).count(max_value) / len(old + new)
    if pooled_proportion == 1:
        return 0.0, 1.0
    std_error = math.sqrt(
        pooled_proportion * (1 - pooled_proportion) * (1 / len(old) + 1 / len(new))
    )
    z = (old.count(max_value) / len(old) - new.count(max_value) / len(new)) / std_error
    return z, _zero_if_negligible(math.erfc(abs(z) / math.sqrt(2)))


def iter_sample_pairs(baseline: list[dict], current: list[dict]):
    """Yield the result metadata and both samples for each measure that has values in both datasets."""
    for column in MEASURES:
        old = values(baseline, column)
        new = values(current, column)
        if old and new:
            yield {
                "column_name": column,
                "n_baseline": len(old),
                "n_current": len(new),
            }, old, new


def run_ks_tests(baseline: list[dict], current: list[dict]) -> list[dict]:
    results = [
        (metadata, *ks(old, new))
        for metadata, old, new in iter_sample_pairs(baseline, current)
    ]
    return [
        metadata | {"statistic": statistic, "p_value": p, "failed": p < 0.05}
        for metadata, statistic, p in results
    ]


def column_drift(
    baseline: list[dict], current: list[dict], small_sample: int = 1000
) -> list[dict]:
    results = []
    for metadata, old, new in iter_sample_pairs(baseline, current):
        n_distinct = len({*old, *new})
        is_small = len(old) <= small_sample
        if is_small:
            name, test = (
                ("ks", ks)
                if n_distinct > 5
                else ("chi_square", chi_square) if n_distinct > 2 else ("z", z_test)
            )
        else:
            name, test = (
                ("wasserstein", wasserstein_score)
                if n_distinct > 5
                else ("jensen_shannon", jensen_shannon)
            )
        score = test(old, new)[1] if is_small else test(old, new)
        drifted = score < 0.05 if is_small else score >= 0.1
        results.append(
            metadata
            | {
                "n_distinct": n_distinct,
                "test": name,
                "score": score,
                "drifted": drifted,
            }
        )
    return results


def compare_per_station(
    compare, baseline: list[dict], current: list[dict], **options
) -> list[dict]:
    old = group_by_station(baseline)
    new = group_by_station(current)
    return [
        {"station": name} | row
        for name in old.keys() & new.keys()
        for row in compare(old[name], new[name], **options)
    ]


def is_valid(rows: list[dict]) -> bool:
    return all(
        known(row["available_bikes"]) and 0 <= row["available_bikes"] <= 50
        for row in rows
    )


def evaluate_quality_gate(
    baseline: list[dict], current: list[dict], small_sample: int = 1000
) -> dict:
    if not current:
        return dict.fromkeys(
            ["valid", "tested_columns", "drifted_columns", "ks_failed_columns"]
        ) | {"verdict": "skipped"}
    drift_results = column_drift(baseline, current, small_sample)
    n_drifted = sum(result["drifted"] for result in drift_results)
    n_failed = sum(result["failed"] for result in run_ks_tests(baseline, current))
    reasons = {
        "validation": not is_valid(current),
        "drift": n_drifted and 2 * n_drifted >= len(drift_results),
        "ks": n_failed,
    }
    verdict = next((reason for reason, applies in reasons.items() if applies), "passed")
    counts = {
        "tested_columns": len(drift_results),
        "drifted_columns": n_drifted,
        "ks_failed_columns": n_failed,
    }
    return {"valid": is_valid(current)} | counts | {"verdict": verdict}


def evaluate_daily_gates(
    hourly_rows: list[dict], small_sample: int = 1000
) -> list[dict]:
    results = []
    for station, rows in group_by_station(hourly_rows).items():
        baseline = []
        for day in sorted({row["timestamp"].date() for row in rows}):
            current = [row for row in rows if row["timestamp"].date() <= day]
            verdict = (
                evaluate_quality_gate(baseline, current, small_sample)["verdict"]
                if baseline
                else "first"
            )
            baseline = current if verdict in ("first", "passed") else baseline
            sizes = {"n_current": len(current), "n_baseline": len(baseline)}
            results.append({"station": station, "day": day, "verdict": verdict} | sizes)
    return results


def _is_complete_vector(vector, size: int) -> bool:
    return vector is not None and len(vector) == size and all(map(known, vector))


def is_regressor_loadable(model: dict) -> bool:
    means, scales, w1, b1, w2, b2 = (
        model[column] for column in REGRESSOR_WEIGHT_COLUMNS
    )
    shapes_match = (
        w1 is not None
        and _is_complete_vector(b1, len(w1))
        and _is_complete_vector(w2, len(w1))
    )
    return (
        shapes_match
        and all(_is_complete_vector(vector, 8) for vector in [means, scales, *w1])
        and 0 not in scales
        and known(b2)
    )


def errors(model: dict, rows: list[dict]) -> np.ndarray:
    x = np.array([[row[feature] for feature in FEATURES] for row in rows], float)
    z = np.nan_to_num((x - model["means"]) / model["scales"])
    predicted = (
        np.maximum(z @ np.array(model["w1"]).T + model["b1"], 0) @ model["w2"]
        + model["b2"]
    )
    return predicted - [row["available_bikes"] for row in rows]


def explained_variance(actual, residuals) -> float:
    return float(
        np.ptp(residuals) == 0
        if np.ptp(actual) == 0
        else 1 - np.var(residuals) / np.var(actual)
    )


def process_candidates(registry: list[dict], hourly_rows: list[dict]) -> list[dict]:
    test_sets = {
        name: labelled(split(rows)[1])
        for name, rows in (
            group_by_station(hourly_rows) | {"merged_model": hourly_rows}
        ).items()
    }
    versions = [
        row | {"old_stage": row["stage"], "changed_in": None} for row in registry
    ]

    def get_latest_version(name: str, stage: str) -> dict | None:
        matches = [
            row for row in versions if (row["name"], row["stage"]) == (name, stage)
        ]
        return max(matches, key=lambda row: row["version"], default=None)

    for name, test_set in test_sets.items():
        round_number = 0
        actual = [row["available_bikes"] for row in test_set]
        while test_set and (candidate := get_latest_version(name, "None")):
            production, round_number = (
                get_latest_version(name, "Production"),
                round_number + 1,
            )
            if not all(
                is_regressor_loadable(model)
                for model in (candidate, production)
                if model
            ):
                break
            new = errors(candidate, test_set)
            old = errors(production or candidate, test_set)
            is_better = new @ new < old @ old and explained_variance(
                actual, new
            ) > explained_variance(actual, old)
            candidate.update(
                stage="Production" if is_better or not production else "Archived",
                changed_in=round_number,
            )
            if is_better:
                production.update(stage="Archived", changed_in=round_number)
    return [
        {
            key: row[key]
            for key in ("name", "version", "old_stage", "stage", "changed_in")
        }
        for row in versions
    ]


_LSTM_SHAPES = [
    (7, 128),
    (32, 128),
    (128,),
    (32, 128),
    (32, 128),
    (128,),
    (32, 16),
    (16,),
    (16, 7),
    (7,),
]


def load_forecasters(models: list[dict]) -> dict[str, list[np.ndarray]]:
    return {
        model["name"]: [
            np.reshape(tensor, shape)
            for tensor, shape in zip(model["weights"], _LSTM_SHAPES)
        ]
        for model in models
        if len(model["weights"] or []) == 10
        and all(
            _is_complete_vector(tensor, math.prod(shape))
            for tensor, shape in zip(model["weights"], _LSTM_SHAPES)
        )
    }


def forecast(
    weights: list[np.ndarray], window: list[list[float | None]]
) -> list[float]:
    steps = np.nan_to_num(np.array(window, float))
    for kernel, recurrent, bias in (weights[:3], weights[3:6]):
        h, c, outputs = np.zeros(32), np.zeros(32), []
        for x in steps:
            i, f, g, o = (x @ kernel + h @ recurrent + bias).reshape(4, 32)
            c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
            h = np.tanh(c) / (1 + np.exp(-o))
            outputs.append(h)
        steps = outputs
    return (
        np.maximum(h @ weights[6] + weights[7], 0) @ weights[8] + weights[9]
    ).tolist()


def extract_inputs(rows: list[dict]) -> list[list[float | None]]:
    return [
        [row[column] if known(row[column]) else None for column in INPUTS]
        for row in rows
    ]


def build_samples(rows: list[dict], complete_only: bool = True) -> list[dict]:
    samples = []
    for i in range(12, len(rows) - 6):
        x = extract_inputs(rows[i - 12 : i])
        y = [
            (
                row["available_bike_stands"]
                if known(row["available_bike_stands"])
                else None
            )
            for row in rows[i : i + 7]
        ]
        if not complete_only or all(None not in vector for vector in [*x, y]):
            samples.append({"timestamp": rows[i]["timestamp"], "x": x, "y": y})
    return samples


def compute_backtest_errors(
    weights: list[np.ndarray], samples: list[dict]
) -> np.ndarray:
    return np.array(
        [np.rint(forecast(weights, sample["x"])) - sample["y"] for sample in samples]
    )


def handle_request(
    request: dict, models: dict[str, list[np.ndarray]]
) -> tuple[str, list[float] | None]:
    def parse_number(cell: str | None) -> float | None:
        numeric = re.fullmatch(
            r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell or ""
        )
        return float(cell) if numeric and math.isfinite(float(cell)) else None

    if (
        request["location"] is None
        or strip_diacritics(request["location"]) not in models
    ):
        return "no_model", None
    if len(request["data"] or []) != 12:
        return "wrong_length", None
    window = [
        list(map(parse_number, row[1:3] + row[5:])) if len(row or []) == 10 else [None]
        for row in request["data"]
    ]
    if any(None in row for row in window):
        return "bad_data", None
    return "ok", forecast(models[strip_diacritics(request["location"])], window)
