"""Compare results regardless of row order, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from dockcast.schemas import SERVICE_TABLE_SCHEMAS


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries. Converting via Arrow keeps timestamps in UTC."""
    return df.toArrow().to_pylist()


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SERVICE_TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table().to_pylist()


def values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            values_match(left[key], right[key], tolerance) for key in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def _sort_key(row: dict) -> tuple:
    exact_values = [
        str(v.timestamp() if isinstance(v, datetime) else v)
        for v in row.values()
        if not isinstance(v, (float, list))
    ]
    return exact_values, [f"{v:.6g}" for v in row.values() if isinstance(v, float)]


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    tolerance: float = 1e-8,
) -> None:
    actual_rows, expected_rows = (
        sorted(
            collect_records(rows) if isinstance(rows, DataFrame) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert values_match(left, right, tolerance), f"\n{left}\ninstead of\n{right}"


def to_sorted_tuples(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = zip(*[column.to_pylist() for column in selected_df.toArrow().columns])
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, str(v) if isinstance(v, (list, dict)) else v) for v in row
        ],
    )
