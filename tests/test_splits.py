"""Tests for splits, windows and scaling. Series with large time steps span many blocks, simulating a long history."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count_if, when
from dockcast.operators.ordering import Ranking, with_row_numbers
from dockcast.operators.splits import (
    assign_folds,
    holdout_split,
    mark_validation,
    time_split,
)
from dockcast.plans.datasets import split_dataset
from tests.compare import to_sorted_tuples

STATION_ROW_COUNTS = {"one": 1, "nine": 9, "Ž": 21, "long": 1078}


def get_sorted_keys(rows):
    return sorted((row["station"], row["timestamp"]) for row in rows)


def get_test_split_keys(df):
    return to_sorted_tuples(df.filter("split = 'test'"), "station", "timestamp")


def test_ranking_is_exact_with_skewed_sort_key(spark):
    df = spark.range(0, 30_000, 1, 5).withColumn(
        "lead", when(col("id") % 3 == 0, 15_000).otherwise(col("id"))
    )
    ranking = Ranking(df, ["lead", "id"])
    counts = [0, 1, 10_001, 15_000, 29_999, 30_000]
    assert (
        list(df.agg(*[count_if(~ranking.after(count)) for count in counts]).first())
        == counts
    )


def test_row_numbering_skips_empty_partitions(spark):
    df = spark.range(0, 40, 1, 8).filter("id between 7 and 12 or id > 33")
    assert to_sorted_tuples(with_row_numbers(df)) == [
        (i, position, 12)
        for position, i in enumerate([*range(7, 13), *range(34, 40)], 1)
    ]
