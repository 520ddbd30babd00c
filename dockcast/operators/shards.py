"""Cogroup models with bounded-size shards of rows, and aggregate the per-shard training results."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from dockcast.functions import ColumnOrName
from dockcast.runtime import get_partition_count


def assign_shard_buckets(
    df: DataFrame, key: ColumnOrName, min_buckets: int = 1
) -> DataFrame:
    """Assign each ``shard`` to a bucket, stored in ``pack``. Every partition gets the same number of buckets.

    A key's shards go to consecutive buckets. Hashing them would cause collisions, and each pass waits for its slowest task.
    """
    n_partitions = get_partition_count(df.sparkSession)
    n_buckets = n_partitions * math.ceil(max(min_buckets, 1) / n_partitions)
    return df.withColumn(
        "pack", pmod(F.hash(key) + col("shard"), lit(n_buckets)).cast("int")
    )


def repartition_by_bucket(df: DataFrame) -> DataFrame:
    return df.repartitionById(get_partition_count(df.sparkSession), "pack")


def apply_with_models(
    df: DataFrame,
    models_df: DataFrame,
    group_keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Call ``func(rows, models)`` once per group. Model weights are shuffled once per group instead of once per row."""
    # Re-alias the columns to avoid ambiguous references when one side is derived from the other.
    models_df = models_df.toDF(*models_df.columns)
    return (
        df.groupBy(*group_keys)
        .cogroup(models_df.groupBy(*group_keys))
        .applyInArrow(func, schema)
    )


def to_numpy(list_column: pa.ChunkedArray, *shape: int) -> np.ndarray:
    """Stack a column of equally shaped lists into an array. Null lists are skipped and null elements become NaN."""
    return pc.list_flatten(list_column, recursive=True).to_numpy().reshape(-1, *shape)


def average_vectors(replicas_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average the replicas' ``vector`` per key, weighted by ``n_rows`` (federated averaging, McMahan et al. 2017).

    Sums use decimal arithmetic, so results are reproducible regardless of task completion order.
    """
    elements_df = replicas_df.select(*keys, "n_rows", posexplode("vector"))
    weighted_sum = F.sum((col("col") * col("n_rows")).try_cast("decimal(38, 20)")).cast(
        "double"
    )
    means_df = elements_df.groupBy(*keys, "pos").agg(
        try_divide(weighted_sum, F.sum("n_rows")).alias("mean")
    )
    return means_df.groupBy(*keys).agg(
        sort_array(collect_list(struct("pos", "mean")))["mean"].alias("vector")
    )
