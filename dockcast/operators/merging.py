"""Deduplication, unions and key coverage."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_seconds,
)
from pyspark.sql.types import StringType, TimestampType

from dockcast.functions import ColumnOrName

# Maximum number of value ranges in a pruning filter.
MAX_RANGES = 64


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union all tables by column name, keeping duplicate rows."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def _keep_one_per_key(
    agg_func,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    row_struct = struct(*[column for column in df.columns if column not in keys])
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(row_struct, struct(*order_by)).alias("kept"), *extra_aggs
    )
    columns = [
        col(column if column in keys else f"kept.{column}") for column in df.columns
    ]
    return deduplicated_df.select(*columns, *deduplicated_df.columns[len(keys) + 1 :])


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key in ``order_by`` order, plus any ``extra_aggs`` computed over its group.

    This is an aggregation, so duplicates are combined map-side before the shuffle, however many there are.
    """
    return _keep_one_per_key(min_by, df, keys, order_by, *extra_aggs)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Like :func:`keep_first`, but return the last row in ``order_by`` order."""
    return _keep_one_per_key(max_by, df, keys, order_by, *extra_aggs)


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose keys are not in ``stored``."""
    # Force a sort-merge join: keys compress so well that Spark, estimating by file size, would broadcast millions.
    stored_keys = stored.select(*keys).distinct().hint("merge")
    return incoming.join(stored_keys, list(keys), "left_anti").select(*incoming.columns)


def build_range_filter(incoming: DataFrame, column: str, width: int) -> Column:
    """Build a predicate matching the ranges of ``column`` that contain values from ``incoming``.

    A range covers ``width`` integers, ``width`` seconds for timestamps, or all strings sharing a prefix of
    ``width`` characters. The predicate is pushed down to the Parquet scan, so checking one day's rows against years
    of history skips the other days. If the input spans more than ``MAX_RANGES`` ranges, it matches every row.
    """
    value = col(column)
    data_type = incoming.schema[column].dataType
    numeric_value = (
        unix_seconds(value) if isinstance(data_type, TimestampType) else value
    )
    start_expr = (
        value.substr(1, width)
        if isinstance(data_type, StringType)
        else numeric_value - pmod(numeric_value, lit(width))
    )
    range_starts = [
        row[0]
        for row in incoming.filter(value.isNotNull())
        .select(start_expr)
        .distinct()
        .take(MAX_RANGES + 1)
    ]

    def is_in_range(start) -> Column:
        if isinstance(data_type, StringType):
            return value.startswith(start)
        return (value >= lit(start).cast(data_type)) & (
            value < lit(start + width).cast(data_type)
        )

    return (
        lit(True)
        if len(range_starts) > MAX_RANGES
        else reduce(or_, map(is_in_range, range_starts), lit(False))
    )


def prune_to_incoming_ranges(
    stored: DataFrame, incoming: DataFrame, column: str, width: int
) -> DataFrame:
    """Filter ``stored`` to the ranges present in ``incoming``, using :func:`build_range_filter`."""
    return stored.filter(build_range_filter(incoming, column, width))


def union_keep_stored(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union the stored rows with the incoming rows that have new keys, recording each row's source in ``origin``.

    Only the key columns of the stored table are shuffled. Both inputs must have one row per key.
    """
    return union_tables(
        stored.withColumn("origin", lit("stored")),
        incoming.join(stored.hint("merge"), list(keys), "left_anti").withColumn(
            "origin", lit("incoming")
        ),
    )


def compute_key_coverage(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per key found in any table, with a boolean column named after each table indicating presence."""
    table_names = list(tables)
    tagged_keys = union_tables(
        *[
            tables[name].select(key, lit(1 << bit).alias("bit"))
            for bit, name in enumerate(table_names)
        ]
    )
    bitmasks = tagged_keys.groupBy(key).agg(bit_or("bit").alias("bits"))
    return bitmasks.select(
        key,
        *[
            (bit_get("bits", lit(bit)) == 1).alias(name)
            for bit, name in enumerate(table_names)
        ],
    )
