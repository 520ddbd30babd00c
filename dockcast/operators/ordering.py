"""Exact row numbering without sorting an entire station or table in a single task.

A plain window function sends all rows for a key to one task. This module splits each key into ordered blocks
instead: a small table of block sizes gives each block's offset, and rows are only sorted within a block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    element_at,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import TimestampType

from dockcast.functions import ColumnOrName
from dockcast.functions.times import SECONDS_PER_HOUR
from dockcast.runtime import broadcast_if_small, checkpoint
from dockcast.schemas import POOLED_SORT_KEYS

# Maximum rows per block for an hourly series, regardless of the series length.
BLOCK_HOURS = 4096
# Maximum row count for which a rank lookup uses top-k instead of a distributed sort.
TOP_K_ROWS = 100_000


def time_block() -> Column:
    return floor(unix_seconds("timestamp") / (BLOCK_HOURS * SECONDS_PER_HOUR))


def sort_by_time(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ascending timestamp, per key or globally. A long series spans consecutive partitions."""
    if not keys:
        return df.orderBy(*POOLED_SORT_KEYS)
    return df.repartitionByRange(*keys, time_block()).sortWithinPartitions(
        *keys, "timestamp"
    )


def _compute_block_offsets(blocked_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row offset (``rows_before``) and the key's total row count (``n_rows``) per key and block."""
    key_window = Window.partitionBy(*keys)
    return (
        blocked_df.groupBy(*keys, "order_block")
        .count()
        .select(
            *keys,
            "order_block",
            (
                F.sum("count").over(key_window.orderBy("order_block")) - col("count")
            ).alias("rows_before"),
            F.sum("count").over(key_window).alias("n_rows"),
        )
    )


def _position_expr(keys: Sequence[str], order_by: Sequence[ColumnOrName]) -> Column:
    block_position = row_number().over(
        Window.partitionBy(*keys, "order_block").orderBy(*order_by)
    )
    return (col("rows_before") + block_position).alias("position")


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = ("timestamp",),
    block: Column | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key and the key's row count, ``n_rows``.

    Rows are ordered by ``block`` (a time range by default), then by ``order_by`` within each block.
    """
    blocked_df = df.withColumn("order_block", time_block() if block is None else block)
    # The window already shuffles by block, so joining on the same partitioning adds no extra shuffle.
    joined_df = blocked_df.join(
        _compute_block_offsets(blocked_df, keys).hint("shuffle_hash"),
        [*keys, "order_block"],
    )
    return joined_df.select(*df.columns, _position_expr(keys, order_by), "n_rows")


def sort_with_position(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort like :func:`sort_by_time`, adding the 1-based ``position`` within each key and the key's ``n_rows``."""
    if not keys:
        return with_row_numbers(sort_by_time(df, keys))
    block_keys = [*keys, "order_block"]
    blocked_df = df.withColumn("order_block", time_block())
    joined_df = blocked_df.join(
        broadcast_if_small(_compute_block_offsets(blocked_df, keys)), block_keys
    )
    return joined_df.repartitionByRange(*block_keys).select(
        *df.columns, _position_expr(keys, ["timestamp"]), "n_rows"
    )


def get_timestamp_at_position(
    df: DataFrame, keys: Sequence[str], position: Column
) -> DataFrame:
    """Return each key's ``timestamp`` at ``position``, if that row exists. ``position`` may reference ``n_rows``.

    Only timestamps are shuffled, collected into one array per block.
    """
    block_keys = [*keys, "order_block"]
    blocked_df = df.select(*keys, "timestamp", time_block().alias("order_block"))
    timestamps_df = blocked_df.groupBy(*block_keys).agg(
        collect_list("timestamp").alias("times")
    )
    block_position = position - col("rows_before")
    joined_df = timestamps_df.join(
        _compute_block_offsets(blocked_df, keys).hint("shuffle_hash"), block_keys
    )
    matched_df = joined_df.filter(block_position.between(1, size("times")))
    return matched_df.select(
        *keys,
        element_at(sort_array("times"), block_position.cast("int")).alias("timestamp"),
    )


def with_row_numbers(df: DataFrame) -> DataFrame:
    """Add a consecutive, 1-based ``position`` in the current row order and the total row count, ``n_rows``.

    Rows are checkpointed with their index within the partition so that executor loss cannot change
    the numbering. Only one count per partition is collected to the driver.
    """
    indexed_df = checkpoint(
        df.withColumns(
            {"part": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    partition_stats = {
        row.part: row
        for row in indexed_df.groupBy("part")
        .agg(F.count("*"), F.min("place"))
        .collect()
    }
    offsets, total = [], 0
    for partition_id in range(max(partition_stats, default=0) + 1):
        _, row_count, min_id = partition_stats.get(partition_id, (partition_id, 0, 0))
        offsets.append(f"{total + 1 - min_id}L")
        total += row_count
    position = col("place") + expr(f"array({', '.join(offsets)})")[col("part")]
    return indexed_df.select(
        *df.columns,
        position.alias("position"),
        lit(total).cast("bigint").alias("n_rows"),
    )


def with_sequential_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Checkpoint and prepend the :func:`with_row_numbers` position as ``id_column``, for any input column names."""
    numbered_df = with_row_numbers(df.toDF(*[f"_{i}" for i in range(len(df.columns))]))
    return numbered_df.select("position", *numbered_df.columns[:-2]).toDF(
        id_column, *df.columns
    )


class Ranking:
    """Builds filter predicates that split a table at an exact global rank without shuffling the table.

    A quantile sketch of the first sort column (numeric or timestamp) narrows the rank to a small range of
    rows, and only that range is sorted. The ``order_by`` columns must be non-null and form a unique key.
    """

    _STEPS = 1000

    def __init__(self, df: DataFrame, order_by: Sequence[str]):
        self._rows = df.select(*order_by)
        self._order_by = list(order_by)
        self._times = {
            field.name
            for field in self._rows.schema
            if isinstance(field.dataType, TimestampType)
        }
        probabilities = expr(
            f"array({', '.join(f'{step / self._STEPS}D' for step in range(self._STEPS + 1))})"
        )
        sketch = percentile_approx(
            self._plain(order_by[0]), probabilities, 2 * self._STEPS
        )
        self.size, self._quantiles = self._rows.agg(F.count("*"), sketch).first()

    def after(self, count: int) -> Column:
        """Return a predicate that matches all rows after the first ``count``."""
        if not 0 < count < self.size:
            return lit(count <= 0)
        is_after = lit(False)
        for name, value in reversed(list(zip(self._order_by, self._row_at(count)))):
            column = col(name)
            bound = self._literal(name, value)
            is_after = (column > bound) | ((column == bound) & is_after)
        return is_after

    def _row_at(self, rank: int) -> tuple:
        first_column = self._order_by[0]
        step = rank * self._STEPS // self.size
        lower = self._literal(first_column, self._quantiles[max(step - 2, 0)])
        upper = self._literal(first_column, self._quantiles[min(step + 3, self._STEPS)])
        in_range = col(first_column).between(lower, upper)
        n_from_lower, n_in_range = (
            self._rows.filter(col(first_column) >= lower)
            .agg(F.count("*"), count_if(in_range))
            .first()
        )
        rank -= self.size - n_from_lower
        sorted_df = self._rows.filter(in_range).orderBy(*self._order_by)
        if n_in_range <= TOP_K_ROWS:
            matched_df = sorted_df.offset(rank - 1).limit(1)
        else:
            matched_df = with_row_numbers(sorted_df).filter(col("position") == rank)
        return matched_df.select(*map(self._plain, self._order_by)).collect()[0]

    def _plain(self, name: str) -> Column:
        """Return the column, with timestamps as epoch microseconds so Python does not convert them to local time."""
        return unix_micros(name) if name in self._times else col(name)

    def _literal(self, name: str, value) -> Column:
        return timestamp_micros(lit(value)) if name in self._times else lit(value)
