"""Building blocks that work alike for many keys, one hot key and no keys at all."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, first, pmod, row_number, struct, xxhash64

from dockcast.functions import ColumnOrName
from dockcast.operators.merging import union_tables
from dockcast.runtime import broadcast_if_small


def get_max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    """The row count of the biggest group. Runs a job that reads the key columns only."""
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the columns of ``summary``, which has at most one row per key, to every row.

    Without keys its single row is a scalar subquery, so ``rows`` is neither joined nor shuffled.
    """
    if keys:
        return rows.join(summary, list(keys), "left")
    only_row = summary.select(struct("*")).scalar()
    return rows.withColumn("summary", only_row).select("*", "summary.*").drop("summary")


def outer_join_summaries(
    summaries: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Tables with at most one row per key as one table; a key that a table lacks has nulls there."""
    stacked = union_tables(*summaries)
    columns = [column for column in stacked.columns if column not in keys]
    return stacked.groupBy(*keys).agg(
        *[first(column, ignorenulls=True).alias(column) for column in columns]
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], count: int
) -> DataFrame:
    """The first ``count`` rows of each key. Each task sends on at most that many, so a hot key is cheap."""
    if not keys:
        return rows.orderBy(*order_by).limit(count)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("rank_in_key", rank)
        .filter(col("rank_in_key") <= count)
        .drop("rank_in_key")
    )


def deduplicate_by_key(
    stored: DataFrame, key: str, choose: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """What ``choose`` keeps of each key, for wide stored rows. Only the rows of a key that repeats are shuffled."""
    repeated = broadcast_if_small(
        stored.groupBy(col(key).alias("repeated_key")).count().filter("count > 1")
    )
    if repeated.isEmpty():
        return stored
    matches = col(key).eqNullSafe(col("repeated_key"))
    return union_tables(
        stored.join(repeated, matches, "left_anti"),
        choose(stored.join(repeated, matches, "left_semi")),
    )


def salt_keys(
    rows: DataFrame, keys: Sequence[str], identity: Sequence[str], shard_rows: int
) -> DataFrame:
    """Salt each key into as many ``shards`` as its size needs, so a ``shard`` has about ``shard_rows`` at most.

    The salt is a hash of the ``identity`` columns, so a retried task deals its rows the same way.
    """
    sizes = rows.groupBy(*keys).agg(ceil(F.count("*") / shard_rows).alias("shards"))
    sized = join_summary(rows, sizes.filter(col("shards") > 1), keys).fillna(
        1, "shards"
    )
    return sized.withColumn("shard", pmod(xxhash64(*identity), col("shards")))
