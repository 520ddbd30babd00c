"""DataFrame helpers for row keys, size-bounded Arrow batches and joins on skewed keys."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from dockcast.runtime import (
    apply_defaults,
    broadcast_if_small,
    is_broadcastable_by_count,
)

# Each batch is copied several times across the JVM and Python, so use a sixteenth of Spark's default limit.
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
# Target number of rows per salt value of a hot key.
ROWS_PER_SALT = 50_000
# Maximum number of keys to salt. Any key beyond this limit accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on wide rows, lowering the session's Arrow batch byte limit unless it is already set."""
    apply_defaults(df.sparkSession, ARROW_DEFAULTS)
    return df.mapInArrow(func, schema)


def with_row_key(documents: DataFrame) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``text``, the full input ``row``, and ``own_id`` (id is non-null and unique).

    Rows with the same key have the same id and text. The key is the id itself, or a hash of the id and text if the
    id is null or duplicated.
    """
    df = documents.select(
        col("doc_id").cast("bigint"), "text", struct("*").alias("row")
    )
    duplicate_ids = df.groupBy("doc_id").count().filter(col("count") > 1)
    has_unique_id = col("doc_id").isNotNull() & col("count").isNull()
    key = when(has_unique_id, col("doc_id")).otherwise(xxhash64("doc_id", "text"))
    flagged = df.join(broadcast_if_small(duplicate_ids), "doc_id", "left")
    return flagged.select(
        key.alias("row_key"), "doc_id", "text", "row", has_unique_id.alias("own_id")
    )


def total_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def salted_join(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialised summary that has one row per key, with the key's row count in ``n_members``.

    Rows of a hot key are salted with a hash of ``salt_by``, and its summary row is replicated for each salt value.
    """
    keys = list(keys)
    hot_keys = (
        summary.filter(col("n_members") > ROWS_PER_SALT)
        .orderBy(desc("n_members"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = broadcast(
        hot_keys.select(*keys, ceil(col("n_members") / ROWS_PER_SALT).alias("n_salts"))
    )
    n_salts = coalesce("n_salts", lit(1))
    left = df.join(salt_counts, keys, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), n_salts)
    )
    right = summary.join(salt_counts, keys, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        left.drop("n_salts")
        .join(right.drop("n_salts"), [*keys, "salt"], how)
        .drop("salt")
    )


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow summary by broadcast if it has few enough rows, otherwise fall back to :func:`salted_join`."""
    if is_broadcastable_by_count(summary):
        return df.join(broadcast(summary), list(keys), how)
    return salted_join(df, summary, keys, salt_by, how)
