"""Mix the sources of a corpus to target weights by systematic sampling.

A source's sampling rate (target / size) is the expected number of copies of each of its documents. The cumulative sum
of this rate within the source is shifted by one random offset, and a document is emitted once for each integer in its
interval of the sum. Each document's copy count is therefore the rate rounded down or up. The sum is ordered by
document size, which keeps the number of words sampled from a source within one document of its target.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    isnan,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from dockcast.llm.words import word_count
from dockcast.operators.ordering import with_row_numbers
from dockcast.runtime import broadcast_if_small, get_partition_count, write_and_reread

MAX_REPEATS = 3
SEED = 42
# Expected copies and weights are summed as decimals, so that the sums do not depend on how rows are partitioned.
DECIMAL_TYPE = "decimal(18, 12)"
WEIGHT_DECIMAL_TYPE = "decimal(38, 18)"

# Per-source weights: a DataFrame with ``source`` and ``weight`` columns, or a mapping.
Weights = DataFrame | Mapping[str | None, float]


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("source_key")


def source_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add a ``target`` word count to a materialised table with one ``source_size`` and ``weight`` per source.

    The budget, ``share`` times the total word count, is allocated in proportion to weight. Each target is capped at
    ``max_repeats`` times the source size, and the excess is redistributed. Each iteration runs one aggregation that
    allocates the remaining budget to the uncapped sources. This is Newton's method on a concave, piecewise linear sum,
    so the words per unit weight increase monotonically and converge exactly in a few iterations.
    """
    weight, words_per_weight = col("weight"), 0.0
    capacity = when(weight > 0, col("source_size") * max_repeats).otherwise(0)
    while True:
        is_capped = capacity <= words_per_weight * weight
        remaining_words = share * F.sum("source_size") - F.sum(
            when(is_capped, capacity).otherwise(0)
        )
        remaining_weight = F.sum(
            when(~is_capped, weight.cast(WEIGHT_DECIMAL_TYPE))
        ).cast("double")
        next_estimate = sources.agg(
            try_divide(remaining_words, remaining_weight)
        ).first()[0]
        if next_estimate is None or not next_estimate > words_per_weight:
            return sources.withColumn(
                "target", least(capacity, words_per_weight * weight).cast("double")
            )
        words_per_weight = next_estimate


def _with_running_sum(
    df: DataFrame, value_col: str, order_cols: list[str]
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``value_col`` per source. Large sources are spread across tasks."""
    range_partitioned = df.repartitionByRange(
        get_partition_count(df.sparkSession), "source_key", *order_cols
    )
    partitioned = write_and_reread(
        range_partitioned.withColumn("part", spark_partition_id())
    )
    totals = partitioned.groupBy("source_key", "part").agg(
        F.sum(value_col).alias("total")
    )
    offset_window = (
        Window.partitionBy("source_key")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("total").over(offset_window), lit(0)).cast(
        totals.schema["total"].dataType
    )
    offsets = broadcast_if_small(
        totals.select("source_key", "part", offset.alias("before"))
    )
    local_window = (
        Window.partitionBy("source_key", "part")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sum = col("before") + F.sum(value_col).over(local_window)
    return partitioned.join(offsets, ["source_key", "part"]).select(
        *df.columns, running_sum.alias("running")
    )


def _content_hash() -> Column:
    return xxhash64("doc_id", _source_key(), "text").alias("content")


def _compute_sample_counts(
    documents: DataFrame, weights: Weights, share: float, max_repeats: int, seed: int
) -> DataFrame:
    if isinstance(weights, Mapping):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights = documents.sparkSession.createDataFrame(
            pairs, "source string, weight double"
        )
    size = word_count(col("text")).alias("size")
    doc_sizes = write_and_reread(
        documents.select("doc_id", "source", _source_key(), size, _content_hash())
    )
    valid_weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.max("weight").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    sources = write_and_reread(
        source_sizes.join(source_weights, "source_key", "left").fillna(0, "weight")
    )
    targets = source_targets(sources, share, max_repeats)
    rate = coalesce(try_divide("target", "source_size"), lit(0)).cast(DECIMAL_TYPE)
    offset = (pmod(xxhash64("source_key", lit(seed)), lit(10**9)) / 10**9).cast(
        DECIMAL_TYPE
    )
    doc_rates = doc_sizes.join(
        broadcast_if_small(targets.withColumns({"expected": rate, "offset": offset})),
        "source_key",
    )
    interval_end = col("running") + col("offset")
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast(
        "bigint"
    )
    return _with_running_sum(doc_rates, "expected", ["size", "content"]).withColumn(
        "copies", copies
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Compute how many times each row is sampled, without shuffling the text.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, ``taken`` (words sampled),
    ``copies`` and ``source``. The mix has ``share`` times the corpus word count, or less if every source reaches
    ``max_repeats``. Null is treated as its own source. Sources with no positive weight or no words are not sampled; if
    a source has several weights, the highest is used. Duplicate rows are sampled individually, and ties in size are
    broken by a row hash, so the result is deterministic for a given ``seed`` and input.
    """
    sampled_words = (col("copies") * col("size")).alias("taken")
    sample_counts = _compute_sample_counts(documents, weights, share, max_repeats, seed)
    return sample_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Emit each document the number of times given by :func:`plan_mix`, keeping its original id.

    Rows with the same id, source and text are deduplicated, and the retained row gets their combined copy count.
    """
    sample_counts = _compute_sample_counts(documents, weights, share, max_repeats, seed)
    join_key = struct("content", "doc_id").alias("key")
    copy_counts = sample_counts.groupBy(join_key).agg(
        F.sum("copies").alias("copies"), count("*").alias("n_rows")
    )
    copy_counts = write_and_reread(copy_counts.filter(col("copies") > 0))
    rows = documents.select(_content_hash(), "doc_id", struct("*").alias("row")).select(
        join_key, "row"
    )
    # Force a sort-merge join: this side has a row per document, but Spark would often broadcast it based on file size.
    unique_rows = rows.join(copy_counts.filter(col("n_rows") == 1).hint("merge"), "key")
    deduped_rows = rows.join(
        broadcast_if_small(copy_counts.filter(col("n_rows") > 1)), "key"
    ).dropDuplicates(["key"])
    return (
        unique_rows.unionByName(deduped_rows)
        .select("row", explode(sequence(lit(1), "copies")))
        .select("row.*")
    )


def round_robin_weights(
    documents: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to all sources, sorted by code point with nulls last."""
    sorted_sources = with_row_numbers(
        documents.select("source").distinct().orderBy(asc_nulls_last("source"))
    )
    weight = array(*[lit(float(value)) for value in cycle])[
        (col("position") - 1) % len(cycle)
    ]
    return sorted_sources.select("source", weight.alias("weight"))
