"""Compute exact two-sample statistics for every key and numeric column from a single table of value counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    log,
    max_by,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
)

from dockcast.operators.columns import get_numeric_columns, unpivot_numeric_columns
from dockcast.operators.groups import get_max_group_size
from dockcast.operators.merging import union_tables
from dockcast.runtime import checkpoint, repartition_by_group

# Keys with more rows than this are range-partitioned by value across multiple tasks.
MAX_ROWS_PER_TASK = 50_000
# Lower bound on the standard deviation used to normalize the Wasserstein distance.
MIN_STDDEV = 0.001


def union_baseline_and_current(
    baseline: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Union both tables on the keys and their common numeric columns, adding an ``is_current`` flag."""
    columns = [
        column
        for column in get_numeric_columns(baseline, keys)
        if column in get_numeric_columns(current)
    ]
    if not columns:
        raise ValueError(
            "the baseline and the current data have no numeric column in common"
        )
    return union_tables(
        baseline.select(*keys, lit(False).alias("is_current"), *columns),
        current.select(*keys, lit(True).alias("is_current"), *columns),
    )


def baseline_current_count_exprs() -> list[Column]:
    return [
        count_if(~col("is_current")).alias("in_baseline"),
        count_if("is_current").alias("in_current"),
    ]


def count_values(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count occurrences of each ``value`` per key and column, as ``in_baseline`` and ``in_current``."""
    return values.groupBy(*keys, "column_name", "value").agg(
        *baseline_current_count_exprs()
    )


def compare_distributions(
    baseline: DataFrame, current: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run :func:`compute_drift_statistics` for each key and numeric column that has values in both tables.

    If every key is small, all steps reuse a single shuffle of the rows. Otherwise, values are counted before
    the shuffle and cumulative counts are computed per range partition.
    """
    combined_df = union_baseline_and_current(baseline, current, keys)
    group_keys = [*keys, "column_name"]

    def unpivot_and_count(df: DataFrame) -> DataFrame:
        return count_values(unpivot_numeric_columns(df, [*keys, "is_current"]), keys)

    if keys and get_max_group_size(combined_df, keys) <= MAX_ROWS_PER_TASK:
        return compute_drift_statistics(
            add_cumulative_counts(
                unpivot_and_count(repartition_by_group(combined_df, keys)), group_keys
            ),
            group_keys,
        )
    return repartition_by_group(
        compute_drift_statistics(
            _add_cumulative_counts_by_range(unpivot_and_count(combined_df), group_keys),
            group_keys,
        ),
        group_keys,
    )


def compare_value_counts(
    counts: DataFrame, keys: Sequence[str], max_distinct_values: int
) -> DataFrame:
    """Like :func:`compare_distributions`, for value counts with at most ``max_distinct_values`` per key and column."""
    group_keys = [*keys, "column_name"]
    if max_distinct_values <= MAX_ROWS_PER_TASK:
        return compute_drift_statistics(
            add_cumulative_counts(repartition_by_group(counts, keys), group_keys),
            group_keys,
        )
    return compute_drift_statistics(
        _add_cumulative_counts_by_range(counts, group_keys), group_keys
    )


def add_cumulative_counts(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add cumulative counts, totals and the next value to value counts. Each group must fit in one task."""
    group_window = Window.partitionBy(*group_keys).orderBy("value")
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "baseline_so_far": F.sum("in_baseline").over(cumulative_window),
            "current_so_far": F.sum("in_current").over(cumulative_window),
            "n_baseline": F.sum("in_baseline").over(unbounded_window),
            "n_current": F.sum("in_current").over(unbounded_window),
            "baseline_sum": F.sum(col("in_baseline") * col("value")).over(
                unbounded_window
            ),
            "next_value": lead("value").over(group_window),
        }
    )


def _add_cumulative_counts_by_range(
    counts: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Like :func:`add_cumulative_counts`, for groups of any size. Each value range is offset by the preceding totals."""
    range_keys = [*group_keys, "value_range"]
    partitioned_df = checkpoint(
        counts.repartitionByRange(*group_keys, "value").withColumn(
            "value_range", spark_partition_id()
        )
    )
    range_totals = partitioned_df.groupBy(*range_keys).agg(
        F.min("value").alias("value"),
        F.sum("in_baseline").alias("in_baseline"),
        F.sum("in_current").alias("in_current"),
        F.sum(col("in_baseline") * col("value")).alias("range_sum"),
    )
    range_offsets = add_cumulative_counts(range_totals, group_keys).select(
        *range_keys,
        (col("baseline_so_far") - col("in_baseline")).alias("baseline_before"),
        (col("current_so_far") - col("in_current")).alias("current_before"),
        "n_baseline",
        "n_current",
        F.sum("range_sum").over(Window.partitionBy(*group_keys)).alias("baseline_sum"),
        "next_value",
    )
    range_window = Window.partitionBy(*range_keys).orderBy("value")
    cumulative_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned_df.join(
        range_offsets.hint("shuffle_hash"), range_keys
    ).withColumns(
        {
            "baseline_so_far": col("baseline_before")
            + F.sum("in_baseline").over(cumulative_window),
            "current_so_far": col("current_before")
            + F.sum("in_current").over(cumulative_window),
            "next_value": coalesce(lead("value").over(range_window), "next_value"),
        }
    )


def compute_drift_statistics(
    cumulative_counts: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Compute sample sizes and the statistics for all five drift tests. Spark prunes any that are unused."""
    n = col("n_baseline").cast("double")
    m = col("n_current").cast("double")
    in_baseline = col("in_baseline")
    in_current = col("in_current")
    value = col("value")
    cdf_diff = F.abs(col("baseline_so_far") * m - col("current_so_far") * n) / (n * m)
    wasserstein = coalesce(F.sum(cdf_diff * (col("next_value") - value)), lit(0.0))
    baseline_stddev = sqrt(
        F.sum(in_baseline / n * F.pow(value - col("baseline_sum") / n, 2))
    )

    def kl_divergence_term(proportion: Column) -> Column:
        return when(
            proportion > 0,
            proportion * log(2 * proportion / (in_baseline / n + in_current / m)),
        ).otherwise(0.0)

    jensen_shannon = (
        F.sum(kl_divergence_term(in_baseline / n) + kl_divergence_term(in_current / m))
        / 2
    )
    expected = in_baseline * m / n
    chi_square = F.sum(try_divide(F.pow(in_current - expected, 2), expected))
    pooled_proportion = (in_baseline + in_current) / (n + m)
    z = try_divide(
        in_baseline / n - in_current / m,
        sqrt(pooled_proportion * (1 - pooled_proportion) * (1 / n + 1 / m)),
    )
    return (
        cumulative_counts.filter((n > 0) & (m > 0))
        .groupBy(*group_keys, "n_baseline", "n_current")
        .agg(
            count("*").alias("n_distinct"),
            F.max(cdf_diff).alias("ks_statistic"),
            wasserstein.alias("wasserstein_distance"),
            (wasserstein / greatest(baseline_stddev, lit(MIN_STDDEV))).alias(
                "wasserstein_score"
            ),
            sqrt(greatest(jensen_shannon, lit(0.0))).alias("jensen_shannon_score"),
            when(F.min(in_baseline) > 0, chi_square).alias("chi_square_statistic"),
            coalesce(max_by(z, value), lit(0.0)).alias("z_statistic"),
        )
    )
