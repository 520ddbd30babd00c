"""Approximate column profiling and drift detection. Shuffle size is bounded regardless of the input data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    signum,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from dockcast.config import DriftConfig
from dockcast.functions.numeric import present
from dockcast.operators.columns import (
    get_numeric_columns,
    unpivot_numeric_columns,
    select_features,
)
from dockcast.operators.distributions import (
    MIN_STDDEV,
    add_cumulative_counts,
    union_baseline_and_current,
    count_values,
    baseline_current_count_exprs,
    compute_drift_statistics,
)
from dockcast.runtime import checkpoint
from dockcast.schemas import POOLED_GROUP_KEYS

# A sketch's rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2000
# Number of evenly spaced quantiles used to approximate a sample.
QUANTILE_POINTS = 500
# Width of a histogram bin near the mean, in standard deviations.
BIN_WIDTH = 0.001
# Maximum error allowed in an estimated Kolmogorov-Smirnov statistic.
KS_TOLERANCE = 0.003
# 2**14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
_DISTINCT_PRECISION = 14

_COLUMN_KEYS = ["column_name"]


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each numeric column: exact counts, min and max, plus approximate distinct count and quantiles."""
    columns = get_numeric_columns(df)

    def build_profile(column: str) -> Column:
        value = col(column)
        hashed = when(value.isNotNull(), xxhash64(value))
        quantiles = percentile_approx(value, [0.05, 0.5, 0.95], SKETCH_ACCURACY)
        return struct(
            lit(column).alias("column_name"),
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            hll_sketch_estimate(hll_sketch_agg(hashed, _DISTINCT_PRECISION)).alias(
                "n_distinct"
            ),
            *[quantiles[i].alias(name) for i, name in enumerate(("p05", "p50", "p95"))],
        )

    profiles_df = select_features(df, columns).agg(
        array(*map(build_profile, columns)).alias("profiles")
    )
    return profiles_df.select(inline("profiles"))


def _build_histograms(
    df: DataFrame, baseline_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Count values per bin on an inverse hyperbolic sine scale, so bins widen in the tails.

    Each bin is represented by its minimum value, and ``mixed`` flags bins with more than one distinct value.
    """
    moments = [struct(avg(column), stddev_pop(column)) for column in columns]
    means, stddevs = zip(*select_features(baseline_df, columns).agg(*moments).first())
    values_df = df.select(
        "is_current", posexplode(array(*map(present, columns)))
    ).filter(col("col").isNotNull())
    column_index = col("pos")
    mean = lit([mean or 0.0 for mean in means])[column_index]
    z_score = (col("col") - mean) / lit(
        [max(stddev or 0.0, MIN_STDDEV) for stddev in stddevs]
    )[column_index]
    bins_df = values_df.groupBy(
        column_index, floor(signum(z_score) * asinh(F.abs(z_score)) / BIN_WIDTH)
    ).agg(
        F.min("col").alias("value"),
        (F.min("col") < F.max("col")).alias("mixed"),
        *baseline_current_count_exprs(),
    )
    return bins_df.select(
        lit(columns)[column_index].alias("column_name"),
        "value",
        "mixed",
        "in_baseline",
        "in_current",
    )


def _ks_from_sketches(df: DataFrame) -> DataFrame:
    probabilities = ", ".join(
        f"{(i + 0.5) / QUANTILE_POINTS}D" for i in range(QUANTILE_POINTS)
    )
    quantiles = percentile_approx(
        "value", expr(f"array({probabilities})"), SKETCH_ACCURACY
    ).alias("quantiles")
    sketches_df = (
        unpivot_numeric_columns(df, ["is_current"])
        .groupBy("is_current", "column_name")
        .agg(quantiles)
    )
    points_df = sketches_df.select(
        "is_current", "column_name", explode("quantiles").alias("value")
    )
    statistics_df = compute_drift_statistics(
        add_cumulative_counts(count_values(points_df, POOLED_GROUP_KEYS), _COLUMN_KEYS),
        _COLUMN_KEYS,
    )
    return statistics_df.select("column_name", col("ks_statistic").alias("sketched"))


def approx_drift(
    baseline_df: DataFrame, current_df: DataFrame, config: DriftConfig = DriftConfig()
) -> DataFrame:
    """Estimate the pooled Kolmogorov-Smirnov (KS) statistic and Wasserstein score with guaranteed error bounds.

    Both are computed from histograms. Binning shifts a value z standard deviations from the mean by less than
    0.001 * sqrt(1 + z^2), so the Wasserstein error is below 0.003 plus 0.3% of the score. The KS error is at most
    the fraction of rows in a ``mixed`` bin. If that exceeds 0.003, KS falls back to quantile sketches, which meet that bound.
    """
    combined_df = union_baseline_and_current(baseline_df, current_df, POOLED_GROUP_KEYS)
    bins_df = checkpoint(
        add_cumulative_counts(
            _build_histograms(
                combined_df, baseline_df, get_numeric_columns(combined_df)
            ),
            _COLUMN_KEYS,
        )
    )
    estimates_df = compute_drift_statistics(bins_df, _COLUMN_KEYS)
    exceeds_tolerance = [
        col(f"in_{dataset}") > KS_TOLERANCE * col(f"n_{dataset}")
        for dataset in ("baseline", "current")
    ]
    if (
        fallback_columns := bins_df.filter(
            col("mixed") & (exceeds_tolerance[0] | exceeds_tolerance[1])
        )
        .agg(collect_set("column_name"))
        .first()[0]
    ):
        refined_df = estimates_df.join(
            _ks_from_sketches(combined_df.select("is_current", *fallback_columns)),
            "column_name",
            "left",
        )
        estimates_df = refined_df.withColumn(
            "ks_statistic", coalesce("sketched", "ks_statistic")
        )
    drifted = (col("wasserstein_score") >= config.distance_threshold).alias("drifted")
    return estimates_df.select(
        "column_name",
        "n_baseline",
        "n_current",
        "ks_statistic",
        "wasserstein_score",
        drifted,
    )
