"""Bound the drift statistics of a series against its own history, for many pairs of days in a single pass.

A column's values are binned (the ``cell`` column) using a sample of those values as edges, and each edge is also a bin
of its own. The sampling probability decreases as the series grows, so every prefix is binned at a similar resolution
while the bin count grows only logarithmically with length. Any binning gives valid bounds; finer bins tighten them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dockcast.config import DriftConfig
from dockcast.kernels.drift_bounds import DriftBounds, ColumnHistory, between
from dockcast.operators.distributions import MIN_STDDEV
from dockcast.operators.drift import CATEGORICAL_VALUES, column_verdicts
from dockcast.operators.merging import union_tables
from dockcast.operators.shards import apply_with_models
from dockcast.runtime import broadcast_if_small, repartition_by_group

# This many initial rows of a series become bin edges, plus about as many more each time it grows by a factor of e.
NUM_BIN_EDGES = 512
# Number of days whose values are sorted together, and number of day pairs compared in one matrix.
BLOCK_DAYS, PAIRS_AT_ONCE = 1024, 128

_STATION_COLUMN_KEYS = ["station", "column_name"]
_TRIAL = ["station", "base", "day_number"]
_BOUNDS_SCHEMA = pa.schema(
    {
        "station": pa.string(),
        "base": pa.int32(),
        "day_number": pa.int32(),
        "column_name": pa.string(),
    }
    | dict(
        zip(DriftBounds._fields, [pa.int64()] * 3 + [pa.bool_()] + [pa.float64()] * 4)
    )
)


def assign_bins(values: DataFrame, max_series_length: int) -> DataFrame:
    """Add each value's bin as ``cell``. Requires the station's cumulative row count ``n_current`` and its ``n_days``.

    If ``max_series_length`` is too small for binning to reduce the data, each value is its own bin.
    """
    if max_series_length <= 4 * NUM_BIN_EDGES:
        return values.drop("n_current", "n_days").withColumn("cell", col("value"))
    sampled_df = values.where(
        pmod(xxhash64("day_number", "value"), col("n_current")) < NUM_BIN_EDGES
    )
    exploded_block = explode(sequence(lit(0), floor(col("n_days") / BLOCK_DAYS)))
    bin_edges = sampled_df.select(
        *_STATION_COLUMN_KEYS,
        "value",
        col("value").alias("cut"),
        exploded_block.alias("block"),
    )
    values_with_block = values.drop("n_current", "n_days").withColumn(
        "block", floor(col("day_number") / BLOCK_DAYS)
    )
    cumulative_window = Window.partitionBy(*_STATION_COLUMN_KEYS, "block").orderBy(
        "value"
    )
    bin_index = 2 * count("cut").over(cumulative_window) - F.max("cut").over(
        cumulative_window
    ).eqNullSafe(col("value")).cast("int")
    binned_df = repartition_by_group(
        union_tables(values_with_block, bin_edges), [*_STATION_COLUMN_KEYS, "block"]
    ).withColumn("cell", bin_index)
    return binned_df.where(isnull("cut")).drop("cut", "block")


def _summarize_daily_bins(values: DataFrame, trials: DataFrame) -> DataFrame:
    """Aggregate values per bin and day. Days that no trial distinguishes are collapsed to limit rows per station."""
    day_ranges = trials.groupBy("station").agg(
        F.min("base").alias("oldest"),
        (F.min("first") - 1).alias("judged"),
        F.max("last").alias("last"),
    )
    day = col("day_number")
    effective_day = when(day <= col("oldest"), col("oldest")).otherwise(
        greatest(day, "judged")
    )
    values_in_range = values.join(broadcast_if_small(day_ranges), "station").where(
        day <= col("last")
    )
    agg_exprs = [
        count("*"),
        avg("value"),
        var_pop("value"),
        F.min("value"),
        F.max("value"),
    ]
    return (
        values_in_range.groupBy(*_STATION_COLUMN_KEYS, "cell", effective_day)
        .agg(*agg_exprs)
        .toDF(*_STATION_COLUMN_KEYS, *ColumnHistory._fields)
    )


def _compute_station_bounds(summaries: pa.Table, trials: pa.Table) -> pa.Table:
    day_pairs = [
        (trial["base"], day)
        for trial in trials.to_pylist()
        for day in range(trial["first"], trial["last"] + 1)
    ]
    day_pairs, station = np.array(day_pairs), trials["station"][0]

    def iter_column_bounds(column_name: pa.Scalar) -> Iterator[pa.RecordBatch]:
        column_summaries = summaries.filter(
            pc.equal(summaries["column_name"], column_name)
        )
        history = ColumnHistory(
            *[column_summaries[field].to_numpy() for field in ColumnHistory._fields]
        )
        valid_pairs = day_pairs[day_pairs[:, 0] >= history.day.min()]
        for offset in range(0, len(valid_pairs), PAIRS_AT_ONCE):
            base_days, days = valid_pairs[offset : offset + PAIRS_AT_ONCE].T
            keys = [
                pa.repeat(station, len(days)),
                base_days,
                days,
                pa.repeat(column_name, len(days)),
            ]
            yield pa.record_batch(
                [*keys, *between(history, base_days, days, MIN_STDDEV)],
                schema=_BOUNDS_SCHEMA,
            )

    # Floating-point warnings are safe to ignore: infinite values only make the distance bounds uninformative.
    with np.errstate(all="ignore"):
        batches = [
            batch
            for column_name in summaries["column_name"].unique()
            for batch in iter_column_bounds(column_name)
        ]
    return pa.Table.from_batches(batches, _BOUNDS_SCHEMA)


def compute_statistic_bounds(values: DataFrame, trials: DataFrame) -> DataFrame:
    """Compute :class:`DriftBounds` per column and trial: the baseline up to ``base`` vs. days ``first`` to ``last``."""
    partitioned_dfs = [
        repartition_by_group(df, ["station"])
        for df in (_summarize_daily_bins(values, trials), trials)
    ]
    return apply_with_models(
        *partitioned_dfs,
        ["station"],
        _compute_station_bounds,
        from_arrow_schema(_BOUNDS_SCHEMA),
    )


def infer_verdicts_from_bounds(bounds: DataFrame, config: DriftConfig) -> DataFrame:
    """Return each test's ``drifted`` and ``ks_failed`` where the lower and upper bounds agree, and null otherwise.

    Tests on potentially low-cardinality columns are not bounded unless the column is constant.
    """
    is_constant = col("constant")
    n_distinct = when(is_constant, 1).otherwise(
        greatest("n_distinct", lit(CATEGORICAL_VALUES))
    )
    bound_structs = [
        struct("least_ks", "least_wasserstein", lit(0.0), lit(0.0)),
        struct(
            "most_ks",
            "most_wasserstein",
            when(is_constant, 0.0).otherwise(np.inf),
            lit(None),
        ),
    ]
    statistic_names = [
        "ks_statistic",
        "wasserstein_score",
        "jensen_shannon_score",
        "chi_square_statistic",
    ]
    statistics_schema = (
        f"struct<{', '.join(f'{name}: double' for name in statistic_names)}>"
    )
    exploded_df = bounds.select(
        "*", inline(array(*[bound.cast(statistics_schema) for bound in bound_structs]))
    )
    statistics = exploded_df.withColumns(
        {"n_distinct": n_distinct, "z_statistic": lit(0.0)}
    )
    verdicts = column_verdicts(statistics, _TRIAL, config)
    agreed_outcomes = [
        when(F.min(name) == F.max(name), F.min(name)).alias(name)
        for name in ("drifted", "ks_failed")
    ]
    return verdicts.groupBy(*_TRIAL, "column_name").agg(*agreed_outcomes)
