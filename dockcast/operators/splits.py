"""Train, test, holdout and fold assignment with exact sizes, measured in rows rather than hours."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    shiftrightunsigned,
    when,
    xxhash64,
)

from dockcast.operators.groups import join_summary
from dockcast.operators.ordering import (
    Ranking,
    sort_with_position,
    get_timestamp_at_position,
    with_position,
)
from dockcast.runtime import broadcast_if_small
from dockcast.schemas import POOLED_GROUP_KEYS, POOLED_SORT_KEYS, STATION_TIME_KEYS

TRAIN = "train"
TEST = "test"
VALIDATION = "validation"
FIT = "fit"
HOLDOUT = "holdout"


def _validate_ratio(ratio: float) -> None:
    if not 0 <= ratio <= 1:
        raise ValueError(f"a split ratio lies between 0 and 1, not {ratio}")


def _split_label(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN).alias("split")


def _count_rows_before_cutoff(ratio: float, min_test: int, oldest: bool) -> Column:
    """Return how many of a key's ``n_rows`` precede the split cutoff."""
    _validate_ratio(ratio)
    n_test = least(greatest(lit(min_test), floor(col("n_rows") * ratio)), "n_rows")
    return n_test if oldest else col("n_rows") - n_test


def _build_test_condition(
    df: DataFrame,
    keys: Sequence[str],
    ratio: float,
    min_test: int,
    oldest: bool = False,
) -> tuple[DataFrame, Column]:
    """Return the DataFrame and a predicate for its test rows. The cutoff is computed first, from the key columns only."""
    _validate_ratio(ratio)
    if keys:
        cutoffs_df = get_timestamp_at_position(
            df, keys, _count_rows_before_cutoff(ratio, min_test, oldest)
        ).withColumnRenamed("timestamp", "cut")
        df = join_summary(df, broadcast_if_small(cutoffs_df), keys)
        is_after_cutoff = col("cut").isNull() | (col("timestamp") > col("cut"))
    else:
        ranking = Ranking(df, POOLED_SORT_KEYS)
        n_test = max(min_test, int(ranking.size * ratio))
        is_after_cutoff = ranking.after(n_test if oldest else ranking.size - n_test)
    return df, ~is_after_cutoff if oldest else is_after_cutoff


def time_split(
    df: DataFrame,
    keys: Sequence[str],
    ratio: float = 0.1,
    min_test: int = 1,
    oldest: bool = False,
) -> DataFrame:
    """Add a ``split`` column that labels the latest ``max(min_test, floor(n * ratio))`` of a key's n rows as test.

    If ``oldest`` is set, the oldest rows are used instead. Pooled rows are ordered by time and then station,
    so the cutoff may fall within an hour.
    """
    prepared_df, is_test = _build_test_condition(df, keys, ratio, min_test, oldest)
    return prepared_df.select(*df.columns, _split_label(is_test))


def train_test_split(
    df: DataFrame, keys: Sequence[str], ratio: float = 0.1, min_test: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets of :func:`time_split`. For pooled data, both filters are pushed down to the scan."""
    prepared_df, is_test = _build_test_condition(df, keys, ratio, min_test)
    return prepared_df.filter(~is_test).select(*df.columns), prepared_df.filter(
        is_test
    ).select(*df.columns)


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the train or test rows of a split dataset. Input without a ``split`` column is returned unchanged."""
    return (
        df.filter(col("split") == split).drop("split", "position")
        if "split" in df.columns
        else df
    )


def ordered_split(
    df: DataFrame,
    keys: Sequence[str],
    ratio: float = 0.1,
    min_test: int = 1,
    oldest: bool = False,
) -> DataFrame:
    """Split like :func:`time_split`, sorting by time and adding each row's ``position`` per key (global if pooled)."""
    numbered_df = sort_with_position(df, keys)
    is_after_cutoff = col("position") > _count_rows_before_cutoff(
        ratio, min_test, oldest
    )
    return numbered_df.select(
        *df.columns,
        "position",
        _split_label(~is_after_cutoff if oldest else is_after_cutoff),
    )


def approx_time_split(df: DataFrame, ratio: float = 0.1) -> DataFrame:
    """Split all rows at an approximate ``cutoff``. This keeps each hour in a single split and avoids a shuffle."""
    _validate_ratio(ratio)
    cutoff_df = df.agg(percentile_approx("timestamp", 1 - ratio, 2000).alias("cutoff"))
    return join_summary(df, cutoff_df, POOLED_GROUP_KEYS).select(
        "*", _split_label(col("timestamp") >= col("cutoff"))
    )


def _seeded_row_hash(seed: int) -> Column:
    """Return a deterministic pseudo-random number per row, small enough to be represented exactly as a double."""
    return shiftrightunsigned(xxhash64(lit(seed), *STATION_TIME_KEYS), 12)


def holdout_split(
    df: DataFrame,
    keys: Sequence[str],
    ratio: float = 0.2,
    seed: int = 42,
    block: Column | None = None,
) -> DataFrame:
    """Hold out exactly ``n_holdout = ceil(n * ratio)`` pseudo-random rows per key, labelled in ``subset``.

    With keys, each block's rows are ordered by hash and sampled at regular intervals, and ``fit_position`` numbers
    the remaining ``n_fit`` rows in that order. For pooled data, the rows with the smallest hashes are held out.
    """
    _validate_ratio(ratio)
    hashed_df = df.withColumn("draw", _seeded_row_hash(seed))
    if keys:
        hashed_df = with_position(hashed_df, keys, ["draw", *STATION_TIME_KEYS], block)
        position = col("position")
        is_holdout = ceil(position * ratio) > ceil((position - 1) * ratio)
        n_holdout = ceil(col("n_rows") * ratio)
        fit_position = when(~is_holdout, position - ceil(position * ratio))
        fit_columns = [
            fit_position.alias("fit_position"),
            (col("n_rows") - n_holdout).alias("n_fit"),
        ]
    else:
        ranking = Ranking(hashed_df, ["draw", *STATION_TIME_KEYS])
        holdout_size = math.ceil(ranking.size * ratio)
        is_holdout = ~ranking.after(holdout_size)
        n_holdout = lit(holdout_size).cast("bigint")
        fit_columns = []
    subset = when(is_holdout, HOLDOUT).otherwise(FIT)
    return hashed_df.select(
        *df.columns, subset.alias("subset"), n_holdout.alias("n_holdout"), *fit_columns
    )


def assign_folds(
    df: DataFrame, keys: Sequence[str], n_folds: int = 3, name: str = "fold"
) -> DataFrame:
    """Split each key's rows by time into contiguous folds numbered from 1. Remainder rows go to the earliest folds."""
    if n_folds < 1:
        raise ValueError("there is at least one fold")
    if keys:
        prepared_df = with_position(df, keys)
        fold_size, remainder = expr(f"n_rows div {n_folds}"), col("n_rows") % n_folds
        boundary_conditions = [
            col("position") > fold_size * fold + least(remainder, lit(fold))
            for fold in range(1, n_folds)
        ]
    else:
        prepared_df = df
        ranking = Ranking(df, POOLED_SORT_KEYS)
        fold_size, remainder = divmod(ranking.size, n_folds)
        boundary_conditions = [
            ranking.after(fold_size * fold + min(remainder, fold))
            for fold in range(1, n_folds)
        ]
    return prepared_df.select(
        *df.columns,
        sum((condition.cast("int") for condition in boundary_conditions), lit(1)).alias(
            name
        ),
    )


def validation_split(
    samples_df: DataFrame, keys: Sequence[str], ratio: float = 0.2
) -> DataFrame:
    """Add ``subset`` and ``n_samples``. A key's oldest ``floor(n * (1 - ratio))`` samples are train, the rest validation."""
    return mark_validation(
        with_position(samples_df, keys).withColumnRenamed("n_rows", "n_samples"), ratio
    )


def mark_validation(samples_df: DataFrame, ratio: float = 0.2) -> DataFrame:
    """Apply :func:`validation_split` to samples that already have ``position`` and ``n_samples``."""
    _validate_ratio(ratio)
    is_train = col("position") <= floor(col("n_samples") * (1 - ratio))
    return samples_df.withColumn("subset", when(is_train, TRAIN).otherwise(VALIDATION))
