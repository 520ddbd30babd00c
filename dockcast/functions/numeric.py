"""Expressions for missing values, means and rounding. Both NaN and null are treated as missing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    avg,
    coalesce,
    expr,
    lit,
    map_from_arrays,
    nanvl,
    rint,
    size,
    try_divide,
    when,
)

from dockcast.functions import ColumnOrName, quoted


def present(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null."""
    if isinstance(value, str):
        return expr(f"nanvl(double({quoted(value)}), double(null))")
    return nanvl(value.cast("double"), lit(None).cast("double"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def all_present(values: ColumnOrName) -> Column:
    """Check that an array of doubles is non-null and contains no null or NaN elements."""
    # array_contains returns null, not false, when the value is absent but the array contains a null.
    return array_contains(values, math.nan).eqNullSafe(False)


def exact_mean(value: ColumnOrName) -> Column:
    """Aggregate the mean of the non-missing values, with no rounding error when they are all equal.

    A plain average of a repeated coordinate has floating-point error that varies with the row count, which
    later looks like drift and gives a constant feature a tiny, non-zero scale.
    """
    value = present(value)
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array of doubles, or null if it is empty or has a missing element."""
    return present(
        try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))
    )


def standardize(value: ColumnOrName, mean: Column, scale: Column) -> Column:
    """Compute ``(value - mean) / scale``. Missing values are imputed with the mean, so they become 0."""
    return coalesce((present(value) - mean) / scale, lit(0.0))


def round_count(value: ColumnOrName) -> Column:
    """Round a forecast to an integer (half to even) without clamping."""
    return rint(value).try_cast("bigint")


def feature_map(features: Sequence[str]) -> Column:
    """Combine the feature columns into one ``map<string, double>`` keyed by column name."""
    return map_from_arrays(lit(list(features)), array(*map(present, features)))


def percent(part: Column, total: Column) -> Column:
    return try_divide(part * 100.0, total)
