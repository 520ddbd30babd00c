"""Per-model error sums, updated incrementally by new predictions and corrected by label revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, when

from dockcast.functions.metrics import ErrorMetrics
from dockcast.operators.merging import union_tables

_SUM_COLUMNS = ("n_predictions", "n_labelled", "absolute", "squared")


def _compute_error_terms(
    df: DataFrame, actual_column: str, sign: int, n_predictions: int
) -> DataFrame:
    error = ErrorMetrics(actual_column).error
    terms = (
        lit(n_predictions),
        sign * error.isNotNull().cast("int"),
        sign * F.abs(error),
        sign * error * error,
    )
    return df.select("model_name", *terms).toDF("model_name", *_SUM_COLUMNS)


def of_predictions(predictions: DataFrame) -> DataFrame:
    """Return each prediction's error terms, using the actual value it was logged with."""
    return _compute_error_terms(predictions, "actual_value", 1, 1)


def of_label_events(events: DataFrame) -> DataFrame:
    """Return terms that add the error for each event's new label and retract the error for its previous label."""
    return union_tables(
        _compute_error_terms(events, "actual_value", 1, 0),
        _compute_error_terms(events, "earlier_value", -1, 0),
    )


def merged(terms: DataFrame) -> DataFrame:
    return terms.groupBy("model_name").agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
    )


def errors(sums: DataFrame) -> DataFrame:
    """Convert merged sums to error metrics with the ``model_errors`` schema."""
    n = col("n_labelled")
    # Clamp at zero because rounding errors from corrections can make a sum slightly negative.
    mae, mse = (
        when(n > 0, greatest(col(name) / n, lit(0.0)))
        for name in ("absolute", "squared")
    )
    metrics = [mae.alias("mae"), mse.alias("mse"), sqrt(mse).alias("rmse")]
    return sums.select("model_name", "n_predictions", "n_labelled", *metrics)
