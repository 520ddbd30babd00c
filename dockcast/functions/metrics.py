"""Regression metrics as aggregate expressions. They combine map-side, so models with many rows don't cause skew."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide, var_pop, when

from dockcast.functions import ColumnOrName
from dockcast.functions.numeric import present


class ErrorMetrics:
    """Error metrics for actual and predicted columns, ignoring rows where either is null or NaN."""

    def __init__(
        self,
        actual: ColumnOrName = "actual_value",
        predicted: ColumnOrName = "predicted_value",
    ):
        self.error = present(predicted) - present(actual)
        self.actual = when(self.error.isNotNull(), present(actual))

    @property
    def count(self) -> Column:
        return F.count(self.error)

    @property
    def bias(self) -> Column:
        return avg(self.error)

    @property
    def mae(self) -> Column:
        return avg(F.abs(self.error))

    @property
    def mse(self) -> Column:
        return avg(self.error * self.error)

    @property
    def rmse(self) -> Column:
        return sqrt(self.mse)

    @property
    def explained_variance(self) -> Column:
        """1 - Var(error) / Var(actual). For constant actuals: 1 if the errors are constant, else 0."""
        return self._share_explained(
            var_pop(self.error), F.min(self.error) == F.max(self.error)
        )

    @property
    def r2(self) -> Column:
        """1 - MSE / Var(actual). For constant actuals: 1 if the predictions match exactly, else 0."""
        return self._share_explained(self.mse, F.max(F.abs(self.error)) == 0)

    def named(self, *metrics: str, prefix: str = "") -> list[Column]:
        """Return the requested metrics, each aliased to ``prefix`` plus its name."""
        return [getattr(self, metric).alias(prefix + metric) for metric in metrics]

    def _share_explained(self, unexplained: Column, is_perfect_fit: Column) -> Column:
        is_constant = F.min(self.actual) == F.max(self.actual)
        explained_ratio = 1 - try_divide(unexplained, var_pop(self.actual))
        return when(is_constant, is_perfect_fit.cast("double")).otherwise(
            explained_ratio
        )
