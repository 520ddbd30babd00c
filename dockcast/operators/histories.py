"""Per-station forecasting state maintained across batches: the total history length and the latest rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    element_at,
    lit,
    reverse,
    sort_array,
)

from dockcast.config import ForecasterConfig
from dockcast.operators.forecasting import forecast_windows, rounded_outputs
from dockcast.operators.windows import history_windows, last_rows
from dockcast.schemas import STATION_GROUP_KEYS, MEASURES, STATION_TIME_KEYS


def update_histories(
    previous_state: DataFrame | None,
    changed_hours: DataFrame,
    new_hours: DataFrame,
    length: int,
) -> DataFrame:
    """Return the updated ``n_hours`` and ``history`` (the latest ``length`` rows) for stations in ``changed_hours``.

    ``new_hours`` is the subset of ``changed_hours`` that are inserts; the rest update existing hours.
    ``previous_state`` holds the most recent result for each station.
    """
    latest_rows = last_rows(
        changed_hours.select(*STATION_TIME_KEYS, *MEASURES), STATION_GROUP_KEYS, length
    )
    updates_df = latest_rows.join(
        new_hours.groupBy("station").count(), "station", "left"
    ).fillna(0, "count")
    if previous_state is None:
        return updates_df.select("station", col("count").alias("n_hours"), "history")
    joined_df = updates_df.join(
        previous_state.withColumnRenamed("history", "earlier"), "station", "left"
    )
    retained_rows = F.filter(
        "earlier",
        lambda row: ~array_contains(col("history.timestamp"), row["timestamp"]),
    )
    merged_rows = sort_array(
        concat("history", coalesce(retained_rows, array())), asc=False
    )
    n_hours = coalesce("n_hours", lit(0)) + col("count")
    return joined_df.select(
        "station",
        n_hours.alias("n_hours"),
        reverse(F.slice(merged_rows, 1, length)).alias("history"),
    )


def compute_current_forecasts(
    histories: DataFrame, models: DataFrame, config: ForecasterConfig
) -> DataFrame:
    """Return each station's latest counts and rounded forecast, which is null without a full history or a model."""
    latest_counts = {
        name: element_at("history", -1)[name]
        for name in ("available_bike_stands", "available_bikes")
    }
    forecasts = forecast_windows(
        history_windows(histories.withColumns(latest_counts), config), models, config
    )
    return forecasts.select(
        "station",
        "n_hours",
        "last_timestamp",
        *latest_counts,
        rounded_outputs().alias("predictions")
    )
