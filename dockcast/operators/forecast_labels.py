"""Label served forecasts with the values later observed in their target hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from dockcast.functions.text import normalize_station_name
from dockcast.runtime import broadcast_if_small

_PREDICTION_COLUMNS = ("prediction_id", "model_name", "target_hour", "predicted_value")


def filter_served_forecasts(prediction_log: DataFrame) -> DataFrame:
    """Return the prediction log rows that were served for forecast requests."""
    return prediction_log.filter(col("target_hour").isNotNull())


def with_resolved_station(forecasts: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the resolved station to labelled forecasts as ``meant``.

    An exact match on ``location`` takes precedence, falling back to the first station whose normalized name matches.
    Names in ``stations`` must be unique. Only the columns needed by :func:`build_label_events` are kept.
    """
    normalized_lookup = stations.groupBy(
        normalize_station_name("station").alias("model_name")
    ).agg(F.min("station").alias("first_alike"))
    exact_lookup = stations.select(
        col("station").alias("location"), col("station").alias("exact")
    )
    joined_df = forecasts.join(broadcast_if_small(exact_lookup), "location", "left")
    joined_df = joined_df.join(
        broadcast_if_small(normalized_lookup), "model_name", "left"
    )
    resolved_station = coalesce("exact", "first_alike").alias("meant")
    return joined_df.select(
        *_PREDICTION_COLUMNS, "station", "actual_value", "revision", resolved_station
    )


def build_label_events(
    forecasts: DataFrame, hours: DataFrame, target: str
) -> DataFrame:
    """Emit an event for each forecast whose label differs from its resolved station's ``target`` at ``target_hour``.

    Forecasts are joined to the hourly means on both station and hour, which reduces skew from popular stations.
    """
    observed_df = hours.select("station", "timestamp", target).toDF(
        "meant", "target_hour", "observed"
    )
    is_unchanged = col("station").eqNullSafe(col("meant")) & col(
        "actual_value"
    ).eqNullSafe(col("observed"))
    changed_df = forecasts.join(observed_df, ["meant", "target_hour"], "left").filter(
        ~is_unchanged
    )
    return changed_df.select(
        *_PREDICTION_COLUMNS,
        col("meant").alias("station"),
        col("observed").alias("actual_value"),
        col("actual_value").alias("earlier_value"),
        (coalesce("revision", lit(0)) + 1).alias("revision"),
    )
