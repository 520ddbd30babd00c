"""DuckDB SQL equivalents of the end-to-end data refresh queries."""

from dockcast.queries.common_sql import HOURS, POOLED_SPLIT_LABEL, STATION_SPLIT_LABEL
from dockcast.queries.datasets_sql import (
    combined_hours_sql,
    hourly_means_sql,
    weather_means_sql,
)
from dockcast.queries.ingest_sql import (
    ADDED_FORECASTS,
    ADDED_READINGS,
    DEDUPED_FEED_FORECASTS,
    DEDUPED_FEED_READINGS,
)

SPLIT_FEED_HOURS = f"""
SELECT *, {STATION_SPLIT_LABEL} AS split FROM ({combined_hours_sql(hourly_means_sql(f"({DEDUPED_FEED_READINGS})"), DEDUPED_FEED_FORECASTS)})
"""

_ALL_READINGS = f"(FROM status_readings UNION ALL BY NAME ({ADDED_READINGS}))"
_ALL_WEATHER = f"(FROM weather_readings UNION ALL BY NAME ({ADDED_FORECASTS}))"
REFRESHED_HOURS = f"""
WITH fresh AS ({combined_hours_sql(hourly_means_sql(_ALL_READINGS), weather_means_sql(_ALL_WEATHER))}),
hours AS ({HOURS} UNION ALL SELECT * FROM fresh ANTI JOIN station_hours USING (station, timestamp))
SELECT *, {STATION_SPLIT_LABEL} AS station_split, {POOLED_SPLIT_LABEL} AS pooled_split FROM hours
"""
