"""DuckDB SQL for the final output tables of streaming jobs that have no batch equivalent."""

from dockcast.queries.common_sql import HOURS, NAN_TO_NULL_TEMPLATE, render_per_column
from dockcast.queries.datasets_sql import (
    HOURLY_STATUS,
    combined_hours_sql,
    hourly_means_sql,
    parsed_weather_sql,
)
from dockcast.queries.ingest_sql import ADDED_READINGS, WEATHER_ENTRIES
from dockcast.schemas import WEATHER_MEASURES

_DEDUPED_WEATHER = f"""
SELECT station, timestamp, {render_per_column(NAN_TO_NULL_TEMPLATE, WEATHER_MEASURES)} FROM ({parsed_weather_sql("weather_readings")})
QUALIFY row_number() OVER (PARTITION BY station, timestamp ORDER BY weather_id) = 1
"""
HOURS_WITH_DEDUPED_WEATHER = combined_hours_sql(HOURLY_STATUS, _DEDUPED_WEATHER)

_ON_TIME_READINGS = """(
SELECT *, (floor(last_update / 3600000) + 3) * 3600000 AS closes_at FROM status_readings
QUALIFY max(last_update) OVER (PARTITION BY station ORDER BY reading_id) < closes_at
    AND max(last_update) OVER (PARTITION BY station) >= closes_at
)"""
CLOSED_HOURS = hourly_means_sql(_ON_TIME_READINGS)

_STORED_AND_INCOMING_WEATHER = f"""(
FROM weather_readings UNION ALL BY NAME SELECT * EXCLUDE (timestamp), time_text AS timestamp FROM ({WEATHER_ENTRIES})
)"""
_ALL_DEDUPED_WEATHER = f"""
SELECT station, timestamp, {render_per_column(NAN_TO_NULL_TEMPLATE, WEATHER_MEASURES)} FROM ({parsed_weather_sql(_STORED_AND_INCOMING_WEATHER)})
QUALIFY row_number() OVER (PARTITION BY station, timestamp ORDER BY weather_id NULLS LAST, fetch_id, element) = 1
"""
_ALL_HOURLY_STATUS = hourly_means_sql(
    f"(FROM status_readings UNION ALL BY NAME ({ADDED_READINGS}))"
)
LIVE_HISTORIES = f"""
WITH fresh AS ({combined_hours_sql(_ALL_HOURLY_STATUS, _ALL_DEDUPED_WEATHER)})
{HOURS} UNION ALL SELECT * FROM fresh ANTI JOIN station_hours USING (station, timestamp)
"""
