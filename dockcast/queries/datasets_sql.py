"""DuckDB reference SQL for the dataset queries."""

from dockcast.queries.common_sql import (
    BASELINE,
    HOURS,
    render_per_column,
    nan_to_null_sql,
)
from dockcast.schemas import MEASURES, STATUS_MEASURES, WEATHER_MEASURES

_MEAN_TEMPLATE = "avg(" + nan_to_null_sql("{0}") + ") AS {0}"


def hourly_means_sql(readings: str) -> str:
    return f"""
SELECT station, to_timestamp(floor(last_update / 3600000) * 3600) AS timestamp, {render_per_column(_MEAN_TEMPLATE, STATUS_MEASURES)},
       count(*) AS n_readings
FROM {readings} WHERE last_update IS NOT NULL GROUP BY 1, 2
"""


def parsed_weather_sql(readings: str) -> str:
    return rf"""
SELECT * FROM (
    SELECT * REPLACE (timezone('UTC', CASE
        WHEN regexp_full_match(timestamp, '\d\d\d\d-\d\d-\d\d(T\d\d:\d\d| \d\d:\d\d:\d\d)')
        THEN try_strptime(timestamp, ['%Y-%m-%dT%H:%M', '%Y-%m-%d %H:%M:%S']) END) AS timestamp)
    FROM {readings})
WHERE timestamp IS NOT NULL
"""


def weather_means_sql(readings: str) -> str:
    return f"""
SELECT station, timestamp, {render_per_column(_MEAN_TEMPLATE, WEATHER_MEASURES)}, count(*) AS n_readings
FROM ({parsed_weather_sql(readings)}) GROUP BY 1, 2
"""


def combined_hours_sql(status_query: str, weather_query: str) -> str:
    measures = ", ".join(MEASURES)
    return f"SELECT station, timestamp, {measures} FROM ({status_query}) JOIN ({weather_query}) USING (station, timestamp)"


HOURLY_STATUS = hourly_means_sql("status_readings")
WEATHER_MEANS = weather_means_sql("weather_readings")
COMBINED_HOURS = combined_hours_sql(HOURLY_STATUS, WEATHER_MEANS)

EXTENDED_HOURS = f"""
SELECT *, false AS added FROM ({HOURS})
UNION ALL SELECT *, true FROM ({COMBINED_HOURS}) ANTI JOIN station_hours USING (station, timestamp)
"""

STORED_AND_NEW_HOURS = f"""
SELECT *, 'stored' AS origin FROM ({BASELINE})
UNION ALL SELECT *, 'incoming' FROM ({HOURS}) ANTI JOIN baseline_hours USING (station, timestamp)
"""

_MISMATCH_TEMPLATE = "(stored_{0} IS NULL) <> (raw_{0} IS NULL) OR coalesce(abs(stored_{0} - raw_{0}) > 1e-6, false)"
HOUR_AUDIT = f"""
SELECT station, timestamp, n_readings, kept.available_bikes AS stored_bikes, raw.available_bikes AS raw_bikes,
       kept.available_bike_stands AS stored_stands, raw.available_bike_stands AS raw_stands,
       {render_per_column(_MISMATCH_TEMPLATE, ("bikes", "stands"), " OR ")} AS differs
FROM ({HOURS}) kept JOIN ({HOURLY_STATUS}) raw USING (station, timestamp)
"""

STATION_COVERAGE = """
WITH stations AS (
    SELECT station FROM status_readings UNION SELECT station FROM weather_readings
    UNION SELECT station FROM station_hours UNION SELECT station FROM baseline_hours),
held AS (
    SELECT station,
           station IN (SELECT station FROM status_readings) AS has_status,
           station IN (SELECT station FROM weather_readings) AS has_weather,
           station IN (SELECT station FROM station_hours) AS has_current,
           station IN (SELECT station FROM baseline_hours) AS has_baseline,
           station IN (SELECT name FROM model_versions WHERE stage = 'Production') AS has_model
    FROM stations)
SELECT *, has_status AND NOT has_weather AS skipped_by_join, has_baseline AND NOT has_current AS skipped_by_gate,
       has_current AND NOT has_model AS skipped_by_scoring
FROM held
"""

SNAPSHOTS = f"SELECT 'baseline' AS snapshot, * FROM ({HOURS}) UNION ALL SELECT 'current', * FROM ({HOURS})"

STATION_FILE_LINES = f"""
SELECT station, row_number() OVER (PARTITION BY station ORDER BY timestamp) AS line, * EXCLUDE (station) FROM ({HOURS})
"""
