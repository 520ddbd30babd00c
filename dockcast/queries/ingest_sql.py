"""DuckDB SQL equivalents of the ingestion queries."""

from dockcast.operators.readings import READING_FIELDS
from dockcast.queries.common_sql import NAN_TO_NULL_TEMPLATE, render_per_column
from dockcast.schemas import POSITION_COLUMNS, STATUS_MEASURES, WEATHER_MEASURES
from dockcast.sources.feeds import STATION_INTEGER_FIELDS, WEATHER_FIELDS


def _json_number_sql(json: str, path: str) -> str:
    is_number = f"json_type({json}, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN json_extract({json}, {path})::DOUBLE END"


_READING_COLUMNS = f"station, timestamp, {render_per_column('{0}', READING_FIELDS)}"
_VALID_PAYLOAD = "CASE WHEN http_status = 200 AND json_valid(payload) THEN payload END"

STATION_ELEMENTS = f"""
WITH arrays AS (SELECT DISTINCT poll_id, json_extract({_VALID_PAYLOAD}, '$[*]') AS items FROM station_polls),
elements AS (SELECT poll_id, generate_subscripts(items, 1)::INTEGER AS element, unnest(items) AS item FROM arrays),
typed AS (
    SELECT poll_id, element, item ->> 'name' AS station, item ->> 'address' AS address, item ->> 'status' AS status,
           {render_per_column(_json_number_sql("item", "'$.{0}'") + "::BIGINT AS {0}", STATION_INTEGER_FIELDS)},
           {render_per_column(_json_number_sql("item", "'$.position.{0}'") + " AS position_{0}", ("lat", "lng"))}
    FROM elements)
SELECT poll_id, element, station, number, address, {render_per_column("{0}", READING_FIELDS)},
       make_timestamptz(last_update * 1000) AS updated_at,
       strftime(make_timestamp(last_update * 1000), '%Y-%m-%d %H:%M:%S') AS timestamp
FROM typed
"""

DEDUPED_FEED_READINGS = f"""
SELECT {_READING_COLUMNS} FROM ({STATION_ELEMENTS}) WHERE station IS NOT NULL AND last_update IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, timestamp ORDER BY poll_id, element) = 1
"""

ADDED_READINGS = f"""
SELECT * FROM ({DEDUPED_FEED_READINGS}) fresh
WHERE NOT EXISTS (
    SELECT 1 FROM status_readings stored
    WHERE stored.station = fresh.station AND floor(stored.last_update / 1000) = floor(fresh.last_update / 1000))
"""

_WEATHER_VALUES = ", ".join(
    _json_number_sql("body", f"'$.hourly.{field}[' || (element - 1) || ']'")
    + f" AS {measure}"
    for measure, field in WEATHER_FIELDS.items()
)
WEATHER_ENTRIES = rf"""
WITH answers AS (SELECT fetch_id, station, {_VALID_PAYLOAD} AS body, body ->> '$.hourly.time[*]' AS times FROM weather_polls),
entries AS (SELECT *, generate_subscripts(times, 1)::INTEGER AS element, unnest(times) AS time_text FROM answers)
SELECT fetch_id, element, station, time_text,
       CASE WHEN regexp_full_match(time_text, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d')
            THEN timezone('UTC', try_strptime(time_text, '%Y-%m-%dT%H:%M')) END AS timestamp,
       {_WEATHER_VALUES}
FROM entries
"""

DEDUPED_FEED_FORECASTS = f"""
SELECT station, timestamp, fetch_id, {render_per_column("{0}", WEATHER_MEASURES)}
FROM ({WEATHER_ENTRIES}) WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, timestamp ORDER BY fetch_id, element) = 1
"""

ADDED_FORECASTS = f"""
SELECT station, time_text AS timestamp, {render_per_column("{0}", WEATHER_MEASURES)} FROM ({WEATHER_ENTRIES}) fresh
WHERE time_text IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM weather_readings stored WHERE stored.station = fresh.station AND stored.timestamp = fresh.time_text)
QUALIFY row_number() OVER (PARTITION BY station, time_text ORDER BY fetch_id, element) = 1
"""

FEED_FIELD_USAGE = f"""
WITH elements AS (
    SELECT poll_id, unnest(items) AS item
    FROM (SELECT DISTINCT poll_id, json_extract({_VALID_PAYLOAD}, '$[*]') AS items FROM station_polls)),
objects AS (
    SELECT poll_id, '' AS prefix, item FROM elements
    UNION ALL SELECT poll_id, 'position_', json_extract(item, '$.position') FROM elements),
fields AS (SELECT *, unnest(json_keys(item)) AS name FROM objects)
SELECT prefix || name AS field, count(*) AS n_values, min(poll_id) AS first_poll_id FROM fields
WHERE field <> 'position' AND json_extract_string(item, '$."' || name || '"') IS NOT NULL GROUP BY field
"""

DAILY_FROZEN_HOURS = f"""
WITH days AS (SELECT DISTINCT poll_id, timezone('UTC', polled_at)::DATE AS stored_on FROM station_polls),
readings AS (
    SELECT * FROM ({STATION_ELEMENTS}) JOIN days USING (poll_id) WHERE station IS NOT NULL AND last_update IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station, timestamp ORDER BY stored_on, poll_id, element) = 1),
first_day AS (
    SELECT *, floor(last_update / 3600000) AS hour FROM readings
    QUALIFY stored_on = min(stored_on) OVER (PARTITION BY station, hour))
SELECT station, to_timestamp(hour * 3600) AS timestamp, stored_on, count(*) AS n_readings,
       {render_per_column("avg({0}) AS {0}", STATUS_MEASURES)}
FROM first_day GROUP BY station, hour, stored_on
"""

COMPACTED_READINGS = f"""
SELECT reading_id, station, last_update, bike_stands, available_bike_stands, available_bikes, status,
       {render_per_column(NAN_TO_NULL_TEMPLATE, POSITION_COLUMNS)}, count(*) OVER same_second AS copies
FROM status_readings WHERE last_update IS NOT NULL
WINDOW same_second AS (PARTITION BY station, floor(last_update / 1000))
QUALIFY reading_id = min(reading_id) OVER same_second
"""

FIRST_POSITIONS = f"""
SELECT station, reading_id, {render_per_column(NAN_TO_NULL_TEMPLATE, POSITION_COLUMNS)} FROM status_readings
QUALIFY reading_id = min(reading_id) OVER (PARTITION BY station)
"""
