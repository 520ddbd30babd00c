"""DuckDB SQL equivalents of the serving lookup queries."""

from dockcast.queries.common_sql import (
    HOURS,
    render_per_column,
    fold_name_sql,
    nan_to_null_sql,
)
from dockcast.schemas import MEASURES

LATEST_READINGS = """
SELECT station, reading_id, last_update, available_bike_stands, available_bikes, status
FROM status_readings WHERE last_update IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station ORDER BY last_update DESC, reading_id) = 1
"""

LIVE_STATUS_RESPONSES = f"""
WITH named AS (
    SELECT lower(station) AS lookup, arg_min(station, reading_id) AS station
    FROM status_readings WHERE last_update IS NOT NULL GROUP BY 1)
SELECT DISTINCT request_id, station IS NOT NULL AS found, station, available_bike_stands, available_bikes,
       last_update AS timestamp
FROM api_requests LEFT JOIN named ON lower(location) = lookup LEFT JOIN ({LATEST_READINGS}) USING (station)
WHERE route = 'live'
"""

HISTORY_RESPONSES = f"""
WITH newest AS (SELECT * FROM ({HOURS}) QUALIFY row_number() OVER (PARTITION BY station ORDER BY timestamp DESC) <= 12),
histories AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY timestamp) AS place FROM newest)
SELECT DISTINCT request_id, coalesce(place, 0)::INTEGER AS position, place IS NOT NULL AS found, timestamp,
       {render_per_column("{0}", MEASURES)}
FROM api_requests LEFT JOIN histories ON location = station WHERE route = 'history'
"""

_PARSE_CELL_TEMPLATE = r"""
CASE WHEN NOT well_formed THEN NULL WHEN coalesce(cells[{0}], '') = '' THEN 0
     WHEN regexp_full_match(cells[{0}], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(try_cast(cells[{0}] AS DOUBLE))
     THEN try_cast(cells[{0}] AS DOUBLE) END AS {1}"""
TYPED_REQUEST_ROWS = rf"""
WITH entries AS (
    SELECT request_id, generate_subscripts(data, 1)::INTEGER AS position, unnest(data) AS entry
    FROM (SELECT DISTINCT request_id, data FROM api_requests WHERE route = 'predict')),
trimmed AS (
    SELECT *, [trim(cell, ' ') FOR cell IN entry] AS cells, coalesce(len(entry) = 10, false) AS well_formed
    FROM entries)
SELECT request_id, position, well_formed,
       CASE WHEN well_formed AND regexp_full_match(cells[1], '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN timezone('UTC', try_strptime(cells[1], '%Y-%m-%d %H:%M:%S')) END AS timestamp,
       {", ".join(_PARSE_CELL_TEMPLATE.format(index, measure) for index, measure in enumerate(MEASURES, 2))}
FROM trimmed
"""

MAP_RESPONSES = f"""
SELECT request_id, entry_id IS NOT NULL AS found, entry_id,
       coalesce(nullif(name, ''), entries.location) AS display_name, {fold_name_sql("display_name")} AS lookup_name
FROM api_requests asked LEFT JOIN station_directory entries
  ON {nan_to_null_sql("asked.latitude")} = entries.latitude AND {nan_to_null_sql("asked.longitude")} = entries.longitude
WHERE route = 'map' QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY entry_id) = 1
"""

FOLDED_NAME_MATCHES = f"""
SELECT station, folded, count(*) OVER (PARTITION BY folded) AS n_sharing,
       (SELECT min(entry_id) FROM station_directory WHERE {fold_name_sql("location")} = folded) AS entry_id,
       folded IN (SELECT name FROM sequence_models) AS has_sequence_model
FROM (SELECT DISTINCT station, {fold_name_sql("station")} AS folded FROM status_readings)
"""
