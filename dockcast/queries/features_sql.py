"""DuckDB reference SQL for the split, window and scaling queries."""

from dockcast.config import ForecasterConfig
from dockcast.queries.common_sql import (
    FEATURES,
    HOURS,
    POOLED_SPLIT,
    STATION_SPLIT,
    render_per_column,
)

_INPUT_VECTOR = f"[{render_per_column('{0}', ForecasterConfig().features)}]"

STATION_POSITIONS_AND_SPLIT = f"""
SELECT station, timestamp, row_number() OVER (PARTITION BY station ORDER BY timestamp) AS position, split
FROM ({STATION_SPLIT})
"""

POOLED_POSITIONS_AND_SPLIT = f"""
SELECT station, timestamp, row_number() OVER (ORDER BY timestamp, station) AS position, split FROM ({POOLED_SPLIT})
"""

OLDEST_AS_TEST = """
SELECT station, timestamp,
       CASE WHEN row_number() OVER (PARTITION BY station ORDER BY timestamp)
                 <= greatest(1, count(*) OVER (PARTITION BY station) // 10) THEN 'test' ELSE 'train' END AS split
FROM station_hours
"""

FOLDS = """
SELECT station, timestamp, ntile(3) OVER (PARTITION BY station ORDER BY timestamp)::INTEGER AS station_fold,
       ntile(3) OVER (ORDER BY timestamp, station)::INTEGER AS pooled_fold
FROM station_hours
"""

LONG_SERIES = f"SELECT *, count(*) OVER (PARTITION BY station) AS n_rows FROM ({HOURS}) QUALIFY n_rows >= 18"

SEQUENCE_SAMPLES = f"""
WITH samples AS (
    SELECT station, timestamp,
           list({_INPUT_VECTOR}) OVER (in_time ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS x,
           list(available_bike_stands) OVER (in_time ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS y
    FROM ({HOURS}) WINDOW in_time AS (PARTITION BY station ORDER BY timestamp) QUALIFY len(x) = 12 AND len(y) = 7)
SELECT *, CASE WHEN row_number() OVER (PARTITION BY station ORDER BY timestamp)
                    <= 4 * count(*) OVER (PARTITION BY station) // 5 THEN 'train' ELSE 'validation' END AS subset
FROM samples
"""

LATEST_WINDOWS = f"""
SELECT station, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       list({_INPUT_VECTOR} ORDER BY timestamp) AS x
FROM (SELECT * FROM ({HOURS}) QUALIFY row_number() OVER (PARTITION BY station ORDER BY timestamp DESC) <= 12)
GROUP BY station HAVING count(*) = 12
"""

_TRAIN_MEAN_TEMPLATE = (
    "avg({0}) FILTER (split = 'train') OVER (PARTITION BY station) AS mean_{0}"
)
IMPUTED_FEATURES = f"""
SELECT station, timestamp, split, {render_per_column("coalesce(hours.{0}, mean_{0}) AS {0}", FEATURES)}, available_bikes,
       {render_per_column("(hours.{0} IS NULL AND mean_{0} IS NOT NULL)::INTEGER", FEATURES, " + ")} AS n_filled
FROM (SELECT *, {render_per_column(_TRAIN_MEAN_TEMPLATE, FEATURES)} FROM ({STATION_SPLIT})) hours
"""


def _standardize_sql(split_query: str, group_key: str) -> str:
    mean_template = (
        "CASE WHEN min({0}) = max({0}) THEN min({0}) ELSE favg({0}) END AS mean_{0}"
    )
    scale_template = "CASE WHEN min({0}) = max({0}) THEN 1 ELSE stddev_pop(coalesce({0}, mean_{0})) END AS scale_{0}"
    return f"""
WITH hours AS (SELECT *, {group_key} AS series FROM ({split_query})),
train AS (SELECT * FROM hours WHERE split = 'train'),
means AS (SELECT series, {render_per_column(mean_template, FEATURES)} FROM train GROUP BY series),
scales AS (SELECT series, {render_per_column(scale_template, FEATURES)} FROM train JOIN means USING (series) GROUP BY series)
SELECT station, timestamp, split, {render_per_column("coalesce(({0} - mean_{0}) / scale_{0}, 0) AS {0}", FEATURES)}
FROM hours LEFT JOIN means USING (series) LEFT JOIN scales USING (series)
"""


STANDARDIZED_BY_STATION = _standardize_sql(STATION_SPLIT, "station")
STANDARDIZED_POOLED = _standardize_sql(POOLED_SPLIT, "'all'")
