"""DuckDB SQL equivalents of the validation and distribution distance queries."""

from dockcast.queries.common_sql import (
    BASELINE,
    HOURS,
    render_per_column,
    nan_to_null_sql,
)
from dockcast.schemas import MEASURES

_MEASURE_COLUMNS = render_per_column("{0}", MEASURES)


def _rule_results_sql(station_expr: str) -> str:
    return f"""
WITH counted AS (
    SELECT {station_expr} AS station, count(*) AS n, n - count(available_bikes) AS missing,
           count(*) FILTER (available_bikes NOT BETWEEN 0 AND 50) AS outside,
           list(available_bikes ORDER BY timestamp, hours.station)
               FILTER (available_bikes NOT BETWEEN 0 AND 50) AS offenders
    FROM ({HOURS}) hours GROUP BY 1),
results(station, expectation_type, column_name, success, element_count, missing_count, missing_percent,
        unexpected_count, unexpected_percent, unexpected_percent_total, partial_unexpected_list) AS (
    SELECT station, 'between', 'available_bikes', outside = 0, n, missing, 100 * missing / n, outside,
           100 * outside / nullif(n - missing, 0), 100 * outside / n, coalesce(offenders[:20], []) FROM counted
    UNION ALL SELECT station, 'not_null', 'available_bikes', missing = 0, n, NULL, NULL, missing,
           100 * missing / n, 100 * missing / n, NULL FROM counted
    UNION ALL SELECT station, 'column_exists', 'timestamp', true, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM counted)
SELECT *, bool_and(success) OVER suite AS suite_success, 100 * avg(success::INTEGER) OVER suite AS success_percent
FROM results WINDOW suite AS (PARTITION BY station)
"""


STATION_RULE_RESULTS = _rule_results_sql("hours.station")
POOLED_RULE_RESULTS = (
    f"""SELECT * EXCLUDE (station) FROM ({_rule_results_sql("'all'")})"""
)

STORED_SUITE_OUTCOMES = f"""
WITH cells AS (FROM ({HOURS}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_MEASURE_COLUMNS}))),
rules AS (SELECT *, column_name IN ({render_per_column("'{0}'", MEASURES)}) AS is_numeric FROM suite_rules),
broken AS (
    SELECT DISTINCT station, rule_id FROM cells JOIN rules USING (column_name)
    WHERE expectation_type = 'not_null' AND value IS NULL
       OR expectation_type = 'between' AND (value < {nan_to_null_sql("min_value")} OR value > {nan_to_null_sql("max_value")})),
outcomes AS (
    SELECT station, suite, rule_id, broken.station IS NULL AND CASE
        WHEN expectation_type = 'between' THEN is_numeric
        WHEN expectation_type IN ('column_exists', 'not_null')
            THEN is_numeric OR column_name IN ('station', 'timestamp')
        ELSE false END AS holds
    FROM (SELECT station, unnest((SELECT list(rule_id) FROM rules)) AS rule_id FROM station_hours GROUP BY station)
    JOIN rules USING (rule_id) LEFT JOIN broken USING (station, rule_id))
SELECT station, suite, count(*) AS evaluated, count(*) FILTER (holds) AS successful,
       evaluated - successful AS unsuccessful, 100 * successful / evaluated AS success_percent,
       unsuccessful = 0 AS success,
       coalesce(list(rule_id ORDER BY rule_id) FILTER (NOT holds), []) AS failed_rule_ids
FROM outcomes GROUP BY station, suite
"""


def _unpivot_measures_sql(source_sql: str) -> str:
    return f"SELECT station, column_name, value FROM ({source_sql}) UNPIVOT (value FOR column_name IN ({_MEASURE_COLUMNS}))"


def _distances_sql(baseline_sql: str, current_sql: str) -> str:
    return f"""
WITH sides AS (SELECT *, true AS old FROM ({baseline_sql}) UNION ALL SELECT *, false FROM ({current_sql})),
sizes AS (
    SELECT station, column_name, count(*) FILTER (old) AS n_baseline, count(*) FILTER (NOT old) AS n_current,
           greatest(0.001, stddev_pop(value) FILTER (old)) AS spread
    FROM sides GROUP BY ALL HAVING n_baseline > 0 AND n_current > 0),
shares AS (
    SELECT station, column_name, value,
           count(*) FILTER (old) / n_baseline AS p, count(*) FILTER (NOT old) / n_current AS q
    FROM sides JOIN sizes USING (station, column_name) GROUP BY station, column_name, value, n_baseline, n_current),
steps AS (
    SELECT *, abs(sum(p - q) OVER rising) * (lead(value) OVER rising - value) AS area,
           if(p > 0, p * ln(2 * p / (p + q)), 0) + if(q > 0, q * ln(2 * q / (p + q)), 0) AS divergence
    FROM shares WINDOW rising AS (PARTITION BY station, column_name ORDER BY value))
SELECT station, column_name, n_baseline, n_current, spread, count(*) AS n_distinct, coalesce(sum(area), 0) AS distance,
       sqrt(greatest(0, sum(divergence) / 2)) AS jensen_shannon
FROM steps JOIN sizes USING (station, column_name) GROUP BY ALL
"""


_STATION_DISTANCES = _distances_sql(
    _unpivot_measures_sql(BASELINE), _unpivot_measures_sql(HOURS)
)

WASSERSTEIN_DISTANCES = f"""
SELECT station, column_name, n_baseline, n_current, distance, distance / spread AS score, score >= 0.1 AS drifted
FROM ({_STATION_DISTANCES})
"""

JENSEN_SHANNON_DISTANCES = f"""
SELECT station, column_name, n_baseline, n_current, n_distinct, jensen_shannon AS score, score >= 0.1 AS drifted
FROM ({_STATION_DISTANCES})
"""

_MODEL_BASELINES = f"""
SELECT * FROM ({_unpivot_measures_sql(BASELINE)}) WHERE station <> 'merged_model'
UNION ALL SELECT 'merged_model', column_name, value FROM ({_unpivot_measures_sql(BASELINE)})
"""
_LOGGED_VALUES = """
SELECT * FROM (SELECT model_name, unnest(map_keys(features)), unnest(map_values(features)) AS value FROM prediction_log)
WHERE NOT isnan(value)
"""
LOGGED_FEATURE_DISTANCES = f"""
SELECT station AS model_name, column_name AS feature, n_baseline, n_current AS n_logged, distance / spread AS score,
       score >= 0.1 AS drifted
FROM ({_distances_sql(_MODEL_BASELINES, _LOGGED_VALUES)})
"""
