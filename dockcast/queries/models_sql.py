"""DuckDB SQL equivalents of the model registry and scoring queries."""

from dockcast.queries.common_sql import (
    HOURS,
    POOLED_SPLIT,
    STATION_SPLIT,
    prediction_sql,
)

LATEST_VERSIONS = """
SELECT name, stage, version, run_id FROM model_versions QUALIFY version = max(version) OVER (PARTITION BY name, stage)
"""

_LATEST_MODELS = """
SELECT *, coalesce(
    len(means) = 8 AND len(scales) = 8 AND len(w1) = len(b1) AND len(w1) = len(w2) AND NOT list_contains(scales, 0)
    AND len([unit FOR unit IN w1 IF len(unit) = 8]) = len(w1)
    AND len([v FOR v IN means || scales || flatten(w1) || b1 || w2 || [b2] IF v IS NULL OR isnan(v)]) = 0,
    false) AS loads
FROM model_versions QUALIFY version = max(version) OVER (PARTITION BY name, stage)
"""
_PRODUCTION_MODELS = f"SELECT * FROM ({_LATEST_MODELS}) WHERE stage = 'Production'"

_ALL_HOURS = f"SELECT *, station AS name FROM ({HOURS})"
_STATION_TEST = f"SELECT *, station AS name FROM ({STATION_SPLIT}) WHERE split = 'test'"
_POOLED_TEST = (
    f"SELECT *, 'merged_model' AS name FROM ({POOLED_SPLIT}) WHERE split = 'test'"
)


def _predictions_sql(input_sql: str) -> str:
    return f"""
SELECT station, timestamp, name AS model_name, version AS model_version,
       {prediction_sql("model", "hours")} AS predicted_value, available_bikes AS actual_value
FROM ({input_sql}) hours JOIN ({_PRODUCTION_MODELS}) model USING (name) WHERE loads
"""


def _decisions_sql(test_sql: str, name_filter: str) -> str:
    metrics = ", ".join(
        f"if(decision IN ('first', 'promoted', 'rejected'), {role}.{metric}, NULL) AS {role}_{metric}"
        for role in ("candidate", "production")
        for metric in ("mae", "mse", "evs")
    )
    return f"""
WITH models AS ({_LATEST_MODELS}),
errors AS (
    SELECT name, stage, available_bikes AS actual, available_bikes - {prediction_sql("models", "hours")} AS miss
    FROM ({test_sql}) hours JOIN models USING (name) WHERE available_bikes IS NOT NULL),
scores AS (
    SELECT name, stage, version, loads, count(actual) AS n, avg(abs(miss)) AS mae,
           avg(miss * miss ORDER BY miss) AS mse,
           CASE WHEN min(actual) = max(actual) THEN (min(miss) = max(miss))::DOUBLE
                ELSE 1 - var_pop(miss ORDER BY miss) / var_pop(actual ORDER BY actual) END AS evs
    FROM models LEFT JOIN errors USING (name, stage) GROUP BY ALL),
contests AS (
    SELECT name, any_value(scores) FILTER (stage = 'None') AS candidate,
           any_value(scores) FILTER (stage = 'Production') AS production
    FROM scores WHERE {name_filter} GROUP BY name),
decided AS (
    SELECT *, CASE WHEN candidate.version IS NULL THEN 'no_candidate'
                   WHEN candidate.n = 0 THEN 'no_test_rows'
                   WHEN NOT candidate.loads OR NOT production.loads THEN 'load_failed'
                   WHEN production.version IS NULL THEN 'first'
                   WHEN candidate.mse < production.mse AND candidate.evs > production.evs THEN 'promoted'
                   ELSE 'rejected' END AS decision
    FROM contests)
SELECT name, candidate.version AS candidate_version, production.version AS production_version, {metrics}, decision,
       CASE WHEN decision IN ('first', 'promoted') THEN 'Production' WHEN decision = 'rejected' THEN 'Archived'
            ELSE candidate.stage END AS candidate_stage,
       if(decision = 'promoted', 'Archived', production.stage) AS production_stage
FROM decided
"""


STATION_PREDICTIONS = _predictions_sql(_STATION_TEST)
POOLED_PREDICTIONS = _predictions_sql(_POOLED_TEST)
ALL_HOURS_SCORED = (
    f"SELECT * EXCLUDE (model_name) FROM ({_predictions_sql(_ALL_HOURS)})"
)
STATION_DECISIONS = _decisions_sql(_STATION_TEST, "name <> 'merged_model'")
POOLED_DECISION = _decisions_sql(_POOLED_TEST, "name = 'merged_model'")

UNCHECKED_STAGES = """
WITH versions AS (
    SELECT *, max(version) FILTER (stage = 'None') OVER same_name AS candidate,
           max(version) FILTER (stage = 'Production') OVER same_name AS production
    FROM model_versions WINDOW same_name AS (PARTITION BY name))
SELECT name, version, stage AS old_stage, if(version = candidate, 'Production', stage) AS stage_keeping,
       if(version = production AND candidate IS NOT NULL, 'Archived', stage_keeping) AS stage_archiving
FROM versions
"""

STATION_POOLED_COMPARISON = f"""
WITH errors AS (
    SELECT station, available_bikes - {prediction_sql("own", "hours")} AS own_miss,
           available_bikes - {prediction_sql("pooled", "hours")} AS pooled_miss
    FROM ({_STATION_TEST}) hours LEFT JOIN ({_PRODUCTION_MODELS}) own USING (name)
    LEFT JOIN ({_PRODUCTION_MODELS}) pooled ON pooled.name = 'merged_model' WHERE available_bikes IS NOT NULL)
SELECT station, count(*) AS n_test, avg(abs(own_miss)) AS station_mae, avg(own_miss ** 2) AS station_mse,
       avg(abs(pooled_miss)) AS pooled_mae, avg(pooled_miss ** 2) AS pooled_mse,
       CASE WHEN station_mse < coalesce(pooled_mse, 'Infinity') THEN 'station'
            WHEN pooled_mse IS NOT NULL THEN 'pooled' END AS better
FROM errors GROUP BY station
"""
