"""DuckDB SQL equivalents of the monitoring queries."""

from dockcast.queries.common_sql import (
    FEATURES,
    NAN_TO_NULL_TEMPLATE,
    render_per_column,
    nan_to_null_sql,
)

_PREDICTION_LOG = f"""
SELECT * REPLACE ({render_per_column(NAN_TO_NULL_TEMPLATE, ("predicted_value", "actual_value"))}),
       {nan_to_null_sql("actual_value - predicted_value")} AS miss
FROM prediction_log
"""

MODEL_ERRORS = f"""
SELECT model_name, count(*) AS n_predictions, count(miss) AS n_labelled, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
       sqrt(mse) AS rmse
FROM ({_PREDICTION_LOG}) GROUP BY model_name
"""

_EVALUATION_RUNS = f"""
SELECT model_name, 'Eval_' || model_name || '_2026-05-07' AS run_name, n_labelled AS n, mae, mse, rmse
FROM ({MODEL_ERRORS}) WHERE n_labelled > 0
"""
STATION_EVALUATION_RUNS = f"{_EVALUATION_RUNS} AND model_name <> 'merged_model'"
POOLED_EVALUATION_RUN = f"{_EVALUATION_RUNS} AND model_name = 'merged_model'"

MODEL_SCORES = f"""
SELECT model_name, count(*) AS n, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
       if(count(DISTINCT actual_value) = 1, (count(DISTINCT miss) = 1)::DOUBLE,
          1 - var_pop(miss) / var_pop(actual_value)) AS explained_variance,
       if(count(DISTINCT actual_value) = 1, bool_and(miss = 0)::DOUBLE, 1 - mse / var_pop(actual_value)) AS r2
FROM ({_PREDICTION_LOG}) WHERE miss IS NOT NULL GROUP BY model_name
"""

DAILY_ERRORS = f"""
SELECT DISTINCT model_name, day, count(*) OVER that_day AS n, avg(abs(miss)) OVER that_day AS mae,
       sqrt(avg(miss * miss) OVER that_day) AS rmse, count(*) OVER to_date AS total_n,
       avg(abs(miss)) OVER to_date AS total_mae, sqrt(avg(miss * miss) OVER to_date) AS total_rmse,
       max(model_version) OVER that_day AS newest_version
FROM (SELECT *, timezone('UTC', timestamp)::DATE AS day FROM ({_PREDICTION_LOG}) WHERE miss IS NOT NULL)
WINDOW that_day AS (PARTITION BY model_name, day), to_date AS (PARTITION BY model_name ORDER BY day)
"""

LABELLED_POOLED_PREDICTIONS = f"""
SELECT prediction_id, timestamp, model_version, {render_per_column(nan_to_null_sql("features['{0}']") + " AS {0}", FEATURES)},
       predicted_value, actual_value
FROM ({_PREDICTION_LOG}) WHERE model_name = 'merged_model' AND actual_value IS NOT NULL
"""

LATEST_PREDICTIONS = f"""
SELECT model_name, model_name <> 'merged_model' AS is_station_model, prediction_id, timestamp,
       predicted_value, actual_value, cardinality(features)::INTEGER AS n_features,
       row_number() OVER (ORDER BY timestamp DESC, prediction_id DESC) = 1 AS latest_overall
FROM ({_PREDICTION_LOG}) QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY timestamp DESC, prediction_id DESC) = 1
"""

STATION_MODEL_NAMES = (
    "SELECT DISTINCT model_name FROM prediction_log WHERE model_name <> 'merged_model'"
)
