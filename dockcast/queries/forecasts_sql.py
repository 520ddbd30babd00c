"""DuckDB reference SQL for the forecaster queries that can be expressed in SQL."""

from dockcast.queries.common_sql import render_per_column

_MEAN_TEMPLATE = "CASE WHEN list_count({0}) = len({0}) AND NOT isnan(list_avg({0})) THEN list_avg({0}) END AS mean_{0}"

MEAN_LOSSES = f"""
SELECT name, coalesce(len(loss), 0)::INTEGER AS epochs, {render_per_column(_MEAN_TEMPLATE, ("loss", "val_loss"))} FROM sequence_models
"""
