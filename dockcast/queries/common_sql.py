"""DuckDB SQL fragments shared by the reference queries."""

from collections.abc import Iterable

from dockcast.config import RegressorConfig
from dockcast.schemas import MEASURES

FEATURES = RegressorConfig().features


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, substituting its name for ``{0}``, and join the results."""
    return separator.join(template.format(column) for column in columns)


def nan_to_null_sql(expression: str) -> str:
    # Parquet statistics exclude NaN, so DuckDB may wrongly infer that isnan() is always false.
    return f"if(({expression})::VARCHAR LIKE '%nan', NULL, {expression})"


def fold_name_sql(name: str) -> str:
    return f"translate({name}, 'ščžŠČŽ', 'sczSCZ')"


def prediction_sql(model_alias: str, row_alias: str) -> str:
    """Build the SQL expression that scores the hourly row ``row_alias`` with the registry row ``model_alias``."""
    weighted_inputs = " + ".join(
        f"{model_alias}.w1[j][{i}] * coalesce(({row_alias}.{feature} - {model_alias}.means[{i}]) / {model_alias}.scales[{i}], 0)"
        for i, feature in enumerate(FEATURES, 1)
    )
    weighted_activations = f"[{model_alias}.w2[j] * greatest(0, {model_alias}.b1[j] + {weighted_inputs}) FOR j IN range(1, len({model_alias}.b1) + 1)]"
    return f"CASE WHEN {model_alias}.loads THEN {model_alias}.b2 + coalesce(list_sum({weighted_activations}), 0) END"


NAN_TO_NULL_TEMPLATE = nan_to_null_sql("{0}") + " AS {0}"

HOURS = f"SELECT station, timestamp, {render_per_column(NAN_TO_NULL_TEMPLATE, MEASURES)} FROM station_hours"
BASELINE = f"SELECT station, timestamp, {render_per_column(NAN_TO_NULL_TEMPLATE, MEASURES)} FROM baseline_hours"

STATION_SPLIT_LABEL = """
CASE WHEN row_number() OVER (PARTITION BY station ORDER BY timestamp DESC)
          <= greatest(1, count(*) OVER (PARTITION BY station) // 10) THEN 'test' ELSE 'train' END"""
POOLED_SPLIT_LABEL = """
CASE WHEN row_number() OVER (ORDER BY timestamp DESC, station DESC)
          <= greatest(1, count(*) OVER () // 10) THEN 'test' ELSE 'train' END"""

STATION_SPLIT = f"SELECT *, {STATION_SPLIT_LABEL} AS split FROM ({HOURS})"
POOLED_SPLIT = f"SELECT *, {POOLED_SPLIT_LABEL} AS split FROM ({HOURS})"
