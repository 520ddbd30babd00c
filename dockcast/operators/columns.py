"""Column projections that conform a DataFrame to the schema expected downstream."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode
from pyspark.sql.types import DoubleType, NumericType

from dockcast.functions.numeric import present
from dockcast.schemas import STATION_TIME_KEYS


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` that lists all missing columns."""
    available = set(df.columns)
    if missing := [column for column in columns if column not in available]:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def nan_to_null(df: DataFrame) -> DataFrame:
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns({column: present(column) for column in double_columns})


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Replace a struct column with one ``<column>_<field>`` column per field."""
    fields = df.schema[column].dataType.names
    return df.withColumns(
        {f"{column}_{field}": col(column)[field] for field in fields}
    ).drop(column)


def conform_columns(
    df: DataFrame,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
    select: Sequence[str] = ("*",),
) -> DataFrame:
    """Drop and rename columns if they exist, then select columns in the given order."""
    return df.drop(*drop).withColumnsRenamed(dict(rename or {})).select(*select)


def select_features(
    df: DataFrame,
    features: Sequence[str],
    target: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, then the features and target cast to double with NaN replaced by null."""
    value_columns = dict.fromkeys([*features, target] if target else features)
    require_columns(df, [*keep, *value_columns])
    return df.select(
        *keep, *[present(column).alias(column) for column in value_columns]
    )


def select_labelled_rows(
    hourly_df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Select the station and time keys, features and target for hourly rows with a non-null target."""
    return select_features(hourly_df, features, target, STATION_TIME_KEYS).filter(
        col(target).isNotNull()
    )


def get_numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def unpivot_numeric_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns to ``column_name`` and ``value``, dropping only the null or NaN cells of each row."""
    columns = get_numeric_columns(df, exclude=keys)
    # Unlike unpivot, posexplode preserves the existing partitioning by key.
    exploded = df.select(
        *keys, posexplode(array(*map(present, columns))).alias("index", "value")
    )
    column_name = lit(columns)[col("index")].alias("column_name")
    return exploded.filter(col("value").isNotNull()).select(*keys, column_name, "value")
