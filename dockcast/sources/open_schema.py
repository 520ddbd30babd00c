"""Schema inference and evolution for the station feed, supporting any number of undeclared fields.

Each feed column stores its original field name in metadata, because JSON field names are case-sensitive and column
names are not. Only field names and types are collected to the driver, and per-row cost is linear in the field count.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    flatten,
    from_json,
    inline,
    isnotnull,
    lit,
    map_entries,
    posexplode,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from dockcast.functions import quoted
from dockcast.runtime import checkpoint
from dockcast.schemas import POSITION_COLUMNS
from dockcast.sources.feeds import STATION_INTEGER_FIELDS, extract_station_elements
from dockcast.sources.tables import COMMIT_COLUMN, DAY_COLUMN

# Fields that the feed parser reads with a declared type, excluding ``name``.
DECLARED_FIELDS = ("address", "status", *POSITION_COLUMNS, *STATION_INTEGER_FIELDS)

# Column types from narrowest to widest, mapped to the JSON types that each can store.
_COMPATIBLE_JSON_TYPES = {
    LongType(): {"integer"},
    DoubleType(): {"integer", "number"},
    BooleanType(): {"boolean"},
    StringType(): {"integer", "number", "boolean", "text", "nested"},
}
# Matches a JSON string (captured so it can be preserved) or whitespace outside of strings.
_JSON_WHITESPACE_PATTERN = r'("(?:[^"\\]++|\\.)*+")|\s+'


def _entries(json: Column, value_type: str = "string") -> Column:
    entries = map_entries(from_json(json, f"map<string, {value_type}>"))
    return coalesce(entries, array())


def _flatten_entry(entry: Column) -> Column:
    """Expand a ``position`` entry into its prefixed nested entries, and wrap any other entry in an array."""

    def add_prefix(nested_entry: Column) -> Column:
        return struct(
            concat(lit("position_"), nested_entry.key).alias("key"),
            nested_entry.value.alias("value"),
        )

    return when(
        entry.key == "position", transform(_entries(entry.value), add_prefix)
    ).otherwise(array(entry))


def _get_feed_columns(schema: StructType) -> list[StructField]:
    return [column for column in schema if "field" in column.metadata]


def _resolve_field_columns(
    json_types: dict[str, set[str]],
    existing_schema: StructType,
    reserved_names: Iterable[str],
) -> list[StructField]:
    """Return a column for each field, reusing its existing column if the type is compatible or creating a new one."""
    existing_columns = {
        (column.metadata["field"], column.dataType): column
        for column in _get_feed_columns(existing_schema)
    }
    used_names = {
        name.lower()
        for name in (
            *existing_schema.names,
            *reserved_names,
            COMMIT_COLUMN,
            DAY_COLUMN,
            "",
        )
    }

    def create_column(field: str, dtype: DataType) -> StructField:
        name = field
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        return StructField(name, dtype, metadata={"field": field})

    columns = []
    for field in sorted(json_types, key=lambda name: (name != name.lower(), name)):
        compatible_types = [
            dtype
            for dtype, supported in _COMPATIBLE_JSON_TYPES.items()
            if json_types[field] <= supported
        ]
        reusable_columns = [
            existing_columns[field, dtype]
            for dtype in compatible_types
            if (field, dtype) in existing_columns
        ]
        columns.append(
            reusable_columns[0]
            if reusable_columns
            else create_column(field, compatible_types[0])
        )
    return columns


def _pivot_entries(df: DataFrame, columns: Sequence[StructField]) -> DataFrame:
    """Pivot the string key-value pairs in ``entries`` into typed columns, keeping the last value of a duplicate key."""
    other_columns = df.drop("entries").columns
    if not columns:
        return df.select(*other_columns)

    # Round-trip through JSON: Spark's map lookup is a linear scan, but its JSON parser looks up struct fields by hash.
    def to_json_member(entry: Column) -> Column:
        return btrim(
            to_json(create_map(concat(lit("x"), F.hex(entry.key)), entry.value)),
            lit("{}"),
        )

    hex_keys = [
        f"x{column.metadata['field'].encode().hex().upper()}" for column in columns
    ]
    json = concat(
        lit("{"), concat_ws(",", transform("entries", to_json_member)), lit("}")
    )
    parsed = from_json(
        json, StructType([StructField(key, StringType()) for key in hex_keys])
    )
    typed_columns = [
        col(key).cast(c.dataType).alias(c.name, metadata=c.metadata)
        for key, c in zip(hex_keys, columns)
    ]
    return df.select(*other_columns, inline(array(parsed))).select(
        *other_columns, *typed_columns
    )


def flatten_all_fields(
    polls: DataFrame, existing_schema: StructType | None = None
) -> DataFrame:
    """Return one row per element with ``poll_id`` and a column per field, reusing names from ``existing_schema``.

    Values are kept as raw strings, so a field keeps its column even if its type changes.
    """
    entries = flatten(transform(_entries(col("json")), _flatten_entry)).alias("entries")
    raw_elements = polls.select(
        "poll_id", explode(extract_station_elements()).alias("json")
    )
    elements = checkpoint(raw_elements.select("poll_id", entries))
    json_types = {
        field: {"text"}
        for (field,) in elements.select(explode("entries.key")).distinct().collect()
    }
    return _pivot_entries(
        elements,
        _resolve_field_columns(
            json_types, existing_schema or StructType(), ["poll_id"]
        ),
    )


def _extract_undeclared_entries(json: Column) -> Column:
    """Return undeclared fields as ``key``, ``value`` (string or compact JSON) and ``kind`` (null for a null value)."""

    def build_typed_entry(entry: Column, variant_entry: Column) -> Column:
        variant_schema = schema_of_variant(variant_entry.value)
        is_nested = variant_schema.rlike("^(OBJECT|ARRAY)")
        json_type = when(variant_schema == "BIGINT", "integer").when(
            variant_schema.rlike("^(DECIMAL|DOUBLE)"), "number"
        )
        json_type = (
            json_type.when(variant_schema == "BOOLEAN", "boolean")
            .when(is_nested, "nested")
            .when(entry.value.isNotNull(), "text")
        )
        value = when(
            is_nested, regexp_replace(entry.value, _JSON_WHITESPACE_PATTERN, "$1")
        ).otherwise(entry.value)
        is_undeclared = ~entry.key.isin("name", "position", *DECLARED_FIELDS)
        return when(
            is_undeclared,
            struct(
                entry.key.alias("key"), value.alias("value"), json_type.alias("kind")
            ),
        )

    return array_compact(
        zip_with(_entries(json), _entries(json, "variant"), build_typed_entry)
    )


def with_undeclared_fields(
    readings: DataFrame, polls: DataFrame, existing_schema: StructType
) -> DataFrame:
    """Add a typed column to ``readings`` for each undeclared field in ``polls``, joined on ``poll_id`` and ``element``.

    The inferred type is bigint, double or boolean if all of the field's values fit it, otherwise string. If a field's
    column in ``existing_schema`` cannot store the new values, a second, wider column is added so no stored row changes.
    """
    join_keys = ["poll_id", "element"]
    raw_elements = polls.select("poll_id", posexplode(extract_station_elements()))
    # Use a generator to block predicate pushdown, which would duplicate the JSON parsing in the filter.
    entries = explode(array(_extract_undeclared_entries(col("col")))).alias("entries")
    undeclared_df = raw_elements.select(
        "poll_id", (col("pos") + 1).alias("element"), entries
    ).filter(size("entries") > 0)
    joined_df = checkpoint(readings.join(undeclared_df.distinct(), join_keys, "left"))
    type_rows = (
        joined_df.select(inline("entries"))
        .dropna(subset="kind")
        .groupBy("key")
        .agg(collect_set("kind"))
        .collect()
    )
    json_types = {field: set(observed_types) for field, observed_types in type_rows}
    return _pivot_entries(
        joined_df,
        _resolve_field_columns(
            json_types, existing_schema, [*joined_df.columns, "reading_id"]
        ),
    )


def summarize_field_usage(flattened_df: DataFrame) -> DataFrame:
    """Return each populated feed field with its non-null count and the first poll that had a value for it."""
    non_null_fields = array(
        *[
            when(isnotnull(quoted(c.name)), c.metadata["field"])
            for c in _get_feed_columns(flattened_df.schema)
        ]
    )
    occurrences = flattened_df.select(
        "poll_id", explode(non_null_fields.cast("array<string>")).alias("field")
    )
    return (
        occurrences.filter(col("field").isNotNull())
        .groupBy("field")
        .agg(count("*").alias("n_values"), F.min("poll_id").alias("first_poll_id"))
    )


def unpivot_field_values(readings: DataFrame) -> DataFrame:
    """Unpivot readings to one row per non-null feed field, with its original name, column type and value."""

    def build_field_struct(column: StructField) -> Column:
        value = col(quoted(column.name))
        is_number = isinstance(column.dataType, (LongType, DoubleType))
        return struct(
            lit(column.metadata.get("field", column.name)).alias("field"),
            lit(column.dataType.simpleString()).alias("field_type"),
            (value if is_number else lit(None)).cast("double").alias("number_value"),
            (lit(None) if is_number else value).cast("string").alias("text_value"),
        )

    columns = [
        column
        for column in readings.schema
        if column.name in DECLARED_FIELDS or "field" in column.metadata
    ]
    unpivoted = readings.select(
        "station", "timestamp", inline(array(*map(build_field_struct, columns)))
    )
    return unpivoted.filter(
        col("number_value").isNotNull() | col("text_value").isNotNull()
    )
