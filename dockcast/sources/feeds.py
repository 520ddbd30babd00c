"""Parse station feed and weather feed payloads into typed rows.

Both parsers are stateless projections and work on batch and streaming DataFrames. Each payload is parsed in one
pass with its declared schema. Only on a schema mismatch is it reparsed value by value, so that an unexpected
string nulls that value rather than its whole array. A bad response never raises: it produces no rows or, with
``keep_failed``, a single row with the failure reason in ``problem``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    format_string,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    rint,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)

from dockcast.functions.numeric import finite_or_null
from dockcast.functions.text import is_json
from dockcast.functions.times import (
    MINUTE_FORMAT,
    format_time,
    from_epoch_ms,
    parse_time,
)
from dockcast.operators.columns import conform_columns, flatten_struct

# Integer fields are declared as doubles so that both 5 and 5.0 parse.
STATION_INTEGER_FIELDS = (
    "number",
    "last_update",
    "bike_stands",
    "available_bike_stands",
    "available_bikes",
)
STATION_ELEMENT_SCHEMA = (
    "struct<name: string, address: string, status: string, position: struct<lat: double, lng: double>, "
    f"{', '.join(f'{field}: double' for field in STATION_INTEGER_FIELDS)}>"
)

# Maps each measure to its field name in the weather feed.
WEATHER_FIELDS = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "dew_point": "dew_point_2m",
    "apparent_temperature": "apparent_temperature",
    "precipitation": "precipitation",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def _build_weather_schema(element_type: str) -> str:
    measures = ", ".join(
        f"{field}: array<{element_type}>" for field in WEATHER_FIELDS.values()
    )
    return f"struct<hourly: struct<time: array<string>, {measures}>>"


def _successful_payload() -> Column:
    return when(col("http_status") == 200, col("payload"))


def _parse_valid_json(schema: str) -> Column:
    return from_json(
        when(is_json(_successful_payload()), col("payload")),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _parse_payload(responses: DataFrame, schema: str, fallback: Column) -> DataFrame:
    """Replace ``payload`` with ``body``, parsed with ``schema``, or with ``fallback`` on a schema mismatch."""
    # The trailing sentinel field is only parsed if the payload is exactly one JSON value.
    wrapped_json = concat(lit('{"body":'), _successful_payload(), lit(',"whole":true}'))
    parsed = from_json(
        wrapped_json,
        f"body {schema}, whole boolean, misfit string",
        _STRICT_JSON_OPTIONS,
    )
    body = when(col("whole") & col("misfit").isNull(), col("body")).otherwise(fallback)
    # Use a generator to block predicate pushdown, which would duplicate the JSON parsing in downstream filters.
    parsed_df = responses.select("*", inline(array(parsed)))
    return parsed_df.withColumn("body", body).drop("payload", "whole", "misfit")


def _classify_failure(entries: Column) -> Column:
    status = col("http_status")
    return (
        when(status.isNull(), "timeout")
        .when(status != 200, format_string("http_%d", status))
        .when(entries.isNull(), "unreadable")
        .when(size(entries) == 0, "empty")
    )


def _explode_entries(
    responses: DataFrame, entries: Column, output_column: str, keep_failed: bool
) -> DataFrame:
    """Explode ``entries`` into one row each, with the 1-based position in ``element``."""
    if keep_failed:
        responses = responses.withColumn("problem", _classify_failure(entries))
    explode = posexplode_outer if keep_failed else posexplode
    return responses.select(
        "*", explode(entries).alias("element", output_column)
    ).withColumn("element", col("element") + 1)


def _cast_whole_number(value: Column) -> Column:
    return when(value == rint(value), value.try_cast("bigint"))


def _variant_to_double(variant: Column) -> Column:
    return when(
        ~schema_of_variant(variant).isin("STRING", "BOOLEAN"),
        variant.try_cast("double"),
    )


def _cast_weather_body(body: Column) -> Column:
    measures = [
        transform(body.hourly[field], _variant_to_double).alias(field)
        for field in WEATHER_FIELDS.values()
    ]
    return struct(struct(body.hourly.time.alias("time"), *measures).alias("hourly"))


def extract_station_elements() -> Column:
    """Return the elements of a poll's JSON array as strings, or null if the poll failed or is not a JSON array."""
    return _parse_valid_json("array<string>")


def parse_station_feed(polls: DataFrame, keep_failed: bool = False) -> DataFrame:
    """Parse each poll into one typed row per array element, keeping the poll's other columns."""
    fallback = transform(
        extract_station_elements(), lambda text: from_json(text, STATION_ELEMENT_SCHEMA)
    )
    parsed = _parse_payload(polls, f"array<{STATION_ELEMENT_SCHEMA}>", fallback)
    elements = _explode_entries(parsed, col("body"), "fields", keep_failed)
    flattened = flatten_struct(elements.select("*", "fields.*"), "position")
    typed = conform_columns(
        flattened, drop=["body", "fields"], rename={"name": "station"}
    ).withColumns(
        {field: _cast_whole_number(col(field)) for field in STATION_INTEGER_FIELDS}
        | {
            field: finite_or_null(col(field))
            for field in ("position_lat", "position_lng")
        }
    )
    updated_at = from_epoch_ms("last_update")
    return typed.withColumns(
        {"updated_at": updated_at, "timestamp": format_time(updated_at)}
    )


def parse_weather_feed(responses: DataFrame, keep_failed: bool = False) -> DataFrame:
    """Parse each response into one row per ``hourly.time`` entry. Missing or short measure arrays produce nulls."""
    fallback = transform(
        array(_parse_valid_json(_build_weather_schema("variant"))), _cast_weather_body
    )[0]
    parsed = _parse_payload(responses, _build_weather_schema("double"), fallback)
    entries = _explode_entries(
        parsed, col("body.hourly.time"), "time_text", keep_failed
    )
    measures = {
        measure: finite_or_null(get(f"body.hourly.{field}", col("element") - 1))
        for measure, field in WEATHER_FIELDS.items()
    }
    return entries.withColumns(
        {"timestamp": parse_time("time_text", [MINUTE_FORMAT]), **measures}
    ).drop("body")
