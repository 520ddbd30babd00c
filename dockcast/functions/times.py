"""Timestamp arithmetic, parsing and formatting in UTC, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    convert_timezone,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    raise_error,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    try_multiply,
    unix_seconds,
    when,
)

from dockcast.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

MINUTE_FORMAT = "yyyy-MM-ddTHH:mm"
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Maps each format to its validation regex and the suffix that makes it a full UTC timestamp.
_FORMATS = {
    MINUTE_FORMAT: (r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z", ":00Z"),
    SECOND_FORMAT: (r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z", "Z"),
}


def from_epoch_ms(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null on overflow."""
    return timestamp_micros(try_multiply(as_column(millis).cast("bigint"), lit(1000)))


def floor_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def utc_day(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    return (
        pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def format_time(
    timestamp: ColumnOrName, zone: str = "UTC", iso: bool = False
) -> Column:
    """Format as local time in ``zone``, using ``yyyy-MM-dd HH:mm:ss`` or ISO 8601, floored to the second."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    local_time = timestamp_add("SECOND", unix_seconds(timestamp), epoch)
    if zone != "UTC":
        local_time = convert_timezone(lit("UTC"), lit(zone), local_time)
    text = local_time.cast("string")
    return translate(text, " ", "T") if iso else text


def parse_time(
    text: ColumnOrName,
    formats: Sequence[str] = (MINUTE_FORMAT, SECOND_FORMAT),
    strict: bool = False,
) -> Column:
    """Parse a UTC timestamp that exactly matches one of ``formats``. Invalid input is null, or raises if ``strict``."""
    text = as_column(text)
    specs = [_FORMATS[name] for name in formats]
    utc_text = coalesce(
        *[when(text.rlike(regex), concat(text, lit(suffix))) for regex, suffix in specs]
    )
    parsed = utc_text.try_cast("timestamp")
    if not strict:
        return parsed
    return coalesce(parsed, raise_error(format_string("unreadable time: %s", text)))


def horizon_hours(hour: ColumnOrName, steps: int = 7) -> Column:
    """Return the hour of day for each of the next ``steps`` forecast steps."""
    hour = as_column(hour)
    return array(
        *[pmod(hour + step, lit(24)).cast("int") for step in range(1, steps + 1)]
    )
