"""Fetch one payload per row of a request table on the executors, with retries."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from dockcast.functions import ColumnOrName
from dockcast.runtime import checkpoint
from dockcast.sources.feeds import WEATHER_FIELDS

# (request row, 1-based attempt number, timeout in seconds) -> (HTTP status, body). May raise.
Provider = Callable[[dict, int, float], tuple[int, str | None]]

_FETCH_RESULT_SCHEMA = pa.schema(
    {
        "attempts": pa.int32(),
        "succeeded": pa.bool_(),
        "http_status": pa.int32(),
        "payload": pa.string(),
        "error": pa.string(),
    }
)
# Limits how many payloads a task holds in memory at once.
_REQUESTS_PER_BATCH = 256


def build_weather_query(
    latitude: ColumnOrName, longitude: ColumnOrName, days: int = 1
) -> Column:
    """Build the query string that requests hourly values of the five weather measures at a location."""
    hourly_fields = ",".join(WEATHER_FIELDS.values())
    return format_string(
        f"latitude=%s&longitude=%s&hourly={hourly_fields}&forecast_days={days}",
        latitude,
        longitude,
    )


def make_http_provider(url: str) -> Provider:
    """Return a provider that sends a GET request to ``url``, using the row's ``query`` column as the query string."""

    def get(request: dict, attempt: int, timeout: float) -> tuple[int, str | None]:
        separator = "&" if "?" in url else "?"
        try:
            with urllib.request.urlopen(
                url + separator + request["query"], timeout=timeout
            ) as response:
                return response.status, response.read().decode()
        except urllib.error.HTTPError as exc:
            return exc.code, None

    return get


def fetch_payloads(
    requests: DataFrame,
    provider: Provider,
    max_attempts: int = 3,
    timeout: float = 10.0,
    retry_delay: float = 2.0,
    max_concurrent: int = 8,
) -> DataFrame:
    """Execute each request and add ``attempts``, ``succeeded``, ``http_status``, ``payload`` and ``error`` columns.

    A request is attempted until it returns status 200, at most ``max_attempts`` times, and its failure does not
    affect other requests. Each of the ``max_concurrent`` tasks makes one call at a time. The result is
    checkpointed, so reusing it does not call the provider again.
    """
    if max_attempts < 1:
        raise ValueError("tries must be at least 1")

    def fetch_with_retries(request: dict) -> dict:
        for attempt in range(1, max_attempts + 1):
            if attempt > 1:
                time.sleep(retry_delay)
            try:
                status, body = provider(request, attempt, timeout)
                error = f"http_{status}"
            except Exception as exc:
                status, error = None, type(exc).__name__
            if status == 200:
                return {
                    "attempts": attempt,
                    "succeeded": True,
                    "http_status": status,
                    "payload": body,
                }
        return {
            "attempts": max_attempts,
            "succeeded": False,
            "http_status": status,
            "error": error,
        }

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                request_batch = batch.slice(start, _REQUESTS_PER_BATCH)
                response_batch = pa.RecordBatch.from_pylist(
                    list(map(fetch_with_retries, request_batch.to_pylist())),
                    _FETCH_RESULT_SCHEMA,
                )
                yield pa.record_batch(
                    request_batch.columns + response_batch.columns,
                    request_batch.schema.names + _FETCH_RESULT_SCHEMA.names,
                )

    schema = StructType([*requests.schema, *from_arrow_schema(_FETCH_RESULT_SCHEMA)])
    return checkpoint(
        requests.repartition(max_concurrent).mapInArrow(fetch_partition, schema)
    )
