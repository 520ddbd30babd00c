"""Run any job from the command line. Each job's options are derived from its function signature."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockcast.config import Config
from dockcast.operators.validation import Rule, read_suite
from dockcast.plans import (
    archive,
    datasets,
    forecasts,
    ingest,
    models,
    quality,
    refresh,
)
from dockcast.runtime import start_session
from dockcast.sources.tables import Table
from dockcast.streaming import closed_hours, feeds, hourly, monitoring, service
from dockcast.streaming import models as model_streams


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined query by name (e.g. serving.serve_live_status) and write the result to a table."""
    module, _, function = name.rpartition(".")
    return Table(spark, output).replace(
        resolve_name(f"dockcast.queries.{module}:{function}")(spark, data_dir)
    )


JOBS = (
    query,
    ingest.fetch_weather,
    ingest.ingest_station_feed,
    ingest.ingest_weather_feed,
    ingest.ingest_evolving_feed,
    ingest.ingest_complete_feed,
    ingest.collect_feeds,
    ingest.backfill_hourly_status,
    archive.import_raw_archive,
    datasets.preprocess,
    datasets.snapshot,
    datasets.merge_station_files,
    datasets.export_station_csv,
    datasets.split_dataset,
    datasets.split_dataset_approx,
    datasets.copy_table,
    datasets.compact_table,
    quality.validation_report,
    quality.drift_report,
    quality.run_gate,
    quality.run_suite_gates,
    quality.backfill_gates,
    models.standardize_features,
    models.train_models,
    models.promote_models,
    models.promote_unchecked,
    models.drain_registry,
    models.predict,
    models.monitor,
    forecasts.train_forecasters,
    forecasts.backtest_forecasters,
    forecasts.train_and_backtest,
    forecasts.start_forecaster_registry,
    forecasts.forecaster_cycle,
    forecasts.serve_forecasts,
    forecasts.evaluate_forecasts,
    refresh.refresh_datasets,
    refresh.model_cycle,
    refresh.full_refresh,
    feeds.stream_station_feed,
    feeds.stream_weather_feed,
    hourly.stream_hourly_status,
    hourly.stream_combine,
    hourly.stream_live_status,
    closed_hours.stream_closed_hours,
    model_streams.stream_scores,
    model_streams.stream_forecast_requests,
    model_streams.stream_rolling_forecasts,
    monitoring.stream_model_errors,
    monitoring.stream_label_forecasts,
    service.stream_feeds_to_forecasts,
)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _argparse_options(parameter: inspect.Parameter) -> dict:
    """Build the ``add_argument`` kwargs for a parameter from its annotation, or that annotation's first type arg."""
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    if parameter.default is parameter.empty:
        return {"type": arg_type, "required": True}
    options = {"default": parameter.default, "help": "default: %(default)s"}
    if arg_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if arg_type is Rule:
        return options | {"type": read_suite, "help": "JSON file with a list of rules"}
    if issubclass(arg_type, Config):
        return options | {
            "type": arg_type.from_file,
            "help": f"JSON file with fields of {arg_type.__name__}",
        }
    if typing.get_origin(parameter.annotation) is tuple:
        return options | {"type": arg_type, "nargs": "+"}
    return options | {
        "type": {date: date.fromisoformat, datetime: _instant}.get(arg_type, arg_type)
    }


def parse_args(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS
) -> tuple[Callable, dict]:
    """Parse the command line and return the selected job and its keyword arguments."""
    parser = argparse.ArgumentParser(prog="dockcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        name = job.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_options(parameter)
            )
    options = vars(parser.parse_args(argv))
    return options.pop("job"), options


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> int:
    """Run one job and return the exit code, which is 1 if a strict quality gate failed."""
    job, options = parse_args(argv, jobs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dockcast").setLevel(logging.INFO)
    try:
        result = job(start_session(f"dockcast {job.__name__}"), **options)
    except quality.QualityGateError as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    return 0
