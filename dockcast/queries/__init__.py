"""Predefined queries over a folder of the service's tables, each ``(spark, data_dir) -> DataFrame``.

The folder is treated as read-only. A query that runs a job first copies the tables that the job would modify
to Spark's shared checkpoint folder, which makes the query a dry run of that job. Where a result can be
expressed in SQL, the matching ``*_sql`` module provides an independent DuckDB reference query.
"""

from functools import partial

from pyspark.sql import SparkSession

from dockcast.plans.datasets import copy_table
from dockcast.runtime import run_concurrently, new_scratch_path
from dockcast.sources.tables import load

RUN_ID = "dry-run"
COPIED = "copied"


def working_copy(
    spark: SparkSession, data_dir: str, name: str, path: str | None = None
) -> str:
    """Copy a service table to ``path``, or to a new scratch folder by default, and return the path of the copy."""
    table_path = path or new_scratch_path(spark)
    copy_table(spark, load(spark, data_dir, name), table_path, COPIED)
    return table_path


def create_working_copies(
    spark: SparkSession, data_dir: str, names_by_path: dict[str, str]
) -> None:
    """Copy service tables concurrently, given a mapping from destination path to table name."""
    run_concurrently(
        spark,
        *[
            partial(working_copy, spark, data_dir, name, path)
            for path, name in names_by_path.items()
        ]
    )
