"""Import an archive of per-station CSV files into the raw tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from dockcast.functions import quoted
from dockcast.functions.numeric import present
from dockcast.operators.merging import union_tables
from dockcast.plans.datasets import report_unreadable_input
from dockcast.runtime import broadcast_if_small, run_concurrently
from dockcast.schemas import STATUS_READINGS_SCHEMA, WEATHER_READINGS_SCHEMA
from dockcast.sources.station_csv import read_station_files
from dockcast.sources.tables import Table


def _with_sequential_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Assign 1-based IDs in file and record order. Record numbers are consecutive, so per-file counts avoid a sort."""
    file_stats_df = df.groupBy("file_name").agg(
        count("*").alias("n_records"), F.max("record").alias("last_record")
    )
    offset = F.sum("n_records").over(Window.orderBy("file_name")) - col("last_record")
    joined_df = df.join(
        broadcast_if_small(file_stats_df.select("file_name", offset.alias(id_column))),
        "file_name",
    )
    return joined_df.selectExpr(
        f"{id_column} + record AS {id_column}", *map(quoted, df.columns)
    )


def _import_folder(
    folder: str, table: Table, raw_schema: str, by_day: str, reports: str
) -> DataFrame:
    id_field, _, *fields = StructType.fromDDL(raw_schema)
    csv_schema = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in fields
    )
    files = read_station_files(
        table.spark,
        folder,
        csv_schema,
        all_columns=True,
        reserved=[id_field.name, "fetch_id"],
    )
    report_unreadable_input(files, f"{reports}_skipped", f"{reports}_damaged")

    df = files.rows.withColumns(
        {name: present(name) for name, dtype in files.rows.dtypes if dtype == "double"}
    )
    if table.exists() and "record" in (stored_df := table.read()).columns:
        # A file's records are written together and in order, so the last stored record is its high-water mark.
        high_water_marks_df = stored_df.groupBy("file_name").agg(
            F.max("record").alias("last_record")
        )
        is_imported = (df["file_name"] == high_water_marks_df["file_name"]) & (
            df["record"] <= high_water_marks_df["last_record"]
        )
        df = df.join(high_water_marks_df, is_imported, "left_anti")
    return table.append_numbered(
        _with_sequential_ids(df, id_field.name),
        id_field.name,
        has_ids=True,
        by_day=by_day,
    )


def import_raw_archive(
    spark: SparkSession,
    status_files: str,
    weather_files: str,
    status: str,
    weather: str,
    reports: str,
) -> DataFrame:
    """Append two folders of ``<station>.csv`` files to the raw status and weather tables, one row per record.

    Nothing is merged or dropped: duplicate and empty records are stored too. Each row has its source ``file_name``
    and ``record`` number, and IDs follow that order. Columns that are not in the raw schemas are kept as strings.
    Reruns are incremental, importing only new files and records appended to previously imported files.

    Under ``reports``, the tables ``status_skipped`` and ``weather_skipped`` list the files that produced no rows, and
    ``status_damaged`` and ``weather_damaged`` list the records that were only partially parsed. Returns the number of
    rows added per dataset and station.
    """
    datasets = {
        "status": (
            status_files,
            Table(spark, status),
            STATUS_READINGS_SCHEMA,
            "last_update",
        ),
        "weather": (
            weather_files,
            Table(spark, weather),
            WEATHER_READINGS_SCHEMA,
            "timestamp",
        ),
    }
    appended_dfs = run_concurrently(
        spark,
        *[
            partial(_import_folder, *args, f"{reports}/{name}")
            for name, args in datasets.items()
        ],
    )
    tagged_dfs = [
        df.select(lit(name).alias("dataset"), "station")
        for name, df in zip(datasets, appended_dfs)
    ]
    return (
        union_tables(*tagged_dfs)
        .groupBy("dataset", "station")
        .agg(count("*").alias("n_added"))
    )
