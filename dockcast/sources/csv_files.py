"""Read all CSV files in a folder, each with its own header, and report skipped files and malformed records.

Each file is parsed by a single task, which supports quoted line breaks and preserves record order.
The raw cells are materialized once as strings, and both the rows and the reports are derived from them.
"""

import hashlib
import zlib
from collections.abc import Sequence
from threading import Lock
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    btrim,
    coalesce,
    col,
    explode,
    expr,
    from_csv,
    get,
    greatest,
    instr,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    try_url_decode,
    when,
)
from pyspark.sql.types import (
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from dockcast.functions import ColumnOrName
from dockcast.functions.times import SECOND_FORMAT, parse_time
from dockcast.operators.merging import union_tables
from dockcast.runtime import (
    broadcast_if_small,
    checkpoint,
    get_partition_count,
    temporary_defaults,
    write_and_reread,
)
from dockcast.schemas import STATION_FILE_SCHEMA
from dockcast.sources.files import Folder
from dockcast.sources.tables import COMMIT_COLUMN, DAY_COLUMN, FORMAT_OPTIONS

# Number of columns for the first read. If any header reaches this limit, the files are reread with more columns.
INITIAL_COLUMN_COUNT = 24

# With column pruning, the parser selects cells by index and therefore accepts records of any length.
_RAW_CSV_OPTIONS = FORMAT_OPTIONS["csv"] | {"header": False, "columnPruning": True}
_INTERNAL_COLUMNS = ("file_name", "record", "station", COMMIT_COLUMN, DAY_COLUMN)
# By default, Spark starts one listing task per path. The setting is session-wide, so a lock guards changes to it.
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TURN = Lock()


class CsvReadResult(NamedTuple):
    """The parsed rows and error reports for a folder of CSV files.

    ``rows`` has one row per record, with its ``file_name`` and its 1-based position in that file, ``record``.
    ``skipped`` has the ``file_name`` and ``reason`` of each file that was skipped because it is empty or has an
    unusable header. ``damaged`` has the ``file_name``, ``record``, ``reason`` and raw ``cells`` of each malformed
    record, meaning one that lost data during parsing.
    """

    rows: DataFrame
    skipped: DataFrame
    damaged: DataFrame


def percent_decode(text: ColumnOrName, escape_pattern: str = "[0-9A-F]{2}") -> Column:
    """Decode percent escapes that match ``escape_pattern``, leaving plus signs and other percent signs unchanged."""
    escaped = regexp_replace(
        regexp_replace(text, f"%(?!{escape_pattern})", "%25"), r"\+", "%2B"
    )
    return coalesce(try_url_decode(escaped), text)


def _alias_hidden_files(
    folder: Folder, file_names: list[str]
) -> tuple[list[str], dict[str, str]]:
    """Return alias paths for files that Spark would ignore as hidden, and the read options that resolve them.

    A Hadoop ViewFs mount table maps each alias to its file, so executors read it in place on any file system.
    """
    target_uri = folder.uri().rstrip("/").replace("$", "%24")
    mount_table = f"csv{hashlib.sha256(target_uri.encode()).hexdigest()[:32]}"
    mount_options = {
        f"fs.viewfs.mounttable.{mount_table}.linkRegex.^/as-([^/]+)": f"{target_uri}/$1"
    }
    return [
        f"viewfs://{mount_table}/as-{quote(name, safe='')}" for name in file_names
    ], mount_options


def _read_raw_records(
    spark: SparkSession, folder: Folder, file_names: list[str], num_columns: int
) -> DataFrame:
    """Read each record's first ``num_columns`` cells, its ``file``, and a ``place`` ID that is consecutive per file."""
    schema = StructType(
        [StructField(f"_c{i}", StringType()) for i in range(num_columns + 1)]
    )

    def scan_files(
        is_alias: bool, paths: list[str], options: dict[str, str]
    ) -> DataFrame:
        with _LISTING_TURN, temporary_defaults(
            spark, {_LISTING_TASKS: str(get_partition_count(spark))}
        ):
            records = spark.read.options(**_RAW_CSV_OPTIONS, **options).load(
                paths, "csv", schema
            )
        file = struct(
            lit(is_alias).alias("is_alias"), col("_metadata.file_name").alias("name")
        ).alias("file")
        cells = expr(f"array({', '.join(schema.names[:num_columns])})").alias("cells")
        return records.select(file, monotonically_increasing_id().alias("place"), cells)

    hidden_files = [name for name in file_names if name.startswith(("_", "."))]
    scans = [
        scan_files(
            False, [folder.path] if file_names else [], {"pathGlobFilter": "[!_.]*.csv"}
        )
    ]
    if hidden_files:
        scans.append(scan_files(True, *_alias_hidden_files(folder, hidden_files)))
    return write_and_reread(union_tables(*scans))


def _extract_headers(records: DataFrame) -> DataFrame:
    """Return each file's first non-blank record as its header, with ``file_name``, ``header_place`` and ``names``."""
    non_blank = records.filter(btrim(array_join("cells", ""), lit(" \t\ufeff")) != "")
    header_positions = non_blank.groupBy("file").agg(F.min("place").alias("place"))
    headers = records.join(broadcast_if_small(header_positions), ["file", "place"])
    decoded_name = percent_decode("file.name")
    file_name = when(
        col("file.is_alias"), percent_decode(regexp_replace(decoded_name, "^as-", ""))
    ).otherwise(decoded_name)
    column_names = transform(
        "cells", lambda cell: nullif(btrim(cell, lit(' "\ufeff')), lit(""))
    )
    header_columns = {
        "file_name": file_name,
        "header_place": col("place"),
        "names": column_names,
    }
    return checkpoint(
        headers.withColumns(header_columns).select("file", *header_columns)
    )


def _last_nonempty_position(cells: ColumnOrName) -> Column:
    """Return the 1-based position of the last non-empty cell."""
    return array_max(
        transform(cells, lambda cell, i: when(cell.isNotNull(), i + 1).otherwise(0))
    )


def _cast_cell(cell: Column, field: StructField) -> Column:
    if isinstance(field.dataType, TimestampType):
        fallback_timestamp = from_csv(cell, "time timestamp", {"timeZone": "UTC"})[
            "time"
        ]
        return coalesce(parse_time(cell, [SECOND_FORMAT]), fallback_timestamp)
    if isinstance(field.dataType, IntegralType):
        # Writers that represent missing values as NaN format all integers in such a column with a trailing ".0".
        cell = when(cell.endswith(".0"), left(cell, length(cell) - 2)).otherwise(cell)
    return cell.try_cast(field.dataType)


def _detect_record_error(declared_schema: StructType, cells: list[Column]) -> Column:
    """Return the reason a record is malformed, or null if it is valid.

    An unclosed quote merges the following records into one cell, so it is detected by counting commas after a newline.
    """
    header_width = col("width")
    text = array_join("cells", "")
    trailing_lines = substr(text, instr(text, "\n"))
    has_unclosed_quote = text.contains("\n") & (
        regexp_count(trailing_lines, lit(",")) >= greatest(header_width - 1, lit(1))
    )
    has_extra_cells = (
        array_join(F.slice("cells", header_width + 1, size("cells")), "") != ""
    )
    reason = when(has_unclosed_quote, "unclosed_quote").when(
        has_extra_cells, "surplus_cells"
    )
    for field, cell in zip(declared_schema, cells):
        reason = reason.when(
            cell.isNotNull() & _cast_cell(cell, field).isNull(),
            f"unreadable_{field.name}",
        )
    return reason


def _resolve_undeclared_columns(
    headers: DataFrame, declared_schema: StructType, reserved_names: Sequence[str]
) -> dict[str, str]:
    """Map each undeclared header name to a column name, adding a hash suffix on a case-insensitive collision."""
    header_names = sorted(
        name
        for (name,) in headers.select(explode(array_compact("names")))
        .distinct()
        .collect()
    )
    used_names = {
        name.lower()
        for name in (*declared_schema.names, *_INTERNAL_COLUMNS, *reserved_names)
    }
    column_mapping = {}
    for name in header_names:
        if name not in declared_schema.names:
            column_mapping[name] = (
                f"{name}_{zlib.crc32(name.encode()):08x}"
                if name.lower() in used_names
                else name
            )
            used_names.add(name.lower())
    return column_mapping


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str = STATION_FILE_SCHEMA,
    all_columns: bool = False,
    reserved_names: Sequence[str] = (),
) -> CsvReadResult:
    """Read every ``*.csv`` in a folder with a declared schema, including files that start with a dot or an underscore.

    Columns are matched by name against each file's header and may appear in any order. Missing columns and empty or
    unparseable cells become null. A file is skipped if it lacks the schema's first column, and unknown columns are
    ignored. With ``all_columns``, a file is read if it has any declared column, and unknown columns are kept as
    strings, renamed if they collide with ``reserved_names``. A missing folder is treated as empty.
    """
    declared_schema = StructType.fromDDL(schema)
    folder = Folder(spark, path)
    file_names = [name for name in folder.names() if name.endswith(".csv")]
    num_columns = INITIAL_COLUMN_COUNT
    while True:
        records = _read_raw_records(spark, folder, file_names, num_columns)
        headers = _extract_headers(records).withColumn(
            "width", _last_nonempty_position("names")
        )
        if headers.filter(col("width") == num_columns).isEmpty():
            break
        num_columns *= 8

    undeclared_columns = (
        _resolve_undeclared_columns(headers, declared_schema, reserved_names)
        if all_columns
        else {}
    )
    selected_columns = [*declared_schema.names, *undeclared_columns]
    column_indices = transform(
        lit(selected_columns),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    expected_columns = (
        declared_schema.names if all_columns else declared_schema.names[:1]
    )
    has_valid_header = arrays_overlap("names", lit(expected_columns)).eqNullSafe(True)
    valid_files = (
        headers.filter(has_valid_header)
        .withColumn("places", column_indices)
        .drop("names")
    )
    data_records = records.join(broadcast_if_small(valid_files), "file")
    data_records = data_records.withColumn(
        "record", col("place") - col("header_place")
    ).filter(col("record") > 0)

    cells = [get("cells", col("places")[i]) for i in range(len(selected_columns))]
    typed_columns = [
        _cast_cell(cell, field).alias(field.name)
        for field, cell in zip(declared_schema, cells)
    ]
    string_columns = [
        cell.alias(column)
        for column, cell in zip(
            undeclared_columns.values(), cells[len(declared_schema) :]
        )
    ]
    # Drop valid records with a generator. A filter would be pushed into the join, where it runs several times slower.
    error_reason = explode(
        array_compact(array(_detect_record_error(declared_schema, cells)))
    )
    malformed_records = data_records.select(
        "file_name", "record", error_reason.alias("reason"), "cells"
    )

    all_files = spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
    skip_reason = when(isnull("names"), "empty").when(
        ~has_valid_header,
        f"no_{'known' if all_columns else expected_columns[0]}_column",
    )
    file_skip_reasons = all_files.join(headers, "file_name", "left").select(
        "file_name", skip_reason.alias("reason")
    )
    return CsvReadResult(
        data_records.select(*typed_columns, *string_columns, "file_name", "record"),
        file_skip_reasons.dropna(subset="reason"),
        malformed_records.withColumn(
            "cells", F.slice("cells", 1, _last_nonempty_position("cells"))
        ),
    )
