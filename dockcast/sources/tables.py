"""Versioned tables with atomic, idempotent writes.

Each write goes to a new ``commit_no=N`` subdirectory and becomes visible once its commit record appears in
``_commits``. As a result, a failed job leaves the previous version readable, a job can overwrite the table it is
reading, and a write whose label (idempotency key) is already committed is skipped. Files are never deleted.
A table supports only one writer at a time.

A table written with ``by_day`` is partitioned by UTC day within each commit, so a job can read only the partitions it
needs. Once a partition has many segments (``pieces``), the next write first compacts the newest of them into one under
``_folded``. Compaction adds no rows and is invisible to incremental readers and file streams.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import left, lit, when
from pyspark.sql.types import LongType, StructField, StructType

from dockcast.functions import quoted
from dockcast.functions.times import SECONDS_PER_DAY, from_epoch_ms, utc_day
from dockcast.operators.merging import (
    keep_last,
    prune_to_incoming_ranges,
    union_tables,
    filter_new_rows,
)
from dockcast.operators.ordering import with_sequential_ids
from dockcast.runtime import checkpoint
from dockcast.schemas import SERVICE_TABLE_SCHEMAS
from dockcast.sources.commits import (
    RECORDS,
    UNDATED,
    Commit,
    CommitLog,
    Pieces,
    pieces_to_fold,
)
from dockcast.sources.files import Folder

# A job input: a path to a table or to plain Parquet, or a DataFrame.
Source = str | DataFrame
# The upstream table versions that a write has consumed, keyed by path.
Versions = Mapping[str, int] | None

COMMIT_COLUMN = "commit_no"
DAY_COLUMN = "utc_day"
# Null and out-of-range dates share one partition, so invalid timestamps cannot inflate the partition count.
FIRST_DAY = "1990-01-01"
LAST_DAY = "2099-12-31"
OTHER_DAYS = "other"

_COMPACTED_PREFIX = "_folded/"
# Width of one day per column type: milliseconds for epoch values, seconds for timestamps, prefix length for strings.
_DAY_WIDTH_BY_TYPE = {
    "bigint": SECONDS_PER_DAY * 1000,
    "timestamp": SECONDS_PER_DAY,
    "string": len(FIRST_DAY),
}

FORMAT_OPTIONS = {
    # Keep row groups small, because a reader may decode a whole row group of model weights at once.
    "parquet": {"compression": "zstd", "parquet.block.size": 32 * 2**20},
    "json": {"timeZone": "UTC"},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd HH:mm:ss",
        "timeZone": "UTC",
    },
}


def _day_partition_value(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType.simpleString()
    if dtype == "string":
        day = left(column, lit(_DAY_WIDTH_BY_TYPE[dtype])).try_cast("date")
    else:
        day = utc_day(from_epoch_ms(column) if dtype == "bigint" else column)
    return when(day.between(FIRST_DAY, LAST_DAY), day.cast("string")).otherwise(
        OTHER_DAYS
    )


def list_day_partitions(df: DataFrame, column: str) -> list[str]:
    """Return the distinct day partitions that ``df`` would be written to."""
    return [
        day
        for (day,) in df.select(_day_partition_value(df, column)).distinct().collect()
    ]


class Table:
    """A versioned directory of Parquet, CSV or JSON files. Each write returns its rows, read back from storage.

    ``condense`` is applied during compaction and may reduce the rows, for example by merging partial aggregates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = path
        self.file_format = file_format
        self._condense = condense
        self._folder = Folder(spark, path)
        self._log = CommitLog(self._folder)

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._log.head().version

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return self._log.labelled(label) is not None

    def labels(self) -> Iterator[str]:
        """Return the labels of all committed writes, newest first."""
        return (commit.label for commit in self._log.newest_first() if commit.label)

    def consumed(self) -> dict[str, int]:
        """Return the upstream table versions recorded as consumed, keyed by path."""
        return self._log.head().consumed

    def read(self, label: str | None = None) -> DataFrame:
        """Read the whole table, or only the rows written by the commit with ``label``."""
        commit = self._finished(label)
        return self._scan(commit, commit.pieces if label is None else commit.written)

    def days(self, label: str) -> list[str]:
        """Return the day partitions written by the commit with ``label``."""
        return list(self._finished(label).written)

    def read_days(self, days: Iterable[str]) -> DataFrame:
        """Read the given day partitions and any rows not partitioned by day. No other directory is listed or opened."""
        head = self._finished()
        selected_days = {*days, UNDATED}
        return self._scan(
            head,
            {
                day: segments
                for day, segments in head.pieces.items()
                if day in selected_days
            },
        )

    def read_near(self, df: DataFrame, column: str) -> DataFrame:
        """Read the stored rows whose ``column`` falls on a day present in ``df``. May return additional rows."""
        head = self._finished()
        stored_df = (
            self.read_days(list_day_partitions(df, column))
            if head.by_day == column
            else self.read()
        )
        if head.by_day == column and UNDATED not in head.pieces:
            return stored_df
        return prune_to_incoming_ranges(
            stored_df,
            df,
            column,
            _DAY_WIDTH_BY_TYPE[df.schema[column].dataType.simpleString()],
        )

    def read_between(self, after_version: int, end_version: int) -> DataFrame:
        """Read the rows added in versions ``(after_version, end_version]``. All rows of an overwrite count as added."""
        end_commit = self._log.at(end_version)
        added_segments = defaultdict(dict)
        if after_version < end_commit.started:
            return self._scan(end_commit, end_commit.pieces)
        for commit in map(self._log.at, range(after_version + 1, end_version + 1)):
            for day, segments in () if commit.folds else commit.written.items():
                added_segments[day] |= segments
        return self._scan(end_commit, added_segments)

    def superseded(self) -> list[str]:
        """List obsolete directories, safe to delete once incremental readers and file streams have moved past them."""
        active_dirs = {
            name for segments in self._log.head().pieces.values() for name in segments
        }
        written_dirs = {
            name
            for commit in self._log.newest_first()
            for segments in commit.written.values()
            for name in segments
        }
        return [f"{self.path}/{name}" for name in sorted(written_dirs - active_dirs)]

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
        consumed: Versions = None,
    ) -> DataFrame:
        if self.has(label):
            return self.read(label)
        head = self._log.head()
        empty_commit = Commit(
            head.version,
            head.number,
            started=head.version + 1,
            consumed=dict(consumed or {}),
        )
        return self._write(df, empty_commit, label, partition_by)

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        consumed: Versions = None,
        by_day: str | None = None,
    ) -> DataFrame:
        """Append rows. Columns are matched by name, and missing columns are read as null.

        The first write to set ``by_day`` fixes the partition column for all later writes, until the next overwrite.
        """
        return self._add(
            df, label, by_day, consumed=self.consumed() | dict(consumed or {})
        )

    def append_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        label: str | None = None,
        consumed: Versions = None,
    ) -> DataFrame:
        """Insert only rows whose keys are not yet stored. Hourly rows are checked against their own days only."""
        by_day = (
            "timestamp"
            if "timestamp" in keys and dict(df.dtypes)["timestamp"] == "timestamp"
            else None
        )
        if self.exists() and not self.has(label):
            df = checkpoint(df) if by_day else df
            df = filter_new_rows(
                df, self.read_near(df, by_day) if by_day else self.read(), keys
            )
        return self.append(df, label, consumed, by_day)

    def append_numbered(
        self,
        df: DataFrame,
        id_column: str,
        label: str | None = None,
        has_ids: bool = False,
        by_day: str | None = None,
    ) -> DataFrame:
        """Append rows with sequential ids, assigned in row order and continuing from the maximum stored id.

        Set ``has_ids`` if :func:`with_sequential_ids` has already been applied, to avoid a second checkpoint.
        """
        if self.has(label):
            return self.read(label)
        indexed_df = df if has_ids else with_sequential_ids(df, id_column)
        head = self._log.head()
        max_id_version, max_id = head.highest_ids.get(id_column, (0, 0))
        if head.version:
            recent_df = self.read_between(max_id_version, head.version)
            max_id = max(max_id, recent_df.agg(F.max(id_column)).first()[0] or 0)
        numbered_df = indexed_df.select(
            (indexed_df[id_column] + max_id).alias(id_column), "*"
        ).drop(indexed_df[id_column])
        return self._add(
            numbered_df, label, by_day, highest_ids={id_column: (head.version, max_id)}
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        label: str | None = None,
        by_day: str | None = None,
    ) -> DataFrame:
        """Insert rows, replacing stored rows with the same keys. If set, ``by_day`` must be one of the keys."""
        return self._add(df, label, by_day, keys=list(keys))

    def compact(self) -> None:
        """Compact each day into one segment. Rows written before day partitioning was enabled are repartitioned."""
        head = self._log.head()
        has_mixed_layout = head.by_day and UNDATED in head.pieces
        self._fold(
            {
                day: segments
                for day, segments in head.pieces.items()
                if has_mixed_layout or len(segments) > 1
            }
        )

    def _finished(self, label: str | None = None) -> Commit:
        commit = self._log.head() if label is None else self._log.labelled(label)
        if commit is None or not commit.version:
            raise FileNotFoundError(
                f"{self.path} has no finished write {label or ''}".rstrip()
            )
        return commit

    def _load(self, commit: Commit, segment_names: list[str]) -> DataFrame:
        schema = StructType(
            [
                *StructType.fromJson(commit.schema),
                StructField(COMMIT_COLUMN, LongType()),
            ]
        )
        # Spark requires all directories in a scan to share the same base path and partition depth.
        paths_by_layout = defaultdict(list)
        for name in segment_names:
            paths_by_layout[
                _COMPACTED_PREFIX * name.startswith(_COMPACTED_PREFIX),
                DAY_COLUMN in name,
            ].append(f"{self.path}/{name}")
        reader = (
            self.spark.read.format(commit.format)
            .schema(schema)
            .options(**FORMAT_OPTIONS[commit.format])
        )
        scans = [
            reader.load(paths, basePath=f"{self.path}/{prefix}")
            for (prefix, _), paths in paths_by_layout.items()
        ]
        return (
            union_tables(*scans).drop(*[DAY_COLUMN] * bool(commit.by_day))
            if scans
            else reader.load([])
        )

    def _scan(self, commit: Commit, segments_by_day: Pieces) -> DataFrame:
        """Read segments, deduplicating upserts. Only days that may hold multiple versions of a row are shuffled."""
        direct_segments, dedup_segments = [], []
        for segments in segments_by_day.values():
            may_have_duplicates = len(segments) > 1 or (
                UNDATED in segments_by_day and len(segments_by_day) > 1
            )
            (
                dedup_segments
                if commit.keys and may_have_duplicates
                else direct_segments
            ).extend(segments)
        dfs = (
            [self._load(commit, direct_segments)]
            if direct_segments or not dedup_segments
            else []
        )
        if dedup_segments:
            dfs.append(
                keep_last(
                    self._load(commit, dedup_segments), commit.keys, [COMMIT_COLUMN]
                )
            )
        return union_tables(*dfs).selectExpr(
            *[quoted(field["name"]) for field in commit.schema["fields"]]
        )

    def _add(
        self, df: DataFrame, label: str | None, by_day: str | None, **commit_updates
    ) -> DataFrame:
        if self.has(label):
            return self.read(label)
        self._fold(pieces_to_fold(self._log.head().pieces))
        head = self._log.head()
        return self._write(
            df, replace(head, by_day=head.by_day or by_day, **commit_updates), label
        )

    def _fold(self, segments_by_day: Pieces) -> None:
        if segments_by_day:
            head = self._log.head()
            df = self._condense(self._scan(head, segments_by_day))
            self._write(
                df if head.by_day else df.hint("rebalance"),
                head.without(segments_by_day),
                None,
                folds=True,
            )

    def _unused_number(self, head: Commit) -> int:
        """Return the next commit number with no directory, so files left by a failed write are never reused."""
        if not head.version:
            if not all(
                name.startswith(("_", ".", COMMIT_COLUMN))
                for name in self._folder.names()
            ):
                raise ValueError(
                    f"{self.path} holds files that are not part of a table"
                )
            if self._folder.holds(RECORDS) and self._folder.size_of(RECORDS):
                raise ValueError(
                    f"{self.path} has records that cannot be read, and a new write would hide its rows"
                )
        commit_number = head.number + 1
        while any(
            self._folder.holds(f"{prefix}{COMMIT_COLUMN}={commit_number}")
            for prefix in ("", _COMPACTED_PREFIX)
        ):
            commit_number += 1
        return commit_number

    def _write(
        self,
        df: DataFrame,
        base_commit: Commit,
        label: str | None,
        partition_by: Sequence[str] = (),
        folds: bool = False,
    ) -> DataFrame:
        """Write ``df`` and commit it on top of ``base_commit``."""
        schema = (
            _merge_schemas(StructType.fromJson(base_commit.schema), df.schema)
            if base_commit.schema
            else df.schema
        )
        commit_number = self._unused_number(base_commit)
        file_format = base_commit.format or self.file_format
        commit_dir = f"{_COMPACTED_PREFIX * folds}{COMMIT_COLUMN}={commit_number}"
        if is_day_partitioned := base_commit.by_day in df.columns:
            partition_by = [DAY_COLUMN]
            df = df.withColumn(
                DAY_COLUMN, _day_partition_value(df, base_commit.by_day)
            ).hint("rebalance", DAY_COLUMN)
        writer = df.write.format(file_format).options(**FORMAT_OPTIONS[file_format])
        writer.partitionBy(*partition_by).save(f"{self.path}/{commit_dir}")

        dirs_by_day = {UNDATED: commit_dir}
        if is_day_partitioned:
            partition_dirs = [
                name
                for name in Folder(self.spark, f"{self.path}/{commit_dir}").names()
                if name.startswith(DAY_COLUMN)
            ]
            dirs_by_day = {
                name.partition("=")[2]: f"{commit_dir}/{name}"
                for name in partition_dirs
            }
        written_segments = {
            day: {directory: self._folder.size_of(directory)}
            for day, directory in dirs_by_day.items()
        }
        metadata = {
            "number": commit_number,
            "label": label,
            "format": file_format,
            "schema": schema.jsonValue(),
            "folds": folds,
        }
        commit = replace(base_commit.extended(written_segments), **metadata)
        self._log.add(commit)
        return self._scan(commit, written_segments)


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    stored_types = {field.name: field.dataType.simpleString() for field in stored}
    for field in incoming:
        if (
            field.name in stored_types
            and stored_types[field.name] != field.dataType.simpleString()
        ):
            raise ValueError(
                f"{field.simpleString()} does not match the stored type {stored_types[field.name]}"
            )
    return StructType(
        [*stored, *(field for field in incoming if field.name not in stored_types)]
    )


def read_table(spark: SparkSession, source: Source) -> DataFrame:
    """Read a job input as a DataFrame. Raises if the path does not exist."""
    if isinstance(source, DataFrame):
        return source
    table = Table(spark, source)
    if table.exists() or Folder(spark, f"{source}/{COMMIT_COLUMN}=1").exists():
        return table.read()
    return spark.read.parquet(source)


def read_incremental(
    spark: SparkSession, source: Source, consumed: Mapping[str, int]
) -> tuple[DataFrame, dict[str, int]]:
    """Return the rows added since the source's ``consumed`` version, and the version to record for the next run.

    Only tables are versioned. Any other source is read in full.
    """
    if isinstance(source, str) and (
        version := (table := Table(spark, source)).version()
    ):
        consumed_version = consumed.get(source, 0)
        return table.read_between(
            consumed_version if consumed_version <= version else 0, version
        ), {source: version}
    return read_table(spark, source), {}


def read_if_present(spark: SparkSession, source: Source) -> DataFrame | None:
    """Like :func:`read_table`, but return None if the path is missing or contains no data."""
    try:
        return read_table(spark, source)
    except FileNotFoundError:
        return None
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the service table at ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SERVICE_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )
