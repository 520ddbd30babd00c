"""Spark session settings, scratch storage, lineage truncation, join hints and partitioning helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from dockcast.sources.files import Folder

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcast based on runtime statistics only. File sizes underestimate these highly compressible tables.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Unlike Spark's default, this timestamp type has Parquet statistics, which enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Maximum size of a broadcast table, measured as serialized JSON.
BROADCAST_BYTES = 32 * 2**20
# Conservative size estimate for a row of a few numbers or hashes, used with the limit above.
NARROW_ROW_BYTES = 256

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def apply_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    """Apply each default that is not already set on the session, and return the applied keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def temporary_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings with :func:`apply_defaults`, and unset the applied ones on exit."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def start_session(
    name: str = "dockcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    apply_defaults(spark, SQL_DEFAULTS)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="dockcast-"))
    return sc.getCheckpointDir()


@cache
def _get_scratch_root(spark: SparkSession, shared: str) -> str:
    root = Folder(spark, f"{shared}/work-{uuid.uuid4().hex}")
    root.create_until_exit()
    return root.path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, deleted when the enclosing :func:`run_step` or application ends."""
    return f"{_step_folder.get() or _get_scratch_root(spark, get_shared_folder(spark))}/{uuid.uuid4().hex}"


@contextmanager
def _temporary_scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch folder, yield its path, and delete it recursively on exit."""
    with Folder(
        spark, _get_scratch_root(spark, get_shared_folder(spark))
    ).temporary_child() as path:
        yield path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_and_reread(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading back. Use instead of :func:`checkpoint` in self-join loops.

    A checkpoint retains Spark's size estimate, which each self-join raises to a power until just computing the
    estimate stalls the planner. Reading from storage resets the estimate to the actual size.
    """
    return _stored_at(rows, new_scratch_path(rows.sparkSession))


def write_compacted_and_reread(rows: DataFrame) -> DataFrame:
    """Like :func:`write_and_reread`, with about one file per core. Use for narrow shuffle output, e.g. counts or edges.

    Opening and committing a file takes several times as long as a small task, so writing many small files costs more
    than an extra shuffle of such rows. Upstream stages keep their full parallelism.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return write_and_reread(
        rows.repartition(num_cores)
        if get_partition_count(rows.sparkSession) > 2 * num_cores
        else rows
    )


def _stored_at(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _run_step_to_path(
    spark: SparkSession, build: Callable[[], DataFrame], path: str
) -> DataFrame:
    with _temporary_scratch_folder(spark) as folder:
        token = _step_folder.set(folder)
        try:
            return _stored_at(build(), path)
        finally:
            _step_folder.reset(token)


def run_step(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build``. Its intermediate scratch tables are deleted, even on failure."""
    return _run_step_to_path(spark, build, new_scratch_path(spark))


def run_chain(
    rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply one or more steps in order, as in :func:`run_step`, deleting each result once the next is written."""
    spark = rows.sparkSession
    with ExitStack() as stack:
        for step in steps[:-1]:
            with stack.pop_all():
                rows = _run_step_to_path(
                    spark,
                    partial(step, rows),
                    f"{stack.enter_context(_temporary_scratch_folder(spark))}/rows",
                )
        return run_step(spark, partial(steps[-1], rows))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions in parallel threads to improve core utilization."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def hint_join_by_size(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small, otherwise a sort-merge join. ``df`` should be cheap to scan."""
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return df.hint("broadcast" if size_bytes <= BROADCAST_BYTES else "merge")


def is_broadcastable_by_count(df: DataFrame) -> bool:
    """Return whether a materialized table of narrow rows is small enough to broadcast, without reading any column."""
    return df.count() * NARROW_ROW_BYTES <= BROADCAST_BYTES


def hint_join_by_count(df: DataFrame) -> DataFrame:
    """Like :func:`hint_join_by_size`, but use the row count of a materialized table of narrow rows."""
    return df.hint("broadcast" if is_broadcastable_by_count(df) else "merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so it is computed only once, then apply :func:`hint_join_by_size`."""
    return hint_join_by_size(checkpoint(df))


def get_partition_count(spark: SparkSession, per_core: int = 1) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        per_core * spark.sparkContext.defaultParallelism,
    )


def repartition_by_group(
    rows: DataFrame, groups: Sequence[str], per_core: int = 1
) -> DataFrame:
    """Repartition by group with a fixed partition count, so AQE does not coalesce small but CPU-heavy partitions."""
    return rows.repartition(get_partition_count(rows.sparkSession, per_core), *groups)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has at most half as many splits as there are cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
