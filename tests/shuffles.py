"""Helpers for measuring shuffle size, shuffle stages and join output in a local Spark session."""

from collections.abc import Callable
from contextlib import suppress
from glob import glob
from os.path import getsize
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[str, int]:
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in glob(f"{local_dir}/*/shuffle_*.data"):
            # Spark may clean up shuffle files from earlier jobs at any time.
            with suppress(FileNotFoundError):
                sizes[path] = getsize(path)
    return sizes


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    existing_files = _get_shuffle_file_sizes(spark)
    action()
    return sum(
        size
        for path, size in _get_shuffle_file_sizes(spark).items()
        if path not in existing_files
    )


def count_shuffle_stages(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the stages of ``action`` that read an uncoalesced shuffle, identified by a distinctive task count."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    n_tasks = 13
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", n_tasks)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        stage.numCompletedTasks == n_tasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )


def count_join_output_rows(df: DataFrame) -> int:
    """Collect a small DataFrame and sum the output row counts of all joins in its executed plan."""

    def sum_join_rows(plan) -> int:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_join_rows(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_join_rows(plan.plan())
        node_rows = (
            plan.metrics().apply("numOutputRows").value()
            if "Join" in plan.nodeName()
            else 0
        )
        return node_rows + sum(
            sum_join_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    df.collect()
    return sum_join_rows(df._jdf.queryExecution().executedPlan())
