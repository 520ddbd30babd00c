"""Tests for streaming jobs that are stopped after each input batch and reprocess their last micro-batch on restart."""

import os
import random

import pytest
from dockcast.sources.streams import TableReplay, run_replays
from dockcast.sources.tables import Table, read_table
from dockcast.streaming import hourly
from dockcast.streaming.runner import start
from tests.compare import to_sorted_tuples


@pytest.mark.parametrize(("size", "n_batches"), [(90, 3), (0, 1)])
def test_replay_preserves_row_order_regardless_of_file_mtime(
    spark, tmp_path, size, n_batches
):
    batches = []
    replay = TableReplay(spark.range(size).repartition(2), ["id"], f"{tmp_path}/replay")
    for age_minutes, part_file in enumerate(sorted(tmp_path.rglob("part-*"))):
        os.utime(part_file, (10**9 - 60 * age_minutes,) * 2)

    def start_query(stream, interval):
        return start(
            stream,
            lambda batch_df, batch_label: batches.append(to_sorted_tuples(batch_df)),
            f"{tmp_path}/progress",
            interval,
        )

    run_replays(start_query, replay)
    assert len(batches) == n_batches and sum(batches, []) == [(i,) for i in range(size)]
