from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from dockcast.plans.datasets import compact_table
from dockcast.runtime import get_shared_folder
from dockcast.sources.tables import Table, read_table
from tests.compare import to_sorted_tuples

HOURS_SCHEMA = "key string, timestamp timestamp, value int"


@pytest.fixture
def table(spark, work):
    return Table(spark, f"{work}/table")


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
