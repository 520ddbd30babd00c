import json

import pytest

from dockcast import cli
from dockcast.plans import ingest
from dockcast.queries.ingest import station_positions
from dockcast.sources.tables import Table, read_table
from tests.compare import assert_same_rows, to_sorted_tuples


def stop(*args, **kwargs):
    raise InterruptedError


def test_every_job_has_cli_command(capsys):
    for job in cli.JOBS:
        with pytest.raises(SystemExit) as exc_info:
            cli.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert exc_info.value.code == 0 and "usage: dockcast" in capsys.readouterr().out


def test_query_command_writes_output_table(spark, small_data_dir, work):
    assert (
        cli.main(
            [
                "query",
                "--name",
                "ingest.station_positions",
                "--data-dir",
                small_data_dir,
                "--output",
                work,
            ]
        )
        == 0
    )
    assert_same_rows(read_table(spark, work), station_positions(spark, small_data_dir))
