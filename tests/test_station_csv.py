from pathlib import Path
from random import Random

from dockcast.plans.archive import import_raw_archive
from dockcast.plans.datasets import export_station_csv, merge_station_files
from dockcast.plans.ingest import ingest_station_feed
from dockcast.sources.csv_files import read_csv
from dockcast.sources.tables import read_table
from tests.compare import to_sorted_tuples

STATION_NAMES = [
    "A",
    "a",
    "A ",
    "",
    "007",
    "_x",
    ".",
    "P+R 100% ~*",
    'Š/"Č", Ž: a=b',
    "%41",
    "ž" * 120,
]


def test_file_without_timestamp_column_is_reported_and_not_read_by_position(
    spark, tmp_path
):
    (tmp_path / "usual.csv").write_text(
        "timestamp,position_lat,position_lng\n2026-04-01 00:00:00,46,15\n"
    )
    (tmp_path / "other.csv").write_text(
        "time,available_bikes,temperature\ntimestamp,9,21.5\n"
    )
    merged_df = merge_station_files(spark, str(tmp_path), f"{tmp_path}/out")
    assert to_sorted_tuples(merged_df, "station", "position_lat") == [("usual", 46)]
    assert to_sorted_tuples(read_table(spark, f"{tmp_path}/out_skipped")) == [
        ("other.csv", "no_timestamp_column")
    ]


def test_reads_hundreds_of_schemas_in_single_scan(spark, tmp_path):
    for i in range(210):
        (tmp_path / f"{i}.csv").write_text(
            f"{'x,' * (i % 7)}timestamp,note {i},humidity\n{',' * (i % 7)},,{i}\n"
        )
    df = read_csv(spark, str(tmp_path)).rows
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert to_sorted_tuples(df, "humidity", "file_name") == [
        (i, f"{i}.csv") for i in range(210)
    ]


def test_empty_input_writes_no_output(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert merge_station_files(spark, str(tmp_path), f"{tmp_path}/out").isEmpty()
    assert not (tmp_path / "out").exists()
    assert read_csv(spark, f"{tmp_path}/missing").rows.isEmpty()


def write_files(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def test_reads_files_spark_treats_as_hidden(spark, tmp_path):
    names = [
        "_X",
        ".X",
        "X",
        "",
        "_a=b",
        "_metadata",
        '.Ž + 100% "[*?]" {a,b} $1 #x ',
        "_%41",
    ]
    files = {
        f"{name}.csv": f"timestamp,humidity\n2026-04-01 00:00:00,{i}\n"
        for i, name in enumerate(names)
    }
    merged_df = merge_station_files(
        spark,
        write_files(tmp_path / "a $b ž", files | {"_none.csv": ""}),
        f"{tmp_path}/out",
    )
    assert to_sorted_tuples(merged_df, "humidity", "station") == list(enumerate(names))
    assert to_sorted_tuples(read_table(spark, f"{tmp_path}/out_skipped")) == [
        ("_none.csv", "empty")
    ]


def test_reads_wide_header(spark, tmp_path):
    header = ",".join(f"c{i}" for i in range(100))
    input_dir = write_files(
        tmp_path, {"wide.csv": f"timestamp,{header},humidity\n{',' * 101}7\n"}
    )
    assert to_sorted_tuples(read_csv(spark, input_dir).rows, "humidity") == [(7,)]
