"""Tests for versioned tables, the shared working directory, and CSV and JSON I/O."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from roomtide.session import create_small_dataframe
from roomtide.sources import csv_files
from roomtide.sources.batches import split_into_batches
from roomtide.sources.versioned import VersionedTable, publish, read_published
from roomtide.sources.workspace import unique_path, get_shared_dir
from tests.samples import HEADER, EDGE_CASE_DEVICE_NAMES
from tests.support import (
    assert_same_rows,
    at,
    read_lines,
    readings,
    collect_sorted_rows,
    settings,
)


def make_parity_partitioned_table(spark, path):
    return VersionedTable(spark, str(path), partition=col("id") % 2)


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_partitions_are_replaced_appended_and_cleared_independently(spark, tmp_path):
    table = make_parity_partitioned_table(spark, tmp_path).replace(
        spark.range(4), progress=1
    )
    odd_partition_dirs = table.folders(["1"])
    assert ids(table.replace_partitions(spark.range(10, 11), ["0"])) == [1, 3, 10]
    assert table.folders(["1"]) == odd_partition_dirs
    assert ids(table.append(spark.range(20, 22))) == [1, 3, 10, 20, 21]
    assert ids(table.replace_partitions(spark.range(0), ["1"])) == [10, 20]
    reopened = make_parity_partitioned_table(spark, tmp_path)
    assert (ids(reopened), reopened.version, reopened.properties) == (
        [10, 20],
        4,
        {"progress": 1},
    )


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, tmp_path):
    table = make_parity_partitioned_table(spark, tmp_path).replace(spark.range(4))
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(spark.range(2), ["0"])
    assert ids(table) == [0, 1, 2, 3]


def test_failed_write_preserves_previous_version(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        publish(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('disk full'), id) AS id"
            ),
            str(tmp_path),
        )
    assert read_published(spark, str(tmp_path)).count() == 3


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = make_parity_partitioned_table(spark, tmp_path)
    second_writer = make_parity_partitioned_table(spark, tmp_path)
    first_writer.replace(spark.range(2))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(5))


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("somebody else's file")
    previous_run_dirs = (
        VersionedTable(spark, str(tmp_path)).replace(spark.range(1)).folders()
    )
    table = VersionedTable(spark, str(tmp_path))
    current_run_dirs = [
        table.replace(spark.range(size)).folders()[0] for size in (2, 3, 4)
    ]
    assert [Path(version_dir).exists() for version_dir in current_run_dirs] == [
        False,
        True,
        True,
    ]
    assert Path(*previous_run_dirs).exists() and (tmp_path / "notes.txt").exists()
    assert table.superseded() == [*previous_run_dirs, current_run_dirs[1]]


def test_unique_path_is_under_session_checkpoint_dir(spark):
    assert unique_path(spark, "work").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_batches_contain_every_row_exactly_once(spark):
    df = spark.range(300).selectExpr("id", "nullif(id div 10, 7) AS position")
    batches = [
        [row.id for row in batch.collect()]
        for batch in split_into_batches(df, col("position"), 3)
    ]
    assert sorted(sum(batches, [])) == list(range(300))
    assert all(70 <= len(batch) <= 130 for batch in batches)


def test_csv_round_trip_preserves_readings(spark, tmp_path):
    device_names = [
        *EDGE_CASE_DEVICE_NAMES,
        None,
        "two\nlines",
        "#hash",
        "trailing ",
        "null",
        '"',
        "\uffff",
    ]
    times = ["2016-03-27 02:30:00", "2016-07-01 00:00:00.000001", None]
    readings_df = readings(
        spark,
        [
            (time, name, value)
            for time in times
            for name in device_names
            for value in (None, -1)
        ],
    )
    csv_files.write_readings_csv(readings_df, f"{tmp_path}/readings")
    result_df = csv_files.read_readings_csv(
        spark, f"{tmp_path}/readings", multiline=True
    )
    assert_same_rows(result_df, readings_df.drop("received_at"))


def test_csv_header_determines_column_order(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "device,device_activated,time\r\ndevice_1,1,2016-07-01 04:23:32\r\n"
    )
    result = collect_sorted_rows(
        csv_files.read_readings_csv(spark, f"{tmp_path}/in.csv")
    )
    assert result == [(at("2016-07-01 04:23:32"), "device_1", 1)]


def test_unexpected_csv_header_is_rejected(spark, tmp_path):
    (tmp_path / "in.csv").write_text("when,device,device_activated\n")
    with pytest.raises(ValueError, match="must have the columns"):
        csv_files.read_readings_csv(spark, f"{tmp_path}/in.csv")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_timestamp_fails_the_read(spark, tmp_path, ansi):
    # The malformed record is synthetic test data.
    (tmp_path / "in.csv").write_text(f"{HEADER}\n2016-02-30 10:00:00,device_1,1\n")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="unparseable time: 2016-02"
    ):
        csv_files.read_readings_csv(spark, f"{tmp_path}/in.csv").collect()


def test_json_forecast_includes_only_requested_devices(spark, tmp_path):
    rows = [(at("2016-09-01"), device, 1) for device in "abc"]
    forecast_df = create_small_dataframe(
        spark, rows, "time timestamp_ntz, device string, activation_predicted int"
    )
    (output_dir,) = csv_files.write_forecast_json(
        forecast_df, str(tmp_path), devices=["b", "unknown"]
    ).folders()
    assert list(map(json.loads, read_lines(output_dir))) == [
        {"time": "2016-09-01 00:00:00", "device": "b", "activation_predicted": 1}
    ]
