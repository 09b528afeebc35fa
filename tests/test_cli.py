import re
from pathlib import Path

import pytest

from roomtide import cli
from roomtide.sources.tables import SCHEMAS
from roomtide.sources.versioned import read_published
from tests.samples import CUTOFF, HEADER
from tests.support import QUERIES, read_lines, make_reading, write_parquet


def test_baseline_prints_csv_output_path(spark, tmp_path, capsys):
    (tmp_path / "in.csv").write_text(f"{HEADER}\n2016-07-01 04:23:32,device_6,1\n")
    cli.main(["baseline", CUTOFF, f"{tmp_path}/in.csv", f"{tmp_path}/out"], spark)
    header, *lines = read_lines(capsys.readouterr().out.strip())
    assert header == "time,device,activation_predicted"
    assert [line[:-1] for line in lines] == [
        f"2016-09-01 {hour:02d}:00:00,device_6," for hour in range(24)
    ]


def test_query_publishes_result(spark, small_dir, tmp_path):
    cli.main(["query", "grid_extents", small_dir, "--output", str(tmp_path)], spark)
    assert read_published(spark, str(tmp_path)).count() == 3


def test_stream_ingests_new_files_on_each_run(spark, tmp_path):
    for file_index in range(2):
        path = tmp_path / "landing" / "device_activations" / f"{file_index}.parquet"
        write_parquet(
            path, "device_activations", [make_reading("2016-07-01 10:00", "device_1")]
        )
        cli.main(
            ["stream", "hourly-rollup", f"{tmp_path}/landing", f"{tmp_path}/state"],
            spark,
        )
    assert read_published(spark, f"{tmp_path}/state/rollup").first().readings == 2


def test_parses_options_and_rejects_unknown_query():
    command, arguments = cli.parse(
        ["backfill", "2016-08-01", "2016-08-02", "in.csv", "out", "--redo"]
    )
    assert command is cli.backfill and arguments["redo"] is True
    with pytest.raises(SystemExit):
        cli.parse(["query", "no_such_query", "data"])


def test_every_query_is_documented():
    documented_names = re.findall(
        r"^\| `(\w+)` \|",
        (Path(__file__).parents[1] / "docs/queries.md").read_text(),
        re.MULTILINE,
    )
    assert set(documented_names) == {*QUERIES, *SCHEMAS}
