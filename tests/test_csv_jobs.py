"""Tests for the CSV jobs: input validation and the output files as seen by external readers."""

import pandas as pd
import pytest

from roomtide.jobs import forecast as jobs
from tests.samples import CUTOFF, HEADER
from tests.support import stopping_before_commit

VALID_LINE = "2016-07-01 10:00:00,a,1"
# Synthetic malformed lines, mapped to their expected error messages.
INVALID_LINES = {
    "garbage,,1": "unparseable time: garbage",
    "2016,b,1": "unparseable time: 2016",
    "2016-07-01 11:00:00,b,c,1": "does not have three fields",
    "2016-07-01 11:00:00,dev": "does not have three fields",
    "2030-07-01 11:00:00": "does not have three fields",
}


@pytest.mark.parametrize("line", INVALID_LINES)
@pytest.mark.parametrize("job", [jobs.run_forecast, jobs.run_random_baseline])
def test_malformed_line_fails_job_even_if_row_would_be_filtered_out(
    spark, tmp_path, job, line
):
    (tmp_path / "in.csv").write_text(f"{HEADER}\n{VALID_LINE}\n{line}\n")
    for multiline in (False, True):
        with pytest.raises(Exception, match=INVALID_LINES[line]):
            job(
                spark,
                CUTOFF,
                f"{tmp_path}/in.csv",
                f"{tmp_path}/out",
                multiline=multiline,
            )


def test_rerun_replaces_forecast_and_preserves_unrelated_files(spark, tmp_path):
    input_path = tmp_path / "in.csv"
    output_dir = tmp_path / "out"
    input_path.write_text(f"{HEADER}\n{VALID_LINE}\n")
    jobs.run_random_baseline(
        spark, "2016-07-10 00:00:00", str(input_path), str(output_dir)
    )
    (output_dir / "notes.txt").write_text("mine")
    with stopping_before_commit(2):
        jobs.run_random_baseline(
            spark, "2016-07-20 00:00:00", str(input_path), str(output_dir)
        )
    jobs.run_random_baseline(spark, CUTOFF, str(input_path), str(output_dir))

    actual = pd.concat(map(pd.read_csv, output_dir.rglob("*.csv")))
    assert actual.time.tolist() == [
        f"2016-09-01 {hour:02d}:00:00" for hour in range(24)
    ]
    assert (output_dir / "notes.txt").read_text() == "mine"
    assert len(list(output_dir.rglob("*.superseded"))) == 2


def test_does_not_overwrite_unrelated_file_with_same_name(spark, tmp_path):
    (tmp_path / "part-00000.csv").write_text(f"{HEADER}\n{VALID_LINE}\n")
    with pytest.raises(FileExistsError, match="part-00000.csv"):
        jobs.run_random_baseline(
            spark, CUTOFF, f"{tmp_path}/part-00000.csv", str(tmp_path)
        )
    assert VALID_LINE in (tmp_path / "part-00000.csv").read_text()
