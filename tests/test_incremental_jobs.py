"""Test failure recovery and idempotency of the incremental batch jobs."""

import pytest
from pyspark.sql.functions import lit

from roomtide.functions.clock import HourRange
from roomtide.jobs import ingest, nightly, serving
from roomtide.jobs.feature_table import FeatureTable
from roomtide.models.classifier import make_classifier
from roomtide.operators.features import modelling_table
from roomtide.operators.panel import build_hour_grid
from roomtide.plans.dates import NIGHTLY_CUTOFF
from roomtide.sources.tables import load_readings, load_table
from roomtide.sources.versioned import VersionedTable
from tests.samples import CUTOFF, make_weekly_readings
from tests.support import (
    assert_same_rows,
    at,
    frame,
    readings,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
    stopping_before_commit,
    table,
)


@pytest.fixture
def lines(spark, awkward_dir):
    return load_table(spark, awkward_dir, "activation_lines")


@pytest.fixture
def forecasts(spark, awkward_dir):
    return load_table(spark, awkward_dir, "submitted_forecasts")


def test_every_file_is_loaded_exactly_once(spark, awkward_dir, lines, tmp_path):
    ingest.UploadStore(spark, str(tmp_path)).load(lines.filter("file_id <= 3"))
    with stopping_before_commit(1):
        ingest.UploadStore(spark, str(tmp_path)).load(lines)
    store = ingest.UploadStore(spark, str(tmp_path)).load(lines).load(lines)
    assert store.loads == 2
    assert_same_rows(
        store.accepted(), run_sql(awkward_dir, get_reference_sql("ingest_readings_csv"))
    )
    assert_same_rows(
        store.files().select("file_id"), lines.select("file_id").distinct()
    )


def test_rejected_lines_are_quarantined_with_their_reason(spark, lines, tmp_path):
    rejected = frame(
        ingest.UploadStore(spark, str(tmp_path))
        .load(lines, not_before="2016-01-01")
        .quarantine()
    )
    assert rejected.groupby(["file_id", "reason"]).line_no.agg(sorted).to_dict() == {
        (1, "bad_time"): [9],
        (3, "bad_fields"): [2, 3, 4, 5, 6],
        (4, "bad_time"): [2, 3, 4],
        (5, "bad_time"): [2, 3, 4, 5],
        (6, "bad_value"): [2, 4, 5, 6, 7, 8, 9],
        (7, "stray_time"): [2],
        (9, "bad_header"): [1, 2],
        (10, "bad_header"): [1, 2],
        (11, "bad_header"): [1, 2],
        (50, "bad_header"): [2],
    }
    assert rejected.line_text.notna().all()


def test_merge_interrupted_between_load_and_rollup_resumes_without_loss_or_duplicates(
    spark, awkward_dir, lines, tmp_path
):
    history = load_readings(spark, awkward_dir)
    upload_batches = [lines.filter("file_id > 5"), lines]
    with stopping_before_commit(3):
        ingest.merge_uploads(history, upload_batches, str(tmp_path))
    unreadable_history = history.filter(
        "raise_error('the old readings were read again') IS NULL"
    )
    merged = ingest.merge_uploads(unreadable_history, upload_batches * 2, str(tmp_path))
    assert_same_rows(
        merged, run_sql(awkward_dir, get_reference_sql("merge_uploads_into_rollup"))
    )


@pytest.mark.parametrize(
    "late, changed, kept_weeks",
    [
        pytest.param(("2016-08-22 09:40", "device_1"), 0, 9, id="in an active hour"),
        pytest.param(("2016-08-29 03:00", "device_1"), 4, 8, id="in a silent hour"),
        pytest.param(("2016-08-31 16:10", "device_1"), 14, 8, id="after the history"),
        pytest.param(
            ("2016-08-29 03:00", "device_8"), 1471 + 24, 0, id="from a new device"
        ),
    ],
)
def test_late_readings_update_feature_table_incrementally(
    spark, tmp_path, late, changed, kept_weeks
):
    FeatureTable(spark, str(tmp_path)).build(
        readings(spark, make_weekly_readings()), CUTOFF
    )
    initial_partitions = set(VersionedTable(spark, str(tmp_path)).folders())
    feature_table = FeatureTable(spark, str(tmp_path))
    assert feature_table.apply_late_readings(readings(spark, [late])).count() == changed
    assert_same_rows(
        feature_table.read(),
        modelling_table(readings(spark, [*make_weekly_readings(), late]), CUTOFF),
    )

    updated_partitions = VersionedTable(spark, str(tmp_path)).folders()
    assert len(initial_partitions.intersection(updated_partitions)) == kept_weeks
    assert feature_table.apply_late_readings(readings(spark, [late])).isEmpty()
    assert VersionedTable(spark, str(tmp_path)).folders() == updated_partitions


def test_upsert_keeps_latest_forecast_despite_out_of_order_input_and_interruption(
    spark, awkward_dir, forecasts, tmp_path
):
    newer = forecasts.filter("run_id > 5")
    older = forecasts.filter("run_id <= 5")
    first_version = collect_sorted_rows(
        serving.upsert_latest_forecasts(newer, str(tmp_path))
    )
    with stopping_before_commit(1):
        serving.upsert_latest_forecasts(older, str(tmp_path))
    assert (
        collect_sorted_rows(serving.get_forecast_table(spark, str(tmp_path)).read())
        == first_version
    )
    for _ in range(2):
        result = serving.upsert_latest_forecasts(older, str(tmp_path))
        assert_same_rows(
            result, run_sql(awkward_dir, get_reference_sql("upsert_latest_forecasts"))
        )


def test_upsert_deduplicates_and_ignores_invalid_rows(spark, tmp_path):
    def upsert(rows):
        result = serving.upsert_latest_forecasts(
            table(spark, "submitted_forecasts", rows), str(tmp_path)
        )
        return (
            collect_sorted_rows(result),
            VersionedTable(spark, str(tmp_path)).folders(),
        )

    early_cutoff = at("2016-08-06")
    late_cutoff = at("2016-08-07")
    hour = at("2016-08-08 10:00")
    assert upsert([]) == ([], [])
    submissions = [
        (9, early_cutoff, 1),
        (1, late_cutoff, 1),
        (2, late_cutoff, 0),
        (2, late_cutoff, 1),
        (2, late_cutoff, 1),
    ]
    snapshot = upsert(
        [
            (run_id, "team", cutoff, hour, "a", value, None)
            for run_id, cutoff, value in submissions
        ]
    )
    assert snapshot[0] == [("team", "a", hour, late_cutoff, 2, 1)]

    invalid_rows = [
        (None, "a", 0),
        (hour, None, 0),
        (hour, "a", None),
        (hour, "a", 2),
        (at("2016-08-08 10:30"), "a", 0),
    ]
    assert (
        upsert([(3, "team", late_cutoff, *row, None) for row in invalid_rows])
        == snapshot
    )


def test_export_writes_one_file_per_run_and_overwrites_on_rerun(
    spark, forecasts, tmp_path, monkeypatch
):
    monkeypatch.setattr(serving, "LINES_PER_CHUNK", 7)
    serving.export_runs(forecasts, str(tmp_path))
    lines = frame(
        serving.export_runs(forecasts.filter("run_id < 4"), str(tmp_path))
    ).sort_values("line_no")
    written_files = sorted(
        (file.name, file.read_bytes().decode()) for file in tmp_path.rglob("*.csv")
    )
    assert written_files == [
        (f"run_id_{run_id}.csv", "\n".join(text) + "\n")
        for run_id, text in lines.groupby("run_id").line_text
    ]


@pytest.mark.parametrize(
    "lines_per_chunk", [2, 20, 10_000], ids=["all large", "mixed", "all small"]
)
def test_export_handles_edge_case_rows_consistently_across_chunk_sizes(
    spark, tmp_path, monkeypatch, lines_per_chunk
):
    monkeypatch.setattr(serving, "LINES_PER_CHUNK", lines_per_chunk)
    first_hour = at("2016-08-08 00:00")
    half_past = at("2016-08-08 00:30")
    second_hour = at("2016-08-08 01:00")
    valid_rows = [
        (second_hour, "a", 0),
        (first_hour, "b", 0),
        (first_hour, "b", 1),
        (first_hour, "", 0),
        (first_hour, 'c"\n', 1),
        (first_hour, "B", 0),
    ]
    invalid_rows = [
        (None, "a", 1),
        (first_hour, None, 1),
        (second_hour, "a", None),
        (second_hour, "a", 2),
        (half_past, "a", 1),
    ]
    rows_by_run = {
        1: valid_rows + invalid_rows,
        2: (valid_rows + invalid_rows) * 3,
        3: invalid_rows,
        4: invalid_rows * 6,
        None: valid_rows * 5,
    }
    rows = [
        (run_id, "team", first_hour, *row, None)
        for run_id, run_rows in rows_by_run.items()
        for row in run_rows
    ]
    lines = serving.export_runs(
        table(spark, "submitted_forecasts", rows), str(tmp_path)
    )

    expected = [
        "time,device,activation_predicted",
        '2016-08-08 00:00:00,"",0',
        "2016-08-08 00:00:00,B,0",
        "2016-08-08 00:00:00,b,1",
        '2016-08-08 00:00:00,"c""\n",1',
        "2016-08-08 01:00:00,a,0",
    ]
    assert collect_sorted_rows(lines) == [
        (run_id, *line) for run_id in (1, 2) for line in enumerate(expected, 1)
    ]
    written_files = {file.name: file.read_text() for file in tmp_path.glob("*.csv")}
    assert written_files == {
        f"run_id_{run_id}.csv": "\n".join(expected) + "\n" for run_id in (1, 2)
    }


def test_backfill_skips_committed_days_and_can_reprocess_single_day(
    spark, awkward_dir, tmp_path
):
    def backfill(first_day=None, last_day=None, **options):
        history = load_readings(spark, awkward_dir)
        return serving.backfill_daily_forecasts(
            history, first_day, last_day, str(tmp_path), **options
        )

    def get_partitions():
        return set(VersionedTable(spark, str(tmp_path)).folders())

    with stopping_before_commit(2):
        backfill(days_per_commit=20)
    committed_partitions = get_partitions()
    assert len(committed_partitions) == 20
    backfill()
    all_partitions = get_partitions()
    assert committed_partitions < all_partitions

    backfill("2016-08-10", "2016-08-10", redo=True)
    assert [path[-10:] for path in get_partitions() - all_partitions] == ["2016-08-10"]
    assert_same_rows(
        backfill(), run_sql(awkward_dir, get_reference_sql("backfill_daily_forecasts"))
    )


def test_nightly_cycle_interrupted_at_every_stage_matches_uninterrupted_run(
    spark, awkward_dir, lines, tmp_path
):
    def run_cycle(name):
        history = load_readings(spark, awkward_dir)
        forest = make_classifier(n_estimators=5, max_depth=5)
        paths = f"{tmp_path}/{name}/work", f"{tmp_path}/{name}/out"
        return nightly.run_nightly_cycle(history, lines, NIGHTLY_CUTOFF, *paths, forest)

    # Each attempt completes only one commit, so it can make progress only by skipping the completed stages.
    for _ in range(3):
        with stopping_before_commit(2):
            run_cycle("broken")
    resumed = run_cycle("broken")
    assert_same_rows(resumed, run_cycle("unbroken"))
    devices = set(frame(resumed).device)
    assert "only_uploaded" in devices and "reset_clock" not in devices
    assert ingest.UploadStore(spark, f"{tmp_path}/broken/work/uploads").loads == 1


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.filter("device != '1' OR hour(time) != 5"),
        lambda df: df.filter("device != '1'"),
        lambda df: df.union(df.filter("device = '1'").limit(1)),
    ],
)
def test_completeness_check_rejects_missing_or_duplicate_rows(spark, spoil):
    devices = spark.range(3).selectExpr("string(id) AS device")
    horizon = HourRange.horizon(CUTOFF)
    forecast = build_hour_grid(devices, horizon).withColumn(
        "activation_predicted", lit(0)
    )
    nightly.validate_forecast_completeness(forecast, devices, horizon)
    with pytest.raises(nightly.IncompleteForecastError, match="such as '1'"):
        nightly.validate_forecast_completeness(spoil(forecast), devices, horizon)
