"""Tests for streaming jobs with out-of-order data, empty batches and failures between commits."""

import json
from unittest.mock import patch

import pytest

from roomtide.models.classifier import make_classifier
from roomtide.models.forecaster import Forecaster
from roomtide.operators.activity import Activity
from roomtide.sources.tables import load_device_locations, load_readings
from roomtide.streaming import forecasts, hourly, live
from roomtide.streaming.feeds import read_stream, replay_as_stream
from roomtide.streaming.retraining import ModelRetraining
from tests import samples
from tests.support import (
    assert_same_rows,
    at,
    frame,
    read_lines,
    make_reading,
    readings,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
    stopping_before_commit,
    write_parquet,
)

READINGS_TABLE = "device_activations"


def write_input_batch(input_dir, table_name, batch_id, rows):
    write_parquet(input_dir / table_name / f"{batch_id}.parquet", table_name, rows)


def feed(spark, input_dir, table_name=READINGS_TABLE):
    return read_stream(
        spark, f"{input_dir}/{table_name}", table_name, files_per_batch=1
    )


def make_out_of_order_batches():
    """Return four batches: most August readings, an invalid row, the remaining readings, and one week's late data."""
    batches = [[], [make_reading(None, None)], [], []]
    for index, row in enumerate(samples.make_edge_case_readings()):
        date = str(row[0])[:10]
        is_late = "2016-08-13" <= date <= "2016-08-20" and index % 2
        batches[
            3 if is_late else 0 if date.startswith("2016-08") and index % 5 else 2
        ].append(row)
    return batches


@pytest.mark.parametrize(
    "name, job, tables",
    [
        ("stream_hourly_rollup", hourly.HourlyRollup, 1),
        ("stream_hourly_panel", hourly.HourlyPanel, 1),
        ("stream_unexpected_activity", hourly.UnexpectedActivity, 3),
        ("stream_occupancy_sessions", live.OccupancySessions, 1),
        ("stream_device_status", live.DeviceStatus, 1),
        ("stream_building_occupancy", live.BuildingOccupancy, 2),
        ("stream_rate_forecast", forecasts.RateForecast, 3),
    ],
)
def test_streaming_results_match_batch_reference(
    spark, awkward_dir, tmp_path, name, job, tables
):
    def create_job():
        lookup_dfs = (
            [load_device_locations(spark, awkward_dir)]
            if job is live.BuildingOccupancy
            else []
        )
        return job(spark, f"{tmp_path}/job", *lookup_dfs)

    first_batch, *later_batches = make_out_of_order_batches()
    write_input_batch(tmp_path, READINGS_TABLE, 0, first_batch)
    with stopping_before_commit(tables):
        create_job().catch_up(feed(spark, tmp_path))
    for batch_id, rows in enumerate(later_batches, start=1):
        write_input_batch(tmp_path, READINGS_TABLE, batch_id, rows)
    with stopping_before_commit(1 + 2 * tables + min(2, tables)):
        create_job().catch_up(feed(spark, tmp_path))
    create_job().catch_up(feed(spark, tmp_path))

    # Spark replays a batch if it stops after the job's last commit but before its own checkpoint commit.
    restarted_job = create_job()
    restarted_job.apply(readings(spark, later_batches[-1]), len(later_batches))
    assert_same_rows(
        restarted_job.result(), run_sql(awkward_dir, get_reference_sql(name))
    )


@pytest.mark.parametrize(
    "first, second",
    [("submitted_forecasts", READINGS_TABLE), (READINGS_TABLE, "submitted_forecasts")],
)
def test_scores_are_independent_of_stream_arrival_order(
    spark, awkward_dir, tmp_path, first, second
):
    def run_job():
        job = forecasts.ForecastScoringJob(spark, f"{tmp_path}/job")
        return job.catch_up(
            job.combine(
                feed(spark, tmp_path, "submitted_forecasts"), feed(spark, tmp_path)
            )
        )

    tables = samples.make_edge_case_tables()
    write_input_batch(tmp_path, first, 0, tables[first])
    write_input_batch(tmp_path, second, 0, tables[second][:20])
    run_job()
    write_input_batch(tmp_path, second, 1, tables[second][20:])
    with stopping_before_commit(3):
        run_job()
    assert_same_rows(
        run_job(), run_sql(awkward_dir, get_reference_sql("stream_forecast_scoring"))
    )


def test_retried_requests_are_deduplicated(spark, awkward_dir, tmp_path):
    def create_job():
        return forecasts.RequestResponseJob(
            spark, f"{tmp_path}/job", load_readings(spark, awkward_dir)
        )

    requests = samples.make_edge_case_tables()["forecast_requests"]
    for batch_id, rows in enumerate([requests[:15], requests[10:], requests]):
        write_input_batch(tmp_path, "forecast_requests", batch_id, rows)
    with stopping_before_commit(2):
        create_job().catch_up(feed(spark, tmp_path, "forecast_requests"))
    job = create_job()
    responses_df = job.catch_up(feed(spark, tmp_path, "forecast_requests"))
    assert_same_rows(
        responses_df, run_sql(awkward_dir, get_reference_sql("stream_request_answers"))
    )
    documents = [
        json.loads(line)
        for output_dir in job.answers.folders()
        for line in read_lines(output_dir)
    ]
    assert sorted(document["request_id"] for document in documents) == sorted(
        {row[0] for row in requests}
    )


def test_panel_fills_idle_hours_after_each_batch(spark, tmp_path):
    job = hourly.HourlyPanel(spark, str(tmp_path))

    def apply_and_get_idle_hours(batch_id, rows):
        job.apply(readings(spark, rows), batch_id)
        return (
            frame(job.result())
            .sort_values("hour_start")
            .groupby("device")
            .idle_hours.agg(list)
            .to_dict()
        )

    assert apply_and_get_idle_hours(0, [("2016-07-01 22:10", "a")]) == {"a": [0]}
    assert apply_and_get_idle_hours(1, [("2016-07-02 01:00", "b")]) == {
        "a": [0, 1, 2, 3],
        "b": [0],
    }
    assert apply_and_get_idle_hours(2, [("2016-07-02 02:00", "b")]) == {
        "a": [0, 1, 2, 3, 4],
        "b": [0, 0],
    }
    assert apply_and_get_idle_hours(3, [("2016-07-01 23:59", "a")]) == {
        "a": [0, 0, 1, 2, 3],
        "b": [0, 0],
    }


@pytest.mark.parametrize(
    ("job_class", "module", "step"),
    [
        (hourly.HourlyPanel, hourly, "fill_gaps"),
        (live.OccupancySessions, live, "merge_bursts"),
    ],
)
def test_late_reading_recomputes_only_affected_device(
    spark, tmp_path, job_class, module, step
):
    job = job_class(spark, str(tmp_path))
    job.apply(readings(spark, samples.make_weekly_readings("2016-07-12")), 0)
    unaffected_rows = collect_sorted_rows(job.result().filter("device != 'device_3'"))
    with patch.object(module, step, wraps=getattr(module, step)) as step_spy:
        job.apply(readings(spark, [("2016-07-03 02:00", "device_3")]), 1)
    assert {
        row.device for call in step_spy.call_args_list for row in call.args[0].collect()
    } == {"device_3"}
    assert (
        collect_sorted_rows(job.result().filter("device != 'device_3'"))
        == unaffected_rows
    )


def test_late_reading_merges_sessions_across_midnight(spark, tmp_path):
    job = live.OccupancySessions(spark, str(tmp_path))
    job.apply(
        readings(spark, [("2016-07-01 23:50", "a"), ("2016-07-02 00:20", "a")]), 0
    )
    assert job.result().count() == 2
    job.apply(readings(spark, [("2016-07-02 00:05", "a")]), 1)
    assert collect_sorted_rows(job.result()) == [
        ("a", at("2016-07-01 23:50"), at("2016-07-02 00:20"), 3)
    ]


def test_idle_device_status_changes_as_event_time_advances(spark, tmp_path):
    job = live.DeviceStatus(spark, str(tmp_path))
    job.apply(readings(spark, [("2016-07-01 10:00", "quiet")]), 0)
    status_by_time = {
        "2016-07-01 10:14:59": "occupied",
        "2016-07-01 10:15": "free",
        "2016-07-05 10:00": "offline",
    }
    for batch_id, (event_time, expected_status) in enumerate(
        status_by_time.items(), start=1
    ):
        job.apply(readings(spark, [(event_time, "busy")]), batch_id)
        assert job.result().filter("device = 'quiet'").first().status == expected_status


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    for file_index in range(6):
        write_input_batch(
            tmp_path,
            READINGS_TABLE,
            file_index,
            [make_reading("2016-07-01 10:00", "a")],
        )
    job = hourly.HourlyRollup(spark, f"{tmp_path}/job")
    assert (
        job.catch_up(
            replay_as_stream(spark, f"{tmp_path}/{READINGS_TABLE}", READINGS_TABLE)
        )
        .first()
        .readings
        == 6
    )
    assert job.rollup.properties["batch_id"] == 2


def test_batch_between_retraining_runs_prunes_partitions_and_matches_full_history_forecast(
    spark, tmp_path
):
    history_rows = samples.make_weekly_readings("2016-07-25")
    late_rows = [
        (f"2016-07-12 {hour:02}:30", device)
        for hour in range(24)
        for device in ("device_3", "newcomer")
    ]
    job = ModelRetraining(spark, str(tmp_path))
    job.apply(readings(spark, history_rows), 0)
    with patch.object(job.days, "read", wraps=job.days.read) as read_spy:
        job.apply(readings(spark, late_rows), 1)
    assert read_spy.called and all(call.args for call in read_spy.call_args_list)

    activity = Activity.from_readings(readings(spark, history_rows + late_rows))
    forecast_df = job.result().drop("model_version")
    assert_same_rows(
        forecast_df,
        job.champion.forecast(activity, activity.span.following()).select(
            *forecast_df.columns
        ),
    )


def test_challenger_is_promoted_only_if_better_and_persists_across_restarts(
    spark, tmp_path
):
    def run_job(max_depth):
        class DecisionTreeRetraining(ModelRetraining):
            def fit_challenger(self, activity):
                return Forecaster.fit(
                    activity, make_classifier("decision_tree", max_depth=max_depth)
                )

        job = DecisionTreeRetraining(spark, f"{tmp_path}/job")
        return job, frame(job.catch_up(feed(spark, tmp_path)))

    # A tree of depth 0 predicts a constant; a tree of depth 3 learns the schedule.
    steps = [
        ("2016-07-07", 3, 0),
        ("2016-07-25", 0, 1),
        ("2016-08-08", 3, 2),
        ("2016-08-22", 0, 2),
    ]
    rows_written = 0
    for batch_id, (last_day, max_depth, expected_version) in enumerate(steps):
        rows = samples.make_weekly_readings(last_day)
        write_input_batch(tmp_path, READINGS_TABLE, batch_id, rows[rows_written:])
        rows_written = len(rows)
        if batch_id == 2:
            # Inject one failure just before the promotion decision is committed, and one just after.
            for commit_number in (3, 2):
                with stopping_before_commit(commit_number):
                    run_job(max_depth)
        job, forecast_pdf = run_job(max_depth)
        assert set(forecast_pdf.model_version) == {expected_version}
        assert (len(forecast_pdf), forecast_pdf.time.min()) == (
            7 * 24,
            at(f"{last_day} 16:00"),
        )

    assert collect_sorted_rows(job.decisions.read().select("batch_id", "promoted")) == [
        (1, True),
        (2, True),
        (3, False),
    ]
    assert forecast_pdf.activation_predicted.tolist() == list(
        map(samples.is_scheduled, forecast_pdf.time, forecast_pdf.device)
    )
