"""Test forecasts for recovery of a synthetic schedule, holdout accuracy against the weekly baseline, and leakage."""

import json
from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from roomtide.functions.clock import HourRange
from roomtide.jobs import forecast as jobs
from roomtide.models import linear, per_building, rules
from roomtide.models.classifier import (
    EmptyTrainingSetError,
    make_classifier,
    make_small_forest,
)
from roomtide.models.forecaster import Forecaster, forecast
from roomtide.operators.activity import Activity
from roomtide.operators.features import SEASONAL_RATES, build_horizon_features
from roomtide.operators.requests import PointInTimeActivity, compute_horizon_rates
from roomtide.plans.dates import NIGHTLY_CUTOFF, SERVING_MODEL_CUTOFF
from roomtide.plans.shared_sql import build_modelling_cte, panel
from roomtide.plans.uploads_sql import PARSED_LINES_CTE
from roomtide.session import create_small_dataframe
from roomtide.sources.csv_files import write_readings_csv
from roomtide.sources.tables import load_readings, load_table
from roomtide.sources.versioned import VersionedTable
from tests.samples import (
    CUTOFF,
    make_edge_case_readings,
    is_scheduled,
    make_weekly_readings,
)
from tests.support import (
    HOUR,
    QUERIES,
    assert_same_rows,
    at,
    frame,
    read_lines,
    readings,
    collect_sorted_rows,
    shuffle_readings,
    run_sql_to_pandas,
    squared_error,
)

NEXT_DAY_HOURS = [at("2016-09-01") + lead * HOUR for lead in range(24)]


def join_forecast_with_actuals(
    predictions, data_dir, cutoff=CUTOFF, source="device_activations", extra_ctes=""
):
    """Join the weekly ``rate`` and ``actual`` label onto a forecast, asserting that the join keys match one-to-one.

    A per-building forecast may cover only a subset of the expected keys.
    """
    actuals = run_sql_to_pandas(
        data_dir,
        f"""WITH {extra_ctes} {build_modelling_cte(cutoff, source)}
        SELECT time, device, weekly_activation_rate AS rate,
               EXISTS (FROM {source} r WHERE r.device = m.device AND date_trunc('hour', r.time) = m.time)::INT AS actual
        FROM modelling m WHERE type = 'predict'""",
    )
    rows = predictions.merge(actuals, on=["time", "device"], validate="1:1")
    assert len(rows) == len(predictions)
    assert len(rows) == len(actuals) or "building_id" in rows
    return rows


def assert_comparable_to_weekly_baseline(rows):
    baseline = (rows.rate >= 0.5).astype(int)
    assert len(rows) >= 1000 and set(rows.activation_predicted) == {0, 1}
    assert (rows.activation_predicted == rows.actual).mean() >= (
        baseline == rows.actual
    ).mean() - 0.02
    assert rows.activation_predicted.sum() >= baseline.sum() / 2


def test_csv_job_recovers_synthetic_schedule_and_overwrites_output(spark, tmp_path):
    input_path = f"{tmp_path}/readings"
    output_path = f"{tmp_path}/forecast"
    write_readings_csv(readings(spark, make_weekly_readings()), input_path)
    jobs.run_random_baseline(spark, "2016-08-01 12:30:00", input_path, output_path)
    jobs.run_forecast(spark, CUTOFF, input_path, output_path)
    devices = [f"device_{k}" for k in range(1, 8)]
    expected = [
        f"{time},{device},{is_scheduled(time, device)}"
        for time in NEXT_DAY_HOURS
        for device in devices
    ]
    assert read_lines(output_path) == ["time,device,activation_predicted", *expected]
    assert spark.read.csv(
        output_path, header=True, recursiveFileLookup=True
    ).count() == len(expected)


def test_default_forest_is_comparable_to_weekly_baseline(spark, medium_dir):
    rows = join_forecast_with_actuals(
        frame(QUERIES["forecast_probabilities"](spark, medium_dir)), medium_dir
    )
    assert_comparable_to_weekly_baseline(rows)
    assert (rows.activation_predicted == (rows.probability > 0.5)).all()
    assert (
        squared_error(rows.probability, rows.actual)
        <= squared_error(rows.rate, rows.actual) + 0.005
    )


def test_nightly_forecast_is_comparable_to_weekly_baseline(spark, medium_dir):
    source_ctes = f"""{PARSED_LINES_CTE}, both_sources AS (
        SELECT time, device, device_activated FROM device_activations UNION ALL
        SELECT time, device, device_activated FROM accepted WHERE time >= (SELECT min(time) FROM device_activations)
    ),"""
    predictions = frame(QUERIES["nightly_forecast_cycle"](spark, medium_dir))
    rows = join_forecast_with_actuals(
        predictions, medium_dir, NIGHTLY_CUTOFF, "both_sources", source_ctes
    )
    assert rows.weekly_activation_rate.to_numpy() == pytest.approx(rows.rate.to_numpy())
    assert_comparable_to_weekly_baseline(rows)


def test_forecast_ignores_post_cutoff_readings_and_input_order(spark):
    rows = make_edge_case_readings()
    history_rows = [row for row in rows if row[0] and row[0] <= at(CUTOFF)]
    result = collect_sorted_rows(
        forecast(shuffle_readings(spark, rows), CUTOFF, make_small_forest())
    )
    assert result == collect_sorted_rows(
        forecast(readings(spark, history_rows), CUTOFF, make_small_forest())
    )
    assert len(result) == 24 * len({row[1] for row in history_rows} - {None})


@pytest.mark.parametrize("last_day", ["2016-06-30", "2016-07-07"])
def test_empty_training_set_raises_descriptive_error(spark, last_day):
    with pytest.raises(EmptyTrainingSetError, match="more than a week of readings"):
        forecast(readings(spark, make_weekly_readings(last_day)), CUTOFF)


def test_single_class_history_predicts_that_class(spark):
    always_active = readings(
        spark, [(at("2016-08-20") + n * HOUR, "stuck") for n in range(200)]
    )
    assert set(
        frame(forecast(always_active, CUTOFF, make_small_forest())).activation_predicted
    ) == {1}


@pytest.mark.parametrize("model_class", ["random_forest", "logistic_regression"])
def test_loaded_model_matches_fitted_model_and_uses_saved_origin_for_new_devices(
    spark, tmp_path, model_class
):
    path = f"{tmp_path}/model"
    horizon = HourRange.horizon(CUTOFF)
    fitted_model = jobs.train_model(
        readings(spark, make_weekly_readings()),
        CUTOFF,
        path,
        make_classifier(model_class, 10, 6),
    )
    serving_activity = Activity.from_readings(
        readings(spark, [*make_weekly_readings()[100:], ("2016-08-30 03:00", "new")])
    )
    predictions = Forecaster.load(spark, path).forecast(serving_activity, horizon)
    assert collect_sorted_rows(predictions) == collect_sorted_rows(
        fitted_model.forecast(serving_activity, horizon)
    )
    assert sorted(frame(predictions.where("device = 'new'")).hour_slot) == list(
        range(1488, 1512)
    )


def test_random_baseline_is_unbiased_and_seeded_by_reading_count(spark):
    rows = [("2016-08-01 10:00", f"device_{i}") for i in range(300)]
    predictions = frame(
        rules.random_baseline(readings(spark, rows), CUTOFF).orderBy("device", "time")
    )
    assert predictions.time.tolist() == NEXT_DAY_HOURS * 300
    by_device = predictions.activation_predicted.to_numpy().reshape(300, 24)
    for outcomes in (by_device, by_device[:, 1:] == by_device[:, :-1]):
        assert abs(outcomes.mean() - 0.5) <= 2 / np.sqrt(outcomes.size)

    def run_baseline(input_rows):
        return frame(
            rules.random_baseline(shuffle_readings(spark, input_rows), CUTOFF).orderBy(
                "device", "time"
            )
        )

    assert run_baseline([*rows, ("2016-09-01", "too_late"), (None, "timeless")]).equals(
        predictions
    )
    assert not run_baseline([*rows, rows[0]]).equals(predictions)


@pytest.mark.parametrize(
    "cutoff",
    ["2016-08-09 10:00", "2016-08-14 00:10", "2016-08-31 20:00:01", "2018-12-02 14:30"],
)
def test_request_features_match_forecast_features_at_same_cutoff(
    spark, awkward_dir, cutoff
):
    history = load_readings(spark, awkward_dir)
    expected = build_horizon_features(
        Activity.from_readings(history, cutoff),
        HourRange.horizon(cutoff),
        SEASONAL_RATES,
    )
    activity = PointInTimeActivity.from_readings(history, col("time"))
    requests = activity.with_history_end(
        create_small_dataframe(
            spark, [("far", at(cutoff))], "device string, cutoff timestamp_ntz"
        )
    )
    result = compute_horizon_rates(
        requests, activity.by_hour_of_day(), activity.span.first_hour, "last_hour"
    )
    columns = ["device", "time", *SEASONAL_RATES]
    assert_same_rows(
        result.select(columns), expected.where("device = 'far'").select(columns)
    )


def test_writes_one_document_per_request_including_rejections(
    spark, awkward_dir, tmp_path
):
    requests = load_table(spark, awkward_dir, "forecast_requests")
    history = load_readings(spark, awkward_dir)
    responses = frame(
        jobs.run_request_answers(
            requests, history, SERVING_MODEL_CUTOFF, str(tmp_path), make_small_forest()
        )
    )
    expected = run_sql_to_pandas(
        awkward_dir,
        f"""SELECT DISTINCT request_id, device,
               CASE WHEN cutoff IS NULL OR cutoff < '{SERVING_MODEL_CUTOFF}' THEN 'bad_cutoff'
                    WHEN EXISTS (FROM device_activations r WHERE r.device = a.device AND r.time <= cutoff) THEN 'ok'
                    ELSE 'unknown_device' END AS status
        FROM (SELECT *, unnest(devices) AS device FROM forecast_requests) a WHERE device IS NOT NULL""",
    )
    assert len(responses) == len(expected) == len(responses.merge(expected))
    assert (responses.predictions.notna() == (responses.status == "ok")).all()

    (output_dir,) = VersionedTable(spark, str(tmp_path)).folders()
    documents = sorted(
        map(json.loads, read_lines(output_dir)),
        key=lambda document: document["request_id"],
    )
    assert [document["status"] for document in documents] == ["bad_cutoff"] * 12 + [
        "ok"
    ] * 16
    assert documents[12]["unknown_devices"] == ["newcomer", "unheard_of"]
    ok_responses = responses[
        (responses.request_id == 12) & (responses.status == "ok")
    ].sort_values("device")
    assert documents[12]["forecast"] == [
        {
            "time": str(at("2016-08-09 10:00") + lead * HOUR),
            "device": device,
            "activation_predicted": predictions[lead],
        }
        for lead in range(24)
        for device, predictions in zip(ok_responses.device, ok_responses.predictions)
    ]


def test_request_forecasts_are_comparable_to_weekly_baseline(spark, medium_dir):
    responses = (
        frame(QUERIES["answer_forecast_requests"](spark, medium_dir))
        .dropna()
        .explode("predictions")
    )
    responses["time"] = responses.first_hour + responses.groupby(
        level=0
    ).cumcount() * timedelta(hours=1)
    actuals = run_sql_to_pandas(
        medium_dir,
        f"""WITH {build_modelling_cte("2017-01-01")}
        SELECT device, time, weekly_activation_rate AS rate, is_active AS actual FROM modelling WHERE type = 'train'""",
    )
    assert_comparable_to_weekly_baseline(
        responses.rename(columns={"predictions": "activation_predicted"}).merge(actuals)
    )


def test_each_building_is_forecast_from_its_own_readings(spark, tmp_path):
    mapping_rows = [(f"device_{k}", 1) for k in range(1, 8)] + [
        ("desk", 2),
        ("far", 2),
        ("young", 3),
    ]
    device_buildings = create_small_dataframe(
        spark, mapping_rows, "device string, building_id bigint"
    )
    all_readings = [
        *make_weekly_readings(),
        *make_edge_case_readings(),
        ("2016-08-30 10:00", "young"),
    ]
    result = jobs.run_building_forecasts(
        shuffle_readings(spark, all_readings),
        device_buildings,
        CUTOFF,
        f"{tmp_path}/all",
    )
    expected = forecast(
        readings(spark, make_edge_case_readings()).where("device IN ('desk', 'far')"),
        CUTOFF,
    ).drop("probability")
    assert_same_rows(
        result.where("building_id = 2").select(*expected.columns), expected
    )

    scheduled, _, untrained = (rows for _, rows in frame(result).groupby("building_id"))
    assert (len(scheduled), set(scheduled.train_rows)) == (168, {9121})
    assert scheduled.activation_predicted.tolist() == list(
        map(is_scheduled, scheduled.time, scheduled.device)
    )
    assert (
        len(untrained),
        set(untrained.train_rows),
        untrained.activation_predicted.count(),
    ) == (24, {0}, 0)
    assert sorted(path.name for path in tmp_path.glob("all/*/building_id=*")) == [
        f"building_id={n}" for n in (1, 2, 3)
    ]


@pytest.mark.parametrize(
    ("cores", "fits"), [(10, 10), (400, per_building.MAX_DEFAULT_THREADS)]
)
def test_building_fit_concurrency_scales_with_default_parallelism(
    spark, monkeypatch, cores, fits
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
    device_buildings = create_small_dataframe(
        spark, [("young", 3)], "device string, building_id bigint"
    )
    with patch.object(
        per_building, "run_concurrently", wraps=per_building.run_concurrently
    ) as run_spy:
        result = per_building.per_building_forecast(
            readings(spark, [("2016-08-30 10:00", "young")]), device_buildings, CUTOFF
        )
    assert (run_spy.call_args.args[-1], result.count()) == (fits, 24)


def test_per_building_forecast_is_comparable_to_weekly_baseline(spark, medium_dir):
    assert_comparable_to_weekly_baseline(
        join_forecast_with_actuals(
            frame(QUERIES["per_building_forecast"](spark, medium_dir)), medium_dir
        )
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "short_dir"])
def test_activity_level_error_does_not_exceed_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_baseline = run_sql_to_pandas(
        data_dir,
        f"""WITH {panel(condition=f"time <= '{CUTOFF}'")}
        SELECT device, hour_of_day, avg(ln(1 + coalesce(readings, 0))) AS expected
        FROM panel LEFT JOIN hourly USING (device, time) WHERE isodow(time) = 4 GROUP BY 1, 2""",
    )
    levels_sql = (
        f"WITH {panel()} SELECT device, time, ln(1 + readings) AS level FROM hourly"
    )
    predictions = frame(
        linear.activity_level_forecast(load_readings(spark, data_dir), CUTOFF)
    )
    predictions["hour_of_day"] = predictions.time.dt.hour
    rows = predictions.merge(expected_baseline, "left").merge(
        run_sql_to_pandas(data_dir, levels_sql), "left"
    )
    rows = rows.fillna({"expected": 0, "level": 0})
    assert (
        rows.groupby("device").time.agg(sorted).tolist()
        == [list(pd.to_datetime(NEXT_DAY_HOURS))] * rows.device.nunique()
    )
    assert rows.baseline_level.to_numpy() == pytest.approx(rows.expected.to_numpy())
    assert (rows.predicted_level >= 0).all()
    assert squared_error(rows.predicted_level, rows.level) <= squared_error(
        rows.baseline_level, rows.level
    )


@pytest.mark.parametrize(
    "name",
    [
        "per_building_forecast",
        "activity_level_forecast",
        "random_baseline",
        "walk_forward_backtest",
        "stream_model_retraining",
    ],
)
def test_empty_input_returns_empty_forecast(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).isEmpty()
