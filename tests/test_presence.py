"""Tests for HMM presence inference on simulated rooms with known ground-truth occupancy."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from roomtide.models import presence
from roomtide.models.presence import infer_presence
from roomtide.session import create_small_dataframe
from tests.support import QUERIES, at, frame, readings

DEVICE_FAILURE_TIME = at("2016-07-25")


@pytest.fixture(scope="module")
def labels(spark):
    """Return inferred and true hourly presence for five simulated rooms with two sensors each.

    Per 15-minute interval, each sensor has a 30% false negative rate and a 1.5% false positive rate.
    From ``DEVICE_FAILURE_TIME`` on, both sensors in room 0 stop reporting and one sensor in room 1 is stuck on.
    """
    rng = random.Random(6)
    activations = []
    ground_truth = []
    for room in range(5):
        occupied = False
        for step in range(42 * 96):
            time = at("2016-07-04") + step * timedelta(minutes=15)
            is_office_hours = time.weekday() < 5 and 9 <= time.hour < 17
            occupied = rng.random() < (
                (0.92 if occupied else 0.25) if is_office_hours else 0.4 * occupied
            )
            ground_truth.append((room, time.replace(minute=0), int(occupied)))
            for sensor in "ab":
                activation_prob = 0.7 if occupied else 0.015
                if time >= DEVICE_FAILURE_TIME:
                    activation_prob = {"0a": 0, "0b": 0, "1a": 1}.get(
                        f"{room}{sensor}", activation_prob
                    )
                activations += [(time, f"{room}{sensor}")] * (
                    rng.random() < activation_prob
                )
    sensors = [(f"{room}{sensor}", room) for room in range(5) for sensor in "ab"]
    locations_df = create_small_dataframe(
        spark, sensors, "device string, room_id bigint"
    )
    hourly_truth = (
        pd.DataFrame(ground_truth, columns=["room_id", "hour_start", "truth"])
        .groupby(["room_id", "hour_start"])
        .max()
    )
    inferred = frame(infer_presence(readings(spark, activations), locations_df))
    return inferred.merge(hourly_truth.reset_index(), validate="1:1")


def compute_error_rate(pdf, prediction_col):
    return (pdf[prediction_col] != pdf.truth).mean()


def test_inferred_presence_outperforms_any_firing_baseline(labels):
    healthy = labels[labels.room_id > 1]
    assert (
        compute_error_rate(healthy, "is_present")
        < compute_error_rate(healthy, "any_firing") / 3
    )


def test_stuck_sensor_is_ignored(labels):
    stuck = labels[(labels.room_id == 1) & (labels.hour_start >= DEVICE_FAILURE_TIME)]
    assert set(stuck.working_sensors) == {1}
    assert (
        compute_error_rate(stuck, "is_present")
        < 0.06
        < 0.5
        < compute_error_rate(stuck, "any_firing")
    )


def test_falls_back_to_learned_occupancy_pattern_when_all_sensors_fail(labels):
    failed = labels[(labels.room_id == 0) & (labels.hour_start >= DEVICE_FAILURE_TIME)]
    assert set(failed.working_sensors) == {0}
    assert (
        compute_error_rate(failed, "is_present")
        < compute_error_rate(failed, "any_firing") / 3
    )


def test_each_room_converges_independently(monkeypatch):
    steps = np.arange(14 * 96)
    hour_of_day = steps // 4 % 24
    occupied = (hour_of_day >= 9) & (hour_of_day < 17) & (steps // 12 % 3 > 0)
    activation_probs = np.where(occupied[:, None], [0.95, 0.6, 0.3], 0.015)
    activations = (
        np.random.default_rng(2).random(activation_probs.shape) < activation_probs
    ).astype(float)

    def fit(observations):
        return presence._fit_hmms(
            observations, np.ones_like(observations), hour_of_day
        )[0]

    converged = fit(activations)
    assert converged == pytest.approx(
        np.hstack([fit(activations[:, [room]]) for room in range(3)])
    )
    monkeypatch.setattr(presence, "TOLERANCE", 1e-7)
    reference = fit(activations)
    monkeypatch.setattr(presence, "TOLERANCE", 1)
    assert (
        np.abs(converged - reference).mean(axis=0).max()
        < 0.005
        < np.abs(fit(activations) - reference).mean(axis=0).max()
    )


@pytest.mark.parametrize(
    "tables, rooms", [("awkward_dir", 5), ("short_dir", 2), ("empty_dir", 0)]
)
def test_output_covers_every_hour_for_each_room_with_readings(
    spark, request, tables, rooms
):
    result = frame(
        QUERIES["infer_hidden_presence"](spark, request.getfixturevalue(tables))
    )
    assert len(result) == rooms * result.hour_start.nunique()
    assert (
        result.presence_probability.between(0, 1).all()
        and (result.working_sensors >= 0).all()
    )
