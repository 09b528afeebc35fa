"""Tests for configured model predictions: query plan efficiency and parity with the underlying models."""

from unittest.mock import patch

import pytest

from roomtide.functions.clock import HourRange
from roomtide.models import configured
from roomtide.models.classifier import filter_complete_rows
from roomtide.operators import splits
from roomtide.operators.activity import Activity
from roomtide.operators.features import SEASONAL_RATES, modelling_table
from roomtide.sources.workspace import materialize
from tests.samples import CUTOFF, make_edge_case_readings
from tests.support import assert_same_rows, readings, settings

PILOT_SPLIT = splits.Split(
    "pilot", 0.25, 168, 1000, devices=["desk", "desk", "far", None]
)
LATE_SPLIT = splits.Split("late", 0.1, 1001)


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        modelling_table(
            readings(spark, make_edge_case_readings()), CUTOFF, SEASONAL_RATES
        )
    )


@pytest.fixture(scope="module")
def models(spark):
    config = configured.ModelConfig(
        "linear", "logistic_regression", SEASONAL_RATES, "pilot", "late"
    )
    activity = Activity.from_readings(
        readings(spark, make_edge_case_readings()), CUTOFF
    )
    return configured.ConfiguredModels(
        activity, HourRange.horizon(CUTOFF), [config], [PILOT_SPLIT, LATE_SPLIT]
    )


def test_predictions_use_broadcast_join_and_do_not_resample_holdout(models, capsys):
    with patch.object(
        configured, "holdout_flag", wraps=splits.holdout_flag
    ) as holdout_spy:
        models.predictions(["pilot"]).explain()
    plan = capsys.readouterr().out
    assert (
        "BroadcastHashJoin" in plan
        and "ShuffledHashJoin" not in plan
        and "UDF" not in plan
    )
    holdout_spy.assert_not_called()


def test_predictions_match_mllib_on_configured_splits(models, rows):
    actual_df = models.predictions().drop("config_name").dropna()
    expected_df = models.models["linear"].model.predict(
        splits.train_test_split(rows, [PILOT_SPLIT, LATE_SPLIT])
    )
    assert_same_rows(
        actual_df,
        filter_complete_rows(expected_df, SEASONAL_RATES).select(*actual_df.columns),
    )


def test_device_list_over_broadcast_limit_selects_same_rows(
    spark, rows, monkeypatch, capsys
):
    broadcast_join_df = splits.select_splits(rows, [PILOT_SPLIT])
    monkeypatch.setattr(splits, "MAX_BROADCAST_ROWS", 3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_join_df = splits.select_splits(rows, [PILOT_SPLIT])
        shuffle_join_df.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert_same_rows(shuffle_join_df, broadcast_join_df)
