"""Tests for model queries and sort order on synthetic readings with known ground truth."""

import math
import random

import pytest
from pyspark.sql.functions import concat, lit, sequence, transform

from roomtide.functions.clock import HourRange
from roomtide.jobs import reports
from roomtide.models import experiments
from roomtide.models.classifier import (
    DEFAULT_FEATURES,
    TrainingSet,
    filter_training_rows,
)
from roomtide.models.configured import ConfiguredModels, ModelConfig
from roomtide.operators.activity import Activity
from roomtide.operators.features import modelling_table
from roomtide.operators.splits import Split, parse_split_configs, select_splits
from roomtide.sources.versioned import read_published
from tests.samples import CUTOFF, is_scheduled, make_weekly_readings
from tests.support import (
    HOUR,
    QUERIES,
    at,
    auc,
    frame,
    readings,
    collect_sorted_rows,
    shuffle_readings,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def schedule_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("schedule"), device_activations=make_weekly_readings()
    )


@pytest.mark.parametrize(
    ("name", "keys"),
    [("sort_by_slot", ["hour_slot", "device"]), ("sort_forecast", ["device", "time"])],
)
def test_sort_queries_return_rows_in_key_order(spark, schedule_dir, name, keys):
    key_values = frame(QUERIES[name](spark, schedule_dir))[keys].values.tolist()
    assert len(key_values) > 100 and key_values == sorted(key_values)


def test_holdout_split_assigns_20_percent_to_test_set(spark, schedule_dir):
    result = frame(QUERIES["holdout_split"](spark, schedule_dir))
    assert (result.hour_slot.min(), result.hour_slot.max(), len(result)) == (
        168,
        1320,
        7 * 1153,
    )
    assert result.is_test.sum() == math.ceil(len(result) / 5)
    assert result.groupby("device").is_test.mean().between(0.15, 0.25).all()


@pytest.mark.parametrize(
    "name",
    [
        "attach_prediction_keys",
        "predict_class",
        "predict_probability",
        "stream_model_retraining",
    ],
)
def test_predictions_match_weekly_schedule(spark, schedule_dir, name):
    result = frame(QUERIES[name](spark, schedule_dir))
    assert len(result.groupby(["time", "device"])) == len(result) == 7 * 24
    predicted = (
        result.activation_predicted
        if "activation_predicted" in result
        else result.probability
    )
    assert predicted.tolist() == pytest.approx(
        list(map(is_scheduled, result.time, result.device)), abs=0.2
    )
    assert "model_version" not in result or result.model_version.min() > 0


def test_random_forest_learns_schedule_from_calendar_features(spark, schedule_dir):
    row = QUERIES["fit_configured_model"](spark, schedule_dir).first()
    assert (row.status, row.fit_rows) == ("fitted", 7 * 1153) and row.auc > 0.99


def test_weekly_rate_has_highest_feature_importance_on_weekly_schedule(
    spark, schedule_dir
):
    importances = frame(QUERIES["forest_feature_importance"](spark, schedule_dir))
    assert (
        importances.feature[0] == "weekly_activation_rate"
        and importances.brier_increase[0] > 0.02
    )
    assert importances.impurity_share.sum() == pytest.approx(1)


def test_backtest_keeps_all_cutoffs_when_one_has_insufficient_history(spark):
    result = frame(
        experiments.run_walk_forward_backtest(
            readings(spark, make_weekly_readings()),
            ["2016-07-04 23:59:59", "2016-07-20 23:59:59"],
        )
    )
    early, late = (group for _, group in result.groupby("cutoff"))
    assert (
        len(early) == len(late) == 7 * 24 and auc(early.probability, early.actual) == 1
    )
    assert ((late.probability > 0.5) == late.actual).all()


def test_training_sample_is_capped_and_independent_of_row_order(spark):
    def build_training_set(readings_df):
        return TrainingSet.from_rows(
            filter_training_rows(
                modelling_table(readings_df, CUTOFF, DEFAULT_FEATURES)
            ),
            max_rows=500,
        )

    original = build_training_set(readings(spark, make_weekly_readings()))
    shuffled = build_training_set(shuffle_readings(spark, make_weekly_readings()))
    assert (original.rows, original.sample.count()) == (
        9121,
        500,
    ) and collect_sorted_rows(original.sample) == collect_sorted_rows(shuffled.sample)


def test_models_distinguish_low_activation_rates_and_report_predictions(
    spark, tmp_path
):
    rng = random.Random(3)
    rate_col = "last_weeks_device_activation_rate"
    activations = [
        (at("2016-07-01") + hour * HOUR, f"device_{device_no}")
        for device_no in range(40)
        for hour in range(62 * 24)
        if rng.random() < (0.003, 0.025)[device_no % 2]
    ]
    configs = [
        ModelConfig(
            "tree",
            "decision_tree",
            [rate_col],
            "early",
            "late",
            parameters={"minInstancesPerNode": 50},
        ),
        ModelConfig("logistic", "logistic_regression", [rate_col], "early", "late"),
        ModelConfig("devices", "decision_tree", ["device"], "early", "late"),
    ]
    splits = [Split("early", 0.2, 168, 1000), Split("late", start_hour=1001)]
    models = ConfiguredModels(
        Activity.from_readings(readings(spark, activations), CUTOFF),
        HourRange.horizon(CUTOFF),
        configs,
        splits,
    )
    assert models.models["tree"].model.classifier.getMinInstancesPerNode() == 50
    auc_by_config = dict(models.summary().select("config_name", "auc").collect())
    late_split = frame(
        modelling_table(readings(spark, activations), CUTOFF, [rate_col]).filter(
            "hour_slot > 1000 AND type = 'train'"
        )
    )
    assert (
        min(auc_by_config.values())
        > auc(late_split[rate_col], late_split.is_active) - 0.03
    )

    predictions = frame(reports.split_predictions(models, str(tmp_path)).dropna())
    eval_groups = predictions[predictions.split_name == "late"].groupby("config_name")
    assert {
        name: auc(group.probability, group.is_active) for name, group in eval_groups
    } == pytest.approx(auc_by_config)
    curves = frame(read_published(spark, f"{tmp_path}/roc_curve")).groupby(
        ["config_name", "split_name", "is_test"]
    )
    assert curves.tpr.max().tolist() == [1] * 9


def test_large_device_list_is_joined_instead_of_inlined_in_plan(spark, capsys):
    configs_df = table(spark, "split_configs", [("many", None, None, None, None, None)])
    device_names = transform(
        sequence(lit(5), lit(100_004)),
        lambda device_no: concat(lit("device_"), device_no),
    )
    modelling_df = modelling_table(
        readings(spark, make_weekly_readings("2016-07-04")), CUTOFF, ()
    )
    selected_df = select_splits(
        modelling_df,
        parse_split_configs(
            configs_df.repartition(1).withColumn("devices", device_names)
        ),
    )
    selected_df.explain()
    assert "device_99" not in capsys.readouterr().out
    assert collect_sorted_rows(selected_df.select("device").distinct()) == [
        ("device_5",),
        ("device_6",),
        ("device_7",),
    ]
