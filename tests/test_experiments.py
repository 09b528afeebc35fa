"""Check experiment row counts against reference SQL and ROC AUC against simple baselines."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from roomtide.jobs import reports
from roomtide.models import experiments, importance
from roomtide.models.classifier import (
    DEFAULT_FEATURES,
    OccupancyModel,
    make_classifier,
    make_small_forest,
)
from roomtide.operators.activity import Activity
from roomtide.operators.features import HISTORY_FEATURES, LAG_FEATURES, SEASONAL_RATES
from roomtide.plans.dates import BACKTEST_CUTOFFS
from roomtide.plans.shared_sql import ACTIVE_HOURS_CTE, build_modelling_cte
from roomtide.sources.tables import load_readings
from roomtide.sources.versioned import read_published
from tests.samples import CUTOFF, EDGE_CASE_DEVICE_NAMES
from tests.support import (
    QUERIES,
    auc,
    frame,
    collect_sorted_rows,
    run_sql_to_pandas,
    get_reference_sql,
    squared_error,
)


def load_training_data(data_dir, features=DEFAULT_FEATURES):
    rows = run_sql_to_pandas(data_dir, get_reference_sql("modelling_table"))
    return rows[rows.hour_slot >= 168].dropna(subset=["is_active", *features])


def test_holdout_evaluation(spark, small_dir, tmp_path):
    result = reports.evaluate_model(
        load_readings(spark, small_dir), str(tmp_path)
    ).first()
    rows = run_sql_to_pandas(small_dir, get_reference_sql("hourly_panel")).query(
        "168 <= hour_slot <= 1320"
    )
    test_row_count = math.ceil(len(rows) / 5)
    assert result[:3] == (
        len(rows) - test_row_count,
        test_row_count,
        rows.is_active.sum(),
    )
    hourly_rate = rows.groupby("hour_of_week").is_active.transform("mean")
    device_hourly_rate = rows.groupby(["hour_of_week", "device"]).is_active.transform(
        "mean"
    )
    assert (
        auc(hourly_rate, rows.is_active)
        <= result.auc
        <= auc(device_hourly_rate, rows.is_active)
    )

    holdout = frame(read_published(spark, f"{tmp_path}/held_out"))
    roc_curve = frame(read_published(spark, f"{tmp_path}/roc_curve")).sort_values(
        "point_no"
    )
    assert auc(holdout.probability, holdout.is_active) == pytest.approx(result.auc)
    assert np.trapezoid(roc_curve.tpr, roc_curve.fpr) == pytest.approx(result.auc)


def test_invalid_and_untrainable_configs_do_not_block_valid_configs(spark, awkward_dir):
    result = frame(QUERIES["fit_configured_models"](spark, awkward_dir)).set_index(
        "config_name"
    )
    assert result.groupby("status").groups.keys() == {
        "fitted",
        "untrainable",
        "invalid",
    }
    assert set(result.index[result.status == "untrainable"]) == {"too_early", "no_rows"}
    invalid_configs = {"leaky", "null_feature", "no_features", "no_class", "lost_split"}
    assert set(result.index[result.status == "invalid"]) == invalid_configs
    assert (
        result[result.status != "fitted"].drop(columns="status").isna().all(axis=None)
    )
    assert result.eval_rows["boosted"] == 0 and math.isnan(result.auc["boosted"])
    assert result.auc["all_held_out"] == 0.5

    rows = load_training_data(awkward_dir)
    validation = rows[rows.hour_slot > 1000]
    baseline_auc = max(
        auc(validation[rate], validation.is_active) for rate in SEASONAL_RATES
    )
    for name in ("forest", "tree", "linear"):
        assert (result.fit_rows[name], result.eval_rows[name]) == (
            len(rows) - len(validation),
            len(validation),
        )
        assert result.auc[name] >= baseline_auc - 0.05


def test_tuning_selects_and_saves_best_forest(spark, small_dir, tmp_path):
    activity = Activity.from_readings(load_readings(spark, small_dir), CUTOFF)
    result = frame(reports.tune_forest(activity, str(tmp_path)))
    rows = load_training_data(small_dir)
    validation = rows[rows.hour_slot > 1320]
    assert (
        list(zip(result.train_rows, result.validation_rows))
        == [(len(rows) - len(validation), len(validation))] * 6
    )
    (best,) = result[result.is_best].itertuples()
    assert best.auc == result.auc.max()
    assert (
        result.auc.min()
        >= auc(validation.weekly_activation_rate, validation.is_active) - 0.01
    )

    model, metadata = OccupancyModel.load(spark, str(tmp_path))
    assert (model.classifier.getNumTrees, model.classifier.getMaxDepth()) == (
        best.n_estimators,
        best.max_depth,
    )
    assert metadata == dict(
        origin="2016-07-01",
        n_estimators=best.n_estimators,
        max_depth=best.max_depth,
        auc=best.auc,
    )


def test_calendar_and_history_feature_sets_meet_baseline_auc(spark, small_dir):
    result = frame(QUERIES["compare_feature_sets"](spark, small_dir)).set_index(
        "feature_set"
    )
    rows = load_training_data(small_dir, HISTORY_FEATURES)
    train = rows[rows.hour_slot <= 1320]
    validation = rows[rows.hour_slot > 1320]
    assert (set(result.train_rows), set(result.validation_rows)) == (
        {len(train)},
        {len(validation)},
    )
    hourly_rate = validation.hour_of_week.map(
        train.groupby("hour_of_week").is_active.mean()
    )
    assert result.auc["calendar"] >= auc(hourly_rate, validation.is_active)
    assert min(result.auc["default"], result.auc["all"]) >= auc(
        validation.weekly_activation_rate, validation.is_active
    )


def test_unseen_device_accuracy_is_comparable_to_weekly_baseline(spark, awkward_dir):
    result = frame(QUERIES["unseen_device_validation"](spark, awkward_dir)).sort_values(
        "device"
    )
    rows = load_training_data(awkward_dir)
    rows["right"] = (rows.weekly_activation_rate >= 0.5) == rows.is_active
    expected = (
        rows.groupby("device")
        .agg({"hour_slot": "count", "is_active": "sum", "right": "sum"})
        .reset_index()
    )
    counts = result[["device", "hours", "active_hours", "baseline_correct"]]
    assert counts.to_numpy().tolist() == expected.to_numpy().tolist()
    assert result.fold.tolist() == [i % 3 for i in range(len(result))]
    assert result.correct_hours.sum() >= result.baseline_correct.sum() - 0.01 * len(
        rows
    )


def test_single_device_cross_validation_returns_null_score(spark, awkward_dir):
    activity = Activity.from_readings(
        load_readings(spark, awkward_dir).where("device = 'desk'")
    )
    assert collect_sorted_rows(
        experiments.unseen_device_validation(activity).select("fold", "correct_hours")
    ) == [(0, None)]


def test_walk_forward_backtest_uses_only_history_up_to_each_cutoff(
    spark, awkward_dir, tmp_path
):
    history = load_readings(spark, awkward_dir)
    result = frame(
        reports.walk_forward_backtest(history, BACKTEST_CUTOFFS, str(tmp_path))
    )
    active_keys = set(
        run_sql_to_pandas(
            awkward_dir, f"WITH {ACTIVE_HOURS_CTE} FROM active"
        ).itertuples(index=False, name=None)
    )
    assert result.actual.tolist() == [
        int(key in active_keys) for key in zip(result.device, result.time)
    ]
    assert squared_error(result.probability, result.actual) <= squared_error(
        result.weekly_activation_rate, result.actual
    )

    scores = frame(read_published(spark, str(tmp_path))).set_index("cutoff")
    columns = ["device", "time", "weekly_activation_rate"]
    for cutoff in BACKTEST_CUTOFFS:
        rows = result[result.cutoff == cutoff]
        expected = run_sql_to_pandas(
            awkward_dir,
            f"WITH {build_modelling_cte(cutoff)} FROM modelling WHERE type = 'predict'",
        )
        assert (
            len(rows)
            == len(expected)
            == len(rows[columns].round(9).merge(expected[columns].round(9)))
        )
        assert (
            scores.accuracy[cutoff] == ((rows.probability > 0.5) == rows.actual).mean()
        )
        assert scores.auc[cutoff] == pytest.approx(auc(rows.probability, rows.actual))

    first_cutoff = BACKTEST_CUTOFFS[0]
    truncated_result = frame(
        experiments.run_walk_forward_backtest(
            history.where(f"time <= TIMESTAMP_NTZ '{first_cutoff}'"), [first_cutoff]
        )
    )
    assert len(truncated_result) == len(
        truncated_result.drop(columns="actual").merge(result)
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_logistic_coefficients_match_newton_method_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    terms = ["intercept", *LAG_FEATURES, *SEASONAL_RATES]
    rows = load_training_data(data_dir, terms[1:]).assign(intercept=1)
    features = rows[terms].to_numpy()
    labels = rows.is_active.to_numpy()
    weights = np.zeros(5)
    l2_penalty = np.diag([0, *[0.001] * 4])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features / len(rows)
            + l2_penalty
        )
        weights -= np.linalg.solve(
            hessian,
            features.T @ (probabilities - labels) / len(rows) + l2_penalty @ weights,
        )

    result = (
        frame(QUERIES["logistic_rate_model"](spark, data_dir))
        .set_index("term")
        .loc[terms]
    )
    assert result.coefficient.to_numpy() == pytest.approx(weights, abs=2e-4)
    assert set(result.train_rows) == {len(rows)}


def test_unused_features_have_zero_importance(spark, small_dir):
    activity = Activity.from_readings(load_readings(spark, small_dir))
    result = frame(
        importance.feature_importance(
            activity, make_classifier("decision_tree", max_depth=1)
        )
    )
    assert sorted(result.feature) == sorted(DEFAULT_FEATURES)
    top_feature = result.iloc[0]
    unused_importances = result.iloc[1:, 2:]
    assert top_feature.feature in SEASONAL_RATES
    assert (
        (top_feature.place, top_feature.impurity_share) == (1, 1)
        and top_feature.brier_increase > 0.02
        and top_feature.auc_drop > 0.2
    )
    assert unused_importances.to_numpy() == pytest.approx(0, abs=1e-12)


def test_default_forest_has_100_deep_trees(spark, awkward_dir):
    trees = frame(QUERIES["fit_random_forest"](spark, awkward_dir))
    assert len(trees) == 100 and trees.depth.max() > 12


@pytest.mark.parametrize("tables", ["short_dir", "empty_dir"])
def test_experiments_handle_empty_training_set(spark, request, tables):
    def run_query(name):
        return collect_sorted_rows(
            QUERIES[name](spark, request.getfixturevalue(tables))
        )

    assert run_query("evaluate_model") == [(0, 0, 0, None)]
    assert {row[1:] for row in run_query("compare_feature_sets")} == {(0, 0, None)}
    assert [row for row in run_query("tune_forest") if row[-1]] == [
        (20, 4, 0, 0, None, True)
    ]
    assert {row[1:] for row in run_query("logistic_rate_model")} == {(None, 0)}
    assert run_query("unseen_device_validation") == []


def test_probabilities_preserve_ranking_for_rarely_active_devices(
    spark, awkward_dir, tmp_path
):
    sparse_readings = load_readings(spark, awkward_dir).where(
        col("device").isin(EDGE_CASE_DEVICE_NAMES)
    )
    assert (
        reports.evaluate_model(sparse_readings, str(tmp_path), make_small_forest())
        .first()
        .auc
        > 0.7
    )
