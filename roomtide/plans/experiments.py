"""Model evaluation, tuning and interpretation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.functions.clock import HourRange
from roomtide.jobs import reports
from roomtide.models import configured, experiments, importance, linear, rules
from roomtide.operators.activity import Activity
from roomtide.operators.splits import parse_split_configs
from roomtide.plans.dates import BACKTEST_CUTOFFS, FORECAST_CUTOFF
from roomtide.sources.tables import collect_configs, load_readings, load_table
from roomtide.sources.workspace import unique_path


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the calendar-only random forest's ROC AUC on a 20% holdout, and write the holdout rows and ROC curve."""
    return reports.evaluate_model(
        load_readings(spark, data_dir), unique_path(spark, "evaluation")
    )


def fit_configured_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored model configuration, fit it on its named split and evaluate it on another."""
    return _load_configured_models(spark, data_dir).summary()


def configured_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured model's predictions on the train and test sets of its splits, and write the ROC points."""
    return reports.split_predictions(
        _load_configured_models(spark, data_dir),
        unique_path(spark, "split_predictions"),
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model forecasts alongside actuals for four historical cutoffs, and write the metrics per cutoff."""
    scores_path = unique_path(spark, "backtest_scores")
    return reports.walk_forward_backtest(
        load_readings(spark, data_dir), BACKTEST_CUTOFFS, scores_path
    )


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's tree count and depth on a later validation period, and save the best model."""
    return reports.tune_forest(
        _load_history(spark, data_dir), unique_path(spark, "best_forest")
    )


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gain from adding the history features to the calendar features."""
    return experiments.compare_feature_sets(_load_history(spark, data_dir))


def unseen_device_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on devices held out from training."""
    return experiments.unseen_device_validation(_load_history(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default random forest's feature importances, including the device feature."""
    return importance.feature_importance(_load_history(spark, data_dir))


def logistic_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small logistic regression on the lag and rate features and return its coefficients."""
    return linear.logistic_rate_model(_load_history(spark, data_dir))


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest five rule-based baselines over the full history and return daily metrics."""
    return rules.baseline_backtest(
        Activity.from_readings(load_readings(spark, data_dir))
    )


def history_length_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the final week using one to eight weeks of history, to show whether more data would help."""
    return rules.history_length_curve(
        Activity.from_readings(load_readings(spark, data_dir))
    )


def _load_history(spark: SparkSession, data_dir: str) -> Activity:
    return Activity.from_readings(load_readings(spark, data_dir), FORECAST_CUTOFF)


def _load_configured_models(
    spark: SparkSession, data_dir: str
) -> configured.ConfiguredModels:
    configs = list(
        map(
            configured.ModelConfig.from_config,
            collect_configs(load_table(spark, data_dir, "model_configs")),
        )
    )
    splits = parse_split_configs(load_table(spark, data_dir, "split_configs"))
    return configured.ConfiguredModels(
        _load_history(spark, data_dir),
        HourRange.horizon(FORECAST_CUTOFF),
        configs,
        splits,
    )
