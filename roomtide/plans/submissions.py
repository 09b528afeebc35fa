"""Validation, publishing and scoring of forecasts submitted by teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtide.jobs import serving
from roomtide.operators import isotonic, roc, scoring, submissions
from roomtide.sources.batches import split_into_batches
from roomtide.sources.tables import load_readings, load_table
from roomtide.sources.workspace import unique_path


def validate_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run has exactly one 0/1 prediction per device for each of its 24 horizon hours."""
    return submissions.validate_runs(_load_forecasts(spark, data_dir))


def export_forecast_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each run as a sorted CSV file and return the lines written."""
    return serving.export_runs(
        _load_forecasts(spark, data_dir), unique_path(spark, "runs")
    )


def upsert_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the runs in two batches and return the serving table of each predictor's latest forecasts."""
    path = unique_path(spark, "latest_forecasts")
    for batch_df in split_into_batches(
        _load_forecasts(spark, data_dir), col("run_id"), 2
    ):
        serving.upsert_latest_forecasts(batch_df, path)
    return serving.get_forecast_table(spark, path).read()


def score_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts and accuracy against actual sensor readings."""
    return scoring.score_forecasts(
        _load_forecasts(spark, data_dir),
        load_readings(spark, data_dir),
        ["run_id", "predictor"],
    )


def accuracy_by_lead_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's accuracy for every lead hour of the horizon."""
    return scoring.accuracy_by_lead_hour(
        _load_forecasts(spark, data_dir), load_readings(spark, data_dir)
    )


def hardest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predictor's ten lowest-accuracy devices, with their rooms."""
    device_rooms = load_table(spark, data_dir, "device_rooms")
    return scoring.hardest_devices(
        _load_forecasts(spark, data_dir), load_readings(spark, data_dir), device_rooms
    )


def accuracy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each predictor's accuracy, with errors clustered by device."""
    return scoring.accuracy_intervals(
        _load_forecasts(spark, data_dir), load_readings(spark, data_dir)
    )


def compare_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictors pairwise, using only the hours that both forecast from the same cutoff."""
    return scoring.compare_predictors(
        _load_forecasts(spark, data_dir), load_readings(spark, data_dir)
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each predictor's predicted probabilities with observed occupancy rates."""
    return scoring.build_calibration_table(
        _load_forecasts(spark, data_dir), load_readings(spark, data_dir)
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression per predictor to map its scores to calibrated occupancy probabilities."""
    return isotonic.fit_isotonic_regression(
        _load_score_counts(spark, data_dir), "predictor"
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's full ROC curve."""
    return roc.roc_curve(_load_score_counts(spark, data_dir), ["predictor"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's exact ROC AUC, which is null for predictors without scores."""
    auc_df = roc.roc_auc(_load_score_counts(spark, data_dir), ["predictor"])
    predictors = _load_forecasts(spark, data_dir).select("predictor").distinct()
    return predictors.join(auc_df, "predictor", "left").fillna(
        0, ["positives", "negatives"]
    )


def best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximizes each predictor's classification accuracy."""
    return roc.find_best_thresholds(_load_score_counts(spark, data_dir), ["predictor"])


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a binned 101-point ROC curve for plotting, and its AUC, for each predictor."""
    return roc.binned_roc_curve(_load_scored_rows(spark, data_dir), "predictor")


def _load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "submitted_forecasts")


def _load_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.with_actuals(
        _load_forecasts(spark, data_dir).filter(scoring.has_valid_score()),
        load_readings(spark, data_dir),
    )


def _load_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.count_labels_by_score(_load_scored_rows(spark, data_dir), ["predictor"])
