"""Jobs that return one result DataFrame and publish supporting tables to an output directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Predictor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roomtide.functions import clock
from roomtide.functions.clock import TimeLike, HourRange
from roomtide.models import clusters, experiments
from roomtide.models.classifier import DEFAULT_FEATURES, FIRST_TRAINING_SLOT
from roomtide.models.configured import ConfiguredModels
from roomtide.models.encoding import device_positions, one_hot_vectors
from roomtide.operators import matrices, profile, roc, sketches
from roomtide.operators.activity import Activity
from roomtide.operators.features import (
    KEY_COLUMNS,
    LABEL,
    SEASONAL_RATES,
    build_features,
)
from roomtide.session import run_concurrently
from roomtide.sources.versioned import publish
from roomtide.sources.workspace import materialize


def explore_readings(readings: DataFrame, output_dir: str) -> DataFrame:
    """Return the column profile and publish ``value_counts``, ``hour_by_day`` and ``hour_by_week``."""
    activity = Activity.from_readings(readings)
    publish_tasks = [
        lambda: publish(
            profile.value_counts(readings, "device_activated"),
            f"{output_dir}/value_counts",
        ),
        lambda: publish_activity_matrix(
            activity, matrices.DAY, f"{output_dir}/hour_by_day"
        ),
        lambda: publish_activity_matrix(
            activity, matrices.WEEK, f"{output_dir}/hour_by_week"
        ),
    ]
    run_concurrently(readings.sparkSession, lambda task: task(), publish_tasks)
    return profile.profile_columns(readings)


def publish_activity_matrix(
    activity: Activity, period: matrices.Period, path: str
) -> DataFrame:
    """Publish an activity matrix with one column per period, and return it with those columns packed into an array."""
    wide_df = publish(
        matrices.pivot_to_wide(
            matrices.build_activity_matrix(activity, period), activity, period
        ),
        path,
    )
    array_expr = f"CAST(array({', '.join(period.column_names(activity))}) AS array<int>) AS {period.name}s"
    return wide_df.selectExpr("device", period.row_name, array_expr)


def encode_features(
    readings: DataFrame, cutoff: TimeLike, known_before: TimeLike, positions_path: str
) -> DataFrame:
    """Return one-hot feature vectors for the training and forecast rows, and publish the device positions for scoring.

    The encoding covers devices that were active before ``known_before``, which must fall exactly on the hour.
    """
    activity = Activity.from_readings(readings, cutoff)
    numeric_features = [feature for feature in DEFAULT_FEATURES if feature != "device"]
    active_days = activity.before(clock.to_exact_epoch_hour(known_before)).days.filter(
        col("active_mask") != 0
    )
    positions = publish(
        device_positions(
            active_days.select("device").distinct(), len(numeric_features)
        ),
        positions_path,
    )

    has_daily_rate, has_weekly_rate = (col(rate).isNotNull() for rate in SEASONAL_RATES)
    is_eligible = (col("type") == "predict") | (
        (col("hour_slot") >= FIRST_TRAINING_SLOT) & has_daily_rate & has_weekly_rate
    )
    features_df = build_features(
        activity, HourRange.horizon(cutoff), numeric_features
    ).filter(is_eligible)
    return one_hot_vectors(features_df, numeric_features, positions).select(
        *KEY_COLUMNS, "type", "width", "positions", "entries"
    )


def evaluate_model(
    readings: DataFrame, output_dir: str, classifier: Predictor | None = None
) -> DataFrame:
    """Return the calendar-only model's ROC AUC on a random 20% holdout, and publish ``held_out`` and ``roc_curve``."""
    evaluation = experiments.evaluate_holdout(
        Activity.from_readings(readings), classifier=classifier
    )
    label_counts = roc.count_labels_by_score(
        publish(evaluation.held_out, f"{output_dir}/held_out"), [], "probability", LABEL
    )
    curve_df, auc_df = roc.roc_curve_and_auc(label_counts)
    publish(curve_df, f"{output_dir}/roc_curve")
    return auc_df.select(
        lit(evaluation.training.rows).cast("long").alias("train_rows"),
        (col("positives") + col("negatives")).alias("test_rows"),
        (col("positives") + evaluation.training.active_rows).alias("active_rows"),
        "auc",
    )


def split_predictions(
    models: ConfiguredModels, output_dir: str, split_names: Sequence[str] | None = None
) -> DataFrame:
    """Publish and return the models' ``predictions``, and publish a ``roc_curve`` per model, split and train/test set."""
    predictions = publish(models.predictions(split_names), f"{output_dir}/predictions")
    group_cols = ["config_name", "split_name", "is_test"]
    label_counts = roc.count_labels_by_score(
        predictions.dropna(subset=LABEL), group_cols, "probability", LABEL
    )
    publish(roc.roc_curve(label_counts, group_cols), f"{output_dir}/roc_curve")
    return predictions


def walk_forward_backtest(
    readings: DataFrame, cutoffs: Sequence[TimeLike], scores_path: str
) -> DataFrame:
    """Return the backtest forecasts alongside the actuals, and publish accuracy and ROC AUC per cutoff."""
    backtest = materialize(experiments.run_walk_forward_backtest(readings, cutoffs))
    publish(experiments.backtest_scores(backtest), scores_path)
    return backtest


def tune_forest(activity: Activity, model_path: str) -> DataFrame:
    """Return each forest's validation AUC, and save the best model with its tree count and maximum depth."""
    results, best_model = experiments.tune_forest(activity)
    if best_model is not None:
        metadata = (
            results.filter("is_best").select("n_estimators", "max_depth", "auc").first()
        )
        best_model.save(results.sparkSession, model_path, **metadata.asDict())
    return results


def run_usage_clustering(readings: DataFrame, means_path: str) -> DataFrame:
    """Return each device's cluster assignment, and publish each cluster's mean weekly profile."""
    clustering = clusters.fit_usage_clusters(Activity.from_readings(readings))
    publish(clustering.means, means_path)
    return clustering.members


def active_devices(readings: DataFrame, summaries_path: str) -> DataFrame:
    """Publish one sketch per day, and return daily and weekly active device estimates based only on those sketches."""
    return sketches.active_devices(
        publish(sketches.daily_summaries(readings), summaries_path)
    )
