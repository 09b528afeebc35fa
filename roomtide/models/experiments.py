"""Model evaluation experiments: holdouts, backtests, hyperparameter tuning and feature set comparisons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.ml import Predictor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from roomtide.functions import clock
from roomtide.functions.clock import HOURS_PER_WEEK, TimeLike, HourRange
from roomtide.functions.confusion import accuracy, binarize_rate, confusion_counts
from roomtide.models.classifier import (
    CALENDAR_FEATURES,
    DEFAULT_FEATURES,
    FIRST_TRAINING_SLOT,
    OccupancyModel,
    TrainingSet,
    make_classifier,
    make_small_forest,
    filter_training_rows,
)
from roomtide.models.encoding import device_positions
from roomtide.models.forecaster import Forecaster
from roomtide.operators.activity import Activity, build_day_masks, combine_days
from roomtide.operators.features import (
    HISTORY_FEATURES,
    KEY_COLUMNS,
    LABEL,
    build_features,
    build_horizon_features,
)
from roomtide.operators.roc import roc_auc, count_labels_by_score
from roomtide.operators.scoring import with_actuals_from_day_masks
from roomtide.operators.splits import Split, train_test_split
from roomtide.session import run_concurrently, create_small_dataframe
from roomtide.sources.workspace import materialize

# Experiments train on the slots up to this one, 55 days after the origin, and validate on later ones.
LAST_TRAINING_SLOT = 1320
EXPERIMENT_SPLIT = Split(
    "experiment",
    test_perc=0.2,
    start_hour=FIRST_TRAINING_SLOT,
    end_hour=LAST_TRAINING_SLOT,
)
FEATURE_SETS = {
    "calendar": CALENDAR_FEATURES,
    "default": DEFAULT_FEATURES,
    "all": (*CALENDAR_FEATURES, *HISTORY_FEATURES),
}


@dataclass(frozen=True)
class HoldoutResult:
    """The training set of a split, and its held-out rows with their label and predicted ``probability``."""

    training: TrainingSet
    held_out: DataFrame


def evaluate_holdout(
    activity: Activity,
    split: Split = EXPERIMENT_SPLIT,
    features: Sequence[str] = CALENDAR_FEATURES,
    classifier: Predictor | None = None,
) -> HoldoutResult:
    """Fit the encoding and the model on a split's training rows only, then score its holdout."""
    df = train_test_split(
        build_features(activity, features=features).dropna(subset=list(features)),
        [split],
    )
    training = TrainingSet.from_rows(df.filter(~col("is_test")), features)
    holdout_df = df.filter("is_test")
    if training.rows:
        holdout_df = training.fit(classifier).predict(holdout_df)
    else:
        holdout_df = holdout_df.withColumn("probability", lit(None).cast("double"))
    return HoldoutResult(
        training, holdout_df.select(*KEY_COLUMNS, LABEL, "probability")
    )


def split_by_time(
    df: DataFrame, last_training_slot: int
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows, up to and including ``last_training_slot``, and later validation rows."""
    is_train = col("hour_slot") <= last_training_slot
    return df.filter(is_train), df.filter(~is_train)


def tune_forest(
    activity: Activity,
    tree_counts: Sequence[int] = (20, 100),
    depths: Sequence[int] = (4, 8, 12),
    last_training_slot: int = LAST_TRAINING_SLOT,
) -> tuple[DataFrame, Forecaster | None]:
    """Run a grid search over the random forest's tree count and depth.

    Returns the validation AUC of each combination and the best forecaster. Ties go to the smaller forest.
    """
    spark = activity.days.sparkSession
    df = filter_training_rows(build_features(activity, features=DEFAULT_FEATURES))
    train_df, validation_df = split_by_time(df, last_training_slot)
    training = TrainingSet.from_rows(train_df)
    validation_df = materialize(validation_df)
    validation_rows = validation_df.count()

    def evaluate(params: tuple[int, int]) -> tuple[OccupancyModel | None, float | None]:
        if not training.rows:
            return None, None
        model = training.fit(make_classifier("random_forest", *params))
        return model, model.evaluate(validation_df)[1]

    # Submit the largest forests first so that the smaller ones can use the remaining idle capacity.
    grid = sorted(product(tree_counts, depths), reverse=True)
    models, aucs = (
        dict(zip(grid, values))
        for values in zip(*run_concurrently(spark, evaluate, grid))
    )
    best_params = max(
        sorted(grid), key=lambda params: -1.0 if aucs[params] is None else aucs[params]
    )

    results = create_small_dataframe(
        spark,
        [
            (
                *params,
                training.rows,
                validation_rows,
                aucs[params],
                params == best_params,
            )
            for params in sorted(grid)
        ],
        "n_estimators int, max_depth int, train_rows bigint, validation_rows bigint, auc double, is_best boolean",
    )
    return results, (
        Forecaster(models[best_params], activity.span.origin) if training.rows else None
    )


def compare_feature_sets(
    activity: Activity,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    last_training_slot: int = LAST_TRAINING_SLOT,
) -> DataFrame:
    """Return the validation AUC per feature set, using the same forest settings and only rows with every feature."""
    spark = activity.days.sparkSession
    all_features = sorted(
        {feature for features in feature_sets.values() for feature in features}
    )
    df = filter_training_rows(
        build_features(activity, features=all_features), all_features
    )
    train_df, validation_df = split_by_time(df, last_training_slot)

    def evaluate(name: str) -> tuple:
        training = TrainingSet.from_rows(train_df, feature_sets[name])
        if not training.rows:
            return name, 0, validation_df.count(), None
        return (
            name,
            training.rows,
            *training.fit(make_small_forest()).evaluate(validation_df),
        )

    results = run_concurrently(spark, evaluate, feature_sets)
    return create_small_dataframe(
        spark,
        results,
        "feature_set string, train_rows bigint, validation_rows bigint, auc double",
    )


def unseen_device_validation(activity: Activity, num_folds: int = 3) -> DataFrame:
    """Run k-fold cross-validation grouped by device and count each device's correctly predicted hours."""
    df = filter_training_rows(build_features(activity, features=DEFAULT_FEATURES))
    devices = df.groupBy("device").agg(
        count("*").alias("hours"),
        F.sum(LABEL).alias("active_hours"),
        count_if(binarize_rate("weekly_activation_rate") == col(LABEL)).alias(
            "baseline_correct"
        ),
    )
    numbered = device_positions(materialize(devices))
    devices = materialize(
        numbered.withColumn("fold", (col("position") % num_folds).cast("int"))
    )
    df = df.join(devices.select("device", "fold").hint("shuffle_hash"), "device")

    def evaluate_fold(fold: int) -> DataFrame:
        in_fold = col("fold") == fold
        training = TrainingSet.from_rows(df.filter(~in_fold))
        if not training.rows:
            return devices.filter(in_fold).select(
                "device", lit(None).cast("long").alias("correct_hours")
            )
        predictions = training.fit(make_small_forest()).predict(df.filter(in_fold))
        correct_count = count_if(col("activation_predicted") == col(LABEL))
        return materialize(
            predictions.groupBy("device").agg(correct_count.alias("correct_hours"))
        )

    fold_results = reduce(
        DataFrame.unionByName,
        run_concurrently(df.sparkSession, evaluate_fold, range(num_folds)),
    )
    return devices.join(fold_results, "device").select(
        "device", "fold", "hours", "active_hours", "baseline_correct", "correct_hours"
    )


def run_walk_forward_backtest(
    readings: DataFrame, cutoffs: Sequence[TimeLike]
) -> DataFrame:
    """Refit and forecast at each cut-off using the readings up to it, then join the ``actual`` values.

    A cut-off with a week of history or less has no training rows and falls back to the daily activation rate.
    """
    cutoffs = sorted(map(clock.as_datetime, cutoffs))
    # Bucket each reading by the number of cut-offs before it (``era``), so that one scan serves all cut-offs.
    cutoff_bucket = sum(
        (col("time") > clock.timestamp_ntz_lit(cutoff)).cast("int")
        for cutoff in cutoffs
    )
    day_masks = materialize(build_day_masks(readings, cutoff_bucket.alias("era")))

    def forecast_at_cutoff(index: int) -> DataFrame:
        horizon = HourRange.horizon(cutoffs[index])
        activity = Activity.from_days(
            combine_days(day_masks.filter(col("era") <= index))
        ).before(horizon.first_hour)
        if activity.span.hours > HOURS_PER_WEEK:
            df = Forecaster.fit(activity, make_small_forest()).forecast(
                activity, horizon
            )
        else:
            df = build_horizon_features(activity, horizon, DEFAULT_FEATURES)
            df = df.withColumn(
                "probability", coalesce("daily_activation_rate", lit(0.0))
            )
        cutoff = clock.timestamp_ntz_lit(cutoffs[index]).alias("cutoff")
        return materialize(
            df.select(cutoff, "device", "time", "weekly_activation_rate", "probability")
        )

    forecasts = reduce(
        DataFrame.unionByName,
        run_concurrently(
            readings.sparkSession, forecast_at_cutoff, range(len(cutoffs))
        ),
    )
    return with_actuals_from_day_masks(forecasts, combine_days(day_masks)).select(
        "cutoff", "device", "time", "actual", "weekly_activation_rate", "probability"
    )


def backtest_scores(backtest: DataFrame) -> DataFrame:
    """Return confusion counts, accuracy and ROC AUC per cut-off of :func:`run_walk_forward_backtest`."""
    predicted = (col("probability") > 0.5).cast("int")
    counts = (
        backtest.groupBy("cutoff")
        .agg(*confusion_counts(predicted, "actual"))
        .withColumn("accuracy", accuracy())
    )
    return counts.join(
        roc_auc(count_labels_by_score(backtest, ["cutoff"], "probability"), ["cutoff"]),
        "cutoff",
    )
