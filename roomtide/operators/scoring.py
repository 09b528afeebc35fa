"""Evaluate binary forecasts against actual sensor readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    hour,
    least,
    lit,
    percentile,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from roomtide.functions import clock, masks
from roomtide.functions.clock import HORIZON_HOURS
from roomtide.functions.confusion import accuracy, confusion_counts
from roomtide.functions.draws import (
    DEFAULT_SEED,
    uniform_to_poisson,
    random_long,
    random_uniform,
)
from roomtide.operators.activity import build_day_masks
from roomtide.operators.partitioning import skew_safe_join, repartition_by_keys


def has_valid_prediction() -> Column:
    """Check that a forecast row has a device, an hour-aligned time and a prediction of 0 or 1."""
    return coalesce(
        _has_valid_key() & col("activation_predicted").isin(0, 1), lit(False)
    )


def has_valid_score() -> Column:
    """Check that a forecast row has a device, an hour-aligned time and a score between 0 and 1."""
    return coalesce(_has_valid_key() & col("score").between(0, 1), lit(False))


def _has_valid_key() -> Column:
    return col("device").isNotNull() & clock.is_full_hour("time")


def with_actuals(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``actual``: 1 if the row's device has any reading in the hour of its ``time``, else 0."""
    # Forecasts usually cover only a few days of a long history, so read just that time range.
    first_hour, last_hour = forecasts.agg(
        clock.epoch_hour(F.min("time")), clock.epoch_hour(F.max("time"))
    ).first()
    in_range = (col("time") >= clock.hour_start(first_hour or 0)) & (
        col("time") < clock.hour_start((last_hour or 0) + 1)
    )
    return with_actuals_from_day_masks(
        forecasts, build_day_masks(readings.filter(in_range))
    )


def with_actuals_from_day_masks(
    forecasts: DataFrame, day_masks: DataFrame
) -> DataFrame:
    """Like :func:`with_actuals`, but use precomputed day masks. Each forecast row joins to at most one mask."""
    joined = skew_safe_join(
        forecasts.withColumn("day", clock.epoch_day("time")),
        day_masks,
        ["device", "day"],
        "left",
    )
    actual = coalesce(masks.bit_at("active_mask", hour("time")), lit(0))
    return joined.select(*forecasts.columns, actual.alias("actual"))


def score_forecasts(
    forecasts: DataFrame, readings: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts and accuracy per group; ``skipped`` counts the rows without a valid prediction."""
    predicted = when(has_valid_prediction(), col("activation_predicted"))
    return (
        with_actuals(forecasts.withColumn("predicted", predicted), readings)
        .groupBy(*group_cols)
        .agg(
            count_if(col("predicted").isNull()).alias("skipped"),
            *confusion_counts("predicted", "actual"),
        )
        .withColumn("accuracy", accuracy())
    )


def accuracy_by_lead_hour(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute confusion counts and accuracy per predictor and lead hour of the forecast horizon."""
    lead_hour = clock.epoch_hour("time") - clock.ceil_epoch_hour("cutoff") + 1
    in_horizon = forecasts.filter(
        has_valid_prediction() & lead_hour.between(1, HORIZON_HOURS)
    )
    with_lead_hour = in_horizon.withColumn("lead_hour", lead_hour.cast("int"))
    return score_forecasts(with_lead_hour, readings, ["predictor", "lead_hour"]).drop(
        "skipped"
    )


def _score_by_device(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    scores = score_forecasts(
        forecasts.filter(has_valid_prediction()), readings, ["predictor", "device"]
    )
    correct = col("true_pos") + col("true_neg")
    return scores.withColumns(
        {"correct": correct, "forecasts": correct + col("false_pos") + col("false_neg")}
    )


def hardest_devices(
    forecasts: DataFrame,
    readings: DataFrame,
    device_rooms: DataFrame,
    top_n: int = 10,
    min_forecasts: int = 24,
) -> DataFrame:
    """Return the ``top_n`` devices with the lowest accuracy for each predictor, along with their rooms."""
    rank_window = Window.partitionBy("predictor").orderBy(
        "accuracy", desc("forecasts"), "device"
    )
    # Spark also applies the row_number limit before the shuffle, so no task receives all of a predictor's devices.
    worst_devices = (
        _score_by_device(forecasts, readings)
        .filter(col("forecasts") >= min_forecasts)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    return worst_devices.join(device_rooms, "device", "left").select(
        "predictor",
        "place",
        "device",
        "room_id",
        "forecasts",
        col("false_neg").alias("missed"),
        col("false_pos").alias("false_alarms"),
        "accuracy",
    )


def accuracy_intervals(
    forecasts: DataFrame,
    readings: DataFrame,
    num_resamples: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each predictor's accuracy.

    Errors cluster by device, so whole devices are resampled. This is a Poisson bootstrap: each device gets a Poisson
    weight per resample, which needs no coordination between tasks and only the device's correct and total counts.
    """
    device_scores = _score_by_device(forecasts, readings).withColumn(
        "stream", random_long(seed, "predictor", "device")
    )
    samples = (
        repartition_by_keys(device_scores, "stream")
        .withColumn("resample", explode(sequence(lit(0), lit(num_resamples))))
        .withColumn("share", random_uniform("stream", "resample"))
    )
    # Resample 0 is the original sample: it includes every device once and gives the point estimate.
    is_original = col("resample") == 0
    weighted_correct, weighted_total = (
        F.sum(col("copies") * col(name)) for name in ("correct", "forecasts")
    )
    resample_stats = (
        samples.withColumn(
            "copies", when(is_original, 1).otherwise(uniform_to_poisson("share"))
        )
        .groupBy("predictor", "resample")
        .agg(
            count("*").alias("devices"),
            try_divide(weighted_correct, weighted_total).alias("accuracy"),
        )
    )
    bootstrap_accuracy = when(~is_original, col("accuracy"))
    return resample_stats.groupBy("predictor").agg(
        F.max("devices").alias("devices"),
        F.max(when(is_original, col("accuracy"))).alias("accuracy"),
        percentile(bootstrap_accuracy, 0.025).alias("low"),
        percentile(bootstrap_accuracy, 0.975).alias("high"),
    )


def compare_predictors(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute McNemar's statistic for each pair of predictors on the cases (cutoff, device, hour) both forecast.

    Cases are first counted by outcome pattern, the list of which predictors were correct and incorrect. Only the
    distinct patterns are then exploded into predictor pairs, which avoids a self-join of the forecasts.
    """
    case_keys = ["cutoff", "device", "time"]
    is_correct = col("activation_predicted") == col("actual")
    pattern_counts = (
        with_actuals(forecasts.filter(has_valid_prediction()), readings)
        .groupBy(*case_keys, "predictor")
        .agg(
            F.max(struct("run_id", "activation_predicted", is_correct.alias("right")))[
                "right"
            ].alias("right")
        )
        .groupBy(*case_keys)
        .agg(sort_array(collect_list(struct("predictor", "right"))).alias("verdict"))
        .groupBy("verdict")
        .agg(count("*").alias("cases"))
    )
    remaining_outcomes = F.slice("verdict", col("position") + 2, size("verdict"))
    pairs = pattern_counts.select(
        "*", posexplode("verdict").alias("position", "a")
    ).withColumn("b", explode(remaining_outcomes))

    def count_cases(a_correct: bool, b_correct: bool) -> Column:
        return F.sum(
            when(
                (col("a.right") == a_correct) & (col("b.right") == b_correct),
                col("cases"),
            ).otherwise(0)
        )

    only_a = col("only_a_right")
    only_b = col("only_b_right")
    return (
        pairs.groupBy(
            col("a.predictor").alias("predictor_a"),
            col("b.predictor").alias("predictor_b"),
        )
        .agg(
            count_cases(True, True).alias("both_right"),
            count_cases(True, False).alias("only_a_right"),
            count_cases(False, True).alias("only_b_right"),
            count_cases(False, False).alias("both_wrong"),
        )
        .withColumn("mcnemar", try_divide(F.pow(only_a - only_b, 2), only_a + only_b))
    )


def build_calibration_table(
    forecasts: DataFrame, readings: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability, observed occupancy rate and Brier score per predictor and score bin."""
    score_bin = least(floor(col("score") * num_bins), lit(num_bins - 1)).cast("int")
    return (
        with_actuals(forecasts.filter(has_valid_score()), readings)
        .groupBy("predictor", score_bin.alias("score_bin"))
        .agg(
            count("*").alias("forecasts"),
            avg("score").alias("mean_score"),
            avg("actual").alias("occupied_share"),
            avg(F.pow(col("score") - col("actual"), 2)).alias("brier"),
        )
    )
