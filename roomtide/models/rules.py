"""Rule-based forecasts and their backtests, used as baselines for trained models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_remove,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from roomtide.functions import clock, masks
from roomtide.functions.clock import (
    DAYS_PER_WEEK,
    HORIZON_HOURS,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    TimeLike,
    HourRange,
)
from roomtide.functions.confusion import accuracy, binarize_rate, confusion_counts
from roomtide.functions.draws import random_uniform
from roomtide.operators.activity import Activity, explode_hours, filter_valid_readings
from roomtide.operators.features import (
    LABEL,
    LAG_FEATURES,
    SEASONAL_RATES,
    lag_by_days,
    device_days,
    build_device_features,
    lagged_label,
    build_features,
)
from roomtide.operators.panel import build_hour_grid
from roomtide.sources.workspace import materialize


def random_baseline(readings: DataFrame, cutoff: TimeLike) -> DataFrame:
    """Predict 0 or 1 with equal probability per device and horizon hour, seeded by the reading count at the cut-off."""
    devices = materialize(
        filter_valid_readings(readings, cutoff).groupBy("device").count()
    )
    seed = devices.agg(F.sum("count")).first()[0] or 0
    prediction = (random_uniform(seed, "device", "hour") < 0.5).cast("int")
    return build_hour_grid(devices, HourRange.horizon(cutoff)).select(
        "time", "device", prediction.alias("activation_predicted")
    )


def weekly_rate_forecasts(activity: Activity, epoch_days: Sequence[int]) -> DataFrame:
    """Return the point-in-time weekly-rate forecast for each of ``epoch_days``, using only data from earlier days."""
    horizon = HourRange(
        activity.span.last_hour + 1, (max(epoch_days) + 1) * HOURS_PER_DAY - 1
    )
    first_active_day = F.min(when(col("active_mask") != 0, col("day"))).over(
        device_days()
    )
    calendar = activity.calendar(horizon).withColumn(
        "first_active_day", first_active_day
    )
    features_df = build_device_features(
        calendar, horizon, ["weekly_activation_rate"], keep=["first_active_day"]
    )
    return features_df.filter(
        col("day").isin(list(epoch_days)) & (col("first_active_day") < col("day"))
    ).select(
        "time",
        "device",
        "weekly_activation_rate",
        binarize_rate("weekly_activation_rate").alias("activation_predicted"),
    )


def baseline_backtest(activity: Activity) -> DataFrame:
    """Compute daily confusion counts and accuracy for five baseline rules, skipping the first week of history."""
    rules = {
        "never": lit(0),
        "yesterday": binarize_rate("is_active_yesterday"),
        "last_week": binarize_rate("is_active_last_week"),
        "daily_rate": binarize_rate("daily_activation_rate"),
        "weekly_rate": binarize_rate("weekly_activation_rate"),
    }
    features_df = build_features(
        activity, features=[*LAG_FEATURES, *SEASONAL_RATES]
    ).filter(col("day_num") >= DAYS_PER_WEEK)
    return (
        features_df.withColumns(rules)
        .groupBy("day", LABEL, *rules)
        .count()
        .unpivot(["day", LABEL, "count"], list(rules), "rule_name", "predicted")
        .groupBy(clock.epoch_day_to_date("day").alias("forecast_date"), "rule_name")
        .agg(*confusion_counts("predicted", LABEL, "count"))
        .withColumn("accuracy", accuracy())
    )


def history_length_curve(activity: Activity, max_weeks: int = 8) -> DataFrame:
    """Evaluate the weekly-rate forecast on the final week for lookback windows of 1 to ``max_weeks`` weeks."""
    lookbacks = range(1, max_weeks + 1)
    span = activity.span
    final_week = HourRange(
        max(span.last_hour - HOURS_PER_WEEK + 1, span.first_hour), span.last_hour
    )
    days = activity.calendar().withColumns(
        {f"mask_{n}": lag_by_days("active_mask", n * DAYS_PER_WEEK) for n in lookbacks}
    )
    hours = explode_hours(days.filter(col("day") >= final_week.first_day)).filter(
        final_week.contains("hour")
    )
    lagged_labels = [
        lagged_label(f"mask_{n}", n * HOURS_PER_WEEK).alias(f"label_{n}")
        for n in lookbacks
    ]
    pattern_counts = hours.groupBy(
        masks.bit_at("active_mask", "hour_of_day").alias(LABEL), *lagged_labels
    ).count()

    def compute_metrics(weeks: int) -> Column:
        non_null_labels = array_compact(
            array(*(f"label_{n}" for n in lookbacks[:weeks]))
        )
        rate = try_divide(size(array_remove(non_null_labels, 0)), size(non_null_labels))
        weight = when(rate.isNotNull(), col("count"))
        return struct(
            lit(weeks).alias("history_weeks"),
            coalesce(F.sum(weight), lit(0)).alias("test_rows"),
            (
                F.sum(weight * (binarize_rate(rate) == col(LABEL)).cast("int"))
                / F.sum(weight)
            ).alias("accuracy"),
            (F.sum(weight * F.pow(rate - col(LABEL), 2)) / F.sum(weight)).alias(
                "brier"
            ),
        )

    return pattern_counts.agg(
        array(*map(compute_metrics, lookbacks)).alias("curve")
    ).select(inline("curve"))


def markov_forecast(activity: Activity) -> DataFrame:
    """Forecast the next 24 hours from each device's last state, using a per-device Markov chain with hourly steps.

    For each hour of the day, ``p_stay`` is the probability of an active hour after an active one and ``p_start`` after
    an inactive one, both with Laplace smoothing.
    """
    span = activity.span
    carry_bit = coalesce(
        masks.bit_at(lag_by_days("active_mask", 1), HOURS_PER_DAY - 1), lit(0)
    )
    has_previous = masks.hour_range_mask("day", span.first_hour + 1, span.last_hour)
    active_mask = col("active_mask").bitwiseAND(has_previous)
    days = (
        activity.calendar()
        .withColumn(
            "after_active",
            shiftleft("active_mask", 1).bitwiseOR(carry_bit).bitwiseAND(has_previous),
        )
        .withColumn("stayed", active_mask.bitwiseAND(col("after_active")))
        .withColumn("started", masks.without(active_mask, "after_active"))
    )
    last_state = when(
        col("day") == span.last_day,
        masks.bit_at("active_mask", span.last_hour % HOURS_PER_DAY),
    )
    transition_counts = days.groupBy("device").agg(
        F.max(last_state).cast("double").alias("last_state"),
        *(
            masks.hour_counts(name).alias(name)
            for name in ("after_active", "stayed", "started")
        ),
    )

    def append_next_probability(acc: Column, hour: Column) -> Column:
        hour_of_day = pmod(hour, HOURS_PER_DAY)
        n_from_active = col("after_active")[hour_of_day]
        n_transitions = clock.count_seasonal_hours(
            hour, HOURS_PER_DAY, span.first_hour + 1, span.last_hour
        )
        p_stay = (col("stayed")[hour_of_day] + 1) / (n_from_active + 2)
        p_start = (col("started")[hour_of_day] + 1) / (
            n_transitions - n_from_active + 2
        )
        p_previous = element_at(acc, -1)
        return array_append(acc, p_previous * p_stay + (1 - p_previous) * p_start)

    horizon_hours = sequence(
        lit(span.last_hour + 1), lit(span.last_hour + HORIZON_HOURS)
    )
    probabilities = aggregate(
        horizon_hours, array("last_state"), append_next_probability
    )
    return (
        transition_counts.select(
            "device", posexplode(probabilities).alias("lead", "probability")
        )
        .filter(col("lead") > 0)
        .select(
            clock.hour_start(col("lead") + span.last_hour).alias("time"),
            "device",
            "probability",
        )
    )


def smoothed_rate_forecast(
    activity: Activity, alphas: Sequence[float] = (0.125, 0.25, 0.5)
) -> DataFrame:
    """Forecast the next 24 hours with exponentially smoothed weekly rates.

    Each hour of the week is a separate series. Each device uses the ``alpha`` that minimises the squared one-step-ahead
    error summed over all its series. Ties within 1e-9 go to the smaller ``alpha``.
    """
    sorted_days = sort_array(
        collect_list(struct("day", "active_mask", "observed_mask"))
    )
    calendar = activity.calendar(activity.span.following())
    weekdays = calendar.groupBy("device", pmod("day", DAYS_PER_WEEK).alias("day")).agg(
        sorted_days.alias("weeks")
    )
    observed_days = F.filter(
        "weeks", lambda day: masks.bit_at(day["observed_mask"], "hour_of_day") == 1
    )
    states = transform(
        observed_days, lambda day: masks.bit_at(day["active_mask"], "hour_of_day")
    )
    lead = pmod(col("hour") - activity.span.last_hour - 1, HOURS_PER_WEEK)
    series = explode_hours(weekdays).select(
        "device", lead.alias("lead"), states.alias("states")
    )

    def update_fit(acc: Column, state: Column) -> Column:
        error = state - acc["level"]
        level = acc["level"] + col("alpha") * error
        loss = acc["loss"] + error * error
        return struct(level.alias("level"), loss.alias("loss"))

    initial_fit = struct(
        get("states", 0).cast("double").alias("level"), lit(0.0).alias("loss")
    )
    fit = when(
        array_contains("states", 1), aggregate("states", initial_fit, update_fit)
    ).otherwise(initial_fit)
    forecast = when(
        col("lead") < HORIZON_HOURS,
        struct("lead", col("fit.level").alias("probability")),
    )
    candidates = (
        series.withColumn("alpha", explode(lit(list(alphas))))
        .withColumn("fit", fit)
        .groupBy("device", "alpha")
        .agg(
            F.sum("fit.loss").alias("squared_error"),
            collect_list(forecast).alias("ahead"),
        )
        .groupBy("device")
        .agg(
            F.min("squared_error").alias("least"),
            sort_array(collect_list(struct("alpha", "squared_error", "ahead"))).alias(
                "candidates"
            ),
        )
    )
    best = F.filter(
        "candidates",
        lambda candidate: candidate["squared_error"] <= col("least") + 1e-9,
    )[0]
    return (
        candidates.withColumn("best", best)
        .select("device", "best.alpha", "best.squared_error", inline("best.ahead"))
        .withColumn("time", clock.hour_start(col("lead") + activity.span.last_hour + 1))
        .select("time", "device", "alpha", "squared_error", "probability")
    )
