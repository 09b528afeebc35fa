"""Compute the eight history features. To avoid leakage, none uses the label of the current or a later hour.

All window functions run at device-day granularity and share one shuffle by device. Days are exploded to hours only in
the last step, so the hourly table, which is 24 times larger, is never sorted or shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    explode,
    first,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from roomtide.functions import clock, masks
from roomtide.functions.clock import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    TimeLike,
    HourRange,
)
from roomtide.operators.activity import Activity, explode_hours
from roomtide.operators.partitioning import broadcast_if_small
from roomtide.sources.workspace import materialize

LABEL = "is_active"
KEY_COLUMNS = ("device", "hour_slot")
SLOT_FIELDS = (
    "hour_of_day",
    "hour_of_week",
    "day_num",
    "week_num",
    "day_of_week",
    "week_bucket7",
)
LAG_FEATURES = ("is_active_last_week", "is_active_yesterday")
SEASONAL_RATES = ("daily_activation_rate", "weekly_activation_rate")
DEVICE_RATES = (
    "yesterdays_device_activation_rate",
    "last_weeks_device_activation_rate",
)
FLEET_RATES = (
    "yesterdays_all_device_activation_rate",
    "last_weeks_all_device_activation_rate",
)
HISTORY_FEATURES = (*LAG_FEATURES, *SEASONAL_RATES, *DEVICE_RATES, *FLEET_RATES)
MODELLING_COLUMNS = (*KEY_COLUMNS, *SLOT_FIELDS, "type", LABEL, *HISTORY_FEATURES)

# Lag or seasonal period of each feature, in hours.
PERIODS = {
    "is_active_yesterday": HOURS_PER_DAY,
    "is_active_last_week": HOURS_PER_WEEK,
    "daily_activation_rate": HOURS_PER_DAY,
    "weekly_activation_rate": HOURS_PER_WEEK,
}


def modelling_table(
    readings_df: DataFrame, cutoff: TimeLike, features: Sequence[str] = HISTORY_FEATURES
) -> DataFrame:
    """Return the labelled hours up to ``cutoff`` and the 24 hours to forecast, with all eight features by default."""
    return build_features(
        Activity.from_readings(readings_df, cutoff), HourRange.horizon(cutoff), features
    ).drop("day", "time")


def build_features(
    activity: Activity,
    horizon: HourRange | None = None,
    features: Sequence[str] = HISTORY_FEATURES,
) -> DataFrame:
    """Build one row per device and hour of the history (type ``train``) and of ``horizon`` (type ``predict``).

    The output has the columns of the modelling table plus ``day`` and ``time``, the start of the hour. Only the history
    features listed in ``features`` are computed and returned.
    """
    return _explode_to_hours(
        _build_daily_features(activity, horizon, features), horizon, features
    )


def build_checkpointed_features(
    activity: Activity, horizon: HourRange | None, features: Sequence[str]
) -> DataFrame:
    """Like :func:`build_features`, but checkpoint the daily features so that reuse only repeats the explode."""
    return _explode_to_hours(
        materialize(_build_daily_features(activity, horizon, features)),
        horizon,
        features,
    )


def build_device_features(
    calendar_df: DataFrame,
    horizon: HourRange,
    features: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Like :func:`build_features` without the fleet rates, for a calendar whose devices have different time ranges."""
    return _explode_to_hours(
        _with_device_features(calendar_df, features), horizon, features, keep
    )


def build_horizon_features(
    activity: Activity, horizon: HourRange, features: Sequence[str] = HISTORY_FEATURES
) -> DataFrame:
    """Return only the ``predict`` rows of :func:`build_features`, without exploding earlier days to hours."""
    return filter_horizon_rows(build_features(activity, horizon, features), horizon)


def filter_horizon_rows(features_df: DataFrame, horizon: HourRange) -> DataFrame:
    """Filter feature rows to ``horizon``. The predicate on ``day`` is pushed down below the explode to hours."""
    return features_df.filter(
        (col("day") >= horizon.first_day) & (col("type") == "predict")
    )


def daily_device_rates(activity: Activity) -> DataFrame:
    """Compute each device's daily fraction of active hours and its unweighted trailing 7-day mean."""
    daily_df = activity.calendar().withColumn("activation_rate", _daily_rate())
    return daily_df.select(
        "device",
        (col("day") - activity.span.first_day).alias("day_num"),
        bit_count("observed_mask").alias("hours"),
        "activation_rate",
        _rolling_week_mean("activation_rate", ending=0).alias("weeks_activation_rate"),
    )


def daily_fleet_rates(activity: Activity) -> DataFrame:
    """Compute the fleet's daily fraction of active device-hours and its unweighted trailing 7-day mean."""
    return _aggregate_fleet_by_day(activity).select(
        (col("day") - activity.span.first_day).alias("day_num"),
        "device_hours",
        "active_hours",
        "activation_rate",
        "weeks_activation_rate",
    )


def week_normalised_rates(activity: Activity) -> DataFrame:
    """Compute the activation rate of each hour of the day relative to its week, averaged over the device's prior weeks.

    Normalising by the weekly rate gives low- and high-activity weeks equal weight. A week is used only if all its hours
    were observed and at least one was active.
    """
    week_num = clock.floor_div(
        col("day") - activity.span.first_day, DAYS_PER_WEEK
    ).cast("int")
    weekly_df = (
        activity.calendar()
        .groupBy("device", week_num.alias("week_num"))
        .agg(
            masks.hour_counts("active_mask").alias("counts"),
            F.sum(bit_count("active_mask")).alias("active"),
            F.sum(bit_count("observed_mask")).alias("observed"),
            bit_or("observed_mask").alias("observed_mask"),
        )
        .withColumn("hour_of_day", masks.explode_hours_of_day())
        .filter(masks.bit_at("observed_mask", "hour_of_day") == 1)
    )
    is_valid_week = (col("observed") == HOURS_PER_WEEK) & (col("active") > 0)
    seasonal_index = when(
        is_valid_week, col("counts")[col("hour_of_day")] * HOURS_PER_DAY / col("active")
    )
    prior_weeks_window = (
        Window.partitionBy("device", "hour_of_day")
        .orderBy("week_num")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return weekly_df.select(
        "device",
        "week_num",
        "hour_of_day",
        count(seasonal_index).over(prior_weeks_window).cast("int").alias("weeks_used"),
        avg(seasonal_index).over(prior_weeks_window).alias("normalised_rate"),
    )


def device_days() -> WindowSpec:
    """Return a window partitioned by device and ordered by day."""
    return Window.partitionBy("device").orderBy("day")


def lag_by_days(column: str, days: int) -> Column:
    """Return the device's value of ``column`` exactly ``days`` days earlier.

    Uses a range frame because ``lag`` counts rows and would read the wrong day when days are missing.
    """
    return first(column).over(device_days().rangeBetween(-days, -days))


def lagged_label(mask_col: str, lag_hours: int) -> Column:
    """Return the label ``lag_hours`` earlier, read from that day's bitmask, or null if it is outside the history."""
    is_observed = (col("hour") - lag_hours).between(col("first_hour"), col("last_hour"))
    return when(is_observed, masks.bit_at(mask_col, "hour_of_day"))


def _daily_rate() -> Column:
    return try_divide(bit_count("active_mask"), bit_count("observed_mask"))


def _rolling_week_mean(rate_col: str, ending: int) -> Column:
    week_window = device_days().rangeBetween(ending - DAYS_PER_WEEK + 1, ending)
    return when(
        count(rate_col).over(week_window) == DAYS_PER_WEEK,
        avg(rate_col).over(week_window),
    )


def _build_daily_features(
    activity: Activity, horizon: HourRange | None, features: Sequence[str]
) -> DataFrame:
    daily_df = _with_device_features(activity.calendar(horizon), features)
    if set(features) & set(FLEET_RATES):
        daily_df = daily_df.join(
            broadcast_if_small(
                _build_fleet_features(activity), len(activity.span.days)
            ),
            "day",
            "left",
        )
    return daily_df


def _with_device_features(calendar_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a column per device feature holding the source of its hourly values: a bitmask, 24 counts or a rate."""
    preceding_frame = (Window.unboundedPreceding, -1)
    weekday_window = Window.partitionBy("device", "weekday").orderBy("day")
    feature_builders = {
        "is_active_yesterday": lambda: lag_by_days("active_mask", 1),
        "is_active_last_week": lambda: lag_by_days("active_mask", DAYS_PER_WEEK),
        "daily_activation_rate": lambda: masks.running_hour_counts(
            "active_mask", device_days().rowsBetween(*preceding_frame)
        ),
        "weekly_activation_rate": lambda: masks.running_hour_counts(
            "active_mask", weekday_window.rowsBetween(*preceding_frame)
        ),
        "yesterdays_device_activation_rate": lambda: lag_by_days("day_rate", 1),
        "last_weeks_device_activation_rate": lambda: _rolling_week_mean(
            "day_rate", ending=-1
        ),
    }
    daily_df = calendar_df.withColumns(
        {"day_rate": _daily_rate(), "weekday": clock.weekday("day")}
    )
    return daily_df.select(
        "*",
        *(
            builder().alias(name)
            for name, builder in feature_builders.items()
            if name in features
        ),
    )


def _aggregate_fleet_by_day(activity: Activity) -> DataFrame:
    """Aggregate fleet-wide totals and rates per day.

    All devices have the same observed hours, so inactive devices only need to be included in the device count.
    """
    span = activity.span
    date_spine_df = activity.days.sparkSession.range(
        span.first_day, span.last_day + 1, numPartitions=1
    )
    masks_df = activity.days.select("day", "active_mask").union(
        date_spine_df.selectExpr("int(id)", "0")
    )
    device_count = activity.days.agg(count_distinct("device")).scalar()
    observed_hours = bit_count(
        masks.hour_range_mask("day", span.first_hour, span.last_hour)
    )
    totals_df = masks_df.groupBy("day").agg(
        F.sum(bit_count("active_mask")).alias("active_hours")
    )
    totals_df = totals_df.withColumn("device_hours", device_count * observed_hours)
    totals_df = totals_df.withColumn(
        "activation_rate", try_divide("active_hours", "device_hours")
    )
    # Explode each day into the seven rolling weeks that contain it. Sorting the days makes the sum deterministic.
    week_end = explode(sequence("day", col("day") + DAYS_PER_WEEK - 1))
    rolling_weeks_df = (
        totals_df.select(
            struct(*totals_df.columns).alias("totals"), week_end.alias("week_end")
        )
        .groupBy("week_end")
        .agg(sort_array(collect_list("totals")).alias("week"))
    )
    week_sum = aggregate("week.activation_rate", lit(0.0), lambda acc, rate: acc + rate)
    week_mean = when(size("week") == DAYS_PER_WEEK, week_sum / DAYS_PER_WEEK)
    return (
        rolling_weeks_df.withColumn("latest", element_at("week", -1))
        .filter(col("latest.day") == col("week_end"))
        .select("latest.*", week_mean.alias("weeks_activation_rate"))
    )


def _build_fleet_features(activity: Activity) -> DataFrame:
    return _aggregate_fleet_by_day(activity).select(
        (col("day") + 1).alias("day"),
        col("activation_rate").alias("yesterdays_all_device_activation_rate"),
        col("weeks_activation_rate").alias("last_weeks_all_device_activation_rate"),
    )


def _hourly_feature_value(feature: str) -> Column:
    """Derive a feature's hourly value from its day-level column."""
    if feature in LAG_FEATURES:
        return lagged_label(feature, PERIODS[feature])
    if feature in SEASONAL_RATES:
        observed_count = clock.count_prior_seasonal_hours(
            "hour", PERIODS[feature], "first_hour", "last_hour"
        )
        return try_divide(masks.hour_count_at(feature, "hour_of_day"), observed_count)
    return col(feature)


def _explode_to_hours(
    daily_df: DataFrame,
    horizon: HourRange | None,
    features: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    in_history = masks.bit_at("observed_mask", "hour_of_day") == 1
    hour_slot = col("hour") - clock.day_start_hour(
        clock.epoch_hour_to_day("first_hour")
    )
    hourly_df = (
        explode_hours(daily_df)
        .filter(in_history | (horizon or HourRange()).contains("hour"))
        .withColumn("hour_slot", hour_slot)
    )
    return hourly_df.select(
        *KEY_COLUMNS,
        *(field.alias(name) for name, field in clock.slot_calendar_fields().items()),
        when(in_history, "train").otherwise("predict").alias("type"),
        when(in_history, masks.bit_at("active_mask", "hour_of_day")).alias(LABEL),
        *(
            _hourly_feature_value(name).alias(name)
            for name in HISTORY_FEATURES
            if name in features
        ),
        "day",
        clock.hour_start("hour").alias("time"),
        *keep,
    )
