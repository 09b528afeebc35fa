"""Individual stages of the forecast pipeline, for tracing an unexpected prediction back to its source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from roomtide.functions import clock
from roomtide.functions.clock import HourRange
from roomtide.models import configured, forecaster, rules
from roomtide.models.classifier import (
    CALENDAR_FEATURES,
    DEFAULT_FEATURES,
    make_small_forest,
    filter_training_rows,
)
from roomtide.models.encoding import device_positions
from roomtide.models.experiments import EXPERIMENT_SPLIT, LAST_TRAINING_SLOT
from roomtide.operators import features, panel, profile, scoring
from roomtide.operators.activity import Activity, filter_valid_readings
from roomtide.operators.features import (
    DEVICE_RATES,
    FLEET_RATES,
    HISTORY_FEATURES,
    KEY_COLUMNS,
    LABEL,
    SLOT_FIELDS,
)
from roomtide.operators.splits import (
    Split,
    parse_split_configs,
    select_splits,
    train_test_split,
)
from roomtide.plans.dates import FORECAST_CUTOFF, FORECAST_DATE, MIDSUMMER_ORIGIN
from roomtide.sources import csv_files
from roomtide.sources.tables import load_readings, load_table
from roomtide.sources.workspace import unique_path

# Time fields derived from the readings.


def date_and_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's date and hour of day."""
    return _load_time_fields(spark, data_dir, "reading_date", "hour_of_day")


def calendar_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's hour of week, counted from Monday 00:00."""
    return _load_time_fields(spark, data_dir, "calendar_hour_of_week")


def hour_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's hour slot: the number of whole hours since a given origin."""
    return _load_time_fields(spark, data_dir, "hour_slot")


def slot_cycle_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's hour of day and hour of week, with weeks starting at the origin."""
    return _load_time_fields(
        spark, data_dir, "hour_slot", "hour_of_day", "hour_of_week"
    )


def slot_period_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's day and week number, counted from the origin."""
    return _load_time_fields(spark, data_dir, "hour_slot", "day_num", "week_num")


def slot_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's day of week and seven-hour bucket, with weeks starting at the origin."""
    return _load_time_fields(
        spark, data_dir, "hour_slot", "day_of_week", "week_bucket7"
    )


def slot_to_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading's hour slot back to its start timestamp."""
    return _load_time_fields(spark, data_dir, "hour_slot", "slot_start")


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest reading timestamps and the derived origin date."""
    bounds = panel.get_reading_time_bounds(load_readings(spark, data_dir))
    return bounds.withColumn("origin", col("first_time").cast("date"))


def distinct_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct devices with at least one timestamped reading."""
    return (
        filter_valid_readings(load_readings(spark, data_dir))
        .select("device")
        .distinct()
    )


# Hourly panel construction.


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by device and hour: count, first and last timestamp, and summed value."""
    return panel.build_timestamped_rollup(load_readings(spark, data_dir))


def slot_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active devices per slot over a panel spanning whole days from the first reading."""
    return panel.count_active_devices_by_slot(
        load_readings(spark, data_dir), extent="whole_days"
    )


def device_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join the devices with every hour of the history."""
    activity = _load_all_activity(spark, data_dir)
    return panel.build_hour_grid(activity.devices(), activity.span).select(
        "device", "time"
    )


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap-filled rollup, with null measures for hours that have no readings."""
    return panel.hourly_panel(load_readings(spark, data_dir)).select(
        *KEY_COLUMNS, *panel.MEASURES
    )


def active_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and summed value. Any reading marks an hour as active, even if its value is 0."""
    return panel.hourly_panel(load_readings(spark, data_dir)).select(
        *KEY_COLUMNS, "total_activations", LABEL
    )


def sort_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel labels sorted by hour slot, then device."""
    return (
        panel.hourly_panel(load_readings(spark, data_dir))
        .select(*KEY_COLUMNS, LABEL)
        .orderBy("hour_slot", "device")
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the panel."""
    return profile.preview(
        panel.hourly_panel(load_readings(spark, data_dir)), KEY_COLUMNS
    )


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five random rows from the panel."""
    return profile.sample(
        panel.hourly_panel(load_readings(spark, data_dir)), KEY_COLUMNS, count=5
    )


# Forecast horizon.


def horizon_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 horizon hours for each requested cutoff, starting at the cutoff rounded up to a full hour."""
    cutoffs = (
        load_table(spark, data_dir, "forecast_requests").select("cutoff").distinct()
    )
    hours = cutoffs.withColumn("hour", explode(clock.horizon_hours("cutoff")))
    return hours.select("cutoff", clock.hour_start("hour").alias("time"))


def horizon_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join the devices with the 24 horizon hours."""
    devices = (
        filter_valid_readings(load_readings(spark, data_dir), FORECAST_CUTOFF)
        .select("device")
        .distinct()
    )
    return panel.build_hour_grid(devices, HourRange.horizon(FORECAST_CUTOFF)).select(
        "time", "device"
    )


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the horizon rows with slots relative to the history's origin, calendar fields and a null label."""
    history = _load_history(spark, data_dir)
    hours = panel.build_hour_grid(history.devices(), HourRange.horizon(FORECAST_CUTOFF))
    slots = hours.withColumn(
        "hour_slot", col("hour") - history.span.origin
    ).withColumns(clock.slot_calendar_fields())
    return slots.select(*KEY_COLUMNS, *SLOT_FIELDS, lit(None).cast("int").alias(LABEL))


def union_history_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of history and horizon rows, before any features are added."""
    return _load_modelling_table(spark, data_dir)


def tag_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each row as training data (``train``) or as a row to forecast (``predict``)."""
    return _load_modelling_table(spark, data_dir).select(*KEY_COLUMNS, "type")


# Feature engineering.


def active_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label lagged by exactly 24 hours."""
    return _load_features(spark, data_dir, ["is_active_yesterday"])


def active_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label lagged by exactly 168 hours."""
    return _load_features(spark, data_dir, ["is_active_last_week"])


def daily_activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's mean label for the same hour of day over all previous days."""
    return _load_features(spark, data_dir, ["daily_activation_rate"])


def weekly_activation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's mean label for the same hour of week over all previous weeks."""
    return _load_features(spark, data_dir, ["weekly_activation_rate"])


def running_max_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running max slot per device and hour of day, and the latest slot the daily rate may use."""
    window = Window.partitionBy("device", "hour_of_day").orderBy("hour_slot")
    return _load_modelling_table(spark, data_dir).select(
        *KEY_COLUMNS,
        F.max("hour_slot").over(window).alias("running_max_slot"),
        F.max("hour_slot")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("latest_slot_used"),
    )


def daily_device_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of active hours per device and day."""
    rates = features.daily_device_rates(_load_all_activity(spark, data_dir))
    return rates.select("device", "day_num", "activation_rate")


def rolling_week_device_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day rolling mean of each device's daily activation rate."""
    rates = features.daily_device_rates(_load_all_activity(spark, data_dir))
    return rates.select("device", "day_num", "weeks_activation_rate")


def daily_fleet_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet-wide activation rate per day."""
    return features.daily_fleet_rates(_load_all_activity(spark, data_dir)).select(
        "day_num", "activation_rate"
    )


def rolling_week_fleet_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day rolling mean of the fleet's daily activation rate."""
    return features.daily_fleet_rates(_load_all_activity(spark, data_dir)).select(
        "day_num", "weeks_activation_rate"
    )


def prior_day_device_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour with the device's daily and seven-day rates as of the previous day."""
    return _load_features(spark, data_dir, DEVICE_RATES)


def prior_day_fleet_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour with the fleet's daily and seven-day rates as of the previous day."""
    return _load_features(spark, data_dir, FLEET_RATES)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eight history features without storing them."""
    return _load_features(spark, data_dir, HISTORY_FEATURES)


# Training data selection.


def filter_slot_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to the experiment's slot range, inclusive at both ends."""
    return (
        _load_modelling_table(spark, data_dir)
        .filter(EXPERIMENT_SPLIT.admits())
        .select(*KEY_COLUMNS, LABEL)
    )


def filter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the listed devices for each configured split that has a device list."""
    splits = parse_split_configs(load_table(spark, data_dir, "split_configs"))
    device_splits = [
        Split(split.name, devices=split.devices)
        for split in splits
        if split.devices is not None
    ]
    return select_splits(_load_modelling_table(spark, data_dir), device_splits).select(
        "split_name", *KEY_COLUMNS, LABEL
    )


def filter_row_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to rows of type ``train``."""
    return (
        _load_modelling_table(spark, data_dir)
        .filter(Split("train", row_type="train").admits())
        .select(*KEY_COLUMNS, LABEL)
    )


def select_features_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the default model's features and label."""
    return _load_modelling_table(spark, data_dir, DEFAULT_FEATURES).select(
        "hour_slot", *DEFAULT_FEATURES, LABEL
    )


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default model's training rows: second week onward, with no null label or features."""
    return filter_training_rows(select_features_label(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the experiment's rows with 20% (rounded up) flagged as the test set."""
    return train_test_split(
        _load_modelling_table(spark, data_dir), [EXPERIMENT_SPLIT]
    ).select(*KEY_COLUMNS, LABEL, "is_test")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's index in the one-hot vector."""
    return device_positions(distinct_devices(spark, data_dir))


# Model training and prediction.


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default random forest and return each tree's depth and node count."""
    return forecaster.Forecaster.fit(_load_history(spark, data_dir)).model.tree_sizes(
        spark
    )


def fit_configured_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a small calendar-only forest configured in code and validate it on slots after the experiment split."""
    validation_split = Split("validation", start_hour=LAST_TRAINING_SLOT + 1)
    config = configured.ModelConfig(
        "calendar",
        "random_forest",
        CALENDAR_FEATURES,
        "experiment",
        validation_split.name,
        20,
        8,
    )
    history = _load_history(spark, data_dir)
    horizon = HourRange.horizon(FORECAST_CUTOFF)
    return configured.ConfiguredModels(
        history, horizon, [config], [EXPERIMENT_SPLIT, validation_split]
    ).summary()


def attach_prediction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small forest's predictions with their keys and input features."""
    history = _load_history(spark, data_dir)
    predictions = forecaster.Forecaster.fit(history, make_small_forest()).forecast(
        history, HourRange.horizon(FORECAST_CUTOFF)
    )
    return predictions.select(
        "time", "hour_slot", *DEFAULT_FEATURES, "probability", "activation_predicted"
    )


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small forest's occupancy probability for each device and horizon hour."""
    return attach_prediction_keys(spark, data_dir).select(
        "time", "device", "probability"
    )


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small forest's 0/1 prediction for each device and horizon hour."""
    return attach_prediction_keys(spark, data_dir).select(*csv_files.FORECAST_COLUMNS)


# Publishing and scoring, using the weekly-rate forecast as the example.


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seasonal naive forecast: last week's label, renamed to match the forecast schema."""
    features_df = features.build_horizon_features(
        _load_history(spark, data_dir),
        HourRange.horizon(FORECAST_CUTOFF),
        ["is_active_last_week"],
    )
    return features_df.select(
        "time", "device", col("is_active_last_week").alias("activation_predicted")
    )


def sort_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the weekly-rate forecast by device, then time."""
    return _build_rate_forecast(spark, data_dir).orderBy("device", "time")


def sink_forecast_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly-rate forecast to CSV and read it back."""
    return csv_files.write_forecast_csv(
        _build_rate_forecast(spark, data_dir), unique_path(spark, "forecast")
    )


def sink_forecast_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weekly-rate forecast to JSON and read it back."""
    return csv_files.write_forecast_json(
        _build_rate_forecast(spark, data_dir), unique_path(spark, "forecast")
    ).read()


def score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the weekly-rate forecast against actuals, returning confusion counts and accuracy per device."""
    return scoring.score_forecasts(
        _build_rate_forecast(spark, data_dir),
        load_readings(spark, data_dir),
        ["device"],
    )


def _load_time_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return panel.with_time_fields(
        load_readings(spark, data_dir), MIDSUMMER_ORIGIN
    ).select("time", "device", *fields)


def _load_all_activity(spark: SparkSession, data_dir: str) -> Activity:
    return Activity.from_readings(load_readings(spark, data_dir))


def _load_history(spark: SparkSession, data_dir: str) -> Activity:
    return Activity.from_readings(load_readings(spark, data_dir), FORECAST_CUTOFF)


def _load_modelling_table(
    spark: SparkSession, data_dir: str, feature_names: Sequence[str] = ()
) -> DataFrame:
    return features.modelling_table(
        load_readings(spark, data_dir), FORECAST_CUTOFF, feature_names
    )


def _load_features(
    spark: SparkSession, data_dir: str, feature_names: Sequence[str]
) -> DataFrame:
    return _load_modelling_table(spark, data_dir, feature_names).select(
        *KEY_COLUMNS, *feature_names
    )


def _build_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast = rules.weekly_rate_forecasts(
        _load_history(spark, data_dir), [clock.to_epoch_day(FORECAST_DATE)]
    )
    return forecast.select(*csv_files.FORECAST_COLUMNS)
