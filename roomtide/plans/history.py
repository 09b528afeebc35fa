"""Queries for the hourly history and its derived features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roomtide.functions.clock import HourRange, timestamp_ntz_lit
from roomtide.jobs import reports
from roomtide.jobs.feature_table import FeatureTable
from roomtide.models.classifier import filter_training_rows
from roomtide.operators import feature_quality, features, panel, profile, requests
from roomtide.operators.activity import Activity
from roomtide.operators.features import (
    HISTORY_FEATURES,
    KEY_COLUMNS,
    LABEL,
    SEASONAL_RATES,
)
from roomtide.operators.splits import parse_split_configs, train_test_split
from roomtide.plans.dates import ENCODING_DATE, FORECAST_CUTOFF, MIDDAY_CUTOFF
from roomtide.sources.tables import load_readings, load_table
from roomtide.sources.workspace import unique_path


def hourly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dense, labelled panel with one row per device and hour."""
    return panel.hourly_panel(load_readings(spark, data_dir))


def modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the eight history features for the history and 24-hour horizon, and write them for the model jobs."""
    table = FeatureTable(spark, unique_path(spark, "modelling_table"))
    return table.build(load_readings(spark, data_dir), FORECAST_CUTOFF).read()


def refresh_features_for_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the modelling table as of the cutoff, merge in late-arriving readings and return the changed rows."""
    readings = load_readings(spark, data_dir)
    received_by_cutoff = col("received_at") <= timestamp_ntz_lit(FORECAST_CUTOFF)
    table = FeatureTable(spark, unique_path(spark, "modelling_table")).build(
        readings.filter(received_by_cutoff), FORECAST_CUTOFF
    )
    return table.apply_late_readings(readings.filter(~received_by_cutoff))


def sample_modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a random sample of exactly ten rows from the modelling table."""
    modelling_df = features.modelling_table(
        load_readings(spark, data_dir), FORECAST_CUTOFF, SEASONAL_RATES
    )
    return profile.sample(
        modelling_df.select(*KEY_COLUMNS, "type", LABEL, *SEASONAL_RATES),
        KEY_COLUMNS,
        count=10,
        seed=42,
    )


def daily_device_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's daily fraction of occupied hours and its seven-day rolling mean."""
    return features.daily_device_rates(
        Activity.from_readings(load_readings(spark, data_dir))
    )


def daily_fleet_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily fraction of occupied hours across all devices and its seven-day rolling mean."""
    return features.daily_fleet_rates(
        Activity.from_readings(load_readings(spark, data_dir))
    )


def week_normalised_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise hour-of-day activation rates by their week's rate, so low- and high-activity weeks have equal weight."""
    return features.week_normalised_rates(
        Activity.from_readings(load_readings(spark, data_dir))
    )


def midday_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast features for a cut-off in mid-afternoon, hours after the history has ended."""
    activity = Activity.from_readings(load_readings(spark, data_dir), MIDDAY_CUTOFF)
    return features.build_horizon_features(
        activity, HourRange.horizon(MIDDAY_CUTOFF)
    ).select("device", "time", *HISTORY_FEATURES)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time correct rate features for each request's forecast horizon, as of its cutoff."""
    return requests.build_request_features(
        load_table(spark, data_dir, "forecast_requests"), load_readings(spark, data_dir)
    )


def named_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign modelling table rows to all configured splits, each with its own random holdout."""
    splits = parse_split_configs(load_table(spark, data_dir, "split_configs"))
    feature_cols = ["weekly_activation_rate", "yesterdays_all_device_activation_rate"]
    modelling_df = features.modelling_table(
        load_readings(spark, data_dir), FORECAST_CUTOFF, feature_cols
    )
    return train_test_split(modelling_df, splits).select(
        "split_name", *KEY_COLUMNS, LABEL, *feature_cols, "is_test"
    )


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the default features as sparse vectors with one-hot devices, and write the device-to-index mapping."""
    device_index_path = unique_path(spark, "device_positions")
    return reports.encode_features(
        load_readings(spark, data_dir),
        FORECAST_CUTOFF,
        ENCODING_DATE,
        device_index_path,
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each history feature's univariate ROC AUC against the occupancy label."""
    return feature_quality.feature_auc(
        _load_rows_after_first_week(spark, data_dir), HISTORY_FEATURES, LABEL
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the history features and the label, to identify redundant features."""
    return feature_quality.pairwise_correlations(
        _load_rows_after_first_week(spark, data_dir), [LABEL, *HISTORY_FEATURES]
    )


def _load_rows_after_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_training_rows(
        features.modelling_table(load_readings(spark, data_dir), FORECAST_CUTOFF),
        features=(),
    )
