"""Exploratory analysis of the sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.jobs import reports
from roomtide.operators import matrices, panel, profile
from roomtide.operators.activity import Activity
from roomtide.plans.dates import MIDSUMMER_ORIGIN
from roomtide.sources.tables import load_readings
from roomtide.sources.workspace import unique_path


def explore_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and non-null count, and write value counts and activity matrices."""
    return reports.explore_readings(
        load_readings(spark, data_dir), unique_path(spark, "exploration")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's position, data type and non-null count."""
    return profile.profile_columns(load_readings(spark, data_dir)).drop(
        "total_rows", "total_columns"
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the readings table."""
    return profile.table_shape(load_readings(spark, data_dir))


def reading_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per ``device_activated`` value, ranked by descending frequency."""
    return profile.value_counts(load_readings(spark, data_dir), "device_activated")


def preview_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five readings by arrival time."""
    return profile.preview(
        load_readings(spark, data_dir),
        ["received_at", "time", "device", "device_activated"],
    )


def reading_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's calendar fields and its hour slot fields relative to a fixed origin."""
    return panel.with_time_fields(
        load_readings(spark, data_dir), MIDSUMMER_ORIGIN
    ).select(
        "time",
        "device",
        "reading_date",
        "hour_of_day",
        "calendar_hour_of_week",
        "hour_slot",
        "hour_of_week",
        "day_num",
        "week_num",
        "slot_start",
    )


def grid_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly grid's size and the number of out-of-range readings for each of its three extents."""
    return panel.grid_extents(load_readings(spark, data_dir))


def pivot_hour_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each device's activity into an hour-of-day by day matrix, and also write it as a wide table."""
    activity = Activity.from_readings(load_readings(spark, data_dir))
    return reports.publish_activity_matrix(
        activity, matrices.DAY, unique_path(spark, "hour_by_day")
    )


def pivot_hour_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each device's activity into an hour-of-week by week matrix, and also write it as a wide table."""
    activity = Activity.from_readings(load_readings(spark, data_dir))
    return reports.publish_activity_matrix(
        activity, matrices.WEEK, unique_path(spark, "hour_by_week")
    )
