"""Sensor health and usage pattern queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.jobs import reports
from roomtide.operators import health, neighbours, sketches
from roomtide.operators.activity import Activity
from roomtide.sources.tables import load_readings, load_table
from roomtide.sources.workspace import unique_path


def device_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile readings with the device registry and count each device's incomplete, duplicate and late rows."""
    return health.compute_device_quality(
        load_readings(spark, data_dir), load_table(spark, data_dir, "device_rooms")
    )


def sensor_fault_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals in which a sensor was stuck on or stopped reporting."""
    return health.detect_fault_intervals(
        Activity.from_readings(load_readings(spark, data_dir))
    )


def usage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each device's usage drift between the last two 14-day periods, as a signal to retrain the model."""
    return health.compute_usage_drift(
        Activity.from_readings(load_readings(spark, data_dir))
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct active devices per day and per trailing week from stored daily sketches."""
    return reports.active_devices(
        load_readings(spark, data_dir), unique_path(spark, "daily_summaries")
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the gaps between each sensor's activations, to help choose its lighting timeout."""
    return sketches.gap_quantiles(load_readings(spark, data_dir))


def approx_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily delivery delay quantiles, to decide how long the nightly forecast should wait for late data."""
    return sketches.delivery_delay_quantiles(load_readings(spark, data_dir))


def approx_similar_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's five approximate nearest neighbours in the fleet by overlap in active hours."""
    return neighbours.find_similar_devices(load_readings(spark, data_dir))


def room_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into five clusters by weekly usage pattern, and write each cluster's mean profile."""
    return reports.run_usage_clustering(
        load_readings(spark, data_dir), unique_path(spark, "cluster_profiles")
    )
